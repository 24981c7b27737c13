"""Test classifier chains on held-out documents. The offensive words are fictional."""

import random

import numpy as np
import pytest

from casecast.llm import queries, toxicity
from casecast.llm.logistic import fit_logistic, sigmoid
from casecast.llm.toxicity import ClassifierChain, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_example(seed, suffixes):
    rng = random.Random(seed)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.15
    stems = ["grox"] * 3 * is_insult + ["Snarf"] * 3 * is_threat
    text = " ".join(
        [
            generate_text(seed, rng.randint(20, 200)),
            *(stem + rng.choice(suffixes) for stem in stems),
        ]
    )
    return text, (int(is_insult), int(is_threat), int(is_insult or is_threat))


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(
        *(make_labelled_example(seed, ["", "ed", "ing"]) for seed in range(400))
    )
    rows = [(doc_id, *doc_labels) for doc_id, doc_labels in enumerate(labels)]
    rows += [
        rows[0],
        (400, None, None, None),
        (401, 0, None, 0),
        (999, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    labels_df = with_conflicting_columns(spark.createDataFrame(rows, LABELS_SCHEMA))
    return ClassifierChain.fit(
        docs, labels_df, CATEGORIES, TrainingConfig(max_examples=350)
    )


def test_classifies_held_out_documents_with_unseen_inflections(spark, chain):
    texts, labels = zip(
        *(make_labelled_example(seed, ["er", "ish"]) for seed in range(1_000, 1_300))
    )
    rows = chain.score(make_documents(spark, list(texts))).orderBy("doc_id").collect()
    predictions = [[row.categories[name] >= 0.5 for name in CATEGORIES] for row in rows]
    assert (np.array(predictions) == np.array(labels)).mean(axis=0).min() > 0.98
    assert [row.toxic for row in rows] == [prediction[-1] for prediction in predictions]


def test_solver_converges_to_l2_regularized_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels, (rows, columns) = matrix[:, 0] + 0.2 * rng.normal(size=300) > 0, np.nonzero(
        matrix
    )
    weights = fit_logistic(rows, columns, matrix[rows, columns], labels, ridge=0.1)
    assert matrix.T @ (labels - sigmoid(matrix @ weights)) == pytest.approx(
        0.1 * weights, abs=0.01
    )


def test_later_classifiers_use_earlier_predictions(chain):
    assert [len(link.earlier) for link in chain.links] == [0, 1, 2]
    assert min(chain.links[2].earlier) > 0


def test_later_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    rng = random.Random(0)
    captured_rows = []
    original_fit_links = toxicity._fit_links

    def spy_fit_links(examples, link_index, *args):
        captured_rows.extend(examples.collect() if link_index == 1 else [])
        return original_fit_links(examples, link_index, *args)

    monkeypatch.setattr(toxicity, "_fit_links", spy_fit_links)
    labels = [(doc_id, *[rng.randrange(2)] * 3) for doc_id in range(200)]
    docs = make_documents(spark, [generate_text(seed, 150) for seed in range(200)])
    overfit_config = TrainingConfig(min_evidence=0)
    chain = ClassifierChain.fit(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CATEGORIES[:2],
        overfit_config,
    )
    scores = chain.score(docs).orderBy("doc_id").collect()
    assert (
        np.mean(
            [
                (row.categories["insult"] > 0.5) == label[1]
                for row, label in zip(scores, labels)
            ]
        )
        > 0.95
    )
    # The first classifier's in-sample predictions leak the second label; out of fold they are noise.
    assert (
        np.mean([(row.earlier[0] > 0.5) == row.labels[1] for row in captured_rows])
        < 0.7
    )


def test_filter_handles_edge_case_rows(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        "groxed groxing",
        "groxed groxing",
        "snarf snarfed",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, 2, 2, None, 5, 6, 6, None])
    )
    rows = assert_columns_preserved(chain.drop_toxic(docs), docs)
    assert sorted((row.text for row in rows), key=repr) == sorted(texts[:6], key=repr)
    assert chain.score(make_documents(spark, [])).isEmpty()


def test_save_and_load_round_trip(spark, chain, tmp_path):
    chain.save(spark, str(tmp_path))
    assert ClassifierChain.load(spark, str(tmp_path)) == chain


def test_chain_trained_without_labels_drops_nothing(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    chain = ClassifierChain.fit(
        docs, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES[1:]
    )
    assert chain.drop_toxic(docs).count() == len(EDGE_CASE_TEXTS)


def test_query_scores_every_document(spark, sample_dir):
    scored_df = queries.document_toxicity(spark, sample_dir)
    rows = scored_df.join(
        queries.read(spark, sample_dir, "labels").toDF("doc_id", "_", "label"),
        "doc_id",
        "left",
    ).collect()
    assert len(rows) == queries.read(spark, sample_dir).count()
    assert not any(row.toxic for row in rows if row.label == 0)
