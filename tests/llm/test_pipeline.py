"""End-to-end pipeline tests on a corpus with injected cases. The offensive word is fictional."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casecast.sources.store import load_table
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SHARED = generate_text("shared", 60)
QUESTION = generate_text("question", 25)
TOXIC_DOC_IDS = range(100, 130)
INJECTED_TEXTS = {
    200: generate_text("original", 20_000),
    201: generate_text("original", 20_000),
    202: generate_text("original", 20_000) + " and more",
    203: f"{generate_text(203, 80)} first {SHARED}",
    204: f"{generate_text(204, 80)} second {SHARED}",
    205: f"{generate_text(205, 80)} {QUESTION}",
    206: None,
    207: "",
}


def write_corpus_folder(spark, folder, texts):
    sources = [("a", "b", None)[doc_id % 3] for doc_id in texts]
    docs = make_documents(spark, list(texts.values()), list(texts), source=sources)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.union(docs.filter("doc_id = 1")).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in texts if doc_id < 120
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 100)
        + " groxed groxing" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(130)
    } | INJECTED_TEXTS
    docs = write_corpus_folder(spark, tmp_path, texts)
    mixed_rows = assert_columns_preserved(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), docs
    )

    remaining_ids, removed_by_stage = set(texts), []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = load_table(spark, f"{tmp_path}/out/{stage_name}")
        assert stage_df.dtypes == docs.dtypes
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        removed_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [set(TOXIC_DOC_IDS), {201, 202, 207}, set(), {205}]
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row.text != texts[doc_id]
    } == {204}
    assert rows_by_id[204].text == f"{generate_text(204, 80)} second"
    assert all(row.n_chars == (row.text and len(row.text)) for row in mixed_rows)

    source_sizes, mixed_sizes = Counter(), Counter()
    for rows, totals in (
        (rows_by_id.values(), source_sizes),
        (mixed_rows, mixed_sizes),
    ):
        for row in rows:
            totals[row.source] += len(words_of(row.text))
    # "b" hits the three-epoch cap before its one-third share, so the others split the rest 1:3.
    remaining_budget = source_sizes.total() - 3 * source_sizes["b"]
    expected = {
        "a": remaining_budget / 4,
        "b": 3 * source_sizes["b"],
        None: 3 * remaining_budget / 4,
    }
    assert dict(mixed_sizes) == pytest.approx(expected, abs=0.5)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus_folder(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
