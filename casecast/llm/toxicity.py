"""Multi-label toxicity scoring with a chain of linear classifiers.

Categories are correlated, so each classifier in the chain uses the text and the probabilities of
all preceding categories as features (Read et al., 2011). Training uses out-of-fold probabilities:
a classifier trained on in-sample probabilities would give them more weight than they warrant at
inference time.

The chain is fitted on a bounded sample of labelled documents and scores the full text of every
document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecast.llm.logistic import fit_logistic, sigmoid
from casecast.llm.terms import to_list_array, distinct_terms, compute_term_strengths
from casecast.llm.words import WordBatch, apply_text_udf, hash_ngrams
from casecast.operators.skew import lookup_join, get_shuffle_partitions
from casecast.sources.store import load_table, save_table
from casecast.workspace import materialize, scratch_scope

_CATEGORY_MODEL_SCHEMA = (
    "place int, category string, terms array<long>, weights array<double>, "
    "earlier array<double>, intercept double"
)
_NO_FOLD = -1
_SHINGLE_WORDS = 5
_ZERO_PROBABILITY_LOGIT = -30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Each classifier
    uses the ``max_terms`` most discriminative terms for its category whose G statistic is at least
    ``min_evidence``; the default corresponds to p = 0.001. ``ridge`` is the L2 penalty.
    """

    max_examples: int = 20_000
    n_folds: int = 3
    max_terms: int = 2_000
    min_evidence: float = 10.83
    ridge: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category, with one weight per term and per preceding category."""

    category: str
    terms: list[int]
    weights: list[float]
    earlier: list[float]
    intercept: float

    def probabilities(
        self,
        row_indices: np.ndarray,
        terms: np.ndarray,
        strengths: np.ndarray,
        previous_probs: np.ndarray,
    ) -> np.ndarray:
        """Return one probability per row of ``previous_probs``, given sparse term strengths."""
        term_indices = pd.Index(self.terms, dtype=np.int64).get_indexer(terms)
        weights = np.append(self.weights, 0.0)[term_indices]
        text_logits = np.bincount(row_indices, weights * strengths, len(previous_probs))
        return sigmoid(text_logits + previous_probs @ self.earlier + self.intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted per-category classifiers, in prediction order."""

    links: tuple[CategoryModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> ClassifierChain:
        """Fit a chain on ``labels``, which has ``doc_id`` and one 0/1 column per category.

        A null label excludes the document from that category, and duplicate labels resolve to the
        maximum. Labels with no matching document are ignored. Exact and near duplicates with the
        same labels count once. A category with no labels is never predicted.
        """
        if not categories or config.n_folds < 2:
            raise ValueError("a chain needs at least one category and two folds")
        with scratch_scope(docs.sparkSession):
            sample = _sample_training_examples(docs, labels, categories, config)
            term_scales = _select_discriminative_terms(sample, len(categories), config)
            vocabulary = np.unique(
                [term for terms in term_scales.values() for term in terms]
            )
            examples, links = (
                _vectorize_examples(sample, vocabulary.astype(np.int64)),
                [],
            )
            for category_index, category in enumerate(categories):
                folds = range(
                    config.n_folds if category_index + 1 < len(categories) else 0
                )
                scales = {
                    fold: term_scales[category_index, fold]
                    for fold in (_NO_FOLD, *folds)
                }
                link, *fold_links = _fit_links(
                    examples, category_index, category, scales, config.ridge
                )
                links.append(link)
                if fold_links:
                    examples = _add_out_of_fold_probability(examples, fold_links)
        return cls(tuple(links))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        """Load the chain most recently saved at ``path``."""
        return cls(
            tuple(
                CategoryModel(*row[1:])
                for row in sorted(load_table(spark, path).collect())
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain as a table with one row per classifier."""
        rows = [
            {"place": index, **asdict(link)} for index, link in enumerate(self.links)
        ]
        save_table(spark.createDataFrame(rows, _CATEGORY_MODEL_SCHEMA), path)

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return an array column of per-category probabilities. Null text is treated as empty."""
        return apply_text_udf(partial(_predict, self.links), "array<double>", text)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``toxic``, ``toxicity`` and a ``categories`` map for each input row.

        The last category is the overall label: ``toxicity`` is its probability, and a document is
        ``toxic`` at or above ``threshold``. Each row is scored on its text alone, so null ids and
        duplicate rows need no special handling. Empty text scores like text with no known terms.
        """
        scored = docs.select("doc_id", self.probabilities().alias("found"))
        toxicity = F.element_at("found", -1)
        category_names = F.lit([link.category for link in self.links])
        return scored.select(
            "doc_id",
            (toxicity >= threshold).alias("toxic"),
            toxicity.alias("toxicity"),
            F.map_from_arrays(category_names, "found").alias("categories"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that ``score`` does not flag as toxic."""
        return docs.where(F.element_at(self.probabilities(), -1) < threshold)


def _predict(links: Sequence[CategoryModel], texts: pa.Array) -> pa.Array:
    vocabulary = np.unique([term for link in links for term in link.terms]).astype(
        np.int64
    )
    row_indices, term_indices, strengths = compute_term_strengths(texts, vocabulary)
    probs = np.zeros((len(texts), len(links)))
    for index, link in enumerate(links):
        probs[:, index] = link.probabilities(
            row_indices, vocabulary[term_indices], strengths, probs[:, :index]
        )
    return to_list_array(len(texts), np.arange(probs.size) // len(links), probs.ravel())


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample rows of ``text``, ``labels`` and ``fold``. Near duplicates always share a fold."""
    label_array = F.array(*[F.max(F.col(name).cast("boolean")) for name in categories])
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = matched_labels.groupBy("doc_id").agg(label_array.alias("labels"))
    sampled = sampled.orderBy(F.xxhash64(F.lit(config.seed), "doc_id")).limit(
        config.max_examples
    )
    texts = lookup_join(
        docs.select("doc_id", "text"),
        materialize(sampled),
        ["doc_id"],
        ["text"],
        "inner",
    )

    dedup_key = F.coalesce(apply_text_udf(_compute_minhash, "long"), F.xxhash64("text"))
    deduplicated = (
        texts.withColumn("family", dedup_key)
        .groupBy("family", "labels")
        .agg(F.min(F.struct("doc_id", "text"))["text"].alias("text"))
    )
    repartitioned = deduplicated.repartition(
        get_shuffle_partitions(docs.sparkSession), "family"
    )
    fold = F.pmod(F.xxhash64("family"), F.lit(config.n_folds)).alias("fold")
    return materialize(repartitioned.select("family", "text", "labels", fold), "sample")


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text, which near duplicates are likely to share.

    The result is null for texts shorter than one shingle.
    """
    words = WordBatch.of(texts)
    row_indices = words.rows()
    starts, hashes = hash_ngrams(words.hashes(), row_indices, _SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, row_indices[starts], hashes.view(np.int64))
    return pa.array(min_hashes, mask=words.counts() < _SHINGLE_WORDS)


def _select_discriminative_terms(
    sample: DataFrame, n_categories: int, config: TrainingConfig
) -> dict[tuple[int, int], dict[int, float]]:
    """Return the selected terms and their feature scales for each category and holdout fold.

    The scale grows with the log ratio of a term's rates in positive and negative examples (Wang and
    Manning, 2012) and with its rate in positive examples, so frequent, discriminative terms are
    regularized less. Selection excludes the holdout fold to avoid leaking its labels into the
    out-of-fold probabilities.
    """
    tasks = [
        (category_index, fold)
        for category_index in range(n_categories)
        for fold in range(_NO_FOLD, config.n_folds)
    ]
    label_counts = F.array(
        *[
            F.struct(
                F.expr(f"count_if(labels[{category_index}] AND fold <> {fold})").alias(
                    "yes"
                ),
                F.expr(
                    f"count_if(NOT labels[{category_index}] AND fold <> {fold})"
                ).alias("no"),
            )
            for category_index, fold in tasks
        ]
    )
    totals = sample.agg(label_counts).first()[0]
    terms = sample.select(
        "labels",
        "fold",
        F.explode(apply_text_udf(distinct_terms, "array<long>")).alias("term"),
    )
    term_counts = terms.groupBy("term").agg(label_counts.alias("counts"))
    term_counts = term_counts.select(
        "term", F.posexplode("counts").alias("task", "found")
    )

    n_pos = F.col("found.yes")
    n_neg = F.col("found.no")
    total_pos, total_neg = (
        F.lit(list(class_totals))[F.col("task")] for class_totals in zip(*totals)
    )
    gain = (
        _entropy(total_pos, total_neg)
        - _entropy(n_pos, n_neg)
        - _entropy(total_pos - n_pos, total_neg - n_neg)
    )
    pos_rate = (n_pos + 0.5) / (total_pos + 1)
    neg_rate = (n_neg + 0.5) / (total_neg + 1)
    scale = F.log(pos_rate / neg_rate) * F.sqrt(pos_rate)
    scored = term_counts.where(n_pos > 1).select(
        "task", "term", scale.alias("scale"), (2 * gain).alias("g")
    )
    significant = scored.where(
        (F.col("scale") > 0) & (F.col("g") >= config.min_evidence)
    )
    rank = F.row_number().over(Window.partitionBy("task").orderBy(F.desc("g"), "term"))
    top_terms = significant.withColumn("rank", rank).where(
        F.col("rank") <= config.max_terms
    )

    term_scales = {task: {} for task in tasks}
    for row in top_terms.collect():
        term_scales[tasks[row.task]][row.term] = row.scale
    return term_scales


def _entropy(n_pos: Column, n_neg: Column) -> Column:
    """Return the binary entropy of the label counts, multiplied by the total count."""
    total_term, *class_terms = (
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (n_pos + n_neg, n_pos, n_neg)
    )
    return total_term - class_terms[0] - class_terms[1]


def _vectorize_examples(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Encode each example as ``terms`` and ``strengths``, with an empty ``earlier`` array."""

    def encode(texts: pa.Array) -> pa.Array:
        row_indices, term_indices, strengths = compute_term_strengths(texts, vocabulary)
        list_arrays = [
            to_list_array(len(texts), row_indices, values)
            for values in (vocabulary[term_indices], strengths)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "strengths"])

    encoded = sample.withColumn(
        "found", apply_text_udf(encode, "terms array<long>, strengths array<double>")
    )
    previous_probs = F.array().cast("array<double>").alias("earlier")
    return materialize(
        encoded.select("family", "labels", "fold", "found.*", previous_probs),
        "examples",
    )


def _fit_links(
    examples: DataFrame,
    place: int,
    category: str,
    scales: dict[int, dict[int, float]],
    ridge: float,
) -> list[CategoryModel]:
    """Fit one model for the category per holdout fold in ``scales``, each in a separate task."""

    def fit_fold(group: pa.Table) -> pa.Table:
        holdout_fold = group["held_out"][0].as_py()
        terms = pd.Series(scales[holdout_fold], dtype=float).sort_index()
        group = group.sort_by("order").combine_chunks().to_batches()[0]
        scale = terms.to_numpy()
        columns = terms.index.get_indexer(group["terms"].flatten().to_numpy())
        is_selected = columns >= 0

        # Feature column order: terms, preceding categories, intercept.
        previous_probs = (
            group["earlier"].flatten().to_numpy().reshape(len(group), place)
        )
        dense = np.column_stack([previous_probs, np.ones(len(group))])
        dense_rows, dense_columns = np.indices(dense.shape)
        weights = fit_logistic(
            np.append(
                group["terms"].value_parent_indices().to_numpy()[is_selected],
                dense_rows,
            ),
            np.append(columns[is_selected], len(terms) + dense_columns),
            np.append(
                group["strengths"].flatten().to_numpy()[is_selected]
                * scale[columns[is_selected]],
                dense,
            ),
            group["label"].to_numpy(zero_copy_only=False),
            ridge,
        )
        weights[: len(terms)] *= scale
        return pa.table({"held_out": [holdout_fold], "weights": [weights]})

    labelled = examples.withColumns(
        {"label": F.col("labels")[place], "order": F.xxhash64("family", "labels")}
    )
    labelled = labelled.withColumn("held_out", F.explode(F.lit(list(scales))))
    fold_groups = labelled.where("label IS NOT NULL AND fold <> held_out").groupBy(
        "held_out"
    )
    weights_by_fold = dict(
        fold_groups.applyInArrow(
            fit_fold, "held_out long, weights array<double>"
        ).collect()
    )
    links = []
    for fold, terms in scales.items():
        *weights, intercept = weights_by_fold.get(
            fold, [0.0] * place + [_ZERO_PROBABILITY_LOGIT]
        )
        links.append(
            CategoryModel(
                category,
                sorted(terms),
                weights[: len(terms)],
                weights[len(terms) :],
                intercept,
            )
        )
    return links


def _add_out_of_fold_probability(
    examples: DataFrame, links: Sequence[CategoryModel]
) -> DataFrame:
    """Append each example's out-of-fold probability to its ``earlier`` array."""

    def predict(
        folds: pa.Array, terms: pa.Array, strengths: pa.Array, earlier: pa.Array
    ) -> pa.Array:
        sparse_features = [
            array.to_numpy()
            for array in (
                terms.value_parent_indices(),
                terms.flatten(),
                strengths.flatten(),
            )
        ]
        previous_probs = (
            earlier.flatten().to_numpy().reshape(len(folds), len(links[0].earlier))
        )
        probs_by_fold = np.array(
            [link.probabilities(*sparse_features, previous_probs) for link in links]
        )
        return pa.array(probs_by_fold[folds.to_numpy(), np.arange(len(folds))])

    out_of_fold_prob = F.arrow_udf(predict, "double")(
        "fold", "terms", "strengths", "earlier"
    )
    return materialize(
        examples.withColumn("earlier", F.array_append("earlier", out_of_fold_prob)),
        "examples",
    )
