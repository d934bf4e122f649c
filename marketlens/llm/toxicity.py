"""Toxicity severity scoring with ordinal regression on bag-of-words features.

Grade 0 is clean and higher grades are more severe. Spark selects the words associated with toxic
examples, the model is fitted on a bounded sample, and scoring is a single pass with no shuffle.
Stems are separate features, so an insult is recognised in forms absent from the labelled examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from marketlens.llm import ordinal
from marketlens.llm.arrays import KeyIndex, Ragged
from marketlens.llm.documents import sanitized_text
from marketlens.llm.memory import releasing_memory
from marketlens.llm.text import slice_texts, tokenize_with_stems
from marketlens.sources.folders import checkpoint_df

# Cap term frequency so that repeating a harmless word can't make a text score as toxic.
_MAX_COUNT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training data collected to the driver, and the L1 penalty on the weights."""

    max_examples: int = 20_000
    max_words: int = 2_000
    penalty: float = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for hashed ``words`` and ``thresholds`` between adjacent ``grades``."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Add or replace ``expected_severity``, ``toxic_probability`` and ``is_toxic``.

        A text is toxic if its probability of a grade above 0 is at least ``cutoff``. Null text is
        scored as empty text. Each row is scored independently, regardless of its id.
        """
        score = _VocabularyExpressions(self.words).total(sanitized_text(), self.weights)
        grade_steps = np.diff(self.grades).tolist()
        probs_above = [
            1 / (1 + exp(threshold - score)) for threshold in self.thresholds.tolist()
        ]
        min_grade = float(self.grades[0])
        toxic_prob = (
            probs_above[0]
            if probs_above and not min_grade
            else lit(float(min_grade > 0))
        )
        expected_severity = sum(
            (step * prob for step, prob in zip(grade_steps, probs_above)),
            lit(min_grade),
        )
        scored = docs.withColumns(
            {"expected_severity": expected_severity, "toxic_probability": toxic_prob}
        )
        return scored.withColumn("is_toxic", col("toxic_probability") >= cutoff)

    def keep_clean(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Filter out toxic rows, returning only the input columns."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"), cutoff)
        return scored.where(~col("is_toxic")).select("row.*")


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``labels``, which map a ``doc_id`` to a non-negative integer ``grade``.

    Labels with nulls or no matching document are skipped, and duplicates count once. With fewer than
    two distinct grades the model is constant: it predicts the only grade, or 0 if there is none.
    """
    return _fit_model(*_collect_examples(docs, labels, config), config)


def train_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    num_levels: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Like ``train``, but for labels with only a binary ``toxic`` flag.

    A binary model first ranks the toxic examples by how much abusive vocabulary they contain. They
    are then binned into ``num_levels`` equal-sized grades, from mild to severe, to fit the final model.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("int").alias("grade"))
    words, examples, grades = _collect_examples(docs, binary_labels, config)
    binary_model = _fit_model(words, examples, grades, config)
    if len(binary_model.grades) < 2:
        return binary_model
    scores = examples.sums(binary_model.weights[examples.values])
    bin_edges = np.quantile(scores[grades > 0], np.arange(1, num_levels) / num_levels)
    return _fit_model(
        words, examples, (grades > 0) * (1 + np.searchsorted(bin_edges, scores)), config
    )


def _fit_model(
    words: np.ndarray, examples: Ragged, grades: np.ndarray, config: TrainingConfig
) -> SeverityModel:
    levels, ranks = np.unique(grades if len(grades) else [0], return_inverse=True)
    if len(levels) < 2:
        return SeverityModel(words, np.zeros(len(words)), levels, np.zeros(0))
    weights, thresholds = ordinal.fit(examples, ranks, len(words), config.penalty)
    return SeverityModel(words, weights, levels, thresholds)


def _collect_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Collect the selected vocabulary, each sampled example's vocabulary indices and the grades."""

    @arrow_udf("array<long>")
    @releasing_memory
    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = (
            tokenize_with_stems(texts[row_slice]).as_sets(_MAX_COUNT)
            for row_slice in slice_texts(texts)
        )
        return pa.concat_arrays([chunk.to_arrow() for chunk in chunks])

    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        config.max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = checkpoint_df(
        labelled_docs.select(
            "grade", tokenize(sanitized_text()).alias("words")
        ).distinct()
    )
    words = _select_predictive_words(examples, config.max_words)
    word_indices = _VocabularyExpressions(words).numbers(col("words")).alias("held")
    encoded = examples.select(
        "grade", word_indices, xxhash64("words", "grade").alias("order")
    )
    collected = encoded.toArrow().sort_by("order")
    return words, Ragged.from_arrow(collected["held"]), collected["grade"].to_numpy()


def _select_predictive_words(examples: DataFrame, max_words: int) -> np.ndarray:
    """Return the sorted hashes of the words most significantly associated with above-average grades."""
    (mean_grade,) = examples.agg(avg("grade")).first()
    significance = F.sum(col("grade") - (mean_grade or 0)) / sqrt(count("*") + 1)
    top_words = (
        examples.select("grade", explode("words").alias("word"))
        .groupBy("word")
        .agg(significance.alias("significance"))
        .where(col("significance") > 0)
        .orderBy(desc("significance"), "word")
        .limit(max_words)
    )
    return np.sort(top_words.toArrow()["word"].to_numpy())


class _VocabularyExpressions:
    """Column expressions that look words up in a model's vocabulary."""

    def __init__(self, hashes: np.ndarray):
        self._index = KeyIndex(hashes)

    def _held(self, words: Ragged) -> Ragged:
        positions, indices = self._index.find(words.values.view(np.int64))
        return Ragged(
            indices.astype(np.int32), np.diff(np.searchsorted(positions, words.offsets))
        )

    def numbers(self, words: Column) -> Column:
        """Map an array of word hashes to vocabulary indices, dropping out-of-vocabulary words."""

        @arrow_udf("array<int>")
        @releasing_memory
        def lookup_indices(word_lists: pa.Array) -> pa.Array:
            return self._held(Ragged.from_arrow(word_lists)).to_arrow()

        return lookup_indices(words)

    def total(self, text: Column, weights: np.ndarray) -> Column:
        """Sum the weights of a text's words."""

        @arrow_udf("double")
        @releasing_memory
        def total_weight(texts: pa.Array) -> pa.Array:
            word_indices = (
                self._held(tokenize_with_stems(texts[row_slice]))
                for row_slice in slice_texts(texts)
            )
            chunks = (chunk.as_sets(_MAX_COUNT) for chunk in word_indices)
            return pa.array(
                np.concatenate([chunk.sums(weights[chunk.values]) for chunk in chunks])
            )

        return total_weight(text)
