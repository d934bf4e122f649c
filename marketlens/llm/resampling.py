"""Importance resampling (DSIR) for selecting documents that resemble a target corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). One
hashed unigram and bigram model is fitted to the target and another to the raw corpus. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample without replacement. Tokens keep their case and
punctuation, since all-caps text and stray symbols are signals of low quality.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ln, shiftrightunsigned, xxhash64

from marketlens.llm.arrays import Ragged
from marketlens.llm.documents import select_unique_texts
from marketlens.llm.text import hash_shingles, split_batches, tokenize_whitespace
from marketlens.operators.ranking import add_row_number
from marketlens.sources.folders import checkpoint_df

NUM_BUCKETS = 10_000


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    num_buckets: int = NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return each ``doc_id`` with its ``log_weight``, sampling ``rank`` and ``selected`` flag.

    Exactly ``fraction`` of the documents are selected, rounded to the nearest integer count. Both
    models are fitted without sampling or truncation. A null or empty text has a log weight of 0, as
    does every text if the target is empty. Rows with a null id are dropped, duplicate ids are
    deduplicated to their maximum text, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    weighted = checkpoint_df(compute_importance_weights(docs, target, num_buckets))
    return gumbel_top_k(weighted, round(fraction * weighted.count()), seed)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words`` and ``log_weight`` (the log likelihood ratio)."""
    texts = select_unique_texts(docs)
    raw_probs = _count_features(texts, num_buckets) + 1.0
    raw_probs /= raw_probs.sum()
    # Smooth towards the raw model so that buckets missing from a small target have little effect.
    target_counts = _count_features(target, num_buckets) + num_buckets * raw_probs
    log_ratios = np.log(target_counts / target_counts.sum() / raw_probs)

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unigrams, bigrams = _hash_features(batch["text"], num_buckets)
            log_weights = unigrams.sums(log_ratios[unigrams.values]) + bigrams.sums(
                log_ratios[bigrams.values]
            )
            columns = [batch["doc_id"], unigrams.lengths, log_weights]
            yield pa.record_batch(columns, ["doc_id", "n_words", "log_weight"])

    return texts.mapInArrow(
        compute_log_weights, "doc_id long, n_words long, log_weight double"
    )


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's ``rank`` by ``log_weight`` plus Gumbel noise and mark the top k ``selected``.

    The noise is derived from a hash of ``doc_id`` and ``seed``, so task retries are deterministic.
    Ties are broken by the smaller id. Ranking uses a range-partitioned sort, so k can be any size.
    """
    hash_bits = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12)
    noise = -ln(-ln((hash_bits + 0.5) / 2.0**52))
    keyed = weighted.drop("rank", "selected").withColumn(
        "_key", col("log_weight") + noise
    )
    ranked = add_row_number(keyed, [desc("_key"), "doc_id"], "long").drop("_key")
    return ranked.withColumnRenamed("position", "rank").withColumn(
        "selected", col("rank") <= k
    )


def _hash_features(texts: pa.Array, num_buckets: int) -> list[Ragged]:
    """Return the hash bucket indices of each text's unigrams and bigrams."""
    tokens = tokenize_whitespace(texts)
    return [
        Ragged((ngrams.values % np.uint64(num_buckets)).view(np.int64), ngrams.lengths)
        for ngrams in (tokens, hash_shingles(tokens, 2))
    ]


def _count_features(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            for ngrams in _hash_features(batch["text"], num_buckets):
                counts += np.bincount(ngrams.values, minlength=num_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )
