"""Entry points that run each corpus operator on full input tables, given ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
)

from marketlens.llm import (
    bpe,
    decontamination,
    jaccard,
    neighbours,
    repeats,
    resampling,
    secret_scan,
    surrogates,
    toxicity,
)
from marketlens.llm.starter_findings import generate_synthetic_findings
from marketlens.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from marketlens.operators.skew import broadcast_if_small

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# This key is public, so use it only for demos.
DEMO_KEY = "marketlens trial key"


def load_default_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_ranks(os.path.join(vocab_dir, VOCABULARY_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, and report the item with the highest coverage."""
    docs = read_documents(spark, data_dir)
    items = read_benchmark(spark, data_dir)
    return decontamination.detect_contamination(docs, items)


def personal_data_surrogates(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Replace the personal data in each document with surrogates and count the replacements."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is classified as toxic."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.train_from_flags(docs, read_labels(spark, data_dir)).score(docs)
    return scored.select("doc_id", "expected_severity", "toxic_probability", "is_toxic")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what deduplicating substrings of 200 bytes or more removes from each document."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, at the rate that label occurs."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    is_high_quality = col("quality") == 1
    target_ids = broadcast_if_small(labels.where(is_high_quality).select("doc_id"))
    (fraction,) = labels.agg(
        coalesce(avg(is_high_quality.cast("int")), lit(1.0))
    ).first()
    return resampling.resample(
        docs, docs.join(target_ids, "doc_id", "left_semi"), fraction
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from each document and report the forest's vote on each candidate."""
    forest = secret_scan.train(generate_synthetic_findings(spark))
    scanned = secret_scan.scan(read_documents(spark, data_dir), forest)
    return scanned.select("doc_id", "text", "n_candidates", "n_secrets", "votes")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.find_similarity_components(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks = load_default_ranks()
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
