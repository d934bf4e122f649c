"""Filter toxic, duplicate and contaminated documents, redact secrets, and tokenize the rest.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. All but the
last preserve the document schema. ``data_dir`` holds the ``documents`` and ``labels`` for training
and the ``benchmark`` for decontamination. Null and empty texts pass through and yield no tokens.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from marketlens.llm import bpe, decontamination, jaccard, secret_scan, toxicity
from marketlens.llm.documents import deduplicate_by_id, exclude_documents
from marketlens.llm.plans import load_default_ranks
from marketlens.llm.starter_findings import generate_synthetic_findings
from marketlens.llm.tables import read_benchmark, read_documents, read_labels
from marketlens.session import build_session
from marketlens.sources.folders import RunFolder, get_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows that are more likely to be clean than to have any toxicity grade."""
    model = toxicity.train_from_flags(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return model.keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last
    is kept.
    """
    deduped_df = deduplicate_by_id(docs)
    components = jaccard.find_similarity_components(deduped_df)
    return exclude_documents(
        deduped_df, components.where(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that are contaminated with a benchmark item."""
    return decontamination.decontaminate(docs, read_benchmark(spark, data_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    model = secret_scan.train(generate_synthetic_findings(spark))
    scanned_df = secret_scan.scan(
        docs.select(struct("*").alias("doc"), "text", "source"), model
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("doc.n_chars"))
    redacted_doc = (
        col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return scanned_df.select(redacted_doc.alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids``, ``n_tokens`` and the SHA-256 of its decoded text."""
    ranks = load_default_ranks()
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        *("doc_id", "ids"),
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.

    Each result is written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.
    Each checkpoint is deleted once the next one is complete; the final one is kept.
    """
    docs = read_documents(spark, data_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = RunFolder(spark, get_checkpoint_dir(spark), "corpus")
        docs = folder.save(name, stage(spark, docs, data_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline and save the token ids."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder of tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
