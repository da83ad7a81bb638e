"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last return rows of their input with the same schema. Nulls, empty texts, duplicate
rows and empty tables are handled as each operator documents: the quality filter drops null and empty texts, and
near-deduplication drops duplicate rows. Very long texts are filtered, fingerprinted, scanned and redacted whole; only
packing splits them. Near-duplicates with the same id keep one row, and equal-length chunks pack deterministically.

Every stage but the secret scan lowers the session's Arrow batch size, unless one was set, and does not restore it
because its result is evaluated lazily. ``run`` and ``write_stages`` restore it on exit.

Usage: ``spark-submit corpus_pipeline.py TABLES OUT``. Rerunning the job resumes after the last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from affinity.llm.corpus import read_table, small_batches, use_small_batches
from affinity.llm.decontamination import decontaminate
from affinity.llm.quality import filter_quality
from affinity.llm.queries import packed_pieces
from affinity.llm.secret_scan import RandomnessModel, labelled_samples, redact_secrets
from affinity.llm.simhash import drop_near_duplicates
from affinity.plans.filesystem import list_completed_dirs
from affinity.plans.stored import store
from affinity.plans.workspace import scratch, tidy
from affinity.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or the outlier thresholds for their language and source."""
    use_small_batches(spark)
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    use_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction placeholder. No documents are dropped."""
    return redact_secrets(docs, RandomnessModel.train(labelled_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    use_small_batches(spark)
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir)).df
    return docs


def write_stages(
    spark: SparkSession, sf_dir: str, output_path: str
) -> dict[str, DataFrame]:
    """Like ``run``, but write each stage's result to ``<output_path>/<stage>`` and return the results by stage name.

    Completed stages are read back instead of recomputed, so an interrupted job loses at most one stage. Each attempt
    writes to its own directory, which is valid once Spark writes the success marker; nothing is ever overwritten.
    Different input tables need a different ``output_path``. Concurrent writers are not supported.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        folder = f"{output_path}/{name}"
        attempt = min(list_completed_dirs(spark, f"{folder}/attempt-*"), default=None)
        if attempt is None:
            attempt = f"attempt-{uuid.uuid4().hex}"
            with scratch(), small_batches(spark):
                writer = stage(spark, docs, sf_dir).write
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                ).parquet(f"{folder}/{attempt}")
        docs = results[name] = spark.read.parquet(f"{folder}/{attempt}")
    return results


def main() -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where each stage's result is kept")
    args = parser.parse_args()
    with session_builder("corpus pipeline").getOrCreate() as spark:
        for name, result in write_stages(spark, args.tables, args.output).items():
            print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
