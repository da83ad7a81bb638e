"""The review site's Parquet tables. Each is a single file or a directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from affinity.plans.workspace import new_path

_ARCHIVED_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id string, business_id string, stars double, useful bigint, text string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "businesses": "business_id string, state string, name string, city string",
    "interactions": "user_id string, business_id string",
    "ratings": "user_id string, business_id string, stars double",
    "test_pairs": "user_id string, business_id string, stars double",
    "bundles": "bundle_id bigint, business_ids array<string>",
    "review_lines": _ARCHIVED_LINES_SCHEMA,
    "business_lines": _ARCHIVED_LINES_SCHEMA,
    "interaction_lines": _ARCHIVED_LINES_SCHEMA,
    "rating_lines": _ARCHIVED_LINES_SCHEMA,
    "test_lines": _ARCHIVED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` bytes per micro-batch."""
    # The file stream source accepts a single file only if the path is a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def restore_delivery(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write the raw lines archived in a ``*_lines`` table back to text files verbatim and return their directory."""
    path = new_path(spark, name)
    read_table(spark, data_dir, name).select("file_name", "line").write.partitionBy(
        "file_name"
    ).text(path)
    return path
