"""Corpus table schemas and shared helpers for identifying, sampling and filtering documents."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, xxhash64

from affinity.plans.stored import Table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel that sorts documents with a null id last.
MAX_DOC_ID = 2**63 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for this session, unless a limit is already configured.

    Spark's 64 MB default suits narrow rows. Text rows reach it, and a task holds several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8_000_000)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_batches`` to actions run inside the context, then restore the session configuration."""
    was_set = spark.conf.get(_BATCH_BYTES_CONF, None) is not None
    use_small_batches(spark)
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(_BATCH_BYTES_CONF)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies a document even if ids are duplicated or null.

    Struct equality is null-safe for fields, so the key works in a plain equi-join.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of length. Pass struct elements as dictionaries."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def pack_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so the extra ``columns`` cannot cause name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def exclude_documents(docs: DataFrame, keys: Table) -> DataFrame:
    """Drop documents whose ``document_key`` is in the ``key`` column. Texts are not shuffled if ``keys`` is small."""
    return (
        pack_row_struct(docs, key=document_key())
        .join(keys.joinable, "key", "left_anti")
        .select("row.*")
    )


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes. Partitioning and duplicates do not affect the sample."""
    texts_df = docs.select("text").where("text != ''")
    lowest_hashes_df = (
        texts_df.select(xxhash64("text").alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(size)
    )
    return texts_df.where(
        xxhash64("text") <= lit(lowest_hashes_df.select(F.max("hash")).first()[0])
    ).distinct()
