"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints at a small Hamming distance.

Fingerprints are deduplicated before the pair search, so a large group of exact duplicates costs only one row.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, lit, struct

from affinity.llm import arrays
from affinity.llm.corpus import document_key, pack_row_struct, exclude_documents
from affinity.llm.pigeonring import close_pairs
from affinity.operators.components import connected_components
from affinity.plans.skew import skew_join
from affinity.plans.stored import store
from affinity.plans.workspace import tidy

# XXH64 seed, matching Spark's built-in xxhash64.
SEED = 42

_SHINGLES_PER_BATCH = 20_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are all sequences of ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text
    with fewer words is a single shingle. Null text, or text without words, has the fingerprint 0.
    """
    return arrays.make_text_udf(partial(_fingerprints, shingle_words), "bigint")(text)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected component is
    identified by its smallest ``doc_id``, which is null only if all its ids are null. Texts without words are all
    linked. Rows are compared by text only, even when ids are duplicated. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id", "component_size"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the ``simhash_groups``, preserving all columns.

    Ties are broken by a hash of the text. If both id and hash match, one row is kept arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance).where(
        "component_size > 1"
    )
    rows_per_key = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = store(
        rows_per_key.where("NOT stays OR count > 1"), repeated="count_if(stays)"
    )
    unique_docs = exclude_documents(docs, duplicate_keys.select("key"))
    if not duplicate_keys.stats["repeated"]:
        return unique_docs
    ties = pack_row_struct(docs, key=document_key()).join(
        duplicate_keys.where("stays").joinable, "key", "left_semi"
    )
    return unique_docs.union(
        ties.groupBy("key").agg(any_value("row").alias("row")).select("row.*")
    )


@tidy
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its component's ``first`` key and ``component_size``."""
    fingerprints = store(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    min_key_nulls_last = F.min(
        struct(col("key.doc_id").isNull().alias("no_id"), "key")
    ).alias("first")
    distinct = store(
        fingerprints.df.groupBy("fingerprint").agg(
            min_key_nulls_last, count("*").alias("rows")
        )
    )

    components = connected_components(
        close_pairs(distinct.select("fingerprint"), max_distance)
    )
    linked = components.select("vertex AS fingerprint", "component")
    component_stats = (
        distinct.df.join(linked.joinable, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"), F.sum("rows").alias("rows_linked"))
    )
    linked_stats = linked.derive(
        skew_join(linked.df, store(component_stats), ["component"])
    )
    groups = distinct.df.join(linked_stats.joinable, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(first_linked, first).key AS first",
        "coalesce(rows_linked, rows) AS component_size",
    )
    members = skew_join(
        fingerprints.df,
        store(groups.where("component_size > 1")),
        ["fingerprint"],
        "left",
    )
    singleton_defaults = {
        "first": coalesce("first", "key"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return members.withColumns(singleton_defaults)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = arrays.WordBatch.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    bounds = arrays.lengths_to_bounds(shingle_counts)
    row_ids = arrays.row_indices(bounds)
    starts = np.arange(len(row_ids)) - bounds[row_ids] + words.bounds[row_ids]
    text_ends = words.bounds[row_ids + 1]

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch in (
        slice(start, start + _SHINGLES_PER_BATCH)
        for start in range(0, len(row_ids), _SHINGLES_PER_BATCH)
    ):
        hashes = _shingle_hashes(
            words.values, starts[batch], text_ends[batch], shingle_words
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts = np.flatnonzero(arrays.run_start_mask(row_ids[batch]))
        bit_counts[row_ids[batch][run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.int32
        )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _shingle_hashes(
    words: pa.Array, starts: np.ndarray, text_ends: np.ndarray, length: int
) -> np.ndarray:
    """Hash the shingle of ``length`` words at each of ``starts``, truncated at the matching ``text_ends`` offset."""
    parts = [
        words.take(pa.array(starts + offset, mask=starts + offset >= text_ends))
        for offset in range(length)
    ]
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").to_numpy(
        zero_copy_only=False
    )
    return np.array(
        [xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8"
    )
