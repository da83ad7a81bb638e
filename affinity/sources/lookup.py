"""An append-only Parquet table where looking up a few keys reads only a few pages, regardless of table size.

Each batch is range-partitioned by key hash into files of bounded size, with an index of each file's min and max hash.
A hot key spans multiple files, so it does not inflate the files of other keys. Directories are compacted as they
accumulate, which keeps both the directory count and write amplification logarithmic.

Each file is sorted by the key hash and stores it as a column. Small lookups push their hashes down to the scan, where
Parquet's page index prunes all but about one page per key. Large lookups read the matching files in full.

Each batch is committed by publishing a manifest that lists the table's directories, and nothing is ever overwritten.
Batch ids must be consecutive from 0, and a single writer is assumed.
"""

import json
import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from affinity.functions.expressions import named
from affinity.plans.filesystem import hadoop_path, glob_names, publish_text, read_text
from affinity.plans.limits import LOOKUP_KEYS, LOOKUP_ROWS
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table

# A directory is compacted with all newer ones once they hold this many times its row count.
_COMPACTION_GROWTH_FACTOR = 3

_FILE_RANGES_SCHEMA = "file string, first bigint, last bigint"

_HASH_COLUMN = "_key_hash"
_PAGE_ROWS = 1_000

# Dictionary encoding is disabled because reading any one page would require reading the whole dictionary.
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": _PAGE_ROWS,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}

# For IN lists of more than ten values, Parquet prunes pages using only the list's min and max.
_MAX_IN_LIST_HASHES = 8


class _ManifestEntry(NamedTuple):
    """A data directory's name, an upper bound on its row count, and the number of files it was partitioned into."""

    name: str
    rows: int
    files: int


class LookupTable:
    """A table indexed by the ``key`` column. If ``summed`` names a column, it is summed to give one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        summed: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key, self._summed = key, summed
        self._made: set[str] = set()

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        names = glob_names(self._spark, f"{self._path}/{_manifest_file_name('*')}")
        return (
            max(
                (
                    int(name.removeprefix("manifest-").removesuffix(".json"))
                    for name in names
                ),
                default=-1,
            )
            + 1
        )

    def append(self, rows: Table, batch_id: int) -> None:
        """Append a batch unless it is already committed, then delete unreferenced paths written by this instance."""
        if batch_id < self.next_batch():
            return
        entries = self._folders(batch_id)
        if rows.rows:
            num_retained = self._unmerged(entries, rows.rows)
            entries = [
                *entries[:num_retained],
                self._write(rows, entries[num_retained:], batch_id),
            ]
        publish_text(
            self._spark,
            f"{self._path}/{_manifest_file_name(batch_id)}",
            json.dumps([entry._asdict() for entry in entries]),
        )
        self._made.add(_manifest_file_name(batch_id))
        for name in self._made - self._in_use(batch_id):
            filesystem, expired_path = hadoop_path(
                self._spark.sparkContext, f"{self._path}/{name}"
            )
            filesystem.delete(expired_path, True)
            self._made.remove(name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._totals(
            self._scan(
                [f"{entry.name}/rows" for entry in self._folders(self.next_batch())]
            )
        )

    def look_up(self, keys: Table, before: int) -> DataFrame:
        """Return the rows matching ``keys`` as they were prior to batch ``before``.

        ``before`` must be the next batch id, or the last one if that batch is being replayed.
        """
        distinct_keys = keys.derive(keys.df.select(self._key).distinct())
        entries = self._folders(before)
        single_file_dirs = [
            f"{entry.name}/rows" for entry in entries if entry.files == 1
        ]
        paths = single_file_dirs + self._files_with(
            distinct_keys, [entry for entry in entries if entry.files > 1]
        )
        candidates_df = self._scan(paths, self._pages_with(distinct_keys, entries))
        return self._totals(
            skew_join(candidates_df, distinct_keys, [self._key], "left_semi").select(
                self._schema.names
            )
        )

    def expired_paths(self) -> list[str]:
        """List paths that no reader or replay needs: superseded directories, old manifests and uncommitted writes.

        These are left over from earlier runs, since a writer deletes only its own output. They are safe to delete at
        any time, even while a job is running.
        """
        last = self.next_batch() - 1
        names = set(
            glob_names(self._spark, f"{self._path}/{{batch,manifest}}-[0-9]*")
        ) - self._in_use(last)
        return sorted(
            f"{self._path}/{name}"
            for name in names
            if int(name.replace(".", "-").split("-")[1]) <= last
        )

    def _folders(self, before: int) -> list[_ManifestEntry]:
        manifest = (
            json.loads(
                read_text(
                    self._spark, f"{self._path}/{_manifest_file_name(before - 1)}"
                )
            )
            if before > 0
            else []
        )
        return [_ManifestEntry(**entry) for entry in manifest]

    def _in_use(self, last: int) -> set[str]:
        entries = self._folders(last) + self._folders(last + 1)
        return {
            _manifest_file_name(last - 1),
            _manifest_file_name(last),
            *(entry.name for entry in entries),
        }

    def _unmerged(self, entries: list[_ManifestEntry], num_added_rows: int) -> int:
        """Return how many of the oldest directories skip compaction. Those that fit in one file are always merged."""
        for index, entry in enumerate(entries):
            num_newer_rows = num_added_rows + sum(
                newer.rows for newer in entries[index + 1 :]
            )
            if (
                num_newer_rows >= _COMPACTION_GROWTH_FACTOR * entry.rows
                or entry.rows + num_newer_rows <= LOOKUP_ROWS.of(self._spark)
            ):
                return index
        return len(entries)

    def _write(
        self, new_rows: Table, to_compact: list[_ManifestEntry], batch_id: int
    ) -> _ManifestEntry:
        num_rows = new_rows.rows + sum(entry.rows for entry in to_compact)
        entry = _ManifestEntry(
            f"batch-{batch_id}-{uuid.uuid4().hex}",
            num_rows,
            math.ceil(num_rows / LOOKUP_ROWS.of(self._spark)),
        )
        self._made.add(entry.name)
        merged_df = self._totals(
            new_rows.df.to(self._schema).union(
                self._scan([f"{old.name}/rows" for old in to_compact])
            )
        )
        sort_keys = [xxhash64(self._key), *self._schema.names]
        sorted_df = (
            merged_df.repartitionByRange(entry.files, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn(_HASH_COLUMN, sort_keys[0])
        )
        sorted_df.write.options(**_WRITE_OPTIONS).parquet(
            f"{self._path}/{entry.name}/rows"
        )
        if entry.files > 1:
            file_col = concat(lit(f"{entry.name}/rows/"), "_metadata.file_name").alias(
                "file"
            )
            ranges_df = (
                self._scan([f"{entry.name}/rows"])
                .groupBy(file_col)
                .agg(F.min(sort_keys[0]), F.max(sort_keys[0]))
            )
            ranges_df.toDF("file", "first", "last").write.parquet(
                f"{self._path}/{entry.name}/files"
            )
        return entry

    def _files_with(self, keys: Table, entries: list[_ManifestEntry]) -> list[str]:
        """Return the files whose hash range contains a key's hash, using an equi-join on the hash's leading bits."""
        if not entries:
            return []
        shift = 64 - max(entry.files for entry in entries).bit_length()
        ranges_df = self._spark.read.schema(_FILE_RANGES_SCHEMA).parquet(
            *(f"{self._path}/{entry.name}/files" for entry in entries)
        )
        buckets_df = ranges_df.selectExpr(
            "*", f"explode(sequence(first >> {shift}, last >> {shift})) AS cell"
        )
        hashes = keys.select(
            f"xxhash64({self._key}) AS hash",
            f"xxhash64({self._key}) >> {shift} AS its_cell",
        )
        matched_df = buckets_df.join(
            hashes.joinable,
            expr("cell = its_cell AND hash BETWEEN first AND last"),
            "left_semi",
        )
        return [row.file for row in matched_df.select("file").distinct().collect()]

    def _pages_with(self, keys: Table, entries: list[_ManifestEntry]) -> str:
        """Build a pushdown predicate covering ``keys``, or ``true`` if there are too many keys to prune most pages."""
        max_keys = min(
            LOOKUP_KEYS.of(self._spark),
            sum(entry.rows for entry in entries) // (2 * _PAGE_ROWS),
        )
        if not max_keys or not keys.is_small:
            return "true"
        hashes = sorted(
            row[0] for row in keys.df.select(xxhash64(self._key)).take(max_keys + 1)
        )
        # Files without the hash column are read in full.
        return (
            f"{_HASH_COLUMN} IS NULL OR {_build_hash_predicate(hashes)}"
            if len(hashes) <= max_keys
            else "true"
        )

    def _scan(self, relative_paths: list[str], condition: str = "true") -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._schema, StructField(_HASH_COLUMN, LongType())])
        )
        return (
            reader.parquet(*(f"{self._path}/{path}" for path in relative_paths))
            .where(condition)
            .drop(_HASH_COLUMN)
        )

    def _totals(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self._key).agg(F.sum(self._summed).alias(self._summed))
            if self._summed
            else rows
        )


def _build_hash_predicate(hashes: list[int]) -> str:
    """Build a binary-search SQL predicate over ascending hashes, in a form Parquet can use for page pruning."""
    if len(hashes) <= _MAX_IN_LIST_HASHES:
        return (
            f"{_HASH_COLUMN} IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )
    low = hashes[: len(hashes) // 2]
    high = hashes[len(hashes) // 2 :]
    return f"({_HASH_COLUMN} < {high[0]}L AND {_build_hash_predicate(low)} OR {_HASH_COLUMN} >= {high[0]}L AND {_build_hash_predicate(high)})"


def _manifest_file_name(batch_id: int | str) -> str:
    return f"manifest-{batch_id}.json"
