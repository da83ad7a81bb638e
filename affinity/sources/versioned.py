"""Parquet tables versioned by batch id, so that writes are idempotent.

Batch ``n`` is stored in the directory ``batch=n`` and is committed once Spark writes its success marker. A batch
depends only on earlier batches, so replaying it after a restart writes the same rows to the same location.
A single writer is assumed.

With ``expire``, a writer deletes its own directories once neither the current nor the previous version needs them.
Output from earlier runs is never deleted here. ``expired_paths`` lists it once it is obsolete, and the storage owner
can then delete it at any time, even while a job is running.
"""

import math
from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from affinity.functions.expressions import named
from affinity.plans.filesystem import list_completed_dirs, hadoop_path
from affinity.plans.stored import store

_COMPACTION_FAN_IN = 8


class BatchFolders:
    """Manages the ``batch=<id>`` partition directories of a table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: set[int] = set()

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch ids less than ``before``, in ascending order."""
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in list_completed_dirs(self.spark, f"{self.path}/batch=*")
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        writer = rows.to(StructType.fromDDL(self.schema)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
        self._written.add(batch_id)

    def expire(self, retained_ids: Container[int]) -> None:
        """Delete the batches written by this instance, except ``retained_ids``. Batches from earlier runs are kept."""
        for batch_id in [
            batch_id for batch_id in self._written if batch_id not in retained_ids
        ]:
            filesystem, batch_dir = hadoop_path(
                self.spark.sparkContext, f"{self.path}/batch={batch_id}"
            )
            filesystem.delete(batch_dir, True)
            self._written.remove(batch_id)

    def expired_paths(
        self, get_retained_ids: Callable[[int], Container[int]]
    ) -> list[str]:
        """List the committed batch directories, from any run, that are not retained as of the latest batch."""
        batch_ids = self.batches()
        return [
            f"{self.path}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id not in get_retained_ids(batch_ids[-1])
        ]

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in StructType.fromDDL(schema)
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )


class AppendTable:
    """An append-only table written in batches, with tiered compaction.

    Every eighth batch is compacted with the previous seven, every 64th with the previous 63, and so on. Readers
    therefore open only a few directories, and each row is rewritten only a few times. Batch ids must be consecutive
    from 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, expire: bool = False
    ):
        self._log = BatchFolders(spark, path, schema)
        self._expire = expire

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self._log.batches(), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        previous_ids = _folders_before(batch_id)
        if to_compact := [
            dir_id
            for dir_id in previous_ids
            if dir_id > batch_id - _count_batches_in_folder(batch_id)
        ]:
            rows = rows.to(StructType.fromDDL(self._log.schema)).union(
                self._log.scan(to_compact).drop("batch")
            )
        self._log.write(rows, batch_id)
        if self._expire:
            self._log.expire(self._needed(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version of the table, or the version prior to batch ``before``."""
        before = self.next_batch() if before is None else before
        return self._log.scan(_folders_before(before)).drop("batch")

    def expired_paths(self) -> list[str]:
        """List the directories superseded by compaction."""
        return self._log.expired_paths(self._needed)

    def _needed(self, last_batch_id: int) -> Container[int]:
        return [*_folders_before(last_batch_id), last_batch_id]


def _count_batches_in_folder(batch_id: int) -> int:
    num_batches = 1
    while (batch_id + 1) % (num_batches * _COMPACTION_FAN_IN) == 0:
        num_batches *= _COMPACTION_FAN_IN
    return num_batches


def _folders_before(batch_id: int) -> list[int]:
    """Return the ids of the directories that together contain each batch before ``batch_id`` exactly once."""
    dir_ids, dir_id = [], batch_id - 1
    while dir_id >= 0:
        dir_ids.append(dir_id)
        dir_id -= _count_batches_in_folder(dir_id)
    return dir_ids


class KeyedTable:
    """A table with one row per key, updated by upserts.

    Each batch stores only the changed rows, except for a full snapshot every ``snapshot_every`` batches. Reads start
    from the latest snapshot. Batch ids must be consecutive from 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        expire: bool = False,
    ):
        self._log = BatchFolders(spark, path, schema)
        self._expire = expire
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self._log.batches(), default=-1) + 1

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the given rows, which must have distinct keys."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            updates_df = store(updates_df).df
            updates_df = (
                self.read(before=batch_id)
                .join(updates_df, self._keys, "left_anti")
                .unionByName(updates_df)
            )
        self._log.write(updates_df, batch_id)
        if self._expire:
            self._log.expire(self._needed(batch_id))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current version of the table, or the version prior to batch ``before``."""
        batch_ids = self._log.batches(before)
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % self._snapshot_every == 0
            ),
            default=0,
        )
        batch_ids = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        df = self._log.scan(batch_ids)
        if len(batch_ids) > 1:
            df = (
                df.groupBy(*self._keys)
                .agg(*named(latest="max_by(struct(*), batch)"))
                .select("latest.*")
            )
        return df.drop("batch")

    def expired_paths(self) -> list[str]:
        """List the directories superseded by a snapshot."""
        return self._log.expired_paths(self._needed)

    def _needed(self, last_batch_id: int) -> Container[int]:
        return range(
            (last_batch_id - 1) // self._snapshot_every * self._snapshot_every,
            last_batch_id + 1,
        )
