"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from affinity.plans.workspace import tidy


class StreamJob(ABC):
    """Incrementally maintains a result under ``path`` as rows arrive.

    Spark's checkpoint in ``<path>/checkpoint`` replays an interrupted micro-batch with the same id and rows, and
    writes to the ``sources.versioned`` tables are idempotent. Together they provide exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed on to Spark, for example ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(tidy(self.update))
        )
        writer.option("checkpointLocation", self._checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, that run before ``foreachBatch``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def expired_paths(self) -> list[str]:
        """List paths left by earlier runs that will not be read again. Each run deletes only its own output."""
