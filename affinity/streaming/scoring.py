"""Rating predictions for a stream of user-business pairs."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators.factors import FactorModel
from affinity.operators.neighbours import NeighbourModel
from affinity.sources.versioned import AppendTable
from affinity.streaming.job import StreamJob


class ScoringStream(StreamJob):
    """Appends ``(user_id, business_id, prediction)`` for every arriving pair, from a model that is built once."""

    def __init__(
        self, spark: SparkSession, path: str, model: NeighbourModel | FactorModel
    ):
        super().__init__(path)
        schema = "user_id string, business_id string, prediction double"
        self._table = AppendTable(spark, f"{path}/predictions", schema, expire=True)
        self._model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "business_id")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(self._model.predict(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def expired_paths(self) -> list[str]:
        return self._table.expired_paths()
