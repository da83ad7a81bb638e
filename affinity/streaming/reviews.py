"""Streaming review statistics. Late-arriving rows are always counted, so there is no watermark."""

from pyspark.sql import DataFrame, SparkSession

from affinity.functions import aggregates
from affinity.functions.expressions import named
from affinity.operators.relational import drop_null_ids
from affinity.operators.reviews import (
    business_states,
    most_reviewed,
    stars_by_state,
    build_summary_row,
    with_text_length,
)
from affinity.plans.stored import store
from affinity.sources.versioned import BatchFolders, KeyedTable
from affinity.streaming.job import StreamJob

_SUMMARY_SCHEMA = (
    "useful_count bigint, five_star_count bigint, longest_characters bigint, "
    "distinct_users bigint, distinct_businesses bigint, "
    "top_user_ids array<string>, top_user_counts array<bigint>, "
    "top_business_ids array<string>, top_business_counts array<bigint>"
)


class ReviewSummaryStream(StreamJob):
    """Maintains the single-row ``reviews.review_summary`` report, refreshed on every micro-batch.

    Spark's state store holds a count per id. Counts never decrease, so each report needs only the previous report and
    the ids updated in the batch; its cost does not grow with history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = 20):
        super().__init__(path)
        self._reports = BatchFolders(spark, f"{path}/reports", _SUMMARY_SCHEMA)
        self._k = k

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keys_expr = "stack(3, 'user', user_id, 'business', business_id, 'all', '') AS (kind, id)"
        # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
        keyed_df = with_text_length(drop_null_ids(stream_df)).selectExpr(
            "*", keys_expr, "current_timestamp() AS seen_at"
        )
        return keyed_df.groupBy("kind", "id").agg(
            aggregates.review_count(),
            aggregates.useful_count(),
            aggregates.star_count(),
            aggregates.max_text_length(),
            *named(is_new="min(seen_at) = max(seen_at)"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = store(batch_df).df
        previous_df = self._reports.scan(self._reports.batches(before=batch_id)[-1:])
        totals_df = updates_df.unionByName(
            previous_df, allowMissingColumns=True
        ).selectExpr(
            "max(useful_count) AS useful_count",
            "max(five_star_count) AS five_star_count",
            "max(longest_characters) AS longest_characters",
            "coalesce(max(distinct_users), 0) + count_if(is_new AND kind = 'user') AS distinct_users",
            "coalesce(max(distinct_businesses), 0) + count_if(is_new AND kind = 'business') AS distinct_businesses",
        )
        candidates_df = most_reviewed(updates_df, self._k).drop("position")
        for kind in ("user", "business"):
            previous_top_df = previous_df.selectExpr(
                f"'{kind}'", f"inline(arrays_zip(top_{kind}_ids, top_{kind}_counts))"
            )
            candidates_df = candidates_df.union(previous_top_df)
        latest_counts_df = candidates_df.groupBy("kind", "id").agg(
            *named(review_count="max(review_count)")
        )
        summary_input_df = totals_df.unionByName(
            most_reviewed(latest_counts_df, self._k), allowMissingColumns=True
        )
        self._reports.write(build_summary_row(summary_input_df), batch_id)
        self._reports.expire([batch_id - 1, batch_id])

    def read(self) -> DataFrame:
        latest_batch_ids = self._reports.batches()[-1:]
        report_df = self._reports.scan(latest_batch_ids).drop("batch")
        if latest_batch_ids:
            return report_df
        return build_summary_row(
            report_df.select(
                "*", *named(kind="''", position="0", id="''", review_count="0L")
            )
        )

    def expired_paths(self) -> list[str]:
        return self._reports.expired_paths(
            lambda last_batch_id: [last_batch_id - 1, last_batch_id]
        )


class StateStarsStream(StreamJob):
    """Maintains ``(state, review_count, stars)``, upserted by state, using a static table of businesses.

    Each micro-batch is pre-aggregated per business before the join, which a streaming join could not do.
    """

    def __init__(self, spark: SparkSession, path: str, businesses: DataFrame):
        super().__init__(path)
        schema = "state string, review_count bigint, star_total double"
        self._table = KeyedTable(
            spark, f"{path}/states", schema, ["state"], expire=True
        )
        self._states = store(business_states(businesses)).df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("business_id", "stars")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = stars_by_state(batch_df, self._states).selectExpr(
            "*", "true AS touched"
        )
        totals_df = (
            increments_df.unionByName(
                self._table.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("state")
            .agg(
                *named(
                    review_count="sum(review_count)",
                    star_total="sum(star_total)",
                    touched="bool_or(touched)",
                )
            )
        )
        self._table.upsert(totals_df.where("touched").drop("touched"), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "state", "review_count", "star_total / review_count AS stars"
        )

    def expired_paths(self) -> list[str]:
        return self._table.expired_paths()


class DailyCountsStream(StreamJob):
    """Maintains review counts, upserted by posting date.

    A late-arriving review updates the counts for the day it was posted. The state store holds one row per day.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, late_after_hours: int = 24):
        super().__init__(path)
        schema = "review_date date, review_count bigint, useful_count bigint, five_star_count bigint, late_count bigint"
        self._table = KeyedTable(
            spark, f"{path}/days", schema, ["review_date"], expire=True
        )
        self._is_late = f"received_at > posted_at + INTERVAL {late_after_hours} HOURS"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = (
            drop_null_ids(stream_df)
            .where("posted_at IS NOT NULL")
            .selectExpr("*", "date(posted_at) AS review_date")
        )
        return reviews_df.groupBy("review_date").agg(
            aggregates.review_count(),
            aggregates.useful_count(),
            aggregates.star_count(),
            *named(late_count=f"count_if({self._is_late})"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def expired_paths(self) -> list[str]:
        return self._table.expired_paths()
