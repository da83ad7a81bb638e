"""Export review JSON lines to CSV files partitioned by state, for use by downstream jobs."""

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from affinity.functions.expressions import named
from affinity.jobs.result import JobResult
from affinity.operators.ratings import VALID_STARS
from affinity.plans.concurrency import run_concurrently
from affinity.plans.skew import skew_join
from affinity.plans.stored import store
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.reports import write_csv_folders

_REVIEW_FIELDS = (
    *lines.VISIT_SCHEMA,
    lines.Field("stars", "double", required=False, strict=False),
)

# Matches ids that unquoted CSV cannot represent, and the literal 'user_id', which readers would treat as a header.
_CSV_UNSAFE_CONDITION = " OR ".join(
    [
        "user_id = 'user_id'",
        *(rf"""{f.name} RLIKE r'\A\z|[,"\r\n]'""" for f in lines.VISIT_SCHEMA),
    ]
)

# States matching this pattern are safe directory names on any file system. Others use their SHA-256 digest.
_STATE_PATTERN = "[A-Z]{1,32}"


def state_path(output_path: str, dataset: str, state: str) -> str:
    """Return the partition path where ``export_reviews`` writes a state's ``visits`` or ``ratings``."""
    partition_value = (
        state
        if re.fullmatch(_STATE_PATTERN, state)
        else hashlib.sha256(state.encode()).hexdigest()
    )
    return f"{output_path}/{dataset}/state={partition_value}"


@tidy
def export_reviews(
    spark: SparkSession, review_path: str, business_path: str, output_path: str
) -> JobResult:
    """Write CSV files partitioned by state: one visit per review and the highest rating per user-business pair.

    Each review is counted once in every state that lists its business. Stars that are not a number from 1 to 5 are
    treated as null. In addition to invalid lines, reviews can be rejected as ``unwritable_id`` or ``no_state``.
    The result has one row per state, user and business, with ``review_count`` and ``stars``. See ``state_path`` for
    the directory layout.
    """
    parsed = lines.parse_json_lines(
        lines.read_lines(spark, review_path), _REVIEW_FIELDS
    )
    parsed = parsed.withColumn(
        "status", expr(f"IF({_CSV_UNSAFE_CONDITION}, 'unwritable_id', status)")
    )
    businesses = lines.parse_json_lines(
        lines.read_lines(spark, business_path), lines.BUSINESS_SCHEMA
    )
    parsed, businesses = run_concurrently(
        spark, lambda: store(parsed).df, partial(lines.parsed_once, businesses)
    )

    states = store(lines.accepted(businesses).distinct())
    reviews = lines.accepted(parsed)
    pair_aggs = named(
        review_count="count(*)", stars=f"max(IF({VALID_STARS}, stars, NULL))"
    )
    pairs = store(reviews.groupBy("user_id", "business_id").agg(*pair_aggs)).df
    result = store(
        skew_join(pairs, states, ["business_id"]).select("state", *pairs.columns)
    ).df

    # Few businesses are unmatched, so their review lines can be selected without shuffling all review texts.
    unmatched_ids = store(
        pairs.select("business_id")
        .distinct()
        .join(states.joinable, "business_id", "left_anti")
    )
    unmatched = skew_join(
        parsed.where("status = 'ok'"), unmatched_ids, ["business_id"], "left_semi"
    )

    output = result.withColumn(
        "state",
        expr(rf"IF(state RLIKE r'\A{_STATE_PATTERN}\z', state, sha2(state, 256))"),
    )
    ratings = output.selectExpr(
        "state",
        "user_id",
        "business_id",
        f"{lines.format_csv_number('stars')} AS stars",
    )
    rejected_count, *_ = run_concurrently(
        spark,
        partial(
            lines.set_aside,
            output_path,
            parsed,
            businesses,
            unmatched.withColumn("status", lit("no_state")),
        ),
        partial(
            write_csv_folders,
            _explode_review_counts(output),
            f"{output_path}/visits",
            "state",
        ),
        partial(
            write_csv_folders,
            ratings,
            f"{output_path}/ratings",
            "state",
            "stars IS NOT NULL",
        ),
    )
    return JobResult(result, rejected_count)


def _explode_review_counts(pairs: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each pair ``review_count`` times, exploding in two steps to cap array length at ``chunk_size``."""
    chunks = pairs.selectExpr(
        "*", f"explode(sequence(review_count, 1, -{chunk_size})) AS remaining"
    )
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(1, least(remaining, {chunk_size})))"
    )
    return exploded.select("state", "user_id", "business_id")
