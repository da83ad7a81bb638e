"""Pairs of ``sets`` with at least one common member. If a threshold applies, ``setjoins`` is much cheaper."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.functions.weights import pair_aggregates
from affinity.operators.sets import side
from affinity.plans.limits import SLICE_PAIRS
from affinity.plans.skew import skew_join, find_skewed_groups
from affinity.plans.stored import Table, store

# Once a member's pairs fill this many slices, bypassing the aggregation is worth the extra passes.
_MIN_SLICES_FOR_COLOCATION = 10


def matches(left: Table, on: Sequence[str], right: Table | None = None) -> DataFrame:
    """Join each row to all rows of ``right`` with the same join key and a higher id. Defaults to a self-join.

    Pairs for a skewed key are spread across tasks. Use this only when the result must include every matching pair.
    """
    spread_cols = ["id_1"] if left.is_small else []
    paired = skew_join(
        side(left, 1, on).df, side(right or left, 2, on), on, spread_by=spread_cols
    )
    return paired.where("id_1 < id_2")


def cooccurrence_pairs(
    sets: Table, terms: Mapping[str, str] | None = None
) -> DataFrame:
    """Return all pairs of overlapping sets, lower id first, with ``shared`` and ``terms`` as in ``overlap_join``.

    Skewed members (hot keys) produce most output rows, and nearly all of their pairs share no other member. Each set
    with hot keys therefore uses its most frequent one as an anchor (``home``). Pairs with the same anchor are emitted
    directly from the join on that key, and only their other shared members are aggregated.
    """
    terms = terms or {}

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("id_1", "id_2").agg(*named(**pair_aggregates(terms)))

    hot_keys = find_skewed_groups(
        sets,
        ["member"],
        math.isqrt(_MIN_SLICES_FOR_COLOCATION * SLICE_PAIRS.of(sets.spark)),
    )
    if hot_keys is None:
        return aggregate_pairs(matches(sets, ["member"]))

    hot_key_rows = skew_join(sets.df, hot_keys, ["member"])
    anchors = store(
        hot_key_rows.groupBy("id").agg(*named(home="max_by(member, (crowd, member))"))
    )
    with_anchor = sets.derive(skew_join(sets.df, anchors, ["id"], "left"))
    anchor_rows = anchors.like(with_anchor.df.where("member = home"))
    other_rows = with_anchor.where("member IS DISTINCT FROM home")
    other_matches = matches(with_anchor, ["member"], other_rows).unionByName(
        matches(other_rows, ["member"], anchor_rows)
    )
    other_pairs = aggregate_pairs(other_matches.where("(home_1 = home_2) IS NOT TRUE"))
    extra_overlap = store(
        aggregate_pairs(
            matches(other_rows.where("home IS NOT NULL"), ["member", "home"])
        )
    )
    same_anchor_pairs = matches(anchor_rows, ["member"]).join(
        extra_overlap.joinable, ["id_1", "id_2"], "left"
    )
    totals = (
        f"{term} + nvl({name}, 0) AS {name}"
        for name, term in {"shared": "1", **terms}.items()
    )
    return other_pairs.union(same_anchor_pairs.selectExpr("id_1", "id_2", *totals))
