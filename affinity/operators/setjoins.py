"""Exact self-joins of ``sets`` with an overlap or Jaccard similarity threshold.

Both use prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008). Every set's members are sorted in one global
order, rarest first. Two sets that share ``t`` members must share one outside the last ``t - 1`` of each, so only these
prefixes need to be joined. The most frequent members sort last and generate no candidate pairs. For a large ``t`` the
prefixes are extended and must match several times, which prunes false positives before the expensive verification of
the suffixes (Wang et al., 2012).

When there are too many sets to broadcast, each short set is packed into an array and replicated to every member of its
prefix. Two such sets are then compared at their first shared member, so the pair is never shuffled.

These joins return each pair once as ``(id_1, id_2)``, with the two ids in no particular order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.functions.hashing import mask_bit
from affinity.functions.weights import pair_aggregates
from affinity.operators.sets import PAIR_COLUMNS, compute_pair_similarity, side
from affinity.plans.limits import PROFILE_ENTRIES
from affinity.plans.ordering import top_k_per_group
from affinity.plans.skew import skew_join, with_slices
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

# The 64-bit columns that hold a Bloom mask of each set's members.
_MASKS = ("mask_a", "mask_b")

# Per-set aggregates required by ``similarity_prefilter_sql``.
SET_SUMMARY_AGGS = {"size": "count(*)"} | {
    mask: f"bit_or({mask_bit('member', word, len(_MASKS))})"
    for word, mask in enumerate(_MASKS)
}

# A member's rank is unique and grows with its frequency: a log-scale bucket in the high bits, a unique id in the rest.
_RANK = "shiftleft(bigint(4 * log2(popularity)), 55) + monotonically_increasing_id()"
_IS_SHARED_MEMBER = f"rank >= {1 << 55}"
_APPROX_POPULARITY = "pow(2, shiftright(rank, 55) / 4)"
_RANK_SENTINEL = 2**63 - 1
_IN_PREFIX = f"rank <= prefix_end AND {_IS_SHARED_MEMBER}"

# Maximum size of a set that is packed and replicated. The cost is quadratic in its size.
_MAX_PACKED_LENGTH = 256

# Approximate cost of shuffling one matched row pair, in packed members, and the bytes per packed member.
_MEMBERS_PER_MATCH, _PACKED_BYTES = 3, 16

# Maximum members that an overlap join excludes from a set's prefix. They must be looked up for each candidate.
_MAX_SUFFIX_LENGTH = 16

# Fraction of the minimum possible overlap by which a Jaccard join extends a prefix.
_EXTRA_PREFIX_RATIO = 0.1

# Tolerance for filters on fractional thresholds, so that floating-point error never drops a pair.
_EPSILON = 1e-9


@tidy
def overlap_join(
    sets: Table,
    min_shared: int | str,
    scope: Sequence[str] = (),
    terms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find exactly the pairs of sets that share at least ``min_shared`` members (a number or a scope column name).

    Returns the scope columns, ``PAIR_COLUMNS``, ``shared``, and the sum of each of ``terms`` (SQL over ``value_1``
    and ``value_2``) across the shared members.
    """
    terms = terms or {}
    is_short = f"(size <= {min(_MAX_PACKED_LENGTH, PROFILE_ENTRIES.of(sets.spark))} AND prefix_end < {_RANK_SENTINEL})"
    set_window = f"OVER (PARTITION BY {', '.join(['id', 'slice', *scope])})"
    prefix_end_sql = f"max(IF(remaining > least({min_shared} - 1, {_MAX_SUFFIX_LENGTH}), rank, NULL)) {set_window}"
    ranked = store(
        _rank_members(sets, scope, whole_masks=True)
        .where(f"size >= {min_shared}")
        .selectExpr(
            "*", f"IF(crowd IS NULL, {prefix_end_sql}, {_RANK_SENTINEL}) AS prefix_end"
        )
        .drop("crowd", "slice", "remaining"),
        long_rows=f"count_if(NOT {is_short})",
        copied=f"nvl(sum(IF({is_short} AND {_IN_PREFIX}, size, 0)), 0)",
        matches=f"nvl(sum(IF({is_short} AND {_IN_PREFIX}, {_APPROX_POPULARITY}, 0)), 0)",
    )
    if (
        ranked.is_small
        or ranked.stats["copied"] >= _MEMBERS_PER_MATCH * ranked.stats["matches"]
    ):
        ranked = ranked.select("*", "prefix_end AS turn")
        return _find_overlaps_by_rows(
            ranked, ranked, _IN_PREFIX, min_shared, scope, terms
        )

    short_pairs = _find_short_set_overlaps(
        ranked.where(is_short), ranked.stats["copied"], min_shared, scope, terms
    )
    if not ranked.stats["long_rows"]:
        return short_pairs
    ranked = ranked.select("*", f"IF({is_short}, -1, prefix_end) AS turn")
    long_sets = store(ranked.df.where(f"NOT {is_short}"))
    return short_pairs.unionByName(
        _find_overlaps_by_rows(
            ranked, long_sets, _IS_SHARED_MEMBER, min_shared, scope, terms
        )
    )


def _find_short_set_overlaps(
    ranked: Table,
    num_replicated: int,
    min_shared: int | str,
    scope: Sequence[str],
    terms: Mapping[str, str],
) -> DataFrame:
    """Find overlapping pairs of short sets. ``num_replicated`` is the total number of members copied to prefix rows."""
    entries = f"sort_array(collect_list(struct(rank{', value' if terms else ''})))"
    aggs = {"ranks": f"{entries}.rank"} | (
        {"amounts": f"{entries}.value"} if terms else {}
    )
    packed = (
        ranked.df.where(_IS_SHARED_MEMBER)
        .groupBy(*scope, "id", "size", "prefix_end", *_MASKS)
        .agg(*named(**aggs))
    )
    slice_exprs = {
        "earlier": "slice(ranks, 1, place)",
        "later": "slice(ranks, place + 2, size(ranks))",
    }
    if terms:
        slice_exprs |= {
            "value": "amounts[place]",
            "amounts": "slice(amounts, place + 2, size(amounts))",
        }
    exploded = (
        store(packed)
        .df.selectExpr("*", "posexplode(ranks) AS (place, rank)")
        .where("rank <= prefix_end")
    )
    join_keys = ["rank", *scope]
    size_bytes = ranked.size + _PACKED_BYTES * num_replicated
    prefixes = Table(
        exploded.select(*join_keys, "id", "size", *_MASKS, *named(**slice_exprs)),
        ranked.rows,
        size=size_bytes,
    )

    intersection_sql = "IF(least(size(later_1), size(later_2)) = 0, array(), array_intersect(later_1, later_2))"
    pairs = (
        skew_join(
            side(prefixes, 1, join_keys).df, side(prefixes, 2, join_keys), join_keys
        )
        .where(f"id_1 < id_2 AND {_overlap_upper_bound_sql('size')} >= {min_shared}")
        .where("NOT arrays_overlap(earlier_1, earlier_2)")
        .selectExpr("*", f"{intersection_sql} AS common")
        .where(f"{min_shared} <= 1 OR size(common) + 1 >= {min_shared}")
    )
    if not terms:
        return pairs.selectExpr(*scope, *PAIR_COLUMNS, "size(common) + 1L AS shared")

    def sum_sql(name: str, dtype: str) -> str:
        remaining_terms = (
            f"zip_with(common_1, common_2, (value_1, value_2) -> {terms[name]})"
        )
        merge_sql = (
            f"(total, term) -> CAST(coalesce(total + term, total, term) AS {dtype})"
        )
        return f"aggregate({remaining_terms}, CAST({terms[name]} AS {dtype}), {merge_sql}) AS {name}"

    values = (
        f"transform(common, own -> amounts_{n}[array_position(later_{n}, own) - 1]) common_{n}"
        for n in (1, 2)
    )
    totals = (
        sum_sql(name, dtype)
        for name, dtype in pairs.select(*named(**pair_aggregates(terms))).dtypes
        if name in terms
    )
    return pairs.selectExpr("*", *values).selectExpr(
        *scope, *PAIR_COLUMNS, "size(common) + 1L AS shared", *totals
    )


def _find_overlaps_by_rows(
    ranked: Table,
    right_sets: Table,
    right_filter: str,
    min_shared: int | str,
    scope: Sequence[str],
    terms: Mapping[str, str],
) -> DataFrame:
    """Find each set's overlapping pairs with the ``right_sets`` that sort after it by ``turn``, then by id.

    ``right_filter`` is a SQL predicate that must keep every right-side row that could match an earlier set's prefix.
    """
    value_cols = ["value"] if terms else []
    left = side(ranked.where(_IN_PREFIX), 1, [*scope, "rank"])
    right = side(right_sets.where(right_filter), 2, ["rank"])
    candidates = (
        skew_join(
            left.df, right, ["rank"], spread_by=["id_1"] if ranked.is_small else []
        )
        .where(
            f"{_pair_order_sql('turn')} AND {_overlap_upper_bound_sql('size')} >= {min_shared}"
        )
        .groupBy(*scope, *PAIR_COLUMNS)
        .agg(*named(**pair_aggregates(terms)))
        .where(f"shared + {_MAX_SUFFIX_LENGTH} >= {min_shared}")
    )

    # The left set's entire prefix has been matched against the right set, so any other shared member is in its suffix.
    suffixes = side(
        ranked.where("rank > prefix_end").select(*scope, "rank", "id", *value_cols),
        1,
        [*scope, "rank"],
    )
    members = side(
        right_sets.select("rank", "id", "true AS found", *value_cols), 2, ["rank"]
    )
    totals = {
        name: f"max({name}) + nvl(sum({term}) FILTER (WHERE found_2), 0)"
        for name, term in terms.items()
    }
    return (
        skew_join(
            candidates if suffixes.is_small else store(candidates).df,
            suffixes,
            [*scope, "id_1"],
            "left",
        )
        .join(members.joinable, ["rank", "id_2"], "left")
        .groupBy(*scope, *PAIR_COLUMNS)
        .agg(*named(shared="max(shared) + count(found_2)", **totals))
        .where(f"shared >= {min_shared}")
    )


def probing_members(
    updated_sets: Table, frequencies: Table, min_shared: int
) -> DataFrame:
    """Return ``(id, member)`` probe keys that find every overlap of ``min_shared`` or more that includes a new member.

    ``updated_sets`` holds complete sets with an ``is_new`` flag per member, and ``frequencies`` holds the number of
    sets containing each member (``holders``). It is enough to probe either a set's new members or all but its most
    frequent ones. Each set uses the option with the lower total frequency.
    """
    members = store(skew_join(updated_sets.df, frequencies, ["member"]))
    suffixes = top_k_per_group(
        members.df, ["id"], "holders DESC, member", min_shared - 1
    )
    suffixes = members.derive(suffixes.selectExpr("id", "member", "true AS in_suffix"))
    flagged = members.like(members.df.join(suffixes.joinable, ["id", "member"], "left"))
    use_new_members = "sum(IF(is_new, holders, 0)) <= sum(IF(in_suffix, 0, holders))"
    strategies = flagged.aggregate("id", by_new=use_new_members, size="count(*)").where(
        f"size >= {min_shared}"
    )
    probes = skew_join(flagged.df, strategies, ["id"]).where(
        "IF(by_new, is_new, in_suffix IS NULL)"
    )
    return probes.select("id", "member")


@tidy
def jaccard_join(sets: Table, threshold: float, min_size: int = 1) -> DataFrame:
    """Find exactly the pairs of sets with at least ``min_size`` members whose Jaccard similarity meets the threshold.

    Returns ``PAIR_COLUMNS``, ``shared`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = threshold - _EPSILON
    # Similar sets share at least this fraction of the sum of their sizes.
    min_ratio = min_similarity / (1 + min_similarity)

    prefixes = store(
        _rank_members(sets, (), whole_masks=False)
        .selectExpr(
            "*", f"floor({_EXTRA_PREFIX_RATIO * min_similarity}D * size) AS extra"
        )
        .where(
            f"size >= {min_size} AND remaining + extra >= {min_similarity}D * size AND {_IS_SHARED_MEMBER}"
        )
        .select("rank", "id", "size", "remaining", "extra", *_MASKS)
    )
    # The smaller set of a pair must share a larger fraction of its members, so a shorter prefix is sufficient.
    short_prefixes = side(
        prefixes.where(f"remaining + extra >= {2 * min_ratio}D * size"), 1, ["rank"]
    )
    candidates = (
        skew_join(
            side(prefixes, 2, ["rank"]).df, short_prefixes, ["rank"], spread_by=["id_2"]
        )
        .where(
            f"{_pair_order_sql('size')} AND {_overlap_upper_bound_sql('remaining')} + extra_1 >= {min_ratio}D * (size_1 + size_2)"
        )
        .groupBy(*PAIR_COLUMNS, "extra_1")
        .count()
        .where("count > extra_1")
        .select(*PAIR_COLUMNS)
    )
    return compute_pair_similarity(candidates, sets).where(
        f"similarity >= {threshold}D"
    )


def similarity_prefilter_sql(threshold: float) -> str:
    """Build a SQL filter on both sides' ``SET_SUMMARY_AGGS`` that rejects only pairs below the Jaccard threshold."""
    min_similarity = threshold - _EPSILON
    return f"{_overlap_upper_bound_sql('size')} >= {min_similarity / (1 + min_similarity)}D * (size_1 + size_2)"


def _rank_members(sets: Table, scope: Sequence[str], whole_masks: bool) -> DataFrame:
    """Rank the members of each set in the global order.

    Replaces each member with its ``rank``, and adds the set's ``size``, the number of members ``remaining`` (including
    this one), and the masks of either those members or the whole set. A set too large for one task is ranked in slices,
    has no masks and is treated entirely as a prefix, which prunes less but never misses a pair.
    """
    keys = [*scope, "member"]
    ranks = store(
        sets.df.groupBy(*keys)
        .agg(*named(popularity="count(*)"))
        .select(*keys, *named(rank=_RANK))
    )
    ranked = skew_join(with_slices(sets, [*scope, "id"], "member"), ranks, keys)

    window_spec = (
        f"PARTITION BY {', '.join(['id', 'slice', *scope])} ORDER BY rank DESC ROWS"
    )
    running_window = f"OVER ({window_spec} UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    mask_window = full_window if whole_masks else running_window
    return ranked.selectExpr(
        "* EXCEPT (member)",
        f"coalesce(crowd, count(*) {full_window}) AS size",
        f"coalesce(crowd, count(*) {running_window}) AS remaining",
        *(
            f"IF(crowd IS NULL, bit_or({mask_bit('rank', word, len(_MASKS))}) {mask_window}, NULL) AS {mask}"
            for word, mask in enumerate(_MASKS)
        ),
    )


def _pair_order_sql(column: str) -> str:
    """Build a SQL predicate that keeps one orientation of each pair: lower ``column`` first, breaking ties by id."""
    return f"({column}_1 < {column}_2 OR {column}_1 = {column}_2 AND id_1 < id_2)"


def _overlap_upper_bound_sql(count_col: str) -> str:
    """Build a SQL upper bound on two sets' overlap. A bit set in only one mask implies a member the other set lacks."""

    def bound_sql(this: int, other: int) -> str:
        return " - ".join(
            [
                f"{count_col}_{this}",
                *(f"bit_count({mask}_{this} & ~{mask}_{other})" for mask in _MASKS),
            ]
        )

    return f"least({count_col}_1, {count_col}_2, {bound_sql(1, 2)}, {bound_sql(2, 1)})"
