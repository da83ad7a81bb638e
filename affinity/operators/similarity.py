"""Jaccard similarity between sets, such as the users who rated each business or the businesses each user rated.

Sets are the ``(id, member)`` rows returned by ``sets.build_sets``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from affinity.functions.expressions import named, ordered_pair
from affinity.functions.weights import JACCARD
from affinity.operators.components import arcs, connected_components
from affinity.operators.dictionary import NumberedSets
from affinity.operators.minhash import Signatures, minhash
from affinity.operators.relational import lookup_or_default
from affinity.operators.setjoins import (
    SET_SUMMARY_AGGS,
    jaccard_join,
    similarity_prefilter_sql,
)
from affinity.operators.sets import (
    PAIR_COLUMNS,
    compute_pair_similarity,
    side,
    with_sizes,
)
from affinity.plans.concurrency import run_concurrently
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

_FINGERPRINT = ("size", "hash_1", "hash_2")


def similar_pairs(sets: Table, threshold: float = 0.5, min_size: int = 1) -> DataFrame:
    """Return every pair that meets the threshold, lower id first, with ``shared`` and its exact ``similarity``."""
    return jaccard_join(sets, threshold, min_size).selectExpr(
        *ordered_pair("id_1", "id_2"), "shared", "similarity"
    )


def lsh_similar_pairs(
    sets: Table, threshold: float = 0.5, bands: int = 51, rows: int = 2
) -> DataFrame:
    """Approximate ``similar_pairs`` by generating candidates with MinHash banding and verifying them exactly.

    A pair of similarity ``s`` is missed with probability ``(1 - s ** rows) ** bands``. This works best for large
    sets. Small sets that share a frequent member collide in one bucket, so ``similar_pairs`` is faster for those.

    Each band is shuffled as a single hash of its values. Each set's size and mask are included to prune most candidates
    as they are generated, so only those that may meet the threshold are materialized and verified.
    """
    band_hashes = f"transform(sequence(0, {bands - 1}), band -> hash(slice(signature, band * {rows} + 1, {rows})))"
    signature_cols = named(
        id=f"struct(id, {', '.join(SET_SUMMARY_AGGS)})", signature=band_hashes
    )
    signatures = Signatures.stored(
        minhash(sets, bands * rows, **SET_SUMMARY_AGGS).select(*signature_cols), bands
    )
    pair_exprs = (
        f"id_{suffix}.{name} AS {name}_{suffix}"
        for suffix in (1, 2)
        for name in ("id", *SET_SUMMARY_AGGS)
    )
    candidates = (
        signatures.candidates(rows=1)
        .selectExpr(*pair_exprs)
        .where(similarity_prefilter_sql(threshold))
    )
    scored = compute_pair_similarity(store(candidates.select(*PAIR_COLUMNS)).df, sets)
    return scored.where(f"similarity >= {threshold}D").select(
        "id_1", "id_2", "shared", "similarity"
    )


def jaccard(pairs: DataFrame, sets: Table) -> DataFrame:
    """Add the set sizes, ``shared`` and ``similarity`` to every input row with ``id_1`` and ``id_2``."""
    sized = store(with_sizes(pairs, sets))
    overlaps = sized.derive(
        compute_pair_similarity(sized.df.select(*PAIR_COLUMNS).distinct(), sets).select(
            "id_1", "id_2", "shared"
        )
    )
    pairs_with_overlap = lookup_or_default(
        sized.df, overlaps, ["id_1", "id_2"], {"shared": 0}
    )
    return pairs_with_overlap.selectExpr("*", f"{JACCARD} AS similarity")


@dataclass(frozen=True)
class Copies:
    """Sets grouped by equal content, so that ``n`` copies cost ``n`` rows instead of ``n * n / 2`` pairs."""

    fingerprints: Table
    groups: Table
    originals: Table

    @classmethod
    def of(cls, sets: Table) -> "Copies":
        """Group sets by a 128-bit fingerprint. The smallest id in each group is its representative in ``originals``."""
        fingerprints = sets.aggregate(
            "id",
            size="count(*)",
            hash_1="bit_xor(xxhash64(1, member))",
            hash_2="bit_xor(xxhash64(2, member))",
        )
        groups = store(
            fingerprints.df.groupBy(*_FINGERPRINT).agg(
                *named(original="min(id)", copies="count(*)")
            ),
            pairs="coalesce(sum(copies * (copies - 1) DIV 2), 0)",
        )
        representatives = store(
            skew_join(sets.df, groups.select("original AS id"), ["id"], "left_semi")
        )
        return cls(fingerprints, groups, representatives)

    def counted(self, table: Table) -> Table:
        """Replace each ``id`` in a table of representatives with the struct ``(id, copies)``."""
        joined = skew_join(
            table.df, self.groups.select("original AS id", "copies"), ["id"]
        )
        return table.derive(
            joined.selectExpr("struct(id, copies) AS id", "* EXCEPT (id, copies)")
        )


def lookalike_groups(sets: Table, threshold: float = 0.5) -> DataFrame:
    """Return the similarity graph's connected components as ``(id, group_id, group_size)``, excluding isolated sets."""
    return lookalike_mapping(sets, threshold).df.where("links > 0").drop("links")


@tidy
def lookalike_mapping(sets: Table, threshold: float = 0.5) -> Table:
    """Return ``(id, group_id, group_size, links)`` for every set, where ``links`` counts the sets similar to it.

    Sets are deduplicated before the join, and a link between two of them counts for all their duplicates.
    """
    deduped = Copies.of(sets)
    edges = store(
        jaccard_join(deduped.originals, threshold).selectExpr(
            "id_1 AS src", "id_2 AS dst"
        )
    )
    vertices = store(
        skew_join(deduped.fingerprints.df, deduped.groups, _FINGERPRINT).drop(
            *_FINGERPRINT
        )
    )
    neighbors = skew_join(
        arcs(edges.df), deduped.groups.select("original AS dst", "copies"), ["dst"]
    )
    neighbors = vertices.derive(
        neighbors.groupBy("src").sum("copies").toDF("original", "partners")
    )

    duplicate_edges = vertices.where("id != original").select(
        "original AS src", "id AS dst"
    )
    groups = connected_components(
        edges.union(duplicate_edges), vertices.df.selectExpr("id AS vertex")
    )
    groups = groups.select(
        "vertex AS id", "component AS group_id", "component_size AS group_size"
    )
    joined = lookup_or_default(
        vertices.df, neighbors, ["original"], {"partners": 0}
    ).join(groups.joinable, "id")
    return store(
        joined.selectExpr(
            "id", "group_id", "group_size", "copies - 1 + partners AS links"
        )
    )


def banding_quality(
    sets: Table,
    rows_per_band: Sequence[int],
    threshold: float = 0.5,
    num_hashes: int = 102,
    family: str = "salted",
) -> DataFrame:
    """Compute the precision and recall of LSH candidates against the exact similar pairs, for each band length.

    Sets are deduplicated before the join. Each pair is weighted by its duplicate counts, and duplicates always match.
    The output has no ids, so large collections are dictionary-encoded. Salted hashes need the original member values.
    """
    deduped = Copies.of(
        NumberedSets.of(sets, ("id", "member") if family == "affine" else ("id",)).sets
    )
    num_duplicate_pairs = deduped.groups.stats["pairs"]
    counts = deduped.groups.select("original AS id", "copies")

    def find_exact_pairs() -> Table:
        pairs = similar_pairs(deduped.originals, threshold)
        pairs = pairs.join(side(counts, 1).joinable, "id_1").join(
            side(counts, 2).joinable, "id_2"
        )
        weighted = pairs.selectExpr("id_1", "id_2", "copies_1 * copies_2 AS found")
        return store(weighted, pairs="coalesce(sum(found), 0)")

    exact_pairs, signatures = run_concurrently(
        sets.spark,
        find_exact_pairs,
        lambda: Signatures.of(deduped.originals, num_hashes, family),
    )
    labels = deduped.counted(signatures.numbered.select("id", "serial"))

    def evaluate_banding(band_length: int) -> DataFrame:
        return (
            signatures.candidates(band_length, labels)
            .selectExpr(
                "id_1.id AS id_1",
                "id_2.id AS id_2",
                "id_1.copies * id_2.copies AS pairs",
            )
            .join(exact_pairs.joinable, ["id_1", "id_2"], "left")
            .selectExpr(
                f"{band_length} AS rows_per_band",
                f"{num_hashes // band_length} AS bands",
                f"coalesce(sum(pairs), 0) + {num_duplicate_pairs} AS candidates",
                f"{exact_pairs.stats['pairs'] + num_duplicate_pairs}L AS similar_pairs",
                f"coalesce(sum(found), 0) + {num_duplicate_pairs} AS found_pairs",
            )
        )

    return reduce(DataFrame.union, map(evaluate_banding, rows_per_band)).selectExpr(
        "*",
        "try_divide(found_pairs, candidates) AS pair_precision",
        "try_divide(found_pairs, similar_pairs) AS pair_recall",
    )
