"""Build a Merkle manifest for a dataset: one root hash and an inclusion proof per row (Merkle, 1987).

The rows of each group (by default, a language) are the leaves of one tree, and the group roots ("subroots") are the
leaves of a top-level tree. Each tree is split into superblocks: aligned, fixed-height subtrees whose roots form the
next tier.

The bottom-up pass keeps only superblock roots. The top-down pass cogroups each superblock's nodes with their shared
outer proof, which is the proof of the superblock root. One task then rebuilds the subtree, concatenates each inner
proof with the outer proof and recomputes the root. Nodes internal to a superblock are therefore never stored or
shuffled, and large groups are distributed across many tasks.

Digests are lowercase hexadecimal SHA-256, and a parent node is the digest of its children's concatenated digests.
A proof is a string with one step per level: the sibling digests, with ``*`` for the node itself, followed by a comma.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    split,
    struct,
    when,
)

from affinity.functions.expressions import named
from affinity.plans.filesystem import publish_text, read_text
from affinity.plans.ordering import with_position, with_position_in_group
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

_OWN_PLACE, _STEP_END = "*", ","

# One row per node in a tier: tree id, index (``place``), the tree's node count in that tier (``width``) and digest.
_NODES_SCHEMA = "tree bigint, place bigint, width bigint, node string"


@dataclass(frozen=True)
class TreeLayout:
    """Configuration of the columns hashed into each leaf and the shape of the trees."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    # Children per parent. Leftover nodes at the end of a level also get a parent, even if there is only one.
    arity: int = 2
    # Each task holds ``arity ** superblock_levels`` nodes at a time. Does not affect the result.
    superblock_levels: int = 10

    def __post_init__(self):
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                "A tree needs an arity of 2 or more, and a superblock at least one level"
            )

    @property
    def superblock_nodes(self) -> int:
        return self.arity**self.superblock_levels


@dataclass(frozen=True)
class MerkleTree:
    """A compact manifest: the indexed ``leaves`` and the ``outer`` proof of each leaf superblock.

    Stores about one digest per row, whereas a full manifest stores one per row and level. Proofs are generated on
    demand, and the tree can be updated without rereading unchanged rows.
    """

    layout: TreeLayout
    leaves: DataFrame
    outer: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        layout: TreeLayout = TreeLayout(),
        presented: str | None = None,
    ) -> MerkleTree:
        """Build the tree for ``docs``. See ``build_manifest`` for edge cases."""
        return _build_tree(_build_leaves(docs, layout, presented), layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MerkleTree:
        """Load a tree written by ``save``."""
        layout = json.loads(read_text(spark, f"{path}/layout.json"))
        parts = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "outer"))
        return cls(TreeLayout(**layout | {"fields": tuple(layout["fields"])}), *parts)

    def save(self, path: str) -> None:
        """Write the tree to a new directory. The layout is written last, so a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.outer.write.parquet(f"{path}/outer")
        publish_text(
            self.leaves.sparkSession,
            f"{path}/layout.json",
            json.dumps(asdict(self.layout)),
        )

    def root(self) -> str | None:
        """Return the root digest, or ``None`` if the dataset is empty."""
        return next((row.root for row in self.outer.select("root").take(1)), None)

    def manifest(self) -> DataFrame:
        """Return the full manifest, as described in ``build_manifest``."""
        # Cast the id to string, because pandas converts an integer column to float if it contains a null.
        leaves = self.leaves.drop("group").withColumn(
            "doc_id", col("doc_id").cast("string")
        )
        return _propagate_proofs([leaves], self.outer, self.layout).select(
            col("doc_id").cast(self.leaves.schema["doc_id"].dataType),
            *named(
                place="place",
                leaf="node",
                subroot="subroot",
                root="root",
                proof="proof",
            ),
            *named(folded_root="folded_root", verified="folded_root = root"),
        )

    @tidy
    def prove(self, ids: DataFrame) -> DataFrame:
        """Return the manifest rows for the given ``doc_id`` values, rebuilding only the superblocks that contain them.

        A null id matches rows with a null id. Unknown ids match nothing, and repeated ids are deduplicated.
        """
        requested_ids = _distinct_ids(ids)
        join_keys = ["tree", "superblock"]
        leaves = _with_superblock(self.leaves, self.layout)
        superblocks = store(
            _filter_by_ids(leaves, requested_ids).select(*join_keys).distinct()
        )
        leaves = skew_join(leaves, superblocks, join_keys, "left_semi").drop(
            "superblock"
        )
        outer = self.outer.join(
            superblocks.select("tree", "superblock AS place").joinable,
            ["tree", "place"],
            "left_semi",
        )
        return _filter_by_ids(
            store(replace(self, leaves=leaves, outer=outer).manifest()).df,
            requested_ids,
        )

    @tidy
    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> MerkleTree:
        """Return a new tree with ``docs`` upserted by ``doc_id`` and any other ids in ``removed`` deleted.

        An upsert replaces all rows with that id, and null ids compare equal. Only ``docs`` are hashed, and the result
        is identical to a full rebuild.
        """
        stale_ids = (
            docs.select("doc_id")
            if removed is None
            else docs.select("doc_id").union(removed.select("doc_id"))
        )
        unchanged = _filter_by_ids(
            self.leaves, _distinct_ids(stale_ids), "left_anti"
        ).select("doc_id", "group", "node", "shown")
        merged = unchanged.unionByName(
            _build_leaves(docs, self.layout, None).drop("copy")
        )
        return _build_tree(
            merged.withColumn("copy", monotonically_increasing_id()), self.layout
        )


@tidy
def build_manifest(
    docs: DataFrame, layout: TreeLayout = TreeLayout(), presented: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``place``, ``leaf``, ``subroot``, ``root``, ``proof`` and a verification result for each row.

    Leaves are sorted by ``doc_id`` within each group, and ``place`` is their zero-based index. Groups are sorted
    bytewise. The root of a single-node tree is that node. ``folded_root`` is the root recomputed from the proof, and
    ``verified`` is whether it equals ``root``. Verification starts from the row's own leaf or, if ``presented`` names a
    struct column, from the field values in that struct.

    Null and empty fields hash differently, and text is never truncated. The null group sorts first and null ids sort
    last. Ties on id are broken by leaf digest, and each duplicate row gets its own leaf. A null ``presented`` struct is
    treated as a row of nulls. Empty input has no root and returns no rows. Other columns are ignored.
    """
    return MerkleTree.of(docs, layout, presented).manifest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (field.cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def sibling_digests(proof: Column | str) -> Column:
    """Concatenate the sibling digests in a proof, level by level and from left to right."""
    return F.replace(F.replace(proof, lit(_OWN_PLACE)), lit(_STEP_END))


def root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, without reading the rest of the dataset."""
    steps = array_remove(split(proof, _STEP_END), "")
    return aggregate(
        steps,
        leaf,
        lambda node, step: sha2(F.replace(step, lit(_OWN_PLACE), node), 256),
    )


def audit_copy(
    copy: DataFrame, manifest: DataFrame, root: str, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Verify a copy of the data against a trusted root and return mismatches as ``(doc_id, leaf, vouched, found)``.

    ``vouched`` counts the distinct manifest proofs that verify the leaf against the root, so accepting a row does not
    require trusting the manifest. ``found`` counts the matching rows in the copy. A modified row is reported twice,
    once as missing and once as unexpected. An intact copy returns no rows.
    """
    verified = manifest.where(root_from_proof(col("leaf"), "proof") == root)
    expected = verified.groupBy("leaf", sha2("proof", 256)).agg(
        *named(doc_id="min(doc_id)")
    )
    actual = copy.select(
        "doc_id",
        leaf_digest(map(col, layout.fields)).alias("leaf"),
        lit(True).alias("is_held"),
    )
    combined = actual.union(expected.selectExpr("doc_id", "leaf", "false"))
    counts = named(
        doc_id="min(doc_id)", vouched="count_if(NOT is_held)", found="count_if(is_held)"
    )
    return (
        combined.groupBy("leaf")
        .agg(*counts)
        .where("vouched != found")
        .select("doc_id", "leaf", "vouched", "found")
    )


@tidy
def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two manifests and return ``(doc_id, change)`` for each id that was ``added``, ``removed`` or ``altered``.

    No document text is read, and groups whose subroot appears in both manifests are pruned before rows are shuffled.
    An id is altered if it appears in both but its rows or row count differ. Null ids compare equal. Identical or empty
    manifests return no rows.
    """
    combined = old.selectExpr("doc_id", "leaf", "subroot", "false is_new")
    combined = combined.union(new.selectExpr("doc_id", "leaf", "subroot", "true"))
    in_both = named(in_both="min(is_new) != max(is_new)")
    changed_subroots = store(
        combined.groupBy("subroot").agg(*in_both).where("NOT in_both").select("subroot")
    )
    by_leaf = skew_join(combined, changed_subroots, ["subroot"], "left_semi").groupBy(
        "leaf", struct("doc_id").alias("key")
    )
    changed_ids = store(
        by_leaf.agg(*named(gain="sum(IF(is_new, 1, -1))"))
        .where("gain != 0")
        .select("key")
        .distinct()
    )

    rows = skew_join(
        combined.select(struct("doc_id").alias("key"), "is_new"),
        changed_ids,
        ["key"],
        "left_semi",
    )
    change_type = "CASE WHEN min(is_new) THEN 'added' WHEN max(is_new) THEN 'altered' ELSE 'removed' END"
    return rows.groupBy("key.doc_id").agg(*named(change=change_type))


def _build_leaves(
    docs: DataFrame, layout: TreeLayout, presented: str | None
) -> DataFrame:
    """Compute each row's leaf digest, plus the digest of the presented values (``shown``) if they differ.

    ``copy`` is a tiebreaker that lets a sort split duplicate rows across partitions.
    """
    source_cols = [col(name) for name in layout.fields]
    presented_cols = (
        [col(presented)[name] for name in layout.fields] if presented else source_cols
    )
    differs = array_contains(
        array(*(a.eqNullSafe(b) for a, b in zip(source_cols, presented_cols))), False
    )
    return docs.select(
        "doc_id",
        struct(layout.group_by).alias("group"),
        leaf_digest(source_cols).alias("node"),
        when(differs, leaf_digest(presented_cols)).alias("shown"),
        monotonically_increasing_id().alias("copy"),
    )


def _distinct_ids(rows: DataFrame) -> Table:
    return store(rows.select(struct("doc_id").alias("key")).distinct())


def _filter_by_ids(rows: DataFrame, ids: Table, how: str = "left_semi") -> DataFrame:
    keyed = rows.withColumn("key", struct("doc_id"))
    return skew_join(keyed, ids, ["key"], how).select(rows.columns)


@tidy
def _build_tree(unplaced: DataFrame, layout: TreeLayout) -> MerkleTree:
    """Index the leaves, build the tiers up to the root, and propagate proofs down to the leaf superblocks."""
    stored_leaves = store(unplaced)
    indexed = with_position_in_group(
        stored_leaves.df, ["group"], [asc_nulls_last("doc_id"), "node", "shown", "copy"]
    )
    node_exprs = ("rows_before tree", "position - 1 place", "group_rows width", "node")
    _, *tiers, subroots = _build_tiers(
        indexed.df.selectExpr(*node_exprs), indexed.stats["largest_group"], layout
    )

    groups = with_position(subroots, ["tree"])
    top_leaves = groups.df.selectExpr(
        "0L tree",
        "position - 1 place",
        f"{groups.rows}L width",
        "node",
        "tree AS subtree",
    )
    *top_tiers, root = _build_tiers(top_leaves, groups.rows, layout)

    outer = _propagate_proofs(
        top_tiers,
        root.selectExpr("tree", "place", "'' proof", "node subroot", "node root"),
        layout,
    )
    outer = outer.selectExpr(
        "subtree tree", "0L place", "proof", "node subroot", "root"
    )
    outer = _propagate_proofs(tiers, outer, layout).select(outer.columns)
    return MerkleTree(
        layout, indexed.df.selectExpr(*node_exprs, "shown", "doc_id", "group"), outer
    )


def _with_superblock(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    return nodes.selectExpr("*", f"place DIV {layout.superblock_nodes} AS superblock")


def _group_by_superblock(nodes: DataFrame, layout: TreeLayout) -> GroupedData:
    return _with_superblock(nodes, layout).groupBy("tree", "superblock")


def _build_tiers(
    leaves: DataFrame, max_width: int, layout: TreeLayout
) -> list[DataFrame]:
    """Build tiers from the leaves up until each tree has a single node. Always returns at least two tiers."""
    tiers = [leaves]
    while max_width > 1 or len(tiers) == 1:
        roots = _group_by_superblock(tiers[-1], layout).applyInPandas(
            lambda nodes: _superblock_root(nodes, layout), _NODES_SCHEMA
        )
        tiers.append(store(roots).df)
        max_width = -(-max_width // layout.superblock_nodes)
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], proofs: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Propagate ``proof``, ``subroot`` and ``root`` from the nodes above ``tiers`` down to the lowest tier."""
    for tier in reversed(tiers):
        outer = proofs.selectExpr(
            "tree AS outer_tree", "place AS outer_place", "proof", "subroot", "root"
        )
        schema = tier.select(
            "*", *named(proof="''", subroot="''", root="''", folded_root="''")
        ).schema.toNullable()
        cogrouped = _group_by_superblock(tier, layout).cogroup(
            outer.groupBy("outer_tree", "outer_place")
        )
        proofs = cogrouped.applyInPandas(
            lambda nodes, parent: _prove_superblock(nodes, parent, layout), schema
        )
    return proofs


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: pd.DataFrame, layout: TreeLayout) -> list[list[str]]:
    """Compute a superblock's levels bottom-up from its sorted nodes.

    A single remaining node is rehashed as long as the full tree has other nodes at that level.
    """
    levels = [nodes["node"].tolist()]
    width = int(nodes["width"].iat[0])
    arity = layout.arity
    while width > 1 and len(levels) <= layout.superblock_levels:
        children = levels[-1]
        levels.append(
            [
                _digest("".join(children[start : start + arity]))
                for start in range(0, len(children), arity)
            ]
        )
        width = -(-width // arity)
    return levels


def _superblock_root(nodes: pd.DataFrame, layout: TreeLayout) -> pd.DataFrame:
    first_row = nodes.iloc[0]
    root_level = _levels(nodes.sort_values("place"), layout)[-1]
    width = -(-first_row["width"] // layout.superblock_nodes)
    return pd.DataFrame(
        {
            "tree": first_row["tree"],
            "place": first_row["superblock"],
            "width": width,
            "node": root_level,
        }
    )


def _prove_superblock(
    nodes: pd.DataFrame, parent: pd.DataFrame, layout: TreeLayout
) -> pd.DataFrame:
    nodes = nodes.sort_values("place").drop(columns="superblock")
    outer = parent.iloc[0]
    proofs = [outer["proof"]]
    for level in reversed(_levels(nodes, layout)[:-1]):
        proofs = [
            _encode_proof_step(level, index, layout.arity)
            + proofs[index // layout.arity]
            for index in range(len(level))
        ]
    start_digests = (
        nodes["shown"].fillna(nodes["node"]) if "shown" in nodes else nodes["node"]
    )
    computed_roots = list(map(_apply_proof, start_digests.tolist(), proofs))
    return nodes.assign(
        proof=proofs,
        subroot=outer["subroot"],
        root=outer["root"],
        folded_root=computed_roots,
    )


def _encode_proof_step(level: list[str], place: int, arity: int) -> str:
    start = place - place % arity
    return "".join(
        [*level[start:place], _OWN_PLACE, *level[place + 1 : start + arity], _STEP_END]
    )


def _apply_proof(node: str, proof: str) -> str:
    for step in proof.split(_STEP_END)[:-1]:
        node = _digest(step.replace(_OWN_PLACE, node))
    return node
