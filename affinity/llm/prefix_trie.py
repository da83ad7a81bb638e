"""Build a trie of conversations to find shared turn prefixes and measure the savings from deduplicating them.

Each node is a distinct prefix of turns. Prefixes are matched by a 128-bit fingerprint, the XOR of the hashes of each
turn and its depth (Zobrist, 1970), so texts are hashed map-side and long conversations can be split into slices.
A node is then keyed by its ``depth`` and its ``owner``, the lowest id among the conversations with that prefix.

Subtree totals use a depth-band rollup. The trie is partitioned into fixed-height bands, and each node is exploded
only to its ancestors within the same band. The band roots form a smaller trie that is rolled up recursively, and each
root's total is then propagated to the band above. A node therefore produces at most ``band_height`` rows, and the
number of rounds is the logarithm of the maximum depth in base ``band_height``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from affinity.functions.expressions import named
from affinity.llm.corpus import pack_row_struct
from affinity.plans.limits import SLICE_ROWS
from affinity.plans.ordering import with_position, with_position_in_group
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, measure_table, store
from affinity.plans.workspace import tidy

_HASH_COLUMNS = ("half_1", "half_2")
_NODE_COLUMNS = ["conv_id", "depth"]
_TURN_COLUMNS = [*_NODE_COLUMNS, "role", "text"]
_ID_LIST_EXPR = "array_join(sort_array(collect_list(member)), ',')"

# Maximum ids per chunk of a long id list, chosen so that a full batch of chunks stays small.
_IDS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie and the ``paths`` of the conversations through it.

    Each node has ``conv_id`` (its owner), ``depth``, ``parent_conv_id`` (its parent's owner, null at the root),
    ``n_convs`` (conversations passing through it), ``n_ends`` (conversations ending at it), ``tokens`` (in its last
    turn) and ``n_children``. Its subtree totals, which include the node itself, are ``n_nodes``, ``n_leaves`` and
    ``saved_tokens`` (the tokens of all but one conversation at each node).

    ``paths`` has one row ``(conv_id, depth, owner, is_end)`` per node of each conversation, starting with the root at
    depth 0. ``steps`` holds the turn hash for each conversation and depth.
    """

    nodes: DataFrame
    paths: DataFrame
    steps: DataFrame

    def longest_conversations(self, turns: DataFrame) -> DataFrame:
        """Return the rows of the conversation with the lowest id at each leaf, preserving all columns.

        This drops duplicates and conversations that are a prefix of another, while still covering every node.
        """
        leaf_owners = store(self.nodes.where("n_children = 0").select("conv_id"))
        keyed = pack_row_struct(turns, conv_id=col("conv_id").cast("bigint"))
        return skew_join(keyed, leaf_owners, ["conv_id"], "left_semi").select("row.*")

    def distinct_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``(conv_id, depth, role, text)`` for each non-root node, given the turns used to build the trie.

        Together with ``paths``, this represents all conversations with each shared prefix stored once. See ``restore``.
        """
        join_keys = ["conv_id", *_HASH_COLUMNS]
        owner_steps = store(self.steps.join(self.nodes, _NODE_COLUMNS, "left_semi"))
        contents = (
            _normalize_turns(turns, lit(0))
            .select("conv_id", *_content_hashes(), "wording.*")
            .distinct()
        )
        return skew_join(
            contents,
            owner_steps,
            join_keys,
            keys_from=self.steps.select(*join_keys).distinct(),
        ).select(*_TURN_COLUMNS)

    def restore(self, distinct_turns: DataFrame) -> DataFrame:
        """Reconstruct ``(conv_id, depth, role, text)`` for every original turn from the ``distinct_turns`` output."""
        owner_turns = measure_table(
            distinct_turns.select(*_TURN_COLUMNS).withColumnRenamed("conv_id", "owner")
        )
        return skew_join(
            self.paths.where("depth > 0"), owner_turns, ["owner", "depth"]
        ).select(*_TURN_COLUMNS)

    def turn_weights(self) -> DataFrame:
        """Return ``(conv_id, depth, weight, is_owner)`` for every turn, so shared prefixes count once in training.

        Each node has one owner, and its weights sum to 1 across conversations. Either column can weight a loss.
        """
        shared_nodes = store(
            self.nodes.where("n_convs > 1").selectExpr(
                "conv_id AS owner", "depth", "n_convs"
            )
        )
        with_counts = skew_join(
            self.paths.where("depth > 0"), shared_nodes, ["owner", "depth"], "left"
        )
        return with_counts.selectExpr(
            *_NODE_COLUMNS,
            "1 / nvl(n_convs, 1) AS weight",
            "owner = conv_id AS is_owner",
        )

    def families(self, depth: int) -> DataFrame:
        """Return ``(conv_id, family)``, where ``family`` is the lowest id with the same first ``depth`` turns.

        Shorter conversations, including empty ones, are grouped only with their exact duplicates. Splitting by family
        prevents a held-out conversation's prefix of that length, or any duplicate, from leaking into the training set.
        """
        if depth < 1:
            raise ValueError(f"A family shares at least one turn, not {depth}")
        short_convs = self.paths.where(f"is_end AND depth < {depth}")
        short_families = store(
            short_convs.groupBy("owner", "depth").agg(*named(family="min(conv_id)"))
        )
        long_convs = self.paths.where(f"depth = {depth}").selectExpr(
            "conv_id", "owner AS family"
        )
        return long_convs.union(
            skew_join(short_convs, short_families, ["owner", "depth"]).select(
                long_convs.columns
            )
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined conversation ids ending at each.

        Arbitrarily long id lists are sorted and serialized in chunks across many tasks. SHA-256 cannot be
        parallelized, so the chunks of each list are then streamed through a single hasher, one batch at a time.
        """
        max_ids = SLICE_ROWS.of(self.nodes.sparkSession)
        ends = self.paths.where("is_end").selectExpr(
            "owner AS conv_id", "depth", "conv_id AS member"
        )
        hot_nodes = store(
            self.nodes.where(f"n_ends > {max_ids}").select(*_NODE_COLUMNS)
        )
        regular_ends = skew_join(ends, hot_nodes, _NODE_COLUMNS, "left_anti")
        digests = regular_ends.groupBy(*_NODE_COLUMNS).agg(
            *named(ends_sha256=f"sha2({_ID_LIST_EXPR}, 256)")
        )
        if hot_nodes.rows:
            hot_ends = with_position(
                skew_join(ends, hot_nodes, _NODE_COLUMNS, "left_semi"),
                [*_NODE_COLUMNS, "member"],
            ).df
            chunk_key = named(piece=f"position DIV {min(max_ids, _IDS_PER_CHUNK)}")
            chunks = hot_ends.groupBy(*_NODE_COLUMNS, *chunk_key).agg(
                *named(ids=_ID_LIST_EXPR)
            )
            sorted_chunks = chunks.repartition(*_NODE_COLUMNS).sortWithinPartitions(
                *_NODE_COLUMNS, "piece"
            )
            digests = digests.union(
                sorted_chunks.mapInArrow(_digest_chunks, digests.schema.toNullable())
            )
        return self.nodes.join(digests, _NODE_COLUMNS, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


@tidy
def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    band_height: int = 8,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. Two turns are equal if their role and text match.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``tokens`` is the
    token count of a turn and defaults to its text length in code points. ``band_height`` does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, texts are hashed without truncation, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. With no conversations the trie has no nodes, not even a root. Other columns are ignored.
    """
    if band_height < 2:
        raise ValueError(f"A band must be at least two nodes high, not {band_height}")
    numbered_turns = _number_turns(turns, length("text") if tokens is None else tokens)
    prefixes = store(
        _prefix_fingerprints(numbered_turns).unionByName(
            _empty_prefixes(numbered_turns.df, conversations)
        )
    )

    prefix_keys = ["depth", *_HASH_COLUMNS]
    node_aggs = named(
        owner="min(conv_id)",
        n_convs="count(*)",
        n_ends="count_if(is_end)",
        tokens="max(tokens)",
    )
    prefix_stats = store(prefixes.df.groupBy(*prefix_keys).agg(*node_aggs))
    shared_prefixes = store(
        prefix_stats.df.where("n_convs > 1").select(*prefix_keys, "owner")
    )
    with_owners = skew_join(prefixes.df, shared_prefixes, prefix_keys, "left")
    paths = store(
        with_owners.selectExpr(
            "conv_id", "depth", "coalesce(owner, conv_id) AS owner", "is_end"
        )
    )

    nodes = _with_parent_and_child_count(
        prefix_stats.select("owner AS conv_id", "depth", "n_convs", "n_ends", "tokens"),
        paths,
    )
    measures = named(
        n_nodes="1L",
        n_leaves="bigint(n_children = 0)",
        saved_tokens="(n_convs - 1) * tokens",
    )
    totals = subtree_totals(
        nodes.df.select(*_NODE_COLUMNS, *measures),
        paths.df,
        numbered_turns.stats["largest_group"],
        band_height,
    )
    steps = numbered_turns.df.selectExpr("conv_id", "position AS depth", *_HASH_COLUMNS)
    return PrefixTrie(store(nodes.df.join(totals, _NODE_COLUMNS)).df, paths.df, steps)


def subtree_totals(
    amounts: DataFrame, paths: DataFrame, deepest: int, band_height: int
) -> DataFrame:
    """Sum every non-key column over each node's subtree, given one ``(conv_id, depth, ...)`` row per node.

    Ancestors are looked up on the path of the node's owner, so no join has a hot key. The many rows that share a
    common ancestor are partially aggregated before the shuffle.
    """
    measures = [name for name in amounts.columns if name not in _NODE_COLUMNS]
    sums = named(**{name: f"sum({name})" for name in measures})
    band = named(band=f"depth DIV {band_height}")
    band_owners = paths.groupBy("conv_id", *band).agg(
        *named(owners="sort_array(collect_list(struct(depth, owner))).owner")
    )

    def join_band_owners(df: DataFrame) -> DataFrame:
        return df.select("*", *band).join(band_owners, ["conv_id", "band"])

    if deepest >= band_height:
        band_owners = store(band_owners).df
        root_subtotals = (
            join_band_owners(amounts)
            .groupBy(*named(conv_id="owners[0]", depth="band"))
            .agg(*sums)
        )
        root_paths = paths.where(f"depth % {band_height} = 0").withColumn(
            "depth", band[0]
        )
        root_totals = subtree_totals(
            store(root_subtotals).df, root_paths, deepest // band_height, band_height
        )
        parent_amounts = root_totals.where("depth > 0").withColumn(
            "depth", expr(f"depth * {band_height} - 1")
        )
        amounts = amounts.unionByName(store(parent_amounts).df)

    ancestors_expr = f"posexplode(slice(owners, 1, int(depth % {band_height}) + 1)) AS (level, owner)"
    exploded = join_band_owners(amounts).selectExpr("band", ancestors_expr, *measures)
    return exploded.groupBy(
        *named(conv_id="owner", depth=f"band * {band_height} + level")
    ).agg(*sums)


def _normalize_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    content_expr = "struct(nvl(role, '') AS role, nvl(text, '') AS text)"
    return turns.where("conv_id IS NOT NULL").select(
        *named(conv_id="bigint(conv_id)", turn="struct(turn)", wording=content_expr),
        coalesce(tokens.cast("bigint"), lit(0)).alias("tokens"),
    )


def _content_hashes() -> list[Column]:
    return named(**{name: f"xxhash64('{name}', wording)" for name in _HASH_COLUMNS})


def _number_turns(turns: DataFrame, tokens: Column) -> Table:
    """Compute each turn's hash and ``position``. Text is shuffled only to break ties between differing turns."""
    normalized = _normalize_turns(turns, tokens)
    projection = [
        "conv_id",
        "turn",
        "tokens",
        *_content_hashes(),
        monotonically_increasing_id().alias("copy"),
    ]
    hashed = store(normalized.select(*projection)).df
    sort_keys = ["turn", "copy"]

    hashes_differ = " OR ".join(f"min({name}) != max({name})" for name in _HASH_COLUMNS)
    ties = store(
        hashed.groupBy("conv_id", "turn")
        .agg(*named(is_tie=hashes_differ))
        .where("is_tie")
    )
    if ties.rows:
        flagged = skew_join(
            normalized, ties, ["conv_id", "turn"], "left", keys_from=hashed
        )
        hashed = store(
            flagged.select(*projection, *named(tie_break="IF(is_tie, wording, NULL)"))
        ).df
        sort_keys = ["turn", "tie_break", "copy"]
    return with_position_in_group(hashed, ["conv_id"], sort_keys)


def _prefix_fingerprints(numbered_turns: Table) -> DataFrame:
    """Fingerprint each prefix by combining the running XOR within its slice with the XOR of all earlier slices."""
    slice_rows = SLICE_ROWS.of(numbered_turns.spark)
    steps = numbered_turns.df.select(
        "conv_id",
        *named(
            depth="position",
            tokens="tokens",
            is_end="position = group_rows",
            slice=f"position DIV {slice_rows}",
        ),
        *named(**{name: f"xxhash64(position, {name})" for name in _HASH_COLUMNS}),
    )
    slice_window = (
        "OVER (PARTITION BY conv_id, slice ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    prefixes = steps.withColumns(
        {name: expr(f"bit_xor({name}) {slice_window}") for name in _HASH_COLUMNS}
    )
    if numbered_turns.stats["largest_group"] >= slice_rows:
        conv_window = (
            "OVER (PARTITION BY conv_id ORDER BY slice ROWS UNBOUNDED PRECEDING)"
        )
        slice_aggs = named(
            is_last="bool_or(is_end)",
            **{name: f"bit_xor({name})" for name in _HASH_COLUMNS},
        )
        non_final_slices = (
            steps.groupBy("conv_id", "slice").agg(*slice_aggs).where("NOT is_last")
        )
        running_xors = (
            f"bit_xor({name}) {conv_window} AS earlier_{name}" for name in _HASH_COLUMNS
        )
        prior_xors = non_final_slices.selectExpr("conv_id", "slice", *running_xors)
        prior_xors = store(prior_xors.withColumn("slice", col("slice") + 1))
        prefixes = prefixes.join(prior_xors.joinable, ["conv_id", "slice"], "left")
        prefixes = prefixes.withColumns(
            {name: expr(f"{name} ^ nvl(earlier_{name}, 0)") for name in _HASH_COLUMNS}
        )
    return prefixes.select("conv_id", "depth", "tokens", "is_end", *_HASH_COLUMNS)


def _empty_prefixes(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return the empty prefix (the root row) for every conversation."""
    roots = numbered_turns.where("position = 1").selectExpr(
        "conv_id", "false AS is_end"
    )
    if conversations is not None:
        extra_roots = conversations.selectExpr("bigint(conv_id)", "true").dropna()
        roots = (
            roots.union(extra_roots)
            .groupBy("conv_id")
            .agg(*named(is_end="bool_and(is_end)"))
        )
    return roots.select(
        "*", *named(**dict.fromkeys(("depth", "tokens", *_HASH_COLUMNS), "0L"))
    )


def _with_parent_and_child_count(nodes: Table, paths: Table) -> Table:
    """Add ``parent_conv_id`` and ``n_children``. Both joins are one-to-one."""
    parents = paths.select("conv_id", "depth + 1 AS depth", "owner AS parent_conv_id")
    with_parents = store(nodes.df.join(parents.df, _NODE_COLUMNS, "left")).df
    child_counts = with_parents.groupBy(
        *named(conv_id="parent_conv_id", depth="depth - 1")
    ).agg(*named(n_children="count(*)"))
    return store(
        with_parents.join(child_counts, _NODE_COLUMNS, "left").fillna({"n_children": 0})
    )


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 digest per node from its id chunks, which must be sorted by node and chunk."""

    def iter_digests() -> Iterator[dict]:
        for node_key, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*_NODE_COLUMNS),
        ):
            hasher = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield dict(zip(_NODE_COLUMNS, node_key), ends_sha256=hasher.hexdigest())

    digests = iter_digests()
    while rows := list(islice(digests, _IDS_PER_CHUNK)):
        yield pa.RecordBatch.from_pylist(rows)
