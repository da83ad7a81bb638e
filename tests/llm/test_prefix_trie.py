"""Tests for the conversation prefix trie against a brute-force reference keyed by full prefixes. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from affinity.llm import prefix_trie
from affinity.llm.corpus import SCHEMAS
from affinity.llm.prefix_trie import build_prefix_trie
from tests.comparison import assert_rows, track_shuffle_rows
from tests.llm.samples import with_clashing_columns

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_nodes n_leaves saved_tokens ends_sha256".split()


def generate_branching_turns(seed):
    rng = random.Random(seed)
    chats = [[]]
    for _ in range(40):
        base_chat = rng.choice(chats)
        chats.append(
            base_chat[: rng.randint(len(base_chat) // 2, len(base_chat))]
            + rng.choices(["a", "bb", "😀"], k=5)
        )
    chats += [chats[7]] * 20 + [chats[7][:3]] * 14
    conv_ids = rng.sample(range(-50, 2_000), len(chats))
    return [
        (n, 10 * turn, "user", text)
        for n, chat in zip(conv_ids, chats)
        for turn, text in enumerate(chat)
    ]


def group_conversations(rows, extra_ids=()):
    chats = {n: () for n in (*extra_ids, *(row[0] for row in rows)) if n is not None}
    normalized_rows = (
        (n, turn is not None, turn or 0, role or "", text or "")
        for n, turn, role, text in rows
        if n is not None
    )
    for n, _, _, *turn in sorted(normalized_rows):
        chats[n] += (tuple(turn),)
    return chats


def expected_trie_rows(rows, extra_ids=()):
    chats = group_conversations(rows, extra_ids)
    ids_by_prefix = defaultdict(list)
    for n, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[chat[:depth]].append(n)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        num_leaves = sum(not child_counts[other] for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        ends_sha256 = hashlib.sha256(
            ",".join(str(n) for n in conv_ids if chats[n] == node).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent_id, len(conv_ids), child_counts[node], len(
            subtree
        ), num_leaves, saved_tokens, ends_sha256


def make_turns_df(spark, rows):
    turns = with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["conversations"]))
    return turns.withColumns(
        dict.fromkeys(["depth", "owner", "tokens", "wording"], lit("theirs"))
    )


@pytest.mark.parametrize("band_height", [2, 3, 64])
def test_trie_matches_brute_force_for_any_band_height(spark, band_height):
    rows = generate_branching_turns(band_height)
    trie = build_prefix_trie(make_turns_df(spark, rows), band_height=band_height)
    assert_rows(trie.with_end_digests().select(COLUMNS), expected_trie_rows(rows))


def test_long_conversations_and_skewed_terminal_nodes_are_chunked(spark, tight):
    rows = generate_branching_turns(0) + [
        (n, turn, "user", str(turn % n)) for n in (5_003, 5_040) for turn in range(50)
    ]
    rows += [
        (6_000, turn, "user", str(turn) if turn else "only the first turn differs")
        for turn in range(50)
    ]
    assert_rows(
        build_prefix_trie(make_turns_df(spark, rows))
        .with_end_digests()
        .select(COLUMNS),
        expected_trie_rows(rows),
    )


def test_edge_case_rows(spark):
    rows = [
        *[
            (1, None, None, None),
            (1, -3, "user", "hi"),
            (2, 0, "", ""),
            (2, 1, "user", "hi"),
            (2, 1, "user", "hi"),
        ],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (4, 0, "user", "a"),
            (4, 1, "user", "b"),
        ],
        *[
            (5, None, "user", "b"),
            (5, None, "bot", "z"),
            (6, 0, "user", "b"),
            (6, 1, "user", "a"),
        ],
        *[
            (7, 0, "usera", ""),
            (None, 0, "user", "a"),
            (2**62, 0, "x", "é" * 300_000),
            (-1, 5, "x", "é" * 300_000),
        ],
    ]
    extra_ids = [-9, 1, 1, 88, None]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), spark.createDataFrame(zip(extra_ids), "conv_id int")
    )
    assert_rows(
        trie.with_end_digests().select(COLUMNS), expected_trie_rows(rows, extra_ids)
    )
    assert_rows(
        trie.paths.where("conv_id = 4"),
        [(4, 0, -9, False), (4, 1, 3, False), (4, 2, 3, True)],
    )


def test_deduplicates_shared_prefixes_and_restores_all_conversations(
    spark, any_scale, tmp_path
):
    rows = [
        *generate_branching_turns(1),
        (3_000, None, None, None),
        *[(3_000, 1, "bot", "again")] * 30,
        (None, 0, "user", "a"),
    ]
    turns = make_turns_df(spark, rows)
    chats = group_conversations(rows)
    trie = build_prefix_trie(turns)
    trie.distinct_turns(turns).write.parquet(f"{tmp_path}/turns")
    distinct_turns = spark.read.parquet(f"{tmp_path}/turns")
    expected = [
        (n, depth, *turn)
        for n, chat in chats.items()
        for depth, turn in enumerate(chat, 1)
    ]
    assert_rows(trie.restore(distinct_turns), expected)
    saved_tokens = sum(len(row[-1]) for row in expected) - sum(
        len(row.text) for row in distinct_turns.collect()
    )
    assert saved_tokens == trie.nodes.where("depth = 0").first().saved_tokens > 0

    proper_prefixes = {
        chat[:depth] for chat in chats.values() for depth in range(len(chat))
    }
    longest_ids = {
        chat: n
        for n, chat in sorted(chats.items(), reverse=True)
        if chat not in proper_prefixes
    }.values()
    assert_rows(
        trie.longest_conversations(turns),
        [row for row in turns.collect() if row.conv_id in longest_ids],
    )


def test_turn_weights_and_families_match_brute_force(spark, request):
    rows = [*generate_branching_turns(4), (3_000, None, None, None), (3_001, 0, "", "")]
    extra_ids = [-99, 4_000, None]
    trie = build_prefix_trie(
        make_turns_df(spark, rows),
        spark.createDataFrame(zip(extra_ids), "conv_id int"),
        band_height=64,
    )
    chats = group_conversations(rows, extra_ids)

    def ids_sharing_prefix(conv_id, depth):
        return [
            other_id
            for other_id, chat in chats.items()
            if chat[:depth] == chats[conv_id][:depth]
        ]

    turns = [
        (n, depth) for n, chat in chats.items() for depth in range(1, len(chat) + 1)
    ]
    for depth in (1, 6):
        assert_rows(
            trie.turn_weights(),
            [
                (
                    n,
                    pos,
                    1 / len(ids_sharing_prefix(n, pos)),
                    n == min(ids_sharing_prefix(n, pos)),
                )
                for n, pos in turns
            ],
        )
        assert_rows(
            trie.families(depth),
            [(n, min(ids_sharing_prefix(n, depth))) for n in chats],
        )
        request.getfixturevalue("tight")


def test_empty_input_yields_empty_trie(spark):
    trie = build_prefix_trie(make_turns_df(spark, []))
    assert (
        trie.with_end_digests().count()
        == trie.turn_weights().count()
        == trie.families(2).count()
        == 0
    )


def test_deep_trie_has_bounded_rollup_rounds_and_shuffle_size(spark, monkeypatch):
    depths = []
    original_subtree_totals = prefix_trie.subtree_totals
    monkeypatch.setattr(
        prefix_trie,
        "subtree_totals",
        lambda *args: depths.append(args[2]) or original_subtree_totals(*args),
    )
    turns = spark.range(40_000).selectExpr(
        "id % 2 conv_id", "id DIV 2 turn", "'' role", "string(id = 30001) text"
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        nodes = build_prefix_trie(turns, tokens=lit(1), band_height=16).nodes
    expected = [(0, depth, 2, 15_001 - max(depth, 1)) for depth in range(15_001)]
    expected += [(n, depth, 1, 0) for n in (0, 1) for depth in range(15_001, 20_001)]
    assert_rows(nodes.select("conv_id", "depth", "n_leaves", "saved_tokens"), expected)
    assert depths == [20_000, 1_250, 78, 4]
    # Exploding every node to all its ancestors would produce nearly 300 million rows.
    assert max(shuffle_rows) < 2 * turns.count()
