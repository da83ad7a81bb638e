"""Tests for Merkle manifests against a pure-Python reference tree, and for audits of corrupted copies."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from affinity.llm import merkle
from affinity.llm.merkle import (
    TreeLayout,
    MerkleTree,
    audit_copy,
    build_manifest,
    changes_between,
    root_from_proof,
    sibling_digests,
)
from affinity.plans.stored import store
from tests.comparison import assert_rows, track_shuffle_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Group sizes cover a single leaf, exactly one and two four-leaf superblocks, and one leaf past a superblock boundary.
GROUP_SIZES = {"en": 37, None: 3, "": 1, "Z": 4, "é": 5, "😀": 8, "～": 17}
ROWS = [
    (97 * n % 101, generate_text((lang, n), 5), lang, None)
    for lang, size in GROUP_SIZES.items()
    for n in range(size)
]


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's proof (its sibling digests, concatenated from leaf to root)."""
    positions, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, pos in enumerate(positions):
            proofs[leaf_index] += "".join(
                node
                for n, node in enumerate(sibling_groups[pos // arity])
                if n != pos % arity
            )
        positions, nodes = [pos // arity for pos in positions], [
            sha256_hex(*siblings) for siblings in sibling_groups
        ]
    return nodes[0], proofs


def expected_manifest(rows, arity):
    def group_key(row):
        return row.lang is not None, (row.lang or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            group_key(row),
            row.doc_id is None,
            row.doc_id or 0,
            leaf_of(row),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, group_key)]
    subtrees = [tree(list(map(leaf_of, members)), arity) for members in groups]
    root, group_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (
            row.doc_id,
            pos,
            leaf_of(row),
            subroot,
            root,
            leaf_proofs[pos] + group_proof,
            root,
            True,
            root,
        )
        for members, (subroot, leaf_proofs), group_proof in zip(
            groups, subtrees, group_proofs
        )
        for pos, row in enumerate(members)
    ]


def refolded(manifest):
    return manifest.withColumns(
        {
            "refolded": root_from_proof(col("leaf"), "proof"),
            "proof": sibling_digests("proof"),
        }
    )


def assert_manifest(docs, layout):
    actual = build_manifest(
        with_clashing_columns(docs).withColumn("node", lit(1)), layout
    )
    assert_rows(refolded(actual), expected_manifest(docs.collect(), layout.arity))


def make_docs_with_ids(spark, doc_ids):
    return with_clashing_columns(
        documents(spark, [(doc_id, None) for doc_id in doc_ids])
    )


@pytest.mark.parametrize("arity, levels", [(2, 10), (2, 2), (3, 1)])
def test_manifest_matches_brute_force_for_any_superblock_size(spark, arity, levels):
    assert_manifest(
        documents(spark, ROWS + EDGE_CASE_TEXTS),
        TreeLayout(arity=arity, superblock_levels=levels),
    )


def test_manifest_handles_many_groups_and_heavily_duplicated_row(spark, tight):
    rows = [(n, "text", f"lang {n % 40}") for n in range(60)] + [(7, "again")] * 30
    assert_manifest(documents(spark, rows), TreeLayout(superblock_levels=3))


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    assert_manifest(documents(spark, [(None, None, None, None)]), TreeLayout())
    assert build_manifest(documents(spark, [])).count() == 0


def test_task_holds_at_most_one_superblock(spark, monkeypatch):
    original_levels = merkle._levels

    def levels_with_size_limit(nodes, layout):
        if len(nodes) > 8:
            raise MemoryError(len(nodes))
        return original_levels(nodes, layout)

    monkeypatch.setattr(merkle, "_levels", levels_with_size_limit)
    assert_manifest(
        documents(spark, [(n, "") for n in range(200)]), TreeLayout(superblock_levels=3)
    )


def test_presented_row_verifies_only_if_all_fields_match(spark):
    # Simulated corruption: replace an empty string with null, and move a character across a field boundary.
    presented_expr = "doc_id, IF(doc_id = 2, 'webe', source) source, IF(doc_id = 2, 'n', lang) lang, n_chars"
    presented_expr = f"IF(doc_id = 3, NULL, struct({presented_expr}, IF(doc_id = 1, NULL, text) AS text))"
    docs = documents(spark, [(n, "") for n in range(5)]).withColumn(
        "now", expr(presented_expr)
    )
    actual = build_manifest(docs, presented="now").selectExpr(
        "doc_id", "root", "verified", "folded_root = root"
    )
    root = expected_manifest(docs.collect(), 2)[0][4]
    assert_rows(actual, [(n, root, n in (0, 4), n in (0, 4)) for n in range(5)])


def test_audit_detects_altered_missing_duplicate_and_forged_rows(spark):
    rows = [(n, generate_text(n, 5)) for n in (0, 0, 1, 2, 3, 4)]
    manifest = store(build_manifest(documents(spark, rows))).df
    root = manifest.first().root
    assert audit_copy(documents(spark, rows), manifest, root).count() == 0

    # Simulated corruption. The forged row has its own manifest entry.
    corrupted_docs = documents(
        spark, [*rows[:2], (1, "altered"), rows[4], rows[5], rows[5], (9, "forged")]
    )
    forged_manifest = manifest.union(manifest).union(
        build_manifest(corrupted_docs.where("doc_id = 9"))
    )
    assert_rows(
        audit_copy(corrupted_docs, forged_manifest, root).drop("leaf"),
        [(1, 1, 0), (1, 0, 1), (2, 1, 0), (4, 1, 2), (9, 0, 1)],
    )


def test_manifest_diff_reports_changes_without_shuffling_unchanged_groups(spark):
    unchanged = [(n, "same", "de") for n in range(6, 3_000)] + [(0, "stays", "en")]
    before = [
        (1, "old", "en"),
        (2, "goes", "en"),
        (3, "moves", "en"),
        (4, "twice", None),
        (None, "", "fr"),
    ]
    after = [
        (1, "new", "en"),
        (3, "moves", "es"),
        *[(4, "twice", None)] * 2,
        (5, None, "en"),
        (6, "second row", "en"),
    ]
    old, new = (
        store(build_manifest(documents(spark, unchanged + rows))).df
        for rows in (before, after)
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        changes = changes_between(old, new).collect()
    assert_rows(
        changes,
        [
            *((n, "altered") for n in (1, 3, 4, 6)),
            (2, "removed"),
            (None, "removed"),
            (5, "added"),
        ],
    )
    assert sum(shuffle_rows) < 100
    assert (
        changes_between(old, old).count()
        == changes_between(old.limit(0), new.limit(0)).count()
        == 0
    )


def test_saved_tree_generates_proofs_for_requested_ids(spark, any_scale, tmp_path):
    docs = documents(spark, ROWS + EDGE_CASE_TEXTS)
    layout = TreeLayout(arity=3, superblock_levels=2)
    MerkleTree.of(docs, layout).save(str(tmp_path))
    loaded = MerkleTree.load(spark, str(tmp_path))
    expected = expected_manifest(docs.collect(), 3)
    assert (loaded.layout, loaded.root()) == (layout, expected[0][4])
    requested_ids = [None, 97, 904, 904, 2**62, 12_345]
    assert_rows(
        refolded(loaded.prove(make_docs_with_ids(spark, requested_ids))),
        [row for row in expected if row[0] in requested_ids],
    )


def test_proof_shuffles_only_its_own_superblock(spark):
    merkle_tree = MerkleTree.of(documents(spark, [(n, "") for n in range(20_000)]))
    with track_shuffle_rows(spark) as shuffle_rows:
        assert_rows(
            merkle_tree.prove(make_docs_with_ids(spark, [7_000])).select(
                "doc_id", "verified"
            ),
            [(7_000, True)],
        )
    assert 1_024 <= sum(shuffle_rows) < 1_200
    assert merkle_tree.prove(make_docs_with_ids(spark, [])).count() == 0


def test_upserts_and_deletes_match_full_rebuild(spark):
    upserts = [
        (904, "replaces three rows", "de"),
        (None, None, None),
        *[(5_000, "new", "new language")] * 2,
    ]
    deleted_ids = [0, 97, 904, 12_345]
    merkle_tree = MerkleTree.of(
        documents(spark, ROWS + EDGE_CASE_TEXTS), TreeLayout(superblock_levels=4)
    )
    updated = merkle_tree.updated(
        with_clashing_columns(documents(spark, upserts)),
        make_docs_with_ids(spark, deleted_ids),
    )
    merged_rows = [
        row for row in ROWS + EDGE_CASE_TEXTS if row[0] not in (*deleted_ids, None)
    ] + upserts
    assert_rows(
        refolded(updated.manifest()),
        expected_manifest(documents(spark, merged_rows).collect(), 2),
    )


def test_empty_tree_can_be_saved_and_updated(spark, tmp_path):
    MerkleTree.of(documents(spark, [])).save(str(tmp_path))
    empty_tree = MerkleTree.load(spark, str(tmp_path))
    docs = documents(spark, [(1, "first")])
    assert empty_tree.root() is None
    assert empty_tree.updated(docs).root() == leaf_of(docs.first())
