"""Tests that decontamination flags injected leaks, keeps clean documents, and has high recall against brute force."""

import math
import random
from collections import Counter
from difflib import SequenceMatcher
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import arrays, latent, term_pairs
from affinity.llm.corpus import SCHEMAS
from affinity.llm.decontamination import decontaminate, find_leaks, flag_contamination
from affinity.llm.passage_search import Settings, heaviest_common_subsequence
from affinity.plans.limits import BROADCAST_BYTES
from affinity.plans.stored import store
from tests.comparison import assert_rows, stage_figures
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (0, generate_text("first", 40)),
    (1, generate_text("second", 14)),
    (2, generate_text("third", 300)),
    (3, None),
    (4, "ba ce"),
    (5, ""),
]
BENCHMARK_ITEMS += [(6, "天地玄黄，宇宙洪荒。日月盈昃")] * 2


def surround_with_filler(seed, passage):
    return f"{generate_text((seed, 'before'), 17 * seed % 90)} {passage} {generate_text((seed, 'after'), 100)}"


def perturb_text(text, seed, fraction):
    """Randomly replace or drop approximately `fraction` of the words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["", "so to say"]) if rng.random() < fraction else word
        for word in text.split()
    )


CONTAMINATED_DOCS = {
    10: (BENCHMARK_ITEMS[0][1], [0]),
    11: (surround_with_filler(11, BENCHMARK_ITEMS[1][1]), [1]),
    12: (
        surround_with_filler(
            12, "“" + BENCHMARK_ITEMS[0][1].upper().replace(" ", ",\n") + "”"
        ),
        [0],
    ),
    13: (surround_with_filler(13, perturb_text(BENCHMARK_ITEMS[0][1], 1, 0.2)), [0]),
    14: (
        surround_with_filler(14, " ".join(BENCHMARK_ITEMS[2][1].split()[100:170])),
        [2],
    ),
    15: (
        f"{BENCHMARK_ITEMS[1][1]} {generate_text('very long', 20_000)} {BENCHMARK_ITEMS[0][1]}",
        [0, 1],
    ),
    22: ("Ba, ce!", [4]),
    16: ("古文天地玄黄宇宙洪荒日月盈昃云云", [6]),
    904: (surround_with_filler(17, BENCHMARK_ITEMS[1][1]), [1]),
    None: (surround_with_filler(18, BENCHMARK_ITEMS[0][1]), [0]),
}
CLEAN_DOCS = [
    (20, surround_with_filler(20, " ".join(BENCHMARK_ITEMS[0][1].split()[:7]))),
    (21, surround_with_filler(21, " ".join(reversed(BENCHMARK_ITEMS[0][1].split())))),
    (23, "ba ce di"),
    *((n, generate_text(n, 150)) for n in range(30, 60)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def corpus(spark):
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in CONTAMINATED_DOCS.items()] * 2
        + CLEAN_DOCS,
    )
    return with_clashing_columns(docs), spark.createDataFrame(
        BENCHMARK_ITEMS, SCHEMAS["benchmark"]
    )


@pytest.mark.parametrize("block_passages", [10_000, 7])
def test_flags_injected_leaks(corpus, block_passages):
    flagged = flag_contamination(*corpus, Settings(block_passages=block_passages))
    expected = [
        (doc_id, True, item_ids) for doc_id, (_, item_ids) in CONTAMINATED_DOCS.items()
    ] * 2
    assert_rows(
        flagged.select("doc_id", "contaminated", "item_ids"),
        expected + [(n, False, []) for n, _ in CLEAN_DOCS],
    )


def test_decontaminate_keeps_clean_rows_unchanged(spark, corpus):
    assert_rows(
        decontaminate(*corpus),
        with_clashing_columns(documents(spark, CLEAN_DOCS)).collect(),
    )


@pytest.mark.parametrize(
    "gap, expected",
    [(["aside"], [(1, 0.45, True)]), ([], [(1, 0.45, True), (2, 0.45, False)])],
    ids=["two short runs", "one long run needs no answer"],
)
def test_matching_answer_confirms_partial_match(spark, gap, expected):
    question = [f"term{n}" for n in range(40)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(question), "Forty-two")],
        "item_id int, text string, answer string",
    )
    excerpt = " ".join([*question[:9], *gap, *question[9:18]])
    remainder = " ".join(reversed(question[18:]))
    docs = documents(
        spark,
        [
            (1, f"{excerpt} gives forty two"),
            (2, f"{excerpt} gives two forty"),
            (3, remainder),
            (4, remainder),
        ],
    )
    leaks = find_leaks(docs, benchmark).df
    assert_rows(
        leaks.select("key.doc_id", "evidence.overlap", "evidence.answer_found"),
        expected,
    )


def test_13_gram_match_is_flagged_regardless_of_overlap_ratio(spark):
    # Synthetic benchmark items.
    items = [
        [f"item{n}term{pos}" for pos in range(length)]
        for n, length in enumerate((55, 150))
    ]
    quotes = [
        (n, terms[start : start + 13])
        for n, terms in enumerate(items)
        for start in range(len(terms) - 12)
    ]
    rows = [
        (k, surround_with_filler(k, " ".join(quote)))
        for k, (_, quote) in enumerate(quotes)
    ]
    rows += [
        (1_000 + k, surround_with_filler(k, " ".join(quote[:12])))
        for k, (_, quote) in enumerate(quotes)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    leaks = find_leaks(documents(spark, rows), benchmark)
    assert leaks.rows == len(quotes)
    assert_rows(
        leaks.df.select("key.doc_id", "item_id"),
        [(k, n) for k, (n, _) in enumerate(quotes)],
    )


def test_matches_long_answers_alone_and_short_questions_with_their_answers(spark):
    # Synthetic questions and answers.
    solution = generate_text("solution", 200)
    items = [
        (1, generate_text("question", 30), solution),
        (2, "Capital of Zembla?", "Onhava on the gulf"),
        (3, None, "ba ce"),
    ]
    texts = [
        surround_with_filler(1, " ".join(solution.split()[:70])),
        surround_with_filler(2, "capital of Zembla: Onhava on the gulf"),
        surround_with_filler(3, "the capital of Zembla"),
        surround_with_filler(4, "Onhava on the gulf"),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string, answer string")
    flagged = flag_contamination(documents(spark, list(enumerate(texts))), benchmark)
    assert_rows(
        flagged.select("doc_id", "item_ids"), [(0, [1]), (1, [2]), (2, []), (3, [])]
    )


def test_recall_with_far_more_items_than_dimensions(spark):
    items = [(n, generate_text(("item", n), 15 + n % 45)) for n in range(1_500)]
    rows = [
        (n, surround_with_filler(n, perturb_text(text, n, n % 4 / 10)))
        for n, text in items[::5]
    ]

    def overlap_ratio(item_id, text):
        blocks = SequenceMatcher(
            None, items[item_id][1].split(), text.split(), autojunk=False
        ).get_matching_blocks()
        return sum(block.size for block in blocks) / len(items[item_id][1].split())

    expected = {(n, n) for n, text in rows if overlap_ratio(n, text) >= 0.6}
    leaks = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    actual = {tuple(row) for row in leaks.df.select("key.doc_id", "item_id").collect()}
    assert len(actual & expected) >= 0.97 * len(expected) > 250
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_finds_all_verbatim_copies_in_full_block(spark):
    # Synthetic benchmark items covering every length from 5 to 64 terms.
    items = [
        (n, generate_text(("item", n), 5 + n % 60))
        for n in range(Settings().block_passages)
    ]
    rows = [
        (n, surround_with_filler(n // 7, text))
        for n, text in items
        if n % 60 < 10 or n % 7 == 0
    ]
    leaks = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    actual = {tuple(row) for row in leaks.df.select("key.doc_id", "item_id").collect()}
    injected = {(n, n) for n, _ in rows}
    assert len(actual & injected) == len(injected)
    for doc_id, item_id in actual - injected:
        # A document can contain another short item as a subsequence by chance.
        remaining_terms = iter(dict(rows)[doc_id].split())
        assert all(term in remaining_terms for term in items[item_id][1].split())


@pytest.fixture(scope="module")
def large_benchmark():
    """Return 10,000 synthetic items of 5 to 64 terms, and documents containing an item with up to half its words changed."""
    items = [generate_text(("item", n), 5 + n % 60) for n in range(10_000)]
    injected_ids = [n for n in range(10_000) if n % 60 < 12 or n // 60 % 4 == 0]
    return items, [
        (
            n,
            surround_with_filler(
                n // 7, perturb_text(items[n], n, n // 240 % 5 / 10 + 0.1)
            ),
        )
        for n in injected_ids
    ]


def find_leaks_brute_force(items, rows):
    """Apply the verification rule to every item in every document region, without candidate generation."""
    items, doc_terms = [item.split() for item in items], {
        doc_id: text.split() for doc_id, text in rows
    }
    doc_freq = Counter(term for terms in doc_terms.values() for term in set(terms))
    idf = {
        term: 1 + math.log((len(doc_terms) + 1) / (doc_freq[term] + 1))
        for terms in items
        for term in terms
    }

    def weighted_lcs(item, region, weight_fn):
        scores = [0] * (len(region) + 1)
        for term in item:
            prev_scores = scores.copy()
            for pos, region_term in enumerate(region):
                scores[pos + 1] = max(
                    scores[pos],
                    prev_scores[pos + 1],
                    prev_scores[pos] + weight_fn(term) * (term == region_term),
                )
        return scores[-1]

    def ngrams(terms, length):
        return {
            tuple(terms[start : start + length])
            for start in range(len(terms) - length + 1)
        }

    def is_match(item, region):
        min_weight = (0.4 if tuple(item[-4:]) in ngrams(region, 4) else 0.5) * sum(
            map(idf.get, item)
        ) - 1e-9
        windows = (
            region[start : start + 4 * len(item)]
            for start, term in enumerate(region)
            if term in item
        )
        return any(
            weighted_lcs(item, shared_terms, idf.get) >= min_weight
            and weighted_lcs(item, shared_terms, bool) >= min(len(item), 8)
            for shared_terms in (
                [term for term in window if term in item] for window in windows
            )
            if len(shared_terms) >= min(len(item), 8)
            and sum(map(idf.get, shared_terms)) >= min_weight
        )

    # Bag-of-words overlap is an upper bound on subsequence overlap, so use it to prune nearly all pairs up front.
    term_ids = dict(zip(idf, range(len(idf))))
    counts = np.zeros((len(idf), len(items)), np.uint8)
    for item_id, item in enumerate(items):
        np.add.at(counts[:, item_id], list(map(term_ids.get, item)), 1)
    weights = np.float32(list(idf.values()))
    lengths = counts.sum(axis=0)
    item_weights = np.array([sum(map(idf.get, item)) for item in items])
    ngram_index = {
        ngram: item_id
        for item_id, item in enumerate(items)
        for ngram in ngrams(item, 13)
    }
    leaks = set()
    for doc_id, terms in doc_terms.items():
        leaks |= {
            (doc_id, ngram_index[ngram])
            for ngram in ngrams(terms, 13) & ngram_index.keys()
        }
        present_ids = [term_ids[term] for term in set(terms) & idf.keys()]
        shared_weights, shared_counts = (
            np.stack([weights[present_ids], np.ones(len(present_ids), np.float32)])
            @ counts[present_ids]
        )
        for item_id in np.flatnonzero(
            (shared_weights >= 0.399 * item_weights)
            & (shared_counts >= np.minimum(lengths, 8))
        ).tolist():
            regions = (
                terms[max(0, start - 32) : start + 96]
                for start in range(0, len(terms), 32)
            )
            if any(is_match(items[item_id], region) for region in regions):
                leaks.add((doc_id, item_id))
    return leaks


def test_recall_per_item_length_against_brute_force(spark, large_benchmark):
    items, rows = large_benchmark
    tables = documents(spark, rows), spark.createDataFrame(
        list(enumerate(items)), SCHEMAS["benchmark"]
    )
    expected = find_leaks_brute_force(items, rows)

    def min_recall(search_settings):
        actual = {
            tuple(row)
            for row in find_leaks(*tables, search_settings)
            .df.select("key.doc_id", "item_id")
            .collect()
        }
        assert actual <= expected
        actual, expected_counts = (
            Counter(item_id % 60 for _, item_id in pairs)
            for pairs in (actual, expected)
        )
        return min(actual[length] / expected_counts[length] for length in range(60))

    assert min_recall(Settings()) >= 0.9 > min_recall(Settings(min_cosine=2))


def test_block_count_does_not_change_results_or_trigger_refits(
    spark, large_benchmark, tmp_path
):
    items, rows = large_benchmark
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    tables = spark.read.parquet(f"{tmp_path}/docs"), spark.createDataFrame(
        list(enumerate(items)), SCHEMAS["benchmark"]
    )
    results, extra_scan_counts = [], set()
    for num_blocks in (1, 2, 5):
        with stage_figures(spark, "inputRecords") as input_records:
            results.append(
                sorted(
                    find_leaks(
                        *tables, Settings(block_passages=10_000 // num_blocks)
                    ).df.collect()
                )
            )
        extra_scan_counts.add(input_records.count(len(rows)) - num_blocks)
    assert results[0] == results[1] == results[2]
    assert extra_scan_counts in ({2}, {3})


def test_splits_block_exceeding_broadcast_limit(corpus, configure):
    expected = flag_contamination(*corpus).collect()
    configure(BROADCAST_BYTES.key, 150 * 4 * Settings().rank)
    assert_rows(flag_contamination(*corpus), expected)


def test_very_short_items_require_exact_match(spark):
    # Synthetic benchmark items.
    benchmark = spark.createDataFrame(
        [(1, "Define xanthophyll isomerase kinetics"), (2, "Why?")],
        SCHEMAS["benchmark"],
    )
    texts = [
        "define xanthophyll isomerase kinetics.",
        surround_with_filler(1, "Why define xanthophyll isomerase kinetics"),
        "Define the xanthophyll isomerase kinetics",
    ]
    flagged = flag_contamination(documents(spark, list(enumerate(texts))), benchmark)
    expected = [(0, True, [1], []), (1, False, [], [1, 2]), (2, False, [], [])]
    assert_rows(
        flagged.select("doc_id", "contaminated", "item_ids", "mentioned_ids"), expected
    )


def test_empty_tables(spark, corpus):
    docs, benchmark = corpus
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert flag_contamination(docs.limit(0), benchmark).count() == 0


def fit_term_space(spark, passages, texts, rank):
    """Fit a latent space and return the passages' term IDs, their offsets, and the space restricted to those terms."""
    hashes, offsets = latent.term_hashes(pa.array(passages))
    passage_terms = store(
        spark.createDataFrame(
            pa.table({"terms": arrays.to_lists(hashes.view(np.int64), offsets)})
        )
    )
    space = latent.fit_latent_space(
        documents(spark, list(enumerate(texts))), passage_terms, rank
    ).fetch(hashes)
    return latent.lookup_term_ids(hashes, space.hashes), offsets, space


def test_randomized_svd_recovers_leading_subspace(spark, monkeypatch):
    monkeypatch.setattr(latent, "_PANEL_PASSAGES", 70)
    monkeypatch.setattr(latent, "_STRIP_TERMS", 10)
    rng = random.Random(0)
    texts = [
        " ".join(f"t{n % 4}w{rng.randrange(12)}" for _ in range(40)) for n in range(200)
    ]
    term_ids, offsets, space = fit_term_space(spark, texts, texts, 4)

    matrix = (
        np.array(
            [
                np.bincount(row, minlength=49)
                for row in np.split(term_ids, offsets[1:-1])
            ]
        )
        * space.idf
    )
    expected = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[2][
        :4, 1:
    ]
    actual = np.linalg.qr(space.vectors[1:] / space.idf[1:, None])[0]
    assert np.linalg.svd(expected @ actual)[1].min() > 0.999


def test_latent_space_is_fitted_on_all_corpus_passages(spark, any_scale, monkeypatch):
    monkeypatch.setattr(latent, "_SERVED_TERMS", 10)
    rng = random.Random(0)
    words = [f"w{n}" for n in range(12)]
    query_passages = [" ".join(words[start : start + 3]) for start in range(0, 12, 3)]
    texts = [
        " ".join(rng.choices([*rng.sample(words, 3), "other"], k=n % 150))
        for n in range(2_500)
    ]
    texts += texts[7:8] * 500
    term_ids, _, space = fit_term_space(spark, query_passages, texts, 3)

    def gram_matrix(passages):
        rows = (
            np.array([[passage.count(word) for word in words] for passage in passages])
            * space.idf[term_ids]
        )
        return (
            rows.T
            @ (rows / np.maximum((rows**2).sum(axis=1, keepdims=True), 1))
            / len(rows)
        )

    corpus_passages = [
        terms[start : start + 64]
        for terms in map(str.split, texts)
        for start in range(0, len(terms), 64)
    ]
    expected = np.linalg.eigh(
        gram_matrix(map(str.split, query_passages)) + gram_matrix(corpus_passages)
    )[1][:, -3:]
    actual = np.linalg.qr(space.vectors[term_ids] / space.idf[term_ids, None])[0]
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)


def test_term_pair_tiles_sum_to_full_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(term_pairs, "_LOOSE_PRODUCTS", 5_000)
    rng = np.random.default_rng(0)
    matrix = rng.random((120, 5_000)) * (rng.random((120, 5_000)) < 0.006)
    vector = rng.random(5_000)
    chunks = [
        (*np.nonzero(chunk), chunk[chunk > 0])
        for chunk in (matrix[:0], *np.split(matrix, 3))
    ]
    partials = pa.Table.from_batches(
        [
            *term_pairs.partial_stripes(chunks[:3]),
            *term_pairs.partial_stripes(chunks[3:]),
        ]
    )
    stripes = term_pairs.sum_stripes(spark.createDataFrame(partials)).toArrow()
    product = np.zeros(5_000)
    for tile in np.unique(stripes["tile"]):
        rows, columns, values = term_pairs.tile_matrix(
            stripes.filter(stripes["tile"].to_numpy() == tile)
        )
        product[rows] += values @ vector[columns]
        product[columns] += values.T @ vector[rows]
    assert np.allclose(product, matrix.T @ (matrix @ vector))


def test_idf_is_computed_per_term_for_large_vocabulary(spark, any_scale):
    terms = [f"term{n}" for n in range(70_000)]
    texts = [" ".join(terms[::step]) for step in (2, 3, 5, 7)] + [None]
    term_ids, _, space = fit_term_space(
        spark, [" ".join(terms[n : n + 50]) for n in range(0, 70_000, 50)], texts, 2
    )
    doc_freq = sum(np.arange(70_000) % step == 0 for step in (2, 3, 5, 7))
    assert np.allclose(space.idf[term_ids], 1 + np.log(6 / (doc_freq + 1)))


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=7),
    st.lists(st.integers(0, 4), min_size=1, max_size=9),
)
@settings(deadline=None)
def test_heaviest_common_subsequence_matches_brute_force(first, second):
    def is_subsequence(terms):
        remaining_terms = iter(second)
        return all(term in remaining_terms for term in terms)

    expected = max(
        sum(terms)
        for size in range(len(first) + 1)
        for terms in combinations(first, size)
        if is_subsequence(terms)
    )
    assert heaviest_common_subsequence(
        np.array([first]), np.array([first]), np.array([second])
    ) == [expected]
