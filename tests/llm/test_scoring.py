"""Test count-based context tree weighting (CTW) against sequential CTW, and the unigram baseline against its formula."""

import math
import random
from collections import Counter, defaultdict

import pytest

from affinity.llm.corpus import read_table
from affinity.llm.scoring import LanguageModel
from affinity.plans.limits import SLICE_ROWS
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_clashing_columns,
    split_words,
)

TRAINING_TEXTS = [
    "the cat  sat",
    "The CAT sat on\nthe mat",
    "tête à tête",
    None,
    "the cat  sat",
]


def extract_bit_contexts(text, depth):
    """Yield ``(preceding bits in the byte, preceding bytes in reverse order, bit)`` for each bit of the text."""
    data = b"\n" * depth + " ".join(split_words(lower_ascii(text))).encode() + b"\n"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], bits[
                bit_index
            ]


def ctw_probability(events, level, depth):
    """Return the weighted probability of the ``(context, bit)`` events at a context tree node."""
    kt_estimate = 1.0
    bit_counts = Counter()
    children = defaultdict(list)
    for count, (context, bit) in enumerate(events):
        kt_estimate *= (bit_counts[bit] + 0.5) / (count + 1)
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            ctw_probability(child_events, level + 1, depth)
            for child_events in children.values()
        )
    ) / 2


def expected_ctw_score(text, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for training_text in TRAINING_TEXTS
        for event in extract_bit_contexts(training_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(
            ctw_probability([*trees[prefix], (context, bit)], 0, depth)
            / ctw_probability(trees[prefix], 0, depth)
        )
        for prefix, context, bit in extract_bit_contexts(text, depth)
    )


def expected_unigram_scores(training_texts, rows):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), total, score


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 1_000), (4, 5), (6, 0)])
@pytest.mark.parametrize(
    "subtree_grams",
    [SLICE_ROWS.default, 1],
    ids=["whole subtrees", "heavy subtrees divided"],
)
def test_scores_match_reference(spark, configure, depth, broadcast_keys, subtree_grams):
    configure(SLICE_ROWS.key, subtree_grams)
    rows = list(enumerate(["the cat sat", "a tête on the hat", "", "😀 unseen"]))
    model = LanguageModel.train(
        documents(spark, list(enumerate(TRAINING_TEXTS))), depth
    )
    assert (model.tree.divided.rows > 0) == (subtree_grams == 1 and depth > 2)
    scored_df = model.score(documents(spark, rows), broadcast_keys)
    expected = [
        (*baseline, expected_ctw_score(text, depth))
        for baseline, (_, text) in zip(
            expected_unigram_scores(TRAINING_TEXTS, rows), rows
        )
    ]
    assert_rows(scored_df.drop("n_bytes", "bits_per_byte"), expected)


def test_edge_case_rows_are_scored_independently(spark, tight):
    model = LanguageModel.train(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS[:8])), depth=3
    )
    scored_df = model.score(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), broadcast_keys=50
    )
    expected = expected_unigram_scores(
        [text for _, text in EDGE_CASE_TEXTS[:8]], EDGE_CASE_TEXTS
    )
    assert_rows(
        scored_df.selectExpr(*scored_df.columns[:5], "score < 0"),
        [(*row, True) for row in expected],
    )


def test_empty_model_and_empty_input(spark):
    model = LanguageModel.train(documents(spark, []))
    scored_df = model.score(documents(spark, [(1, "ab  c")]))
    assert_rows(
        scored_df.select("n_known", "base_score", "n_bytes", "bits_per_byte"),
        [(0, 0.0, 5, 8.0)],
    )
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_text_has_lower_bits_per_byte_than_noise(spark, data_root):
    docs_df = read_table(spark, f"{data_root}/sf0.001", "documents")
    held_out = docs_df.where("doc_id = 100").first().text
    rows = [
        (0, held_out),
        (1, generate_text(0, 200)),
        (2, "".join(random.Random(0).sample(held_out, len(held_out)))),
    ]
    scored_df = LanguageModel.train(docs_df.where(docs_df.text != held_out)).score(
        documents(spark, rows)
    )
    bits_per_byte = [row.bits_per_byte for row in scored_df.orderBy("doc_id").collect()]
    assert bits_per_byte[0] < 3 < 5 < min(bits_per_byte[1:])
