"""Property-based tests of batched word splitting, hashing and tokenization against pure Python references."""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from affinity.llm import arrays
from affinity.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.samples import split_words

TEXT_FRAGMENTS = [
    *"aB7.'é字😀́ \t\n\r\x0b\x1c\x85\xa0 　Σ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_do_not_cross_text_boundaries(texts):
    words = arrays.WordBatch.of(pa.array(["before", *texts])[1:])
    actual = [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]
    assert actual == [[word.encode() for word in split_words(text)] for text in texts]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 13))
@settings(deadline=None)
def test_window_hashes_match_iff_windows_are_equal(words, length):
    hashes = arrays.window_hashes(
        arrays.WordBatch.of(pa.array([" ".join(words)])).hashes(), length
    ).tolist()
    windows = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_are_bounded_and_do_not_split_texts():
    texts = pa.array(["x" * 84] * 5 + ["y" * 1_000, None, ""])
    assert list(arrays.slices(texts, 200)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
        slice(6, 8),
    ]
    assert not list(arrays.slices(texts[:0]))


@cache
def encoder_and_tokenizer(spark, name):
    return Encoder.load(spark, tokenizer_path(name), end_id=1), Tokenizer.from_file(
        tokenizer_path(name)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXTS)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(spark, name, texts):
    encoder, tokenizer = encoder_and_tokenizer(spark, name)
    ids, bounds = encoder.encode(pa.array(texts))
    assert encoder.by_words
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoder = Encoder.load(spark, str(tmp_path / "spaced.json"), end_id=70_000)
    assert not encoder.by_words
    assert encoder.encode(pa.array(["a\nb c"]))[0].tolist() == [
        *tokenizer.encode("a\nb c").ids,
        70_000,
    ]
