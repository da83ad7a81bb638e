"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

Most of a corpus consists of a few hundred thousand repeated words. If the tokenizer encodes words independently, each
worker caches token ids by word and calls the tokenizer only on cache misses. This produces the same ids as encoding
whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from affinity.llm import arrays

# Total and per-word byte limits for each worker's cache, which keeps the first million or so words without eviction.
_CACHE_BYTES = 32 * 2**20
_MAX_CACHED_WORD_LENGTH = 32

_ENCODE_BATCH_SIZE = 1_000

# Bytes that cannot start a whitespace character in UTF-8. The four excluded lead bytes cover U+0085 to U+3000 spaces.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer that appends ``end_id`` to every document and adds no other special tokens."""

    shared: Broadcast[tuple[Tokenizer, dict[str, pa.Array]]]
    end_id: int
    dtype: type
    by_words: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, by_words: bool | None = None
    ) -> Encoder:
        """Load and broadcast a tokenizer. The file only needs to exist on the driver.

        ``by_words`` enables word-by-word encoding. By default it is detected by testing the tokenizer on edge cases.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = (
            np.uint16
            if max(end_id, *tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )
        by_words = _can_split_on_whitespace(tokenizer) if by_words is None else by_words
        # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
        cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        return cls(
            spark.sparkContext.broadcast((tokenizer, cache)), end_id, dtype, by_words
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text bounds, with ``end_id`` after each text. Nulls count as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = texts.fill_null("").cast(pa.string())
        if self.by_words:
            words, word_bounds = _split(texts)
            distinct_words, indices = arrays.dictionary_encode(words)
            ids, bounds = arrays.from_binary(
                self._recall(distinct_words).take(indices), self.dtype
            )
            bounds = bounds[word_bounds]
        else:
            ids, bounds = arrays.from_binary(self._ask(texts), self.dtype)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, tokenizing only the cache misses."""
        cache = self.shared.value[1]
        # Look up cached words in the smaller input to avoid building a hash table over the whole cache.
        indices = pc.index_in(cache["words"], words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._ask(new_words)
        all_ids = pa.concat_arrays([cache["ids"].filter(indices.is_valid()), new_ids])

        if cache["words"].nbytes + cache["ids"].nbytes < _CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            new_entries = {
                "words": new_words.filter(is_cacheable),
                "ids": new_ids.filter(is_cacheable),
            }
            cache.update(
                {
                    name: pa.concat_arrays([cache[name], values])
                    for name, values in new_entries.items()
                }
            )
        return all_ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Run the tokenizer and return packed token ids for each text."""
        tokenizer = self.shared.value[0]
        ids = []
        bounds = [0]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                bounds.append(len(ids))
        return arrays.to_binary(np.array(ids, self.dtype), np.array(bounds))


def to_token_id_column(ids: np.ndarray, bounds: np.ndarray, raw: bool) -> pa.Array:
    """Convert token ids to one array per row or, if ``raw``, one binary value of little-endian uint32s per row."""
    return (
        arrays.to_binary(ids.astype("<u4"), bounds)
        if raw
        else arrays.to_lists(ids.astype(np.int32), bounds)
    )


def token_id_column_type(raw: bool) -> str:
    """Return the Spark SQL type of the column built by ``to_token_id_column``."""
    return "binary" if raw else "array<int>"


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace and splitting off a trailing period or comma."""
    data, text_bounds = arrays.from_binary(texts)
    spaces = np.flatnonzero(~arrays.IS_NON_WHITESPACE.take(data[1:-1])) + 1
    after_visible = (data[spaces - 1] > 0x20) & (data[spaces - 1] < 0x7F)
    before_visible = (data[spaces] == 0x20) & _IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_visible | before_visible]] = is_boundary[
        punctuation[after_letter]
    ] = is_boundary[text_bounds] = True
    split_points = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, split_points).view(pa.string()), np.searchsorted(
        split_points, text_bounds
    )


def _can_split_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that splitting on whitespace preserves token ids for every combination of sample words and separators."""
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    samples = [
        "the",
        "New",
        "42",
        ".",
        "it,",
        "e.g.",
        "www.com",
        "'s",
        "é",
        "\u0301",
        "字",
        *special_tokens[:4],
    ]
    separators = [" ", "  ", "\n", "\n\n", "\r\n", " \n ", "\t", "\xa0 ", " \u3000"]
    test_text = " ".join(
        ["".join(parts) for parts in product(samples, separators, samples)]
        + special_tokens
    )
    words = tokenizer.encode_batch_fast(
        _split(pa.array([test_text]))[0].to_pylist(), add_special_tokens=False
    )
    return [token for word in words for token in word.ids] == tokenizer.encode(
        test_text, add_special_tokens=False
    ).ids
