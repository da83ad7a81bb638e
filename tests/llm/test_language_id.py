"""Tests for Bloom filter language identification: agreement with exact n-gram sets and held-out accuracy."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from affinity.llm import language_id
from affinity.llm.language_id import LanguageFilter, Settings, train_language_filter
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

ALPHABETS = [
    "aeioustnrl",
    "aeiouklmnp",
    "aéèoustnrç",
    "абвгдеиклм",
    "αβγδεικλμο",
    "天地玄黄宇宙洪荒日月",
]


def generate_language_text(language, seed, num_words):
    """Generate text in a synthetic language. Alphabets repeat every six languages, but each has its own syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(str((language, seed)))
    syllables = [
        "".join(
            language_rng.choices(ALPHABETS[language % 6], k=language_rng.choice((2, 3)))
        )
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def extract_ngrams(text):
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""]).encode()
    return [
        normalized[start : start + n]
        for n in Settings().gram_bytes
        for start in range(len(normalized) - n + 1)
    ], normalized


def exact_ngram_coverage(training, languages, texts):
    counts = defaultdict(Counter)
    total_bytes = Counter()
    settings = Settings()
    for _, text, lang in training:
        ngrams, normalized = extract_ngrams(text)
        total_bytes[lang] += len(normalized)
        for ngram in ngrams:
            counts[ngram][lang] += 1

    def is_in_profile(ngram, lang):
        max_rate = max(
            (
                (n - n**0.5) / total_bytes[other_lang]
                for other_lang, n in counts[ngram].items()
            ),
            default=0,
        )
        return counts[ngram][lang] / total_bytes[lang] >= max(
            settings.min_rate, settings.min_share * max_rate
        )

    return np.array(
        [
            [
                np.mean([is_in_profile(g, lang) for g in extract_ngrams(text)[0]])
                for lang in languages
            ]
            for text in texts
        ]
    )


@pytest.fixture(scope="module")
def training():
    # Deliberately mislabel 10% of the rows.
    return [
        (n, generate_language_text(n % 19, n, 60), f"l{(n + (n % 10 == 0)) % 19}")
        for n in range(760)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_filter(with_clashing_columns(documents(spark, training)))


def test_large_bloom_filters_match_exact_sets(training, model):
    texts = [
        generate_language_text(n, "new", 1 + n).title().replace(" ", ", 42 — ")
        for n in range(19)
    ] + ["a", "É!"]
    assert model.shares(pa.array(texts)) == pytest.approx(
        exact_ngram_coverage(training, model.languages, texts), abs=1e-4
    )


@pytest.mark.parametrize("stretch", [1, 2, 7, 300])
def test_ngrams_are_preserved_across_chunk_boundaries(model, monkeypatch, stretch):
    texts = pa.array(
        [
            "",
            "a",
            generate_language_text(3, "cut", 40),
            "",
            "12",
            generate_language_text(5, "cut", 9),
            "É!",
        ]
    )
    expected = model.shares(texts)
    monkeypatch.setattr(language_id, "_WINDOWS_AT_ONCE", stretch)
    assert (model.shares(texts) == expected).all()


def test_chunked_training_produces_same_masks(spark, training, model, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOWS_AT_ONCE", 101)
    assert (
        train_language_filter(documents(spark, training)).masks == model.masks
    ).all()


def make_saturated_filters(num_languages):
    """Build Bloom filters with all bits set, so every n-gram matches and all counts reach their maximum."""
    masks = np.full((num_languages // 8, 64), 255, np.uint8)
    return LanguageFilter(
        Settings(),
        tuple(map(str, range(num_languages))),
        masks,
        np.zeros(num_languages),
    )


@pytest.mark.parametrize(
    "languages, copies",
    [(8, 100), (2_048, 1)],
    ids=["a text of 20 MB", "many languages"],
)
def test_counts_do_not_overflow_and_memory_stays_bounded(languages, copies):
    texts = pa.array(
        [
            "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
            * copies
        ]
    )
    tracemalloc.start()
    coverage = make_saturated_filters(languages).shares(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (coverage == 1).all()
    assert peak_bytes < 120 * 2**20


def test_held_out_accuracy_with_multibyte_language_masks(spark, model):
    held_out = [
        (n, generate_language_text(n % 19, ("new", n), 8), "misleading")
        for n in range(950)
    ]
    predictions = model.predict(documents(spark, held_out)).collect()
    assert sum(
        row.lang_pred == f"l{row.doc_id % 19}" for row in predictions
    ) >= 0.99 * len(held_out)
    assert all(0 <= row.margin <= row.score <= 1 for row in predictions)


def test_false_positive_correction_removes_bias_toward_overloaded_filter(spark):
    training = [
        (n, generate_language_text(6 * n + 3, n, 150), "rich") for n in range(4)
    ] + [(9, generate_language_text(0, 0, 12), "poor")]
    model = train_language_filter(
        documents(spark, training), Settings(slots=1_000, probes=1)
    )
    texts = [generate_language_text(0, ("new", n), 200) for n in range(20)]
    uncorrected = replace(model, false_positives=np.zeros(2))
    assert model.languages == ("rich", "poor") and model.false_positives[0] > 0.7
    assert (uncorrected.shares(pa.array(texts)).argmax(axis=1) == 0).all()
    assert (model.shares(pa.array(texts)).argmax(axis=1) == 1).all()
    assert model.shares(pa.array(texts)) == pytest.approx(
        exact_ngram_coverage(training, model.languages, texts), abs=0.2
    )


def test_enforces_filter_size_and_language_count_limits(spark, training):
    docs = documents(spark, training[:40])
    assert train_language_filter(
        docs, Settings(max_filter_bytes=30_000)
    ).masks.shape == (3, 10_000)
    with pytest.raises(ValueError, match="more than 18"):
        train_language_filter(docs, Settings(max_languages=18))


def test_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/filter")
    loaded = LanguageFilter.load(spark, f"{tmp_path}/filter")
    assert (loaded.settings, loaded.languages) == (model.settings, model.languages)
    assert (loaded.masks == model.masks).all() and (
        loaded.false_positives == model.false_positives
    ).all()


def test_keep_and_evaluate_use_predicted_language(spark, model):
    texts = [
        generate_language_text(1, "a", 30),
        generate_language_text(1, "b", 30),
        generate_language_text(2, "c", 30),
        None,
        generate_language_text(2, "d", 30),
    ]
    rows = list(zip(range(5), texts, ["l1", "l2", "l2", "l2", None]))
    rows.append(
        (5, f"{generate_language_text(1, 'e', 10)} {generate_text(0, 60)}", None)
    )
    docs = with_clashing_columns(documents(spark, rows))
    assert_rows(
        model.keep(docs, ["l1", "l7"], min_score=0.5),
        docs.where("doc_id < 2").collect(),
    )
    assert_rows(
        model.evaluate(docs),
        [("l1", 1, 2, 0.5, 1.0), ("l2", 3, 1, 1.0, 1 / 3), ("und", 0, 1, 0.0, None)],
    )


def test_edge_case_rows(spark):
    training = [
        *EDGE_CASE_TEXTS,
        (1, generate_language_text(3, 0, 50), "ru"),
        (2, generate_language_text(4, 0, 50), None),
    ]
    training += [(3, None, "xx"), (4, "1", "no")]
    model = train_language_filter(documents(spark, training))
    assert model.languages == ("en", "no", "ru")
    rows = [
        *EDGE_CASE_TEXTS,
        (1, "12 + 3 = 😀 ́ —"),
        (2, "שלום"),
        (3, f"{generate_text(0, 500)} {generate_language_text(3, 1, 5_000)}"),
    ]
    predictions = model.predict(with_clashing_columns(documents(spark, rows))).collect()
    expected = [
        (
            n,
            (
                "und"
                if not any(map(str.isalpha, text or ""))
                else "ru" if n == 3 else "en"
            ),
        )
        for n, text in rows
    ]
    assert_rows([row[:2] for row in predictions], expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und" or row.doc_id == 2)
        for row in predictions
    )


def test_empty_tables(spark, model):
    assert model.predict(documents(spark, [])).count() == 0
    untrained = train_language_filter(documents(spark, []))
    assert_rows(
        untrained.predict(documents(spark, [(1, "words")])), [(1, "und", 0.0, 0.0)]
    )
