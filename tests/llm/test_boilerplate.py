"""Tests for the suffix array, and for main text extraction on synthetic sites with and without semantic markup."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import arrays, tallies
from affinity.llm.boilerplate import Settings, extract_main_text
from affinity.llm.corpus import SCHEMAS
from affinity.llm.html_blocks import parse_page
from affinity.llm.suffix_array import ngram_page_counts, suffix_array
from tests.comparison import assert_rows, stage_figures
from tests.llm.samples import generate_text, with_clashing_columns

TOKENIZED_PAGES = st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=5)


@given(st.lists(st.sampled_from([0, 1, 90]), max_size=60))
@settings(deadline=None)
def test_suffix_array_sorts_suffixes(tokens):
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(TOKENIZED_PAGES, st.integers(1, 5))
@settings(deadline=None)
def test_ngrams_are_counted_once_per_page(pages, n):
    ngrams = [
        [tuple(page[start : start + n]) for start in range(len(page))] for page in pages
    ]
    expected = [
        sum(ngram in other for other in ngrams) if len(ngram) == n else 1
        for page in ngrams
        for ngram in page
    ]
    tokens = np.array([token for page in pages for token in page], int)
    assert (
        ngram_page_counts(
            tokens, arrays.lengths_to_bounds(list(map(len, pages))), n
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d &amp;lt; &#x1F600;&nbsp;\n e<p> <p>f</div>g",
            ["a bc d &lt; 😀 e", "fg"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->text',
            ["text"],
        ),
        ("<ul><li>a<li>b</ul>c<hr>d<table><tr><td>e<td>f</table>", list("abcdef")),
        (
            '<p>a <span class="ad">b</span><i hidden>c</i><a title="x>y">d</a> 1 < 2',
            ["a bd 1 < 2"],
        ),
        ("<div>" * 5_000 + "deep<![oops]><p", ["deep"]),
    ],
    ids=range(5),
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html)] == blocks


@pytest.mark.parametrize(
    "html",
    [
        '<form><div class="layout-sidebar"><h1>Title</h1><p>Story</div><div class="sidebar"><p>Ad</div></form>',
        "<header><h1>Site</h1><p>A long motto</p></header><h1>Title</h1><p>Story",
        '<div class="ad">Left open<article><h1>Title</h1><p>Story</article>',
    ],
    ids=range(3),
)
def test_main_content_wrapper_is_not_boilerplate(spark, html):
    assert_rows(extract_page_texts(spark, [(1, None, html)]), [(1, "Title\n\nStory")])


def article(seed):
    return [
        generate_text((seed, "title"), 6),
        *(generate_text((seed, n), 40) for n in range(3)),
    ]


def make_non_semantic_page(blocks, ad_seed):
    """Build a page whose markup does not distinguish the article from the surrounding boilerplate."""
    article_html = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    parts = [
        generate_text("menu", 9),
        generate_text(("advert", ad_seed), 12),
        article_html,
        generate_text("notice", 25),
    ]
    return "".join(f"<div>{part}</div>" for part in parts)


def extract_page_texts(spark, rows, settings=Settings()):
    pages = with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    return extract_main_text(pages, settings).select("page_id", "text")


@pytest.mark.parametrize("slice_pages", [500, 40], ids=["whole host", "host in slices"])
def test_detects_boilerplate_from_repetition_alone(spark, slice_pages):
    articles = [article(n) for n in range(120)]
    articles[1] = articles[0]
    for blocks in articles[2:30]:
        blocks.insert(2, generate_text("quotation", 15))
    rows = [
        (
            n,
            f"https://News.example.com/{n}",
            make_non_semantic_page(content, n // 2 % 3),
        )
        for n, content in enumerate(articles)
    ]
    actual = dict(
        extract_page_texts(spark, rows, Settings(slice_pages=slice_pages)).collect()
    )
    assert actual == {n: "\n\n".join(content) for n, content in enumerate(articles)}


@pytest.mark.parametrize("slice_pages", [1, 7, 60])
def test_slicing_does_not_change_results_at_thresholds(spark, slice_pages):
    # Ad k and notice k appear on k of the 120 pages. Ads are removed when k >= 2, and notices when k >= 4.
    frequencies = [k for k in range(16) for _ in range(k)]
    pages = [
        make_non_semantic_page([*article(n), generate_text(("plea", k), 30)], k)
        for n, k in enumerate(frequencies)
    ]
    rows = [(n, "http://a.example", page) for n, page in enumerate(pages)]
    expected_blocks = [
        [generate_text(("advert", k), 12)] * (k < 2)
        + article(n)
        + [generate_text(("plea", k), 30)] * (k < 4)
        for n, k in enumerate(frequencies)
    ]
    expected = list(enumerate(map("\n\n".join, expected_blocks)))
    rows += [*rows[2:12], *((n, *rows[3][1:]) for n in range(200, 230))]
    expected += [*expected[2:12], *((n, expected[3][1]) for n in range(200, 230))]
    actual = extract_page_texts(spark, rows, Settings(slice_pages=slice_pages))
    assert_rows(actual, expected)
    # The plan has one parse step for small hosts and one for large hosts, regardless of how many steps consume them.
    final_plan = (
        actual._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("MapInArrow") == 2


@pytest.mark.parametrize(
    "slice_pages", [1_000, 9], ids=["whole hosts", "hosts in slices"]
)
def test_removal_matches_brute_force_ngram_count(spark, slice_pages):
    """Each article is surrounded by blocks of repeated phrases, either intact, truncated or with unique words added."""
    rng = random.Random(0)
    phrases = [generate_text(("phrase", n), 4 + n % 9).split() for n in range(60)]

    def make_boilerplate():
        words = [
            word for phrase in rng.sample(phrases, rng.randint(1, 2)) for word in phrase
        ]
        return " ".join(
            [
                *words[rng.randrange(2) :],
                *generate_text(rng.random(), rng.randrange(4)).split(),
            ]
        )

    def make_page(blocks):
        return [
            ("div", make_boilerplate()),
            ("div", make_boilerplate()),
            *(("p", block) for block in blocks),
            ("div", make_boilerplate()),
        ]

    def tokenize(page):
        return [
            (token, n)
            for n, (tag, text) in enumerate(page)
            for token in (f"<{tag}>", *text.split(), "</>")
        ]

    def get_ngrams(page):
        return list(
            zip(*([token for token, _ in tokenize(page)[start:]] for start in range(8)))
        )

    def compute_expected(page, page_counts):
        covered = {
            i
            for start, ngram in enumerate(get_ngrams(page))
            if page_counts[ngram] > 1
            for i in range(start, start + 8)
        }
        covered_counts = Counter(tokenize(page)[i][1] for i in covered)
        sizes = Counter(n for _, n in tokenize(page))
        content_blocks = [
            text
            for n, (_, text) in enumerate(page)
            if covered_counts[n] < math.ceil(0.8 * sizes[n])
        ]
        return "\n\n".join(content_blocks), len(page), len(page) - len(content_blocks)

    rows, expected_rows = [], []
    for host, num_pages in enumerate((1, 8, 70)):
        pages = [make_page(article((host, n))) for n in range(num_pages)]
        page_counts = Counter(
            ngram for page in pages for ngram in set(get_ngrams(page))
        )
        for page in pages:
            rows.append(
                (
                    len(rows),
                    f"//host{host}",
                    "".join(f"<{tag}>{text}</{tag}>" for tag, text in page),
                )
            )
            expected_rows.append((*rows[-1][:2], *compute_expected(page, page_counts)))
    assert 40 < sum(row[-1] for row in expected_rows) < 200
    pages = spark.createDataFrame(rows, SCHEMAS["pages"])
    assert_rows(
        extract_main_text(pages, Settings(slice_pages=slice_pages)), expected_rows
    )


@given(
    st.lists(
        st.dictionaries(
            st.sampled_from([0, 1, 2**40, 2**63, 2**64 - 1]), st.integers(0, 999)
        ),
        max_size=4,
    )
)
@settings(deadline=None)
def test_each_slice_receives_counts_from_other_slices(slices):
    def build_slice_requests(index, counts):
        keys = sorted(counts)
        sender = pa.table({"host": ["h"], "slice": [index]})
        return tallies.build_requests(
            sender,
            np.array(keys, np.uint64),
            np.array([counts[key] for key in keys]),
            3,
        )

    slices = [{7: 1}, *slices]
    requests = pa.concat_tables(
        build_slice_requests(*indexed_slice) for indexed_slice in enumerate(slices)
    )
    ranges = requests["key_range"].to_numpy()
    responses = pa.concat_tables(
        tallies.answer(requests.filter(ranges == index))
        for index in np.unique(ranges)[::-1]
    )
    for index, counts in enumerate(slices):
        expected = [
            sum(other.get(key, 0) for other in slices) - counts[key]
            for key in sorted(counts)
        ]
        assert (
            tallies.counts_from_other_slices(
                responses.filter(responses["slice"].to_numpy() == index)
            ).tolist()
            == expected
        )


def test_slicing_shuffle_overhead_is_bounded(spark):
    rows = [
        (
            n,
            "http://a.example",
            make_non_semantic_page(["Title", generate_text(n, 2_000)], n // 2),
        )
        for n in range(200)
    ]
    shuffle_bytes = []
    for slice_pages in (1_000, 25):
        with stage_figures(spark, "shuffleWriteBytes") as stage_bytes:
            extract_page_texts(spark, rows, Settings(slice_pages=slice_pages)).collect()
        shuffle_bytes.append(sum(stage_bytes))
    assert shuffle_bytes[0] < shuffle_bytes[1] < 1.5 * shuffle_bytes[0]


@pytest.mark.parametrize(
    "slice_pages", [1_000, 40], ids=["whole host", "host in slices"]
)
def test_removes_ad_shared_by_two_pages_of_large_host(spark, slice_pages):
    seeds = [*range(600), *[0] * 60]
    rows = [
        (page_id, "http://a.example", make_non_semantic_page(article(n), n // 2))
        for page_id, n in enumerate(seeds)
    ]
    actual = dict(
        extract_page_texts(spark, rows, Settings(slice_pages=slice_pages)).collect()
    )
    assert sum(
        actual[page_id] == "\n\n".join(article(n)) for page_id, n in enumerate(seeds)
    ) == len(rows)


@pytest.mark.parametrize(
    "slice_pages", [1_000, 40], ids=["whole host", "host in slices"]
)
def test_keeps_duplicate_article_and_removes_its_ads(spark, slice_pages):
    articles = [article(n // 2) for n in range(600)]
    # Synthetic reader comments.
    comments = [[generate_text(("comment", n), 30)] * (n % 5 == 0) for n in range(600)]
    pages = [
        make_non_semantic_page(articles[n], n % 120)
        + "".join(f"<div>{c}</div>" for c in comments[n])
        for n in range(600)
    ]
    rows = [(n, "http://a.example", page) for n, page in enumerate(pages)]
    actual = dict(
        extract_page_texts(spark, rows, Settings(slice_pages=slice_pages)).collect()
    )
    assert sum(
        actual[n] == "\n\n".join(articles[n] + comments[n]) for n in range(600)
    ) == len(rows)


def test_boilerplate_is_detected_per_host(spark):
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page(article(n), 0))
        for n in range(2)
    ]
    rows.append((2, "http://b.example/", f"<p>{generate_text('notice', 25)}"))
    assert_rows(
        extract_page_texts(spark, rows),
        [
            *((n, "\n\n".join(article(n))) for n in range(2)),
            (2, generate_text("notice", 25)),
        ],
    )


def test_removes_template_line_inside_article_but_keeps_shared_article(spark):
    def make_page(*blocks):
        return "<article>" + "".join(f"<p>{block}</p>" for block in blocks)

    rows = [
        (n, "http://a.example/", make_page(*article(n), generate_text("plea", 10)))
        for n in range(6)
    ]
    rows += [
        (n, "http://b.example/", make_page(*article(0), f"note {n}"))
        for n in range(6, 12)
    ]
    expected = [
        (n, "\n\n".join(article(n) if n < 6 else [*article(0), f"note {n}"]))
        for n in range(12)
    ]
    assert_rows(extract_page_texts(spark, rows), expected)


@pytest.mark.parametrize("carriers, host_pages", [(4, 4), (500, 1_000), (4, 1_200)])
def test_removes_notice_inside_article_regardless_of_host_page_fraction(
    spark, carriers, host_pages
):
    def make_page(n):
        title, *body = article(n)
        # A two-paragraph notice, placed before the article body on even pages and after it on odd pages.
        notice = [generate_text("plea", 16), generate_text("thanks", 14)] * (
            n < carriers
        )
        blocks = body + notice if n % 2 else notice + body
        return f"<article><h1>{title}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks
        )

    actual = dict(
        extract_page_texts(
            spark, [(n, "http://a.example", make_page(n)) for n in range(host_pages)]
        ).collect()
    )
    assert actual == {n: "\n\n".join(article(n)) for n in range(host_pages)}


def test_prefers_unique_article_over_longer_repeated_teaser(spark):
    teaser = f"<article><h2>Most read</h2><p>{generate_text('teaser', 200)}</article>"
    rows = [
        (n, "http://a.example", f"{teaser}<article><p>{generate_text(n, 30)}</article>")
        for n in range(2)
    ]
    assert_rows(
        extract_page_texts(spark, rows), [(n, generate_text(n, 30)) for n in range(2)]
    )


def test_class_and_id_heuristics_do_not_remove_main_content(spark):
    # Synthetic article body and reader comment.
    body = generate_text("story", 60)
    comment = generate_text("comment", 150)
    in_article_cases = {
        '<p>It is <span class="share-price">42 dollars</span> today.': [
            "It is 42 dollars today."
        ],
        '<h2 id="social-security">Pensions</h2><h2 class="comments">Remarks</h2>': [
            "Pensions",
            "Remarks",
        ],
        '<section id="related-work"><p>Earlier</section><section id="cookies"><p>Bake</section>': [
            "Earlier",
            "Bake",
        ],
        '<pre>x = 1 <span class="token comment"># set x</span></pre>': [
            "x = 1 # set x"
        ],
        f"<article><h3>A reader</h3><p>{comment}</article>": [],
        '<div class="related-posts"><p>Read on</div><form><p>Sign up</form>': [],
    }
    cases = {
        f"<article><h1>Title</h1><p>{body}</p>{inner_html}</article>": [
            "Title",
            body,
            *expected_blocks,
        ]
        for inner_html, expected_blocks in in_article_cases.items()
    }
    for template in (
        '<div class="post comments-open">{}</div>',
        '<div class="sidebar">{}</div><p>Imprint',
        '<form id="aspnetForm"><div class="menu">Home</div>{}</form>',
        f"<div>{{}}</div><article><h3>Next</h3><p>{generate_text('teaser', 20)}</article>",
        f'{{}}<div id="comments"><h3>One comment</h3><p>{comment}</div>',
    ):
        cases[template.format(f"<h2>Title</h2><p>{body}</p>")] = ["Title", body]
    rows = [(n, None, html) for n, html in enumerate(cases)]
    assert_rows(
        extract_page_texts(spark, rows), enumerate(map("\n\n".join, cases.values()))
    )


def test_tie_breaking(spark):
    first, second, shared = (
        generate_text(seed, 30) for seed in ("first", "second", "shared")
    )
    rows = [(0, None, f"<article><p>{first}</article><article><p>{second}</article>")]
    expected = [(0, first)]
    # Five of twenty pages share a last paragraph: exactly half the words on page 1, and just under half on the rest.
    for n in range(1, 21):
        unique_text = generate_text(n, 30 if n == 1 else 31)
        rows.append(
            (
                n,
                "http://a.example",
                f"<article><p>{unique_text}" + f"<p>{shared}" * (n <= 5),
            )
        )
        expected.append((n, f"{unique_text}\n\n{shared}" if n == 1 else unique_text))
    assert_rows(extract_page_texts(spark, rows), expected)


def test_single_page_extraction_relies_on_markup(spark):
    html = """<body class="has-sidebar"><form><header>Site</header><div id="cookieNotice">We use</div>
        <main><article><header><h1>Title</h1></header><p>First<div class="ad-slot">Buy</div><p>Second
        <section class="comments"><article><p>A long comment, longer than all the rest</p></article></section></article>
        <article><p>A teaser for another story, also long</p></article></main><aside>More</aside></form>"""
    non_semantic = "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>Some <a href=/b>linked</a> prose."
    rows = [
        (1, "http://a.example", html),
        (2, None, non_semantic),
        (3, None, "<div>Welcome</div><article></article>"),
    ]
    assert_rows(
        extract_page_texts(spark, rows),
        [(1, "Title\n\nFirst\n\nSecond"), (2, "Some linked prose."), (3, "")],
    )


def test_handles_edge_case_rows(spark, any_scale):
    long_text = generate_text("long", 100_000)
    texts = [
        (None, "x"),
        (2, ""),
        (3, long_text),
        (4, generate_text(4, 20)),
        (4, generate_text(4, 20)),
    ]
    rows = [
        (page_id, url, text)
        for url in (None, "no host", "http://a.example")
        for page_id, text in texts
    ]
    assert_rows(
        extract_page_texts(spark, [*rows, (1, None, None)]), [*texts * 3, (1, "")]
    )
    assert extract_page_texts(spark, []).count() == 0
