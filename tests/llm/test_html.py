"""Tests for main-text extraction from HTML. All pages, names and reader comments here are fictional."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.html.blocks import leaf_blocks
from rosterflow.llm.html.extraction import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
)
from rosterflow.llm.html.features import Sequences
from rosterflow.llm.html.labeller import Pass, init_weights
from rosterflow.llm.html.layouts import generate_labelled_page
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, physical_plan, collect_row_counts

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    " ",
    *'< > </ <! <![ <? -- ]] & &# &#x ; = " p div li a svg script x 99999999 /'.split(),
]

TITLE = "Ferry timetable changes"
BODY = [
    "From next month the morning ferry leaves half an hour earlier, the harbour office said on Monday.",
    "The change is meant to give commuters time to reach the first train. Evening crossings stay as they are.",
    "Tickets that have already been sold remain valid, and can be exchanged at the quay without a fee.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
READER_COMMENT = "I have taken this boat for years and never once caught that train, so I doubt that this will help."
LINKS = '<a href="/">Start</a> <a href="/w">Weather</a> <a href="/s">Sport</a>'
HANDWRITTEN_PAGES = {
    "semantic": f"""<header><p>Island Post</p><nav>{LINKS}</nav></header><main><article><h1>{TITLE}</h1>{PARAGRAPHS}
        </article><section id="comments"><h2>Reactions</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>Island Post, Quay 1</footer>""",
    "class names": f"""<div id="topMenu">{LINKS}</div><div class="cookieNotice">This site stores cookies.</div>
        <div class="post"><h2>{TITLE}</h2><p>{BODY[0]}</p><div class="ad-box">Cheap cabins all year round.</div>
        <p>{BODY[1]}</p><p>{BODY[2]}</p></div><div class="user-comments"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>
        <form><label>Your address</label><input><button>Join</button></form><div id="footer">Island Post</div>""",
    "no hints": f"""<div class="q1">{LINKS}</div><div class="q2"><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="q3"><ul><li><a href="/1">Storm warning lifted</a><li><a href="/2">New pier opens</a></ul></div>
        <div class="q4">&copy; 2025 Island Post</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{PARAGRAPHS}<tr><td><a href="/i">Imprint</a></table>""",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS}",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy; AT&T", ["<p> &amp; éé © AT&T"]),
        (
            '<title>t</title><style>p{}</style>a<script>x="</p>"</script>b<!-- <p>c -->',
            ["ab"],
        ),
        (
            '<p title="a>b">c</p><div hidden><p>d</p></div><p style="display: none">e<p>f',
            ["c", "f"],
        ),
        ("<div><svg><text>a</div>b</span></p>c<![if x]>d", ["b cd"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
    ],
)
def test_splits_markup_into_leaf_blocks(markup, expected):
    assert [block.text for block in leaf_blocks(markup)] == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(block.text for block in leaf_blocks("".join(fragments)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in init_weights(0).items()
    }
    blocks, labels = zip(
        *(generate_labelled_page(words(200, 0), seed) for seed in range(3)), strict=True
    )
    pages, labels = Sequences.of(blocks), np.concatenate(labels).astype(float)

    def compute_loss(name, delta):
        scores = Pass.run(weights | {name: weights[name] + delta}, pages).scores
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradient in Pass.run(weights, pages).gradients(weights, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_labeller_accuracy_on_held_out_layouts(labeller):
    blocks, labels = zip(
        *(
            generate_labelled_page(words(3000, 1), seed)
            for seed in range(10**6, 10**6 + 200)
        ),
        strict=True,
    )
    scores = sum(Pass.run(weights, Sequences.of(blocks)).scores for weights in labeller)
    assert np.mean((scores > 0) == np.concatenate(labels)) > 0.98


@pytest.mark.parametrize("layout", HANDWRITTEN_PAGES)
def test_extracts_main_text_from_handwritten_pages(labeller, layout):
    assert predict_main_texts([HANDWRITTEN_PAGES[layout]], labeller) == [
        " ".join([TITLE, *BODY])
    ]


def test_extracts_articles_from_unseen_sample_pages(spark, data_root, labeller):
    def extract_article(page):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = str(data_root / "sf0.01")
    result_df = extract_main_text(
        spark.read.parquet(f"{data_dir}/pages.parquet"), labeller
    )
    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_sample_rows(data_dir, "pages")
    ]
    assert collect_row_counts(result_df) == Counter(
        (*row, len(row[2])) for row in expected
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(20, i) + " 😀." for i in range(5000)]
    pages = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (1, "u", "", ""),
        (2, None, f"<nav>{LINKS}</nav><script>a</script>", ""),
        (
            None,
            "v",
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>x",
            " ".join(paragraphs),
        ),
        (3, "w", "<div>" * 20_000 + f"<article>{PARAGRAPHS}", " ".join(BODY)),
    ]
    pages_df = make_df(
        spark,
        [dict(zip(("page_id", "url", "html"), page)) for page in pages],
        PAGE_SCHEMA,
    )
    conflicting_df = with_conflicting_columns(pages_df).withColumns(
        {"text": pages_df.url, "n_chars": pages_df.url}
    )
    result_df = extract_main_text(conflicting_df, labeller)
    assert collect_row_counts(result_df) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in pages
    )


def test_fit_and_extract_handle_empty_input(spark):
    empty_df = make_df(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_labeller(empty_df, training_pages=40, epochs=1)
        ).count()
        == 0
    )
