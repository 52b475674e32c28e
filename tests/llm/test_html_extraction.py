"""HTML extraction tests. All pages are synthetic, and none appears in the decision tree's training data."""

from __future__ import annotations

import time
from itertools import product
from random import Random

import pytest

from staylake.llm.html_blocks import ARTICLE, FURNITURE, Block, extract_text_blocks
from staylake.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    fit_block_tree,
    is_main_content,
    extract_page_text,
)
from staylake.llm.queries import page_texts
from staylake.operators.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns, random_text
from tests.rows import row_multiset

TREE = fit_block_tree()
MENU = '<a href="/">Home</a> <a href="/a">About us</a>'
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div role=dialog>{noise}</div><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{noise}</aside><footer>{noise}</footer></article>
        <section id="comments"><article><p>{rant}</p></article></section></main><footer>{noise}</footer>""",
    "named boxes": """<body class="sidebar-left"><div class="site-header">{menu}</div><p class="cookie-bar">{noise}
        <div class="wrap has-sidebar"><div id="c"><h1>{title}</h1>{body}</div><div id="sidebar"><p>{rant}</div></div>
        <form><p>{noise}<input name=q></form><div class="comment"><p>{rant}</div><div id=footer>{noise}</div>""",
    "misnamed wrapper": """<div class="content-sidebar"><article class="post comments-open"><h1>{title}</h1>{body}
        </article><div><article><h1>{noise}</h1>{rant}</article></div></div>""",
    "unnamed boxes": """<div>{menu}</div><div>{noise}</div><div><h1>{title}</h1>{body}</div>
        <div><ul><li>{menu}<li>{menu}</ul></div><div>{noise}</div>""",
    "table in a form": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{noise}</table></form>""",
    "headline apart": """<div>{menu}</div><h1>{title}</h1><div class="entry-content">{body}</div><div>{rant}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_unseen_layouts(layout):
    rng = Random(layout)
    for _ in range(30):
        title = random_text(rng, rng.randint(4, 9))
        paragraphs = [
            random_text(rng, n_words)
            for n_words in (60, *rng.choices([1, 3, 12, 40, 150], k=5))
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        short_boilerplate = random_text(rng, 12)
        long_boilerplate = random_text(rng, 90)
        page = LAYOUTS[layout].format(
            menu=MENU,
            title=title,
            body=body,
            noise=short_boilerplate,
            rant=long_boilerplate,
        )
        assert extract_page_text(page, TREE).split("\n") == [title, *paragraphs]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a\n\t b&nbsp;&amp;lt; &#233;&#x41; un<b>bro</b>ken<p>next",
            ["a b &lt; éA unbroken", "next"],
        ),
        (
            '<script>var t="</p>x"</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        ('<p title="a > b" x=it\'s>1 < 2<br>3<br> <br>4', ["1 < 2 3", "4"]),
        ("<![if x]><?php y ?></div></>text<!-- never closed <p>lost", ["text"]),
        ("kept<script>never closed", ["kept"]),
        ("a&#" + "9" * 5000 + ";<p class=", ["a�"]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_features_include_previous_and_next_blocks():
    blocks = extract_text_blocks(
        '<p><a href="x">one two</a> three four<p>five<p><a name="y">six</a> seven'
    )
    assert [features[-6:] for features in extract_block_features(blocks)] == [
        (4, 0.5, 0, 0, 1, 0),
        (1, 0, 4, 0.5, 2, 0),
        (2, 0, 1, 0, 0, 0),
    ]


def test_tree_keeps_article_text_and_drops_boilerplate_regardless_of_neighbors():
    neighbors = [
        Block(ARTICLE, 0, n_words, link_density * n_words)
        for n_words in (1, 9, 300)
        for link_density in (0, 1)
    ]
    for zone, n_words, prev_block, next_block in product(
        (ARTICLE, FURNITURE), (1, 5, 30, 999), neighbors, neighbors
    ):
        assert is_main_content(
            TREE,
            extract_block_features(
                [prev_block, Block(zone, 0, n_words, 0), next_block]
            )[1],
        ) == (zone == ARTICLE)


def test_tree_learns_from_custom_labels(tmp_path):
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text(
        "page,zone,heading,words,linked_words,is_main\na,open,0,1,1,1\nb,open,0,1,0,0\n"
    )
    assert (
        extract_page_text(
            '<p>plain<p><a href="x">link</a>', fit_block_tree(labels_path)
        )
        == "link"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<div></i></p>", '<a href="', "<", "<!--", "<script>", "<p a='b ", "&"],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000, TREE)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>many words" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}"),
        (None, "u", "😀"),
        (None, "u", "😀"),
        (4, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, "page_id bigint, text string, html string", rows)
    )
    assert row_multiset(extract_main_text(pages_df), "page_id", "text") == row_multiset(
        [
            (1, ""),
            (2, ""),
            (3, ""),
            (None, "😀"),
            (None, "😀"),
            (4, "\n".join(["many words"] * 50_000)),
        ]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_only_article_text_from_sample_pages(spark, corpus_dir):
    html_by_page_id = dict(
        spark.read.parquet(f"{corpus_dir}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    for row in page_texts(spark, corpus_dir).collect():
        article_html = (
            html_by_page_id.pop(row.page_id)
            .partition("<article>")[2]
            .partition("</article>")[0]
        )
        assert row.text == "\n".join(
            block.text for block in extract_text_blocks(article_html)
        )
        assert row.n_chars == len(row.text) > 0
    assert not html_by_page_id
