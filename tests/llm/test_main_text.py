"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from linepulse.llm import queries
from linepulse.llm.main_text import extract_main_text
from tests.compare import assert_rows
from tests.explain import get_query_plan
from tests.llm.texts import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

ONE, TWO, THREE, NOISE = (
    f"{generate_text(seed, 15)}, {generate_text(-seed, 15)}, and so on."
    for seed in range(1, 5)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 12)}, more, and more</a>' for n in range(12)
)
THREAD = f"<div><p>{NOISE}</p><p>{NOISE}</p><p>{NOISE}</p></div>" * 4
COMMENT_WITH_AUTHOR = (
    f"<div><div><a href=/u>someone</a> wrote</div><p>{NOISE}</p><p>{NOISE}</p></div>"
)
TITLED = f"<h1>Title</h1>{BODY}"
ARTICLE = ["Title", ONE, TWO]
TEASER = f"<article><h2>Other</h2>{THREAD}</article>"

CASES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{NOISE}</nav><main><article><header><h1>Title</h1></header>{BODY}"
        f"<aside>{NOISE}</aside><footer>{NOISE}</footer></article></main><footer>{NOISE}</footer>",
        ["Title", ONE, TWO],
    ),
    "link density alone": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights kept.</div>",
        [ONE, TWO],
    ),
    "longer comments": (
        f'<div class="post">{BODY}</div><section id="userComments">{THREAD}</section>',
        [ONE, TWO],
    ),
    "comments and a notice without names": (
        f"<div><div><h1>Title</h1>{BODY}</div><div>{COMMENT_WITH_AUTHOR * 5}</div><div><p>{NOISE}</p></div></div>",
        ["Title", ONE, TWO],
    ),
    "comments under a heading": (
        f"<div>{TITLED}<h3>3 Comments</h3>{COMMENT_WITH_AUTHOR * 3}</div>",
        ARTICLE,
    ),
    "comments in the article": (
        f"<article>{TITLED}<section><h2>Comments</h2>{THREAD}</section></article>",
        ARTICLE,
    ),
    "comments beside the article": (
        f"<div>{TITLED}</div><div><h2>Reader comments (4)</h2>{THREAD}</div>",
        ARTICLE,
    ),
    "comments as inner articles": (
        f"<article>{TITLED}<article><p>{NOISE}</p></article></article>",
        ARTICLE,
    ),
    "a section about comments": (
        f"<article>{TITLED}<h2>Comments</h2><p>{THREE}</p><h2>Loops</h2><p>Yes.</p></article>",
        [*ARTICLE, "Comments", THREE, "Loops", "Yes."],
    ),
    "a part as inner article": (
        f"<article>{TITLED}<article><h2>Part</h2><p>{THREE}</p></article></article>",
        [*ARTICLE, "Part", THREE],
    ),
    "numbered steps": (
        f"<div>{TITLED}<div><p>Step 1<p>{ONE}</div><div><p>Step 2<p>{TWO}</div><p>{THREE}</p></div>",
        [*ARTICLE, "Step 1", ONE, "Step 2", TWO, THREE],
    ),
    "names written as one word": (
        f'<div class="commentary">{TITLED}<ol class="commentlist"><li>{NOISE}</ol><p class="adbox">{NOISE}</p></div>',
        ARTICLE,
    ),
    "a post that tells of its comments": (
        f'<article class="post comments-open">{TITLED}</article><div class="comments">{TEASER}</div>',
        ARTICLE,
    ),
    "a layout that tells of its sidebar": (
        f'<div class="page sidebar-left"><div class="sidebar">{TEASER}</div><div class="post"><h2>Title</h2>{BODY}',
        ARTICLE,
    ),
    "only teasers": (
        f'<aside>{TEASER}</aside><div class="related">{TEASER}</div><div hidden>{TEASER}</div>',
        [],
    ),
    "a quotation's source": (
        f"<article>{BODY}<blockquote><p>said</p><footer>someone</footer></blockquote></article>",
        [ONE, TWO, "said", "someone"],
    ),
    "tags that close themselves": (
        f'<script src="a.js"/><div><a name="top"/><p>{ONE}</p><iframe src="a" /><p>{TWO}</p></div>',
        [ONE, TWO],
    ),
    "an address that ends in a slash": (
        f"<div>{BODY}<script src=http://a.example/>{NOISE}</script></div>",
        [ONE, TWO],
    ),
    "furniture inside": (
        f'<div><p>{ONE}</p><div class="ad-slot">{NOISE}</div><form><p>{NOISE}</p><input></form><p hidden>{NOISE}</p>'
        f'<ul>{LINKS}</ul><p style="display: none">{NOISE}</p><p>{TWO}<button>Like</button></p></div>',
        [ONE, TWO],
    ),
    "siblings": (
        f'<div><h1>Title</h1><div class="part">{BODY * 3}</div><div class="cookie-notice">{NOISE}</div><h2>More</h2>'
        f'<p>{THREE}</p><div class="part"><p>End.</p></div><div>Back to top</div></div>',
        ["Title", *[ONE, TWO] * 3, "More", THREE, "End."],
    ),
    "title in the post's own header": (
        f'<div id="header"><h1>Site</h1></div><div class="post"><div class="post-header"><h1>Title</h1></div>'
        f'<div class="post-body">{BODY}<h2 id="social-history">History</h2>{BODY}</div><div>3 views</div></div>',
        ["Title", ONE, TWO, "History", ONE, TWO],
    ),
    "sections": (
        f"<article><h1>Title</h1><section>{BODY * 3}</section><section><h2>End</h2><p>Yes.</p></section></article>",
        ["Title", *[ONE, TWO] * 3, "End", "Yes."],
    ),
    "lists, quotes and tables": (
        f"<div>{BODY}<ul><li>one<li>two <a href=x>link</a></ul><blockquote>said</blockquote><pre>a\n  b</pre>"
        "<table><tr><td>1<td>2<tr><td>3</table></div>",
        [ONE, TWO, "one", "two link", "said", "a b", "1", "2", "3"],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>\n{TWO}<tr><td>Imprint</table>",
        [ONE, TWO],
    ),
    "page in a form": (
        f'<body class="sidebar-left"><form><div class="has-sidebar">{BODY}</div></form>',
        [ONE, TWO],
    ),
    "references and spacing": (
        "<p>\n caf&eacute; &amp;amp;&nbsp;&#x41;&#66; &lt;b&gt;\t un<i>broken</i><br>next, 1 < 2 </p>",
        ["café &amp; AB <b> unbroken next, 1 < 2"],
    ),
    "scripts and comments": (
        f'<?xml?><TITLE>x</TITLE><script>a="</p><p>{NOISE}"</script><style>p>b{{}}</style><!-- <p>{NOISE} -->'
        f'<P title="a > b, hidden c">{ONE}<svg><text>x</text></svg><svg/></P>',
        [ONE],
    ),
    "unclosed tags": (
        f"<article><p><b>{ONE}<br><p>{TWO}</span></div></article><footer>{NOISE}",
        [ONE, TWO],
    ),
    "tiny article": (
        f'<div class="ad">{NOISE}</div><article><h1>A</h1><p>B.</article>',
        ["A", "B."],
    ),
    "cut off": (f'<p>{ONE}<a href="x', [ONE]),
    "deeply nested": ("<div>" * 20_000 + BODY, [ONE, TWO]),
    "very long": (f"<div>{BODY * 10_000}</div>", [ONE, TWO] * 10_000),
    "plain text": ("just  words", ["just words"]),
    "only furniture": (f"<nav>{NOISE}</nav><ul>{LINKS}</ul>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = documents(
        spark,
        [(name, page) for name, (page, _) in CASES.items()],
        "url string, html string",
    )
    return {row.url: row for row in extract_main_text(pages_df).drop("html").collect()}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_layout(extracted, name):
    assert extracted[name].text == "\n\n".join(CASES[name][1])
    assert extracted[name].n_chars == len(extracted[name].text)


def test_query_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    result_df = queries.page_texts(spark, sample_dir)
    assert_rows(result_df, [(*row, len(row[2])) for row in expected])
    # The counted string must match the UDF's name in the query plan (see main_text._main_texts).
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("_main_texts") == 1
    )


def test_preserves_duplicate_rows_and_extra_columns(spark):
    pages_df = documents(
        spark, [(None, "<p>new", "old")] * 2, "page_id bigint, html string, text string"
    )
    result_df = extract_main_text(add_conflicting_columns(pages_df))
    assert_rows(
        result_df.select("page_id", "text", "id"), [(None, "new", "theirs")] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
