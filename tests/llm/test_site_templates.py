"""Test main text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from jobloom.llm import queries
from jobloom.llm.outline import Outline
from jobloom.llm.site_templates import extract_main_text, learn_templates
from tests.llm.corpus import make_dataframe, generate_prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("bare &lt;b&gt; &amp;amp; &#233;&eacute;", "bare <b> &amp; éé"),
        (
            "<title>t</title><p>a<b>b</b>\n c<br>d<p>e<ul><li>f<li>g</ul>h",
            "ab c d\n\ne\n\nf\n\ng\n\nh",
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><![odd]><p hidden>no</p>yes</i></div>',
            "yes",
        ),
        (
            "<header>site</header>stray<article><header><h1>Title</h2></header>body<footer>by</footer>",
            "Title\n\nbody",
        ),
        (
            '<main><p>a<div class="topAd">buy</div><p class="lead">b<form>mail</form></main>',
            "a\n\nb",
        ),
        (
            '<article>a</article><section id="comments"><article>first!</article></section>',
            "a",
        ),
        ('<div>a</div><div class="comment-list"><article>first!</article></div>', "a"),
        (
            '<ul><li class="menu">home<li>a</ul><div role="dialog">cookies?</div><aside>more</aside>',
            "a",
        ),
        (
            '<form><div class="with-sidebar"><article>a<p class="ad">b</article><nav>c</nav></div></form>',
            "a",
        ),
        (
            "<p>a<noscript><p>no</p></noscript>&#"
            + "0" * 5_000
            + "98;&#"
            + "9" * 5_000
            + ";",
            "a\n\nb\ufffd",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_removes_boilerplate_using_markup_only(page, text):
    assert Outline(page).main_text(()) == text


def test_removes_unmarked_subtrees_only_on_hosts_that_repeat_them(spark):
    def build_page(page_number: int, article: str) -> str:
        menu = f'<div><a href="/{page_number}">Home</a> <a>News</a></div>'
        return (
            f"<body>{menu}<div><p>{article}</p><p>Thanks for reading.</p></div></body>"
        )

    full_text_template = "Home News\n\n{}\n\nThanks for reading."
    cases = [
        (
            f"https://user@NEWS.example:80/{n}",
            build_page(n, generate_prose(n, 20)),
            generate_prose(n, 20),
        )
        for n in range(8)
    ]
    cases += [
        ("http://news.example/copy", build_page(n, "Often fetched."), "Often fetched.")
        for n in range(30)
    ]
    cases += [
        (
            "http://news.example/long",
            build_page(0, generate_prose(0, 200_000)),
            generate_prose(0, 200_000),
        )
    ]
    cases += [
        (url, build_page(0, "Alone."), full_text_template.format("Alone."))
        for url in ("http://other.example/", "no url", None)
    ]
    cases += [
        ("http://news.example/null", None, ""),
        ("http://news.example/index", build_page(0, ""), ""),
    ]
    rows = [
        {"page_id": n % 40 or None, "url": url, "html": page}
        for n, (url, page, _) in enumerate(cases)
    ]
    pages_df = with_clashing_columns(make_dataframe(spark, rows, PAGES_SCHEMA))
    expected = [
        {"page_id": row["page_id"], "url": row["url"], "text": case[2]}
        for row, case in zip(rows, cases)
    ]
    assert_same_rows(extract_main_text(pages_df, learn_templates(pages_df)), expected)


def test_page_main_text_extracts_full_sample_articles(spark, sample_folder):
    expected = []
    for row in read_rows(sample_folder, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append(
            {
                "page_id": row["page_id"],
                "url": row["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(queries.page_main_text(spark, sample_folder), expected)
