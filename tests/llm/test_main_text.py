"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import re
from html import unescape
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns
from tillguard.llm import queries
from tillguard.llm.html_lines import Zone, parse_lines
from tillguard.llm.main_text import extract_main_text
from tillguard.session import create_small_df


def run_extraction(spark, rows):
    pages_df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return extract_main_text(with_conflicting_columns(pages_df)).select(
        "page_id", "text"
    )


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a<b>b</b> \n c&amp;d&#233;&lt;p&gt;<br>e<p>f", ["ab c&dé<p>", "e", "f"]),
        (
            '<SCRIPT>x="</p>"</SCRIPT><style>p{}</style><title>t</title><!-- <p>no -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2 &amp;amp; <img alt=it\'s>3', ["1 < 2 &amp; 3"]),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e', ["ce"]),
        ('<nav>a</nav><div class="x ad">b</div><div class="read has-sidebar">c', ["c"]),
        (
            'a<div id="comments"><article>b</article></div><form>c</form><a href="cut',
            ["a"],
        ),
        (
            '<form><nav>a</nav><div class="content-sidebar-wrap"><h1>b</h1><p>c',
            ["b", "c"],
        ),
        ("<div>" * 50_000 + "a" + "</b>" * 50_000 + '<a x="' * 50_000, ["a"]),
    ],
    ids=range(9),
)
def test_parse_lines_handles_markup_edge_cases(html, lines):
    assert [
        line.text for line in parse_lines(html) if line.zone != Zone.FURNITURE
    ] == lines


def test_detects_template_without_semantic_markup_by_comparing_pages(
    spark, at_any_size
):
    random, rows, expected = Random(1), [], []
    for host, section, num_pages in [
        ("a", "news", 150),
        ("a", "shop", 2),
        ("b", "news", 3),
    ]:
        header, banner, footer = (f"<div>{prose(random, 25)}</div>" for _ in range(3))
        for _ in range(num_pages):
            title, *paragraphs = (prose(random, num_words) for num_words in (6, 20, 15))
            html = f"{header}<h1>{title}</h1><p>{paragraphs[0]}</p>{banner}<p>{paragraphs[1]}</p>{footer}"
            base_url = random.choice(
                [f"http://{host}.test", f"https://WWW.{host}.test:443"]
            )
            expected.append((len(rows), "\n".join([title, *paragraphs])))
            rows.append(
                (len(rows), f"{base_url}/{section}/{random.random()}#top", html)
            )
    assert_same_rows(run_extraction(spark, rows), expected)


def test_removes_article_lines_only_if_shared_by_all_neighbouring_pages(spark):
    def make_page(page_id):
        quote = "<p>To be or not to be.</p>" if page_id < 2 else ""
        html = f"<article><h1>Story {page_id}</h1>{quote}<p>Body {page_id}</p><p>Tip us</p></article>"
        return (
            page_id,
            f"https://a.test/{page_id}",
            f"<div>Weather {page_id}</div>{html}",
        )

    quotes = ["To be or not to be.\n"] * 2 + [""] * 4
    expected = [
        (page_id, f"Story {page_id}\n{quotes[page_id]}Body {page_id}")
        for page_id in range(6)
    ]
    assert_same_rows(run_extraction(spark, map(make_page, range(6))), expected)


@pytest.mark.parametrize("copies", [100, 9000])
def test_removes_template_from_heavily_duplicated_pages(spark, copies):
    random, rows, expected = Random(2), [], []
    header, footer = (f"<div>{prose(random, 25)}</div>" for _ in range(2))
    for article_id, num_copies in enumerate([copies, 1, 1, 100, 100, 1]):
        title, body = prose(random, 6), prose(random, 30)
        for copy_index in range(num_copies):
            url = f"https://a.test/{article_id}" + f"?utm={copy_index}" * (
                copy_index % 2
            )
            expected.append((len(rows), f"{title}\n{body}"))
            rows.append(
                (len(rows), url, f"{header}<h1>{title}</h1><p>{body}</p>{footer}")
            )
    assert_same_rows(
        run_extraction(spark, rows + rows[:1] * 20), expected + expected[:1] * 20
    )


def test_detects_template_despite_near_duplicate_and_blank_pages(spark):
    rows, expected = [], []
    for article_id, num_versions in enumerate([1, 300, 1, 1]):
        for version in range(num_versions):
            lines = [
                f"Story {article_id}",
                f"The long body of story {article_id}",
                f"Seen {len(rows)}",
            ]
            html = (
                "<article><h1>{}</h1><p>{}</p><p>{}</p><p>Tip us</p></article>".format(
                    *lines
                )
            )
            is_blank = version % 7 == 6
            expected.append((len(rows), "" if is_blank else "\n".join(lines)))
            rows.append(
                (len(rows), f"https://a.test/{article_id}", None if is_blank else html)
            )
    assert_same_rows(run_extraction(spark, rows), expected)


def test_duplicate_articles_count_once_in_template_detection(spark):
    articles = [(f"Story {i % 2}", "To be or not to be.") for i in range(200)]
    html = "<article><h1>{}</h1><p>{}</p></article>"
    rows = [
        (i, f"https://a.test/{i:03}", html.format(*article))
        for i, article in enumerate(articles)
    ]
    assert_same_rows(
        run_extraction(spark, rows), list(enumerate(map("\n".join, articles)))
    )


def test_handles_duplicates_single_page_sites_and_nulls(spark):
    article_html = "<h1>Title</h1><p>The one and only story.</p>"
    long_text = "word " * 200_000
    rows = [
        (1, "https://a.test/x", f"{article_html}<p>Monday"),
        (2, "https://a.test/x", f"{article_html}<p>Friday"),
        *[(3, "https://b.test/x", article_html)] * 2,
        (4, None, "<p>Shared</p><p>four"),
        (None, None, "<p>Shared</p><p>none"),
        (5, "::not a url", None),
        (6, "https://a.test/empty", ""),
        (7, "https://c.test/", f"<p>{long_text}"),
    ]
    article_text = "Title\nThe one and only story."
    expected = [
        (1, f"{article_text}\nMonday"),
        (2, f"{article_text}\nFriday"),
        (3, article_text),
        (3, article_text),
    ]
    expected += [
        (4, "Shared\nfour"),
        (None, "Shared\nnone"),
        (5, ""),
        (6, ""),
        (7, long_text.strip()),
    ]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).collect() == []


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page_id, url, html in queries.read_corpus_table(
        spark, medium_data, "pages"
    ).collect():
        article = re.search("<article>(.*?)(</article>|$)", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, medium_data).drop("n_template_lines"), expected
    )
