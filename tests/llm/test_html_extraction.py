"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

from hireledger.llm.html_extraction import infer_templates, extract_main_text
from tests.helpers import make_df, rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def line(seed: int, num_words: int = 30) -> str:
    return " ".join(prose(seed, num_words).split())


def run_extraction(spark, pages: list[tuple]) -> list[tuple]:
    """Return the extracted ``(text, templated)`` for each ``(url, html)`` page, in input order."""
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    )
    result_df = extract_main_text(pages_df, infer_templates(pages_df.coalesce(2)))
    return [
        row[1:]
        for row in sorted(rows(result_df.select("page_id", "text", "templated")))
    ]


def unmarked_page(page_id: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page without semantic markup.

    Its boilerplate can only be detected by comparing it with other pages from the same site.
    """
    blocks = [line(100 * page_id + i) for i in range(2 + page_id % 3)]
    blocks += ["A line that some writers like."] * (page_id % 2)
    ad_html = "<blockquote>Try our made-up offer</blockquote>" * (page_id % 3 == 0)
    html = (
        "<body><div class=a><h1>The Daily Site</h1><p>Welcome, reader</div>"
        f"<div class=b><div class=c><h1>Story {page_id}</h1>{ad_html}<p>{'<p>'.join(blocks)}"
        f"<p>Do not reprint without asking.</div><div class=d>{line(-page_id, 8)}</div></div>"
        f"<div class=e>Served in {page_id} ms</div>"
    )
    return html, "\n".join([f"Story {page_id}", *blocks])


def test_infers_template_from_pages_on_same_host(spark, either_join):
    site = [unmarked_page(page_id) for page_id in range(18)]
    pages = [(f"https://News.example:80/{n}", html) for n, (html, _) in enumerate(site)]
    story = f"<article><h1>Same</h1><p>{line(1, 200)}</p>"
    pages += [(f"//copies.example/{n}", story) for n in range(6)]
    pages += [
        (f"//dated.example/{n}", f"{story}</article><div>{n} views</div>")
        for n in range(6)
    ]
    pages += [("http://news.example/other", "<section><p>Another layout</section>")]
    result = run_extraction(spark, pages)
    assert result[:18] == [(text, True) for _, text in site]
    assert [text for text, _ in result[18:]] == [f"Same\n{line(1, 200)}"] * 12 + [
        "Another layout"
    ]


def test_infers_separate_template_for_minority_layout(spark):
    def make_recipe_page(page_id: int) -> tuple[str, str]:
        html = (
            f"<section class=k><h1>Recipe {page_id}</h1><p>{line(9000 + page_id)}"
            "<p>Cook at your own risk.</section><section class=m><p>From our kitchen</section>"
        )
        return html, f"Recipe {page_id}\n{line(9000 + page_id)}"

    site = [*map(unmarked_page, range(60)), *map(make_recipe_page, range(6))]
    pages = [(f"https://news.example/{n}", html) for n, (html, _) in enumerate(site)]
    assert run_extraction(spark, pages) == [(text, True) for _, text in site]


SINGLE_PAGES = {
    None: "",
    "": "",
    "just  text &amp; more": "just text & more",
    "<p>a <b>bo</b>ld\n move<br>next&nbsp;line &lt;i&gt; &#233; 1 < 2": (
        "a bold move\nnext line <i> é 1 < 2"
    ),
    "<title>t</title><script>x='</p>'</script><!-- <p>no --><STYLE>p{}</STYLE><P title='a>b'>yes": (
        "yes"
    ),
    "<header>Site</header><nav>Menu</nav><div class='cookie-bar'>Cookies</div>"
    "<div class='page sidebar-left'><article><header><h1>Head</h1>By someone</header>"
    "<p>One <span class=ad>Buy</span>two<div class='ad-slot'>Buy</div><ul><li>x<li>x</ul>"
    "<h2 id=related-work>Related work</h2><p><a href=/>Source</a><form>Sign up</form>"
    "<section id=comments><article><p>First!</article></section></article>"
    "<aside>More</aside></div><footer>Legal</footer>": "Head\nOne two\nx\nx\nRelated work\nSource",
    "<form><div><a href=/>Home</a></div><main><p>Inside a form<p hidden>Secret": "Inside a form",
    "<table><tr><td>a<td>b<tr><td>c</table></div></div><p>cut <a href='": "a\nb\nc\ncut",
    "<div>" * 20_000 + "deep" + "<!--" * 20_000: "deep",
    "<article>" + "<p>again" * 30_000: "\n".join(["again"] * 30_000),
}


def test_falls_back_to_markup_without_template(spark):
    urls = [None, "not a url", "http://small.example/"]
    pages = [(urls[i % 3], html) for i, html in enumerate(SINGLE_PAGES)]
    assert run_extraction(spark, pages) == [
        (text, False) for text in SINGLE_PAGES.values()
    ]


def test_decodes_numeric_character_references_of_any_length(spark):
    zeros, ones = "0" * 5000, "1" * 5000
    html = f"<p>&#{zeros}233; &#{ones}; &#{zeros}; &#x{ones}; &#000128578"
    assert run_extraction(spark, [(None, html)]) == [
        ("é \ufffd \ufffd \ufffd 🙂", False)
    ]


def test_handles_duplicates_and_empty_input(spark):
    duplicates_df = make_df(
        spark, PAGES_SCHEMA, [(None, "http://a.example/", "<p>Hello")] * 6
    )
    result_df = extract_main_text(duplicates_df, infer_templates(duplicates_df))
    assert rows(result_df) == [(None, "http://a.example/", "Hello", False)] * 6
    assert run_extraction(spark, []) == []
