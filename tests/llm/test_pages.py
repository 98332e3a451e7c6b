"""Main text of invented web pages."""

from __future__ import annotations

import pytest

from lakemart.llm.html_text import extract_text, main_text

ARTICLE = ("<h1>A  title</h1><p><b>First, with &amp; and\nmore text, of some length. Yes.<br>"
           "<p>Second one, too; it ends here.</p>")


def test_marked_article_is_taken_whole():
    page = (f"<nav><ul><li><a>Home</a></ul></nav><script>x='</p>'</script><article>{ARTICLE}"
            "<div class=comments>I liked it, really.</div></article><footer>&copy;</footer>")
    assert main_text(page) == ("A title\n\nFirst, with & and more text, of some length. Yes.\n\n"
                               "Second one, too; it ends here.")


def test_paths_decide_where_no_article_is_marked():
    page = (f"<div class=top><a>One</a> <a>Two</a></div><div class=text>{ARTICLE}</div>"
            "<div class=sidebar><p>Read this, and that, too.</p></div>")
    assert main_text(page).startswith("A title\n\nFirst")
    assert "One" not in main_text(page) and "Read" not in main_text(page)


def test_text_outside_a_marked_teaser_is_kept():
    text = "<p>A long paragraph, with much to say; it goes on, and on, to its end.</p>" * 8
    page = f"<div class=text>{text}</div><article><p>Read more.</p></article>"
    assert main_text(page).count("A long paragraph") == 8
    links = "<ul>" + "<li><a>Another story</a>" * 9 + "</ul>"
    assert "Another" not in main_text(f"<article>{text}{links}</article>")


def test_wrappers_with_telling_names_keep_their_text():
    for start in ("<form>", "<div class='content has-sidebar'>"):
        page = f"{start}<header class=entry-header><h1>A title</h1></header>{ARTICLE}"
        assert main_text(page).startswith("A title") and "Second one" in main_text(page)
    page = f"<article><header class=entry-header><h1>Top</h1></header>{ARTICLE}</article>"
    assert main_text(page).startswith("Top")


LONG = "<p>A long paragraph, with much to say; it goes on, and on, and on, to its very end.</p>" * 6
PARTS = (f"<h1>Title</h1><p>Short lead</p>{LONG}<h2>Part two</h2><ul><li>First item<li>Second item</ul>"
         f"<blockquote>Quoted words</blockquote>{LONG}<table><tr><th>Year<th>Sum<tr><td>2020<td>17</table>"
         "<pre>x = 1</pre><ol><li>One <a href=/x>linked</a> word here</ol><p><a href=/y>A link alone</a></p>")


@pytest.mark.parametrize("start, end", [
    ("<article>", "</article>"), ("<div class=text>", "</div>"), ("", ""),
    ("<main><div class=a><div class=b>", "</div></div></main>"),
    ("<table><tr><td><a>Menu</a> <a>Shop</a><td>", "</table>")])
def test_articles_keep_all_their_parts(start, end):
    page = (f"<body><nav><ul><li><a>Home</a></ul></nav><div class=ad>Buy this, now.</div>{start}{PARTS}"
            "<div class=ad>Buy that, too.</div><h3>Related</h3><ul><li><a>Other story</a><li><a>More</a></ul>"
            f"<h3>Comments</h3><div class=comments><p>I liked it, really.</p></div>{end}"
            "<footer><p>All rights reserved.</p></footer>")
    found = main_text(page).split("\n\n")
    long = ["A long paragraph, with much to say; it goes on, and on, and on, to its very end."] * 6
    assert found == ["Title", "Short lead", *long, "Part two", "First item", "Second item", "Quoted words",
                     *long, "Year", "Sum", "2020", "17", "x = 1", "One linked word here", "A link alone"]


def test_very_long_pages_are_read_whole():
    page = f"<nav><a>Home</a></nav><div>{LONG * 3000}<p>The end</p></div>"
    assert main_text(page).count("A long paragraph") == 18_000 and main_text(page).endswith("The end")


def test_other_columns_and_empty_tables(spark):
    table = "page_id long, url string, html string, text string, blocks int"
    row = (1, "u", "<p>Told here.", "other", 3)
    found = extract_text(spark.createDataFrame([row, row], table))
    assert [tuple(r) for r in found.collect()] == [(1, "u", "Told here.")] * 2
    assert extract_text(spark.createDataFrame([], table)).count() == 0


def test_each_row_gives_a_row(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, "<p>x"), (2, "v", "")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect()) == ["", "", "", "x"]
