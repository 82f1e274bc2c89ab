"""The article of a page is found whole, with and without markup that names it. All pages are made up."""

from __future__ import annotations

import html
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotestar.llm.main_text import extract_main_text, main_text

LONG = "This sentence is long enough to count as running text in a window of three lines, which menus are not."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; short", "plain & short"),
        ("<article><h1>A</h1><p>B.<br>C</p><p>D</article><footer>no</footer>", "A\n\nB. C\n\nD"),
        ("<nav><li><a href=/>menu</a></nav><article><header><h1>T</h1></header><p>x&nbsp; y<aside>no</aside><p>z</article>", "T\n\nx y\n\nz"),
        ("<article><p>one<div class='ad'>buy</div><p>two</p><section id=comments><p>reader</p></section></article>", "one\n\ntwo"),
        ("<article><script>var t='</p>';</script><style>p{}</style><!-- <p>no</p> --><p>a <b>b</b>c</p><form>no</form></article>", "a bc"),
        (f"<ul><li><a href=/1>one</a><li><a href=/2>two</a><li><a href=/3>three</a></ul><h1>Title</h1><p>{LONG}</p><p>End.</p><div class='footer'><p>{LONG}</p></div>", f"Title\n\n{LONG}\n\nEnd."),
        (f"<div>Terms</div><nav><p>x<p>y<p>z</nav><div><p>{LONG}<p>{LONG}</div>", f"{LONG}\n\n{LONG}"),
        ("<article><p title='a > b'>kept</p><p>1 < 2", "kept\n\n1 < 2"),
        ("<article><p>" + "word " * 200_000 + "</article>", ("word " * 200_000).strip()),
        # A name tells furniture only as a whole.
        ("<article><div class='share-price'>12.50</div><p class='related-work'>Work</p><p class='menu-item'>Soup</p></article>", "12.50\n\nWork\n\nSoup"),
        ("<article><p>a<p class='ad-slot'>no<p class='post share-buttons'>no<p>b<div id=cookie-notice2>no</div></article>", "a\n\nb"),
        # Wrappers do not separate short lines from the text beside them.
        (f"<div><div><div><h2>Title</h2></div></div></div><div><div><p>{LONG}</p></div></div><div><div><p>End.</p></div></div>", f"Title\n\n{LONG}\n\nEnd."),
        (f"<h1>Title</h1><ul><li><a href=/1>x</a><li><a href=/2>y</a><li><a href=/3>z</a></ul><p>{LONG}</p>", f"Title\n\n{LONG}"),
        # Tags within scripts and comments are none.
        (f"<script>var a = '<article>';</script><!-- <main> --><p>{LONG}</p>", LONG),
        (f"<a name=top><p>{LONG}</p>", LONG),
        # Broken markup: a quote, an element and a tag without an end.
        ("<article><p title='x>one</p><svg><p>two</p><a href=", "one\n\ntwo"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


BLOCKS = st.lists(st.text("ab c&<é", min_size=1, max_size=200).filter(str.strip), min_size=1, max_size=12)
FURNITURE = ("<nav><a href=/>x</a></nav>", "<div class='ad'>Buy</div>", "<form>Name <input></form>", "<aside><p>More</p></aside>", "<script>'<p>'</script>", "")


@given(BLOCKS, st.lists(st.sampled_from(FURNITURE), min_size=13, max_size=13), st.sampled_from(["article", "main"]))
def test_an_article_comes_back_whole_from_between_furniture(blocks, furniture, tag):
    body = "".join(f"{extra}<p>{html.escape(block)}</p>" for extra, block in zip(furniture, blocks))
    page = f"<title>T</title><div>Terms</div>{furniture[-1]}<{tag}>{body}</{tag}><footer>Imprint</footer><p>After</p>"
    assert main_text(page) == "\n\n".join(" ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("piece", ["<a ", '<a href="', "<a x=\"'>'\"", "<div>", "<div></p></ul>", "<svg>", "<!--", "<", "<a", '<div class="', "<a =   "])
def test_time_grows_with_the_length_of_broken_markup(piece):
    started = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 10  # a scan that goes back takes hours


def test_every_row_comes_back_with_its_columns(spark):
    rows = [(1, None, "<article>a</article>"), (1, None, "<article>a</article>"), (None, "u", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, None, "a", 1), (1, None, "a", 1), (None, "u", "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
