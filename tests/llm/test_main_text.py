"""Main texts of made-up pages in several layouts, and odd markup."""

from itertools import product

import pytest

from qalens.llm.main_text import extract_main_text, labelled_blocks, learned_tree
from qalens.llm.markup import ARTICLE, ASIDE, blocks_of_page

LEAD = "The old bridge over the river opens again on Monday after eight months of repairs, the town says."
BODY = "Workers replaced forty beams and the whole deck. Heavy lorries still have to take the road through the valley until spring."
END = "Fine."
MENU = "<li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/contact>Contact us</a>"
STORY = f"<h1>Bridge   opens</h1><p><b>{LEAD}</b><br><p>{BODY}</p><p>{END}</p>"
PAGES = {
    "marked": f"<body class='no-sidebar'><nav><ul>{MENU}</ul></nav><article>{STORY}</article><footer>&copy; Town</footer>",
    "blog": f"""<body><header class="site-header"><a href="/">Town news</a></header><div class="cookie-notice"><p>We use cookies to make
        this site work and to count visits. You can change this at any time in your settings.</p></div><main><article class="post">
        <header><h1>Bridge opens</h1></header><p>{LEAD}<p>{BODY}<p>{END}</article><section id="comments"><h2>Two comments</h2><article class="comment"><p>{BODY}
        </p></article></section></main><aside><p>{BODY}</p></aside><form><label>Mail</label><input><button>Send</button></form>""",
    "divisions": f"""<div id="topMenu"><ul>{MENU}</ul></div><div class="ad-slot"><p>{BODY}</p></div><div class="mainContent">{STORY}
        </div><div class="reader-comments"><p>{LEAD}</p></div><div class=sidebar>{BODY}</div>""",
    "one form": f"<form id=all action=/><article>{STORY}</article><div>All rights reserved</div></form>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_only_the_article_is_kept(spark, layout):
    pages = spark.createDataFrame([(1, PAGES[layout], "old", 3)], "page_id long, html string, text string, blocks int")
    row = extract_main_text(pages).first()
    assert row.text == "\n\n".join(["Bridge opens", LEAD, BODY, END])
    assert (row.page_id, row.blocks) == (1, 3)


def test_pages_without_any_marks_are_told_by_words_and_links(spark):
    html = f"<table><tr><td>{MENU}<td><p>{LEAD}<p>{BODY}<p>{BODY}<tr><td><a href=/a>Imprint</a><td><a href=/b>Terms of use</a></table>"
    assert extract_main_text(spark.createDataFrame([(html,)], "html string")).first().text == f"{LEAD}\n\n{BODY}\n\n{BODY}"


def test_odd_pages(spark):
    rows = [None, "", "   ", "<nav>Menu</nav>", "<article>A &lt;b&gt; &amp;amp; caf&eacute;&nbsp;&#8364;5 &am</article>",
            "<article>one<!-- <p>no --><script>if (a</b) '</p>'</script> word<style>p{}</style></article>",
            "<article>a < b and 2<3<p title='>'>next</article", "<article>kept<!-- never closed <p>gone", "<article>x</b></i></div>y</article>"]
    got = extract_main_text(spark.createDataFrame([(r,) for r in rows], "html string")).collect()
    assert [r.text for r in got] == ["", "", "", "", "A <b> &amp; café €5 &am", "one word", "a < b and 2<3\n\nnext", "kept", "x\n\ny"]
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_deep_and_unclosed_markup_takes_linear_time():
    assert len(blocks_of_page("<div>" * 100_000 + "x" + "</div>" * 100_000)) == 1
    assert len(blocks_of_page("<article>" + "<p>word <a href='x>" * 50_000)) >= 1
    assert len(blocks_of_page("<li><a>item " * 50_000)) == 50_000


def test_the_tree_fits_its_table():
    rows, labels = labelled_blocks()
    columns = ["words", "linked", "words_before", "linked_before", "words_after", "linked_after", "place"]

    def answer(row):
        node = learned_tree()
        while node.feature:
            node = node.up_to if row[columns.index(node.feature)] <= node.limit else node.above
        return node.belongs

    assert sum(answer(row) == label for row, label in zip(rows, labels)) >= 0.97 * len(labels)
    for words, linked, before, linked_before, after in product((1, 9, 90), (0, 0.4, 1), (0, 2, 50), (0, 1), (0, 9, 60)):
        around = [words, linked, before, linked_before, after, 0]
        assert answer([*around, ARTICLE]) and not answer([*around, ASIDE])
