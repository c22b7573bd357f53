import html
import os
import re

from lobbylens.llm.html_text import extract_text, main_text, page_texts_job, trained_tree

TREE = trained_tree()

PAGE = """<!doctype html><html><head><title>Site - Story</title><style>p{}</style></head><body class="has-sidebar">
<div class="site-header"><a href="/">Home</a></div><nav><ul><li><a href=a>News</a></li></ul></nav>
<div class='cookie-notice'>We use cookies to make this site work better for all of our readers.</div>
<article class="post"><header><h1>A&nbsp;story &amp; more</h1></header><p>One<b>two</b> three<br>four &lt;five&gt;.</p>
<div class="ad">Buy this now, it is the best thing that anyone has ever sold in this town.</div><p>Short.<p>See <a href="x">this</a>
<ul><li>first</li><li>second</li></ul><aside>Also read our other stories.</aside><form><label>Mail</label><input></form>
<section id="comments"><article><p>I liked this story very much, thank you for writing it down.</p></article></section></article>
<footer>&copy; us</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE, TREE) == "A story & more\nOnetwo three four <five>.\nShort.\nSee this\nfirst\nsecond"


def test_pages_without_an_article_element_go_by_words_and_links():
    body = "These are the words of a long paragraph that goes on and on without any link in it. " * 2
    links = "".join(f"<li><a href=x>Item {k}</a></li>" for k in range(5))
    page = f"<body><div><ul>{links}</ul></div><div><h2>What happened here</h2><p>{body}</p><p>{body}</p></div><div><ul>{links}</ul></div>"
    assert main_text(page, TREE) == "\n".join(["What happened here", body.strip(), body.strip()])


def test_a_menu_ends_however_many_elements_it_leaves_open():
    page = "<body><nav>" + "<div>" * 200 + "Home</nav><article><p>A story.</p></article>"
    assert main_text(page, TREE) == "A story."


def test_an_advert_ends_with_its_paragraph():
    assert main_text("<article><p>One.</p><p class='ad'>Buy <span>this</span></p><p>Two.</p>", TREE) == "One.\nTwo."
    assert main_text("<article>One <span class='ad'>buy <span>this</span> now</span> two.<p class=ad>Buy<div>Three.", TREE) == "One\ntwo.\nThree."


def test_names_of_a_state_are_not_what_an_element_is():
    for name in ("wrapper has-sidebar", "no-sidebar", "with-ads"):
        assert main_text(f"<div class='{name}'><article class='post comments-open'><p>A story.</p></article></div>", TREE) == "A story."
    assert main_text("<div class='left sidebar'><article><p>A story.</p></article></div>", TREE) == ""


def test_link_density_decides_on_open_pages():
    words = "These are the words of a long paragraph that goes on and on without any link in it. " * 3
    links = "<p><a href=x>" + "headline of another story " * 8 + "</a></p>"
    page = f"<div><p>{words}</p><ul><li>Two words</li></ul><p>{words}</p></div><div>{links}{links}</div>"
    assert main_text(page, TREE) == "\n".join([words.strip(), "Two words", words.strip()])


def test_broken_pages():
    assert [main_text(x, TREE) for x in (None, "", "<", "<article>a < b &am", "<article>x<p", "<article>y<!-- z", "<article><p a='>q")][:4] == ["", "", "", "a < b &am"]
    assert main_text("<article>" + "<div class='x" * 20_000, TREE) == ""
    assert main_text("<article>" + "<div>a" * 20_000, TREE).count("a") == 20_000


def test_the_given_pages_yield_their_article_elements(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    rows = page_texts_job(spark, sf001).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", pages[row.page_id], re.S)[1]
        plain = re.sub(r"<[^>]*>", "\n", article)
        assert len(row.text.split()) == len(html.unescape(plain).split()) and row.n_chars == len(row.text)


def test_clashing_names_and_an_empty_table(spark):
    pages = spark.createDataFrame([(1, "<article>x", "old", 5)], "page_id long, html string, text string, n_chars int")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "x", 1)]
    assert extract_text(pages.limit(0)).count() == 0
