"""Extraction from pages made up for the tests, with known articles."""
from boardkiln.llm.html import best_path, blocks, extract, text_under

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="menu">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap w{n}"><article class='post-{n}'><h1>Head {n}</h1><p title="a > b">One &amp; <b>two</b>
&nbsp; three<br>four<p>Unclosed &#233;&lt;i&gt;<!-- <p>gone</p> --><div class="ad">Buy</div><ul><li>First<li>Second</ul>
<section class="comments"><p>Nice post, I liked all of it very much and I write a long reply here</p></section></article>
<aside>More</aside></div><form>Mail <input name=x></form><footer>End</footer></body></html>"""
TEXT = "Head {n}\nOne & two three four\nUnclosed é<i>\nFirst\nSecond"


def test_articles(spark):
    rows = [(i, f"https://www.example.com/{i}", PAGE.format(n=i)) for i in range(6)]
    longer = PAGE.format(n=9).replace("<aside>More</aside>", f"<div class=teaser>{'Other stories of the day. ' * 20}</div>")
    rows += [(9, "HTTP://www.example.com:80?x", longer), (20, None, PAGE.format(n=20)), (21, "x", None), (22, "//example.com", ""),
             (23, "https://www.example.com/", "just <i>text"), (24, "https://odd.example/", "a < b <" + "<p" * 3000),
             (25, "https://www.example.com/", "<div><p>Not the usual template</div>"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as path", "2 as n", "3 as host")
    got = extract(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    for i in (*range(6), 9, 20):  # the votes of its host keep page 9 to the article
        assert texts[i] == TEXT.format(n=i)
    assert texts[21] == texts[22] == ""
    assert texts[23] == "just text" and texts[25] == "Not the usual template"
    assert extract(pages.limit(0)).count() == 0


def test_names_of_wrappers():
    article = "<h1>Head</h1><p>The text of the article, which is long enough to be most of the page.</p>"
    side = "<div class=sidebar>Side</div><div id=comments><article class=comment>Nice</article></div>"
    texts = lambda html: [b.text for b in blocks(f"<body>{html}</body>")]
    expected = texts(article)
    assert len(expected) == 2
    for page in (f"<div id=content-sidebar-wrap><article>{article}</article>{side}</div>", f"<main class=with-sidebar>{article}{side}</main>",
                 f"<article class=comment-status-open>{article}</article>{side}", f"<div class=has-banner><div>{article}</div><div class=banner>Buy</div></div>"):
        assert texts(page) == expected
    assert [b.text for b in blocks("<p>No body tag<div class=ad>Buy</div>")] == ["No body tag"]


def test_heading_and_lead_around_a_long_section():
    long = "<section><p>" + "Long text. " * 300 + "</p></section>"
    for page in (f"<article><h1>Head</h1><p>Lead</p>{long}</article>", f"<article><header><h1>Head</h1><p>Lead</p></header><div>{long}</div></article>",
                 f"<div class=post><h1>Head</h1><p>Lead</p><div>{long}</div></div>"):
        found = list(blocks(f"<body><div>{page}</div><div class=more><p>Other stories</p></div></body>"))
        text = text_under(found, best_path(found))
        assert text.startswith("Head\nLead\nLong text.") and "Other" not in text


def test_odd_markup_takes_linear_time():
    for html in ("<a " * 20_000, '<a "' * 5_000, "<div>" * 3_000 + "x", "<!--" * 20_000, "<script>" * 20_000, "&" * 100_000):
        list(blocks(html))


def test_only_real_class_id_and_role_attributes_name_a_container():
    kept = ["<div data-id='ad 7'>", "<div data-role=banner>", "<div title='x class=ad'>", '<div data-x="1" aria-label="id = menu">', "<div x=class>"]
    for tag in kept:
        assert [b.text for b in blocks(f"<body><article><p>One</p></article>{tag}<p>Two</p></div></body>")] == ["One", "Two"], tag
    for tag in ("<div hidden\nclass = 'ad'>", "<div data-id=1 ID=menu>", '<div title="a > b"role="banner">'):
        assert [b.text for b in blocks(f"<body><article><p>One</p></article>{tag}<p>Two</p></div></body>")] == ["One"], tag
