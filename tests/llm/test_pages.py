"""Page extraction and URL rules on small invented pages."""

import random
import time

import pytest

from tierwise.llm import html, urls

PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>First
 line<br><p>Second <i>part</i>s</p><form>Mail</form><div class="share-box x{n}">Same words everywhere</div></article>
<aside>More</aside><div id="comments"><p>Nice!</p></div><footer>&copy;</footer>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://one.example/{i}", PAGE.replace("{n}", "")) for i in range(3)]
    rows += [(10 + i, f"http://two.example/{i}", f"<body><div class=top>All rights here</div><div>Text number {i}</div>") for i in range(12)]
    rows += [(90, None, None), (91, "nohost", ""), (92, "http://a/b", "<p>open <b>text"), (92, "http://a/b", "<p>open <b>text")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_main_text(pages):
    got = {r.page_id: r.text for r in html.extract_main_text(pages).collect()}
    assert got[0] == "A & B\nFirst line\nSecond parts"
    assert [got[10 + i] for i in range(12)] == [f"Text number {i}" for i in range(12)]
    assert got[90] == got[91] == "" and got[92] == "open text"
    assert html.extract_main_text(pages).count() == pages.count()
    assert html.extract_main_text(pages.where("false")).count() == 0


def test_repeated_text_inside_articles_goes(spark):
    page = "<body><article><h1>Title {i}</h1><p>Story {i}</p><p>Subscribe to our letter</p><div>Story {i} goes on</div></article>"
    rows = [(i, f"http://three.example/{i}", page.format(i=i)) for i in range(12)]
    # Twelve copies of one page are no template.
    rows += [(20 + i, f"http://four.example/{i}", page.format(i=0)) for i in range(12)]
    got = {r.page_id: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(12)] == [f"Title {i}\nStory {i}\nStory {i} goes on" for i in range(12)]
    assert got[20] == "Title 0\nStory 0\nSubscribe to our letter\nStory 0 goes on"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<main><h1>Head</h1><p>Story</p><article>Card</article></main>", "Head\nStory\nCard"),
        ("<div><p>Story</p></div><article>Card</article><div class=ad>Buy</div>", "Story\nCard"),
        ('<article><p>One</p><section id="search-algorithms"><p>Two</p></section><aside>Three</aside></article>', "One\nTwo\nThree"),
        ('<article><p>One</p><div class="related"><a href="/">Other</a></div><div id="comments"><p class="comment">Nice</p></div></article>', "One"),
        ('<form id="aspnetForm"><div class="menu">Home</div><article><p>Story</p></article></form>', "Story"),
        ('<form id="aspnetForm"><h1>Head</h1><p>Story</p></form>', "Head\nStory"),
        ('<body class="cookies-not-set"><article>Story</article>', "Story"),
        ('<body class="cookies-not-set"><p>Story</p>', "Story"),
        ('<div class="widget"><article>Story</article></div><div class="widget">Weather</div>', "Story"),
        ('<div class="content-with-sidebar"><p>Story</p><div class="sidebar-right">More</div></div>', "Story"),
        ('<main><p>Story</p><section class="comments"><p>Nice one</p></section><form>Mail</form><footer>End</footer></main>', "Story"),
        ('<main><h1>A</h1><div class="cookie-notice">We use some</div><div class="ad">Buy</div><nav>Up</nav><p>Story</p></main>', "A\nStory"),
        ("<article>A long story</article><div class=comments><article>Me too</article><article>No</article></div>", "A long story"),
        ("a < b <p>c <3 d</p><!-- x --><p>e<!-- never closed <p>f", "a < b\nc <3 d\ne"),
        ('<p title="a > b">One</p><p title="open>Two</p>', "One\nTwo"),
    ],
)
def test_varying_text_stays_in_every_region(page, text):
    assert html.main_text(html.read_page(page), set(), "") == text


def test_headings_that_every_page_repeats_stay(spark):
    page = "<article><h1>Cake {i}</h1><h2>Ingredients</h2><p>Flour {i}</p><h2>Steps</h2><p>Bake {i}</p><h2>Read on</h2><p>Our book is out</p></article><div><p>House rules</p></div>"
    rows = [(i, "http://five.example/", page.format(i=i)) for i in range(20)]
    got = {r.page_id: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(20)] == [f"Cake {i}\nIngredients\nFlour {i}\nSteps\nBake {i}" for i in range(20)]


def test_unimportant_branches_go_whole(spark):
    # All pages but one have the same line in one place; the odd one goes with the branch.
    page = "<div class=x><p>{line}</p></div><div class=y><p>Text {i}</p></div>"
    rows = [(i, "http://six.example/", page.format(i=i, line="Guest" if i else "Guest Ann")) for i in range(40)]
    got = {r.page_id: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(40)] == [f"Text {i}" for i in range(40)]


@pytest.mark.parametrize("piece", ["<b ", "<b>", "<p>", "<div>", '<a href="', "<b '>", "<!--", "</b", "<", "<ul><li>", "<script>", "&amp", "<h1 x='\">"])
def test_time_grows_with_the_length_only(piece):
    start = time.perf_counter()
    html.main_text(html.read_page(piece * (1_000_000 // len(piece))), set(), "")
    assert time.perf_counter() - start < 20


def test_url_rules_and_terms(spark):
    cases = [
        ("http://WWW.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("https://a.example.com/de/x", "a.example.com", "/de/x", "example.com/de/", "block"),
        ("https://casino-win.example.org/fr/1", "casino-win.example.org", "/fr/1", "org/fr/", "allow"),
        ("https://casino.example.org/en/1", "casino.example.org", "/en/1", None, "block"),
        ("https://free-bets.example.com/en/1", "free-bets.example.com", "/en/1", None, "block"),
        ("https://freedom.example.com/free/free", "freedom.example.com", "/free/free", None, "allow"),
        ("https://notnet/", "notnet", "/", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    table = spark.createDataFrame([(i, c[0], "extra") for i, c in enumerate(cases)], "page_id long, url string, host string")
    for r in urls.judge_urls(table).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.page_id][1:]
    assert urls.judge_urls(table.where("false")).count() == 0


def test_term_weights_equal_a_plain_search(spark):
    terms = spark.createDataFrame([("win", False), ("WIN ", True), ("wine", None), ("é-bay", False), ("", True), (None, True)], "term string, strict boolean")
    weights = urls.read_terms(terms)
    assert weights == {"win": 2, "wine": 1, "é-bay": 1}
    draw = random.Random(3)
    texts = ["".join(draw.choices(["win", "wine", "WIN", "é-bay", "-", ".", "e", "1", "/"], k=8)) for _ in range(300)]

    def plain(text):
        """Look for every term at every place."""
        text = f" {text.lower()} "
        ends = [(t, i, i + len(t)) for t in weights for i in range(len(text)) if text.startswith(t, i)]
        return sum(weights[t] for t in {t for t, i, j in ends if not text[i - 1].isalnum() and not text[j].isalnum()})

    table = spark.createDataFrame([(t,) for t in texts], "url string")
    assert [r.w for r in table.select(urls.term_weight("url", weights).alias("w")).collect()] == [plain(t) for t in texts]
