import pytest

from paylake.llm import main_text

BODY = "<p>First &amp; foremost,\n this is   the story.</p><p>It goes <b>on</b><br>here."
STORY = "Title\nFirst & foremost, this is the story.\nIt goes on here."
CHROME = "<nav><a href=/>Home</a></nav><div class='side-bar sidebar'><p>Popular stories you may like to read next, and many more</p></div>"


def text_of(html):
    return main_text.text_within(main_text.page_blocks(html), None)


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body>{CHROME}<article><h1>Title</h1>{BODY}</article><footer>(c)</footer>",
        f"<body>{CHROME}<div id=main><div class=post-17><h1>Title</h1>{BODY}</div></div><div class=comments><p>{'What a story. ' * 30}</p></div>",
        f"<div class='cookie-notice'>We use cookies</div><main><h1>Title</h1>{BODY}<form>Name <input></form><aside>ad</aside></main>",
        f"<table><tr><td>{'<a href=x>menu entry</a> ' * 9}</table><section><h1>Title</h1>{BODY}</section><!-- <p>gone</p> -->",
    ],
)
def test_article_without_surroundings(html):
    assert text_of(html) == STORY


LONG = "Many words of running text stand here. " * 9


@pytest.mark.parametrize(
    "html",
    [
        "<body>{0}<article><h1>Title</h1><p>Lead.</p><div class=body><p>{1}</p></div><div class=more><p>End.</p></div></article>",
        "<body>{0}<div class=post><div class=top><h1>Title</h1><p>Lead.</p></div><div class=body><p>{1}</p></div><section>End.</section></div>",
        "<main><ul><li><a href=x>An entry of a list of links</a></ul><article><h1>Title</h1><p>Lead.</p><div><div>{1}</div></div><p>End.</article></main>",
        "<body>{0}<h1>Title</h1><p>Lead.</p><div class=body><p>{1}</p></div><p>End.</p>",
    ],
)
def test_nested_article_keeps_headline_lead_and_sections(spark, html):
    html = html.format(CHROME, LONG)
    assert text_of(html) == f"Title\nLead.\n{LONG.strip()}\nEnd."
    pages = spark.createDataFrame([(i, f"//a.example/{i}", html) for i in range(3)], "page_id int, url string, html string")
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {text_of(html)}


WIDGETS = "<div class=sidebar><p>Popular stories you may like to read next</p></div><div id=comments><p>What a story. What a story.</p></div>"


@pytest.mark.parametrize(
    "html",
    [
        "<body><div class='site no-sidebar'>{0}<article><h1>Title</h1><p>{1}</p></article></div>",
        "<body><div class='overflow-hidden'><div class=post><h1>Title</h1><p>{1}</p></div>{0}</div>",
        "<body><a href=#x>Skip</a><div class='wrap has-sidebar'><div class=text><h2>Title</h2><p>{1}</p></div>{0}</div>",
        "<body><header><h1>The Site</h1></header><article><header><h1>Title</h1><p>By A. Writer</p></header><p>{1}</p></article>{0}",
        "<body>{0}<div class=post><div class=entry-header><h1>Title</h1><span>1 May</span></div><p>{1}</p></div>",
        "<body><div class=post><h1>Title</h1><p>{1}</p></div><div class=comments>{2}</div>",
    ],
)
def test_names_do_not_hide_the_article(html):
    """The expected texts are marked by hand: the headline and the long paragraph."""
    found = text_of(html.format(WIDGETS, LONG, "<article class=comment><p>I have much more to say about that.</p></article>" * 40))
    assert found.removeprefix("Skip\n") == f"Title\n{LONG.strip()}"


def test_hosts_too_many_to_broadcast(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"//{i % 7}.example/{i}", f"<article><p>{LONG}{i}</p></article>") for i in range(40)], "page_id int, url string, html string")
    small = main_text.extract_main_text(pages).collect()
    monkeypatch.setattr(main_text, "MAX_BROADCAST_BYTES", 0)
    assert sorted(main_text.extract_main_text(pages).collect()) == sorted(small)


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<!", "<![if x]>", "</p></div>", "<p", "<script>alert(1)"])
def test_pages_without_text(html):
    assert text_of(html) in ("", "<", "<!", "<p")


def test_broken_markup_and_plain_text():
    assert text_of("just words") == "just words"
    assert text_of("<div><ul><li>one<li>two<ul><li>in</ul><li>three</ul>") == "one\ntwo\nin\nthree"
    assert text_of("<p>a &lt;b&gt; &eacute; &#233; &bogus; &amp" + "</p>" * 3) == "a <b> é é &bogus; &"
    assert text_of("<div>" * 3000 + "deep") == "deep"


def test_hosts_agree_on_the_container(spark):
    """One page of the host has more text in its teaser than in its article."""
    page = "<div class=teaser-{0}><p>{1}</p></div><div class=story-{0}><p>{2}</p></div>"
    long, short = "Many words of running text stand here. " * 5, "Short news."
    rows = [(i, f"https://News.example.org/{i}", page.format(i, "Look!", long)) for i in range(4)]
    rows += [(9, "http://news.example.org:80/9?x", page.format(9, "A teaser that says more than the news.", short))]
    rows += [(10, None, f"<div>{short}</div>"), (11, "//other.example", None), (11, "//other.example", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 path", "2 host", "3 text")
    found = [(r.page_id, r.text) for r in main_text.extract_main_text(pages).collect()]
    assert sorted(found) == [*((i, long.strip()) for i in range(4)), (9, short), (10, short), (11, ""), (11, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_given_pages_keep_their_article(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    for r in main_text.extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = r.html.partition("<article>")[2].partition("</article>")[0]
        assert r.text == main_text.text_within(main_text.page_blocks(f"<article>{article}"), "/article")
        assert r.text or not article
