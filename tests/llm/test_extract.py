import time

from pyspark.sql import functions as F

from rowsmith.llm.extract import extract_text, main_text

ARTICLE = "<h1>A title &amp; more</h1><p>First   long paragraph of the story,\n with <b>bold</b> words and a <a href=x>link</a>.<p>Yes.</p><p>Another paragraph follows, caf&eacute; and all &#x2014; done.<br>Next line.</p>"
TEXT = "A title & more\n\nFirst long paragraph of the story, with bold words and a link.\n\nYes.\n\nAnother paragraph follows, café and all — done. Next line."
# Furniture invented for the test, of the kinds that pages carry.
AROUND = (
    "<header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class='cookie-notice'>We use cookies to make this site work for you, as is told at length here.</div>",
    "<aside>Other stories that you may like</aside><form><label>Mail</label><input><button>Send</button></form><section id=comments><h2>Comments</h2><p>I do not agree with this long story at all, says a reader.</p></section>"
    "<div class=ad>Buy two, get one free today only in all our shops.</div><footer>&copy; 2025 all rights</footer>",
)


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = '</p>';</script></head><body>{body}</body></html>"


def test_article_without_furniture():
    for tag in ("article", "main", "div", "section"):
        assert main_text(page(f"{AROUND[0]}<{tag}>{ARTICLE}</{tag}>{AROUND[1]}")) == TEXT
        assert main_text(page(f"{AROUND[0]}<{tag}>{ARTICLE}{AROUND[1]}</{tag}>")) == TEXT


def test_title_and_lead_beside_a_nested_body():
    """However long the body is, what stands before it in the article stays; a menu and a closing line around don't come in."""
    body = [f"Paragraph {i} of the story goes on at some length, as such paragraphs do." for i in range(80)]
    inner = f"<h1>The title</h1><p>A lead of one sentence, which says what it is about.</p><div class=body>{''.join(f'<p>{p}</p>' for p in body)}</div>"
    text = "\n\n".join(["The title", "A lead of one sentence, which says what it is about.", *body])
    for tag in ("article", "main", "div"):
        assert main_text(page(f"<div><a>Home</a> <a>News</a> <a>Shop</a></div><{tag}>{inner}</{tag}><div><a>About</a> <a>Terms</a></div>")) == text


def test_wrappers_that_look_like_furniture():
    """An article stays when what is around it has a sidebar, or is a form; a longer thread of comments beside it goes."""
    # Comments made up for the test.
    thread = "<section class=comment-list>" + "<article class=comment><p>A reader does not agree with this at all, and says so.</p></article>" * 30 + "</section>"
    for tag in ("article", "main", "div"):
        for wrapper in ("div class='content-sidebar-wrap'", "div class='page has-sidebar'", "div class='page sidebar'", "form method=post"):
            assert main_text(page(f"<{wrapper}>{AROUND[0]}<{tag}>{ARTICLE}</{tag}>{AROUND[1]}</{wrapper.split()[0]}>")) == TEXT
        assert main_text(page(f"<{tag}>{ARTICLE}</{tag}>{thread}")) == TEXT


def test_furniture_inside_an_article():
    """Names that say more than the kind of furniture, around text made up for the test."""
    names = "reader-comments user-comments comment-body disqus_thread comments-wrap entry-comments sidebar-inner site-footer-inner google-ad sponsored-content".split()
    for name in names:
        for kind in ("class", "id"):
            assert main_text(page(f"<article>{ARTICLE}<div {kind}={name}><p>Some text that is not part of the story.</p></div></article>")) == TEXT, name
    assert main_text(page(f"<article><header class=article-header><h1>A title &amp; more</h1></header><div class='entry has-sidebar'>{ARTICLE.split('</h1>')[1]}</div></article>")) == TEXT


def test_pages_of_furniture_only():
    assert main_text(page("<div class=cookie-notice><p>We use cookies to make this site work.</p></div>")) == ""
    assert main_text(page("<div class=menu><a>Home</a><a>News</a></div><div class=footer>All rights</div>")) == ""


def test_odd_pages(spark):
    """Null, empty, text only, unclosed tags, one long paragraph beside short ones, and no text."""
    long = "word " * 100_000
    pages = {
        1: (None, ""), 2: ("", ""), 3: ("just text", "just text"), 4: ("<p>open <b>tags", "open tags"), 5: (page("<script>x</script>"), ""),
        6: (page(f"<article><h1>Short</h1><p>{long}</p><p>End.</p></article>"), f"Short\n\n{long.strip()}\n\nEnd."), 7: ("<<>>&&", "<<>>&&"),
    }
    rows = spark.createDataFrame([(k, html) for k, (html, _) in pages.items()], "k int, html string")
    assert dict(rows.select("k", extract_text(F.col("html"))).collect()) == {k: text for k, (_, text) in pages.items()}


def test_time_grows_with_the_page_where_tags_are_never_closed():
    started = time.perf_counter()
    assert main_text("<div>word word " * 50_000).count("word") == 100_000
    assert main_text("<div class='ad'>word " * 50_000) == ""
    assert main_text("<b>x" * 50_000 + "</u>" * 50_000) == "x" * 50_000
    assert time.perf_counter() - started < 60
