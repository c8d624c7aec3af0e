import time

from spark_curate.llm.main_text import extract_main_text, main_text

WORDS = "The council opened the new bridge on Monday after two years of work and many delays. "
ARTICLE = "<h1>A  new\nbridge</h1><p><b>" + WORDS * 3 + "<br><p>Costs &amp; <a href='/x'>plans</a> rose.\n" + WORDS * 2 + "</p><p>End.</p>"
EXPECTED = "\n".join(["A new bridge", (WORDS * 3).strip(), "Costs & plans rose. " + (WORDS * 2).strip(), "End."])
MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Menu entry {i}</a></li>" for i in range(9)) + "</ul></nav>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_articles_without_what_surrounds_them(spark):
    around = "<!-- <p>old</p> --><div class='ad'>Buy now.\nBuy more.</div>"
    comments = "<div id='comments'><p>" + "I liked this very much indeed. " * 20 + "</p></div>"
    pages = [
        page(f"{MENU}{around}<article>{ARTICLE}</article>{comments}<footer>&copy; A paper</footer>"),
        page(f"{MENU}<div><div class=content>{ARTICLE}{around}<form><p>Name</p></form></div><aside>More</aside></div>"),
        page(f"<article>{ARTICLE}</article>").replace("</body></html>", ""),
        "just text &lt; no tags", None, "", "<", "<p>", page(MENU), page("<div>" * 20_000 + "deep"),
        page("<article><p>Short.</p></article>" + MENU + "<footer>A footer that is much longer than the article of this page.</footer>"),
    ]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert [texts[i] for i in range(len(pages))] == [
        EXPECTED, EXPECTED, EXPECTED, "just text < no tags", "", "", "<", "", "", "deep", "Short."]


def test_a_short_article_beside_long_nested_comments():
    comment = "<div><p>" + "I liked this very much indeed. " * 20 + "</p><p>" + "So did I, and all my friends. " * 20 + "</p></div>"
    for around in (f"<div id=comments>{comment}</div>", f"<footer><div>{comment}</div></footer>"):
        assert main_text(page(f"<article><h1>Bridge</h1><p>{WORDS}</p></article>{around}")) == "Bridge\n" + WORDS.strip()
    assert main_text(f"<head><title>T</title><body class='has-sidebar'><article><p>{WORDS}</p><p>{WORDS}</p></article></body>") == "\n".join([WORDS.strip()] * 2)


def test_an_article_split_over_two_sections():
    first, second = (f"<section><h2>{h}</h2>" + f"<p>{WORDS * n}</p>" * 3 + "</section>" for h, n in (("One", 3), ("Two", 2)))
    links = "<div><a href='/a'>More news</a> <a href='/b'>Weather</a></div>"
    expected = "\n".join(["One", *[(WORDS * 3).strip()] * 3, "Two", *[(WORDS * 2).strip()] * 3])
    assert main_text(page(first + links + second)) == expected
    assert main_text(page(f"<div>{first}{links}</div>{second}")).replace("More news Weather\n", "") == expected


def test_names_and_forms_that_wrap_the_article_do_not_hide_it():
    inner = f"<article>{ARTICLE}</article>"
    for body in (f"<div class='content no-sidebar'>{inner}</div>", f"<div class=has-header>{inner}</div>", f"<div class='page search-enabled'>{inner}</div>",
                 f"<form action='/x'><input name=a>{MENU}{inner}<label>Name</label></form>", f"<div id=widget>{inner}</div>",
                 f"<article class=post>{ARTICLE.replace('<h1>', '<div class=article-header><h1>').replace('</h1>', '</h1></div>')}</article>"):
        assert main_text(page(MENU + body)) == EXPECTED, body
    assert main_text(page(f"{inner}<div class='post comments'><p>{WORDS * 9}</p></div><form><p>Name</p></form>")) == EXPECTED


def test_odd_markup_takes_little_time():
    n = 20_000
    pages = ["<a " * n, "<!" * n, "<a '" * n, "<div>" * n + "</p>" * n, "<b>" * n + "<p>x</p>" * n, "<p>" + "<b>" * n + "<p>x</b>" * n, "</" * n]
    for odd in pages:
        start = time.process_time()
        main_text(odd)
        assert time.process_time() - start < 2


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
