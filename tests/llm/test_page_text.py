"""Main text of invented pages."""

from postpulse.llm.page_text import main_texts, with_main_text
from tests.llm.rows import collected, invented_text


def page(k, body):
    return (f"<!DOCTYPE html><html><head><title>t {k}</title><style>p{{}}</style><script>var t=\"</p>\";x({k})</script></head>"
            f"<body><nav><ul><li><a href='/a'>menu {k}</a></li></ul></nav><!-- c --><div class=\"ad\">buy {k}</div>{body}"
            f"<footer>&copy; host</footer></body></html>")


def test_article_without_its_surroundings():
    body = ("<article><h1>Title &amp; more</h1><p><b>One</b>two\n three.<br><p>Unclosed &lt;b&gt; &eacute;<aside>no</aside>"
            "<form><input>no</form><div class='comments'><p>no</div><p>a<br>b</p></article>")
    assert main_texts([page(1, body)]) == ["Title & more Onetwo three. Unclosed <b> é a b"]
    cut = page(2, "<article><h1>Ti &am</h1><p>ends here")
    assert main_texts([cut.replace("<footer>&copy; host</footer></body></html>", "")]) == ["Ti &am ends here"]


def test_template_slots_without_an_article():
    pages = [page(k, f"<div class='x1'>Same words on all</div><div class='x2'><p>{invented_text(k, 30)}</p><p>{invented_text(k + 50, 9)}</div>")
             for k in range(6)]
    assert main_texts(pages) == [f"{invented_text(k, 30)} {invented_text(k + 50, 9)}" for k in range(6)]


def test_copies_keep_their_text():
    copy = page(1, "<main><p>all pages are copies</p></main>")
    assert main_texts([copy] * 9) == ["all pages are copies"] * 9


def test_tables_with_nulls_large_hosts_and_clashing_columns(spark):
    rows = [(k, "h" if k % 3 else None, page(k, f"<article><p>text {k}</p></article>"), "x") for k in range(60)]
    rows += [(70, "h", None, None), (71, "", "", None), (72, "g", "<", None), (73, "g", "<div>" * 3000 + "deep", None)]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string, main_text string")
    got = {r["page_id"]: r["main_text"] for r in collected(with_main_text(pages, "host", "html", group_pages=7))}
    assert got == {k: f"text {k}" for k in range(60)} | {70: "", 71: "", 72: "<", 73: "deep"}
    assert with_main_text(pages.limit(0), "host", "html").count() == 0


def test_text_repeated_in_articles_is_dropped_and_near_copies_keep_theirs():
    notice = "<p class='n7'>Read this on every page</p>"
    pages = [page(k, f"<article><p>{invented_text(k, 30)}</p>{notice}</article>") for k in range(6)]
    assert main_texts(pages) == [invented_text(k, 30) for k in range(6)]
    copies = [page(k, f"<article><p>{invented_text(1, 30)}</p><p>{k}</p></article>") for k in range(6)]
    assert main_texts(copies) == [f"{invented_text(1, 30)} {k}" for k in range(6)]


def test_main_text_beside_a_teaser_article():
    pages = [page(k, f"<article>See also</article><div class='x2'><p>{invented_text(k, 40)}</p></div>") for k in range(6)]
    assert main_texts(pages) == [invented_text(k, 40) for k in range(6)]
    assert invented_text(0, 40) in main_texts(pages[:1])[0]


def test_marks_do_not_hide_whole_pages_titles_or_rare_elements():
    rare = "<div class='notice'><p>only here</p></div>"
    pages = [page(k, f"<div class='with-sidebar'><article class='post has-comments'><div class='article-header'><h1>Title {k}</h1></div>"
                     f"<p>{invented_text(k, 20)}</p>{rare if not k else ''}<div class='share'>share {k}</div></article></div>")
             .replace("<body>", "<body class='has-sidebar'>") for k in range(6)]
    assert main_texts(pages) == [f"Title {k} {invented_text(k, 20)}{'' if k else ' only here'}" for k in range(6)]
    assert main_texts(pages[1:2]) == [f"Title 1 {invented_text(1, 20)}"]


def test_template_counts_cover_the_whole_host(spark):
    """A host of many copies of one page, and a notice on just over half of its different pages."""
    notice = "<div class='x1'>Same words on most</div>"
    bodies = [f"{notice if k < 21 else ''}<div class='x2'><p>{invented_text(k, 20)}</p></div>" for k in range(40)]
    rows = [(k, "h", page(k, bodies[k])) for k in range(40)] + [(k, "h", page(0, bodies[0])) for k in range(40, 200)]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r["page_id"]: r["main_text"] for r in collected(with_main_text(pages, "host", "html", group_pages=4))}
    assert got == {k: invented_text(k if k < 40 else 0, 20) for k in range(200)}
