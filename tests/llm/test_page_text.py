"""Main text of pages. All pages here are made up for the tests."""

from scribeflow.llm.page_text import ARTICLE, OPEN, SITE, main_text, text_blocks


def test_markup_settles_blocks():
    page = (
        "<title>t</title><script>var a='</p>';</script><nav>menu</nav><!-- <p>no</p> --><div class='side ad-slot'>buy</div>"
        "<article><header><h1>Head &amp; tail</h1><p>by someone</p></header><p><b>one\n two<br>three<p>a&nbsp;b &lt;c&gt;"
        "<ul><li>x<li>y</ul><form>mail</form><section class=comments><p>nice</p></section>end</article><footer>f</footer>"
    )
    blocks = text_blocks(page)
    assert [t for t, place in blocks if place == ARTICLE] == ["Head & tail", "one two three", "a b <c>", "x", "y", "end"]
    assert [t for t, place in blocks if place == SITE] == ["menu", "buy", "by someone", "mail", "nice", "f"]


def test_broken_markup():
    assert text_blocks("") == [] and text_blocks("<p") == [] and text_blocks("<!-- x") == []
    assert text_blocks("1 < 2 and <3") == [("1 < 2 and <3", OPEN)]
    assert text_blocks('<a href="a>b">q</a> <a title="open>z</a>rest') == [("q zrest", OPEN)]
    assert text_blocks("<form><article><p>inside a form</article></form>") == [("inside a form", ARTICLE)]
    assert len(text_blocks("<p>word <b>" * 20000)) == 20000


def test_repeated_strings_of_a_host_go(spark):
    notice = "all rights to these pages belong to the makers of this site"

    def page(text, *more):
        return "".join(f"<div>{t}</div>" for t in (notice, text, *more))

    rows = [
        (1, "https://a.example/1", page("a text that only the first page of this host holds", "Menu")),
        (2, "https://A.example/2", page("another text that only the second page of this host holds", "Menu")),
        (3, "https://b.example/1", page("the only page of its host")),
        # Copies of one page repeat each other, which makes nothing of them the site's.
        (4, "https://c.example/1", page("copied")),
        (5, "https://c.example/2", page("copied")),
        (6, "https://a.example/3", f"<article>{notice}</article><p>{notice}</p>"),
        (7, None, None),
        (7, None, ""),
    ]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, text string, row int").repartition(3)
    got = sorted((tuple(r) for r in main_text(pages).collect()), key=lambda r: r[0])
    want = {
        1: "a text that only the first page of this host holds",
        2: "another text that only the second page of this host holds",
        3: f"{notice}\nthe only page of its host",
        4: f"{notice}\ncopied",
        5: f"{notice}\ncopied",
        6: notice,
    }
    assert [(r[0], r[2], r[3]) for r in got if r[1]] == [(k, t, len(t)) for k, t in want.items()]
    assert [r for r in got if not r[1]] == [(7, None, "", 0)] * 2
    assert main_text(pages.where("page_id < 0")).count() == 0
