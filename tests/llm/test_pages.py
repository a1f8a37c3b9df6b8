"""Main text of made-up web pages."""

import random

from blockfit.llm.pages import Template, extract_text, main_text, read_page, signed

SCHEMA = "page_id long, url string, html string, text string, site int, tokens int"


def text_of(html):
    page = read_page(html)
    names = ("at", "element", "level", "text", "linked")
    return main_text(signed(page.tokens).tolist(), [dict(zip(names, t)) for t in page.texts], Template([]))


def test_single_pages():
    cases = {
        None: "", "": "", " \n": "", "plain &amp; simple\n text": "plain & simple text",
        "<p>one<p>two <b>bo</b>ld<br>line": "one two bold line",
        "<title>t</title><body><nav><ul><li>a</ul></nav><article><h1>Head</h1><p>Body</article><footer>f": "Head Body",
        "<article>a<div class='ad'>buy</div>b<script>if (a</p>b) x</script><style>p{}</style>c<!-- no --></article>": "a bc",
        "<div class='main-nav'>menu</div><div class='post has-comments'>text</div><section id=comments><article>nice</article></section>": "text",
        "<p>see <span class='share'><span>tweet</span> this</span>below</p>": "see below",
        "<form><input><label>mail</label></form><p>text</p>": "text",
        "<form><div>menu</div><main><p>text</p></main></form>": "text",
        "<header>site</header><article><header><h1>title</h1></header>text</article>": "title text",
        "<ul><li>one<li>two<ul><li>three</ul><li>four</ul>": "one two three four",
        "<![if x]>a<![odd[>b&#xD800;&lt;c&eacute": "ab�<cé",
        "</div></p><td>x</td></b>y": "x y",
    }
    for html, text in cases.items():
        assert text_of(html) == text, html
    deep = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    assert text_of(deep) == "deep"
    assert text_of("<p>" + "word " * 400_000) == ("word " * 400_000).strip()


def site_pages(rnd):
    """Pages of one site without any element named for its content: notices and lists of links can only be told by the template."""
    for i in range(30):
        said = [" ".join(rnd.choice(["alpha", "beta", "gamma", "delta"]) + str(rnd.randrange(99)) for _ in range(9)) for _ in range(rnd.randrange(1, 5))]
        links = "".join(f"<li><a href='/{j}'>item {rnd.random()}</a></li>" for j in range(rnd.randrange(2, 6)))
        html = (f"<html><body><div class=x1>Read this site with care</div><div class=x2><ul>{links}</ul></div>"
                f"<div class=x3>{''.join(f'<p>{s}</p>' for s in said)}</div><div class=x4>All made up</div></body></html>")
        yield html, " ".join(said)


def test_template_of_a_site(spark):
    rnd = random.Random(3)
    made = list(site_pages(rnd))
    rows = [(i, f"https://www.a.example/{i}", html, "x", 1, 2) for i, (html, _) in enumerate(made)]
    want = {i: text for i, (_, text) in enumerate(made)}
    # the same article on every page of a site stays
    rows += [(100 + i, "http://copies.example", f"<div>same words</div><p class=c{i}>", "x", 1, 2) for i in range(6)]
    want |= {100 + i: "same words" for i in range(6)}
    # too few pages for a template; rows without an address or a page
    rows += [(200, "http://b.example/1", made[0][0], "x", 1, 2), (201, None, "<p>text</p>", None, None, None), (None, None, None, None, None, None)]
    want |= {201: "text", None: ""}
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got.pop(200).startswith("Read this site with care item")
    assert got == want
    twice = extract_text(pages.union(pages)).collect()
    assert len(twice) == 2 * len(rows)
    assert extract_text(pages.limit(0)).collect() == []


def test_classes_out_of_order_are_no_template():
    member = [dict(token=t, place=t / 9, is_text=False) for t in (1, 2, 3)]
    inner = [dict(token=t, place=t / 9, is_text=False) for t in (4, 5)]
    template = Template([member, inner])
    assert template.faults([1, 4, 5, 4, 5, 2, 3, 1, 2, 4, 5, 3]) == set()
    assert template.faults([1, 3, 2]) == {0}
    assert template.faults([1, 2, 4, 3, 5]) != set()
    assert template.faults([1, 2]) == {0}
