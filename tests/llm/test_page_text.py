"""Article texts of pages that the test puts together from known parts. All of them are made up."""

import html
import json
import random

import pytest

from hitcast.llm.page_text import align, article_slots, expression, extract_text, host_wrappers, main_text, parse, wrapper_of

WORDS = "river <b>stone</b> light &amp; caf&eacute; 3&nbsp;&lt;&nbsp;4 walk   under\n old bridge".split(" ")


def sentence(draw):
    return " ".join(draw.choice(WORDS) for _ in range(draw.randrange(4, 30))).replace("<b>", "", 0)


def plain(markup):
    return " ".join(html.unescape(markup.replace("<b>", "").replace("</b>", "").replace("<br>", " ")).split())


def styled(draw, host):
    """A page in the style of its host, and its article."""
    title, parts = sentence(draw), [sentence(draw) for _ in range(draw.randrange(1, 7))]
    menu = "".join(f"<li><a href='/{i}'>{sentence(draw)}</a>" for i in range(draw.randrange(2, 6)))
    junk, text = sentence(draw), "\n".join(plain(t) for t in [title, *parts])
    if host == 0:
        body = (f"<nav><ul>{menu}</ul></nav><div class='ad'>{junk}</div><article><h1>{title}</h1>"
                + "".join(f"<p>{p}<br>" if draw.random() < 0.5 else f"<p>{p}</p>" for p in parts)
                + f"<section id='comments-3'><p>{junk}</p></section></article><footer>{junk}</footer>")
    elif host == 1:
        body = (f"<header><h1>{junk}</h1></header><main><article class=post><header><h2>{title}</h2><p>{junk}</p></header>"
                + "".join(f"<div>{p}</div>" for p in parts) + f"<form><p>{junk}</p></form></article><article class='teaser'><a href=x>{junk}</a>"
                f"</article></main><div class='cookie-notice'>{junk}</div>")
    else:
        extra = f"<ul><li>{parts.pop()}</ul>" if len(parts) > 2 else ""
        text = "\n".join(plain(t) for t in [title, *parts] + ([extra[8:-5]] if extra else []))
        body = (f"<table><tr><td>{'<a href=y>' + junk + '</a>'}</td></tr></table><div id=c><h1>{title}</h1>"
                + "".join(f"<p>{p}</p>" for p in parts) + extra + "</div><p>All rights kept by this house since 1901.</p>")
    return f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p><article>';</script></head><body>{body}<!-- <p>no</p> --></body>", text


def test_articles_are_found_on_pages_of_several_styles(spark):
    draw, rows, want = random.Random(3), [], {}
    for i in range(120):
        page, want[i] = styled(draw, i % 3)
        rows.append((i, f"https://Host{i % 3}.example/{i}", page, "x"))
    rows += [(200, None, None, "x"), (201, "no address", "", "x"), (202, "https://host0.example", "only text", "x"), (203, "https://host0.example", "<p>a<p>b", "x")]
    want |= {200: "", 201: "", 202: "only text", 203: "a\nb"}
    pages = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string, slots string").repartition(5)
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "html", "slots", "text"] and got.count() == len(rows) + 2
    assert {r["page_id"]: r["text"] for r in got.collect()} == want
    assert extract_text(pages.limit(0)).isEmpty()


def test_every_page_fits_its_hosts_wrapper(spark):
    draw = random.Random(5)
    pages = [styled(draw, 0)[0] for _ in range(40)]
    rows = [(f"http://a.example/{i}", p) for i, p in enumerate(pages)]
    stored, = host_wrappers(spark.createDataFrame(rows, "url string, html string").repartition(4)).collect()
    wrapper = json.loads(stored["wrapper"])
    assert wrapper["times"] == 40 and stored["host"] == "a.example"
    for page in pages:
        before = expression(wrapper)
        again = align(json.loads(stored["wrapper"]), wrapper_of(parse(page)))
        assert expression(again) == before  # aligning what it already matches changes nothing


@pytest.mark.parametrize("pages, wanted", [
    (["<h1>A</h1><p>x</p>", "<h1>B</h1><p>y</p><p>z</p>"], "<h1>#</h1>(<p>#</p>)+"),
    (["<h1>A</h1><p>x</p>", "<h1>A</h1><hr><div>y</div><p>x</p>"], "<h1>A</h1>(<div>y</div>)?<p>x</p>"),
    (["<h2>A</h2><p>x</p><h2>B</h2><p>y</p>"], "(<h2>#</h2><p>#</p>)+"),
    (["<p>x</p><ul><li>1<li>2</ul>", "<ul><li>3</ul><p>x</p>"], "(<p>x</p><ul>(<li>#</li>)+</ul>)+"),
])
def test_mismatches_become_slots_options_and_groups(pages, wanted):
    first, *others = (wrapper_of(parse(p)) for p in pages)
    for other in others:
        align(first, other)
    assert expression(first) == wanted


def test_broken_and_huge_pages_keep_their_text():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after") == "deep\nafter"
    assert main_text("<p title=\"x>a</p><p>b 1 < 2 & c") in ("a\nb 1 < 2 & c", "b 1 < 2 & c")
    assert main_text("<p>" + "word " * 200_000) == " ".join(["word"] * 200_000)
    assert len(main_text("".join(f"<div class='c{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}'><p>t{i}</p></div>" for i in range(2000))).split()) == 2000
    assert article_slots(wrapper_of(parse(""))) == {}
