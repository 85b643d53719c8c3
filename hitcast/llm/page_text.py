"""The main text of web pages, found with a wrapper inferred for every host.

A wrapper is a regular expression without alternatives that all pages of a host
match. It starts as one page and is aligned with the next ones, element by element:
an element that only some pages have becomes optional, elements that return within
their parent become a repeated group, and differing text becomes a slot. Wrappers
align with one another as pages do, so every task infers its own and only these
small expressions meet. The wrapper then says which slots hold the article; pages
are read by it, and a page that has nothing there is its own wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.groups import cut_lineage
from hitcast.session import table_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no markup, only text up to their end tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr""".split())
#: Elements that end an open one of the same kind, and the ones that shield it.
ENDS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that are never part of an article.
ASIDE = frozenset("""aside audio button canvas dialog fieldset footer form head header iframe menu nav noembed noframes noscript
object script select style svg template textarea title video""".split())
#: Words in names of elements that are never part of an article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer form header hidden login menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Names that pages give their article.
MAIN_WORDS = frozenset({"main", "articlebody"})

#: Elements nested deeper than this are read as part of their parent.
DEPTH = 60
#: Differently named children of one element, from which on only telling names are kept apart.
NAMED = 64
#: Longest text that a wrapper keeps to see whether it is the same on all pages, and the pages that decides it.
FIXED, PAGES = 200, 3
#: Bytes of wrappers up to which they are broadcast.
BROADCAST_BYTES = 32_000_000


class Element:
    """An element with its name and, in order, its child elements and lines of text with their linked characters."""
    __slots__ = ("name", "items")

    def __init__(self, name: str):
        self.name, self.items = name, []


def _name(tag: str, attributes: str) -> str:
    words = [(a + " " + b + c + d if a.lower() == "hidden" else b + c + d) for a, b, c, d in NAMES.findall(attributes)]
    return f"{tag}.{' '.join(re.sub(r'[0-9]+', '', ' '.join(words)).split())}" if words else tag


def parse(page: str) -> Element:
    """The tree of block elements of a page. Missing and stray end tags are put up with."""
    root = Element("page")
    stack, line, linked, links, place, skipped = [root], [], 0, 0, 0, 0

    def end_line():
        nonlocal linked
        text = " ".join("".join(line).split())
        if text:
            stack[-1].items.append((text, min(linked, len(text))))
        line.clear()
        linked = 0

    def add(raw):
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            line.append(text)
            linked += len(text) if links else 0

    while found := MARKUP.search(page, place):
        add(page[place:found.start()])
        place = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        end_line()
        if closing:
            links = 0
            if skipped:
                skipped -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name.split(".", 1)[0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(page, place)
            place = end.start() if end else len(page)
            continue
        open_tag = stack[-1].name.split(".", 1)[0]
        if open_tag == "p" or (open_tag in HEADINGS and tag in HEADINGS):
            stack.pop()
        if tag in ENDS:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].name.split(".", 1)[0]
                if open_tag == tag or {open_tag, tag} == {"dt", "dd"} or {open_tag, tag} == {"td", "th"}:
                    del stack[depth:]
                    break
                if open_tag in ENDS[tag].split():
                    break
        if tag in VOID:
            continue
        if len(stack) == DEPTH:
            skipped += 1
        else:
            element = Element(_name(tag, attributes) if attributes else tag)
            stack[-1].items.append(element)
            stack.append(element)
    add(page[place:])
    end_line()
    return root


# ------------------------------------------------------------------ wrappers
#
# A wrapper is kept as nested dictionaries, one per element or slot: how many
# ``times`` it was seen, its ``order`` (groups of child names; a group of several
# repeats as a whole), and for every child name how many of these times had it,
# whether it ``returns`` within one parent, and its own wrapper.

SLOT = "#"


def wrapper_of(element: Element) -> dict:
    """The wrapper of a single page or of a part of it."""
    order, kids = [], {}
    for item in element.items:
        if type(item) is tuple:
            text, linked = item
            name, kid = SLOT, {"times": 1, "chars": len(text), "linked": linked, "text": text if len(text) <= FIXED else None}
        else:
            name, kid = item.name, wrapper_of(item)
        if name not in kids:
            order.append([name])
            kids[name] = [1, False, kid]
        else:
            _align(kids[name][2], kid)
            kids[name][1] = True
            first = next(i for i, group in enumerate(order) if name in group)
            order[first:] = [[n for group in order[first:] for n in group]]
    return {"times": 1, "order": order, "kids": kids}


def align(wrapper: dict, other: dict) -> dict:
    """``wrapper``, made to match all that ``other`` matches as well."""
    _align(wrapper, other)
    return wrapper


def _align(mine: dict, other: dict) -> None:
    mine["times"] += other["times"]
    if "chars" in mine:
        mine["chars"] += other["chars"]
        mine["linked"] += other["linked"]
        mine["text"] = mine["text"] if mine["text"] == other["text"] else None
        return
    order, kids, last = mine["order"], mine["kids"], -1
    for group in other["order"] if order != other["order"] else ():
        places = [i for i, known in enumerate(order) if not set(known).isdisjoint(group)]
        if not places:
            last += 1
            order.insert(last, list(group))
            continue
        # names that stand in another order here repeat as one group
        low, high = places[0], max(places[-1], last) if places[0] < last else places[-1]
        together = [name for known in order[low:high + 1] for name in known]
        order[low:high + 1] = [together + [name for name in group if name not in together]]
        last = low
    for name, (holders, returns, kid) in other["kids"].items():
        if name in kids:
            known = kids[name]
            known[0] += holders
            known[1] |= returns
            _align(known[2], kid)
        else:
            kids[name] = [holders, returns, kid]
    if len(kids) > NAMED:
        _shorten(mine)


def short_name(name: str) -> str:
    """An element's name without the words that tell nothing about its part in a page."""
    tag, _, words = name.partition(".")
    telling = sorted({w.lower() for w in WORDS.findall(words)} & (ASIDE_WORDS | MAIN_WORDS))
    return f"{tag}.{' '.join(telling)}" if telling else tag


def _shorten(wrapper: dict) -> None:
    """Give all children their short names, and align those that now share one."""
    kids, order = wrapper["kids"], []
    wrapper["kids"] = short = {}
    for name, (holders, returns, kid) in kids.items():
        if (brief := short_name(name)) in short:
            short[brief][0] = min(short[brief][0] + holders, wrapper["times"])
            short[brief][1] = True
            _align(short[brief][2], kid)
        else:
            short[brief] = [holders, returns, kid]
    for group in wrapper["order"]:
        order += [short_name(n) for n in group]
    wrapper["order"] = [list(dict.fromkeys(order))]


def expression(wrapper: dict) -> str:
    """A wrapper as text: ``?`` after what is optional, ``+`` after what repeats, ``#`` for text that differs."""
    if "chars" in wrapper:
        return SLOT if wrapper["text"] is None else wrapper["text"]
    groups = []
    for group in wrapper["order"]:
        parts = []
        for name in group:
            holders, returns, kid = wrapper["kids"][name]
            part = expression(kid) if name == SLOT else f"<{name}>{expression(kid)}</{name.split('.')[0]}>"
            mark = ("+" if returns and len(group) == 1 else "") + ("?" if holders < wrapper["times"] else "")
            parts.append(f"({part}){mark}" if mark else part)
        groups.append(f"({''.join(parts)})+" if len(group) > 1 else parts[0])
    return "".join(groups)


# ------------------------------------------------------- where the article is

@lru_cache(maxsize=100_000)
def _words(name: str) -> set[str]:
    return {w.lower() for w in WORDS.findall(name.partition(".")[2])}


@lru_cache(maxsize=100_000)
def _aside(name: str) -> bool:
    return name.split(".", 1)[0] in ASIDE or not ASIDE_WORDS.isdisjoint(_words(name))


def _plain_chars(wrapper: dict) -> int:
    """Characters outside links, less all that is no part of an article."""
    if "chars" in wrapper:
        return wrapper["chars"] - wrapper["linked"]
    return sum(_plain_chars(kid) for name, (_, _, kid) in wrapper["kids"].items() if not _aside(name))


def article_slots(wrapper: dict) -> dict:
    """The slots that hold the article, as nested names.

    The article is the fullest ``article`` element, or else ``main`` element, that
    stands in no side part. Without one it is the smallest element with most of the
    page's unlinked text, less links and short texts that are the same on all pages.
    """
    marked, open_parts = [], [((), wrapper, False)]
    while open_parts:
        path, part, aside = open_parts.pop()
        for name, (_, _, kid) in part.get("kids", {}).items():
            tag, here = name.split(".", 1)[0], path + (name,)
            is_article = tag == "article" or "articlebody" in name.lower()
            if is_article or tag == "main" or "main" in _words(name):
                marked.append((not aside and not (is_article and _aside(name)), _plain_chars(kid), is_article, here, kid))
            open_parts.append((here, kid, aside or (_aside(name) and tag != "body")))
    usable = [m for m in marked if m[0] and m[1]]
    articles = [m for m in usable if m[2]]
    best = max(articles, key=lambda m: (m[1], -len(m[3]), m[3]), default=None)
    whole = max(usable, key=lambda m: (m[1], -len(m[3]), m[3]), default=None)
    if best and 2 * best[1] >= whole[1]:
        whole = best
    if whole:
        path, part = whole[3:]
    else:
        path, part = (), wrapper
        while True:
            total = _plain_chars(part)
            inner = max(((_plain_chars(kid), name, kid) for name, (_, returns, kid) in part["kids"].items()
                         if name != SLOT and not returns and not _aside(name)), key=lambda m: m[:2], default=None)
            if inner is None or 10 * inner[0] < 9 * total or not inner[0] or inner[1].split(".", 1)[0] in HEADINGS | {"p"}:
                break
            path, part = path + (inner[1],), inner[2]
    slots = _slots(part, not whole, bool(whole)) or _slots(part, False, False)
    for name in reversed(path):
        slots = {name: slots}
    return slots


def _slots(part: dict, picky: bool, headed: bool) -> dict:
    """Slots of a part of the page; if ``picky`` none with fixed texts or mostly links; if ``headed`` with headings of headers."""
    kept = {}
    for name, (_, _, kid) in part["kids"].items():
        if name == SLOT:
            fixed = kid["text"] is not None and kid["times"] >= PAGES
            if not (picky and (fixed or 2 * kid["linked"] > kid["chars"])):
                kept[SLOT] = 1
            continue
        if not _aside(name):
            inner = _slots(kid, picky, headed)
        elif headed and (name.split(".", 1)[0] == "header" or "header" in _words(name)):
            inner = {n: found for n, (_, _, k) in kid["kids"].items() if n.split(".", 1)[0] in HEADINGS and (found := _slots(k, picky, False))}
        else:
            continue
        if inner:
            kept[name] = inner
    return kept


def read_slots(element: Element, slots: dict) -> list[str]:
    """The lines of text that stand in ``slots``, in page order."""
    lines = []
    for item in element.items:
        if type(item) is tuple:
            if SLOT in slots:
                lines.append(item[0])
        elif inner := slots.get(item.name) or slots.get(short_name(item.name)):
            lines += read_slots(item, inner)
    return lines


def main_text(page: str, slots: dict | None = None) -> str:
    """The article of a page, one line per block: what stands in ``slots``, or else where the page alone suggests it."""
    tree = parse(page)
    return "\n".join((read_slots(tree, slots) if slots else []) or read_slots(tree, article_slots(wrapper_of(tree))))


# --------------------------------------------------------------- over a table

def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            mine = wrapper_of(parse(page.as_py() or ""))
            wrappers[host] = align(wrappers[host], mine) if host in wrappers else mine
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())],
                                         ["host", "wrapper"])


def _join_wrappers(part: pd.DataFrame) -> pd.DataFrame:
    first, *others = (json.loads(w) for w in sorted(part["wrapper"]))
    for other in others:
        align(first, other)
    return pd.DataFrame({"host": part["host"][:1], "wrapper": [json.dumps(first)]})


def host_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host, wrapper``: one wrapper (as JSON, see :func:`expression`) per host that all its pages match.

    Pages without a host share the empty one.
    """
    partial = pages.select(_host(url).alias("host"), F.col(page).alias("html")).mapInArrow(_infer, "host string, wrapper string")
    partial = cut_lineage(partial)
    for parts in (64, 1):  # a host with very many pages is joined in two steps
        partial = (partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(parts))).groupBy("host", "part")
                   .applyInPandas(_join_wrappers, "host string, wrapper string"))
    return partial


def _host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def _article_slots(wrappers: pa.Array) -> pa.Array:
    return pa.array([json.dumps(article_slots(json.loads(w.as_py()))) for w in wrappers], pa.string())


def _read(pages: pa.Array, slots: pa.Array) -> pa.Array:
    known = {s: json.loads(s) for s in slots.unique().to_pylist() if s is not None}
    return pa.array([main_text(page.as_py() or "", known.get(where)) for page, where in zip(pages, slots.to_pylist())], pa.string())


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with a column ``out``: the article of every page, without markup and all that surrounds it.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by line feeds. A null, empty or text-free page gives an
    empty text; a null URL counts as a host of its own. Repeated rows stay.
    """
    slots = host_wrappers(pages, url, page).select("host", arrow_udf(_article_slots, "string")("wrapper").alias("slots"))
    slots = cut_lineage(slots)
    size = slots.agg(F.sum(F.length("host") + F.length("slots") + 50)).first()[0] or 0
    rows = pages.select(F.struct("*").alias("row"), _host(url).alias("host"))
    joined = rows.join(F.broadcast(slots) if size <= BROADCAST_BYTES else slots, "host", "left")
    text = arrow_udf(_read, "string")(F.col("row")[page], "slots")
    return joined.select("row", text.alias("_text")).select(*[F.col("row")[c].alias(c) for c in pages.columns if c != out], F.col("_text").alias(out))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
