"""Main text of web pages by wrappers inferred for each host.

A host's pages come from a few templates. Aligning their token streams, element by
element from the root, gives one expression without unions: what follows itself
becomes a repeated group, what some pages lack an optional one, and a text that
differs between pages a slot. Texts that never differ belong to the host.

The expression is a table with one row per element, so pages are aligned by adding
rows up, in any order and on any executor, and it stops growing once all elements
of the templates have been seen. The slots then tell where the article of a page
lies: it is what holds the text that varies, whatever the template calls it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored_texts
from pawline.session import ship_package

TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>?""", re.I)
#: Elements whose content is no text of the page; the first ones hold no elements, so they may lack an end.
RAW = set("script style title textarea iframe".split())
HIDDEN = RAW | set("noscript template svg select".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup
                time tt u var""".split())
#: An opening element ends these, when they are the innermost open ones.
ENDED_BY = {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
            "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
#: Elements that hold no main text.
NEVER = set("nav footer aside button menu dialog head".split())
#: Nor do elements with such a name, class, id or role, unless most of the page's own text is in them.
OTHER = set("""nav footer aside form button menu dialog ad ads advert advertisement advertising banner sponsor sponsored
               promo promotion cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing
               social sidebar widget related recommended navigation navbar breadcrumb breadcrumbs pagination pager
               copyright comment comments disqus replies reply respond login signup search toolbar""".split())
#: Words that follow those in a class for a part of them: "comment-list" holds comments.
PARTS = set("""area bar block bottom box bottom button buttons container group inner item items left link links list right
               section slot top unit wrap wrapper""".split())
#: Words by which a class tells what an element is next to, not what it is: "with-sidebar".
BESIDE = set("with has no without is not show hide".split())
#: Readers' texts are often longer than the article; they count as the page's own only if there is hardly anything else.
THREAD = set("comment comments disqus replies reply respond".split())
#: These hold no main text outside an article.
OUTER = {"header", "masthead"}
ARTICLE = {"article", "main"}
#: Elements that hold a part of an article, never all of it.
PARTIAL = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th blockquote pre figure figcaption".split())
#: A text is the host's own if it is the same on so many pages, and never another.
SAME_ON = 3
#: Elements that one worker adds up before it hands them on.
ELEMENTS_AT_ONCE = 100_000


@lru_cache(1 << 16)
def _label(name: str, attributes: str) -> str:
    """An element's name with its classes, without numbers."""
    names = re.findall(r"""[^\s"'/]+""", re.sub(r"\d+", "", " ".join(NAMES.findall(attributes)).lower()))
    return " ".join([name, *dict.fromkeys(names)])


@lru_cache(1 << 16)
def _other(label: str) -> frozenset[str]:
    """The words by which an element holds no main text."""
    name, *classes = label.split(" ")
    found: set[str] = set()
    for one in classes if name in {"html", "body"} | ARTICLE else (name, *classes):
        words = re.findall(r"[^\W_]+", one)
        named = OTHER.intersection(words)
        if named and not BESIDE.intersection(words) and (words[-1] in OTHER or set(words) <= OTHER | PARTS):
            found |= named
    return frozenset() if name in {"html", "body"} else frozenset(found)


@dataclass
class Page:
    """A page's elements, parents first, and its blocks of text.

    Siblings with the same label are one element, `repeated` if there are several.
    """

    keys: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    labels: list[str] = field(default_factory=lambda: [""])
    repeated: set[int] = field(default_factory=set)
    #: Of each block its element, its text, and whether all of it is links.
    blocks: list[tuple[int, str, bool]] = field(default_factory=list)


def parse(page: str | None) -> Page:
    """The elements and texts of a page, in time proportional to its length."""
    source, found, known = page or "", Page(), {}
    stack, names = [(0, "", {})], Counter()  # the open elements: number, name, times each child was seen
    text: list[str] = []
    linked, in_link, size, at = 0, False, 0, 0
    unclosed: set[str] = set()

    def end_block() -> None:
        nonlocal linked, size
        block = " ".join(html.unescape("".join(text)).split()) if text else ""
        if block:
            found.blocks.append((stack[-1][0], block, linked >= size))
        text.clear()
        linked = size = 0

    def add(words: str) -> None:
        nonlocal linked, size
        text.append(words)
        if words and not words.isspace():
            size += len(words)
            linked += len(words) * in_link

    while at < len(source):
        start = source.find("<", at)
        if start < 0:
            start = len(source)
        if start > at:
            add(source[at:start])
            at = start
            continue
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            at = len(source) if end < 0 else end + 3
            continue
        tag = TAG.match(source, at)
        if not tag:
            end = source.find(">", at) if source[at + 1:at + 2] in ("!", "?", "/") and "!" not in unclosed else -1
            if end < 0:
                if source[at + 1:at + 2] in ("!", "?", "/"):
                    unclosed.add("!")
                add("<")
            at = at + 1 if end < 0 else end + 1
            continue
        if tag.end() == len(source) and source[-1] != ">":
            add(source[at:])  # no tag: the page ends before it does
            break
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in HIDDEN:
            # Only outside HTML proper does a slash end an element at once.
            if closing or name in unclosed or name == "svg" and attributes.endswith("/"):
                continue
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(source, at)
            if end:
                at = end.end()
            elif name in RAW:
                at = len(source)
            else:
                unclosed.add(name)
            continue
        if name in ("br", "wbr", "img"):
            text.append(" " if name == "br" else "")
        if name in VOID and name != "hr":
            continue
        label = name if closing or not attributes else _label(name, attributes)
        if name == "a":
            in_link = not closing
        if name in INLINE and not _other(label) and not (closing and stack[-1][1] == name):
            continue
        end_block()
        if closing:
            if names[name]:
                while True:
                    last = stack.pop()[1]
                    names[last] -= 1
                    if last == name:
                        break
            continue
        while stack[-1][1] in ENDED_BY.get(name, {"p"}) and name not in INLINE:
            names[stack.pop()[1]] -= 1
        if name == "hr":
            continue
        parent, _, children = stack[-1]
        key = xxhash.xxh64_intdigest(label.encode("utf-8", "surrogatepass"), found.keys[parent]) >> 1
        number = known.setdefault(key, len(found.keys))
        if number == len(found.keys):
            found.keys.append(key)
            found.parents.append(parent)
            found.labels.append(label)
        children[number] = children.get(number, 0) + 1
        if children[number] > 1:
            found.repeated.add(number)
        stack.append((number, name, {}))
        names[name] += 1
    end_block()
    return found


def _sums(page: Page, sizes: list[int]) -> list[int]:
    """For each element the size of the blocks in it, those of inner elements included."""
    held = [0] * len(page.keys)
    for (element, _, _), size in zip(page.blocks, sizes):
        held[element] += size
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    return held


def _standing(page: Page) -> tuple[list[bool], list[bool], list[int]]:
    """For each element whether it never holds main text, whether it is a page's
    header, and the outermost article element that it is in."""
    never, outer, article = [False], [False], [0]
    for i in range(1, len(page.keys)):
        up, names = page.parents[i], page.labels[i].split(" ")
        body = names[0] == "body"  # ends a head left open
        never.append(not body and (never[up] or names[0] in NEVER))
        article.append(article[up] or (i if names[0] in ARTICLE else 0))
        outer.append(not body and not article[i] and (outer[up] or not OUTER.isdisjoint(names)))
    return never, outer, article


def _overruling(page: Page, held: list[int], article: list[int]) -> set[int]:
    """Elements that hold most of the text though their names say that they hold none of the article."""
    found = {i for i, label in enumerate(page.labels)
             if (words := _other(label)) and held[i] > held[0] * (0.9 if words & THREAD else 0.5)}
    if found and any(held[a] and not _other(page.labels[a]) for a in set(article) - {0}):
        around = {a for a in article if a}
        for i in range(len(article) - 1, 0, -1):
            if i in around:
                around.add(page.parents[i])
        found &= around  # beside an article there is no other
    return found


def main_text(page: str | None, same: set[int] = frozenset(), lists: set[int] = frozenset(),
              main: set[int] | None = None) -> str:
    """The main text of a page, by its host's wrapper.

    `same` are the elements whose text is the same on all pages of the host,
    `lists` those that its pages repeat, and `main` those that hold the article though
    their names say otherwise; by default the page itself tells those. Text
    that varies, links apart, is the page's own. The article is in the article elements
    that hold most of it, or else in the smallest element that holds all of it.
    """
    page = parse(page)
    never, outer, article = _standing(page)
    page.blocks = [b for b in page.blocks if not never[b[0]]]
    own = [0 if linked or page.keys[at] in same else len(text) for at, text, linked in page.blocks]
    if not any(own):
        own = [len(text) for _, text, _ in page.blocks]
    if main is None:
        overruling = _overruling(page, _sums(page, own), article)
    else:
        overruling = {i for i, key in enumerate(page.keys) if key in main}
    names, dropped = [label.split(" ", 1)[0] for label in page.labels], [False]
    for i in range(1, len(names)):
        dropped.append(names[i] != "body" and (
            dropped[page.parents[i]] or bool(_other(page.labels[i])) and i not in overruling))

    def size(where) -> int:
        return sum(n for (at, _, _), n in zip(page.blocks, own) if not dropped[at] and not outer[at] and where(article[at]))

    whole = size(lambda a: True)
    single = {a for a in article if a and page.keys[a] not in lists}
    for chosen, share in ((single, 0.5), (set(article) - {0}, 0.9)):
        if chosen and size(chosen.__contains__) >= share * whole and any(a in chosen and not d for a, d in zip(article, dropped)):
            return "\n".join(text for at, text, _ in page.blocks if article[at] in chosen and not dropped[at])
    # Article elements with little of the text are teasers of other pages.
    left = [(at, text, n) for (at, text, _), n in zip(page.blocks, own) if not dropped[at] and not article[at]]
    own = [n if not outer[at] else 0 for at, _, n in left]
    if not any(own):
        own = [len(text) for _, text, _ in left]
    page.blocks = [(at, text, False) for at, text, _ in left]
    held = _sums(page, own)
    top = max((i for i in range(len(held)) if held[i] == held[0]), default=0)
    while names[top] in PARTIAL:
        top = page.parents[top]
    deep, inside = names[top] not in ("", "html", "body"), [False] * len(names)
    for i in range(len(names)):
        inside[i] = i == top or i > 0 and inside[page.parents[i]]
    # Of a header, and of what has no element of its own, only what varies is the article's.
    return "\n".join(text for at, text, _ in page.blocks
                     if inside[at] and (deep and not outer[at] or page.keys[at] not in same and (deep or not outer[at])))


def wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host, from pages (host, html): one row per element.

    `element` and `parent` number elements by their labels from the root on. `pages`
    have the element: it is optional if its parent is on more. `repeated` tells
    whether it follows itself, `same` whether its text is the same on all of several
    pages, any other text being a slot, and `main` whether it holds most
    of the text of most pages, though its name says that it holds no article.
    """
    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, int], list] = {}

        def rows() -> pd.DataFrame:
            out = pd.DataFrame([(*k, *v) for k, v in found.items()],
                               columns=["host", "element", "parent", "label", "pages", "repeated", "main", "low", "high"])
            found.clear()
            return out.astype({"low": "Int64", "high": "Int64"})

        for batch in batches:
            for host, source in zip(batch["host"], batch["html"]):
                page = parse(source)
                texts: dict[int, int] = {}
                for at, text, _ in page.blocks:
                    texts[at] = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), texts.get(at, 0)) >> 1
                never, _, article = _standing(page)
                held = _sums(page, [0 if linked or never[at] else len(text) for at, text, linked in page.blocks])
                overruling = _overruling(page, held, article)
                for i, key in enumerate(page.keys):
                    text = texts.get(i)
                    row = found.setdefault((host, key), [page.keys[page.parents[i]], page.labels[i], 0, False, 0, text, text])
                    row[2] += 1
                    row[3] |= i in page.repeated
                    row[4] += i in overruling
                    if text is not None:
                        row[5] = text if row[5] is None else min(row[5], text)
                        row[6] = text if row[6] is None else max(row[6], text)
                if len(found) >= ELEMENTS_AT_ONCE:
                    yield rows()
        if found:
            yield rows()

    schema = ("host string, element long, parent long, label string, pages long, repeated boolean, main long, low long, "
              "high long")
    partial = stored_texts(pages.select("host", "html").mapInPandas(infer, schema), "partial-wrappers")
    return partial.groupBy("host", "element").agg(
        F.min("parent").alias("parent"), F.min("label").alias("label"), F.sum("pages").alias("pages"),
        F.max("repeated").alias("repeated"), (2 * F.sum("main") > F.sum("pages")).alias("main"),
        F.coalesce((F.min("low") == F.max("high")) & (F.sum("pages") >= SAME_ON), F.lit(False)).alias("same"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url and main text of every page, blocks joined by line breaks, and its length.

    White space in a block becomes one space. A null or empty page has an empty
    text. The host's wrapper tells which text varies; where the article lies is
    told for each page, as a host may have several templates. A page without a
    host in its url is judged by itself, and repeated rows are pages of their own.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("html"), F.nullif(
        F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")).alias("host"))
    rules = {"same": F.col("same"), "main": F.col("main"),
             "lists": F.col("repeated") & F.substring_index("label", " ", 1).isin(*ARTICLE)}
    found = stored_texts(wrappers(rows.where(F.col("host").isNotNull())).groupBy("host").agg(
        *(F.collect_list(F.when(rule, F.col("element"))).alias(name) for name, rule in rules.items())), "wrapper-rules")

    def extract(sources: pd.Series, same: pd.Series, lists: pd.Series, main: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) if found[0] is None else main_text(page, *map(set, found))
                          for page, *found in zip(sources, same, lists, main)], dtype=object)

    text = F.pandas_udf(extract, "string")("html", "same", "lists", "main")
    return rows.join(found, "host", "left").select(id_col, url_col, text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
