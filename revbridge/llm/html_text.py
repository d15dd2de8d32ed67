"""Main text of web pages by template deduction from pages of the same host.

A page is read as a series of tokens: elements, told apart by the tags, ids and classes
on their path from the page's top, and texts.  Tokens found on most of a host's pages are
its template; what varies between them is in slots.  The template element that holds
nearly all text shows which slots are the article.  An ``article`` or ``main`` tag supports
an element's claim, and decides alone only on pages where the host's template does not.

Tokens are counted by 64-bit hashes, so a host with any number of pages is reduced by
partial aggregation.  A page that deviates changes a token's share of pages a little and
nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import map_batches, read_table, stored
from revbridge.llm.words import slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|select|svg|title|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
      | <[/!?a-zA-Z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:id|class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
CONTAINERS = frozenset(
    "article aside body details dialog div fieldset figure footer form header main menu nav ol section table ul".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tbody td tfoot th thead tr".split()
)
#: Elements that never hold article text, by tag or by a word of their id, classes or role.
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo promoted promotion "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make the rest of a class name describe the layout around an article, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has layout no with without".split())
ARTICLE_TAGS = ("article", "main")
#: Shares of a host's text that its article element holds, without and with a tag that marks it.
HELD, HELD_MARKED = 0.9, 0.5
#: A token is template on more than half of a host's pages, after adding so many pages without it.
DOUBT = 1


class Page(NamedTuple):
    """Containers in page order with the number of the one around each (-1 for none), and texts with theirs."""

    names: list[str]
    parents: list[int]
    blocks: list[tuple[str, int]]
    headlines: list[int]


def _tag(name: str) -> str:
    return name.partition(" ")[0]


def is_aside(name: str, in_article: bool) -> bool:
    """Whether an element's name is that of a menu, notice, advert or the like; an article may have a header of its own."""
    if _tag(name) in ASIDE_TAGS or (_tag(name) == "header" and not in_article):
        return True
    parts = (set(re.split(r"[^a-z]+", part)) for part in name.split()[1:])
    return any(words & ASIDE_WORDS and not words & LAYOUT_WORDS for words in parts)


def parse_page(html: str) -> Page:
    """Containers and non-empty texts of a page.

    Unclosed elements end with the element around them; a stray end tag is ignored.
    """
    page = Page([], [], [], [])
    stack = [-1]
    pieces: list[str] = []
    at = 0

    def finish() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((text, stack[-1]))

    for found in MARKUP.finditer(html):
        pieces.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        if tag == "h1" and not found["close"]:
            page.headlines.append(stack[-1])
        if tag in CONTAINERS:
            if not found["close"]:
                named = " ".join(value.strip("\"'").lower() for value in NAMES.findall(found["rest"]))
                page.parents.append(stack[-1])
                stack.append(len(page.names))
                page.names.append(f"{tag} {re.sub(r'[0-9]+', '', named)}".strip())
            else:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if _tag(page.names[stack[i]]) == tag), None)
                if opened is not None:
                    del stack[opened:]
    pieces.append(html[at:])
    finish()
    return page


def _around(page: Page, elements: list[int]) -> set[int]:
    """The elements and all that contain one of them."""
    found: set[int] = set()
    for i in elements:
        while i >= 0 and i not in found:
            found.add(i)
            i = page.parents[i]
    return found


def _inside(page: Page, chosen: set[int]) -> list[bool]:
    """For every element whether it is a chosen one or inside one; the last value is for no element."""
    inside = [False] * (len(page.names) + 1)
    for i, parent in enumerate(page.parents):
        inside[i] = i in chosen or inside[parent]
    return inside


def _asides(page: Page, articles: list[int]) -> list[bool]:
    """For every element whether it is in an aside; what contains an article, and the body, never is one."""
    marked = _inside(page, {i for i, name in enumerate(page.names) if _tag(name) in ARTICLE_TAGS})
    kept = _around(page, articles)
    named = (i for i, name in enumerate(page.names) if i not in kept and _tag(name) != "body" and is_aside(name, marked[i]))
    return _inside(page, set(named))


def _marked_articles(page: Page) -> tuple[list[int], list[bool]]:
    """Elements that a tag marks as article, if any, and which elements are in asides.

    An article inside an aside, such as a reader's comment, counts only on pages without another one.
    Without any, the elements around the main headline are no asides.
    """
    asides = _asides(page, [])
    for tag in ARTICLE_TAGS:
        found = [i for i, name in enumerate(page.names) if _tag(name) == tag and not is_aside(name, True)]
        if found:
            free = [i for i in found if not asides[i]]
            return (free, asides) if free else (found, _asides(page, found))
    if page.headlines and all(asides[i] for i in page.headlines):
        in_tags = _inside(page, {i for i, name in enumerate(page.names) if _tag(name) in ASIDE_TAGS - {"form"} | {"header"}})
        asides = _asides(page, [i for i in page.headlines if not in_tags[i]])
    return [], asides


def _hash(text: str, within: int) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8, salt=within.to_bytes(8, "little", signed=True)).digest(), "little", signed=True)


def _paths(page: Page) -> list[int]:
    """Hash of every element's path."""
    paths: list[int] = []
    for name, parent in zip(page.names, page.parents, strict=True):
        paths.append(_hash(name, paths[parent] if parent >= 0 else 0))
    return paths


def _text_hash(text: str) -> int:
    return _hash(text, 1)


def page_tokens(html: str) -> dict[int | None, tuple[int, int, bool]]:
    """Depth (0 for texts), characters held outside asides, and whether a tag marks it, of each token; None is the page."""
    page = parse_page(html)
    articles, asides = _marked_articles(page)
    marked = _inside(page, set(articles))
    held, depths = [0] * (len(page.names) + 1), [0] * (len(page.names) + 1)
    tokens: dict[int | None, tuple[int, int, bool]] = {}
    for text, i in page.blocks:
        if not asides[i]:
            held[i] += len(text)
            tokens[_text_hash(text)] = (0, 0, marked[i])
    if not tokens:
        return tokens
    for i, parent in enumerate(page.parents):
        depths[i] = depths[parent] + 1
    for i in reversed(range(len(page.names))):
        held[page.parents[i]] += held[i]
    for i, path in enumerate(_paths(page)):
        if held[i]:
            before = tokens.get(path, (0, 0, False))[1]
            tokens[path] = (depths[i], before + held[i], _tag(page.names[i]) in ARTICLE_TAGS)
    tokens[None] = (0, held[-1], False)
    return tokens


TOKEN_SCHEMA = pa.schema(
    [("host", pa.string()), ("token", pa.int64()), ("depth", pa.int64()), ("pages", pa.int64()), ("chars", pa.int64()), ("marked", pa.int64())]
)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with each token, their characters inside it and the pages where a tag marks it, by host."""
    for batch in batches:
        for part in slices(batch, "html"):
            counts: dict[tuple, list[int]] = {}
            for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist(), strict=True):
                for token, (depth, chars, marked) in page_tokens(html).items():
                    sums = counts.setdefault((host, token, depth), [0, 0, 0])
                    sums[0] += 1
                    sums[1] += chars
                    sums[2] += marked
            rows = [(*key, *sums) for key, sums in counts.items()]
            columns = zip(*rows, strict=True) if rows else [()] * len(TOKEN_SCHEMA)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, TOKEN_SCHEMA, strict=True)], schema=TOKEN_SCHEMA
            )


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host: ``root``, the path of the element that holds articles, and ``fixed``, the template's texts.

    Only pages with text count.  The root is the deepest template element that holds nearly
    all of the text outside menus and the like, a marked one before others; NULL where no
    element does.
    """
    kinds = "host string, token long, depth long, pages long, chars long, marked long"
    counts = pages.transform(map_batches, _token_counts, kinds).groupBy("host", "token", "depth")
    counts = stored(counts.agg(*(F.sum(c).alias(c) for c in ("pages", "chars", "marked"))), "html-token-counts")
    hosts = counts.where("token is null").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    tokens = counts.where("token is not null and pages > 1").join(hosts, "host")
    marked = F.col("marked") * 2 > F.col("pages")
    is_text = F.col("depth") == 0
    holds = F.col("chars") >= F.when(marked, HELD_MARKED).otherwise(HELD) * F.col("all_chars")
    return (
        tokens.where(F.col("pages") * 2 > F.col("all_pages") + DOUBT)
        .groupBy("host")
        .agg(
            F.max(F.when(~is_text & holds, F.struct(marked.alias("marked"), "depth", "token")))["token"].alias("root"),
            F.collect_list(F.when(is_text, F.col("token"))).alias("fixed"),
        )
    )


def page_text(html: str, root: int | None, fixed: frozenset[int] = frozenset()) -> str:
    """The article of one page: blocks joined by newlines.

    It is all that the host's root element holds, headings that every article repeats included;
    on a page without that, a marked article.  Only a page without either is taken as a whole,
    less the template's texts, unless it has no other.
    """
    page = parse_page(html)
    holders = [i for i, path in enumerate(_paths(page)) if path == root] if root is not None else []
    if holders:
        asides = _asides(page, holders)
    else:
        holders, asides = _marked_articles(page)
    held = _inside(page, set(holders))
    taken = [text for text, i in page.blocks if not asides[i] and (held[i] or not holders)]
    own = taken if holders else [text for text in taken if _text_hash(text) not in fixed]
    return "\n".join(own or taken)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            rows = zip(*(part[c].to_pylist() for c in ("html", "root", "fixed")), strict=True)
            texts = [page_text(html, root, frozenset(fixed or ())) for html, root, fixed in rows]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; character references are decoded, white space within a block
    becomes one space, and blocks are joined by newlines.  NULL html gives the empty text;
    pages without a host share one template; repeated rows give repeated results.

    Templates join the pages by host; Spark broadcasts them when their stored size allows.
    """
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
        host_of(F.col(url_column)).alias("host"),
    )
    templates = stored(host_templates(rows.select("host", "html")), "html-templates")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    texts = rows.join(templates, "host", "left").transform(
        map_batches,
        _extracted, f"page_id {kinds['page_id']}, url string, text string"
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
