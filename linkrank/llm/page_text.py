"""Extract the main text of web pages, with the layout that a host's pages agree on.

One page alone may mislead: a short article can have less text than the boxes
around it.  So every page names the container that holds most of its prose, as a
path of tags and classes with digits generalised (``html/body/div.post-#``).
The pages of a host vote on these paths, and each page's text is then taken from
the most supported path that it has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

#: A container holds the main text if this share of the page's prose lies in it.
MOST = 0.75
#: Paths that fewer of a host's pages vote for decide nothing for the others.
LEAST_VOTES = 0.1

MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
        |[!?/][^>]*>)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s/=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Tags inside a line of text; all others start and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content.
VOID = set("area base col embed hr link meta param source track".split())
#: Blocks that hold text and no layout.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address caption".split())
#: Open blocks that a new one ends, beside paragraphs.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

#: What surrounds an article, by tag, and by words of its class, id or role.
EXTRA_TAGS = set("aside button dialog footer form head menu nav object".split())
EXTRA_WORDS = set(
    """ad ads adsense advert advertisement adverts advertising promo promotion sponsor sponsored
    breadcrumb breadcrumbs menu nav navbar navigation pager pagination search sidebar toolbar widget widgets
    alert banner consent cookie cookies gdpr modal notice notices notification overlay popup
    copyright footer login newsletter related recommended share sharing signup social subscribe subscription
    comment comments commentlist disqus replies respond""".split()
)
#: A page header goes; one inside the article, or named as its own, holds the title and stays.
HEADER_WORDS = {"header", "masthead"}
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}


class Page:
    """The elements of a page (parent, name, whether an extra) and its blocks of text (element, text, length of links)."""

    def __init__(self, html: str):
        self.parent, self.name, self.tag, self.extra = [-1], [""], [""], [False]
        self.holds_article = [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._read(html)
        for i in range(1, len(self.parent)):
            self.extra[i] = self.extra[self.parent[i]] or (self.extra[i] and not self.holds_article[i])

    def _read(self, html: str) -> None:
        open_, is_open = [0], Counter()
        words, linked, in_link, done = [], 0, False, 0

        def add(end: int) -> None:
            nonlocal linked
            if end > done:
                words.append(unescape(html[done:end]))
                linked += in_link * (end - done)

        def end_block() -> None:
            nonlocal linked
            if text := " ".join("".join(words).split()):
                self.blocks.append((open_[-1], text, linked))
            words.clear()
            linked = 0

        def close() -> None:
            is_open[self.tag[open_.pop()]] -= 1

        for markup in MARKUP.finditer(html):
            add(markup.start())
            done = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "a":
                in_link = not markup["end"]
            elif tag == "br":
                words.append(" ")
            if not tag or tag in INLINE:
                continue
            end_block()
            if markup["end"]:
                while is_open[tag]:
                    if self.tag[open_[-1]] == tag:
                        close()
                        break
                    close()
            elif tag not in VOID:
                ended = ENDED_BY.get(tag, ())
                while self.tag[open_[-1]] == "p" or self.tag[open_[-1]] in ended:
                    close()
                self._open(open_[-1], tag, markup["attributes"], bool(is_open["article"] or is_open["main"]))
                open_.append(len(self.tag) - 1)
                is_open[tag] += 1
        add(len(html))
        end_block()

    def _open(self, parent: int, tag: str, attributes: str, in_article: bool) -> None:
        given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        label = (given.get("class") or given.get("id") or "").split()
        self.parent.append(parent)
        self.tag.append(tag)
        self.name.append(re.sub(r"\d+", "#", f"{tag}.{label[0]}" if label else tag).replace("/", "_"))
        self.holds_article.append(False)
        if tag in ("article", "main"):
            while parent >= 0 and not self.holds_article[parent]:
                self.holds_article[parent] = True
                parent = self.parent[parent]
        said = " ".join(given.get(k, "") for k in ("class", "id", "role")).split()
        said = {w.lower() for name in said if not name.startswith(("has-", "no-", "with-", "without-")) for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        header = (tag == "header" or said & HEADER_WORDS) and not in_article and not said & ARTICLE_WORDS
        extra = tag in EXTRA_TAGS or said & EXTRA_WORDS or header or HIDDEN.search(attributes)
        self.extra.append(bool(extra) and tag not in ("html", "body", "article", "main"))

    def main_container(self) -> int:
        """The innermost container with most of the prose and every top heading; an article or main element is not cut further."""
        prose, headings = [0] * len(self.tag), [0] * len(self.tag)
        for at, text, linked in self.blocks:
            if not self.extra[at]:
                prose[at] += len(text) if 2 * linked < len(text) else 0
                headings[at] += self.tag[at] == "h1"
        for i in range(len(self.tag) - 1, 0, -1):
            prose[self.parent[i]] += prose[i]
            headings[self.parent[i]] += headings[i]
        at = 0
        for i in range(1, len(self.tag)):
            inner = self.parent[i] == at and self.tag[at] not in ("article", "main") and self.tag[i] not in TEXT_BLOCKS
            if inner and prose[i] and prose[i] >= MOST * prose[0] and headings[i] == headings[0]:
                at = i
        return at

    def path(self, at: int) -> str:
        names = []
        while at:
            names.append(self.name[at])
            at = self.parent[at]
        return "/".join(reversed(names))

    def text(self, chosen: set[int]) -> str:
        """Blocks inside the chosen elements, without extras, a line each."""
        inside = [False] * len(self.tag)
        for i in range(len(self.tag)):
            inside[i] = i in chosen or (i > 0 and inside[self.parent[i]])
        return "\n".join(text for at, text, _ in self.blocks if inside[at] and not self.extra[at])

    def at_path(self, path: str) -> set[int]:
        """The elements at a path."""
        names, level = path.split("/") if path else [], [0] + [-1] * (len(self.tag) - 1)
        for i in range(1, len(self.tag)):
            above = level[self.parent[i]]
            if 0 <= above < len(names) and names[above] == self.name[i]:
                level[i] = above + 1
        return {i for i, n in enumerate(level) if n == len(names)}


def main_text(html: str, paths: list[str]) -> str:
    """The text at the first of the paths that has any, else in the page's own main container."""
    page = Page(html)
    for path in paths:
        if text := page.text(page.at_path(path)):
            return text
    return page.text({page.main_container()})


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, html) to (host, path of the page's main container)."""
    for batch in batches:
        pages = (Page(html.as_py() or "") for html in batch.column(1))
        paths = [page.path(page.main_container()) if page.blocks else None for page in pages]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])


def host_paths(pages: DataFrame) -> DataFrame:
    """Pages (host, html) to one row per host: its ``paths``, the most supported first (ties: by name)."""
    votes = pages.filter("host IS NOT NULL").select("host", "html").mapInArrow(_vote, "host string, path string")
    votes = votes.filter("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("votes"))
    all_votes = votes.groupBy("host").agg(F.sum("votes").alias("all"))
    winning = votes.join(all_votes, "host").filter(F.col("votes") >= LEAST_VOTES * F.col("all"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("against"), "path")))
    return winning.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's main text: the id and url columns, ``text`` and ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles, hidden elements and reader comments are left out.  Character
    references are decoded, white space inside a block becomes one space, and
    blocks follow one another on lines of their own.

    Null or empty html gives an empty text.  A page without a host in its url is
    judged alone.  Repeated rows are extracted and vote each; other columns are
    left out.
    """
    host = F.lower(F.regexp_extract(pages[f"`{url_col}`"], r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    given = pages.select(pages[f"`{id_col}`"].alias("id"), pages[f"`{url_col}`"].alias("url"), F.when(host != "", host).alias("host"), pages[f"`{html_col}`"].alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", paths or []) for html, paths in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    schema = T.StructType([T.StructField(id_col, given.schema["id"].dataType), T.StructField(url_col, given.schema["url"].dataType), T.StructField("text", T.StringType())])
    # Written first, so that its size is known before the join and pages need not move to meet a small table.
    paths = Run(pages.sparkSession, "page-text").keep(host_paths(given))
    with_paths = given.join(paths, "host", "left").select("id", "url", "html", "paths")
    return with_paths.mapInArrow(read, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
