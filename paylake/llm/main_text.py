"""Extract the main text of web pages by the layout that a host's pages share.

Every page's containers are scored by the running text in them. The scores
are votes for the container's path of generalised tags and classes, summed
per host, so that a page with little text or a misleading part still gets the
container that works for its neighbours. A page without the winning path uses
its own best one. Headline, lead and smaller sections often stand around the
container with most text, so the containers around it are taken in as long as
they add article text.

Names such as ``sidebar`` mark a part as surroundings, unless the part turns
out to hold the article: themes also name a page's outer container ``no-sidebar``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage

#: The hosts' winning paths are broadcast up to this size, so that pages aren't shuffled to meet them.
MAX_BROADCAST_BYTES = 64 << 20
#: Beyond it, the pages of each host meet its path in so many parts, so that a large host isn't one task's work.
HOST_PARTS = 32

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Blocks of running text; they belong to the container around them.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr tbody thead tfoot ul ol dl table address summary".split())
HIDDEN = set("head script style noscript template svg math iframe object canvas audio video select option textarea button".split())
ASIDE = set("nav header footer aside form menu dialog fieldset".split())
#: Words in a class, id or role that mark a part as something other than the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social comment comments "
    "disqus respond reply replies cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup "
    "login search pagination pager toolbar complementary contentinfo hidden".split()
)
#: Words that make a header part of the article. Of such a header, as of one in ``<article>``, the headings count.
ARTICLE_NAMES = set("article entry post story".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: An opening tag of the first kind ends an open element of the second, up to a container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: A page without a headline has its article in a named part that holds so many times the text outside all of them.
LITTLE = 20
#: Whether text in an element counts.
NO, HEADING, YES = range(3)

_NAMES = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class _Page(HTMLParser):
    """Collects ``(container path, text, characters in links)`` for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, whether its text counts, named asides around it, path of its container.
        self.open: list[tuple[str, int, tuple[int, ...], str]] = []
        self.found: list[tuple[tuple[int, ...], tuple[str, str, int]]] = []
        self.asides = 0
        self.headed: set[int] = set()  # asides that hold an article or its headline; 0 stands for the page outside them
        self.text: list[str] = []
        self.linked = self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, *(self.open[-1][1:] if self.open else (YES, (), ""))))
            return
        self.end_block()
        if tag == "hr":
            return
        if any(x[0] == "p" for x in self.open):  # a block can't stand in a paragraph
            self.leave("p")
        if tag in ENDS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ENDS[tag]:
                    self.cut(i)
                elif self.open[i][0] not in INLINE and self.open[i][0] not in LEAVES - {"ul", "ol", "dl", "table"}:
                    break
        wanted, asides, path = self.open[-1][1:] if self.open else (YES, (), "")
        named = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        words = {w for v in named.values() for w in _NAMES.findall(v.lower())}
        aside = not words.isdisjoint(ASIDE_NAMES)
        if tag in HIDDEN:
            wanted = NO
        elif wanted == HEADING and tag in HEADINGS:
            wanted = YES
        elif wanted == YES and (tag == "header" or "header" in words) and (not words.isdisjoint(ARTICLE_NAMES) or any(x[0] == "article" for x in self.open)):
            wanted = HEADING
        elif tag in ASIDE:
            wanted = NO
        elif aside and tag not in ("html", "body", "main", "article"):
            self.asides += 1
            asides = (*asides, self.asides)
        if wanted and (tag in ("h1", "main") or (tag == "article" and not aside)):
            self.headed.update(asides or (0,))
        if tag not in LEAVES:
            kind = next(iter(_NAMES.findall(named.get("class", named.get("id", "")).lower())), "")
            path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
        self.open.append((tag, wanted, asides, path))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag not in VOID:
            self.leave(tag)

    def leave(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self.cut(i)
            if tag in INLINE and self.open[i][0] not in INLINE:
                return None
        return None

    def cut(self, depth: int) -> None:
        self.links -= sum(x[0] == "a" for x in self.open[depth:])
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] == YES:
            self.text.append(data)
            self.linked += len(data) * bool(self.links)

    def end_block(self) -> None:
        if self.text:
            if text := _SPACE.sub(" ", "".join(self.text)).strip():
                asides, path = self.open[-1][2:] if self.open else ((), "")
                self.found.append((asides, (path, text, self.linked)))
            self.text, self.linked = [], 0

    def blocks(self) -> list[tuple[str, str, int]]:
        """The blocks outside asides. A named part with most of the page's text isn't one if the article is in it."""
        if not self.asides:
            return [block for _, block in self.found]
        inside: Counter[int] = Counter()
        for asides, (_, text, linked) in self.found:
            for aside in asides or (0,):
                inside[aside] += max(0, len(text) - 2 * linked)
            inside[-1] += max(0, len(text) - 2 * linked)
        nothing_else = 0 not in self.headed
        holders = {
            aside
            for aside, chars in inside.items()
            if 2 * chars >= inside[-1] and (aside in self.headed or (nothing_else and chars > LITTLE * inside[0]))
        }
        return [block for asides, block in self.found if holders.issuperset(asides)]


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    page = _Page()
    page.feed(html or "")
    HTMLParser.close(page)
    page.end_block()
    return page.blocks()


def container_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """Running text counts for its container, and half as much for each one further out."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        weight = float(max(0, len(text) - 2 * linked))
        while weight >= 1:
            scores[path] += weight
            if not path:
                break
            path, weight = path.rpartition("/")[0], weight / 2
    return scores


def article_around(blocks: list[tuple[str, str, int]], path: str) -> list[str]:
    """Texts in the containers at ``path`` and in those around them, as far out as what they add is article text.

    Text counts as such unless half of it is links. The page's body also holds
    what isn't part of the article, so it adds only blocks of its own, and only
    when no other container is beside them.
    """
    parts = path.split("/")
    depths, beside = [], {}
    for at, text, linked in blocks:
        own = at.split("/")
        depth = next((i for i, (a, b) in enumerate(zip(own, parts)) if a != b), min(len(own), len(parts)))
        depths.append(depth)
        chars, links, direct = beside.get(depth, (0, 0, True))
        beside[depth] = chars + len(text), links + linked, direct and depth == len(own)
    if len(parts) not in beside:
        return []
    widest = len(parts)
    for depth in sorted(beside.keys() - {widest}, reverse=True):
        chars, links, direct = beside[depth]
        if 2 * links >= chars or (parts[depth - 1].partition(".")[0] in ("", "html", "body") and not direct):
            break
        widest = depth
    return [text for (_, text, _), depth in zip(blocks, depths) if depth >= widest]


def text_within(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """The article around the containers at ``path``, or around the page's own best path where it has none there."""
    inside = article_around(blocks, path) if path is not None else []
    if not inside and blocks:
        scores = container_scores(blocks)
        if scores:
            inside = article_around(blocks, max(scores, key=lambda p: (scores[p], p)))
    return "\n".join(inside)


def _votes(html: Column) -> Column:
    kind = pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<path:string,score:double>>")
    def votes(pages: pa.Array) -> pa.Array:
        return pa.array([[{"path": p, "score": s} for p, s in container_scores(page_blocks(x.as_py())).items()] for x in pages], kind)

    return votes(html)


def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([text_within(page_blocks(page.as_py()), path.as_py()) for page, path in zip(pages, paths)], pa.string())


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """Per row of ``pages``: ``key``, ``url`` and ``text``, its blocks joined by line breaks.

    A page without a URL votes with the others that have none. Null or empty
    HTML gives an empty text, repeated rows repeat their result, and an empty
    table gives no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), F.explode(_votes(F.col(html))).alias("v")).groupBy("host", "v.path").agg(F.sum("v.score").alias("score"))
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))
    winners = cut_lineage(winners)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 64)).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        found = rows.join(F.broadcast(winners), "host", "left")
    else:
        part = F.pmod(F.xxhash64("key", "url"), F.lit(HOST_PARTS)).cast("int")
        winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        found = rows.withColumn("part", part).join(winners, ["host", "part"], "left")
    return found.select(F.col("key").alias(key), "url", F.arrow_udf(_extract, "string")("html", "path").alias("text"))
