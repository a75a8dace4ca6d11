"""Main text of web pages by site style trees.

Pages of one host share their templates. Their element trees are merged, and every
branch (the path of tags and class names from the root) gets an importance: the entropy
of the texts that the host's pages have there, with a share for how much the layout
differs. A branch of low importance belongs to the template and goes from each page, and
so does a single text that nearly all pages with the branch repeat. A heading stays as
long as text that stays follows it.

Markup that names its own purpose needs no other page. Menus, footers, adverts, forms,
comments and the like go by their tag or class, wherever they stand, unless they wrap the
page's main region. A name with other words in it (``id="search-trees"``) may be the topic
of the text, so it needs a confirmation: the host's pages repeat the text, it is all
links, or a nested element carries another such name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.urls import url_host
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.session import checkpoint_root

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose inner text is no page text; everything up to their end tag is skipped.
_RAW = ("script", "style", "textarea", "title", "noscript", "template", "svg", "iframe")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _RAW}

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "caption", "legend", "summary", "figcaption"}
# Opening one of these ends an open element of the second group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "nav", "aside", "body", "blockquote", "form", "footer", "header"}
# Elements nested deeper than this are read as part of the one around them.
_DEEPEST = 512

# Tags that name boilerplate everywhere, and those that do so only outside an article.
_BOILERPLATE_TAGS = {"head", "nav", "footer", "form", "menu", "dialog", "fieldset"}
_OUTER_TAGS = {"aside", "header"}
# Controls and media, whose inner text is never part of an article.
_CONTROL_TAGS = {"button", "select", "audio", "video", "object", "canvas"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo",
    "promoted", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "sitemap",
    "skip", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets",
}
# Words beside which a boilerplate name still says what the element is.
_PLAIN_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "div", "footer", "form", "header", "inner",
    "item", "items", "js", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "region", "right",
    "secondary", "section", "site", "text", "thread", "top", "wrap", "wrapper",
}
# Words that tell of a state or a layout, such as "with-sidebar" on the content itself.
_STATE_WORDS = {"has", "is", "layout", "no", "not", "with", "without"}
_REGION_NAMES = {"articlebody", "main"}
# Hosts whose repeated parts are sent to every task; beyond that they are joined by host.
HOSTS_BROADCAST = 20_000


@dataclass(frozen=True)
class StyleConfig:
    """``threshold``: importance below which a branch goes. ``layout_share``: weight of the
    layout's entropy in it. ``repeated``: share of the pages with a branch on which a text
    must stand to go alone. ``min_pages``: pages with a branch before it is judged. Both
    have a second value for branches outside articles and those with a telling name.
    ``branch_share``: share of a host's pages that a judged branch must be on; with it, what
    a host can repeat stays within a fixed multiple of a page's length."""

    threshold: float = 0.2
    layout_share: float = 0.1
    repeated: tuple[float, float] = (0.8, 0.5)
    min_pages: tuple[int, int] = (5, 3)
    branch_share: float = 0.1


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    branch: str = ""
    names: int = 0  # 2: its tag or class names boilerplate, 1: it may
    inside: bool = False  # of an article or main element
    linked: bool = False
    wraps: bool = False  # the page's main region
    size: int = 0
    layout: list[str] = field(default_factory=list)
    fate: tuple[bool, int] | None = None  # dropped, and how many names that may mean boilerplate

    def judge(self) -> tuple[bool, int]:
        """Whether the element goes by its own name or by those around it."""
        chain, element = [], self
        while element.fate is None:
            chain.append(element)
            if element.parent is None:
                break
            element = element.parent
        dropped, doubts = element.fate or (False, 0)
        for element in reversed(chain):
            if not element.wraps:
                dropped = dropped or element.names == 2 or element.tag in _CONTROL_TAGS
                doubts += element.names == 1
            element.fate = dropped or doubts > 1, doubts
        return self.fate


@dataclass(frozen=True)
class Block:
    """A run of text between block elements. ``inside`` an article or main element;
    ``named``: a tag or class may mean boilerplate; ``heading`` of what follows it."""

    text: str
    branch: str
    layout: str
    inside: bool
    named: bool
    heading: bool


def _purpose(tag: str, inside: bool, values: list[str]) -> int:
    """2 if a tag or class names boilerplate, 1 if it may, else 0."""
    if tag in _BOILERPLATE_TAGS or (tag in _OUTER_TAGS and not inside):
        return 2
    found = int(tag == "aside")
    for token in " ".join(values).split():
        words = {w for w in re.split(r"[^a-z]+", token) if w}
        if tag not in ("html", "body") and words & _BOILERPLATE_NAMES and not words & _STATE_WORDS:
            found = max(found, 2 if words <= _BOILERPLATE_NAMES | _PLAIN_WORDS else 1)
    return found


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    found = [(a.lower(), (b or c or d).lower()) for a, b, c, d in _NAMES.findall(attributes)]
    label = ".".join([tag, *sorted({w for _, value in found for w in re.split(r"[^a-z]+", value) if w})])
    parent.layout.append(label)
    element = _Element(tag, parent, f"{parent.branch}/{label}", _purpose(tag, parent.inside, [v for _, v in found]), parent.inside)
    element.linked = parent.linked or tag == "a"
    main = tag in ("article", "main") or any(a in ("role", "itemprop") and v in _REGION_NAMES for a, v in found)
    element.inside = parent.inside or (main and element.names < 2)
    return element


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of every tag. Comments
    and the contents of scripts and the like come as tags without a name. The time is
    in proportion to the length, also where quotes or tags never end."""
    at, quotes = html.find("<"), True
    while at >= 0:
        tag = _TAG.match(html, at)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            end = len(html) if end < 0 else end + 3
        elif tag or html[at + 1 : at + 2] in ("!", "?", "/"):
            start = tag.end() if tag else at
            whole = _TAG_END.match(html, start) if tag and quotes else None
            quotes = quotes and (whole is not None or not tag)
            end = whole.end() if whole else html.find(">", start) + 1
            if not end:
                return
        else:
            at = html.find("<", at + 1)
            continue
        name = tag[2].lower() if tag else ""
        if name in _RAW_END and not tag[1]:
            close = _RAW_END[name].search(html, end)
            end, name = close.end() if close else len(html), ""
        yield at, end, bool(tag and tag[1]), name, html[tag.end() : end - 1] if name else ""
        at = html.find("<", end)


def read_page(html: str | None) -> list[Block]:
    """Cut a page into the text blocks that its markup doesn't rule out, forgiving open
    and stray tags."""
    html = html or ""
    root = _Element("", None)
    stack, words, found = [root], [], []
    regions: list[_Element] = []
    title: _Element | None = None
    unlinked = False

    def add(piece: str) -> None:
        nonlocal unlinked
        words.append(piece)
        unlinked = unlinked or not (stack[-1].linked or not piece or piece.isspace())

    def flush() -> None:
        nonlocal unlinked
        text = " ".join(unescape("".join(words)).split())
        only_links, unlinked = not unlinked, False
        words.clear()
        if text:
            block = next((e for e in reversed(stack) if e.tag not in _INLINE), root)
            found.append((text, block, stack[-1], only_links))
            region = next((e for e in reversed(stack) if e.inside and not (e.parent and e.parent.inside)), None)
            if region:
                region.size += len(text)

    at = 0
    for start, end, ending, tag, attributes in _tags(html):
        add(html[at:start])
        at = end
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and (tag not in _INLINE or all(e.tag in _INLINE for e in stack[depth:])):
                del stack[depth:]
            continue
        if tag in _VOID:
            words.append(" ")
            continue
        if tag not in _INLINE:
            ends = _CLOSES.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                    break
                if stack[i].tag in _SCOPES:
                    break
        if not attributes.rstrip().endswith("/") and len(stack) < _DEEPEST:
            stack.append(_open_element(stack[-1], tag, attributes))
            if stack[-1].inside and not stack[-2].inside:
                regions.append(stack[-1])
            elif tag == "h1" and title is None and not any(e.tag in _OUTER_TAGS | {"nav", "footer"} for e in stack):
                title = stack[-1]
    add(html[at:])
    flush()

    # Whatever its name, an element around the main region is no boilerplate.
    wrapper = max(regions, key=lambda e: e.size, default=title)
    while wrapper is not None:
        wrapper.wraps, wrapper = True, wrapper.parent
    blocks = []
    for text, block, innermost, only_links in found:
        dropped, doubts = innermost.judge()
        if not dropped and not (doubts and only_links):
            layout = " ".join(dict.fromkeys(block.layout))
            blocks.append(Block(text, block.branch, layout, block.inside, doubts > 0, block.tag in _HEADINGS))
    return blocks


def main_text(blocks: list[Block], noise: set[int], host: str) -> str:
    """The page's blocks without the branches and texts that its host repeats.

    If that leaves nothing of an article, the host has copies of the whole page, and
    its article stays."""
    kept: list[Block] = []
    waiting: list[Block] = []
    for block in blocks:
        repeated = noise and (_key(host, block.branch) in noise or _key(host, block.branch, block.text) in noise)
        if repeated and block.heading and block.inside:
            waiting.append(block)  # it stays if text that stays follows
        elif not repeated:
            kept += waiting if not block.heading else []
            kept.append(block)
            waiting = []
        elif not block.heading:
            waiting = []
    if not any(b.inside and not b.heading for b in kept):
        kept = [b for b in blocks if b.inside and not b.named] or kept
    return "\n".join(b.text for b in kept)


def _key(*parts: str) -> int:
    value = xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def _entropy(counts: DataFrame, value: str, out: str) -> DataFrame:
    """Per branch, the entropy of ``value`` over its uses, scaled to 0 (always the
    same) to 1 (always different)."""
    uses = counts.groupBy("host", "branch", value).agg(F.sum("n").alias("n"))
    sums = uses.groupBy("host", "branch").agg(F.sum("n").alias("uses"), F.sum(F.col("n") * F.log("n")).alias("spread"))
    scaled = F.when(F.col("uses") > 1, 1 - F.col("spread") / F.col("uses") / F.log("uses")).otherwise(1.0)
    return sums.select("host", "branch", scaled.alias(out))


def _page_rows(host: str, blocks: list[Block]) -> list[dict]:
    """Every different text of a page once; ``first`` is 1 once for each branch."""
    rows, branches = {}, set()
    for b in blocks:
        branch, text = _key(host, b.branch), _key(host, b.branch, b.text)
        if text not in rows:
            rows[text] = {"branch": branch, "layout": _key(b.layout), "text": text, "loose": b.named or not b.inside, "first": int(branch not in branches)}
            branches.add(branch)
    return [*rows.values()]


def noisy_parts(pages: DataFrame, config: StyleConfig = StyleConfig()) -> DataFrame:
    """Merge the element trees of each host and list what is of low importance as
    ``(host, part)``: hashes of whole branches, and of single texts in other branches."""

    @F.pandas_udf("array<struct<branch:bigint, layout:bigint, text:bigint, loose:boolean, first:int>>")
    def elements(hosts: pd.Series, html: pd.Series) -> pd.Series:
        return pd.Series([_page_rows(host, read_page(page)) for host, page in zip(hosts, html)])

    rows = pages.select(url_host("url").alias("host"), "html")
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    rows = rows.select("host", F.explode(elements("host", "html")).alias("e")).select("host", "e.*")
    counts = rows.groupBy("host", "branch", "layout", "text", "loose").agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("first")).checkpoint()

    def by_place(values: tuple[float, float]) -> Column:
        return F.when(F.col("loose"), values[1]).otherwise(values[0])

    branches = counts.groupBy("host", "branch").agg(F.sum("first").alias("pages"), F.max("loose").alias("loose")).join(sizes, "host")
    branches = branches.where((F.col("pages") >= by_place(config.min_pages)) & (F.col("pages") >= config.branch_share * F.col("host_pages")))
    texts = counts.groupBy("host", "branch", "text").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = texts.join(branches, ["host", "branch"]).where(F.col("n") >= by_place(config.repeated) * F.col("pages"))
    importance = config.layout_share * F.col("presentation") + (1 - config.layout_share) * F.col("content")
    judged = branches.join(_entropy(counts, "layout", "presentation"), ["host", "branch"]).join(_entropy(counts, "text", "content"), ["host", "branch"])
    low = judged.where(importance < config.threshold)
    return low.select("host", F.col("branch").alias("part")).unionByName(repeated.select("host", F.col("text").alias("part")))


def _text_column(host: str | Column, html: str | Column, noise: str | Column) -> Column:
    @F.pandas_udf("string")
    def text(hosts: pd.Series, pages: pd.Series, noisy: pd.Series) -> pd.Series:
        return pd.Series([main_text(read_page(p), set(n) if n is not None else set(), h) for h, p, n in zip(hosts, pages, noisy)], dtype=object)

    return text(host, html, noise)


def extract_main_text(pages: DataFrame, config: StyleConfig = StyleConfig()) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order. A null or empty
    page, or one without article text, has an empty text. Repeated pages are each
    extracted. Pages without a host share one style tree.
    """
    checkpoint_root(pages.sparkSession)
    # What a host repeats is on a fixed share of its pages, so each list is about as long as a few pages.
    noise = noisy_parts(pages, config).groupBy(F.col("host").alias("_host")).agg(F.collect_set("part").alias("_noise")).checkpoint()
    noise, _ = broadcast_if_bounded(noise, HOSTS_BROADCAST)
    rows = pages.select("page_id", "url", "html").withColumn("_of", url_host("url"))
    joined = rows.join(noise, F.col("_of") == F.col("_host"), "left")
    return joined.select("page_id", "url", _text_column("_of", "html", "_noise").alias("text"))
