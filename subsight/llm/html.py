"""Extract the main text of web pages by consensus over each host.

Every page names the container that holds its whole article. The pages of a host vote on generalised
container paths (tags and classes without numbers), and the text is taken again from the winning
path. Pages without such a container, or whose article reaches beyond it, keep their own choice.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.urls import split_url

# A container is the article's if it holds this share of the page's text outside boilerplate.
ARTICLE_SHARE = 0.8
# Hosts whose paths are broadcast (about 100 bytes each); more are joined by a shuffle.
BROADCAST_HOSTS = 500_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[/!?a-z][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("article body div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer head menu nav select".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# End tags that may be left out: a start tag closes the open elements named first, as far as one named second.
_PARAGRAPH_ENDS = frozenset({"p"}), frozenset("button caption object table td th".split())
_IMPLIED_ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul".split(),
    _PARAGRAPH_ENDS,
) | {
    tag: (frozenset(closed.split()), frozenset(within.split()))
    for tags, closed, within in (
        ("li", "li p", "menu ol table ul"),
        ("dd dt", "dd dt p", "dl table"),
        ("td th", "td th", "table"),
        ("tr", "tr td th", "table"),
        ("tbody tfoot thead", "caption colgroup tbody tfoot thead tr td th", "table"),
        ("option", "option", "datalist select"),
        ("optgroup", "optgroup option", "select"),
    )
    for tag in tags.split()
}
# Words in a class, id or role that mark a part as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo"
    " cookie cookies consent disqus footer header masthead menu nav navbar navigation newsletter notice popup promo"
    " promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that also occur in the names of elements around whole articles.
_LAYOUT_WORDS = frozenset("ad ads banner header masthead menu nav navbar related share sharing sidebar social toolbar widget".split())


class Block(NamedTuple):
    """A run of text: its container path and marked names, and whether it is a heading or mostly links.

    ``central`` tells text inside an ``article`` or ``main`` element, or in the main heading.
    """

    path: int
    text: str
    names: tuple[str, ...]
    heading: bool
    links: bool
    central: bool


class Paths:
    """The different container paths of a page, numbered; a path comes after all paths around it."""

    def __init__(self) -> None:
        self.names = [""]
        self.parents = [0]
        self.in_article = [False]
        self._known: dict[tuple[int, str], int] = {}

    def inside(self, parent: int, name: str) -> int:
        """Number of the path that leads to ``name`` in the container ``parent``."""
        found = self._known.setdefault((parent, name), len(self.names))
        if found == len(self.names):
            self.names.append(name)
            self.parents.append(parent)
            self.in_article.append(self.in_article[parent] or name.split(".")[0] in ("article", "main"))
        return found

    def text_of(self, path: int) -> str:
        names = []
        while path:
            names.append(self.names[path])
            path = self.parents[path]
        return ">".join(reversed(names))

    def within(self, wanted: list[str]) -> list[bool]:
        """Whether each path leads into the container path ``wanted``."""
        matched, found = [0], [not wanted]  # how much of it a path follows from its beginning; -1 after leaving it
        for path in range(1, len(self.names)):
            parent = self.parents[path]
            before = matched[parent]
            follows = 0 <= before < len(wanted) and self.names[path] == wanted[before]
            matched.append(before + 1 if follows else -1)
            found.append(found[parent] or matched[path] == len(wanted))
        return found


def _describe(tag: str, attributes: str) -> tuple[str, tuple[str, ...]]:
    """Generalised name of an element, and those of its names that may mark it as boilerplate."""
    name, marked = tag, ["form"] if tag == "form" else []
    for kind, *values in _NAMES.findall(attributes):
        names = sorted({re.sub(r"\d+", "", x) for x in next(filter(None, values), "").lower().split()})
        marked += [x for x in names if not _BOILERPLATE_WORDS.isdisjoint(re.split(r"[^a-z]+", x))]
        if kind.lower() == "class":
            name += "".join(f".{x}" for x in names)
    return name, () if tag in ("html", "body") else tuple(marked)


def _first_ended(tag: str, open_tags: list[tuple], counts: Counter[str]) -> int:
    """Index of the outermost open element that a start tag closes; the number of open ones if none."""
    first = len(open_tags)
    closed, within = _IMPLIED_ENDS.get(tag, (frozenset(), frozenset()))
    left = sum(counts[x] for x in closed)
    for i in range(len(open_tags) - 1, -1, -1):
        if not left or open_tags[i][0] in within:
            break
        if open_tags[i][0] in closed:
            first = i
            left -= 1
    return first


def text_blocks(page: str) -> tuple[list[Block], Paths]:
    """Blocks of a page outside boilerplate, in page order, and the paths that they name."""
    blocks: list[Block] = []
    paths = Paths()
    open_tags: list[tuple[str, bool, int, tuple[str, ...]]] = []  # tag, boilerplate, path and names around it
    counts: Counter[str] = Counter()
    path = 0
    names: tuple[str, ...] = ()
    around_article: set[str] = set()
    pieces: list[str] = []
    hidden = at = linked = 0
    in_link = article_seen = False
    heading = ""

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                central = paths.in_article[path] or heading == "h1"
                blocks.append(Block(path, text, names, bool(heading), 2 * linked > len(text), central))
            pieces.clear()
            linked = 0

    def close_elements(first: int) -> None:
        nonlocal hidden, path, names
        while len(open_tags) > first:
            tag, boilerplate, outer_path, outer = open_tags.pop()
            counts[tag] -= 1
            if outer != names:
                close_block()
            hidden -= boilerplate
            path = outer_path
            names = outer

    for m in _MARKUP.finditer(page):
        if not hidden and m.start() > at:
            pieces.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        in_link = not m["end"] if tag == "a" else in_link
        inside = hidden or names
        # Inline elements matter only if marked, or inside a marked one, where end tags must find their own.
        if not tag or tag in _INLINE and not inside and "=" not in m["attributes"] and not m["end"]:
            continue
        if tag not in _INLINE:
            close_block()
            heading = tag if tag in _HEADINGS and not m["end"] else ""
            if not m["end"]:
                close_elements(_first_ended(tag, open_tags, counts))
        if m["end"]:
            if counts[tag]:
                last = len(open_tags) - 1
                while open_tags[last][0] != tag:
                    last -= 1
                close_elements(last)
        elif tag not in _VOID and not m["attributes"].endswith("/"):
            name, marked = _describe(tag, m["attributes"])
            if tag in _INLINE and not marked and not inside:
                continue
            boilerplate = tag in _BOILERPLATE_TAGS or tag == "header" and not paths.in_article[path]
            if boilerplate and not hidden or marked:
                close_block()
            open_tags.append((tag, boilerplate, path, names))
            counts[tag] += 1
            hidden += boilerplate
            path = paths.inside(path, name) if tag in _CONTAINERS else path
            names += tuple(x for x in marked if x not in names)
            if not hidden and (tag in ("h1", "main") or tag == "article" and not article_seen):
                around_article.update(names)
                article_seen |= tag == "article"
    if not hidden:
        pieces.append(page[at:])
    close_block()
    return _without_marked(blocks, around_article), paths


def _without_marked(blocks: list[Block], around_article: set[str]) -> list[Block]:
    """Leave out blocks inside marked elements, except where the name belongs to the article's surroundings.

    A name like ``no-sidebar`` or ``elementor-widget`` can stand around the whole article. It hides
    nothing if its elements hold nearly all text that would be left with them, and no article or main
    heading stands outside them: a long sidebar never replaces a short article. A name that is just
    ``sidebar`` or the like must hold the article or all text. Names that are not of the layout (comments,
    cookies, adverts) must hold the main heading or article element.
    """
    held: Counter[str] = Counter()
    for block in blocks:
        for name in set(block.names):
            held[name] += len(block.text)
    harmless: set[str] = set()
    for name in sorted(held, key=lambda x: (x not in around_article, -held[x], x)):
        others = [b for b in blocks if name not in b.names and harmless.issuperset(b.names)]
        shown = sum(len(b.text) for b in others)
        if name in around_article:
            wraps = held[name] >= ARTICLE_SHARE * (held[name] + shown)
        elif _LAYOUT_WORDS.isdisjoint(re.split(r"[^a-z]+", name)) or any(b.central for b in others):
            wraps = False
        else:
            wraps = not shown or name not in _LAYOUT_WORDS and held[name] >= ARTICLE_SHARE * (held[name] + shown)
        if wraps:
            harmless.add(name)
    return [b for b in blocks if harmless.issuperset(b.names)]


def article_path(blocks: list[Block], paths: Paths) -> str | None:
    """The outermost container path that holds the page's article and no other content.

    It starts from the innermost container with most of the page's text outside lists of links. The ``article`` or ``main``
    element around that is the whole article. Without one, parents are taken as long as they add
    nothing but text of their own, such as a title and a lead; the body only if it adds a heading.
    """
    count = len(paths.names)
    size, inner, own, headings = [0] * count, [0] * count, [0] * count, [0] * count
    some = any(not b.links for b in blocks)
    for block in blocks:
        size[block.path] += 0 if some and block.links else len(block.text)
        own[block.path] += 1
        headings[block.path] += block.heading
    depth = [0] * count
    for path in range(1, count):
        depth[path] = depth[paths.parents[path]] + 1
    for path in range(count - 1, 0, -1):  # paths inside a container come after it
        size[paths.parents[path]] += size[path]
        inner[paths.parents[path]] += inner[path] + own[path]
    if not blocks:
        return None
    root = max((p for p in range(count) if size[p] >= ARTICLE_SHARE * size[0]), key=depth.__getitem__)
    around = root
    while around:
        if paths.names[around].split(".")[0] in ("article", "main"):
            return paths.text_of(around)
        around = paths.parents[around]
    while parent := paths.parents[root]:
        alone = inner[parent] == inner[root] + own[root]
        if not alone or paths.names[parent].split(".")[0] == "body" and not headings[parent]:
            break
        root = parent
    return paths.text_of(root)


def article_text(page: str, host_path: str | None) -> str:
    """Text of the blocks in the host's article container.

    The page's own container is taken if the page lacks the host's, or has more of its article around it.
    """
    blocks, paths = text_blocks(page)
    own_path = article_path(blocks, paths)
    own = own_path.split(">") if own_path else []
    if host_path is not None:
        root = host_path.split(">") if host_path else []
        inside = paths.within(root)
        found = [b.text for b in blocks if inside[b.path]]
        if found and root[: len(own)] != own:
            return " ".join(found)
    inside = paths.within(own)
    return " ".join(b.text for b in blocks if inside[b.path])


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [article_path(*text_blocks(page.as_py() or "")) for page in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["_host"], pa.array(paths, pa.string())], names=["_host", "_path"])


def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([article_text(page.as_py() or "", path.as_py()) for page, path in zip(pages, paths, strict=True)], pa.string())


def extract_articles(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``url`` and ``html``. Returns the ``keep`` columns, ``article_path`` (the host's
    winning path) and ``text``: the article's blocks in page order, joined by spaces, with character
    references decoded and white space inside a block reduced to single spaces. Null or empty html
    gives an empty text; pages with a null or invalid url vote as one host.
    """
    rows = pages.select(*keep, "html", split_url(F.col("url"))[0].alias("_host"))
    votes = rows.select("_host", "html").mapInArrow(_vote, "_host string, _path string")
    winners = (
        votes.filter("_path is not null")
        .groupBy("_host", "_path")
        .count()
        .groupBy("_host")
        .agg(F.max_by("_path", F.struct("count", "_path")).alias("article_path"))
    )
    # One short row per host: while they are few enough to send everywhere, no page is moved.
    winners = cut(winners)
    winners = F.broadcast(winners) if winners.count() <= BROADCAST_HOSTS else winners
    return rows.join(winners, "_host", "left").select(
        *keep, "article_path", F.arrow_udf(_extract, "string")("html", "article_path").alias("text")
    )
