"""Main text of web pages, found by the pages of a host together.

Each page scores its containers by the text that stands in them outside links.
The paths of the best ones (tags and classes, without numbers) are votes, and
every page of a host is then read at the path that won there, together with the
rest of the article around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from enrollview.session import stored
from enrollview.llm.url_filter import with_host_and_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

CONTAINERS = frozenset("html body main article section div td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW_TEXT = frozenset("script style noscript textarea title iframe template xmp".split())
#: Elements that stand beside the main text.
ASIDE = frozenset("aside audio button canvas dialog footer form head header menu nav object select svg video".split())
#: Words in class, id or role that mark menus, adverts, notices, reader comments and the like.
_ASIDE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORDS}(?:$|[\s_-])", re.IGNORECASE)
#: The same as a whole class or id, such as ``comments`` but not ``share-price``.
_ASIDE_WHOLE_NAMES = re.compile(rf"(?:^|\s){_ASIDE_WORDS}(?:$|\s)", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text.
TEXT_ELEMENTS = frozenset("p li dt dd pre blockquote figcaption caption tr td th".split())
#: Elements nested deeper than this count as parts of the one at this depth, as on broken pages that never close them.
MAX_DEPTH = 64
#: Those of them whose text is not the main one, even if it is longer.
_FIRM_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|cookies?|consent|disqus|modal|newsletter|popup|promo\w*|related|replies|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
_NEVER_ASIDE = frozenset(("html", "body", "main", "article"))


@dataclass
class Block:
    """A run of text between block tags, with the paths of the containers around it."""

    paths: tuple[str, ...]
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


@dataclass
class _Aside:
    """An element that looks like an aside: the one around it (-1 for none), and whether much text alone does not speak against it."""

    outer: int
    firm: bool
    depth: int


def _path_step(tag: str, attributes: str) -> str:
    """Tag and sorted classes with numbers left out, so that ``div.post-12`` and ``div.post-7`` are one."""
    found = _CLASS.search(attributes) if attributes else None
    classes = sorted(set(re.sub(r"\d+", "#", "".join(found.groups("")).lower()).split())) if found else []
    return ".".join([tag, *classes])


def _is_named(names: re.Pattern, attributes: str) -> bool:
    return bool(attributes) and any(names.search("".join(x[1:])) for x in _NAMES.findall(attributes))


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element looks like it stands beside the main text.

    Headings are never judged by their names, which often repeat their own text.
    In an article, the same goes for ids, and for classes of running text, unless
    the whole name says so.
    """
    if tag in ASIDE:
        return True
    if not attributes or tag in _NEVER_ASIDE or tag in HEADINGS:
        return False
    for name, *value in _NAMES.findall(attributes):
        strict = in_article and (name.lower() == "id" or tag in TEXT_ELEMENTS)
        if (_ASIDE_WHOLE_NAMES if strict else ASIDE_NAMES).search("".join(value)):
            return True
    return False


def _around_content(asides: list[_Aside], chars: list[int], mains: list[int], articles: list[int]) -> set[int]:
    """Those of ``asides`` that surround the content of the page instead of standing beside it.

    They hold a main element, an article while none stands outside of asides, or
    most of the text. Adverts, comments and the like have articles and long texts
    of their own, and must hold an article and nearly all text. ``chars`` is the
    text outside links directly in each aside, and last that in none; ``mains``
    and ``articles`` are the asides in which such elements stand.
    """

    def chain(aside: int) -> list[int]:
        found = []
        while aside >= 0:
            found.append(aside)
            aside = asides[aside].outer
        return found

    def with_inner(counted) -> list[int]:
        sums = chars.copy()
        for i in range(len(asides) - 1, -1, -1):
            if counted(i):
                sums[asides[i].outer] += sums[i]
        return sums

    around = {i for aside in set(mains) for i in chain(aside)}
    chains = [[i for i in chain(aside) if i not in around] for aside in set(articles)]
    least, all_chars = min(map(len, chains), default=0), with_inner(lambda i: True)
    holders = {i for found in chains if len(found) == least for i in found}
    around |= {i for i in holders if not asides[i].firm or all_chars[i] > 0.9 * all_chars[-1]}
    plain_chars = with_inner(lambda i: i in around or not asides[i].firm)
    return around | {i for i, aside in enumerate(asides) if not aside.firm and 2 * plain_chars[i] > plain_chars[-1]}


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without markup and asides."""
    #: Open elements: tag, paths of the containers up to here, the aside they are in (-1 for none).
    open_elements: list[tuple[str, tuple[str, ...], int]] = [("", (), -1)]
    asides: list[_Aside] = []
    mains: list[int] = []
    articles: list[int] = []
    #: Texts in order: block, text, aside, whether it is in a link.
    texts: list[tuple[Block, str, int, int]] = []
    block, in_link, at = Block(()), 0, 0
    n_open: Counter[str] = Counter()

    def close(depth: int) -> None:
        n_open.subtract(tag for tag, _, _ in open_elements[depth:])
        del open_elements[depth:]

    def start_block() -> None:
        nonlocal block
        block = Block(open_elements[-1][1])

    def add(text: str) -> None:
        if text:
            texts.append((block, html.unescape(text) if "&" in text else text, open_elements[-1][2], in_link))

    while token := _TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            in_link = 0 if tag == "a" else in_link
            if n_open[tag] > 0:
                close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag))
            if tag in BLOCKS:
                start_block()
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "body" or tag in BLOCKS and open_elements[-1][0] == "p":
            # A body ends an open head; a block ends an open paragraph.
            while open_elements[-1][0] in ("head", "p"):
                close(-1)
        _, paths, aside = open_elements[-1]
        if tag == "main":
            mains.append(aside)
        elif tag == "article" and not _is_named(_FIRM_NAMES, token["attributes"]):
            articles.append(aside)
        depth = asides[aside].depth + 1 if aside >= 0 else 0
        if tag not in VOID and depth < MAX_DEPTH and _is_aside(tag, token["attributes"], n_open["article"] + n_open["main"] > 0):
            asides.append(_Aside(aside, tag in ASIDE and tag != "form" or _is_named(_FIRM_NAMES, token["attributes"]), depth))
            aside = len(asides) - 1
        if tag not in VOID and (aside >= 0 or tag in CONTAINERS):
            if tag in CONTAINERS and len(paths) < MAX_DEPTH:
                paths = (*paths, (paths[-1] + ">" if paths else "") + _path_step(tag, token["attributes"]))
            open_elements.append((tag, paths, aside))
            n_open[tag] += 1
        if tag in BLOCKS:
            start_block()
        elif tag == "br":
            add(" ")
        elif tag == "a":
            in_link = 1
    add(page[at:])

    chars = [0] * (len(asides) + 1)
    for _, text, aside, linked in texts:
        chars[aside] += 0 if linked else len(text.strip())
    around = _around_content(asides, chars, mains, articles) if asides else set()
    shown = [False] * len(asides) + [True]
    for i, aside in enumerate(asides):
        shown[i] = i in around and shown[aside.outer]
    blocks: list[Block] = []
    for block, text, aside, linked in texts:
        if shown[aside]:
            if not block.pieces:
                blocks.append(block)
            block.pieces.append(text)
            block.link_chars += len(text) if linked else 0
    return blocks


def best_container(blocks: list[Block]) -> str:
    """The path of the container with the most text outside links; outer containers count a quarter less at each step."""
    scores: dict[str, float] = {}
    for block in blocks:
        chars = len(block.text()) - 2 * block.link_chars
        for step, path in enumerate(reversed(block.paths)):
            scores[path] = scores.get(path, 0) + chars * 0.75**step
    return max(scores, key=lambda path: (scores[path], path), default="")


def whole_container(blocks: list[Block], path: str) -> str:
    """The path of the article that ``path`` is a part of.

    That is the nearest article element around it, or else the main element.
    Without either, a container belongs to the one around it as long as most of
    the text that this one adds stands directly in it, not in other containers.
    """
    around = next((block.paths[: block.paths.index(path) + 1] for block in blocks if path in block.paths), ())
    tags = [step[len(outer) :].lstrip(">").split(".")[0] for outer, step in zip(("", *around), around)]
    for tag in ("article", "main"):
        if tag in tags:
            return around[len(tags) - 1 - tags[::-1].index(tag)]
    inside, direct = Counter(), Counter()
    for block in blocks:
        chars = max(len(block.text()) - block.link_chars, 0)
        inside.update(dict.fromkeys(block.paths, chars))
        direct[block.paths[-1] if block.paths else ""] += chars
    for outer in reversed(around[:-1]):
        if inside[outer] - inside[path] > 2 * direct[outer]:
            break
        path = outer
    return path


def text_at(blocks: list[Block], path: str) -> str:
    """The blocks inside containers of ``path``, one line each."""
    lines = (block.text() for block in blocks if not path or path in block.paths)
    return "\n".join(line for line in lines if line)


@F.arrow_udf(StringType())
def _vote(pages: pa.Array) -> pa.Array:
    return pa.array([best_container(read_blocks(page.as_py() or "")) for page in pages], pa.string())


@F.arrow_udf(StringType())
def _read_at(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = []
    for page, winner in zip(pages, paths):
        blocks, path = read_blocks(page.as_py() or ""), winner.as_py()
        if not path or not text_at(blocks, path):
            path = best_container(blocks)
        texts.append(text_at(blocks, whole_container(blocks, path)))
    return pa.array(texts, pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    The path with the most votes of a host is read on all its pages (ties go to
    the greater path in code-point order), with the rest of the article that it is
    a part of (see ``whole_container``). A page that has no text there, or
    whose url names no host, is read at its own best container. Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds. Menus, forms, adverts, comments and the like
    are left out unless they surround the content of the page. A null or empty page has an empty text;
    repeated rows vote and are read one by one; other columns are not used.
    """
    pages = with_host_and_path(pages.select("page_id", "url", "html"))
    votes = pages.filter("host != '' AND html IS NOT NULL").select("host", _vote("html").alias("path")).groupBy("host", "path").count()
    # A condition on the path would move below the count and read every page twice.
    most = F.max(F.struct(F.when(F.col("path") != "", F.col("count")).alias("votes"), "path"))
    winners = votes.groupBy(F.col("host").alias("of_host")).agg(most["path"].alias("winner"))
    # Stored first, so that Spark knows its size before it decides whether pages need a shuffle.
    read = pages.join(stored(winners, "host-paths"), F.col("host") == F.col("of_host"), "left").withColumn("text", _read_at("html", "winner"))
    return read.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
