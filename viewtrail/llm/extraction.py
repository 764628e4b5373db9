"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's tree is aligned with that of
a reference page of its host by simple tree matching (the largest set of
node pairs that keeps labels, ancestors and order). Text that stays the same
in most pages where it is aligned belongs to the template; slots whose text
varies are content. What pages mark as navigation, adverts, comments and the
like by element or class name is left out beforehand, as it may vary. Forms,
sidebars, widgets and the like may also wrap the article; they are left out
at the end, unless they hold most of the text that varies.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_CONTENT = frozenset("nav footer aside form head button menu dialog".split())
#: Those that may also wrap the whole page.
LAYOUT = frozenset("form header".split())
#: Class, id or role names, alone or joined to each other, that mark a part as something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu menus nav navbar navigation newsletter notice notices promo promoted related replies reply share sharing sidebar "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Start tags that end open elements, even without an end tag, and which.
ENDS = {
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")), **dict.fromkeys(("td", "th"), ("td", "th")), "li": ("li",), "option": ("option",),
    "tr": ("tr", "td", "th"), **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "tr", "td", "th")),
}
#: Elements in a list's item that the next item ends as well; any other keeps its items to itself.
IN_ITEMS = frozenset("address div p".split())
LAYOUT_NAMES = frozenset("banner masthead navbar notice notices sidebar toolbar topbar widget".split())
SPACE = re.compile(r"\s+")
#: A text is the template's if so many of the host's stories, and so large a share, have it in the same place.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.7
#: What stays the same around one text while stories change is the template. Where most pages that share a text
#: also share their story, they are versions of an article, and the text is part of it.
STORIES_A_PAGE = 0.5
#: A text of so many characters is a paragraph of a story, not a line of a menu or notice.
PARAGRAPH = 200
#: A marked article gives way to the rest of the page if that has a paragraph and is so many times as long.
TEASER = 4

Node = list  # [label, text or None, children, KEPT, LAID_OUT or LEFT_OUT]
#: What becomes of an element: content, left out unless it holds most of the text, or left out.
KEPT, LAID_OUT, LEFT_OUT = range(3)


def _aside_names(attributes: str) -> set[str]:
    names = (re.findall("[a-z]+", name) for found in NAMES.findall(attributes) for name in "".join(found).lower().split())
    return {word for words in names if ASIDE_NAMES.issuperset(words) for word in words}


def _end_open(stack: list[tuple], tag: str) -> None:
    """Takes off ``stack`` what a start tag ends by itself."""
    if stack[-1][0] == "p":
        stack.pop()
    ended, end = ENDS.get(tag, ()), 0
    for k in range(len(stack) - 1, 0, -1) if ended else ():
        open_tag = stack[k][0]
        if open_tag in ended:
            end = k
        elif open_tag == "table" or (tag in ("li", "dt", "dd", "option") and open_tag not in IN_ITEMS):
            break
    if end:
        del stack[end:]


def parse_page(html: str) -> Node:
    """The tree of block elements that may hold content, with their blocks of text as leaves."""
    root: Node = ["", None, [], KEPT]
    stack = [("", root, False, False)]  # tag, node, whether within a part left out, whether within an article
    marked: list[tuple[Node, bool]] = []
    inline: list[tuple[str, bool]] = []
    held: list[str] = []
    at = 0

    def flush() -> None:
        if held:
            text = SPACE.sub(" ", references.unescape("".join(held))).strip()
            held.clear()
            if text:
                stack[-1][1][2].append(["#", text, [], KEPT])

    for m in MARKUP.finditer(html):
        if m.start() > at and not (inline and inline[-1][1]):
            held.append(html[at : m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        words = _aside_names(m[4]) if m[4] else set()
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            elif tag in VOID:
                pass
            elif not m[2]:
                inline.append((tag, bool(inline and inline[-1][1]) or bool(words)))
            else:
                for k in range(len(inline) - 1, -1, -1):
                    if inline[k][0] == tag:
                        del inline[k]
                        break
            continue
        flush()
        inline.clear()
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            _end_open(stack, tag)
            _, parent, out, within = stack[-1]
            named = words if tag not in ("html", "body", "main") else set()
            fate = KEPT
            if tag in NOT_CONTENT - LAYOUT or named - LAYOUT_NAMES:
                fate = LEFT_OUT
            elif named or tag == "form" or (tag == "header" and not within):
                fate = LAID_OUT
            node: Node = [tag, None, [], fate]
            parent[2].append(node)
            if tag in ("article", "main") and not within:
                marked.append((node, out or fate != KEPT))
            stack.append((tag, node, out or fate != KEPT, within or tag in ("article", "main")))
    if at < len(html):
        held.append(html[at:])
    flush()
    chosen = [node for node, out in marked if not out or node[0] == "main"]
    if marked and not chosen:  # one in a part to leave out is the page's if it holds most of the text
        chosen = [node for node, _ in marked if 2 * _size(node) > _size(root)]
    if chosen and not _is_teaser(chosen, root):
        root = ["", None, [[*node[:3], KEPT] for node in chosen], KEPT]
    for _, node in walk(root):
        node[2] = [child for child in node[2] if child[3] != LEFT_OUT]
    return root


def walk(root: Node) -> Iterator[tuple[int, Node]]:
    """(depth, node) of the tree in page order."""
    waiting = [(0, root)]
    while waiting:
        depth, node = waiting.pop()
        yield depth, node
        waiting += [(depth + 1, child) for child in reversed(node[2])]


def _is_teaser(chosen: list[Node], root: Node) -> bool:
    """Whether the marked articles of a page are short beside the running text outside them."""
    inside, lengths, waiting = {id(node) for node in chosen}, [], [root]
    while waiting:
        node = waiting.pop()
        if node[1] is not None:
            lengths.append(len(node[1]))
        elif node[3] == KEPT and id(node) not in inside:
            waiting += node[2]
    return max(lengths, default=0) >= PARAGRAPH and sum(lengths) > TEASER * sum(map(_size, chosen))


def _size(root: Node) -> int:
    return sum(len(node[1]) for _, node in walk(root) if node[1] is not None)


def blocks(root: Node, template: frozenset[str] = frozenset()) -> list[str]:
    """The text of every block of content, in page order, without those whose hash is in ``template``."""
    found, sizes, around = [], [0], [0]  # part 0 is the page, others are layout parts
    waiting = [(root, 0)]
    while waiting:
        node, part = waiting.pop()
        if node[1] is not None:
            if not template or _hash(node[1]) not in template:
                found.append((part, node[1]))
                sizes[part] += len(node[1])
            continue
        if node[3] == LAID_OUT:
            around.append(part)
            sizes.append(0)
            part = len(sizes) - 1
        waiting += [(child, part) for child in reversed(node[2])]
    total = sum(sizes)
    for part in range(len(sizes) - 1, 0, -1):
        sizes[around[part]] += sizes[part]
    return [text for part, text in found if not part or 2 * sizes[part] > total]


class Matching:
    """Simple tree matching: finds the best alignment of two trees, and the texts that are equal in both.

    A pair of nodes counts 1, and equal text 1 more. Equal subtrees are told by
    their hashes and never looked into, and neither are equal children at the ends of two
    lists compared; both belong to a best alignment. Long lists get the same alignment as
    short ones, a row of scores at a time.
    """

    #: Lists with more pairs of children than this are aligned by rows; only speed and memory depend on it.
    PAIRS = 250_000

    def __init__(self, a: Node, b: Node):
        self.known: dict[int, tuple[int, int]] = {}  # by node: hash and score of the subtree
        self.bare: list[Node] = []  # held, as nodes are known by their id
        for root in (a, b):
            self._know(root)

    def _know(self, root: Node) -> None:
        for _, node in reversed(list(walk(root))):
            below = [self.known[id(child)] for child in node[2]]
            score = 1 + (node[1] is not None) + sum(k[1] for k in below)
            self.known[id(node)] = hash((node[0], node[1], *(k[0] for k in below))), score

    def _alone(self, a: Node, b: Node) -> tuple[int, list[str]] | None:
        """The match of two nodes that need no look at their children."""
        (print_a, score), (print_b, _) = self.known[id(a)], self.known[id(b)]
        if print_a == print_b:
            return score, [node[1] for _, node in walk(a) if node[1] is not None]
        if a[0] != b[0]:
            return 0, []
        return (1, []) if a[1] is not None else None

    def best(self, a: Node, b: Node) -> tuple[int, list[str]]:
        """Pairs whose children are still being matched wait in a list, so trees may be of any depth."""
        found = self._alone(a, b)
        waiting = [] if found else [self._children(a, b)]
        while waiting:
            try:
                waiting.append(self._children(*waiting[-1].send(found)))
                found = None
            except StopIteration as done:
                found = done.value
                waiting.pop()
        return found

    def _children(self, a: Node, b: Node) -> Generator[tuple[Node, Node], tuple[int, list[str]], tuple[int, list[str]]]:
        """The match of two elements; yields pairs of children and is sent their matches."""
        score, same = 1, []
        for x, y in self._stretches(a[2], b[2]):
            if len(x) * len(y) > self.PAIRS:
                found = yield from self._by_rows(x, y)
                score, same = score + found[0], same + found[1]
                continue
            best = [[0] * (len(y) + 1)]
            pair = {}
            for i, child in enumerate(x):
                row, above = [0], best[-1]
                for j, other in enumerate(y):
                    found = self._alone(child, other) or (yield child, other)
                    pair[i, j] = found
                    row.append(max(row[j], above[j + 1], above[j] + found[0]))
                best.append(row)
            score += best[-1][-1]
            i, j = len(x), len(y)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    same = same + pair[i, j][1]
        return score, same

    def _by_rows(self, x: list[Node], y: list[Node]) -> Generator[tuple[Node, Node], tuple[int, list[str]], tuple[int, list[str]]]:
        """The best alignment of two long lists.

        Children are told apart only by what can matter: their elements, and texts that occur in
        both lists. Two that share no text match as their elements do, which is found
        once for all of the same build. Of the scores, every so many rows are kept, and
        the rows between them made again on the way back.
        """
        texts = [{node[1] for child in nodes for _, node in walk(child) if node[1] is not None} for nodes in (x, y)]
        common = texts[0] & texts[1]
        (kinds_x, first_x, build_x, bare_x, _), (kinds_y, first_y, build_y, bare_y, holders) = (self._kinds(nodes, common, side) for side, nodes in enumerate((x, y)))
        plain = np.zeros((len(bare_x), len(bare_y)), np.int64)
        for i, one in enumerate(bare_x):
            for j, other in enumerate(bare_y):
                plain[i, j] = (self._alone(one, other) or (yield one, other))[0]
        shared: list[dict[int, tuple[int, list[str]]]] = []
        for one in first_x:
            shared.append({})
            for k in {k for _, node in walk(one) if node[1] in common for k in holders[node[1]]}:
                shared[-1][k] = self._alone(one, first_y[k]) or (yield one, first_y[k])

        def following(above: np.ndarray, i: int) -> np.ndarray:
            kind = kinds_x[i]
            scores = plain[build_x[kind]][build_y]
            for k, found in shared[kind].items():
                scores[k] = found[0]
            row = above.copy()
            row[1:] = np.maximum(above[1:], above[:-1] + scores[kinds_y])
            return np.maximum.accumulate(row)

        step = isqrt(len(x)) + 1
        row, kept = np.zeros(len(y) + 1, np.int64), []
        for i in range(len(x)):
            if i % step == 0:
                kept.append(row)
            row = following(row, i)
        same: list[str] = []
        i, j = len(x), len(y)
        for start in reversed(range(0, len(x), step)):
            rows = [kept.pop()]
            for k in range(start, i):
                rows.append(following(rows[-1], k))
            while i > start and j:
                if rows[i - start][j] == rows[i - start - 1][j]:
                    i -= 1
                elif rows[i - start][j] == rows[i - start][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    same += shared[kinds_x[i]].get(kinds_y[j], (0, []))[1]
            if not j:
                break
        return int(row[-1]), same

    def _kinds(self, nodes: list[Node], common: set[str], side: int) -> tuple[np.ndarray, list[Node], np.ndarray, list[Node], dict[str, set[int]]]:
        """Each node's kind, the first node and the build of each kind, a tree without texts for each build, and the kinds that hold a common text."""
        kinds: dict[int, int] = {}
        builds: dict[int, int] = {}
        of_node, first, of_kind, bare = [], [], [], []
        holders = defaultdict(set)
        for child in nodes:
            prints: dict[int, tuple[int, int]] = {}
            for _, node in reversed(list(walk(child))):
                below = [prints[id(c)] for c in node[2]]
                text = node[1] if node[1] in common else node[1] is not None
                prints[id(node)] = hash((node[0], text, *(p[0] for p in below))), hash((node[0], node[1] is not None, *(p[1] for p in below)))
            kind, build = prints[id(child)]
            if kind not in kinds:
                kinds[kind] = len(kinds)
                first.append(child)
                if build not in builds:
                    builds[build] = len(builds)
                    bare.append(_without_texts(child, f"\n{side}"))
                    self._know(bare[-1])
                of_kind.append(builds[build])
                for _, node in walk(child):
                    if node[1] in common:
                        holders[node[1]].add(kinds[kind])
            of_node.append(kinds[kind])
        self.bare += bare
        return np.array(of_node), first, np.array(of_kind), bare, holders

    def _stretches(self, x: list[Node], y: list[Node]) -> Iterator[tuple[list[Node], list[Node]]]:
        """Parts of two lists of children to align with each other; equal children come as pairs."""
        prints = [[self.known[id(node)][0] for node in nodes] for nodes in (x, y)]
        start, ends = 0, [len(x), len(y)]
        while start < min(ends) and prints[0][start] == prints[1][start]:
            yield [x[start]], [y[start]]
            start += 1
        while start < min(ends) and prints[0][ends[0] - 1] == prints[1][ends[1] - 1]:
            ends = [end - 1 for end in ends]
            yield [x[ends[0]]], [y[ends[1]]]
        yield x[start : ends[0]], y[start : ends[1]]


def _without_texts(root: Node, text: str) -> Node:
    """A copy of the tree with ``text``, which no page holds, in place of every text."""
    path: list[Node] = [["", None, []]]
    for depth, node in walk(root):
        del path[depth + 1 :]
        path.append([node[0], None if node[1] is None else text, []])
        path[-2][2].append(path[-1])
    return path[0][2][0]


def matched(a: Node, b: Node) -> tuple[int, list[str]]:
    """The score of the best alignment of two trees, and the texts that are equal in both."""
    return Matching(a, b).best(a, b)


def _hash(text: str) -> str:
    from hashlib import blake2b

    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def _stored(root: Node) -> str:
    """The tree as a flat list of depths, labels and short stand-ins for its texts."""
    import json

    return json.dumps([[depth, node[0], node[1] and _hash(node[1])] for depth, node in walk(root)], separators=(",", ":"))


def _restored(tree: str) -> Node:
    import json

    path: list[Node] = [["", None, []]]
    for depth, label, text in json.loads(tree):
        del path[depth + 1 :]
        path.append([label, text, []])
        path[-2][2].append(path[-1])
    return path[0][2][0]


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _story(root: Node) -> str:
    """Stands for what a page tells: its longest paragraph, which versions of an article mostly share, or all its texts."""
    texts = [node[1] for _, node in walk(root) if node[1] is not None]
    longest = max(texts, key=len, default="")
    return _hash(longest if len(longest) >= PARAGRAPH else "\n".join(texts))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [parse_page(h.as_py() or "") for h in batch.column(1)]
        columns = [pa.array([make(root) for root in roots], pa.string()) for make in (_stored, _story)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["host", "tree", "story"])


def _constant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for host, story, tree, reference in zip(*(batch.column(i) for i in range(4))):
            same = set(matched(_restored(tree.as_py()), _restored(reference.as_py()))[1])
            found += [(host.as_py(), story.as_py(), text) for text in same]
        columns = zip(*found) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "story", "text"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): for each host that has any, hashes of the texts that its pages share in place."""
    spark = pages.sparkSession
    trees = saved(
        spark,
        pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_trees, "host string, tree string, story string").distinct(),
        "page-trees",
    )  # equal pages count once
    hosts = trees.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.countDistinct("story").alias("stories"), F.min_by("tree", F.xxhash64("tree")).alias("reference")
    )
    constant = (
        trees.join(hosts.filter(F.col("pages") > TEMPLATE_PAGES), "host")
        .select("host", "story", "tree", "reference")
        .mapInArrow(_constant, "host string, story string, text string")
    )
    told = constant.groupBy("host", "text", "story").agg(F.count(F.lit(1)).alias("n"))
    shared = told.groupBy("host", "text").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("told")).join(hosts.select("host", "stories"), "host")
    enough = (F.col("told") >= TEMPLATE_PAGES) & (F.col("told") >= TEMPLATE_SHARE * F.col("stories")) & (F.col("told") >= STORIES_A_PAGE * F.col("n"))
    return saved(
        spark,
        shared.filter(enough)
        .groupBy("host").agg(F.collect_list("text").alias("template")),
        "templates",
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of each of ``pages`` (page_id, url, html).

    Blocks of text follow in page order, one to a line, with character
    references decoded and white space within a block made one space. Null,
    empty and text-free pages give an empty text; pages without a host (no
    or a malformed url) are treated as one host. Where a page marks an
    ``article`` or ``main`` element, content is only looked for inside.
    Repeated rows are kept; other columns are not used.
    """

    @F.arrow_udf("string")
    def content(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, templates in batches:
            texts = []
            for html, template in zip(htmls, templates):
                texts.append("\n".join(blocks(parse_page(html.as_py() or ""), frozenset(template.as_py() or ()))))
            yield pa.array(texts, pa.string())

    return (
        pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
        .join(host_templates(pages), "host", "left")
        .select("page_id", "url", content("html", "template").alias("text"))
    )
