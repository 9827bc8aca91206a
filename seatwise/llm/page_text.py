"""Main text of web pages by wrapper induction.

Pages of one host share a template. The DOM trees of a host's pages are aligned by
simple tree matching: two trees match if their roots have the same label, and the
children are matched in order so that the number of matched nodes is greatest. Nodes
with the same text on all pages belong to the template (the wrapper); the others are
slots. Page text is what stands in slots, less the parts that HTML or their class
names mark as navigation, adverts, comments and the like, whose text may vary too.

Wrappers merge like sums: each task aligns its own pages, and only one small wrapper per
host, layout and task is shuffled.
"""

from __future__ import annotations

import html as html_lib
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.staging import staged
from seatwise.llm.word_hashes import ngram_hashes, word_hashes

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in _RAW}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
    "select", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_NO_TEXT = {"nav", "footer", "aside", "form", "head", "button", "select", "menu", "dialog"}
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo|related|replies|reply|share|sharing|sidebar|site-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"li": {"ul", "ol"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

#: Texts are compared by so many of their 3-word windows.
_SKETCH = 64
VARIES = None
#: A task passes its wrappers on, or forgets them, when they come from so many characters.
_HELD_CHARS = 64_000_000


class Node:
    """A block element: ``label``, own ``text`` (inline markup included), child blocks, and whether it is marked as no content.

    ``marked`` is None for a block whose mark was dropped because the page's article stands in it.
    """

    __slots__ = ("label", "tag", "text", "children", "marked", "order")

    def __init__(self, label: str, tag: str, marked: bool | None, order: int):
        self.label, self.tag, self.marked, self.order = label, tag, marked, order
        self.text, self.children = "", []


def parse_page(page: str) -> Node:
    """The block tree of a page. Each run of text between block tags is a child of its own, labelled ``#``."""
    root = Node("", "", False, 0)
    stack, run, at, order = [root], [], 0, 0
    wrapped: list[tuple[Node, list[Node]]] = []  # main elements and articles in marked blocks, with all blocks around them

    def end_run() -> None:
        nonlocal order
        if run:
            text = " ".join(html_lib.unescape("".join(run)).split())
            run.clear()
            if text:
                order += 1
                leaf = Node("#", "#", False, order)
                leaf.text = text
                stack[-1].children.append(leaf)

    last = page.rfind(">") + 1  # no tag ends after this
    while found := _TAG.search(page, at, last):
        if found.start() > at:
            run.append(page[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)  # a comment without end
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in _RAW and not closing:
            if not found[3].endswith("/"):  # no markup counts before its own closing tag
                end = _RAW_END[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            run.append(" ")
            continue
        if tag not in _BLOCKS:
            continue
        end_run()
        if tag in _VOID:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1) if tag in _CLOSED_BY else ():
            if stack[depth].tag in _SCOPES[tag]:
                break
            if stack[depth].tag in _CLOSED_BY[tag]:
                del stack[depth:]
                break
        named = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(found[3])] if found[3] else []
        # Headings and sections often get their id from their own words.
        names = " ".join(value for kind, value in named if kind != "id" or tag not in _HEADINGS | {"section"})
        # Ids and numbers tell pages apart, not layouts.
        classes = " ".join(word for kind, value in named if kind == "class" for word in value.split() if not re.search(r"\d", word))
        order += 1
        # An article within another one may be a comment on it.
        own = tag in ("html", "body", "main") or (tag == "article" and not any(n.tag == "article" for n in stack))
        page_header = tag == "header" and not any(n.tag in ("article", "main") for n in stack)
        marked = tag in _NO_TEXT or page_header or bool(names and not own and _MARKED.search(names))
        node = Node(f"{tag}.{classes}" if classes else tag, tag, marked, order)
        stack[-1].children.append(node)
        if own and tag in ("main", "article") and any(n.marked for n in stack):
            wrapped.append((node, list(stack)))
        stack.append(node)
    if at < len(page):
        run.append(re.sub(r"<[a-zA-Z/!?][^>]*$", "", page[at:]))
    end_run()
    if wrapped:
        _unmark(root, wrapped)
    return root


def _unmark(page: Node, wrapped: list[tuple[Node, list[Node]]]) -> None:
    """Drop the marks of blocks around a main element, and around the longest article if it has more text than all unmarked parts.

    So a layout "with-sidebar" is content, and a sidebar with a short article is none.
    """
    for node, around in wrapped:
        if node.tag == "main":
            for block in around:
                block.marked = False
    articles = [(_text_length(node), around) for node, around in wrapped if any(n.marked for n in around)]
    if articles:
        length, around = max(articles, key=lambda a: a[0])
        if length > _text_length(page):
            for block in around:
                block.marked = None if block.marked else block.marked


def _text_length(node: Node) -> int:
    length, todo = 0, [node]
    while todo:
        node = todo.pop()
        length += len(node.text)
        todo += [c for c in node.children if not c.marked]
    return length


def _wrapper(label: str, text: int | None, children: tuple) -> tuple:
    """``(label, text or VARIES, children, digest)``; trees with equal digests are equal, so comparing them takes one step."""
    return label, text, children, hash_text(f"{label}\n{text}\n{[c[3] for c in children]}")


def wrapper_of(node: Node) -> tuple:
    """A page's own tree as a wrapper, without marked parts."""
    nodes, counts = [node], []
    for n in nodes:  # grows on the way, level by level: pages may nest deeper than Python calls can
        children = [c for c in n.children if not c.marked]
        counts.append(len(children))
        nodes += children
    return _assemble([(n.label, hash_text(n.text), count) for n, count in zip(nodes, counts)])


def _assemble(nodes: list[tuple]) -> tuple:
    """The wrapper of ``(label, text, number of children)`` by level, as :func:`pack_wrapper` lists them."""
    built, end = [()] * len(nodes), len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        label, text, count = nodes[i]
        built[i] = _wrapper(label, text, tuple(built[end - count:end]))
        end -= count
    return built[0]


def pack_wrapper(wrapper: tuple) -> bytes:
    """The wrapper as bytes, without nesting."""
    nodes = [wrapper]
    for n in nodes:
        nodes += n[2]
    return pickle.dumps([(n[0], n[1], len(n[2])) for n in nodes])


def unpack_wrapper(packed: bytes) -> tuple:
    return _assemble(pickle.loads(packed))


def hash_text(text: str) -> int:
    """A hash that does not depend on the process."""
    return xxhash.xxh3_64_intdigest(text)


def match_children(left: tuple, right: tuple) -> list[tuple[int, int]]:
    """Pairs of positions of the best order-preserving matching, however many children there are.

    Of a large table of best sums only every k-th row is kept, k being the root of their number; the rows between are computed again on the way back.
    """
    first = 0
    while first < len(left) and first < len(right) and _alike(left[first], right[first]) > 4:
        first += 1
    last = 0
    while last < min(len(left), len(right)) - first and _alike(left[-1 - last], right[-1 - last]) > 4:
        last += 1
    outer = [(k, k) for k in range(first)], [(len(left) - k, len(right) - k) for k in range(last, 0, -1)]
    left, right = left[first:len(left) - last], right[first:len(right) - last]
    n, m = len(left), len(right)
    if not n or not m:
        return outer[0] + outer[1]

    short = m < 32  # arrays pay off for longer rows only
    if not short:
        labels = {label: k for k, label in enumerate({c[0] for c in right})}
        label = np.array([labels[c[0]] for c in right])
        whole = np.array([_same_as(c) for c in right], np.uint64)
        end = np.array([c[2][-1][3] if c[2] else 0 for c in right], np.uint64)

    def weights(c: tuple) -> np.ndarray:
        """:func:`_alike` for one left child and all right ones."""
        same_end = (end == np.uint64(c[2][-1][3])) if c[2] else np.zeros(m, bool)
        same = (whole == np.uint64(c[3])) if _same_as(c) else np.zeros(m, bool)
        return np.where(label == labels.get(c[0], -1), 4 + np.where(same, 2, same_end), 0)

    def row_above(i: int, below: list | np.ndarray) -> list | np.ndarray:
        if short:
            row = [0] * (m + 1)
            for j in range(m - 1, -1, -1):
                w = _alike(left[i], right[j])
                row[j] = max(below[j], row[j + 1], below[j + 1] + w if w else 0)
            return row
        w, row = weights(left[i]), np.zeros(m + 1, np.int64)
        row[:m] = np.maximum.accumulate(np.maximum(below[:m], np.where(w > 0, below[1:] + w, 0))[::-1])[::-1]
        return row

    step = n if n * m < 1_000_000 else int(n ** 0.5) + 1
    row = [0] * (m + 1) if short else np.zeros(m + 1, np.int64)
    kept = {n: row}
    for i in range(n - 1, step - 1, -1):
        row = row_above(i, row)
        if i % step == 0:
            kept[i] = row
    pairs, j = [], 0
    for start in range(0, n, step):
        stop = min(start + step, n)
        rows = [kept[stop]]
        for i in range(stop - 1, start - 1, -1):
            rows.append(row_above(i, rows[-1]))
        i = start
        while i < stop and j < m:
            here, below = rows[stop - i], rows[stop - i - 1]
            w = _alike(left[i], right[j])
            if w and here[j] == below[j + 1] + w:
                pairs.append((first + i, first + j))
                i, j = i + 1, j + 1
            elif here[j] == below[j]:
                i += 1
            else:
                j += 1
    return outer[0] + pairs + outer[1]


def _same_as(node: tuple) -> int:
    """The node's digest, or 0 for a text that varies, which equals no other one."""
    return 0 if node[0] == "#" and node[1] is VARIES else node[3]


def _alike(a: tuple, b: tuple) -> int:
    """0 for nodes that don't match, 4 for the same label, and a little more if all below or its end is the same too."""
    if a[0] != b[0]:
        return 0
    if a[3] == b[3] and _same_as(a):
        return 6
    return 4 + bool(a[2] and b[2] and a[2][-1][3] == b[2][-1][3])


def merge_wrappers(a: tuple, b: tuple) -> tuple:
    """The nodes that two wrappers have in common; texts that differ become slots."""
    both, nodes = [(a, b)], []
    for a, b in both:  # grows on the way, level by level
        pairs = list(zip(a[2], b[2])) if a[3] == b[3] else [(a[2][i], b[2][j]) for i, j in match_children(a[2], b[2])]
        nodes.append((a[0], a[1] if a[1] == b[1] else VARIES, len(pairs)))
        both += pairs
    return _assemble(nodes)


def _has_slot(wrapper: tuple) -> bool:
    todo = [wrapper]
    while todo:
        node = todo.pop()
        if node[1] is VARIES:
            return True
        todo += node[2]
    return False


def extract_text(page: Node, wrapper: tuple | None) -> str:
    """Text of the page's unmarked parts that the wrapper does not hold as constant, in page order."""
    out: list[str] = []
    root = _content_root(page)
    todo = [(root, wrapper_of(root) if wrapper and wrapper[2] else None, wrapper)]
    while todo:  # pages may nest deeper than Python calls can
        node, own, pattern = todo.pop()
        if node.text and (pattern is None or pattern[1] != hash_text(node.text)):
            out.append(node.text)
        children = [c for c in node.children if not c.marked]
        partner = {i: pattern[2][j] for i, j in match_children(own[2], pattern[2])} if pattern is not None and pattern[2] else {}
        todo += [(child, own and own[2][i], partner.get(i)) for i, child in reversed(list(enumerate(children)))]
    return " ".join(out)


def _content_root(page: Node) -> Node:
    """The article or main element, if the page has exactly one outside marked parts; else the page.

    It is the page too if the article's blocks had to be unmarked, since other content may stand beside it.
    """
    found, todo = [], [page]
    while todo:
        node = todo.pop()
        if node.marked is None:
            return page
        if node.tag in ("article", "main"):
            found.append(node)
            if node.tag == "main":
                inner = [c for c in node.children if c.tag == "article" and not c.marked]
                if len(inner) == 1:
                    found[-1] = inner[0]
        else:
            todo += [c for c in node.children if not c.marked]
    return found[0] if len(found) == 1 else page


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = 8) -> DataFrame:
    """Main text of every page: ``id_col, url_col, text, n_chars``.

    A host's wrapper counts once it has seen ``min_pages`` pages of which any two differ in more than half of their text, and only
    if something in it varies: before that, nothing tells template from content, and all unmarked text is returned. So what near
    copies of one page have in common stays. A null page gives an empty text; null
    URLs form one host; repeated rows each give a row; text order is page order.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[str, str], list] = {}
        held = 0
        for batch in batches:
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                known = len(merged)
                _add(merged, name, parse_page(page), min_pages)
                held += len(page) if len(merged) > known else 0  # a wrapper never outgrows its first page
                if len(merged) > 2000 or held > _HELD_CHARS:
                    yield _packed(merged)
                    merged.clear()
                    held = 0
        if merged:
            yield _packed(merged)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by host, layout and wrapper, since the order of merging matters; one pair is held at a time."""
        now, total = None, None
        for batch in batches:
            out: dict[tuple[str, str], list] = {}
            for name, layout, wrapper, sketches, _ in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (name, layout):
                    if now is not None:
                        out[now] = total
                    now, total = (name, layout), [unpack_wrapper(wrapper), pickle.loads(sketches)]
                else:
                    total[0] = merge_wrappers(total[0], unpack_wrapper(wrapper))
                    for sketch in pickle.loads(sketches):
                        _add_content(total[1], sketch, min_pages)
            if out:
                yield _packed(out)
        if now is not None:
            yield _packed({now: total})

    schema = "host string, layout string, wrapper binary, contents binary, n bigint"
    partial = source.select("host", "html").mapInArrow(induce, schema)
    wrappers = partial.repartition("host", "layout").sortWithinPartitions("host", "layout", "wrapper", "contents").mapInArrow(combine, schema)
    per_host = staged(wrappers.where(F.col("n") >= min_pages).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("layout", "wrapper"))).alias("wrappers")), "page-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple | None] = {}
        for batch in batches:
            texts = []
            for page, wrappers in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                root = parse_page(page)
                packed = dict(wrappers or ()).get(_content_root(root).label)
                if packed is not None and packed not in known:
                    if len(known) > 2000 or sum(map(len, known)) > _HELD_CHARS:
                        known.clear()
                    wrapper = unpack_wrapper(packed)
                    known[packed] = wrapper if _has_slot(wrapper) else None
                texts.append(extract_text(root, known.get(packed)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    texts = source.join(per_host, "host", "left").select("id", "url", "html", "wrappers").mapInArrow(extract, f"id {types['id']}, url {types['url']}, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))


def _sketch(text: str) -> np.ndarray:
    """The smallest hashes of the text's 3-word windows."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.unique(ngram_hashes(*word_hashes(data, np.array([0, len(data)])), 3)[0])[:_SKETCH]


def _add_content(held: list[np.ndarray], sketch: np.ndarray, most: int) -> None:
    """Add a text's sketch to those of up to ``most`` different contents, unless it shares half of its windows with one of them."""
    if len(held) >= most or not len(sketch):
        return
    for other in held:
        both = np.union1d(sketch, other)[:_SKETCH]
        if 2 * np.count_nonzero(np.isin(both, sketch) & np.isin(both, other)) >= len(both):
            return
    held.append(sketch)


def _add(merged: dict, host: str, page: Node, min_pages: int) -> None:
    root = _content_root(page)
    own = wrapper_of(root)
    held = merged.setdefault((host, root.label), [own, []])
    if held[0][3] != own[3]:
        held[0] = merge_wrappers(held[0], own)
    elif held[1]:
        return
    if len(held[1]) < min_pages:
        _add_content(held[1], _sketch(extract_text(page, None)), min_pages)


def _packed(merged: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "host": pa.array([k[0] for k in merged], pa.string()), "layout": pa.array([k[1] for k in merged], pa.string()),
        "wrapper": pa.array([pack_wrapper(v[0]) for v in merged.values()], pa.binary()),
        "contents": pa.array([pickle.dumps(v[1]) for v in merged.values()], pa.binary()), "n": pa.array([len(v[1]) for v in merged.values()], pa.int64())})
