"""Visible text of web pages, laid out as a browser would place it.

A page is parsed into a tree, with the end tags that HTML implies (a new
``<li>`` ends the one before it, a block ends an open ``<p>``), and the tree
is rendered: blocks start on a line of their own, paragraphs and headings are
set off by an empty line, list items carry their marker and indentation, and
the cells of a table are aligned in columns. Hidden content is left out:
scripts, styles, the head, and elements that ``hidden``, an inline style or the
page's own style sheets hide. Of the sheets, rules for one tag, class or id count
if they hold on every screen, and the strongest one decides, as in a browser.

Defined results: NULL and empty html give an empty text, text without any tag
comes back with its white space collapsed, and unclosed or stray tags never
lose text. Neither parsing nor rendering recurses, so depth has no limit.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript noframes iframe object datalist audio video canvas".split())
#: Parts of drawings and formulas that are not shown where they stand.
UNSEEN_IN = {
    "svg": frozenset("desc defs metadata symbol clippath mask marker pattern".split()),
    "math": frozenset("annotation annotation-xml".split()),
}
HTML_INSIDE = ("foreignobject", "desc", "annotation-xml")  # parts of them that may hold HTML
RAW = frozenset("script style noscript noframes iframe textarea title".split())  # their content holds no tags
IN_HEAD = frozenset("title meta link base style script noscript noframes template".split())  # anything else ends the head
BLOCKS = frozenset(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup "
    "legend li main menu nav ol option section select summary tbody tfoot thead tr ul caption textarea text".split()  # text is a label in a drawing
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table hr".split())  # an empty line before and after
CLOSES_P = BLOCKS - frozenset("body option select caption textarea text tr tbody thead tfoot".split()) | SPACED
#: Start tag: the open elements that it ends, and the elements beyond which it does not look for them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
    **{tag: ({"p"}, {"table", "td", "th", "button"}) for tag in CLOSES_P - {"li", "dt", "dd"}},
}
WIDEST_ALIGNED = 40  # wider cells are not padded to, so one long cell can't blow up its whole column

_MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>")
_DECLARED = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)[^;]*?(!\s*important)?\s*(?:;|$)", re.I)
_NOT_CSS = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->|\"(?:[^\"\\\n]|\\.)*+\"?|'(?:[^'\\\n]|\\.)*+'?", re.S)
_EVERY_SCREEN = re.compile(r"\s*(?:(?:only\s+)?(?:all|screen)|not\s+(?:print|speech))?\s*", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|type\s*=\s*[\"']?hidden", re.I)
_STYLE = re.compile(r"style\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)
_NAMES = re.compile(r"(?:^|\s)(class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_DRAWN = re.compile(r"(?:^|\s)(display|visibility)\s*=\s*[\"']?\s*(none|hidden|collapse)", re.I)
_PLACED = re.compile(r"(?:^|\s)x\s*=", re.I)
_MEDIA = re.compile(r"(?:^|\s)media\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """A node of the tree: a tag, whether it is visible, and its child elements and texts in order."""

    __slots__ = ("children", "tag", "visible")

    def __init__(self, tag: str):
        self.tag, self.visible, self.children = tag, True, []


def _on_every_screen(media: str) -> bool:
    """True if one of the media queries holds whatever the size and kind of screen."""
    return any(_EVERY_SCREEN.fullmatch(query) for query in media.split(","))


def _declared(body: str) -> dict[str, tuple[bool, bool]]:
    """For display and visibility, where ``body`` sets them: whether as important, and whether to hide."""
    found: dict[str, tuple[bool, bool]] = {}
    for name, value, important in _DECLARED.findall(body):
        if important or not found.get(name.lower(), (False,))[0]:
            found[name.lower()] = (bool(important), value.lower() in ("none", "hidden", "collapse"))
    return found


def _rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules in ``sheet`` that hold on every screen."""
    parts = re.split(r"([{};])", _NOT_CSS.sub(" ", sheet))
    blocks: list[tuple[str, bool, list[str]]] = []  # what opened them, whether it holds, and declarations
    for text, mark in zip(parts[::2], [*parts[1::2], "}"], strict=True):
        if mark == "{":
            head, outer = text.strip(), blocks[-1] if blocks else ("@layer", True, [])
            kind, _, media = head.replace("(", " (", 1).partition(" ")
            holds = not head.startswith("@") or kind.lower() == "@layer" or (kind.lower() == "@media" and _on_every_screen(media))
            # A rule inside another one depends on both selectors.
            blocks.append((head, holds and outer[1] and outer[0].startswith("@"), []))
        elif blocks:
            blocks[-1][2].append(text)
            if mark == "}":
                head, holds, body = blocks.pop()
                if holds and not head.startswith("@"):
                    yield head, ";".join(body)


class _Styles:
    """What the style sheets of a page say about showing a tag, ``.class`` or ``#id``."""

    def __init__(self):
        self.rules: dict[str, dict[str, tuple[bool, int, int, bool]]] = {}
        self.count = 0

    def add(self, sheet: str) -> None:
        for selectors, body in _rules(sheet):
            if declared := _declared(body):
                self.count += 1
                for name in (s.strip().lower() for s in selectors.split(",")):
                    if re.fullmatch(r"[.#]?[\w-]+", name):
                        own, strength = self.rules.setdefault(name, {}), {".": 1, "#": 2}.get(name[0], 0)
                        for key, (important, hides) in declared.items():
                            own[key] = max(own.get(key, (False,)), (important, strength, self.count, hides))

    def is_visible(self, tag: str, attributes: str) -> bool:
        if tag in UNSEEN:
            return False
        if not attributes and tag not in self.rules:
            return True
        names, found = [tag], []
        if attributes:
            if _HIDDEN.search(re.sub(r"\"[^\"]*\"|'[^']*'", lambda m: m[0].replace(" ", "_"), attributes)):
                found.append({"display": (False, -1, 0, True)})  # weaker than any rule of the page
            if style := _STYLE.search(attributes):
                found.append({key: (important, 3, 0, hides) for key, (important, hides) in _declared(style[1].strip("\"'")).items()})
            if self.rules:
                marks = {"class": ".", "id": "#"}
                names += [marks[k.lower()] + v for k, values in _NAMES.findall(attributes) for v in values.strip("\"'").lower().split()]
        found += [self.rules[name] for name in names if name in self.rules]
        return not any(max(f[key] for f in found if key in f)[-1] for key in {key for f in found for key in f})


def parse(page: str) -> Element:
    """The tree of ``page``."""
    root = Element("#root")
    stack, styles, at = [root], _Styles(), 0
    styled: list[tuple[Element, str]] = []  # judged at the end, because later sheets count too
    counts: dict[str, int] = {}  # open elements by tag, so that most searches of the stack can be skipped

    def close(depth: int) -> None:
        while len(stack) > depth:
            counts[stack.pop().tag] -= 1

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            close(len(stack) - 1)
        stack[-1].children.append(text)

    last, quoted = page.rfind(">"), True  # no tag ends after the last bracket, so nothing searches beyond it in vain
    while (m := _MARKUP.search(page, at)) is not None and m.start() < last:
        if m.start() > at:
            add_text(page[at : m.start()])
        if not m[2]:
            mark = "-->" if m[0] == "<!--" else ">"
            at = page.find(mark, m.end()) + len(mark)
            if at < len(mark):  # a comment that never ends hides the rest
                at = len(page)
            continue
        end = _ATTRIBUTES.match(page, m.end()) if quoted else None
        quoted = end is not None  # after a quote that never ends, every bracket ends a tag
        tag, at = m[2].lower(), end.end() if end else max(page.find(">", m.end()), m.end() - 1) + 1
        attributes = page[m.end() : at - 1]
        if m[1]:
            if counts.get(tag):
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        within = next((t for t in UNSEEN_IN if counts.get(t)), None)
        if within and tag in CLOSES_P and not any(counts.get(t) for t in HTML_INSIDE):
            close(next(i for i, e in enumerate(stack) if e.tag == within))  # HTML ends a drawing left open
            within = None
        ended, limits = IMPLIED_END.get(tag, ((), ()))
        if any(counts.get(t) for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in limits:
                    break
                if stack[i].tag in ended:
                    close(i)
                    break
        element = Element(tag)
        if within and (tag in UNSEEN_IN[within] or _DRAWN.search(attributes)):
            element.visible = False
        else:
            styled.append((element, attributes))
        if tag == "tspan" and _PLACED.search(attributes):
            stack[-1].children.append(" ")  # it starts at a place of its own
        stack[-1].children.append(element)
        if within and attributes.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            content, at = (page[at : end.start()], end.end()) if end else (page[at:], len(page))
            if tag == "style" and not counts.get("template"):
                media = _MEDIA.search(attributes)
                if not media or _on_every_screen(media[1].strip("\"'")):
                    styles.add(content)
            element.children.append(content)
        elif tag not in VOID:
            stack.append(element)
            counts[tag] = counts.get(tag, 0) + 1
    add_text(page[at:])
    for element, attributes in styled:
        element.visible = styles.is_visible(element.tag, attributes)
    return root


class _Lines:
    """Collects rendered text; white space and line breaks are settled when the next text arrives."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.marker = ""

    def text(self, text: str, indent: str, keep_space: bool = False) -> None:
        if not keep_space:
            flat = _SPACE.sub(" ", text)
            self.space |= flat.startswith(" ")
            trailing, text = flat.endswith(" "), flat.strip(" ")
        if text:
            if self.breaks or not self.parts:
                lead = "\n" * self.breaks if self.parts else ""
                self.parts.append(lead + indent[: len(indent) - len(self.marker)] + self.marker)
                self.marker = ""
            elif self.space and not keep_space:
                self.parts.append(" ")
            self.breaks, self.space = 0, not keep_space and trailing
            self.parts.append(text)

    def new_line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def result(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[str]]) -> str:
    """A table's rows as lines with aligned columns; cells of several lines stand one below the other."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            if len(cell) <= WIDEST_ALIGNED and "\n" not in cell:
                widths[i] = max(widths.get(i, 0), len(cell))
    lines = []
    for row in rows:
        if any("\n" in cell for cell in row):
            lines += [cell for cell in row if cell]
        elif any(row):
            lines.append("  ".join(cell.ljust(widths.get(i, 0)) for i, cell in enumerate(row)).rstrip())
    return "\n".join(lines)


def render(root: Element) -> str:
    """The visible text of a tree."""
    out, indent, pre = _Lines(), "", 0
    outer: list = []  # what waits while a table or a cell is rendered
    lists: list[list] = []
    rows: list[list[str]] = []
    todo: list[tuple[object, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        if isinstance(node, str):
            out.text(html.unescape(node), indent, pre > 0)
            continue
        if not node.visible:
            continue
        tag = node.tag
        if tag == "br":
            out.new_line(out.breaks + 1 if out.breaks else 1)
            continue
        if tag in SPACED or tag in BLOCKS:
            out.new_line(2 if tag in SPACED else 1)
        if entering:
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, 0])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 0]
                kind[1] += 1
                out.marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
                outer.append(indent)
                indent += " " * len(out.marker)
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                outer.append(rows)
                rows = []
            elif tag == "tr":
                rows.append([])
            elif tag in ("td", "th"):
                outer.append((out, indent, lists))
                out, indent, lists = _Lines(), "", []
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            indent, out.marker = outer.pop(), ""
        elif tag == "pre":
            pre -= 1
        elif tag == "table":
            table, rows = _aligned(rows), outer.pop()
            if table:
                out.text(table.replace("\n", "\n" + indent), indent, keep_space=True)
                out.new_line(2)
        elif tag in ("td", "th"):
            cell = out.result()
            out, indent, lists = outer.pop()
            if not rows:
                rows.append([])
            rows[-1].append(cell)
    if any(rows):  # cells outside any table
        out.text(_aligned(rows), "", keep_space=True)
    return out.result()


def visible_text(page: str | None) -> str:
    """The text that a reader of ``page`` sees."""
    return render(parse(page)) if page else ""


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield column.map(visible_text, na_action=None)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, extracted(html_col).alias(text_col))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The visible text of every page of ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
