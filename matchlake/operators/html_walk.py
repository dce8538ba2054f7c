"""The HTML walk: stored pages to cell texts and attributes.

This is the only per-row Python in the library.  It runs on executors inside
``mapInArrow`` (see ``operators.extract``), builds a small element tree with
the standard library's ``html.parser`` and reads the few elements each page
kind carries.  It returns texts and attributes only; every conversion after
that (numbers, URLs, winners, series length) is a Spark expression.

The tree builder closes what scraped markup leaves open: a new ``td``/``th``
closes the open cell of its row, a new ``tr`` the open row of its table, a
new ``li`` the open item of its list; an end tag closes everything opened
after its element, and a stray end tag is ignored.  Entities are decoded in
texts and attribute values.
"""

from __future__ import annotations

import re
from functools import partial
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

#: What a start tag closes if it is open, and how far out that is looked for.
CLOSES = {"td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
          "tr": (("tr",), ("table",)), "li": (("li",), ("ul", "ol"))}

#: Elements whose content may hold ``<`` as text.
RAW_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

_SPACE, _NAME = r"[ \t\r\n\f]", "[a-zA-Z][a-zA-Z0-9-]*"
#: Text and the markup after it: an end tag, a start tag with quoted attributes
#: only, one with any others, or a comment or document type, which say nothing.
PLAIN_MARKUP = re.compile(
    rf"""([^<]*)<(?:/({_NAME})>|({_NAME})((?:{_SPACE}+{_NAME}="[^"&]*")*){_SPACE}*(/?)>"""
    rf"""|({_NAME})(?:{_SPACE}+{_NAME}(?:=(?:"[^"]*"|'[^']*'|[^ \t\r\n\f"'<>=`]+))?)*{_SPACE}*/?>"""
    r"""|!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->|![dD][oO][cC][tT][yY][pP][eE][^>]*>)""")
QUOTED_ATTRIBUTE = re.compile(rf'({_NAME})="([^"]*)"')


class Element:
    """An element of a page, whose elements and texts are two lists in page order.

    What it holds is a slice of each: elements from ``at`` + 1 to ``end``, texts
    from ``text_at`` to ``text_end``. Attributes may be given as their
    markup, with quoted values, which is read when one is asked for.
    """
    __slots__ = ("tag", "_attrs", "parent", "nodes", "texts", "at", "end", "text_at", "text_end")

    def __init__(self, tag, attrs, parent, nodes, texts):
        self.tag = tag
        self._attrs = attrs
        self.parent = parent
        self.nodes, self.texts = nodes, texts
        self.at = len(nodes)
        self.end = self.at + 1
        self.text_at = self.text_end = len(texts)
        nodes.append(self)

    @property
    def attrs(self) -> dict:
        if isinstance(self._attrs, str):
            self._attrs = {k.lower(): v for k, v in QUOTED_ATTRIBUTE.findall(self._attrs)}
        return self._attrs

    # -- selection ---------------------------------------------------------
    def has_class(self, *names) -> bool:
        own = self.attrs.get("class")
        if not own:
            return False
        for name in names:
            if name not in own:
                return False
        return set(own.split()).issuperset(names)

    def is_(self, tag=None, classes=()) -> bool:
        return (tag is None or self.tag == tag) and (not classes or self.has_class(*classes))

    def descendants(self):
        return self.nodes[self.at + 1:self.end]

    def find_all(self, tag=None, classes=()):
        return [e for e in self.descendants() if (tag is None or e.tag == tag) and (not classes or e.has_class(*classes))]

    def find(self, tag=None, classes=()):
        for e in self.descendants():
            if e.is_(tag, classes):
                return e
        return None

    def within(self, tag, classes=()):
        """The nearest element around this one that fits, or None."""
        node = self.parent
        while node is not None and not (node.tag == tag and (not classes or node.has_class(*classes))):
            node = node.parent
        return node

    # -- text --------------------------------------------------------------
    def strings(self, skip=None):
        """The texts in this element, without those of ``skip``, an element in it."""
        if skip is None:
            return self.texts[self.text_at:self.text_end]
        return self.texts[self.text_at:skip.text_at] + self.texts[skip.text_end:self.text_end]

    def text(self, skip=None) -> str:
        """All text, ends trimmed."""
        return "".join(self.strings(skip)).strip()

    def text_each(self) -> str:
        """Each text piece trimmed, then joined: ``<b> a </b> b`` gives ``ab``."""
        return "".join([s.strip() for s in self.strings()])

    def attr(self, name):
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    """Builds the tree of a page.

    Plain markup, which is nearly all of a page, is read by one pattern. The
    standard parser reads single tags that need more, and everything from the
    first unusual markup on.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes, self.texts = [], []
        self.root = Element("#document", {}, None, self.nodes, self.texts)
        self.stack = [self.root]

    def read(self, body):
        at = 0
        while markup := PLAIN_MARKUP.match(body, at):
            text, ended, tag, attrs, empty, other = markup.groups()
            if text:
                self.texts.append(unescape(text) if "&" in text else text)
            start, at = at + len(text), markup.end()
            if ended:
                self.handle_endtag(ended.lower())
            elif tag and (tag := tag.lower()) not in RAW_TAGS:
                self._open(tag, attrs, not empty)
            elif tag or other:
                if (tag or other.lower()) in RAW_TAGS:
                    closed = re.compile(f"</{tag or other}>", re.IGNORECASE).search(body, at)
                    at = closed.end() if closed else len(body)
                self.feed(body[start:at])
                if self.rawdata or self.cdata_elem:
                    break
        self.feed(body[at:])
        self.close()
        self._close_from(0)

    def _close_from(self, i):
        """Close the open elements from the ``i``-th on."""
        for node in self.stack[i:]:
            node.end, node.text_end = len(self.nodes), len(self.texts)
        del self.stack[i:]

    def _close_to(self, tags, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in boundary:
                return
            if tag in tags:
                self._close_from(i)
                return

    def _open(self, tag, attrs, holds=True):
        """Add an element; it stays open if it can hold others."""
        if holds and tag in CLOSES:
            self._close_to(*CLOSES[tag])
        node = Element(tag, attrs, self.stack[-1], self.nodes, self.texts)
        if holds and tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, {k: v or "" for k, v in attrs})

    def handle_startendtag(self, tag, attrs):
        self._open(tag, {k: v or "" for k, v in attrs}, holds=False)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            node = self.stack.pop()
            node.end, node.text_end = len(self.nodes), len(self.texts)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_from(i)
                return

    def parse_marked_section(self, i, report=1):
        """``<![...`` is a comment, as it is to browsers."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        self.texts.append(data)


def parse(body: str) -> Element:
    builder = _TreeBuilder()
    builder.read(body)
    return builder.root


# ---------------------------------------------------------------------------
# Page kinds.  Each walker takes a page body and returns a list of row dicts.
# ---------------------------------------------------------------------------

def walk_seasons(body):
    """Season selector: the onclick text of every link under ``li.season-link``."""
    doc = parse(body)
    links = [a for a in doc.find_all("a") if a.within("li", ("season-link",))]
    return [{"idx": i, "onclick": a.attr("onclick")} for i, a in enumerate(links, 1)]


def walk_filters(body):
    """Filter page: hrefs and role values of links in the first three filter tables."""
    doc = parse(body)
    tables = doc.find_all("table", ("region_filter",))
    if len(tables) < 3:
        return []
    rows = []
    for number, table in enumerate(tables[:3], 1):
        for i, a in enumerate(table.find_all("a"), 1):
            rows.append({"table_no": number, "idx": i, "href": a.attr("href"),
                         "role_val": a.attr("role-val")})
    return rows


PLAYER_TABLE_CLASSES = ("table_list", "playerslist", "tablesaw", "trhover")


def walk_player_list(body):
    """Player list: every table row with its cells' texts, cell 0's link and cell 1's country."""
    doc = parse(body)
    table = doc.find("table", PLAYER_TABLE_CLASSES)
    if table is None:
        return []
    rows = []
    for number, tr in enumerate(table.find_all("tr"), 1):
        cells = tr.find_all("td")
        link = cells[0].find("a") if cells else None
        country = None
        if len(cells) > 1:
            span = cells[1].find("span")
            country = span.text() if span is not None else cells[1].text_each()
        rows.append({"row_number": number, "n_cells": len(cells),
                     "cells": [c.text_each() for c in cells],
                     "link": link.attr("href") if link is not None else None,
                     "country": country})
    return rows


def walk_team_list(body):
    """Team list: header labels and every row's cell texts."""
    doc = parse(body)
    table = doc.find("table", PLAYER_TABLE_CLASSES)
    if table is None:
        return []
    labels = [th.text_each() for th in table.find_all("th")]
    return [{"row_number": number, "labels": labels,
             "cells": [c.text_each() for c in tr.find_all("td")]}
            for number, tr in enumerate(table.find_all("tr"), 1)]


def walk_match_list(body):
    """Tournament match list: per row, cell texts and classes and cell 0's link."""
    doc = parse(body)
    table = doc.find("table", ("table_list",))
    if table is None:
        return []
    rows = []
    for number, tr in enumerate(table.find_all("tr"), 1):
        cells = tr.find_all("td")
        link = cells[0].find("a") if cells else None
        rows.append({
            "row_number": number, "n_cells": len(cells),
            "cells": [c.text() for c in cells],
            "classes": [c.attr("class") for c in cells],
            "link_href": (link.attr("href") or "") if link is not None else None,
            "link_text": link.text() if link is not None else None,
        })
    return rows


def walk_match_page(body):
    """Match page: hrefs of the game menu's links, in document order."""
    doc = parse(body)
    hrefs = [a.attr("href") or "" for a in doc.find_all("a")
             if a.within("li", ("game-menu-button",))]
    return [{"hrefs": hrefs}]


def table_rows(table):
    """Every row of a table: its cells' texts, and the links of its first cell."""
    rows = []
    for tr in table.find_all("tr"):
        cells = tr.find_all("td")
        links = cells[0].find_all("a") if cells else []
        rows.append({"cells": [c.text_each() for c in cells],
                     "links": [{"href": a.attr("href"), "title": a.attr("title"), "text": a.text()} for a in links]})
    return rows


HEADERS = {"blue": "blue-line-header", "red": "red-line-header"}


def _team_block(block):
    """What a team's block shows; an image's meaning follows from what stands around it."""
    header = next((e for e in block.find_all("div") if any(map(e.has_class, HEADERS.values()))), None)
    scores = next((e for e in block.find_all("div", ("row",)) if "min-height" in (e.attr("style") or "")), None)
    if header is None or scores is None:
        return None
    name = header.find("a")
    team = {"team": name.text_each() if name is not None else None, "header_rest": header.text(skip=name),
            "stats": [], "dragon_types": [], "light_alts": [], "Bans": [], "Picks": []}
    for img in scores.find_all("img"):
        box = img.within("span", ("score-box",))
        if box is not None:
            team["stats"].append({"alt": img.attr("alt"), "token": (box.text().split() or [None])[-1]})
        if img.has_class("champion_icon_XS") and img.attr("alt"):
            team["dragon_types"].append(img.attr("alt"))
    for img in block.find_all("img"):
        if img.has_class("champion_icon_light"):
            team["light_alts"].append(img.attr("alt"))
        elif img.has_class("champion_icon_medium") and img.attr("alt"):
            area = img.within("div", ("col-10",))
            row = area and area.within("div", ("row",))
            label = row and row.find("div", ("col-2",))
            if label and label.text_each() in ("Bans", "Picks"):
                team[label.text_each()].append(img.attr("alt"))
    return team


GAME_FIELDS = ("teams", "blue", "red", "tables", "game_label")


def walk_game(body, fields=GAME_FIELDS):
    """Game page, read once: both teams' blocks, names and player tables, and the game's label; only ``fields`` of these."""
    page = {"teams": [], "blue": None, "red": None, "tables": [], "game_label": None}
    teams, tables = "teams" in fields, "tables" in fields
    sides = [(side, header) for side, header in HEADERS.items() if side in fields]
    label = "game_label" in fields
    for e in parse(body).descendants():
        tag = e.tag
        if tag == "table":
            if tables and e.has_class("playersInfosLine"):
                page["tables"].append(table_rows(e))
        elif tag == "div":
            if teams and e.has_class("col-12", "col-sm-6") and e.parent.is_("div", ("row", "rowbreak")):
                team = _team_block(e)
                if team is not None:
                    page["teams"].append(team)
        elif tag == "a":
            for side, header in sides:
                if page[side] is None and e.within("div", (header,)):
                    page[side] = e.text_each()
            if label and page["game_label"] is None and e.within("li", ("game-menu-button-active",)):
                page["game_label"] = e.text_each()
    return [{field: page[field] for field in fields}]


def walk_champion_list(body):
    """Champion list: header labels and rows of the first table."""
    table = parse(body).find("table", ("table_list",))
    if table is None:
        return []
    return [{"labels": [th.text_each() for th in table.find_all("th")], "rows": table_rows(table)}]


WALKERS = {
    "seasons": walk_seasons,
    "filters": walk_filters,
    "player_list": walk_player_list,
    "team_list": walk_team_list,
    "match_list": walk_match_list,
    "match_page": walk_match_page,
    "game": walk_game,
    "champion_list": walk_champion_list,
}


#: Rows that the walk gathers before it hands them on.
ROWS_AT_ONCE = 500


def arrow_batches(name, arrow_schema):
    """A ``mapInArrow`` function applying walker ``name`` to page batches.

    Input batches hold ``page_id, body, url, params``; each output row carries
    its page's ``page_id``, ``url`` and ``params``, so no join back to the
    page table is needed.  A page
    without the expected markup yields no rows; an error fails the task.
    Pages are read one at a time and rows handed on in small batches, so
    memory doesn't grow with the pages that Spark sends at once.
    """
    walk = WALKERS[name]
    if name == "game":
        walk = partial(walk, fields=[f for f in GAME_FIELDS if f in arrow_schema.names])

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "body", "url", "params")]
            out = []
            for values in zip(*columns):
                page_id, body, url, param = (v.as_py() for v in values)
                if not body:
                    continue
                for row in walk(body):
                    row["page_id"] = page_id
                    row["url"] = url
                    row["params"] = param
                    out.append(row)
                if len(out) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run
