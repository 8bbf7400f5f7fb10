"""Per-page HTML extraction helpers, run inside Arrow batches on executors.

A page is tokenised with the standard library's `html.parser` and built into
a light element tree that closes unclosed tags the way browsers do for the
markup these pages use (void elements, unclosed `<li>`, `<p>`, `<td>`,
`<tr>`). The extractors then walk that tree with the CSS-like rules of each
page section. Everything returns plain Python values that map onto the
Spark schemas in `apptrail.operators.extract`.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})
# Start tags that close an open <p>.
CLOSES_P = frozenset({
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre",
    "section", "table", "ul",
})
# Elements that bound the search for an element to close implicitly.
SCOPE_TAGS = frozenset({"html", "table", "td", "th", "caption", "button", "object", "template"})

# Selector values of the app-statistics site.
APP_LINK_CLASS = "dev-page-table-app-link"
CHANGELOG_LIST_CLASS = "app-changelog"
CHANGELOG_DATE_CLASS = "app-changelog-date"
CHANGELOG_TYPE_CLASS = "app-changelog-type"
CHANGELOG_DESCRIPTION_CLASS = "app-changelog-description"
MAIN_CONTENT_ID = "main_content"
INFOTILES_CLASS = "infotiles"
RATING_HISTORY_ID = "ratinghistory"
RATING_BLOCK_CLASS = "table-div"
VOTES_CELL_CLASS = "app-ratings-cell-votes"
STARS_CELL_CLASS = "app-ratings-cell-stars"
RATING_DATA_PATTERN = re.compile(r"var ratingHistoryData = (.*?);")
# Characters a browser strips from both ends of an href before resolving it.
URL_SPACE = "\t\n\x0c\r "
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
# Host, path and the rest of a URL after its scheme.
URL_PARTS = re.compile(r"([^/?#]*)([^?#]*)(.*)", re.DOTALL)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        c = self.attrs.get("class")
        return c.split() if c else []

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, tag=None, cls=None):
        for e in self.iter():
            if (tag is None or e.tag == tag or (isinstance(tag, (set, frozenset)) and e.tag in tag)) and \
                    (cls is None or e.has_class(cls)):
                yield e

    def find(self, tag=None, cls=None):
        return next(self.find_all(tag, cls), None)


TABLE_TAGS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _open_index(self, tag: str, boundaries=SCOPE_TAGS) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in boundaries:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        attrs_d = {}
        for k, v in attrs:
            if k not in attrs_d:
                attrs_d[k] = "" if v is None else v
        if tag in CLOSES_P:
            i = self._open_index("p")
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._open_index("li", SCOPE_TAGS | {"ul", "ol"})
            if i > 0:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = max(self._open_index("td", {"table", "tr"}), self._open_index("th", {"table", "tr"}))
            if i > 0:
                self._close_to(i)
        elif tag == "tr":
            i = self._open_index("tr", {"table", "tbody", "thead", "tfoot"})
            if i > 0:
                self._close_to(i)
        elif tag == "a":
            i = self._open_index("a")
            if i > 0:
                self._close_to(i)
        parent = self.stack[-1]
        el = Element(tag, attrs_d, parent)
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        # A stray end tag inside a table cell doesn't close what stands around the table.
        bounds = {"table"} if tag in TABLE_TAGS else {"table", "td", "th", "caption"}
        i = self._open_index(tag, bounds)
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def strip_or_none(text: str):
    t = text.strip()
    return t or None


def without_dot_segments(path: str) -> str:
    """A URL path with `.` and `..` resolved; empty segments are segments too."""
    if "." not in path:
        return path
    parts = path.split("/")
    kept = []
    for i, part in enumerate(parts):
        if part not in (".", ".."):
            kept.append(part)
            continue
        if part == ".." and len(kept) > 1:
            kept.pop()
        if i == len(parts) - 1:
            kept.append("")
    return "/".join(kept)


def resolve_link(page_url: str, href: str) -> str | None:
    """Absolute URL of a link as a browser resolves it; None if it has none.

    Back slashes count as slashes, repeated slashes in a path are kept, and `..`
    is resolved in absolute links too, but never in a query.
    """
    href = href.strip(URL_SPACE)
    end = next((i for i, c in enumerate(href) if c in "?#"), len(href))
    link, tail = href[:end].replace("\\", "/"), href[end:]
    try:
        url = urljoin(page_url, link + tail)
        scheme, found, rest = url.partition("://")
        if not found:
            return url
        host, path, rest = URL_PARTS.fullmatch(rest).groups()
        if link and not link.startswith("//") and not SCHEME.match(link):
            page_path = URL_PARTS.fullmatch(page_url.partition("://")[2])[2]
            path = link if link[0] == "/" else (page_path.rpartition("/")[0] + "/" + link)
        return f"{scheme}://{host}{without_dot_segments(path)}{rest}"
    except ValueError:
        return None


# --- sections -----------------------------------------------------------------

def app_links(root: Element, page_url: str) -> list[dict]:
    """Anchors with an href and the app-link class, in document order."""
    out = []
    for a in root.find_all("a", APP_LINK_CLASS):
        if "href" in a.attrs:
            href = a.attrs["href"]
            out.append({"href": href, "app_url": resolve_link(page_url, href)})
    return out


def _info_containers(root: Element):
    for e in root.find_all("div", INFOTILES_CLASS):
        p = e.parent
        if p is not None and p.tag == "div" and p.attrs.get("id") == MAIN_CONTENT_ID:
            yield e


def has_main_content(root: Element) -> bool:
    return next(_info_containers(root), None) is not None


def info_tiles(root: Element) -> list[dict]:
    out = []
    for box in _info_containers(root):
        for e in box.find_all({"div", "a"}):
            if "tooltip" in e.attrs:
                out.append({"tooltip": e.attrs["tooltip"], "text": e.text()})
    return out


def changelog(root: Element) -> tuple[list[dict], bool]:
    """Changelog items, and False when an item lacks its date or description span."""
    items, ok = [], True
    for ul in root.find_all("ul", CHANGELOG_LIST_CLASS):
        for li in ul.find_all("li"):
            d = li.find("span", CHANGELOG_DATE_CLASS)
            desc = li.find("span", CHANGELOG_DESCRIPTION_CLASS)
            kind = li.find("span", CHANGELOG_TYPE_CLASS)
            if d is None or desc is None:
                ok = False
            date = strip_or_none(d.text()) if d is not None else None
            items.append({
                "date": date,
                "status": date,
                "description": strip_or_none(desc.text()) if desc is not None else None,
                "change_type": strip_or_none(kind.text()) if kind is not None else None,
            })
    return items, ok


def rating_blocks(root: Element) -> list[dict]:
    """Vote-cell texts and per-stars-cell image sources (None for a missing src)."""
    out = []
    for holder in root.iter():
        if holder.attrs.get("id") != RATING_HISTORY_ID:
            continue
        for block in holder.children:
            if isinstance(block, Element) and block.tag == "div" and block.has_class(RATING_BLOCK_CLASS):
                votes = [v.text() for v in block.find_all("div", VOTES_CELL_CLASS)]
                stars = [[img.attrs.get("src") for img in s.find_all("img")]
                         for s in block.find_all("div", STARS_CELL_CLASS)]
                out.append({"votes": votes, "star_imgs": stars})
    return out


def script_payload(root: Element):
    """The rating-series literal of the last script that carries one."""
    payload = None
    for s in root.find_all("script"):
        m = RATING_DATA_PATTERN.search(s.text())
        if m:
            payload = m.group(1)
    return payload


def parse_listing(html: str | None, page_url: str) -> list[dict]:
    try:
        return app_links(parse_html(html), page_url) if html is not None else []
    except (AssertionError, ValueError):  # what the parser raises on markup that it can't read
        return []


def parse_detail(html: str | None) -> dict:
    """All sections of an app page in one pass over its tree; `error` tells why it can't be parsed."""
    nothing = {"html_ok": False, "error": None, "has_main_content": False, "changelog": [], "changelog_ok": True,
               "tiles": [], "blocks": [], "payload": None}
    if html is None:
        return nothing
    try:
        root = parse_html(html)
    except (AssertionError, ValueError) as e:
        return nothing | {"error": str(e) or type(e).__name__}
    items, ok = changelog(root)
    return {
        "html_ok": True,
        "error": None,
        "has_main_content": has_main_content(root),
        "changelog": items,
        "changelog_ok": ok,
        "tiles": info_tiles(root),
        "blocks": rating_blocks(root),
        "payload": script_payload(root),
    }


# --- Arrow batch functions (run by mapInArrow) -----------------------------------

#: Pages are parsed a few at a time, up to so much HTML: parsed pages take many times the memory of their text.
SLICE_BYTES = 1 << 20


def page_slices(batches, html: str = "html"):
    """The rows of Arrow batches in slices of at most SLICE_BYTES of HTML, or of one larger page."""
    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(b.schema.get_field_index(html))), 0).to_pylist()
        first, held = 0, 0
        for i, size in enumerate(sizes):
            # Rows without HTML take memory too.
            size += 1024
            if i > first and held + size > SLICE_BYTES:
                yield b.slice(first, i - first).to_pylist()
                first, held = i, 0
            held += size
        yield b.slice(first).to_pylist()


def listing_batches(batches, schema: pa.Schema):
    """Arrow batches of (snapshot_id, requested_url, html) to app links per page."""
    for pages in page_slices(batches):
        rows = [{"snapshot_id": r["snapshot_id"], "requested_url": r["requested_url"],
                 "links": parse_listing(r["html"], r["requested_url"])} for r in pages]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def detail_batches(batches, schema: pa.Schema):
    """Arrow batches of app-page snapshots to one nested row per page."""
    for pages in page_slices(batches):
        rows = []
        for r in pages:
            d = parse_detail(r["html"])
            d.update(snapshot_id=r["snapshot_id"], requested_url=r["requested_url"],
                     final_url=r["final_url"], fetched_at=r["fetched_at"])
            rows.append(d)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
