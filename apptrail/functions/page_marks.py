"""The elements and classes that a page's HTML is written with (runs on executors)."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa


class Marks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: set[tuple[str, str]] = set()

    def handle_starttag(self, tag, attrs):
        # Of repeated attributes the first counts.
        words = next((value for name, value in attrs if name == "class"), None) or ""
        self.found.update((tag, word) for word in words.split() or [""])


def page_marks(html: str) -> list[tuple[str, str]]:
    """Distinct (tag, class) pairs of the start tags; what follows markup that can't be read is left out."""
    parser = Marks()
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:
        pass
    return sorted(parser.found)


def mark_batches(batches, schema: pa.Schema):
    for b in batches:
        marks = [[{"tag": t, "css_class": c} for t, c in page_marks(h.as_py())] for h in b.column("html")]
        yield pa.RecordBatch.from_arrays([b.column("page_kind"), b.column("week"), pa.array(marks, schema.field("marks").type)], schema=schema)
