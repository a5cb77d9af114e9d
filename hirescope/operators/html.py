"""A small HTML tree and the record extractors that run inside ``mapInArrow``.

Only the standard library is used, so executors need nothing installed.  The
tree follows the usual forgiving parse of ``html.parser``: void elements never
open, an end tag closes the nearest open element of that name (and what is
inside it), and a stray end tag is ignored.  Script, style and comment text is
not part of an element's text.

Selectors supported: a tag name, a class token (``div.x`` matches any element
with ``x`` among its classes) and a whole class attribute
(``span[class="a b"]``, compared after normalising white space).

This module imports nothing from the rest of the package; it is pickled by
value to Python workers.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that the HTML standard defines without an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def matches(self, tag: str | None, cls: str | None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if cls is None:
            return True
        classes = self.classes()
        if " " in cls.strip():
            return " ".join(classes) == " ".join(cls.split())
        return cls in classes

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                yield n
                stack.extend(reversed(n.children))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list["Node"]:
        return [n for n in self.descendants() if n.matches(tag, cls)]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        for n in self.descendants():
            if n.matches(tag, cls):
                return n
        return None

    def text(self, br: str = "") -> str:
        """All descendant text; ``br`` is what a ``<br>`` contributes."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag == "br":
                out.append(br)
            elif n.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(n.children))
        return "".join(out)

    def get(self, attr: str) -> str | None:
        return self.attrs.get(attr)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _text(node: Node | None) -> str | None:
    return None if node is None else node.text().strip()


# --- record extractors: page -> list of record tuples ----------------------

def job_cards(doc: Node) -> list[tuple]:
    """(Title, Company, Location, Uploaded, Salary, Link) per ``div.job-list-item``; missing is ``Unknown``."""
    out = []
    for card in doc.find_all("div", "job-list-item"):
        title = _text(card.find("h6"))
        company = _text(card.find("span"))
        location = _text(card.find(None, "badge"))
        uploaded = _text(card.find("span", "date date-with-icon"))
        salary_node = card.find("span", "badge blue has-hidden-text has-tooltip")
        salary = None if salary_node is None else salary_node.text().strip().split("лв.")[0]
        link_node = card.find("a", "overlay-link ab-trigger")
        link = None if link_node is None else link_node.get("href")
        out.append(tuple("Unknown" if v is None else v
                         for v in (title, company, location, uploaded, salary, link)))
    return out


def job_descriptions(doc: Node) -> list[tuple]:
    """(JobDescription,) per ``div.single_job_listing``; ``Unknown`` when its text block is missing."""
    out = []
    for listing in doc.find_all("div", "single_job_listing"):
        d = _text(listing.find("div", "job_description"))
        out.append(("Unknown" if d is None else d,))
    return out


def company_links(doc: Node) -> list[tuple]:
    """(Company, IsPremium) per ``a.mini-company-item``."""
    out = []
    for a in doc.find_all("a", "mini-company-item"):
        title = a.get("title")
        out.append((None if title is None else title.strip(),
                    a.matches("a", "mini-company-item premium-company")))
    return out


def listing_rows(doc: Node) -> list[tuple]:
    """(JobOfferType, JobLink, JobTitle, Company, InfoLines) per ``ul.listItem`` in ``div.listItems``.

    Info lines are the text of ``li.c2`` split at line breaks (``<br>`` or a
    newline), trimmed, empty lines dropped.  A missing element gives NULL.
    """
    out = []
    for block in doc.find_all("div", "listItems"):
        for item in block.find_all("ul", "listItem"):
            c1 = item.find("li", "c1")
            img = None if c1 is None else c1.find("img")
            offer = None if img is None else img.get("title")
            c2 = item.find("li", "c2")
            a = None if c2 is None else c2.find("a")
            link = None if a is None else a.get("href")
            title = None if a is None else a.text().strip()
            company = _text(item.find("li", "c4"))
            lines = None
            if c2 is not None:
                lines = [ln.strip() for ln in c2.text(br="\n").split("\n")]
                lines = [ln for ln in lines if ln]
            out.append((offer, link, title, company, lines))
    return out


def count_records(doc: Node, kind: str) -> int:
    if kind == "cards":
        return len(doc.find_all("div", "job-list-item"))
    if kind == "facet":
        return len(doc.find_all("a", "mini-company-item"))
    if kind == "listings":
        return len(doc.find_all("ul", "listItem"))
    return 0


def quote_spans(doc: Node) -> tuple:
    """(Price, Change) texts of spans 0 and 1 of the first quote block; NULL when missing."""
    block = doc.find("div", "D(ib) Mend(20px)")
    if block is None:
        return (None, None)
    spans = block.find_all("span")
    price = spans[0].text().strip() if len(spans) > 0 else None
    change = spans[1].text().strip() if len(spans) > 1 else None
    return (price, change)


def coin_cells(doc: Node) -> tuple:
    """(cells, spans): texts of every ``td`` and ``span`` in the first coin statistics block."""
    block = doc.find("div", "sc-16r8icm-0 nds9rn-0 dAxhCK")
    if block is None:
        return (None, None)
    return ([t.text().strip() for t in block.find_all("td")],
            [s.text().strip() for s in block.find_all("span")])


EXTRACTORS = {
    "cards": job_cards,
    "detail": job_descriptions,
    "facet": company_links,
    "listings": listing_rows,
}


def explode_batches(batches, kind: str, keep: list[str], fields: list[str], schema=None):
    """``mapInArrow`` body: parse each page and emit one row per record.

    ``keep`` columns of the page are repeated on each of its records.
    """
    import pyarrow as pa

    extract = EXTRACTORS[kind]
    for batch in batches:
        cols = batch.to_pydict()
        out: dict[str, list] = {c: [] for c in keep + fields}
        for i, html in enumerate(cols["html"]):
            for rec in extract(parse(html)):
                for c in keep:
                    out[c].append(cols[c][i])
                for f, v in zip(fields, rec):
                    out[f].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def per_page_batches(batches, kind: str | None, keep: list[str], fields: list[str], schema=None):
    """``mapInArrow`` body: one output row per page (counts, quotes, coin cells)."""
    import pyarrow as pa

    for batch in batches:
        cols = batch.to_pydict()
        out: dict[str, list] = {c: [] for c in keep + fields}
        for i, html in enumerate(cols["html"]):
            doc = parse(html)
            if fields == ["Results"]:
                k = kind if kind is not None else cols["Kind"][i]
                rec = (count_records(doc, k),)
            elif fields == ["Price", "Change"]:
                rec = quote_spans(doc)
            else:
                rec = coin_cells(doc)
            for c in keep:
                out[c].append(cols[c][i])
            for f, v in zip(fields, rec):
                out[f].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)
