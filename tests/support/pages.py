"""Pure-Python reference implementation of page parsing and the page rules, built on `html.parser`."""

import re
from html.parser import HTMLParser

import pyarrow.parquet as pq

from ringtally.layouts import LAYOUTS

_LAYOUTS = {layout.kind: layout for layout in LAYOUTS}
_TABLE_DEPTH = {"thead": 1, "tbody": 1, "tfoot": 1, "tr": 2, "td": 3, "th": 3}


class HtmlNode:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def all(self, tag=None):
        descendants = [
            node
            for child in self.children
            if isinstance(child, HtmlNode)
            for node in [child, *child.all()]
        ]
        return [node for node in descendants if tag in (None, node.tag)]

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def text(self):
        return " ".join(self.raw_text().split())


class HtmlTreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [HtmlNode("root")]
        self.root = self.path[0]
        # Close any unterminated comment: browsers end it at EOF, but HTMLParser would emit it as text.
        self.feed(html + "-->" * (html.rfind("<!--") > html.rfind("-->")))
        self.close()

    def handle_starttag(self, tag, attributes):
        while _TABLE_DEPTH.get(self.path[-1].tag, 0) >= _TABLE_DEPTH.get(tag, 9):
            self.path.pop()
        node = HtmlNode(tag, attributes)
        self.path[-1].children.append(node)
        if tag not in ("br", "input", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        while tag in [node.tag for node in self.path] and self.path.pop().tag != tag:
            pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html_tables(html: str) -> list[list[list[str]]]:
    """Return each table in the document as its header row followed by its body rows, without normalizing text."""
    tables = HtmlTreeBuilder(html).root.all("table")
    return [
        [[cell.raw_text() for cell in row.children] for row in table.all("tr")]
        for table in tables
    ]


class ReportPage(dict):
    """A `report_pages` row together with its parsed page content."""

    def __init__(self, row: dict):
        super().__init__(row)
        self.layout = _LAYOUTS.get(row["kind"])
        nodes_by_id = {
            node.attributes.get("id"): node
            for node in reversed(HtmlTreeBuilder(row["html"] or "").root.all())
        }
        table, tile = (
            (
                nodes_by_id.get(self.layout.table_id),
                nodes_by_id.get(self.layout.tile_id),
            )
            if self.layout
            else (None, None)
        )
        self.tile = tile and tile.text()
        self.status = "no_table"
        self.headers = None
        self.rows = []
        if table:
            header_divs = [
                header.all("div")
                for head in table.all("thead")
                for header in head.all("th")
            ]
            self.status = "ok" if all(header_divs) else "no_header_div"
            self.headers = (
                [divs[0].text() for divs in header_divs] if all(header_divs) else None
            )
            rows = [row for body in table.all("tbody") for row in body.all("tr")]
            self.rows = [[cell.text() for cell in row.all("td")] for row in rows]

    def column(self, header: str) -> list[str | None]:
        column_index = self.headers.index(header) if header in self.headers else None
        return [dict(enumerate(cells)).get(column_index) for cells in self.rows]

    def numbers(self, header: str) -> list[int | None]:
        values = [
            int(cell) if re.fullmatch("[+-]?[0-9]+", cell or "") else None
            for cell in self.column(header)
        ]
        return [
            value if value is not None and -(2**63) <= value < 2**63 else None
            for value in values
        ]

    def fault(self, *headers: str) -> str | None:
        if self.status != "ok" or (
            self.rows and max(map(len, self.rows)) != len(self.headers)
        ):
            return "bad_page"
        if not set(headers) <= set(self.headers):
            return "missing_column"
        return (
            "bad_metric"
            if any(None in self.numbers(header) for header in headers)
            else None
        )

    def board(self, leaderboard_name: str) -> list[int]:
        bookings = self.numbers(self.layout.bookings_header)
        return sorted(
            range(len(self.rows)),
            key=bookings.__getitem__,
            reverse=leaderboard_name == "top",
        )[:10]

    def padded(self, row_indices) -> list[list[str]]:
        width = len(self.headers)
        return [
            self.headers,
            *(
                (self.rows[row_index] + [""] * width)[:width]
                for row_index in row_indices
            ),
        ]

    def day(self) -> dict:
        return {column: self[column] for column in ("client", "kind", "report_date")}


def read_pages(data_dir: str) -> list[ReportPage]:
    return [
        ReportPage(row)
        for row in pq.read_table(f"{data_dir}/report_pages.parquet").to_pylist()
    ]


def get_latest_pages(pages) -> list[ReportPage]:
    sorted_pages = sorted(
        pages, key=lambda page: (page["captured_at"], page["report_id"])
    )
    return list({tuple(page.day().values()): page for page in sorted_pages}.values())


def make_dashboard_page(
    rows: list[list],
    headers=("creName", "Calls", "FreshBookings"),
    kind="booking",
    **overrides,
) -> dict:
    """Build a `report_pages` row containing a well-formed page."""
    head = "".join(f"<th><div>{header}</div></th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"
        for cells in rows
    )
    table = f"<table id={_LAYOUTS[kind].table_id}><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
    return {
        "kind": kind,
        "html": f"<b id={_LAYOUTS[kind].tile_id}>7</b>{table}",
        **overrides,
    }
