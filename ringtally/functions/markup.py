"""Column expressions for rendering HTML."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, replace, size, transform

from ringtally.functions.cells import pad_cells
from ringtally.functions.text import as_text

# CSS for the scorecard email, keyed by tag. Applied inline because email clients strip style sheets.
MAIL_STYLES = {
    "table": "width:100%; border-collapse: collapse; text-align: center;",
    "th": "background-color: #A3C1DA; color: black; text-align: center; padding: 8px; border: 1px solid black;",
    "td": "background-color: #FFFFFF; text-align: center; padding: 8px; border: 1px solid black;",
}


def escape_html(text: Column) -> Column:
    """Escape &, < and > as HTML entities. Null becomes an empty string."""
    escaped = as_text(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def html_element(tag: str, *content: Column) -> Column:
    """Wrap the content in an HTML tag. Return null if any content value is null."""
    return concat(lit(f"<{tag}>"), *content, lit(f"</{tag}>"))


def _html_row(tag: str, cells: Column) -> Column:
    return html_element(
        "tr",
        array_join(
            transform(cells, lambda cell: html_element(tag, escape_html(cell))), ""
        ),
    )


def html_table(headers: Column, rows: Column) -> Column:
    """Render an HTML table from headers and an array of rows, each an array of strings. Short rows are padded."""
    body = array_join(
        transform(rows, lambda cells: _html_row("td", pad_cells(cells, size(headers)))),
        "",
    )
    return html_element(
        "table",
        html_element("thead", _html_row("th", headers)),
        html_element("tbody", body),
    )


def style_html(html: Column, styles: Mapping[str, str] = MAIL_STYLES) -> Column:
    """Add inline CSS to each opening tag that is listed in `styles` and has no attributes."""
    for tag, style in styles.items():
        html = replace(html, lit(f"<{tag}>"), lit(f'<{tag} style="{style}">'))
    return html
