"""Tests for parsing captured pages. All HTML is synthetic, and much of it is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtally.sources import pages
from ringtally.sources.pages import parse_page
from tests.support.pages import read_pages
from tests.support.tables import assert_same_rows, frame, to_sorted_tuples

HTML_FRAGMENTS = (
    '<table id=t>|</table>|<tr>|<td>|</td>|<th>|<thead>|<div id=k>|</div>|<|>|"|<!--|<a b=|&#|x'
    "|<a>|<b>|</b>|<span>|</span>|<h1>|</h2>|<template>|</template>|<button>"
)


def test_parses_typical_page():
    html = """<html><body><script>var decoy = "<table id=t><td>9</td>";</script>
        <span id="tile">1,250</span><br>
        <table id="t_other"><tbody><tr><td>ignored</td></tr></tbody></table>
        <table id="t">
          <thead><tr><th><div> creName </div><div>sort</div></th><th><div>Note</div></th></tr></thead>
          <tbody><tr><td><b>A &amp; B</b></td><td></td></tr>
                 <tr><td>agent_c<td> 5
          </tbody>
          <tfoot><tr><td>Total</td></tr></tfoot>
        </table>"""
    assert parse_page(html, "t", "tile") == {
        "header_status": "ok",
        "headers": ["creName", "Note"],
        "table_rows": [["A & B", ""], ["agent_c", "5"]],
        "data_avail": "1,250",
    }


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        (
            "<TABLE ID=t><TBODY><TR><TD>a<TD>b<TR><TD>c</TABLE>after",
            [["a", "b"], ["c"]],
        ),
        ("<table id=t><tr><td>implied body</table>", [["implied body"]]),
        (
            "<table id=t><thead><tr><td>head<tbody><td>implied row<tfoot><tr><td>foot",
            [["implied row"]],
        ),
        ("<table id=t><tbody><tr><td>1<tbody><tr><td>2", [["1"], ["2"]]),
        ("<table id=t><tbody><tr><th>label<td colspan=3>a<tr></tr>", [["a"], []]),
        ("<table id=t><tr><td><b><i>open<td>next", [["open", "next"]]),
        (
            "<table id=t><tr><td>1<!-- <td>0 --><script>'</td>'</script><style>td{}</style>2",
            [["12"]],
        ),
        (
            "<table id=t><tr><td><a title='a > b' href=x>1</a> < 2<td hidden>kept",
            [["1 < 2", "kept"]],
        ),
        (
            "<table id=t><tr><td>a&nbsp;  b<br>c &amp;amp; &#233;&eacute;",
            [["a bc &amp; éé"]],
        ),
        (
            "<div id=t><table><tr><td>a</div>b<td>c</table></div><table><tr><td>outside",
            [["ab", "c"]],
        ),
        ("<div id=t><div></div><table><tr><td>inside</table></div>", [["inside"]]),
        ("<table id=t><tr><td>a</td></tr><table><tr><td>another table", [["a"]]),
        (
            "<table id=t><tr><td>a<table><tr><td>b</table><td>c",
            [["ab", "b", "c"], ["b"]],
        ),
        (
            "<table id=t><tr><td>first</table><table id=t><tr><td>second</table>",
            [["first"]],
        ),
        ("<table id=t><tr><td>cut<td class='x", [["cut"]]),
        ("<table id=t><tr><td>cut<!-- <td>", [["cut"]]),
        ("<font><div id=t></font><table><tr><td>a</table></div>", [["a"]]),
        ("<b><table id=t><tr><td>a</b>b<td>c", [["ab", "c"]]),
        (
            "<table id=t><tbody><template><tr><td>pattern</td></tr></table></template><tr><td>a",
            [["a"]],
        ),
        ("<table data-id=t title='id=t' id=u><tr><td>x", None),
        ("<table id=T><tr><td>x", None),
        ("<!-- <table id=t> --><textarea><table id=t></textarea>", None),
    ],
)
def test_row_parsing_matches_browser(html, rows):
    assert parse_page(html, "t", None).get("table_rows") == rows


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<span id=k><span>1</span>2</span>3", "12"),
        ("<p id=k>1<p>2", "1"),
        ("<p id=k>1<div>2", "1"),
        ("<ul><li id=k>1<ul><li>2</ul><li>3</ul>", "12"),
        ("<dl><dt id=k>1<dd>2", "1"),
        ("<table><tr><td id=k>1<td>2", "1"),
        ("<div><span id=k>1</div>2", "1"),
        ("<span><div id=k>1</span>2</div>3", "12"),
        ("<b><div><span id=k>1</b>2</div>", "1"),
        ("<b id=k>1<div>2</b>3</div>", "1"),
        ("<h1 id=k>12<h2>x</h2>", "12"),
        ("<a id=k>12<a>x</a>", "12"),
        ("<button id=k>12<button>x</button>", "12"),
        ("<h3 id=k>12</h2>tail", "12"),
        ("<li id=k>1<ul></li>2</ul></li>3", "12"),
        ("<template><b id=k>9</b></template><b id=k>1</b>", "1"),
        ("<iframe><b id=k>9</b></iframe><b id=k>1</b>", "1"),
        ("<div id=k>1<template>9</div></template>2</div>3", "12"),
        ("<input id=k value=1>2", ""),
        ("<span id=kLabel>1</span>", None),
    ],
)
def test_tile_element_boundary_matches_browser(html, text):
    assert parse_page(html, None, "k").get("data_avail") == text


def test_inline_end_tag_does_not_truncate_header():
    assert parse_page(
        "<table id=t><thead><tr><th><b><div>Fresh</b> Appt</div>", "t", None
    )["headers"] == ["Fresh Appt"]


def test_missing_header_div_invalidates_headers_but_keeps_rows():
    page = parse_page(
        "<table id=t><thead><tr><th><div>A</div><th>B<tbody><tr><td>1", "t", None
    )
    assert page == {"header_status": "no_header_div", "table_rows": [["1"]]}


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split("|"))))
def test_arbitrary_markup_does_not_raise(fragments):
    assert parse_page("".join(fragments), "t", "k")["header_status"] in (
        "ok",
        "no_table",
        "no_header_div",
    )


@pytest.mark.parametrize(
    "piece",
    ["<b>", "<b></i>", "<a b='", "<!--", "<script ", "<", "<li><p>", "<a><div>", "9"],
)
def test_pathological_markup_parses_within_time_limit(piece):
    start_time = time.perf_counter()
    parse_page("<table id=t><tr><td>&#" + piece * 50_000, "t", "k")
    assert time.perf_counter() - start_time < 10


def test_extractors_accept_custom_element_ids(spark):
    page = frame(
        spark,
        "report_pages",
        [{"report_id": 1, "kind": "other", "html": "<b id=k>7</b><table id=t><td>x"}],
    )
    assert to_sorted_tuples(pages.extract_table_rows(page, "t"), "cells") == [(["x"],)]
    assert to_sorted_tuples(pages.extract_kpi_tile(page, "k"), "data_avail") == [("7",)]
    assert to_sorted_tuples(pages.extract_table_headers(page), "status") == [
        ("no_table",)
    ]


def test_extraction_matches_standard_parser(spark, data_dir):
    expected = {page["report_id"]: page for page in read_pages(data_dir)}
    assert_same_rows(
        pages.run_extract_table_headers(spark, data_dir),
        [
            {"report_id": key, "status": page.status, "headers": page.headers}
            for key, page in expected.items()
        ],
    )
    assert_same_rows(
        pages.run_extract_table_rows(spark, data_dir),
        [
            {"report_id": key, "row_pos": pos, "cells": cells}
            for key, page in expected.items()
            for pos, cells in enumerate(page.rows)
        ],
    )
    assert_same_rows(
        pages.run_extract_kpi_tile(spark, data_dir),
        [{"report_id": key, "data_avail": page.tile} for key, page in expected.items()],
    )
