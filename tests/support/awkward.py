"""Generate random tables from small pools of adversarial values, so that edge cases occur in combination.

All names and corrupted text are synthetic test data.
"""

from datetime import date, datetime, time, timedelta
from html import escape
from random import Random

from ringtally.layouts import BOOKING, INSURANCE

CLIENTS = ["North", "North", "North", "north", ' Süd, "Autos"\n/=%*{ & <Co> ', ""]
AGENTS = [
    *(
        None,
        "",
        "  ",
        "Ana Maria",
        "Ana Maria",
        "Ana Maria",
        "ANA MARIA",
        "ana maria ",
        "Ana  Maria",
        "Ana Marta",
    ),
    *(
        "Ana Martas",
        "Ana Mari",
        "Ana Mar",
        "Desk 10 A",
        "Desk 11 A",
        'A & <b> "q", z',
        "Émile Zoé",
        "ÉMILE ZOÉ",
    ),
    *(
        "😀 Smiling",
        "～ Smiling",
        "two\nlines",
        "cr\rhere",
        "back\\slash",
        "#hash",
        "\t",
    ),
]
DATES = [
    *(date(2024, 1, day) for day in (13, 15, 15, 16, 21, 22, 23, 29, 31)),
    *(date(2024, 2, day) for day in (1, 4, 5, 6, 10)),
    date(2024, 3, 10),
]
TIMES = [
    *(
        "00:00:00",
        "02:30:00",
        "8:15:00",
        "9:5:3",
        "09:00:00",
        "09:30:00",
        "10:00:01",
        "11:00:01",
        "12:00:02",
    ),
    *("12:00:02", "23:59:59"),
]
BAD_TIMES = [
    *(
        None,
        "",
        "24:00:00",
        "09:60:00",
        "09:05",
        " 09:05:03",
        "09:05:03\n",
        "09:05:03.5",
    ),
    *("٩:٥:٣", "99999999999:1:1"),
]
BAD_DATES = ["2023-02-29", "0000-01-01", "2024-1-15", "2024-01-15 ", "", "2024-13-01"]
MODELS = [
    None,
    "",
    "Alto",
    "ALTO",
    "Alto ",
    "Altos",
    "Verna",
    "verna",
    "Vrena",
    "Créta",
    "Creta",
    "i1",
    "x" * 300,
]
NUMBERS = [
    "0",
    "0",
    "1",
    "1",
    "2",
    "3",
    "5",
    "8",
    "23",
    "40",
    " 12 ",
    "+3",
    "007",
    "-1",
]
BAD_NUMBERS = [
    None,
    "",
    "1,234",
    "3.0",
    "1_000",
    "4\n",
    "\t4",
    "٤",
    "- 1",
    "9223372036854775808",
]
CELL_MARKUP = [
    "{}",
    "{}",
    "<b>{}</b>",
    "<a title='a > b'>{}</a>",
    "{}<!-- <td>1 -->",
    "&nbsp;{}<br>",
]
NOTES = [
    "",
    None,
    "a &amp; b",
    '<td>"x", y</td>',
    " padded ",
    "line\r\nbreak",
    "long " * 500,
]


def _pick_value(
    rng: Random, common_values: list, edge_values: list, edge_probability: float
):
    return rng.choice(edge_values if rng.random() < edge_probability else common_values)


def _random_timestamp_near(rng: Random, day: date) -> datetime:
    offset = rng.choice(
        [-3600, 0, 9 * 3600, 9 * 3600 + 0.5, 12 * 3600 + 2, 20 * 3600, 86_400, 300_000]
    )
    return datetime.combine(day, time()) + timedelta(seconds=offset)


def _generate_call(rng: Random) -> dict:
    return {
        "call_id": _pick_value(rng, range(400), [None], 0.15),
        "client": rng.choice(CLIENTS),
        "agent": rng.choice(AGENTS),
        "call_date": _pick_value(rng, DATES, [None], 0.05),
        "call_time": _pick_value(rng, TIMES, BAD_TIMES, 0.15),
        "dial_status": rng.choice(
            ["initiated", "INITIATED", "initiated ", "failed", "", None]
        ),
        "primary_disposition": _pick_value(
            rng, ["NonContacts", "Contacts ", "", None], ["Contacts", "CONTACTS"], 0.2
        ),
        "interaction_id": _pick_value(rng, range(60), [None, 0, 0, 0], 0.4),
        "disposition_id": rng.choice([None, 1, 2, 5, 6, 6, 7, 8, 9, 10, 11, 43, -1]),
        "model": rng.choice(MODELS),
    }


def _generate_calls(rng: Random) -> list[dict]:
    calls = [_generate_call(rng) for _ in range(1_500)]
    calls = [
        call
        | {"recorded_at": _random_timestamp_near(rng, call["call_date"] or DATES[0])}
        for call in calls
    ]
    calls += rng.sample(calls, 100) + 30 * rng.sample(calls, 5)
    calls += [
        call | {"recorded_at": _random_timestamp_near(rng, rng.choice(DATES))}
        for call in rng.sample(calls, 60)
    ]
    calls += [
        call | {"disposition_id": rng.choice([None, 3])}
        for call in rng.sample(calls, 60)
    ]
    return rng.sample(calls, len(calls))


def _generate_interactions(rng: Random) -> list[dict]:
    return [
        {
            "interaction_id": lead_id,
            "client": rng.choice(CLIENTS) if 0 < lead_id < 80 else CLIENTS[0],
            "agent": rng.choice(AGENTS),
            "assigned_at": (
                None
                if rng.random() < 0.1
                else _random_timestamp_near(rng, rng.choice(DATES))
            ),
            "due_date": _pick_value(rng, DATES, [None], 0.3),
            "replaces_id": (
                _pick_value(rng, range(125), [None, None, lead_id], 0.4)
                if lead_id < 80
                else lead_id - 1
            ),
        }
        for lead_id in range(120)
        if lead_id % 17 != 16 or lead_id > 80
    ]


def _generate_call_changes(rng: Random) -> list[dict]:
    operations = [
        "insert",
        "update",
        "UPDATE",
        "delete",
        "Delete",
        "update ",
        "ping",
        None,
    ]
    changes = [
        _generate_call(rng)
        | {
            "change_id": change_id,
            "op": rng.choice(operations),
            "changed_at": _random_timestamp_near(rng, rng.choice(DATES)),
        }
        | {"call_id": _pick_value(rng, range(60), [None, 900, 901], 0.2)}
        for change_id in range(250)
    ]
    return rng.sample(changes + changes[::7], len(changes) + len(changes[::7]))


def _generate_dump_lines(rng: Random) -> list[dict]:
    def generate_id() -> str:
        return _pick_value(
            rng, ["7", "+7", "-007", r"\N"], ["", " 7", "2147483648", "9" * 19], 0.1
        )

    def generate_line() -> str:
        call_id = generate_id()
        lead_id = generate_id()
        disposition_id = generate_id()
        call_date = _pick_value(
            rng,
            ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31", r"\N"],
            BAD_DATES,
            0.2,
        )
        fields = [
            call_id,
            rng.choice(['"Ana', "", r"\N", r"\N "]),
            call_date,
            "junk",
            "",
            "Contacts",
            lead_id,
            disposition_id,
            "",
        ]
        return "\t".join((fields + ["extra"])[: _pick_value(rng, [9], [1, 8, 10], 0.1)])

    lines = [generate_line() for _ in range(150)] + [
        "",
        " ",
        "call_id",
        "call_id\tagent",
        "CALL_ID" + "\t" * 8,
        r"\N",
    ]
    return [
        {"line_id": line_id, "file_name": f"dump{line_id % 3}.tsv", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_scraped_table(rng: Random, kind: str) -> tuple[list, list[list]]:
    bookings_header = (
        INSURANCE.bookings_header if kind == "insurance" else BOOKING.bookings_header
    )
    headers = [
        "creName",
        "Calls",
        "Contacts",
        bookings_header,
        "Cancel",
        "Re-Appt",
        'Notes & "Flags", <x>',
    ]
    if rng.random() < 0.3:
        headers = rng.sample(
            [*headers, "Calls", "CALLS", None, ""], rng.choice([0, 1, 8, 10, 11])
        )
    corruption_rate = rng.choice([0, 0, 0.02, 0.2])

    def generate_cell(header: str | None) -> str | None:
        if header == "creName":
            return rng.choice(AGENTS)
        return (
            rng.choice(NOTES)
            if not header or "Notes" in header
            else _pick_value(rng, NUMBERS, BAD_NUMBERS, corruption_rate)
        )

    def generate_row() -> list:
        cells = [generate_cell(header) for header in headers]
        return _pick_value(
            rng,
            [cells],
            [cells[:-1], cells[:-1], cells[:2], [], [*cells, "9"]],
            corruption_rate,
        )

    rows = [
        generate_row() for _ in range(rng.choice([0, 1, 3, 12, 12, 24, 24, 24, 24]))
    ]
    for agent, metric_value in (("Steady Star", "99"), ("Steady Laggard", "-9")):
        if len(rows) > 10:
            rows.append(
                [agent if header == "creName" else metric_value for header in headers]
            )
    if rng.random() < 0.08:
        rows = [["0" for _ in cells] for cells in rows]
    if len(rows) == 3:
        headers = [
            "Contacts made" if header == "Contacts" else header for header in headers
        ]
    return headers, rows


def _generate_page_html(
    rng: Random, kind: str, tile_text: str | None, headers: list, rows: list[list]
) -> str | None:
    layout = INSURANCE if kind == "insurance" else BOOKING
    use_closing_tags = rng.random() < 0.5

    def render_tag(name: str, content: str) -> str:
        return f"<{rng.choice([name, name.upper()])}>{content}" + (
            f"</{name}>" if use_closing_tags else ""
        )

    def render_text(value: str | None) -> str:
        return rng.choice(CELL_MARKUP).format(escape(value or ""))

    header_template = _pick_value(
        rng, ["<span><div>{}</div></span><div>sort</div>"], ["{}"], 0.05
    )
    head = render_tag(
        "thead",
        render_tag(
            "tr",
            "".join(
                render_tag("th", header_template.format(render_text(header)))
                for header in headers
            ),
        ),
    )
    body = render_tag(
        "tbody",
        "".join(
            render_tag(
                "tr", "".join(render_tag("td", render_text(cell)) for cell in cells)
            )
            for cells in rows
        ),
    )
    table_template = rng.choice(
        ['<table id="{}">{}</table>', "<div ID={}><table>{}</table></div>"]
    )
    html = (
        f"<script>'<table id=\"{layout.table_id}\"><tbody><tr><td>9'</script><span id='{layout.table_id}_stl'></span>"
        + (
            ""
            if tile_text is None
            else f"<div id='{layout.tile_id}'>{render_text(tile_text)}</div>"
        )
        + table_template.format(
            layout.table_id,
            head
            + body
            + render_tag("tfoot", render_tag("tr", render_tag("td", "End"))),
        )
        + "<table><tbody><tr><td>other</td></tr></tbody></table>"
    )
    return _pick_value(
        rng,
        [html],
        [
            None,
            "",
            "<p>Sign in",
            html[: html.lower().rfind("<td>", 0, len(html) - 150)],
        ],
        0.12,
    )


def _generate_dashboard_tables(rng: Random) -> dict[str, list[dict]]:
    reports = []
    scraped_rows = [{"report_id": -1, "row_pos": 0, "cells": ["no such run"]}]
    pages = []
    tables = {}
    for report_id in rng.sample(range(1_000), 160):
        client = rng.choice(CLIENTS)
        kind = _pick_value(rng, ["insurance", "booking"], ["Insurance", "other"], 0.08)
        report_date = rng.choice(DATES)
        tile_text = _pick_value(rng, ["1,250", "", "<n/a>"], [None], 0.08)
        if (client, kind) not in tables or rng.random() < 0.7:
            tables[client, kind] = _generate_scraped_table(rng, kind)
        headers, rows = tables[client, kind]
        report = {
            "report_id": report_id,
            "client": client,
            "kind": kind,
            "report_date": report_date,
        }
        report["captured_at"] = _random_timestamp_near(rng, report_date)
        reports.append(report | {"data_avail": tile_text, "headers": headers})
        pages.append(
            report | {"html": _generate_page_html(rng, kind, tile_text, headers, rows)}
        )
        stride = rng.choice([1, 1, 3, 2_000])
        for row_index, cells in enumerate(rows):
            scraped_rows.append(
                {"report_id": report_id, "row_pos": row_index * stride, "cells": cells}
            )
    return {
        "scraped_reports": reports,
        "scraped_rows": rng.sample(scraped_rows, len(scraped_rows)),
        "report_pages": pages,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    brand_lookup = [
        ("Alto", "Suzu"),
        ("alto", "Maru"),
        ("Verna", "Hyun"),
        ("Verna", "Hyun"),
        ("Créta", None),
        (None, "Lost"),
    ]
    brand_lookup += [
        ("", "Blank"),
        ("i10", "Hyun"),
        ("i20", "hyun"),
        ("x" * 299, "Long"),
    ]
    return {
        "calls": _generate_calls(rng),
        "brand_model": [
            {"model": model, "brand": brand} for model, brand in brand_lookup
        ],
        "interactions": _generate_interactions(rng),
        "call_changes": _generate_call_changes(rng),
        "call_dump": _generate_dump_lines(rng),
        **_generate_dashboard_tables(rng),
    }
