import csv
import io
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit, sequence

from ringtally.functions.cells import get_cell_by_header, csv_record
from ringtally.functions.clock import format_clock_12h, parse_clock_time
from ringtally.functions.markup import html_table, style_html
from ringtally.functions.numbers import (
    parse_metric,
    percent_half_up,
    percent_label,
    round_half_even,
)
from ringtally.functions.outcomes import flag_reached, status_equals
from ringtally.functions.text import file_name, fingerprint, strip_text
from ringtally.sources.exports import read_exports


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_clock_time_accepts_only_valid_times(spark):
    valid = {"00:00:00": 0, "9:5:3": 32_703, "09:05:59": 32_759, "23:59:59": 86_399}
    invalid = [
        "24:00:00",
        "09:60:00",
        "09:05",
        "09:05:03.5",
        " 09:05:03",
        "09:05:03\n",
        "009:05:03",
        "٩:٥:٣",
        "",
        None,
    ]
    assert_maps(spark, parse_clock_time, valid | dict.fromkeys(invalid))


def test_format_clock_12h_zero_pads_and_drops_seconds(spark):
    cases = {
        0: "12:00 AM",
        32_759: "09:05 AM",
        43_199: "11:59 AM",
        43_200: "12:00 PM",
        86_399: "11:59 PM",
        None: None,
    }
    assert_maps(spark, format_clock_12h, cases, "int")


def test_parse_metric_accepts_only_strict_integers(spark):
    valid = {
        " 12 ": 12,
        "+3": 3,
        "007": 7,
        "-1": -1,
        "0" * 30 + "5": 5,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " ",
        "1,234",
        "3.0",
        "1_000",
        "1e3",
        "\t4",
        "4\n",
        "+",
        "٤",
        str(2**63),
        None,
    ]
    assert_maps(spark, parse_metric, valid | dict.fromkeys(invalid))


def test_half_up_and_half_even_percentages_for_small_denominators(spark):
    pairs = spark.range(1, 201).select(
        col("id").alias("whole"), explode(sequence(lit(0), "id")).alias("part")
    )
    numerator = col("part")
    denominator = col("whole")
    for n, d, half_up, half_even in pairs.select(
        numerator,
        denominator,
        percent_half_up(numerator, denominator),
        round_half_even(numerator / denominator * 100),
    ).collect():
        assert half_up == math.floor(Fraction(100 * n, d) + Fraction(1, 2))
        assert half_even == round(n / d * 100)


def test_percent_label_is_null_for_zero_denominator(spark):
    assert_maps(
        spark,
        lambda total: percent_label(percent_half_up(lit(23), total)),
        {40: "58%", 0: None},
        "int",
    )


def test_flags_are_never_null(spark):
    statuses = {"Contacts": True, "CONTACTS": True, "Contacts ": False, None: False}
    assert_maps(spark, lambda text: status_equals(text, "Contacts"), statuses)
    assert_maps(
        spark,
        flag_reached,
        {5: True, 6: False, 10: False, 11: True, 43: False, None: False},
        "int",
    )
    assert_maps(
        spark, lambda code: flag_reached(code, excluded=[5]), {5: False, 6: True}, "int"
    )


def test_strip_text_trims_unicode_whitespace(spark):
    assert_maps(
        spark,
        strip_text,
        {"\t Fresh  Appt \n": "Fresh  Appt", " \n": "", "Calls": "Calls", None: None},
    )


def test_get_cell_by_header_uses_first_exact_match(spark):
    headers = lit([None, "Calls", "calls", "Calls", "Cancel"])
    cells = lit(["0", "1", "2", "3"])
    cases = {"Calls": "1", "calls": "2", "Cancel": None, "Absent": None}
    assert_maps(spark, lambda name: get_cell_by_header(name, headers, cells), cases)


def test_html_in_cells_is_escaped_and_not_styled(spark):
    def render_styled_table(text):
        return style_html(html_table(lit(["A", "B"]), array(array(text))), {"td": "x"})

    assert apply_column_function(spark, render_styled_table, ['<td>&amp;"']) == [
        '<table><thead><tr><th>A</th><th>B</th></tr></thead><tbody><tr><td style="x">&lt;td&gt;&amp;amp;"</td>'
        '<td style="x"></td></tr></tbody></table>'
    ]


def test_file_names_are_safe_and_distinct(spark):
    names = apply_column_function(
        spark,
        file_name,
        ["a b", "a-b", "A B", "é", "è", "", "../..", "x" * 999, "x" * 998 + "y"],
    )
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and "/" not in name and "." not in name and len(name) < 100
        for name in names
    )


def test_fingerprint_is_sensitive_to_null_position(spark):
    null_col = lit(None).cast("string")
    assert apply_column_function(
        spark,
        lambda text: fingerprint(text, null_col) != fingerprint(null_col, text),
        ["a"],
    ) == [True]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"\r\n a\\é😀'), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trips_and_matches_standard_reader(spark, tmp_path_factory, table):
    content = "".join(
        f"{record}\n"
        for record in apply_column_function(spark, csv_record, table, "array<string>")
    )
    assert list(csv.reader(io.StringIO(content, newline=""))) == table
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "report_date=2024-01-15").mkdir()
    (export_dir / "report_date=2024-01-15" / "table.csv").write_bytes(content.encode())
    assert [
        row.fields for row in sorted(read_exports(spark, str(export_dir)).collect())
    ] == table
