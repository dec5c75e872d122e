"""Tests for fuzzy matching of misspelt models, agents and headers. All names are synthetic."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

from pyspark.sql.functions import col, md5, transform, when

from ringtally.analytics.quality import model_match_suggestions
from ringtally.models import headers, identity
from ringtally.models.cleaned_scorecard import cleaned_agent_scorecard
from ringtally.models.linking import assign_name_clusters
from ringtally.operators.scraped_queries import run_kpi_dashboard
from ringtally.sources.tables import read_scraped
from tests.support.tables import (
    assert_same_rows,
    frame,
    group_rows,
    records,
    fetch_sql_rows,
    to_sorted_tuples,
    write_tables,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def test_model_suggestions_match_brute_force(spark):
    rng = Random(5)
    models = ["".join(rng.choices("abB é😀", k=rng.randrange(9))) for _ in range(700)]
    lookup = [
        {"model": model, "brand": rng.choice(["X", "Y", None])} for model in models[:60]
    ]
    lookup_keys = {row["model"].lower() for row in lookup}
    expected = []
    for model, calls in Counter(
        name.lower() for name in models if name.lower() not in lookup_keys
    ).items():
        distance, suggestion = min(
            (edit_distance(model, candidate), candidate) for candidate in lookup_keys
        )
        brands = [
            row["brand"]
            for row in lookup
            if row["brand"] and row["model"].lower() == suggestion
        ]
        match = {
            "suggestion": suggestion,
            "distance": distance,
            "brand": min(brands, default=None),
        }
        expected.append(
            {
                "model_key": model,
                "calls": calls,
                **(match if distance <= 2 else dict.fromkeys(match)),
            }
        )
    calls = frame(spark, "calls", [{"model": model} for model in [*models, None]])
    assert_same_rows(
        model_match_suggestions(
            calls, frame(spark, "brand_model", [*lookup, {"brand": "Z"}])
        ),
        expected,
    )


def test_name_clusters_match_brute_force(spark, data_dir):
    def name_key(row):
        return " ".join(filter(None, row["agent"].lower().split(" ")))

    expected = []
    query = "SELECT client, agent, count(*) AS calls FROM calls WHERE agent NOT NULL GROUP BY ALL"
    for rows in group_rows(
        list(filter(name_key, fetch_sql_rows(data_dir, query))), "client"
    ).values():
        clusters = {name_key(row): {name_key(row)} for row in rows}
        linkable = [
            name
            for name in clusters
            if len(name) >= 8 and not set(name) & set("0123456789")
        ]
        for left, right in combinations(linkable, 2):
            if edit_distance(left, right) == 1:
                clusters |= dict.fromkeys(
                    clusters[left] | clusters[right], clusters[left] | clusters[right]
                )
        for row in rows:
            members = sorted(
                (-r["calls"], r["agent"])
                for r in rows
                if name_key(r) in clusters[name_key(row)]
            )
            totals = {
                "spellings": len(members),
                "cluster_calls": -sum(neg_calls for neg_calls, _ in members),
            }
            expected.append(row | totals | {"canonical_agent": members[0][1]})
    assert_same_rows(identity.run_agent_name_clusters(spark, data_dir), expected)


def test_long_link_chain_forms_single_cluster(spark):
    chain = Random(2).sample(range(100), 100)
    links = [("North", max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    names = spark.createDataFrame(
        [("North", name) for name in chain] + [("South", 5)], "client string, name int"
    )
    clusters = assign_name_clusters(
        names, spark.createDataFrame(links, "client string, name int, linked int")
    )
    sizes = clusters.groupBy("client", "group").count()
    assert to_sorted_tuples(sizes, "client", "group", "count") == [
        ("North", 0, 100),
        ("South", 5, 1),
    ]


def test_resolves_identities_across_three_sources(spark):
    expected = {
        "Fiona Urban": ("Fiona Urban", "same_name"),
        " FIÓNA  urban": ("Fiona Urban", "same_name"),
        'Fiona "Fi" Urban': ("Fiona Urban", "same_name"),
        "Urban, Fiona": ("Fiona Urban", "reordered"),
        "Fiona Urbn": ("Fiona Urban", "misspelt"),
        "F. Urban": ("Fiona Urban", "initial"),
        "Maria Keller": ("Maria Keller", "same_name"),
        "Marta Keller": ("Marta Keller", "same_name"),
        "M. Keller": ("Marta Keller", "lead_owner"),
        "Keller M": (None, "unresolved"),
        "Desk 1": ("Maria Keller", "lead_owner"),
        "Desk 2": (None, "shared_login"),
        "Maria & Marta": (None, "shared_login"),
    }
    owners = ["Maria Keller"] * 5 + ["Marta Keller"] * 5 + ["Fiona Urban"] * 5
    called_leads = {"Desk 1": range(5), "M. Keller": range(5, 10), "Desk 2": range(15)}
    logins = [*expected, "", None]
    calls = [
        {"agent": agent, "interaction_id": lead}
        for agent in logins
        for lead in called_leads.get(agent, [None])
    ]
    table_rows = [["Maria Keller", "1"], ["Marta Keller", "2"], ["Nothing to show yet"]]
    rows = [
        {"report_id": 1, "row_pos": pos, "cells": cells}
        for pos, cells in enumerate(table_rows)
    ]
    people = identity.resolve_agent_identities(
        frame(spark, "calls", [*calls, {"client": "South", "agent": "Fiona Urban"}]),
        frame(
            spark,
            "interactions",
            [
                {"interaction_id": lead, "agent": agent}
                for lead, agent in enumerate(owners)
            ],
        ),
        frame(
            spark,
            "scraped_reports",
            [{"report_id": 1, "headers": ["creName", "Calls"]}],
        ),
        frame(spark, "scraped_rows", rows),
    )
    people = records(people)
    assert {
        row["agent"]: (row["person_name"], row["link"])
        for row in people
        if row["client"] == "North"
    } == expected
    assert len({row["person_id"] for row in people} - {None}) == 4


def test_name_matches_agree_with_lead_ownership(spark, sample_dir):
    """Validate name matches against lead ownership, an independent signal that name matching never uses."""
    resolved = identity.run_agent_identity_resolution(spark, sample_dir)
    people = {(row["client"], row["agent"]): row for row in records(resolved)}
    owners_query = """SELECT client, c.agent, mode(i.agent) AS owner
                      FROM calls c JOIN interactions i USING (client, interaction_id) WHERE trim(c.agent) <> ''
                      GROUP BY ALL HAVING count(i.agent) >= 5"""
    owner_matches = [
        people[row["client"], row["agent"]]["person_id"]
        == people[row["client"], row["owner"]]["person_id"]
        for row in fetch_sql_rows(sample_dir, owners_query)
        if people[row["client"], row["agent"]]["link"]
        in ("reordered", "misspelt", "initial")
    ]
    assert len(owner_matches) >= 5
    assert sum(owner_matches) >= 0.9 * len(owner_matches)


def test_cleaned_scorecard_deduplicates_calls_and_uses_canonical_names(spark):
    logins = {
        1: "Fiona Urban",
        2: "Fiona Urban",
        3: "Fiona Urbn",
        4: "Maria Keller",
        5: None,
    }
    calls = [
        {"call_id": call_id, "agent": agent, "model": "Alto"}
        for call_id, agent in logins.items()
    ]
    scorecard = cleaned_agent_scorecard(
        frame(spark, "calls", calls * 2),
        frame(spark, "call_changes", [{"change_id": 1, "op": "delete", "call_id": 4}]),
        frame(
            spark,
            "brand_model",
            [{"model": "Alto", "brand": "Suzu"}, {"model": "ALTO", "brand": "Maru"}],
        ),
    )
    assert to_sorted_tuples(scorecard, "agent", "brand", "total_calls") == [
        (None, "Maru", 1),
        ("Fiona Urban", "Maru", 3),
    ]


def test_header_mapping_distinguishes_renamed_dropped_and_recurring_extra_columns(
    spark,
):
    base_headers = ["creName", "Due <7d", "Calls", "Contacts", "FreshBookings"]
    tables = [
        *[(base_headers, ["Ana", "5", "80", "30", "5"])] * 3,
        (
            ["creName", "Due <7d", "CALLS", "Contacts", "New Appts"],
            ["Ana", "5", "90", "30", "6"],
        ),
        (
            ["creName", "Calls", "Contacts", "Branch", "Due <7d"],
            ["Ana", "80", "30", "West", "5"],
        ),
        (["Spoken to", "Dialled", "Who", "FreshBookings"], ["28", "85", "Ana", "5"]),
    ]
    runs = [
        {
            "report_id": i,
            "kind": "booking",
            "report_date": date(2024, 1, i + 1),
            "headers": run_headers,
        }
        for i, (run_headers, _) in enumerate(tables)
    ]
    runs = frame(spark, "scraped_reports", runs)
    rows = [
        {"report_id": i, "row_pos": 0, "cells": cells}
        for i, (_, cells) in enumerate(tables)
    ]
    rows = frame(spark, "scraped_rows", rows)
    mapping = headers.infer_header_mapping(runs, rows)
    assert to_sorted_tuples(mapping, "report_id", "field", "status", "header") == [
        (3, "calls", "renamed", "CALLS"),
        (3, "fresh_bookings", "renamed", "New Appts"),
        (4, "fresh_bookings", "dropped", None),
        (5, "agent", "renamed", "Who"),
        (5, "calls", "renamed", "Dialled"),
        (5, "contacts", "renamed", "Spoken to"),
    ]
    assert (
        headers.restore_headers(runs, mapping).filter("report_id = 3").first().headers
        == base_headers
    )


def test_masked_headers_are_recovered_from_position_and_values(spark, sample_dir):
    runs, rows = read_scraped(spark, sample_dir)
    held_out = col("report_date") >= date(2024, 2, 5)
    masked_headers = transform(
        "headers", lambda header: when(held_out, md5(header)).otherwise(header)
    )
    masked_runs = runs.withColumns({"truth": col("headers"), "headers": masked_headers})
    restored = headers.restore_headers(
        masked_runs, headers.infer_header_mapping(masked_runs, rows)
    ).filter(held_out)
    known_headers = {
        "creName",
        "Calls",
        "Contacts",
        "Fresh Appt",
        "FreshBookings",
        "Cancel",
        "Re-Appt",
    }
    header_pairs = [
        pair for run in records(restored) for pair in zip(run["headers"], run["truth"])
    ]
    matches = [
        inferred == expected
        for inferred, expected in header_pairs
        if expected in known_headers
    ]
    assert len(matches) > 100
    assert sum(matches) >= 0.95 * len(matches)


def test_restoring_headers_only_changes_failed_dashboards(spark, data_dir):
    baseline = {
        row["report_id"]: row for row in records(run_kpi_dashboard(spark, data_dir))
    }
    restored = records(headers.run_restored_kpi_dashboard(spark, data_dir))
    assert len(restored) == len(baseline)
    assert any(row["restored"] for row in restored)
    for row in restored:
        before = baseline[row["report_id"]]
        assert (
            before["status"] in ("missing_column", "bad_page")
            if row.pop("restored")
            else row == before
        )


def test_restored_dashboard_computes_kpis_from_renamed_columns(spark, tmp_path):
    base_headers = ["creName", "Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"]
    headers_by_run = [base_headers] * 3 + [
        ["creName", "CALLS", "Contacts", "New Appts", "Cancel", "Re-Appt"]
    ]
    runs = [
        {
            "report_id": i,
            "report_date": date(2024, 1, i + 1),
            "data_avail": "7",
            "headers": run_headers,
        }
        for i, run_headers in enumerate(headers_by_run)
    ]
    table = [["Ana", "80", "30", "5", "1", "2"], ["Bo", "120", "20", "6", "0", "1"]]
    rows = [
        {"report_id": i, "row_pos": pos, "cells": cells}
        for i in range(4)
        for pos, cells in enumerate(table)
    ]
    data_dir = write_tables(tmp_path, scraped_reports=runs, scraped_rows=rows)
    restored = headers.run_restored_kpi_dashboard(spark, data_dir)
    kpis = (2, "7", 200, 100, 50, 25, 11, 1, 3)
    assert tuple(restored.filter("report_id = 3").first()) == (
        3,
        "ok",
        *kpis,
        ["calls", "fresh_bookings"],
    )
