"""Tests for ML models: holdout accuracy, absence of data leakage and determinism."""

import json
import statistics
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from ringtally.models import forecast, next_call, propensity, segments, targets
from ringtally.operators.calls import AGENT_KEYS, get_timed_calls
from ringtally.sources.tables import read_calls, read_scraped, read_tables
from tests.support.tables import (
    DEFAULT_DATE,
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    frame,
    group_rows,
    records,
    fetch_sql_rows,
    to_sorted_tuples,
)

CUTOFF = date(2024, 2, 5)


def metrics(output_dir) -> list[dict]:
    files = Path(output_dir, "metrics").glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_contact_propensity_beats_training_base_rate(spark, sample_dir, output_dir):
    scored = propensity.run_contact_propensity(spark, sample_dir, output_dir).toPandas()
    (training_stats,) = fetch_sql_rows(
        sample_dir,
        f"SELECT avg(is_contact::INT) AS share FROM timed WHERE call_date < '{CUTOFF}'",
    )

    def log_loss(probability):
        losses = -scored.contacts * np.log(probability) - (
            scored.calls - scored.contacts
        ) * np.log(1 - probability)
        return losses.sum() / scored.calls.sum()

    (saved_metrics,) = metrics(output_dir)
    assert saved_metrics["log_loss"] == pytest.approx(log_loss(scored.probability))
    assert saved_metrics["baseline_log_loss"] == pytest.approx(
        log_loss(training_stats["share"]), rel=1e-4
    )
    assert saved_metrics["log_loss"] < 0.95 * saved_metrics["baseline_log_loss"]


def test_contact_propensity_scores_every_call_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    calls = read_calls(spark, awkward_dir)
    scored = propensity.train_and_score_contact_model(
        calls, CUTOFF, str(tmp_path / "plain")
    )
    holdout_sql = f"""SELECT client, agent_key, interaction_id, call_date, call_hour, count(*) AS calls,
                       count(*) FILTER (is_contact) AS contacts FROM timed WHERE call_date >= '{CUTOFF}' GROUP BY ALL"""
    assert_same_rows(
        scored.drop("probability"), fetch_sql_rows(awkward_dir, holdout_sql)
    )
    assert all(
        0 < probability < 1
        for (probability,) in to_sorted_tuples(scored, "probability")
    )

    outcome_cols = ("primary_disposition", "disposition_id", "dial_status")
    masked_calls = calls.withColumns(
        {name: when(col("call_date") < CUTOFF, col(name)) for name in outcome_cols}
    )
    rescored = propensity.train_and_score_contact_model(
        masked_calls.repartition(5), CUTOFF, str(tmp_path / "blinded")
    )
    assert_same_rows(rescored.drop("contacts"), scored.drop("contacts"))


@pytest.mark.parametrize(
    "history", [[], [{"call_time": "9:0:0", "primary_disposition": "Contacts"}] * 50]
)
def test_contact_propensity_is_never_zero_or_one_on_degenerate_history(
    spark, output_dir, history
):
    calls = frame(
        spark, "calls", [*history, {"call_time": "9:0:0", "call_date": CUTOFF}]
    )
    assert (
        0
        < propensity.train_and_score_contact_model(calls, CUTOFF, output_dir)
        .first()
        .probability
        < 1
    )


def test_next_call_slot_finds_best_slot_in_synthetic_data(spark, output_dir):
    tuesday = date(2024, 2, 6)
    stale_date = date(2024, 1, 2)
    rates = {
        ("Ana", tuesday, 9): 2,
        ("Ana", tuesday, 17): 4,
        ("Bo", tuesday, 9): 4,
        ("Bo", tuesday, 17): 7,
    }
    rates["Has Left", stale_date, 17] = 10
    calls = [
        {
            "agent": agent,
            "call_date": day,
            "call_time": f"{hour}:0:0",
            "interaction_id": 9,
        }
        | {
            "primary_disposition": (
                "Contacts" if attempt % 10 < contacts_per_ten else "NonContacts"
            )
        }
        for (agent, day, hour), contacts_per_ten in rates.items()
        for attempt in range(200)
    ]
    calls += [
        {
            "agent": "Ana",
            "call_date": tuesday,
            "call_time": "9:0:0",
            "interaction_id": 2,
        }
    ] * 6
    leads = [{"interaction_id": lead, "agent": "ANA"} for lead in (1, 2, 9)] + [
        {"interaction_id": 3, "client": "New"}
    ]
    leads = [lead | {"assigned_at": DEFAULT_TIMESTAMP} for lead in leads]
    slots = next_call.plan_next_call_slots(
        frame(spark, "calls", calls), frame(spark, "interactions", leads), output_dir
    )
    new_lead, attempted_lead, unstaffed_lead = records(slots.orderBy("interaction_id"))
    assert [
        new_lead[name]
        for name in ("agent_key", "weekday", "call_hour", "owner_call_hour")
    ] == ["bo", 2, 17, 17]
    assert new_lead["probability"] > new_lead["owner_probability"]
    assert new_lead["probability"] > attempted_lead["probability"]
    assert unstaffed_lead["agent_key"] is unstaffed_lead["probability"] is None
    assert unstaffed_lead["status"] == "no_staff"


def test_next_call_slot_covers_exactly_the_open_leads_within_capacity(
    spark, awkward_dir
):
    open_leads_sql = """SELECT client, interaction_id FROM interactions
                 ANTI JOIN (FROM keyed WHERE is_contact AND call_date NOT NULL) USING (client, interaction_id),
                 (SELECT max(call_date) AS today FROM calls)
                 WHERE assigned_at::DATE <= today AND coalesce(due_date >= today, true)"""
    capacity_sql = """SELECT client, agent_key, isodow(call_date) AS weekday, call_hour, count(*) / count(DISTINCT call_date)
                 FROM timed GROUP BY ALL"""
    slots = next_call.run_next_call_slot(spark, awkward_dir).toArrow()
    assert_same_rows(
        slots.select(["client", "interaction_id"]),
        fetch_sql_rows(awkward_dir, open_leads_sql),
    )
    capacity = {
        tuple(slot): calls
        for *slot, calls in map(dict.values, fetch_sql_rows(awkward_dir, capacity_sql))
    }
    booked = group_rows(
        [row for row in records(slots) if row["status"] == "booked"],
        *AGENT_KEYS,
        "weekday",
        "call_hour",
    )
    assert booked and all(
        len(leads) <= capacity[slot] for slot, leads in booked.items()
    )


def test_next_call_slot_prioritizes_by_due_date_and_flags_leads_over_capacity(
    spark, output_dir
):
    calls = [{"agent": "Ana", "call_time": "9:0:0"}] * 30
    calls += [
        {"agent": "Ana", "call_time": "17:0:0", "primary_disposition": "Contacts"}
    ] * 50
    leads = [
        {
            "interaction_id": n,
            "assigned_at": DEFAULT_TIMESTAMP,
            "due_date": DEFAULT_DATE + timedelta(n),
        }
        for n in range(-5, 90)
    ]
    slots = next_call.plan_next_call_slots(
        frame(spark, "calls", calls), frame(spark, "interactions", leads), output_dir
    )
    expected = (
        [("booked", 17)] * 50 + [("booked", 9)] * 30 + [("no_capacity", None)] * 10
    )
    assert to_sorted_tuples(slots, "interaction_id", "status", "call_hour") == [
        (n, *slot) for n, slot in enumerate(expected)
    ]


def test_recommended_slots_have_higher_holdout_contact_rate(
    spark, sample_dir, output_dir
):
    calls, interactions = read_tables(spark, sample_dir, "calls", "interactions")
    slots = next_call.plan_next_call_slots(
        calls.where(col("call_date") < CUTOFF), interactions, output_dir
    )
    holdout_calls = get_timed_calls(calls.where(col("call_date") >= CUTOFF))
    contact_rate = avg(col("is_contact").cast("int"))
    matched_calls = holdout_calls.join(
        slots, ["client", "agent_key", "call_hour"], "semi"
    )
    assert (
        matched_calls.agg(contact_rate).first()[0]
        > 1.3 * holdout_calls.agg(contact_rate).first()[0]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, output_dir):
    result = forecast.run_call_volume_forecast(spark, sample_dir, output_dir).toPandas()
    residuals = result[["forecast_calls", "naive_calls"]].sub(
        result.actual_calls, axis=0
    )
    squared_errors = (residuals**2).groupby(result.client).sum()
    ratios = squared_errors.forecast_calls / squared_errors.naive_calls
    assert statistics.median(ratios) < 0.8
    assert {
        row["client"]: row["error_ratio"] for row in metrics(output_dir)
    } == pytest.approx(ratios.to_dict())


def test_forecast_covers_full_week_without_data_leakage(spark, awkward_dir):
    calls = read_calls(spark, awkward_dir)
    result = forecast.forecast_call_volume(calls, CUTOFF)
    hourly_sql = f"""
        SELECT c.client, DATE '{CUTOFF}' + d::INT AS forecast_date, h::INT AS call_hour,
               count(*) FILTER (call_date = DATE '{CUTOFF}' + d::INT) AS actual_calls,
               count(*) FILTER (call_date = DATE '{CUTOFF}' + d::INT - 7) AS naive_calls
        FROM (SELECT DISTINCT client FROM timed WHERE call_date < '{CUTOFF}') c
        CROSS JOIN range(7) days(d) CROSS JOIN range(24) hours(h)
        LEFT JOIN timed t ON t.client = c.client AND t.call_hour = h GROUP BY c.client, d, h"""
    assert_same_rows(
        result.drop("forecast_calls"), fetch_sql_rows(awkward_dir, hourly_sql)
    )
    train_only_result = forecast.forecast_call_volume(
        calls.where(col("call_date") < CUTOFF).repartition(5), CUTOFF
    )
    assert_same_rows(
        train_only_result.drop("actual_calls"), result.drop("actual_calls")
    )


def test_forecast_falls_back_to_daily_mean_with_under_a_week_of_history(spark):
    calls = [
        {"call_date": CUTOFF - timedelta(days), "call_time": "9:0:0"}
        for days in (1, 2, 2, 2)
    ]
    forecast_9am = forecast.forecast_call_volume(
        frame(spark, "calls", calls), CUTOFF
    ).where("call_hour = 9")
    assert [
        calls
        for _, calls in to_sorted_tuples(
            forecast_9am, "forecast_date", "forecast_calls"
        )
    ] == [2, 2, 2, 2, 2, 3, 1]


def test_expected_bookings_beat_global_rate_baseline(spark, sample_dir, output_dir):
    scored = targets.run_expected_bookings(spark, sample_dir, output_dir).toPandas()
    (training_stats,) = fetch_sql_rows(
        sample_dir,
        f"""SELECT sum(fresh_bookings) / sum(contacts) AS rate FROM typed_rows
            WHERE is_latest AND contacts >= 0 AND fresh_bookings >= 0 AND report_date < '{CUTOFF}'""",
    )
    (saved_metrics,) = metrics(output_dir)
    assert saved_metrics["squared_error"] == pytest.approx(
        ((scored.expected_bookings - scored.bookings) ** 2).sum()
    )
    baseline = scored.contacts * training_stats["rate"]
    assert saved_metrics["baseline_squared_error"] == pytest.approx(
        ((baseline - scored.bookings) ** 2).sum()
    )
    assert (
        saved_metrics["squared_error"] < 0.6 * saved_metrics["baseline_squared_error"]
    )


def test_expected_bookings_cover_all_holdout_rows_and_are_deterministic(
    spark, awkward_dir, tmp_path
):
    runs, rows = read_scraped(spark, awkward_dir)
    scored = targets.expected_bookings(runs, rows, CUTOFF, str(tmp_path / "first"))
    holdout_sql = f"""SELECT report_id, row_pos, contacts, fresh_bookings AS bookings FROM typed_rows
                 WHERE is_latest AND contacts >= 0 AND fresh_bookings >= 0 AND report_date >= '{CUTOFF}'"""
    assert_same_rows(
        scored.where("expected_bookings >= 0").drop("expected_bookings"),
        fetch_sql_rows(awkward_dir, holdout_sql),
    )
    assert_same_rows(
        targets.expected_bookings(
            runs, rows.repartition(5), CUTOFF, str(tmp_path / "second")
        ),
        scored,
    )


def test_expected_bookings_have_no_label_leakage(spark, tmp_path):
    def predict_bookings(holdout_bookings):
        days = [CUTOFF - timedelta(1), CUTOFF]
        headers = ["creName", "Contacts", "Fresh Appt"]
        runs = [
            {"report_id": report_id, "report_date": day, "headers": headers}
            for report_id, day in enumerate(days)
        ]
        report_cells = [["Ana", "40", "4"], ["Ana", "40", str(holdout_bookings)]]
        rows = [
            {"report_id": report_id, "row_pos": 0, "cells": cells}
            for report_id, cells in enumerate(report_cells)
        ]
        scraped = frame(spark, "scraped_reports", runs), frame(
            spark, "scraped_rows", rows
        )
        return (
            targets.expected_bookings(
                *scraped, CUTOFF, f"{tmp_path}/{holdout_bookings}"
            )
            .first()
            .expected_bookings
        )

    assert predict_bookings(0) == predict_bookings(40) == pytest.approx(4)


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    calls = read_calls(spark, sample_dir)
    result = segments.segment_agents(calls)
    assert_same_rows(segments.segment_agents(calls.repartition(5)), result)
    agents = result.toPandas()
    features = agents[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(agents.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.calls_per_day.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == agents.segment).mean() >= 0.98
    assert (
        squared_distances[range(len(agents)), agents.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    features_sql = """
        SELECT client, agent_key, avg(calls) AS calls_per_day, sum(contacts) / sum(calls) AS contact_share,
               avg(start) AS mean_start, avg(span) AS mean_span
        FROM (SELECT client, agent_key, count(*) AS calls, count(*) FILTER (is_contact) AS contacts,
                     min(call_second) AS start, max(call_second) - start AS span
              FROM timed WHERE agent NOT NULL GROUP BY client, agent_key, call_date)
        GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(
        segments.run_agent_segments(spark, awkward_dir).drop("segment"),
        fetch_sql_rows(awkward_dir, features_sql),
    )


@pytest.mark.parametrize("agents", ["a", "abc"])
def test_agents_with_identical_features_share_one_segment(spark, agents):
    weekdays = [date(2024, 1, day) for day in range(1, 6)]
    calls = [
        {"agent": agent, "call_date": day, "call_time": "9:0:0"}
        for agent in agents
        for day in weekdays
    ]
    assert to_sorted_tuples(
        segments.segment_agents(frame(spark, "calls", calls)), "segment"
    ) == [(0,)] * len(agents)
