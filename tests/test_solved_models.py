"""Compare models that have a unique solution against dense brute-force reference implementations."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from ringtally.models import solving
from ringtally.models.adjusted_rates import adjusted_contact_rate
from ringtally.models.lead_flow import agent_handoff_rank, eventual_contact_probability
from ringtally.models.strength import agent_strength_ratings
from ringtally.sources.tables import read_tables
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    fetch_sql_rows,
    write_tables,
)


def handoff_ranks(data_dir):
    query = """SELECT DISTINCT client, interaction_id, moment, agent_key
                 FROM lead_calls WHERE agent NOT NULL ORDER BY ALL"""
    for (client,), rows in group_rows(
        fetch_sql_rows(data_dir, query), "client"
    ).items():
        agents = sorted({row["agent_key"] for row in rows})
        handoffs, n = np.zeros((len(agents), len(agents)), int), len(agents)
        for prev, curr in pairwise(rows):
            if (
                prev["interaction_id"] == curr["interaction_id"]
                and prev["agent_key"] != curr["agent_key"]
            ):
                handoffs[
                    agents.index(prev["agent_key"]), agents.index(curr["agent_key"])
                ] += 1
        transition_matrix = np.array(
            [row / row.sum() if row.any() else np.full(n, 1 / n) for row in handoffs]
        )
        scores = np.linalg.solve(
            np.identity(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
        )
        for agent, given, received, score in zip(
            agents, handoffs.sum(1).tolist(), handoffs.sum(0).tolist(), scores
        ):
            yield {
                "client": client,
                "agent_key": agent,
                "given": given,
                "received": received,
                "score": score,
            }


def eventual_contacts(data_dir):
    query = """FROM lead_calls WHERE disposition_id NOT NULL AND coalesce(moment < first_contact_at, true)
                ORDER BY moment, disposition_id"""
    for (client,), rows in group_rows(
        fetch_sql_rows(data_dir, query), "client"
    ).items():
        counts, transitions = Counter(row["disposition_id"] for row in rows), Counter()
        for history in group_rows(rows, "interaction_id").values():
            final_state = "success" if history[0]["first_contact_at"] else "failure"
            transitions.update(
                pairwise([*(row["disposition_id"] for row in history), final_state])
            )
        shares = np.array(
            [
                [transitions[src, dst] / counts[src] for dst in [*counts, "success"]]
                for src in counts
            ]
        )
        probabilities = np.linalg.solve(
            np.identity(len(counts)) - shares[:, :-1], shares[:, -1]
        )
        for code, direct_share, probability in zip(
            counts, shares[:, -1], probabilities
        ):
            metrics = {
                "misses": counts[code],
                "direct_share": direct_share,
                "probability": probability,
            }
            yield {"client": client, "disposition_id": code, **metrics}


def adjusted_rates(data_dir):
    for (client,), rows in group_rows(
        fetch_sql_rows(data_dir, "FROM lead_calls WHERE agent NOT NULL"), "client"
    ).items():
        terms = [
            [
                (factor, row[factor])
                for factor in ("agent_key", "call_hour", "interaction_id")
            ]
            for row in rows
        ]
        term_index = {
            term: i
            for i, term in enumerate(
                {term for call_terms in terms for term in call_terms}
            )
        }
        base_rate = np.mean([row["is_contact"] for row in rows])
        normal_matrix = 5 * np.identity(len(term_index))
        rhs = np.zeros(len(term_index))
        for row, call_terms in zip(rows, terms):
            indices = [term_index[term] for term in call_terms]
            normal_matrix[np.ix_(indices, indices)] += 1
            rhs[indices] += row["is_contact"] - base_rate
        effects = np.linalg.solve(normal_matrix, rhs)
        for (agent,), calls in group_rows(rows, "agent_key").items():
            counts = {
                "calls": len(calls),
                "contacts": sum(call["is_contact"] for call in calls),
            }
            rate = base_rate + effects[term_index["agent_key", agent]]
            yield {
                "client": client,
                "agent_key": agent,
                **counts,
                "adjusted_rate": rate,
            }


def strengths(data_dir):
    query = "SELECT client, kind, report_id, agent_key, sum(fresh_bookings) AS bookings FROM booked_rows GROUP BY ALL"
    for (client, kind), rows in group_rows(
        fetch_sql_rows(data_dir, query), "client", "kind"
    ).items():
        reports = Counter(row["agent_key"] for row in rows)
        agents = list(reports)
        games = np.zeros((len(agents), len(agents)))
        wins = np.full(len(agents), 2.0)
        for report_rows in group_rows(rows, "report_id").values():
            for row, opponent in permutations(report_rows, 2):
                i = agents.index(row["agent_key"])
                outcome = np.sign(int(row["bookings"] - opponent["bookings"]))
                games[i, agents.index(opponent["agent_key"])] += 1 / (
                    len(report_rows) - 1
                )
                wins[i] += (1 + outcome) / 2 / (len(report_rows) - 1)
        strength = np.ones(len(agents))
        for _ in range(3_000):
            strength = wins / (
                (games / np.add.outer(strength, strength)).sum(1) + 4 / (strength + 1)
            )
        for agent, value in zip(agents, strength):
            yield {
                "client": client,
                "kind": kind,
                "agent_key": agent,
                "reports": reports[agent],
                "strength": value,
            }


MODELS = {
    "handoffs": (agent_handoff_rank, ["calls"], handoff_ranks),
    "eventual contact": (eventual_contact_probability, ["calls"], eventual_contacts),
    "adjusted rates": (adjusted_contact_rate, ["calls"], adjusted_rates),
    "strength": (
        agent_strength_ratings,
        ["scraped_reports", "scraped_rows"],
        strengths,
    ),
}


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write tables for three clients whose systems of equations differ in size."""
    rng = Random(3)
    clients = ["Large"] * 60 + ["Medium"] * 40 + ["Small"] * 3
    calls = [
        {
            "client": client,
            "agent": rng.choice("abcd"),
            "interaction_id": rng.randrange(14),
        }
        | {"call_time": f"{rng.randrange(9, 12)}:{rng.randrange(60)}:0"}
        | {"disposition_id": rng.randrange(6, 10)}
        | {"primary_disposition": rng.choice(["Contacts", "", "", "", ""])}
        for client in clients
    ]
    reports = [
        {"report_id": i, "client": client, "report_date": date(2024, 1, i + 1)}
        | {"headers": ["creName", "Fresh Appt"]}
        for i, client in enumerate(clients[::10])
    ]
    skills = dict(zip("abcde", range(2, 7)))
    rows = [
        {
            "report_id": report["report_id"],
            "row_pos": row_pos,
            "cells": [agent, str(rng.randrange(skills[agent]))],
        }
        for report in reports
        for row_pos, agent in enumerate(rng.sample("abcde", rng.choice([1, 3, 4, 5])))
    ]
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        calls=calls,
        scraped_reports=reports,
        scraped_rows=rows,
    )


@pytest.fixture(scope="module")
def solved(spark, data_dir):
    with ThreadPoolExecutor(len(MODELS)) as pool:
        yield {
            model: pool.submit(solve, *read_tables(spark, data_dir, *tables))
            for model, (solve, tables, _) in MODELS.items()
        }


@pytest.mark.parametrize("model", MODELS)
def test_solution_matches_brute_force(solved, data_dir, model):
    *_, brute_force = MODELS[model]
    tolerance = 2e-3 if model in ("strength", "adjusted rates") else 1e-7
    assert_same_rows(solved[model].result(), list(brute_force(data_dir)), tolerance)


@pytest.mark.parametrize(
    ("model", "tolerance"), [("adjusted rates", 1e-7), ("strength", 1e-5)]
)
def test_solution_meets_tighter_tolerance(spark, uneven_dir, model, tolerance):
    solve, tables, brute_force = MODELS[model]
    solution_df = solve(
        *read_tables(spark, uneven_dir, *tables), tolerance=tolerance / 2
    )
    assert_same_rows(solution_df, list(brute_force(uneven_dir)), tolerance)


def test_adjusted_rates_below_one_percent_meet_tolerance(spark, tmp_path):
    rng = Random(5)
    calls = [
        {"agent": rng.choice("abcdef"), "interaction_id": rng.randrange(300)}
        | {
            "call_time": f"{rng.randrange(9, 17)}:0:0",
            "primary_disposition": "Contacts" * (i < 4),
        }
        for i in range(4_000)
    ]
    data_dir = write_tables(tmp_path, calls=calls)
    rates_df = adjusted_contact_rate(*read_tables(spark, data_dir, "calls"))
    assert_same_rows(rates_df, list(adjusted_rates(data_dir)), 2e-3)


def test_contact_probability_is_exact_for_long_chain_with_near_absorbing_state(
    spark, tmp_path
):
    codes = [*range(1, 1_001), *[0] * 10_000, None]
    calls = [
        {
            "interaction_id": 1,
            "call_time": f"{secs // 3_600}:{secs // 60 % 60}:{secs % 60}",
            "disposition_id": code,
        }
        | {"primary_disposition": "Contacts" * (code is None)}
        for secs, code in enumerate(codes)
    ]
    result_df = eventual_contact_probability(
        *read_tables(spark, write_tables(tmp_path, calls=calls), "calls")
    )
    assert [row.probability for row in result_df.collect()] == pytest.approx(
        [1.0] * 1_001
    )


def test_exceeding_max_iterations_raises_convergence_error():
    with pytest.raises(solving.ConvergenceError):
        list(solving.passes("a test", most=3))


def test_large_flow_graph_is_solved_without_dense_matrix(spark):
    chain_df = spark.range(1_500).selectExpr(
        "'North' AS client", "id AS node", "id AS source", "id + 1 AS target"
    )
    actual = solving.solve_flows(
        chain_df,
        chain_df.filter("target < 1500").selectExpr("*", "1D AS share"),
        damping=0.5,
    )
    assert_same_rows(
        actual,
        [
            {"client": "North", "node": node, "value": 2 - 0.5**node}
            for node in range(1_500)
        ],
        1e-8,
    )
