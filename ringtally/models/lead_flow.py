"""Lead flow models: PageRank over agent handoffs, and a Markov chain for the probability of eventual contact."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ringtally.analytics.attempts import (
    LEAD_DAY,
    compute_code_transitions,
    count_calls_by_step,
    lead_calls,
)
from ringtally.functions.numbers import sum_if, sum_columns
from ringtally.models.solving import solve_flows
from ringtally.operators.calls import LEAD_KEYS, having
from ringtally.operators.joins import join_skew_safe, with_group_aggregates
from ringtally.operators.sequences import with_lag_and_lead
from ringtally.scratch import materialize
from ringtally.session import spread
from ringtally.sources.tables import read_calls


def agent_handoff_rank(calls: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each agent's handoffs `given` and `received`, and their PageRank `score` within the client.

    A handoff is two consecutive calls on a lead by different agents. Dangling nodes (agents who give none)
    distribute their score uniformly. That only rescales the solution, so it is normalised at the end.
    """
    order_cols = ["moment", "agent_key"]
    # Deduplication and ordering within each lead and day share a single shuffle.
    agent_calls = lead_calls(having(calls, "agent")).select(*LEAD_DAY, *order_cols)
    distinct_calls = spread(agent_calls, *LEAD_DAY, size=calls.count()).distinct()
    edges = materialize(
        with_lag_and_lead(
            distinct_calls, LEAD_KEYS, col("call_date"), order_cols, ["agent_key"]
        )
        .withColumns(
            {
                "source": col("agent_key"),
                "target": coalesce("next.agent_key", "agent_key"),
            }
        )
        .groupBy("client", "source", "target")
        .agg(count_if(col("source") != col("target")).alias("handoffs"))
    )
    outgoing = struct(
        col("source").alias("node"),
        col("handoffs").alias("given"),
        lit(0).alias("received"),
    )
    incoming = struct(
        col("target").alias("node"),
        lit(0).alias("given"),
        col("handoffs").alias("received"),
    )
    endpoints = edges.select("client", inline(array(outgoing, incoming)))
    agents = endpoints.groupBy("client", "node").agg(*sum_columns("given", "received"))
    source_agents = agents.withColumnRenamed("node", "source")
    handoffs = join_skew_safe(
        edges.where(col("handoffs") > 0), source_agents, ["client", "source"]
    )
    weighted_edges = handoffs.withColumn("share", col("handoffs") / col("given"))
    raw_scores = solve_flows(agents, weighted_edges, damping)
    return (
        with_group_aggregates(raw_scores, ["client"], F.sum("value").alias("total"))
        .join(agents, ["client", "node"])
        .withColumns({"agent_key": col("node"), "score": col("value") / col("total")})
        .select("client", "agent_key", "given", "received", "score")
    )


def _get_pre_contact_attempts(calls: DataFrame) -> DataFrame:
    """Return the coded attempts before each lead's first contact, with `is_reached` set if it was ever contacted.

    The first contact time is repeated for each of the lead's days, so joining by day avoids skew from a catch-all lead.
    """
    timed_calls = lead_calls(calls)
    first_contact = col("first_contact")
    lead_days = (
        timed_calls.groupBy(*LEAD_DAY)
        .agg(F.min(when(col("is_contact"), col("moment"))).alias("first_contact"))
        .withColumn(
            "first_contact", F.min(first_contact).over(Window.partitionBy(*LEAD_KEYS))
        )
    )
    return (
        count_calls_by_step(timed_calls)
        .join(lead_days, LEAD_DAY)
        .where(first_contact.isNull() | (col("moment") < first_contact))
        .withColumn("is_reached", first_contact.isNotNull())
    )


def solve_chain(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve one client's Markov chain for the contact probabilities of each disposition code.

    `moves` holds `transitions` and `successes` per `from_code` and `to_code` (null for a terminal transition).
    """
    code_totals = moves.groupby("from_code")[["transitions", "successes"]].sum()
    failed_calls = code_totals["transitions"].to_numpy()
    non_terminal = moves.dropna(subset="to_code")
    coefficients = np.diag(failed_calls.astype(float))
    coefficients[
        tuple(
            code_totals.index.get_indexer(non_terminal[column])
            for column in ("from_code", "to_code")
        )
    ] -= non_terminal["transitions"]
    direct_share = code_totals["successes"].to_numpy() / failed_calls
    probabilities = {
        "direct_share": direct_share,
        "probability": np.linalg.solve(coefficients, code_totals["successes"]).clip(
            direct_share, 1
        ),
    }
    return pd.DataFrame(
        {
            "client": moves["client"].iloc[0],
            "disposition_id": code_totals.index,
            "misses": failed_calls,
            **probabilities,
        }
    )


def eventual_contact_probability(calls: DataFrame) -> DataFrame:
    """Compute, per failure code, the probability of contact on the next call (`direct_share`) and eventually.

    The codes are the states of a per-client absorbing Markov chain that ends in contact or abandonment.
    Spark aggregates the calls to transition counts, and each chain is then solved exactly. Its size
    depends on the number of CRM disposition codes, not on the number of calls.
    """
    is_success = col("to_code").isNull() & col("is_reached")
    transition_counts = (
        compute_code_transitions(_get_pre_contact_attempts(calls), "is_reached")
        .groupBy("client", "from_code", "to_code")
        .agg(
            *sum_columns("transitions"),
            sum_if(is_success, "transitions").alias("successes")
        )
    )
    schema = "client string, disposition_id int, misses bigint, direct_share double, probability double"
    return (
        spread(transition_counts, "client")
        .groupBy("client")
        .applyInPandas(solve_chain, schema)
    )


def run_agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by PageRank over the lead handoff graph."""
    return agent_handoff_rank(read_calls(spark, data_dir))


def run_eventual_contact_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventually reaching a lead after each failed call disposition."""
    return eventual_contact_probability(read_calls(spark, data_dir))
