"""Agent contact rates adjusted for call hour and lead mix.

For each client, a call's outcome is modelled as the client's base contact rate plus agent, hour and
lead effects, fitted by ridge regression. A lead's effect has a closed form given the other effects,
so a single pass over blocks of leads accumulates sparse normal equations in agents and hours.
The size of the system depends on the number of agents, not on the number of calls.

The system is solved by conjugate gradients with a diagonal preconditioner. Every eigenvalue is at
least the penalty, so a residual norm of `penalty * error` bounds the error of each effect by `error`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    xxhash64,
)

from ringtally.functions.numbers import sum_columns
from ringtally.models.solving import MARGIN, dictionary_encode_columns, passes
from ringtally.operators.calls import (
    call_and_contact_aggregates,
    having,
    get_timed_calls,
)
from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import materialize
from ringtally.session import spread
from ringtally.sources.tables import read_calls

# Maps each factor column to the prefix of its term names.
_FACTORS = {"agent_key": "a", "call_hour": "h", "interaction_id": "l"}
_TOTALS = ("calls", "contacts", "calls_left", "contacts_left")
_EQUATION_SCHEMA = "client string, term string, other string, " + ", ".join(
    f"{name} double" for name in ("weight", *_TOTALS)
)
_CELLS_PER_BLOCK = 50_000
# Eliminating a lead couples all its agent and hour terms pairwise. Leads with more terms than this stay as unknowns.
_MAX_COUPLED_TERMS = 32
# Floor for the relative tolerance check: rates closer to 0 get the same absolute error bound as this rate.
_MIN_RATE = 1e-9

_SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sum_sparse_entries(size: int, *matrices: _SparseEntries) -> _SparseEntries:
    """Sum sparse square matrices in COO format, returning rows, columns and values in row-major order."""
    rows, columns, values = map(np.concatenate, zip(*matrices))
    flat_indices, inverse = np.unique(rows * size + columns, return_inverse=True)
    return *np.divmod(flat_indices, size), np.bincount(inverse, values)


def _within_group_pairs(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs with equal values in a sorted array, including both orderings and self-pairs."""
    starts = np.searchsorted(groups, groups)
    sizes = np.bincount(starts)[starts]
    left = np.repeat(np.arange(len(groups)), sizes)
    return left, np.arange(len(left)) + np.repeat(
        starts + sizes - np.cumsum(sizes), sizes
    )


def _build_block_equations(cells: pa.Table, penalty: float) -> pa.Table:
    """Compute one block's contribution to its client's normal equations: a `weight` per (`term`, `other`) pair.

    The block must contain every cell of its leads. Diagonal entries also carry each term's call and contact totals,
    both before and after lead elimination.
    """
    names, factors = dictionary_encode_columns(*(cells[factor] for factor in _FACTORS))
    (agent, hour, lead), size, calls = factors, len(names), cells["calls"].to_numpy()
    totals = {
        name: np.bincount(factors.ravel(), np.tile(cells[name].to_numpy(), 3))
        for name in ("calls", "contacts")
    }
    leads, terms, pair_calls = _sum_sparse_entries(
        size, (lead, agent, calls), (lead, hour, calls)
    )
    is_retained_lead = np.bincount(leads) > _MAX_COUPLED_TERMS
    retained_mask = is_retained_lead[lead]
    matrices = [
        (row, column, calls) for row in (agent, hour) for column in (agent, hour)
    ]
    matrices += [
        (lead[retained_mask], column[retained_mask], calls[retained_mask])
        for column in factors
    ]
    matrices += [
        (row[retained_mask], lead[retained_mask], calls[retained_mask])
        for row in (agent, hour)
    ]

    leads, terms, pair_calls = (
        values[~is_retained_lead[leads]] for values in (leads, terms, pair_calls)
    )
    multiplier = pair_calls / (totals["calls"][leads] + penalty)
    totals |= {
        f"{name}_left": total - np.bincount(terms, multiplier * total[leads], size)
        for name, total in totals.items()
    }
    left, right = _within_group_pairs(leads)
    term, other, weight = _sum_sparse_entries(
        size,
        *matrices,
        (terms[left], terms[right], -multiplier[left] * pair_calls[right]),
    )
    keys = {
        "client": pa.repeat(cells["client"][0], len(term)),
        "term": names.take(term),
        "other": names.take(other),
    }
    return pa.table(
        keys
        | {"weight": weight}
        | {name: totals[name][term] * (term == other) for name in _TOTALS}
    )


def _build_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Build the normal equations for all clients, hash-partitioning large clients into blocks by lead."""
    block_counts = cells.groupBy("client").agg(
        ceil(count("*") / _CELLS_PER_BLOCK).alias("blocks")
    )
    joined = join_skew_safe(
        cells, materialize(block_counts.filter(col("blocks") > 1)), ["client"], "left"
    )
    block_id = pmod(xxhash64("interaction_id"), coalesce("blocks", lit(1)))
    return (
        spread(
            joined.withColumn("block", block_id).drop("blocks"),
            "client",
            "block",
            size=cells.count(),
        )
        .withColumns(
            {factor: concat(lit(prefix), factor) for factor, prefix in _FACTORS.items()}
        )
        .groupBy("client", "block")
        .applyInArrow(
            lambda table: _build_block_equations(table, penalty), _EQUATION_SCHEMA
        )
        .groupBy("client", "term", "other")
        .agg(*sum_columns("weight", *_TOTALS))
    )


def _solve(equations: pa.Table, penalty: float, tolerance: float) -> pa.Table:
    """Solve one client's normal equations and return each agent's adjusted rate."""
    names, (term, other) = dictionary_encode_columns(
        equations["term"], equations["other"]
    )
    calls, contacts, calls_left, contacts_left = (
        np.bincount(term, equations[name].to_numpy()) for name in _TOTALS
    )
    agents = np.flatnonzero(pc.starts_with(names, _FACTORS["agent_key"]))
    weight = equations["weight"].to_numpy()
    base_rate = contacts[agents].sum() / calls[agents].sum()
    diagonal = np.bincount(term, weight * (term == other)) + penalty
    residual = contacts_left - base_rate * calls_left
    effect = np.zeros(len(names))
    direction = 0.0
    rho = 1.0
    for _ in passes("the adjusted contact rates"):
        rate = base_rate + effect[agents]
        if np.linalg.norm(residual) <= penalty * tolerance * MARGIN * max(
            np.abs(rate).min(), _MIN_RATE
        ):
            break
        preconditioned_residual = residual / diagonal
        rho, prev_rho = residual @ preconditioned_residual, rho
        direction = preconditioned_residual + rho / prev_rho * direction
        matvec = np.bincount(term, weight * direction[other]) + penalty * direction
        step_size = rho / (direction @ matvec)
        effect = effect + step_size * direction
        residual = residual - step_size * matvec
    return pa.table(
        {
            "client": pa.repeat(equations["client"][0], len(agents)),
            "agent_key": pc.utf8_slice_codeunits(names.take(agents), 1),
            "calls": calls[agents].astype(np.int64),
            "contacts": contacts[agents].astype(np.int64),
            "adjusted_rate": rate,
        }
    )


def _fit(cells: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    schema = "client string, agent_key string, calls bigint, contacts bigint, adjusted_rate double"
    by_client = spread(_build_equations(cells, penalty), "client").groupBy("client")
    return materialize(
        by_client.applyInArrow(lambda table: _solve(table, penalty, tolerance), schema)
    )


def adjusted_contact_rate(
    calls: DataFrame, penalty: float = 5.0, tolerance: float = 5e-3
) -> DataFrame:
    """Return each agent's calls, contacts and `adjusted_rate` (the client's base contact rate plus the agent effect).

    The relative error of each rate is guaranteed to be at most `tolerance`, and is usually much smaller.
    """
    timed_calls = get_timed_calls(having(calls, "agent", "interaction_id"))
    return _fit(
        materialize(
            timed_calls.groupBy("client", *_FACTORS).agg(*call_and_contact_aggregates())
        ),
        penalty,
        tolerance,
    )


def run_adjusted_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent contact rates adjusted for call hour and lead mix."""
    return adjusted_contact_rate(read_calls(spark, data_dir))
