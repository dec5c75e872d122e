"""The adjusted rates take one pass over the calls, however their leads are divided."""

from random import Random
from unittest.mock import patch

from ringtally.models import adjusted_rates
from tests.support.tables import assert_same_rows, write_tables
from tests.support.writes import count_parquet_writes
from tests.test_solved_models import adjusted_rates as brute_force


def test_aggregates_lead_blocks_and_skewed_lead_in_single_pass(spark, tmp_path):
    rng = Random(11)
    calls = [
        {
            "agent": "é" * rng.randrange(50),
            "interaction_id": rng.choice([0, rng.randrange(200)]),
        }
        | {
            "call_time": f"{rng.randrange(9, 17)}:0:0",
            "primary_disposition": rng.choice(["Contacts", "", ""]),
        }
        for _ in range(1_500)
    ]
    data_dir = write_tables(tmp_path, calls=calls)
    with patch.object(
        adjusted_rates, "_CELLS_PER_BLOCK", 200
    ), count_parquet_writes() as writes:
        rates_df = adjusted_rates.run_adjusted_contact_rate(spark, data_dir)
    assert writes.call_count <= 3
    assert_same_rows(rates_df, list(brute_force(data_dir)), 1e-4)
