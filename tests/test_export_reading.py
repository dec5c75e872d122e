"""Export data is not estimated as small enough to broadcast just because it spans few directories."""

import re

from ringtally.scratch import materialize
from ringtally.sources.exports import EXPORT_KEYS, export_nested_tables, read_exports
from tests.support.tables import get_physical_plan


def test_export_records_are_not_broadcast_in_metadata_join(spark, output_dir):
    export_metadata = spark.range(20_000).selectExpr(
        "DATE '2024-01-15' AS report_date", "md5(string(id)) AS export_name", "id"
    )
    tables = export_metadata.filter("id < 3").selectExpr(
        "*", "array('a') AS headers", "array(array('1')) AS table_rows"
    )
    export_nested_tables(tables, output_dir)
    records = read_exports(spark, output_dir).join(
        materialize(export_metadata), list(EXPORT_KEYS)
    )
    assert not re.search(
        "BroadcastHashJoin Inner BuildLeft", get_physical_plan(records)
    )
    assert records.count() == 6
