"""Parse tab-separated call log dumps from clients without a database connection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from ringtally.functions.numbers import parse_integer
from ringtally.sources.tables import CALL_DETAIL_FIELDS

DUMP_FIELDS = {"call_id": "bigint", **CALL_DETAIL_FIELDS}
NULL_FIELD = "\\N"


def _parse_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    if data_type == "date":
        return when(
            text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    return parse_integer(text, data_type)


def parse_call_dump(lines: DataFrame) -> DataFrame:
    """Add a `status` and the nine typed fields to every dump line. The fields are null unless the status is 'ok'.

    The other statuses, in order of precedence, are 'blank', 'header', 'field_count',
    'bad_number' and 'bad_date'. The dump format has no quoting, escaping or trimming.
    """
    raw_fields = {
        name: nullif(get("fields", i), lit(NULL_FIELD))
        for i, name in enumerate(DUMP_FIELDS)
    }

    def is_malformed(name: str) -> Column:
        return raw_fields[name].isNotNull() & col(name).isNull()

    status = (
        when(col("line") == "", "blank")
        .when(raw_fields["call_id"] == "call_id", "header")
        .when(size("fields") != len(DUMP_FIELDS), "field_count")
        .when(
            is_malformed("call_id")
            | is_malformed("interaction_id")
            | is_malformed("disposition_id"),
            "bad_number",
        )
        .when(is_malformed("call_date"), "bad_date")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", split("line", "\t"))
        .withColumns(
            {
                name: _parse_field(raw_fields[name], data_type)
                for name, data_type in DUMP_FIELDS.items()
            }
        )
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == "ok", col(name)) for name in DUMP_FIELDS}
        )
        .select(*lines.columns, "status", *DUMP_FIELDS)
    )
