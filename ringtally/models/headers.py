"""Schema matching for dashboard columns, so that reports keep working when the site renames a header."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_values,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    when,
)

from ringtally.functions.numbers import parse_metric
from ringtally.functions.text import as_text
from ringtally.layouts import (
    INSURANCE,
    LAYOUTS,
    get_layout_value,
    is_known_kind,
    scorecard_headers,
)
from ringtally.operators.calls import having
from ringtally.operators.dashboard import KPI_LABELS, kpi_dashboard
from ringtally.operators.joins import join_skew_safe
from ringtally.operators.scraped import (
    DASHBOARD_KEYS,
    has_header,
    build_typed_scorecard,
)
from ringtally.scratch import materialize
from ringtally.sources.tables import read_scraped

EVIDENCE_WEIGHTS = {"name_score": 0.35, "place_score": 0.25, "value_score": 0.40}
MIN_CONFIDENCE = 0.3

_DEFAULT_VALUE_SCORE = 0.25
# The fraction of a column's cells that are integers, and the fraction that contain a letter.
_TYPE_FEATURES = ("numeric", "worded")
# Two measures of a column's magnitude: the mean of log(1 + value), and its offset from the run's
# largest column, which is robust to low-volume days. Each maps to a floor on the standard deviation
# for low-variance columns.
_MAGNITUDE_FEATURES = {"level": 0.4, "below_largest": 0.2}


def _profile_columns(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per run and column, with its known `field`, value statistics and the run's `missing` fields.

    `place` is the position among columns of the same type, so a new text column doesn't shift the numeric ones.
    """
    numeric_value = parse_metric(col("cell")).cast("double")
    value_stats = (
        rows.select("report_id", posexplode("cells").alias("position", "cell"))
        .groupBy("report_id", "position")
        .agg(
            (count(numeric_value) / count("*")).alias("numeric"),
            (count_if(col("cell").rlike(r"\p{L}")) / count("*")).alias("worded"),
            avg(log1p(F.abs(numeric_value))).alias("level"),
        )
    )
    canonical_headers = scorecard_headers()
    expected_fields = get_layout_value(lambda layout: lit(list(layout.fields)))
    absent_fields = array(
        *(when(~has_header(header), name) for name, header in canonical_headers.items())
    )
    exploded_headers = posexplode_outer(transform("headers", as_text)).alias(
        "position", "header"
    )
    is_numeric = col("numeric") >= 0.5
    run_window = Window.partitionBy("report_id")
    return (
        runs.filter(is_known_kind())
        .withColumn("missing", array_intersect(expected_fields, absent_fields))
        .select("report_id", *DASHBOARD_KEYS, "missing", exploded_headers)
        .withColumn(
            "field",
            coalesce(
                *(
                    when(col("header") == text, name)
                    for name, text in canonical_headers.items()
                )
            ),
        )
        .join(value_stats, ["report_id", "position"], "left")
        .withColumn(
            "below_largest",
            F.max(when(is_numeric, col("level"))).over(run_window) - col("level"),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("report_id", is_numeric).orderBy("position")
            ),
        )
    )


def _name_similarity_score() -> Column:
    """Score the header's similarity, from 0 to 1, to the closest header that any layout uses for the field."""

    def normalize(text: Column) -> Column:
        return regexp_replace(lower(text), r"[^\p{L}\p{N}]", "")

    def similarity(alias: Column) -> Column:
        actual = normalize(col("header"))
        expected = normalize(alias)
        edit_similarity = 1 - levenshtein(actual, expected) / greatest(
            length(actual), length(expected)
        )
        return greatest(edit_similarity, when(actual.contains(expected), 0.8))

    field_headers = [
        *scorecard_headers().items(),
        *(("fresh_bookings", layout.bookings_header) for layout in LAYOUTS),
    ]
    aliases = array(
        "field", *(when(col("field") == name, text) for name, text in field_headers)
    )
    return array_max(transform(array_compact(aliases), similarity))


def _with_field_profile(
    candidates: DataFrame, known_columns: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add a struct of the field's value statistics per `keys`. `here` is the fraction of runs with it at this `place`."""
    field_keys = [*keys, "field"]
    stats = struct(
        *(
            avg(feature).alias(feature)
            for feature in (*_TYPE_FEATURES, *_MAGNITUDE_FEATURES)
        ),
        *(
            stddev_pop(feature).alias(f"{feature}_spread")
            for feature in _MAGNITUDE_FEATURES
        ),
    )
    profiles = known_columns.groupBy(*field_keys).agg(
        count("*").alias("runs"), stats.alias(output_col)
    )
    candidates = join_skew_safe(candidates, profiles, field_keys, "left")
    return (
        join_skew_safe(
            candidates,
            known_columns.groupBy(*field_keys, "place").count(),
            [*field_keys, "place"],
            "left",
        )
        .withColumn(
            output_col,
            col(output_col).withField("here", coalesce("count", lit(0)) / col("runs")),
        )
        .drop("runs", "count")
    )


def _generate_candidates(column_profiles: DataFrame) -> DataFrame:
    """Pair each unknown column of a run with each of the run's missing fields (at most six).

    A header that has ever co-occurred with a field on the dashboard is a separate column, so that pair is excluded.
    """
    header_keys = [*DASHBOARD_KEYS, "header"]
    unknown_columns = column_profiles.filter(col("field").isNull())
    candidates = unknown_columns.withColumn("field", explode("missing"))
    eligible_pairs = (
        candidates.groupBy(*header_keys, "field")
        .agg(count("*").alias("instead"))
        .join(unknown_columns.groupBy(*header_keys).count(), header_keys)
        .filter(col("instead") == col("count"))
    )
    return join_skew_safe(candidates, eligible_pairs, [*header_keys, "field"], "semi")


def _score_candidates(column_profiles: DataFrame) -> DataFrame:
    known_columns = having(column_profiles, "field")
    candidates = _with_field_profile(
        _with_field_profile(
            _generate_candidates(column_profiles), known_columns, DASHBOARD_KEYS, "own"
        ),
        known_columns,
        ["kind"],
        "network",
    )
    profile = coalesce("own", "network")
    type_similarity = 1 - greatest(
        *(F.abs(col(feature) - profile[feature]) for feature in _TYPE_FEATURES)
    )
    squared_distance = sum(
        (
            (col(feature) - profile[feature])
            / greatest(profile[f"{feature}_spread"], lit(min_stddev))
        )
        ** 2
        for feature, min_stddev in _MAGNITUDE_FEATURES.items()
    )
    magnitude_similarity = when(col("field") == "agent", 1.0).otherwise(
        coalesce(exp(-squared_distance / 8), lit(0.0))
    )
    scores = {
        "name_score": _name_similarity_score(),
        "place_score": coalesce(profile["here"], lit(0.0)),
        "value_score": coalesce(
            type_similarity * magnitude_similarity, lit(_DEFAULT_VALUE_SCORE)
        ),
    }
    confidence = sum(col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items())
    return (
        candidates.withColumns(
            {name: F.round(score, 4) for name, score in scores.items()}
        )
        .filter(
            type_similarity.isNull()
            | (type_similarity >= 0.5)
            | (col("name_score") == 1)
        )
        .withColumn("confidence", F.round(confidence, 4))
    )


def infer_header_mapping(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Map each field whose header is missing from a run to its new column ('renamed'), or mark it 'dropped'.

    Unknown columns are scored on name similarity, how often the field appeared at that position, and how
    well their values match the field's profile for the client. Clients without history fall back to the
    network-wide profile. Within a run, matching is greedy by confidence, and no column is used twice.
    """
    column_profiles = materialize(_profile_columns(runs, rows))
    match = struct("confidence", "field", "position", "header", *EVIDENCE_WEIGHTS)
    # The five other fields can take at most five of a field's candidates, so its top six suffice.
    candidate_rank = row_number().over(
        Window.partitionBy("report_id", "field").orderBy(match.desc())
    )
    top_candidates = (
        _score_candidates(column_profiles)
        .filter(col("confidence") >= MIN_CONFIDENCE)
        .withColumn("favourite", candidate_rank)
        .filter(col("favourite") <= len(scorecard_headers()))
        .groupBy("report_id")
        .agg(sort_array(collect_list(match), asc=False).alias("shortlist"))
    )

    def append_if_unmatched(acc: Column, candidate: Column) -> Column:
        has_conflict = array_contains(
            acc["field"], candidate["field"]
        ) | array_contains(acc["position"], candidate["position"])
        return when(has_conflict, acc).otherwise(concat(acc, array(candidate)))

    empty_matches = F.slice("shortlist", 1, 0)
    matches = top_candidates.select(
        "report_id", inline(aggregate("shortlist", empty_matches, append_if_unmatched))
    )
    missing_fields = column_profiles.select(
        "report_id", *DASHBOARD_KEYS, explode("missing").alias("field")
    ).distinct()
    status = (
        when(col("position").isNull(), "dropped").otherwise("renamed").alias("status")
    )
    return missing_fields.join(matches, ["report_id", "field"], "left").select(
        *missing_fields.columns,
        status,
        "header",
        "position",
        *EVIDENCE_WEIGHTS,
        "confidence",
    )


def restore_headers(runs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each run's renamed headers with the canonical ones, and list the affected fields in `restored`."""
    field_by_position = map_from_entries(
        collect_list(struct("position", "field"))
    ).alias("renamed")
    renamed = having(mapping, "position").groupBy("report_id").agg(field_by_position)

    def to_canonical_header(header: Column, position: Column) -> Column:
        field = try_element_at("renamed", position)
        return coalesce(
            *(
                when(field == name, canonical)
                for name, canonical in scorecard_headers().items()
            ),
            header,
        )

    restored = coalesce(sort_array(map_values("renamed")), array())
    joined = runs.join(renamed, "report_id", "left")
    return joined.withColumns(
        {"headers": transform("headers", to_canonical_header), "restored": restored}
    ).drop("renamed")


def run_renamed_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map renamed dashboard columns to known fields."""
    return infer_header_mapping(*read_scraped(spark, data_dir))


def run_restored_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs of every scraped insurance scorecard, restoring renamed headers to avoid missing values."""
    runs, rows = read_scraped(spark, data_dir)
    runs = runs.filter(col("kind") == INSURANCE.kind)
    runs = materialize(restore_headers(runs, infer_header_mapping(runs, rows)))
    return kpi_dashboard(runs, build_typed_scorecard(runs, rows)).select(
        "report_id", "status", *KPI_LABELS, "restored"
    )
