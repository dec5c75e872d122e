"""Entity resolution for agents: link the spellings and logins that refer to the same person."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    left,
    lit,
    lower,
    max_by,
    md5,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from ringtally.functions.numbers import sum_columns
from ringtally.models.linking import (
    NAME,
    build_bucket_edges,
    build_edit_distance_edges,
    assign_name_clusters,
)
from ringtally.operators.calls import LEAD_KEYS, having
from ringtally.operators.joins import join_skew_safe, with_group_aggregates
from ringtally.operators.scraped import build_typed_scorecard
from ringtally.scratch import materialize
from ringtally.sources.tables import read_calls, read_tables

# Matches logins for a desk, a machine or several people rather than one person.
SHARED_LOGIN_PATTERN = r"(?iU)[0-9&/]|\b(?:desk|diall?er|queue|team|reception)\b"
# A login resolves to a person who owns at least this fraction, and this number, of the leads it called.
OWNED_SHARE, LEAST_OWNED = 0.8, 5

_GROUP_KEYS = ["client", "group"]
_SPELLING_KEYS = ["client", "agent"]
_SOURCE_COUNT_COLUMNS = ("call_rows", "assigned_leads", "dashboard_rows")
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def cluster_agent_names(calls: DataFrame) -> DataFrame:
    """Map each agent spelling in the call log to `canonical_agent`, the most frequent spelling in its cluster.

    Spellings share a cluster if they differ only in case and spaces, or by a chain of single-character edits.
    """
    normalized_name = trim(regexp_replace(lower("agent"), " +", " "))
    spellings = (
        calls.groupBy("client", "agent")
        .agg(count("*").alias("calls"))
        .withColumn("name", normalized_name)
    )
    spellings = materialize(spellings).filter(col("name") != "")
    clustered = assign_name_clusters(
        spellings, build_edit_distance_edges(spellings.select(*NAME).distinct())
    )
    return with_group_aggregates(
        clustered,
        _GROUP_KEYS,
        F.min(struct(-col("calls"), "agent"))["agent"].alias("canonical_agent"),
        count("*").alias("spellings"),
        F.sum("calls").alias("cluster_calls"),
    ).drop("name", "group")


def _normalize_name(agent: Column) -> Column:
    """Lowercase a name and strip accents, punctuation and any quoted nickname."""
    unaccented = translate(lower(agent), _ACCENTED + "'’", _UNACCENTED)
    return trim(
        regexp_replace(unaccented, r'(?:(?<=\s)"[^"]*"|[^\p{L}\p{M}\p{N}])++', " ")
    )


def _words(col_name: str) -> Column:
    return sort_array(split(col_name, " "))


def _aggregate_spellings(
    calls: DataFrame, interactions: DataFrame, dashboard_agents: DataFrame
) -> DataFrame:
    """Return each distinct spelling with its row count per source, its normalised `name` and that name's `form`."""
    sources = zip(_SOURCE_COUNT_COLUMNS, (calls, interactions, dashboard_agents))
    mentions = (
        df.select("client", "agent", lit(source).alias("source"))
        for source, df in sources
    )
    form = (
        when(col("agent").rlike(SHARED_LOGIN_PATTERN), "shared")
        .when(col("name").rlike(r"\A(?:\p{L} \S{2,}|\S{2,} \p{L})\z"), "initial")
        .otherwise("full")
    )
    spelling_counts = (
        reduce(DataFrame.union, mentions)
        .groupBy("client", "agent")
        .agg(
            count("*").alias("uses"),
            *(
                count_if(col("source") == source).alias(source)
                for source in _SOURCE_COUNT_COLUMNS
            ),
        )
    )
    normalized = materialize(
        spelling_counts.withColumn("name", _normalize_name(col("agent"))).withColumn(
            "form", form
        )
    )
    return normalized.filter(col("name") != "")


def _resolve_full_names(spellings: DataFrame, dashboard_agents: DataFrame) -> DataFrame:
    """Resolve each full-name spelling to a `person`, identified by the most frequent spelling in its cluster."""
    full_names = spellings.filter(col("form") == "full")
    names = full_names.select(*NAME).distinct()
    typo_edges = materialize(build_edit_distance_edges(names).distinct())
    report_names = (
        dashboard_agents.join(full_names, _SPELLING_KEYS)
        .select("report_id", *NAME)
        .distinct()
    )
    linked_names = report_names.withColumnRenamed("name", "linked")
    cooccurring_edges = typo_edges.join(report_names, NAME).join(
        linked_names, linked_names.columns, "semi"
    )
    reordered_edges = build_bucket_edges(names.withColumn("bucket", _words("name")))
    clustered = assign_name_clusters(
        full_names,
        typo_edges.join(cooccurring_edges, typo_edges.columns, "anti").unionByName(
            reordered_edges
        ),
    )
    canonical_spelling = F.min(
        struct((-col("uses")).alias("rarity"), "agent", "name")
    ).alias("person")
    return materialize(
        with_group_aggregates(clustered, _GROUP_KEYS, canonical_spelling).select(
            *_SPELLING_KEYS, "name", "person"
        )
    )


def _match_by_initial(people: DataFrame) -> DataFrame:
    """Generate abbreviations like 'f urban', with `by_initial` set when exactly one of the client's people matches."""
    tokens = split("name", " ")
    first = element_at(tokens, 1)
    last = element_at(tokens, -1)
    pairs = [
        (left(to_abbreviate, lit(1)), full_token)
        for to_abbreviate, full_token in ((first, last), (last, first))
    ]
    abbreviations = array(
        *(concat_ws(" ", *parts) for pair in pairs for parts in (pair, pair[::-1]))
    )
    return (
        people.filter(size(tokens) > 1)
        .select("client", explode(abbreviations).alias("name"), "person")
        .groupBy(*NAME)
        .agg(
            when(F.min("person") == F.max("person"), F.min("person")).alias(
                "by_initial"
            )
        )
    )


def _match_by_lead_overlap(
    logins: DataFrame, people: DataFrame, calls: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Set `by_leads` for each login to the person, if any, who owns nearly all of the leads it called."""
    called_leads = (
        join_skew_safe(having(calls, "interaction_id"), logins, _SPELLING_KEYS)
        .select("name", *LEAD_KEYS)
        .distinct()
    )
    owner_counts = (
        called_leads.join(interactions, LEAD_KEYS).groupBy(*NAME, "agent").count()
    )
    has_dominant_owner = F.max("count") >= greatest(
        OWNED_SHARE * F.sum("count"), lit(LEAST_OWNED)
    )
    return (
        owner_counts.join(people.drop("name"), _SPELLING_KEYS, "left")
        .groupBy(*NAME, "person")
        .agg(*sum_columns("count"))
        .groupBy(*NAME)
        .agg(when(has_dominant_owner, max_by("person", "count")).alias("by_leads"))
    )


def resolve_agent_identities(
    calls: DataFrame, interactions: DataFrame, runs: DataFrame, rows: DataFrame
) -> DataFrame:
    """Resolve every agent name in the call log, the assignments and the dashboards to a person.

    `link` describes how the name relates to the person's canonical name:

    - 'same_name': differs at most in case, spaces, accents, punctuation or a nickname;
    - 'reordered': has the same words in a different order;
    - 'misspelt': connected by single-character edits. Names that co-occur in a dashboard run are not treated as typos;
    - 'initial': abbreviated to an initial, and matches nobody else at the client;
    - 'lead_owner': a shared login or ambiguous initial that almost exclusively calls that person's leads;
    - 'shared_login' or 'unresolved': a shared login or ambiguous initial that matches no single person.
      Its spellings still share a `bare_name`.
    """
    scorecard = build_typed_scorecard(runs, rows).filter(
        coalesce("calls", "fresh_bookings").isNotNull()
    )
    dashboard_agents = materialize(scorecard.select("report_id", "client", "agent"))
    spellings = _aggregate_spellings(calls, interactions, dashboard_agents)
    people = _resolve_full_names(spellings, dashboard_agents)
    by_initial = when(col("form") == "initial", col("by_initial"))
    match_type = (
        when(col("name") == col("person.name"), "same_name")
        .when(_words("name") == _words("person.name"), "reordered")
        .when(col("person").isNotNull(), "misspelt")
        .when(by_initial.isNotNull(), "initial")
        .when(col("by_leads").isNotNull(), "lead_owner")
        .when(col("form") == "shared", "shared_login")
        .otherwise("unresolved")
    )
    person = coalesce("person", by_initial, "by_leads")
    return (
        spellings.join(people.drop("name"), _SPELLING_KEYS, "left")
        .join(_match_by_initial(people), NAME, "left")
        .join(
            _match_by_lead_overlap(
                spellings.filter(col("form") != "full"), people, calls, interactions
            ),
            NAME,
            "left",
        )
        .select(
            *(*_SPELLING_KEYS, col("name").alias("bare_name"), *_SOURCE_COUNT_COLUMNS),
            md5(concat("client", lit("\t"), person["name"])).alias("person_id"),
            person["agent"].alias("person_name"),
            match_type.alias("link"),
        )
    )


def run_agent_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the misspellings that split an agent's scorecard under one canonical name."""
    return cluster_agent_names(read_calls(spark, data_dir))


def run_agent_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve agent identities across the call log, assignments and dashboards."""
    tables = read_tables(
        spark, data_dir, "calls", "interactions", "scraped_reports", "scraped_rows"
    )
    return resolve_agent_identities(*tables)
