"""Incrementally scan every version of every text for secrets, using a ledger to avoid rescanning.

A text (*blob*) is identified by its SHA-256, and a rule by a digest of its definition (*version*). The ledger is an
append-only Parquet table that records which rule versions have scanned a blob and where they matched. It stores
offsets, never the secrets themselves. Each row is self-contained, so interrupted or duplicate appends are safe.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    flatten,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ringtally import filesystem
from ringtally.llm.arrays import let, prefix_sums
from ringtally.llm.corpus import row_struct, sanitised_text
from ringtally.llm.skew import salted_left_join
from ringtally.scratch import materialize

_MATCHES_TYPE = "array<struct<rule_version: string, start: int, end: int>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, matches {_MATCHES_TYPE}"
# Join key for a row: its content hash, plus a hash of its key columns to distinguish rows with the same content.
_LEDGER_KEY = ["blob", "holder"]


@dataclass(frozen=True)
class Rule:
    """A detection rule: the leftmost non-overlapping matches of a Java regex, except those whose `group` is too short.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus PEM private keys, JSON web tokens and credentials embedded in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}+:[^\s/@]{6,128}+@"),
)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return a rule's match spans. Spark exposes no offsets, so use prefix sums of the match and gap lengths."""
    pattern = lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(lit(rule.version), end - length(match), end),
        )
        values = regexp_extract_all(text, pattern, rule.group)
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.shortest, span),
        )
        return when(
            size(matches) > 0, F.filter(valid_spans, isnotnull).cast(_MATCHES_TYPE)
        )

    return let(regexp_extract_all(text, pattern, 0), compute_spans)


def _ledger_key_columns(keys: Sequence[str]) -> list[Column]:
    return [
        unhex(sha2(sanitised_text(), 256)).alias("blob"),
        xxhash64(*keys).alias("holder"),
    ]


@dataclass(frozen=True)
class Ledger:
    """The scan history stored at `path`, interpreted using the current `rules`. The path need not exist yet."""

    spark: SparkSession
    path: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: `blob`, the `rule_versions` that were applied and their `matches`."""
        if not filesystem.exists(self.spark, self.path):
            return (
                self.spark.range(0)
                .select(lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _unseen(self, ledger_keys: DataFrame) -> DataFrame:
        """Return blobs not yet scanned by every current rule, each with its pending `rule_versions` and one `holder`."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        blobs = (
            ledger_keys.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
        )
        pending_versions = coalesce(
            array_except(self._versions(), "seen"), self._versions()
        )
        return blobs.select(
            *_LEDGER_KEY, pending_versions.alias("rule_versions")
        ).filter(size("rule_versions") > 0)

    def scan_unseen(self, ledger_keys: DataFrame, texts: DataFrame) -> None:
        """Scan and record new (blob, rule version) pairs. `texts` must have the ledger key columns and `text`.

        Text is fetched for only one `holder` per blob, so heavily duplicated blobs cost no more to scan than others.
        """
        pending_blobs = materialize(self._unseen(ledger_keys))
        if pending_blobs.isEmpty():
            return
        pending_versions = col("rule_versions")
        text = col("text")
        matches_by_rule = array(
            *(
                when(
                    array_contains(pending_versions, rule.version),
                    _find_matches(text, rule),
                )
                for rule in self.rules
            )
        )
        matches = flatten(F.filter(matches_by_rule, isnotnull)).alias("matches")
        texts.join(pending_blobs, _LEDGER_KEY).select(
            "blob", pending_versions, matches
        ).distinct().write.mode("append").parquet(self.path)

    def findings(self) -> DataFrame:
        """Return the blobs matched by the current rules, with `findings` sorted by start offset, then rule order."""
        kinds = lit([rule.kind for rule in self.rules])

        def to_sort_key(match: Column) -> Column:
            rule_position = array_position(self._versions(), match.rule_version)
            return struct(
                match.start.alias("start"),
                rule_position.alias("rule"),
                match.end.alias("end"),
            )

        matches_by_blob = self.entries().filter(size("matches") > 0).groupBy("blob")
        spans = array_distinct(transform(flatten(collect_set("matches")), to_sort_key))
        current_spans = sort_array(F.filter(spans, lambda span: span.rule > 0))
        labelled_spans = transform(
            current_spans,
            lambda span: struct(kinds[span.rule - 1], span.start, span.end),
        )
        return matches_by_blob.agg(
            labelled_spans.cast(_FINDINGS_TYPE).alias("findings")
        )


def _scan(docs: DataFrame, ledger: Ledger, keys: Sequence[str]) -> DataFrame:
    """Update the ledger and return each row's `keys` struct, ledger key and `findings` (null if there are none)."""
    ledger_keys = materialize(
        docs.select(struct(*keys).alias("keys"), *_ledger_key_columns(keys))
    )
    ledger.scan_unseen(
        ledger_keys,
        docs.select(*_ledger_key_columns(keys), sanitised_text().alias("text")),
    )
    return salted_left_join(ledger_keys, ledger.findings(), "blob", spread_by="holder")


def find_secrets(
    docs: DataFrame, ledger: Ledger, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keys`, such as a path and a revision, with the `findings` in its full `text`.

    A finding has its rule's `kind` and the `start` and `end` of the full match, as zero-based code point offsets with
    an exclusive end. Findings of different kinds may overlap. Null and empty texts get an empty array. Each input row
    produces one output row, including duplicates and rows with null keys; other columns are ignored.
    """
    findings = coalesce("findings", array().cast(_FINDINGS_TYPE))
    return _scan(docs, ledger, keys).select("keys.*", findings.alias("findings"))


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Replace each span covered by findings with a single mask, merging overlapping findings.

    With starts and ends sorted independently, gaps occur exactly where an end is at or before the next start.
    Gaps are sliced from UTF-32, whose fixed width allows seeking to an offset without scanning the preceding text.
    """
    gap_starts = array_prepend(sort_array(findings["end"]), 0)
    gap_ends = array_append(sort_array(findings["start"]), length(text))
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def extract_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(byte_order_mark, gap_bytes), "UTF-32")
            )

        return zip_with(gap_starts, gap_ends, extract_gap)

    return array_join(let(encode(text, "UTF-32"), extract_gaps), mask)


def redact_secrets(
    docs: DataFrame,
    ledger: Ledger,
    mask: str = "[REDACTED]",
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Replace the secrets detected by `find_secrets` with `mask`, preserving all rows and columns.

    Any `derived` columns present in `docs`, such as a length, are recomputed from the redacted text. Rows without
    findings, including those with null or empty text, are unchanged.
    """
    findings_df = (
        _scan(docs, ledger, ["doc_id"])
        .filter(size("findings") > 0)
        .select(*_LEDGER_KEY, "findings")
        .distinct()
    )
    joined = docs.select(row_struct(), *_ledger_key_columns(["doc_id"])).join(
        materialize(findings_df), _LEDGER_KEY, "left"
    )

    def update_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        for name in set(derived or ()) & set(docs.columns):
            row = row.withField(
                name, derived[name](text).cast(docs.schema[name].dataType)
            )
        return row

    redacted_row = let(
        _mask_findings(make_valid_utf8("row.text"), col("findings"), mask), update_row
    )
    return joined.select(
        when(col("findings").isNull(), col("row")).otherwise(redacted_row).alias("row")
    ).select("row.*")
