"""Column expressions for labels, file names and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    format_string,
    left,
    lit,
    lower,
    ltrim,
    regexp_replace,
    transform,
    xxhash64,
)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def as_text(value: Column) -> Column:
    """Cast a value to a string for display in reports. Null becomes an empty string."""
    return coalesce(value.cast("string"), lit(""))


def dated_label(
    template: str, client: Column, date: Column, date_format: str
) -> Column:
    """Build a title by filling the two `%s` placeholders in `template` with the client, then the formatted date."""
    return format_string(template, client, F.date_format(date, date_format))


def file_name(*parts: Column | str) -> Column:
    """Build a portable file name that is unique to the given parts.

    Each part contributes a short, human-readable ASCII slug. The hash suffix covers the full
    parts, so it distinguishes names that differ only in case, accents or punctuation.
    """
    texts = array(*(concat_ws("", part) for part in parts))
    slugs = transform(
        texts, lambda text: left(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit(48))
    )
    # A leading underscore would hide the file from Hadoop, and a leading dash would look like a CLI option.
    return ltrim(concat_ws("_", slugs, lower(F.hex(xxhash64(texts)))), lit("_-"))


def fingerprint(*values: Column, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the values. Unlike Spark's built-in hash, it is sensitive to null positions."""
    return xxhash64(
        lit(seed), *(part for value in values for part in (value.isNull(), value))
    )
