"""Call outcome predicates. The call log stores each disposition as both a label and a code, which can disagree."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

# CRM disposition codes for unanswered calls, and CRM status labels.
NOT_REACHED_CODES = (6, 7, 8, 9, 10, 43)
CONTACT_LABEL = "Contacts"
NO_CONTACT_LABEL = "NonContacts"
INITIATED_STATUS = "initiated"


def status_equals(status: Column, expected: str) -> Column:
    """Return whether `status` equals `expected`, ignoring case but not whitespace. False for null."""
    return lower(status).eqNullSafe(expected.lower())


def flag_reached(code: Column, excluded: Sequence[int] = NOT_REACHED_CODES) -> Column:
    """Return whether a disposition code indicates an answered call. False for null."""
    return code.isNotNull() & ~code.isin(*excluded)


def is_contact() -> Column:
    """Return whether the call is labelled as a contact."""
    return status_equals(col("primary_disposition"), CONTACT_LABEL)


def is_initiated() -> Column:
    """Return whether the dialler initiated the call."""
    return status_equals(col("dial_status"), INITIATED_STATUS)


def is_reached() -> Column:
    """Return whether `disposition_id` indicates an answered call."""
    return flag_reached(col("disposition_id"))
