"""Layouts of the two CRM dashboards: HTML element ids and agent table headers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class Layout:
    """Page layout for one dashboard type. `fields` lists the scorecard columns it usually shows."""

    kind: str
    table_id: str
    tile_id: str
    bookings_header: str
    fields: tuple[str, ...]


METRICS = ("calls", "contacts", "fresh_bookings", "cancelled", "rescheduled")

# Element ids and headers must match the CRM's HTML exactly.
INSURANCE = Layout(
    kind="insurance",
    table_id="tblInsuranceCRECallLive",
    tile_id="BoxInsuranceLiveDataAvail",
    bookings_header="Fresh Appt",
    fields=("agent", *METRICS),
)
BOOKING = Layout(
    kind="booking",
    table_id="tblFordLocationSMRLive",
    tile_id="BoxLiveDataAvail",
    bookings_header="FreshBookings",
    fields=("agent", "calls", "contacts", "fresh_bookings"),
)
LAYOUTS = (INSURANCE, BOOKING)


def get_layout_value(getter: Callable[[Layout], Column | str | bool]) -> Column:
    """Apply `getter` to the layout matching the row's `kind`. Return null for an unknown kind."""
    return coalesce(
        *(when(col("kind") == layout.kind, getter(layout)) for layout in LAYOUTS)
    )


def is_known_kind() -> Column:
    """Return whether a layout is defined for the row's `kind`."""
    return col("kind").isin(*(layout.kind for layout in LAYOUTS))


def scorecard_headers(*columns: str) -> dict[str, Column]:
    """Map the given scorecard columns (all six by default) to their dashboard headers."""
    headers = {
        "agent": "creName",
        "calls": "Calls",
        "contacts": "Contacts",
        "fresh_bookings": get_layout_value(lambda layout: layout.bookings_header),
        "cancelled": "Cancel",
        "rescheduled": "Re-Appt",
    }
    return {column: lit(headers[column]) for column in columns or headers}
