"""Client transfer duration per expert, measured from dial to hang-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.durations import TimedEvents, mean_duration
from cohortsmith.operators.filters import Segment, segment_filter
from cohortsmith.operators.windows import WINDOW, bind_window, in_scopes
from cohortsmith.scope import Scope, get_distinct_windows
from cohortsmith.sources.warehouse import Warehouse

CLIENT_TRANSFERS = Segment(
    allow={"outdial_type": ["client"], "disposition": ["transfer"]}
)

# The columns that the recording system uses to attribute a call.
TAG_KEYS = ("expert_id", "client", "business_unit")


def transfer_duration(tables: Warehouse, scope: Scope) -> DataFrame:
    """Return seconds per dialled number as `expert_id, client, business_unit, num, den, calc`.

    Durations are in whole seconds. A transfer with a null number adds to the numerator but not
    the denominator. A transfer is counted once per tag on its call.
    """
    mean_durations = transfer_duration_by_window(
        tables, [scope.requiring("client", "business_unit")]
    )
    return mean_durations.drop(*WINDOW)


def transfer_duration_by_window(
    tables: Warehouse, scopes: Sequence[Scope]
) -> DataFrame:
    dials = TimedEvents(client_transfers(tables, scopes), "outdial_segstart", by=WINDOW)
    hang_ups = TimedEvents(scoped_tags(tables, scopes), "segstop", by=TAG_KEYS)
    return mean_duration(dials, hang_ups, on="reservation_id", counted="dialed_number")


def client_transfers(tables: Warehouse, scopes: Sequence[Scope]) -> DataFrame:
    """Return transfers to a client's own lines, with one row per transfer and matching window."""
    transfers = segment_filter(tables["call_transfers"], CLIENT_TRANSFERS)
    with_call_id = transfers.filter(F.col("reservation_id").isNotNull())
    return bind_window(with_call_id, get_distinct_windows(scopes), "event_date")


def scoped_tags(tables: Warehouse, scopes: Sequence[Scope]) -> DataFrame:
    """Return the tags that have a call id and match a scope's client and business unit."""
    is_in_scope = in_scopes(scopes, ("client", "business_unit"))
    return tables["call_tags"].filter(is_in_scope & F.col("reservation_id").isNotNull())
