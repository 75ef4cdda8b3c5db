"""Desktop app event feeds: payload parsing, day boundaries and checklist flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone, tzinfo
from itertools import batched
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError
from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.functions.numeric import null_to_zero
from cohortsmith.functions.temporal import parse_instant
from cohortsmith.operators.windows import WINDOW, explode_windows
from cohortsmith.scope import DateWindow

# The contact centre's time zone, and the fixed UTC offset that some systems use instead.
LOCAL_ZONE = "America/Chicago"
FIXED_SHIFT_HOURS = -5

_MASK_BITS = 63


@dataclass(frozen=True)
class DayBoundary:
    """A rule for converting a date window to timestamp bounds."""

    zone: tzinfo
    includes_closing_midnight: bool = False

    def admits(self, timestamp: Column, window: DateWindow) -> Column:
        """Test whether `timestamp` is in `window`. Literal bounds avoid per-row zone conversion."""
        start = datetime.combine(window.start, time(), self.zone)
        end = datetime.combine(window.end, time.max, self.zone)
        end_offset = timedelta(microseconds=1 if self.includes_closing_midnight else 0)
        return timestamp.between(
            _timestamp_literal(start), _timestamp_literal(end) + F.lit(end_offset)
        )


LOCAL_DAYS = DayBoundary(ZoneInfo(LOCAL_ZONE))
UTC_INSTANTS = DayBoundary(timezone.utc, includes_closing_midnight=True)
SHIFTED_DAYS = DayBoundary(timezone(timedelta(hours=FIXED_SHIFT_HOURS)))


@dataclass(frozen=True)
class Checklist:
    """The behaviours expected of experts on a sales call.

    Behaviours are encoded as bitmasks, 63 per column, so feeds, duplicate events and legs can be
    merged with `bit_or`. Feeds in `local_feeds` use local day boundaries; the others use UTC.
    """

    scored: tuple[str, ...] = (
        "pitch",
        "devices",
        "rapport",
        "upcoming",
        "signup",
        "examples",
        "benefits",
        "price",
        "discover",
        "bridge",
    )
    unscored: tuple[str, ...] = ("celebrate", "concern")
    event_name: str = "checklist_hit"
    local_feeds: tuple[str, ...] = ("desk",)

    def __post_init__(self) -> None:
        if not self.scored or len(set(self.behaviours)) < len(self.behaviours):
            raise InvalidJobError(
                "a checklist needs a scored behaviour, and may list none twice"
            )

    @property
    def behaviours(self) -> tuple[str, ...]:
        return (*self.scored, *self.unscored)

    @property
    def masks(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each mask column name to the behaviours it encodes, in bit order."""
        return {
            f"mask_{i}": codes
            for i, codes in enumerate(batched(self.behaviours, _MASK_BITS))
        }

    def marks(self, behaviour: ColumnOrName) -> dict[str, Column]:
        """Encode a behaviour code as mask columns, all 0 for an unknown or null code."""

        def encode_mask(codes: tuple[str, ...]) -> Column:
            bits = F.lit(
                [0, *(1 << bit_index for bit_index in range(len(codes)))]
            ).cast("array<long>")
            return bits[
                null_to_zero(F.array_position(F.lit(list(codes)), column(behaviour)))
            ]

        return {name: encode_mask(codes) for name, codes in self.masks.items()}

    def merged(self) -> list[Column]:
        """Return a `bit_or` aggregate for each mask column."""
        return [F.bit_or(name).alias(name) for name in self.masks]

    def shows(self, behaviour: str) -> Column:
        """Return 1 if the bit for `behaviour` is set, otherwise 0. Null masks are treated as 0."""
        mask_index, bit_index = divmod(self.behaviours.index(behaviour), _MASK_BITS)
        return F.getbit(
            null_to_zero(list(self.masks)[mask_index]), F.lit(bit_index)
        ).cast("int")

    def score(self) -> Column:
        """Count the scored behaviours set in a row's masks."""
        scored_masks = zip(self.masks, batched(self.scored, _MASK_BITS))
        first, *rest = (
            F.bit_count(null_to_zero(name).bitwiseAND((1 << len(codes)) - 1))
            for name, codes in scored_masks
        )
        return sum(rest, first)


SALES_CHECKLIST = Checklist()


def parse_events(events: DataFrame) -> DataFrame:
    """Extract `event_name`, `behaviour`, `call_id` and `event_time` from the payload.

    Missing or unparseable fields are null. `call_id` falls back to the session id, which is where
    apps without a reservation id log the call.
    """
    payload = F.col("payload")
    return events.withColumns(
        {
            "event_name": payload["name"],
            "behaviour": payload["behaviour"],
            "call_id": F.coalesce(payload["reservation_id"], payload["session_id"]),
            "event_time": parse_instant(payload["time"]),
        }
    )


def filter_checklist_events(
    events: DataFrame, checklist: Checklist = SALES_CHECKLIST
) -> DataFrame:
    """Return the parsed checklist events that have a call id."""
    is_checklist_event = F.col("event_name") == checklist.event_name
    return (
        parse_events(events)
        .filter(is_checklist_event & F.col("call_id").isNotNull())
        .drop("payload")
    )


def loaded_since(window: DateWindow) -> Column:
    """Match loads on or after the window start, with no upper bound as events can arrive late."""
    return F.col("load_date") >= window.start.isoformat()


def event_window(
    parsed_events: DataFrame, windows: Sequence[DateWindow], local_feeds: Sequence[str]
) -> DataFrame:
    """Explode each parsed event into one row per matching window, using its feed's day boundary.

    The load date filter is pushed down to the scan and prunes all older partitions.
    """
    event_time = F.col("event_time")
    is_local = F.col("feed").isin(*local_feeds)
    predicates = {
        window: loaded_since(window)
        & F.when(is_local, LOCAL_DAYS.admits(event_time, window)).otherwise(
            UTC_INSTANTS.admits(event_time, window)
        )
        for window in windows
    }
    return explode_windows(
        parsed_events.filter(loaded_since(DateWindow.spanning(windows))), predicates
    )


def behaviour_hit_masks(
    events: DataFrame,
    windows: Sequence[DateWindow],
    checklist: Checklist = SALES_CHECKLIST,
) -> DataFrame:
    """Return one row per checklist hit and window, with only the window, `call_id` and masks."""
    hits = event_window(
        filter_checklist_events(events, checklist), windows, checklist.local_feeds
    )
    with_masks = hits.withColumns(checklist.marks("behaviour"))
    return with_masks.select(*WINDOW, "call_id", *checklist.masks)


def behaviour_masks(
    events: DataFrame, window: DateWindow, checklist: Checklist = SALES_CHECKLIST
) -> DataFrame:
    """Return the behaviour masks per `call_id`, merged across all feeds."""
    hit_masks = behaviour_hit_masks(events, [window], checklist)
    return hit_masks.groupBy("call_id").agg(*checklist.merged())


def behaviour_flags(
    events: DataFrame, window: DateWindow, checklist: Checklist = SALES_CHECKLIST
) -> DataFrame:
    """Return one row per `call_id` with a 0/1 column for each checklist behaviour."""
    flags = [checklist.shows(name).alias(name) for name in checklist.behaviours]
    return behaviour_masks(events, window, checklist).select("call_id", *flags)


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp")
