"""Cohort selection from the best or worst tail of a metric's distribution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import column, is_true
from cohortsmith.functions.numeric import nan_to_null
from cohortsmith.operators.ranking import percentile_rank

# The allowed values of each option.
_ALLOWED_OPTIONS = {
    "basis": ("percentile", "calc"),
    "direction": ("higher_is_good", "lower_is_good"),
    "side": ("best", "worst", "both"),
}


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting a cohort. `basis`, `direction` and `side` are case-insensitive.

    `basis` determines whether the `cut` threshold applies to the percentile rank or the raw metric
    value. The threshold is inclusive and is not inverted for a low-tail selection: the defaults
    keep the lowest 95%, not the lowest 5%. Rows whose denominator is below `denominator_limit`
    are neither ranked nor selected.
    """

    basis: str = "percentile"
    cut: float = 0.95
    direction: str = "higher_is_good"
    side: str = "worst"
    denominator_limit: float = 1
    calc_col: str = "calc"
    den_col: str = "den"

    def __post_init__(self) -> None:
        for option, allowed in _ALLOWED_OPTIONS.items():
            value = getattr(self, option)
            if str(value).lower() not in allowed:
                raise InvalidJobError(
                    f"unknown {option} {value!r}; use one of {list(allowed)}"
                )
            object.__setattr__(self, option, value.lower())
        for option in ("cut", "denominator_limit"):
            value = getattr(self, option)
            try:
                object.__setattr__(self, option, float(value))
            except (TypeError, ValueError):
                raise InvalidJobError(
                    f"{option} must be a number, not {value!r}"
                ) from None
        if self.side == "both" and not self.ranks:
            raise InvalidJobError(
                "side 'both' needs a percentile: one raw limit has no two tails"
            )

    @classmethod
    def of(cls, **options: Any) -> Selection:
        """Create a selection, using the default for any option passed as None."""
        return cls(
            **{name: value for name, value in options.items() if value is not None}
        )

    @property
    def ranks(self) -> bool:
        return self.basis == "percentile"

    @property
    def takes_high(self) -> bool:
        """Whether the high tail is selected, in which case high values sort first."""
        return self.side == "both" or (self.side == "best") == (
            self.direction == "higher_is_good"
        )

    @property
    def at_least(self) -> float | None:
        """Inclusive lower bound of the high tail, or None if that tail is not selected."""
        return self.cut if self.takes_high else None

    @property
    def at_most(self) -> float | None:
        """Inclusive upper bound of the low tail, or None if that tail is not selected."""
        if self.side == "both":
            return 1.0 - self.cut
        return None if self.takes_high else self.cut

    def judged_value(self) -> Column:
        return F.col("percentile") if self.ranks else nan_to_null(self.calc_col)

    def is_measured(self) -> Column:
        return nan_to_null(self.den_col) >= self.denominator_limit

    def is_selected(self) -> Column:
        return in_tails(self.judged_value(), F.lit(self.at_most), F.lit(self.at_least))

    def sort_value(self) -> Column:
        """Return an ascending sort key that puts the most extreme member first."""
        return -self.judged_value() if self.takes_high else self.judged_value()


@dataclass(frozen=True)
class Labels:
    """Cohort metadata for a coaching system: id, coaching topic and reference report link."""

    cohort_id: str = ""
    coaching_override: str = ""
    reference_link: str = ""

    def __post_init__(self) -> None:
        for name, value in list(vars(self).items()):
            object.__setattr__(self, name, "" if value is None else str(value))

    def weeks_later(self, weeks: int) -> Labels:
        """Return labels with a numeric cohort id incremented by `weeks`; other ids are unchanged."""
        if not self.cohort_id.isdecimal():
            return self
        return replace(self, cohort_id=str(int(self.cohort_id) + weeks))


def in_tails(value: Column, at_most: Column, at_least: Column) -> Column:
    """Return whether `value` is in either tail, never null. A null bound disables that tail."""
    return is_true((value <= at_most) | (value >= at_least))


def select_cohort(
    df: DataFrame, selection: Selection, by: Sequence[str] = ()
) -> DataFrame:
    """Apply `selection` to each peer group `by`, adding `percentile` if it is percentile-based."""
    require_columns(df, [selection.calc_col, selection.den_col], "a selection")
    candidates = df.filter(selection.is_measured())
    if selection.ranks:
        candidates = percentile_rank(candidates, selection.calc_col, by)
    return candidates.filter(selection.is_selected())


def cohort_order(sort_value: Column, tie_breakers: Sequence[str]) -> list[Column]:
    """Return a deterministic sort order that puts the most extreme member first."""
    return [
        value.asc_nulls_last() for value in (sort_value, *map(column, tie_breakers))
    ]


def label_cohort(df: DataFrame, labels: Labels) -> DataFrame:
    """Add `cohort`, `coaching_override` and `recording_link` (set to the reference link)."""
    return df.withColumns(
        {
            "cohort": F.lit(labels.cohort_id),
            "coaching_override": F.lit(labels.coaching_override),
            "recording_link": F.lit(labels.reference_link),
        }
    )
