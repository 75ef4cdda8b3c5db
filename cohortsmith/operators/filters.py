"""Row filters: scope, statistical validity and business eligibility."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import ColumnOrName, all_of, any_of, column, is_true
from cohortsmith.functions.numeric import nan_to_null
from cohortsmith.functions.temporal import elapsed_seconds
from cohortsmith.functions.text import contains_ignoring_case, matches_ignoring_case
from cohortsmith.operators.windows import in_scopes
from cohortsmith.scope import Scope

# Null is treated as unequal to every value, so "!=" keeps nulls and the other operators drop them.
_OPERATORS: dict[str, Callable[[Column, Column], Column]] = {
    "==": lambda left, right: left == right,
    "!=": lambda left, right: ~is_true(left == right),
    ">": lambda left, right: left > right,
    ">=": lambda left, right: left >= right,
    "<": lambda left, right: left < right,
    "<=": lambda left, right: left <= right,
}


@dataclass(frozen=True)
class ColumnRule:
    """A comparison of one column with a constant."""

    column: str
    op: str
    value: Any = None

    def __post_init__(self) -> None:
        if not (isinstance(self.column, str) and self.column):
            raise InvalidJobError(f"a rule needs a column name, not {self.column!r}")
        if not (isinstance(self.op, str) and self.op in _OPERATORS):
            raise InvalidJobError(
                f"unknown operator {self.op!r}; use one of {list(_OPERATORS)}"
            )

    @classmethod
    def of(cls, rule: RuleLike) -> ColumnRule:
        """Accept a rule, a `(column, op, value)` triple or a mapping with those keys."""
        match rule:
            case ColumnRule():
                return rule
            case {"column": name, "op": op}:
                return cls(name, op, rule.get("value"))
            case [name, op, value]:
                return cls(name, op, value)
        raise InvalidJobError(
            f"a rule needs a column, an operator and a value, not {rule!r}"
        )

    def condition(self, df: DataFrame) -> Column:
        require_columns(df, [self.column], "an eligibility rule")
        is_float = dict(df.dtypes)[self.column] in ("float", "double")
        value = nan_to_null(self.column) if is_float else column(self.column)
        return _OPERATORS[self.op](value, F.lit(self.value))


RuleLike = ColumnRule | Mapping[str, Any] | Sequence[Any]


@dataclass(frozen=True)
class Eligibility:
    """Criteria a row must meet to be ranked. A list that is None or empty applies no filter.

    `exclude` holds literal substrings of excluded sites and `exclude_patterns` holds regular
    expressions. Both are case-insensitive and keep rows with a null site.
    """

    exclude: Sequence[str | None] | None = None
    rules: Sequence[RuleLike] | None = None
    exclude_patterns: Sequence[str | None] | None = None
    site_col: str = "site"

    def __post_init__(self) -> None:
        object.__setattr__(self, "rules", tuple(map(ColumnRule.of, self.rules or ())))
        object.__setattr__(self, "exclude", _to_strings(self.exclude))
        object.__setattr__(self, "exclude_patterns", _to_strings(self.exclude_patterns))

    def condition(self, df: DataFrame) -> Column:
        """Build the predicate for eligible rows. Raises if `df` lacks a required column."""
        site = column(self.site_col).cast("string")
        exclusions = [
            contains_ignoring_case(site, F.lit(substring)) for substring in self.exclude
        ]
        exclusions += [
            matches_ignoring_case(site, pattern) for pattern in self.exclude_patterns
        ]
        if exclusions:
            require_columns(df, [self.site_col], "a site exclusion")
        return all_of(
            [~is_true(any_of(exclusions)), *(rule.condition(df) for rule in self.rules)]
        )


@dataclass(frozen=True)
class Segment:
    """A filter defining a subset of a raw table. As in SQL, a null fails every predicate on it.

    `allow` and `deny` list exact values by column. `like` and `unlike` hold SQL LIKE patterns for
    the lower-cased column. If `either` is given, at least one of its segments must also match.
    """

    allow: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    deny: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    like: Mapping[str, str] = field(default_factory=dict)
    unlike: Mapping[str, str] = field(default_factory=dict)
    either: Sequence[Segment] = ()

    def condition(self) -> Column:
        predicates = [column(name).isin(*values) for name, values in self.allow.items()]
        predicates += [
            ~column(name).isin(*values) for name, values in self.deny.items()
        ]
        predicates += [
            F.lower(column(name)).like(pattern) for name, pattern in self.like.items()
        ]
        predicates += [
            ~F.lower(column(name)).like(pattern)
            for name, pattern in self.unlike.items()
        ]
        if self.either:
            predicates.append(any_of(segment.condition() for segment in self.either))
        return all_of(predicates)


def scope_filter(df: DataFrame, scope: Scope, date_col: ColumnOrName) -> DataFrame:
    """Keep rows within the scope's date window that match its specified dimensions."""
    matches_dimensions = in_scopes([scope], ("client", "business_unit", "metric"))
    return df.filter(scope.window.covers(column(date_col)) & matches_dimensions)


def is_valid(
    df: DataFrame, denominator_limit: float | None, den_col: str = "den"
) -> Column:
    """Build the minimum sample size predicate. A fractional limit is truncated."""
    if denominator_limit is None:
        return F.lit(True)
    require_columns(df, [den_col], "a denominator limit")
    return nan_to_null(den_col) >= int(denominator_limit)


def validity_filter(
    df: DataFrame, denominator_limit: float | None = None, den_col: str = "den"
) -> DataFrame:
    """Keep rows whose denominator is at least the limit, or all rows if there is no limit."""
    return df.filter(is_valid(df, denominator_limit, den_col))


def eligibility_filter(df: DataFrame, eligibility: Eligibility) -> DataFrame:
    """Keep rows that pass the site exclusions and all column rules."""
    return df.filter(eligibility.condition(df))


def exclude_contains(
    df: DataFrame,
    patterns: Sequence[str | None] | None,
    site_col: str = "site",
    regex: bool = False,
) -> DataFrame:
    """Drop rows whose site contains any of `patterns`, ignoring case. Null sites are kept."""
    if regex:
        return eligibility_filter(
            df, Eligibility(exclude_patterns=patterns, site_col=site_col)
        )
    return eligibility_filter(df, Eligibility(exclude=patterns, site_col=site_col))


def column_filters(df: DataFrame, rules: Sequence[RuleLike] | None) -> DataFrame:
    """Keep rows that pass every rule."""
    return eligibility_filter(df, Eligibility(rules=rules))


def segment_filter(df: DataFrame, segment: Segment) -> DataFrame:
    """Keep rows that belong to `segment`."""
    return df.filter(segment.condition())


def min_duration_filter(
    df: DataFrame, start: ColumnOrName, stop: ColumnOrName, seconds: int
) -> DataFrame:
    """Add the duration as `length_sec` and keep rows lasting at least `seconds`."""
    with_duration_df = df.withColumn("length_sec", elapsed_seconds(start, stop))
    return with_duration_df.filter(F.col("length_sec") >= seconds)


def default_dimensions(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Fill null dimensions with a default label so they can be filtered like any other value."""
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(label)) for name, label in labels.items()}
    )


def _to_strings(values: Iterable[Any] | str | None) -> tuple[str, ...]:
    if isinstance(values, str):
        return (values,) if values else ()
    return tuple(str(value) for value in values or () if value is not None)
