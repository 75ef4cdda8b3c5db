"""Override rate per expert for device locks flagged by the account system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.temporal import shifted_date
from cohortsmith.functions.text import normalize_key
from cohortsmith.metrics.events import FIXED_SHIFT_HOURS
from cohortsmith.operators.aggregates import dedup_rate
from cohortsmith.operators.filters import default_dimensions
from cohortsmith.operators.joins import skewed_left_join, join_effective_dated
from cohortsmith.operators.windows import WINDOW, bind_scopes
from cohortsmith.scope import DateWindow, Scope, get_distinct_windows
from cohortsmith.sources.warehouse import Warehouse

# The login used for customer self-service, and the default labels for unknown dimensions.
SELF_SERVICE_ACTOR = "Web"
UNKNOWN_LABELS = {"client": "Client Unknown", "business_unit": "Business Unit Unknown"}

OVERRIDE_KEYS = ("expert_id", "client", "business_unit")
FLAGS = ("overridden", "flagged")


def override_rate(tables: Warehouse, scope: Scope) -> DataFrame:
    """Return overrides per flagged contact as `expert_id, client, business_unit, num, den, calc`.

    Unattributed actions are grouped into a row with a null `expert_id`.
    """
    rates = override_rate_by_window(
        tables, [scope.requiring("client", "business_unit")]
    )
    return rates.drop(*WINDOW)


def override_rate_by_window(tables: Warehouse, scopes: Sequence[Scope]) -> DataFrame:
    actions = staff_actions_in_window(
        tables["override_actions"], DateWindow.spanning(get_distinct_windows(scopes))
    )
    attributed = attribute_actions(actions, tables, scopes)
    return dedup_rate(attributed, [*WINDOW, *OVERRIDE_KEYS], "interaction_id", *FLAGS)


def staff_actions(
    actions: DataFrame, self_service_actor: str = SELF_SERVICE_ACTOR
) -> DataFrame:
    """Filter to employee actions and add the normalized `login` and local `action_date`."""
    return actions.filter(F.trim("created_by") != self_service_actor).withColumns(
        {
            "login": normalize_key("created_by"),
            "action_date": shifted_date("created_at", FIXED_SHIFT_HOURS),
        }
    )


def staff_actions_in_window(actions: DataFrame, window: DateWindow) -> DataFrame:
    """Return the `staff_actions` whose `action_date` falls within `window`."""
    # Pre-filter loosely on the raw timestamp, as the shifted date filter cannot be pushed down.
    lower_bound = F.date_sub(F.lit(window.start), 1).cast("timestamp_ntz")
    upper_bound = F.date_add(F.lit(window.end), 2).cast("timestamp_ntz")
    prefiltered = actions.filter(F.col("created_at").between(lower_bound, upper_bound))
    return staff_actions(prefiltered).filter(window.covers(F.col("action_date")))


def resolve_entity(
    actions: DataFrame, staging: DataFrame, roster: DataFrame
) -> DataFrame:
    """Attribute each action to the expert in staging, falling back to a roster lookup by login.

    Every match produces a row, so duplicates in either table carry through to the result.
    `resolved_by` records which table supplied the expert.
    """
    return _resolve(staff_actions(actions), staging, roster, consult_roster=F.lit(True))


def attribute_actions(
    actions: DataFrame, tables: Warehouse, scopes: Sequence[Scope]
) -> DataFrame:
    """Attribute `staff_actions` to experts for counting contacts, once per matching window.

    Each contact counts once, so the lookup tables are deduplicated to limit join fan-out, and
    the roster is used only where staging has no expert.
    """
    roster_date = F.when(F.col("expert_id").isNull(), F.col("segdate")).alias("segdate")
    resolved = _resolve(
        actions,
        tables["action_staging"]
        .select("line_id", *OVERRIDE_KEYS, roster_date)
        .distinct(),
        tables["roster"]
        .select("expert_id", "login", "valid_from", "valid_to")
        .distinct(),
        consult_roster=F.col("staged_id").isNull(),
    )
    scoped = bind_scopes(resolved, scopes, "action_date", ("client", "business_unit"))
    return scoped.filter(_staging_scope_predicate(scopes))


def _resolve(
    actions: DataFrame, staging: DataFrame, roster: DataFrame, consult_roster: Column
) -> DataFrame:
    staging_lookup = staging.select(
        "line_id",
        "segdate",
        F.col("expert_id").alias("staged_id"),
        *(F.col(name).alias(f"staged_{name}") for name in UNKNOWN_LABELS),
    )
    roster_lookup = roster.select(
        "login", "valid_from", "valid_to", F.col("expert_id").alias("held_by")
    )
    joined = join_effective_dated(
        skewed_left_join(actions, staging_lookup, ["line_id"]),
        roster_lookup.withColumn("login", normalize_key("login")),
        "login",
        at=F.when(consult_roster, F.coalesce("segdate", "action_date")),
        crowded=True,
    )
    source = (
        F.when(F.col("staged_id").isNotNull(), "staging")
        .when(F.col("held_by").isNotNull(), "roster")
        .otherwise("none")
    )
    attributed = joined.withColumns(
        {
            "expert_id": F.coalesce("staged_id", "held_by"),
            "resolved_by": source,
            **{name: F.col(f"staged_{name}") for name in UNKNOWN_LABELS},
        }
    )
    return default_dimensions(attributed, UNKNOWN_LABELS)


def _staging_scope_predicate(scopes: Sequence[Scope]) -> Column:
    """Build a scope predicate on the staging columns, so that Spark pushes it below the join."""
    condition = F.lit(True)
    for name, unknown_label in UNKNOWN_LABELS.items():
        scope_values = {getattr(scope, name) for scope in scopes}
        if not scope_values & {None, unknown_label}:
            condition &= F.col(f"staged_{name}").isin(sorted(scope_values))
    return condition
