"""Sales checklist adherence per expert, relative to their sales opportunities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.metrics.calls import SALES_CALL_RULES, CallRules, stitch_calls
from cohortsmith.metrics.events import SALES_CHECKLIST, Checklist
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.windows import WINDOW, in_scopes
from cohortsmith.scope import Scope, get_distinct_windows
from cohortsmith.sources.warehouse import Warehouse

ADHERENCE_KEYS = ("expert_id", "client_code", "unit_code")


def behaviour_adherence(
    tables: Warehouse, scope: Scope, rules: CallRules = SALES_CALL_RULES
) -> DataFrame:
    """Return `expert_id, client_code, unit_code, num, den, calc` for one client and business unit.

    The scope identifies both by their initial letter. The filter is applied after call
    attribution, so calls that began in another unit are excluded.
    """
    scores = adherence_by_window(
        tables, [scope.requiring("client", "business_unit")], rules
    )
    return scores.drop(*WINDOW, "client", "business_unit")


def adherence_by_window(
    tables: Warehouse, scopes: Sequence[Scope], rules: CallRules = SALES_CALL_RULES
) -> DataFrame:
    """Compute adherence per window, copying the codes to `client` and `business_unit` for scopes."""
    calls = stitch_calls(tables, get_distinct_windows(scopes), rules)
    scores = checklist_score(
        calls, [*WINDOW, *ADHERENCE_KEYS], rules.checklist
    ).withColumns({"client": F.col("client_code"), "business_unit": F.col("unit_code")})
    return scores.filter(in_scopes(scopes, ("client", "business_unit")))


def checklist_score(
    calls: DataFrame, keys: Sequence[str], checklist: Checklist = SALES_CHECKLIST
) -> DataFrame:
    """Divide the behaviours observed on all calls by those expected on calls with an opportunity.

    The score can exceed 1 because the numerator includes calls without an opportunity.
    """
    return ratio_metric(
        calls, keys, "behaviours", F.col("opportunity") * len(checklist.scored)
    )
