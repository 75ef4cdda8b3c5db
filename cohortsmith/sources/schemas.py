"""Warehouse table schemas expected by the built-in metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StructType

from cohortsmith.errors import SchemaError, require_columns

_SELECTION_TYPE = "struct<basis: string, cut: double, direction: string, side: string>"

_DAILY_FACTS_SCHEMA = """
    expert_id string, metric string, client string, site string, metric_date date,
    numerator bigint, denominator bigint, load_date date"""

TABLE_SCHEMAS = {
    "metric_facts": _DAILY_FACTS_SCHEMA,
    "followup_facts": _DAILY_FACTS_SCHEMA,
    "behaviour_events": "feed string, load_date string, payload map<string, string>",
    "call_segments": """
        reservation_id string, interaction_id bigint, answering_id string, routing_key string,
        direction string, disposition string, event_date date, segstart timestamp_ntz,
        segstop timestamp_ntz, talk_sec bigint, wrap_sec bigint""",
    "outbound_legs": """
        outbound_reservation_id string, inbound_reservation_id string, originating_id string,
        routing_key string, disposition string, event_date date, segstart timestamp_ntz,
        talk_sec bigint, wrap_sec bigint, abandon_sec bigint""",
    "call_tags": """
        reservation_id string, expert_id string, client string, business_unit string,
        recording_link string, segstop timestamp_ntz""",
    "call_transfers": """
        reservation_id string, interaction_id bigint, outdial_type string, disposition string,
        dialed_number string, event_date date, outdial_segstart timestamp_ntz""",
    "sales_funnel": """
        reservation_id string, feed string, channel string, business_unit string,
        product_group string, event_date date, opportunity int, offer_count int, sale_count int""",
    "override_actions": """
        interaction_id bigint, line_id bigint, created_by string, created_at timestamp_ntz,
        overridden int, flagged int""",
    "action_staging": """
        line_id bigint, expert_id string, client string, business_unit string, segdate date""",
    "roster": "expert_id string, login string, valid_from date, valid_to date",
    "routing_dim": """
        routing_key string, lang string, business_unit string, client string, subclient string,
        route_type string, sales_enabled string, valid_from date, valid_to date""",
    "coaching_sessions": """
        booking_id bigint, expert_id string, session_date date, status string, topic string""",
    "job_specs": f"""
        job_no bigint, job_name string, kind string, metric string, client string,
        business_unit string, date_start date, date_end date, cohort_id string,
        coaching_override string, reference_link string, denominator_limit int,
        site_exclude array<string>, site_equals string, selection {_SELECTION_TYPE},
        comparison struct<
            kind: string, metric: string, client: string, business_unit: string,
            selection: {_SELECTION_TYPE}>,
        exemplar struct<kind: string, client: string, business_unit: string, min_seconds: int>""",
}


def get_declared_schema(table: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the declared schema of `table` and return it.

    Extra columns are allowed. All numeric types are treated as compatible, since warehouses
    often store measures as decimals.
    """
    expected_schema = get_declared_schema(table)
    require_columns(df, expected_schema.names, f"table {table!r}")
    for field in expected_schema:
        actual_type = df.schema[field.name].dataType
        if not _is_compatible_type(actual_type, field.dataType):
            raise SchemaError(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType)
    return actual.simpleString() == expected.simpleString()
