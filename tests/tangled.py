"""Generate a small synthetic warehouse with a high density of edge cases.

Values are sampled from low-cardinality pools, so ties, duplicates, nulls, boundary dates and
orphaned IDs occur in combinations that realistic data only produces at scale.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortsmith.metrics.events import SALES_CHECKLIST
from cohortsmith.sources.schemas import TABLE_SCHEMAS, get_declared_schema

START, END = date(2026, 2, 27), date(2026, 3, 13)
DAY = timedelta(days=1)

EXPERTS = [*map(str, range(7, 25)), "", "007", "0"]
SITES = [
    "",
    " pad ",
    "TRN-1",
    "remote",
    "Zürn",
    "a.b",
    'Hask, "2"\\',
    "a\nb",
    "a\r\nb",
    "霧",
]
CALLS = [*(f"R{number}" for number in range(220)), "", "é"]
SKEWED_CALL_ID = "R1"
LOGINS = ["ann", "ANN ", " bo", "cy", "di", "ed", ""]

# Metric name -> (min, max) ratio of numerator to denominator.
METRICS = {
    "Resolution Time": (1500, 2500),
    "Talk Time": (300, 1000),
    "Hold Time": (10, 12),
    "Sentiment": (60, 100),
    "Promoter Score": (-60, 80),
    "Callback Rate": (0, 0.4),
    "Cancellation Rate": (0, 1),
    "Sales Rate": (0, 0.15),
    "First Call Fix": (0.8, 1),
}

MAIN_ROUTE = {
    "routing_key": "a",
    "client": "Quelvo",
    "business_unit": "Support",
    "valid_from": START,
    "valid_to": END + DAY,
}

EVENT_TIMES = [
    *["2026-03-05T12:00:00Z", "2026-03-05T06:00:00.000-06:00", "2026-03-08T08:00:00.5Z"]
    * 4,
    *["2026-02-26T23:59:59.999Z", "2026-02-27T00:00:00Z", "2026-02-27T05:59:59.999Z"],
    *["2026-02-27T06:00:00Z", "2026-03-14T05:30:00+05:30", "2026-03-14T00:00:00.001Z"],
    *["2026-03-14T04:59:59.999Z", "2026-03-14T05:00:00Z", "2026-03-19T10:00:00Z"],
    *[
        "2026-02-30T10:00:00Z",
        "2026-03-05T12:00Z",
        "2026-03-05 12:00:00Z",
        "2026-03-05T12:00:00",
    ],
    *["2026-03-05T12:00:00Z\n", "2026-03-05T25:00:00Z", "n/a", ""],
]


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[dict[str, Any]]]
) -> str:
    """Write all tables to `output_dir` as Parquet; those missing from `rows_by_table` are empty."""
    for table_name in TABLE_SCHEMAS:
        schema = to_arrow_schema(get_declared_schema(table_name))
        arrow_table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


class EdgeCaseDataGenerator:
    """Seeded random row generator for the warehouse tables."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict[str, Any]]]:
        tables = {
            "metric_facts": self.rows(self.fact, 16_000),
            "behaviour_events": self.rows(self.event, 1100),
            "call_segments": self.rows(self.segment, 600),
            "outbound_legs": self.rows(self.leg, 110),
            "call_tags": self.rows(self.tag, 350),
            "call_transfers": self.rows(self.transfer, 1200),
            "sales_funnel": self.rows(self.sale, 700),
            "override_actions": self.rows(self.action, 1500),
            "action_staging": self.rows(self.staged_line, 250),
            "roster": self.rows(self.roster_period, 14),
            "routing_dim": [*self.rows(self.route, 10), MAIN_ROUTE],
            "job_specs": [self.job(number * 3 - 7) for number in range(60, 0, -1)],
            "coaching_sessions": self.rows(self.booking, 120),
        }
        transfer_facts = self.rows(lambda: self.fact({"Transfer Rate": (0, 0.5)}), 1800)
        return tables | {"metric_facts": tables["metric_facts"] + transfer_facts}

    def rows(
        self, row_factory: Callable[[], dict[str, Any]], count: int
    ) -> list[dict[str, Any]]:
        records = [row_factory() for _ in range(count)]
        return records + self.random.choices(records, k=count // 10)

    def any(self, *values: Any) -> Any:
        """Return None with 5% probability, otherwise a random element of `values`."""
        return None if self.random.random() < 0.05 else self.random.choice(values)

    def mostly(self, default: Any, *alternatives: Any) -> Any:
        return (
            default
            if self.random.random() < 0.8
            else self.random.choice([None, *alternatives])
        )

    def day(self) -> date | None:
        return self.mostly(
            self.random.choice([START, START + 7 * DAY, END - DAY, END]),
            START - DAY,
            END + DAY,
        )

    def time(self, *seconds: int) -> datetime | None:
        offset = timedelta(
            seconds=self.random.choice(seconds) + self.random.randrange(8) / 4
        )
        return self.any(datetime(2026, 3, 8, 1, 45) + offset)

    def call(self) -> str | None:
        return self.mostly(self.any(*CALLS), *[SKEWED_CALL_ID] * 9)

    def employee(self) -> str | None:
        return self.any(*EXPERTS[:6] * 3, "007", "000", "ivr", "٣", "9\n", "1" * 30, "")

    def business(self, business_unit: str) -> dict[str, Any]:
        return {
            "client": self.mostly("Quelvo", "Brenzar", "QUELVO"),
            "business_unit": self.mostly(business_unit, "Support", "Mobility"),
        }

    def validity(self) -> dict[str, Any]:
        return {
            "valid_from": self.mostly(date(2024, 1, 1), START, END),
            "valid_to": self.mostly(date(2099, 12, 31), START, END),
        }

    def fact(self, ranges: dict[str, tuple] = METRICS) -> dict[str, Any]:
        metric = self.random.choice(list(ranges))
        expert_id = self.any(*EXPERTS)
        den = self.random.choice([-5, 0, 1, 5, 10, 10, 20])
        home_site = (
            SITES[int(expert_id) % len(SITES)]
            if expert_id and int(expert_id) < 17
            else "Larkmere"
        )
        outlier_scale = 40 if self.random.random() < 0.002 else 1
        metric_date = date(2026, 1, 30) + self.random.randrange(57) * DAY
        return {
            "expert_id": expert_id,
            "metric": self.mostly(metric, metric, metric.upper(), f"{metric} "),
            "client": self.mostly(
                "SUP-Quelvo", "MOB-Quelvo", "MOB-Quelvo", "sup-quelvo"
            ),
            "site": self.mostly(home_site, home_site, "Larkmere"),
            "metric_date": self.any(metric_date),
            "numerator": self.any(
                round(den * outlier_scale * self.random.uniform(*ranges[metric]))
            ),
            "denominator": self.any(den),
            "load_date": metric_date + self.random.choice([1, 1, 1, 2, 15]) * DAY,
        }

    def event(self) -> dict[str, Any]:
        payload = {
            "name": self.mostly("checklist_hit", "checklist_hit", "Checklist_Hit"),
            "time": self.any(*EVENT_TIMES),
            "behaviour": self.any(*SALES_CHECKLIST.behaviours, "Pitch", ""),
            "reservation_id": self.mostly(self.call()),
            "session_id": self.call(),
            "note": self.any("", "a note"),
        }
        entries = [entry for entry in payload.items() if self.random.random() > 0.03]
        return {
            "feed": self.random.choice(["desk", "web_a", "Desk"]),
            "load_date": self.mostly(
                "2026-03-20", "2026-02-26", "2026-02-27", "2026-3-9", "x"
            ),
            "payload": self.any(*[entries] * 20, []),
        }

    def handling(self) -> dict[str, Any]:
        return {
            "routing_key": self.any(*"aaaaaAbcde", "unknown"),
            "event_date": self.day(),
            "segstart": self.time(0, 0, 3600, 7200),
            "talk_sec": self.any(0, 100, 450, 900, 1800),
            "wrap_sec": self.any(0, 0, 45),
        }

    def segment(self) -> dict[str, Any]:
        return {
            **self.handling(),
            "reservation_id": self.call(),
            "interaction_id": self.any(self.random.randrange(4000)),
            "answering_id": self.employee(),
            "direction": self.mostly("inbound", "inbound", "outbound", "Inbound"),
            "disposition": self.mostly("handled", "consult", "cold_transfer", "missed"),
            "segstop": self.time(90, 1500, 1501, 5100, 9000),
        }

    def leg(self) -> dict[str, Any]:
        chained_leg_ids = [f"L{number}" for number in range(25)] * 12
        return {
            **self.handling(),
            "outbound_reservation_id": self.any(*CALLS, *chained_leg_ids),
            "inbound_reservation_id": self.any(*CALLS, *chained_leg_ids),
            "originating_id": self.employee(),
            "disposition": self.any(
                "handled", "handled", "abandoned", "canceled", "rejected"
            ),
            "abandon_sec": self.mostly(12),
        }

    def tag(self) -> dict[str, Any]:
        return {
            **self.business("Support"),
            "reservation_id": self.call(),
            "expert_id": self.any(*EXPERTS),
            "recording_link": self.any(*"abcdefghijklmnopZé", ""),
            "segstop": self.time(0, 90, 200, 200, 28800),
        }

    def transfer(self) -> dict[str, Any]:
        call_id = self.call()
        return {
            "reservation_id": call_id,
            "outdial_type": self.mostly("client", "client", "internal"),
            "disposition": self.mostly("transfer", "transfer", "Transfer"),
            "dialed_number": self.any("555-0100", "555-0101"),
            "event_date": self.day(),
            "outdial_segstart": self.time(
                *(range(300) if call_id == SKEWED_CALL_ID else (0, 1, 110))
            ),
        }

    def sale(self) -> dict[str, Any]:
        return {
            "reservation_id": self.call(),
            "feed": self.random.choice(["funnel_a", "funnel_b"]),
            "channel": self.mostly("voice", "voice", "Voice"),
            "business_unit": self.mostly("support", "mobility", "claims"),
            "product_group": self.mostly("Home Cover", "Home Cover", "Accessories"),
            "event_date": self.day(),
            "opportunity": self.any(1, 1, 1, 0, 2, -1),
            "offer_count": self.any(-1, 0, 3),
            "sale_count": self.any(0, 0, 0, -1, 2),
        }

    def action(self) -> dict[str, Any]:
        day = self.day()
        offset_from_5am = self.random.choice(
            [-timedelta(microseconds=1), timedelta(), DAY / 2]
        )
        return {
            "interaction_id": self.any(self.random.randrange(300)),
            "line_id": self.any(self.random.randrange(200)),
            "created_by": self.any(*LOGINS, "Web", " Web ", "web"),
            "created_at": day
            and datetime(day.year, day.month, day.day, 5) + offset_from_5am,
            "overridden": self.any(0, 0, 1),
            "flagged": self.any(0, 1, 1, 2),
        }

    def staged_line(self) -> dict[str, Any]:
        return {
            **self.business("Mobility"),
            "line_id": self.any(self.random.randrange(200)),
            "expert_id": self.mostly(self.any(*EXPERTS)),
            "segdate": self.day(),
        }

    def booking(self) -> dict[str, Any]:
        return {
            "booking_id": self.random.randrange(50),
            "expert_id": self.any(*EXPERTS[2:]),
            "session_date": self.any(*(END + days * DAY for days in (0, 1, 7, 14, 15))),
            "status": self.any("held", "held", "Held", "missed"),
            "topic": self.any("Pace", "pace", "Tone", ""),
        }

    def roster_period(self) -> dict[str, Any]:
        expert_login = {
            "expert_id": self.random.choice(EXPERTS),
            "login": self.any(*LOGINS),
        }
        return {**expert_login, **self.validity()}

    def route(self) -> dict[str, Any]:
        return {
            **self.business(self.random.choice(["Support", "Support", "Mobility"])),
            **self.validity(),
            "routing_key": self.random.choice("bcdDE"),
            "lang": self.any("English", "Es", ""),
            "subclient": self.any("Retail", "Retail", "MEXico"),
            "route_type": self.any("FL 1", "tech fl", "back office"),
            "sales_enabled": self.any("true", "TRUE", "false"),
        }

    def selection(self) -> dict[str, Any] | None:
        basis = self.mostly("percentile", "Percentile", *["calc"] * 8, "median")
        options = {
            "basis": basis,
            "cut": self.any(0.0, 0.25, 0.5, 0.5, 0.9, 11.0 if basis == "calc" else 1.0),
            "direction": self.any("higher_is_good", "LOWER_is_good"),
            "side": self.any("best", "Worst", "worst", "both"),
        }
        return self.any(options)

    def source(self) -> dict[str, Any]:
        kind, client, business_unit = self.random.choice(
            [
                *[("metric", "SUP-Quelvo", "Support")] * 3,
                ("metric", "MOB-Quelvo", None),
                ("adherence", "Q", self.random.choice("SM")),
                ("override", "Quelvo", "Mobility"),
                ("override", "Client Unknown", "Business Unit Unknown"),
                ("transfer", "Quelvo", "Support"),
            ]
        )
        return {
            "kind": self.any(*[kind] * 30, "Metric"),
            "metric": self.any(*METRICS, "hold time", "Sentiment ", "misspelt"),
            "client": self.any(client),
            "business_unit": self.any(business_unit),
            "selection": self.selection(),
        }

    def job(self, job_no: int) -> dict[str, Any]:
        exemplar = {
            **self.business("Support"),
            "kind": self.any("call", "transfer"),
            "min_seconds": self.any(None, -5, 0, 200, 1501, 9000),
        }
        return {
            **self.source(),
            "job_no": job_no,
            "job_name": self.any(
                "pace", "pace!", " é/x_", "", ".hidden", "a=b", "a*[b]"
            ),
            "date_start": self.any(*[START] * 8, START - 7 * DAY, END + DAY),
            "date_end": self.any(*[END] * 8, END - DAY),
            "cohort_id": self.any("1", "2", "_"),
            "coaching_override": self.any("Pace", ""),
            "reference_link": self.any("report"),
            "denominator_limit": self.any(None, -10, 0, 10, 50),
            "site_exclude": self.any(
                None, None, [], ["trn", "ZÜRN"], [None, "."], [""]
            ),
            "site_equals": self.mostly(None, "Larkmere", ""),
            "comparison": self.any(None, self.source()),
            "exemplar": self.any(None, exemplar),
        }
