"""Tests for line-level deduplication across documents."""

from pyspark.sql import functions as F

from cohortsmith.llm.line_dedup import drop_common_lines
from tests.support import assert_rows_equal, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"
BOILERPLATE_LINE = "Écoutez: this line has forty code points"


def test_keeps_common_line_only_in_document_with_max_id(frame):
    variant = " \t" + BOILERPLATE_LINE.upper() + "\r"
    docs = frame(
        DOCS_SCHEMA,
        (1, f"a\n{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}\n"),
        (2, BOILERPLATE_LINE),
        (3, f"{variant}\nc"),
        (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE.lower()}"),
        (5, f"{BOILERPLATE_LINE}\n{variant}"),
    )
    deduplicated = drop_common_lines(docs)
    assert_rows_equal(
        deduplicated,
        [
            (1, "a\nb\n", 5, 2),
            (2, "", 1, 1),
            (3, "c", 2, 1),
            (4, BOILERPLATE_LINE.lower(), 2, 1),
            (5, f"{BOILERPLATE_LINE}\n{variant}", 2, 0),
        ],
    )
    assert not any(
        operator in get_physical_plan(deduplicated) for operator in ("Python", "Arrow")
    )


def test_keeps_short_lines_and_lines_in_only_four_documents(frame):
    short_rows = [(n, BOILERPLATE_LINE[:-1] + "  ") for n in range(9)]
    rare_rows = [(n % 4, BOILERPLATE_LINE) for n in range(12)]
    assert_rows_equal(
        drop_common_lines(frame(DOCS_SCHEMA, *short_rows, *rare_rows)),
        [(*row, 1, 0) for row in short_rows + rare_rows],
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    boilerplate_rows = [(n, BOILERPLATE_LINE) for n in (1, 1, 2, 3, 4, 9)]
    long_text = f"x\n{BOILERPLATE_LINE}\n" * 50_000
    docs = frame(
        DOCS_SCHEMA,
        *boilerplate_rows,
        (1, "own\nlines"),
        (None, long_text),
        (6, None),
        (7, ""),
    )
    docs = docs.withColumns(
        {"n_lines": F.lit("clash"), "dropped": F.lit(0), "a.b": F.lit(0)}
    )
    deduplicated = drop_common_lines(docs)
    assert deduplicated.columns == [*docs.columns, "n_dropped"]
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "n_lines", "n_dropped"),
        [
            *((n, "", 1, 1) for n in (1, 1, 2, 3, 4)),
            (9, BOILERPLATE_LINE, 1, 0),
            (1, "own\nlines", 2, 0),
            (None, "x\n" * 50_000, 100_001, 50_000),
            (6, None, 1, 0),
            (7, "", 1, 0),
        ],
    )


def test_handles_empty_input(frame):
    assert drop_common_lines(frame(DOCS_SCHEMA)).count() == 0
