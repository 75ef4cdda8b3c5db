import pytest

from cohortsmith import InvalidJobError, MissingColumnError, OutputFolder, Overlap
from cohortsmith.cli import execute, parse_arguments
from cohortsmith.sinks.exports import export_cohort, write_overlap
from cohortsmith.sources.cohort_files import read_cohort
from cohortsmith.sources.csv_dialect import create_csv_reader
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def cohort(frame):
    return lambda *ids: frame("expert_id string", *((id_,) for id_ in ids))


@pytest.fixture(scope="module")
def overlap(cohort):
    return Overlap.of(
        {
            "week.2": cohort("9", "10", "3", "3", None),
            "week 1": cohort("3", "4"),
            "none": cohort(),
        }
    )


def test_summary_preserves_cohort_order_and_sorts_ids_as_strings(overlap):
    assert collect_rows(overlap.membership_summary.orderBy("sort_pos")) == [
        ("3", 2, ["week.2", "week 1"], 1),
        ("10", 1, ["week.2"], 2),
        ("4", 1, ["week 1"], 3),
        ("9", 1, ["week.2"], 4),
    ]


def test_exports_include_headers_and_empty_cohorts(spark, overlap, tmp_path):
    write_overlap(overlap, f"{tmp_path}/report")

    def read_export(name):
        return create_csv_reader(spark).load(f"{tmp_path}/report_{name}")

    assert read_export("pairwise").columns == ["cohort", "week.2", "week 1", "none"]
    assert collect_rows(read_export("pairwise")) == [
        ("week.2", "3", "1", "0"),
        ("week 1", "1", "2", "0"),
        ("none", "0", "0", "0"),
    ]
    assert collect_rows(read_export("summary"))[0] == (
        "3",
        "2",
        '["week.2","week 1"]',
        "1",
    )
    assert ("4", "false", "true", "false") in collect_rows(
        read_export("presence_matrix")
    )


def test_ids_of_different_types_are_compared_as_strings(frame, cohort):
    result = Overlap.of(
        {"a": frame("expert_id bigint", (1,), (None,)), "b": cohort("1", "01")}
    )
    assert_rows_equal(
        result.pairwise, [("a", "a", 1), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2)]
    )


@pytest.mark.parametrize("extension", ["csv", "TSV", "txt", "Parquet"])
def test_read_cohort_infers_format_from_extension_and_preserves_ids(
    spark, frame, tmp_path, extension
):
    ids = ["007", " 7", "", None, "a,b", "a\tb", 'a"b', "a\nb"]
    rows = [(id_, "x") for id_ in ids]
    path = f"{tmp_path}/cohort.{extension}"
    export_cohort(frame("expert_id string, site string", *rows), path)
    assert_rows_equal(read_cohort(spark, path), rows)


def test_read_cohort_handles_csv_with_utf8_bom(spark, tmp_path):
    path = tmp_path / "cohort.csv"
    path.write_bytes("expert_id,site\r\n007,Zürn\r\n8,\r\n".encode("utf-8-sig"))
    assert collect_rows(read_cohort(spark, path), "expert_id", "site") == [
        ("007", "Zürn"),
        ("8", None),
    ]


def test_cli_compares_job_output_with_cohort_file(spark, cohort, tmp_path):
    OutputFolder(spark, str(tmp_path)).publish(cohort("1", "2"), "pace_v1.2", "csv")
    (tmp_path / "locked.txt").write_text("expert_id\n2\n")
    cohort_args = [f"new={tmp_path}/pace_v1.2/", f"old={tmp_path}/locked.txt"]
    assert (
        execute(
            spark, parse_arguments(["overlap", *cohort_args, f"--prefix={tmp_path}/x"])
        )
        == 0
    )
    pairwise_df = create_csv_reader(spark).load(f"{tmp_path}/x_pairwise")
    assert collect_rows(pairwise_df) == [("new", "2", "1"), ("old", "1", "1")]


def test_rejects_unsupported_extension_and_missing_id_column(spark, cohort):
    with pytest.raises(InvalidJobError, match="unsupported"):
        read_cohort(spark, "cohort.json")
    with pytest.raises(MissingColumnError, match="cohort 'b'"):
        Overlap.of({"a": cohort("1"), "b": cohort("1").toDF("id")})
