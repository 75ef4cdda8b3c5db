from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortsmith import InvalidJobError, OutputFolder
from cohortsmith.sinks import scratch
from cohortsmith.sinks.outputs import output_name
from tests.support import collect_rows, read_parquet_rows

RUN_DATE = date(2026, 3, 12)


@pytest.mark.parametrize(
    ("job", "cohort_id", "name"),
    [
        (" Pace / everyone (é)", "16", "Pace_everyone_cohort_16_2026-03-12"),
        ("../a__b", "", ".._a_b_cohort_2026-03-12"),
        ("", "v1.2-x", "cohort_v1.2-x_2026-03-12"),
    ],
)
def test_output_name_is_sanitised_and_includes_run_date(job, cohort_id, name):
    assert output_name(job, cohort_id, RUN_DATE) == name


def test_publish_adds_version_suffix_instead_of_overwriting(spark, frame, tmp_path):
    root = tmp_path / "not" / "yet"
    folder = OutputFolder(spark, str(root))
    assert folder.publish(frame("n int", (1,)), "job") == "job"
    (root / "job_v2").write_text("someone else's")
    assert folder.publish(frame("n int", (3,)), "job", "csv") == "job_v3"
    assert folder.names() == ["job", "job_v3"]
    assert [collect_rows(folder.read(name)) for name in folder.names()] == [
        [(1,)],
        [(3,)],
    ]
    assert (root / "job_v2").read_text() == "someone else's"
    with pytest.raises(InvalidJobError, match="no complete output"):
        folder.read("job_v2")


def test_publish_archives_incomplete_output_and_reuses_its_name(spark, frame, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.place(folder.stage(frame("n int", (1,)), "parquet"), "job")
    assert folder.names() == []
    assert folder.publish(frame("n int", (2,)), "job") == "job"
    (archived_path,) = tmp_path.glob("_incomplete/*/job")
    assert (
        collect_rows(folder.read("job")),
        read_parquet_rows(archived_path, "n"),
    ) == ([(2,)], [(1,)])


def test_csv_round_trip_is_lossless(spark, frame, tmp_path):
    strings = [
        None,
        "",
        " ",
        " pad ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        "a\\",
    ]
    strings += ['\\"', "\\N", "null", "#note", "007", "霧見台", "\t", "﻿x"]
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    rows = [(value, value, 0.1 + 0.2, timestamp) for value in strings] + [(None,) * 4]
    input_df = frame("a string, b string, calc double, at timestamp_ntz", *rows)
    folder = OutputFolder(spark, str(tmp_path))
    result_df = folder.read(folder.publish(input_df, "job", "csv"))
    assert result_df.dtypes == input_df.dtypes
    assert sorted(collect_rows(result_df), key=repr) == sorted(rows, key=repr)


def test_stage_each_preserves_sort_order_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    staged_outputs = OutputFolder(spark, str(tmp_path)).stage_each(
        spark.range(600), F.col("id") % 2, [0, 1, 2], [F.desc("id")], ["id"], "parquet"
    )
    assert len(list(Path(str(staged_outputs[0].location)).glob("part-*"))) > 1
    assert read_parquet_rows(staged_outputs[0].location, "id") == [
        (n,) for n in range(598, -1, -2)
    ]
    assert spark.read.parquet(str(staged_outputs[2].location)).columns == ["id"]


class TestScratch:
    @pytest.fixture(autouse=True)
    def own_folders(self, monkeypatch):
        monkeypatch.setattr(scratch, "_own_folders", {})

    def test_writes_to_checkpoint_dir_and_cleans_up_only_own_tables(self, spark):
        checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
        existing_paths = set(checkpoint_dir.iterdir())
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.materialize(spark.range(3)).inputFiles()
        )
        assert set(checkpoint_dir.iterdir()) > existing_paths
        scratch.release_scratch(spark)
        assert set(checkpoint_dir.iterdir()) == existing_paths

    def test_rejects_cluster_without_checkpoint_dir(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.not.set")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(InvalidJobError, match="all executors share"):
            scratch.allocate_scratch_path(spark, "table")
