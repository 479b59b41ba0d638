"""Tests for interrupting and resuming a full study run."""

from functools import partial
from pathlib import Path

import pytest

from chartreach import Study
from chartreach.plans import answers, full_run
from chartreach.plans.full_run import STAGE_NAMES, StudyRun
from chartreach.sources.filesystem import InputError
from tests.datasets import write_part
from tests.helpers import (
    assert_same_rows,
    chart_row,
    feature_row,
    get_data_file_mtimes,
    stopping_at,
    tuples,
)


def test_interrupted_run_resumes_and_rebuilds_corrupt_output(spark, messy, tmp_path):
    input_paths = f"{messy.folder}/charts.parquet", f"{messy.folder}/features.parquet"
    make_run = partial(
        StudyRun, spark, *input_paths, str(tmp_path), database="resumed_study"
    )
    with stopping_at(answers, "publish_answers", after=True):
        make_run().run()
    assert not (tmp_path / "reports").exists()

    joined_mtimes = get_data_file_mtimes(tmp_path / "joined")
    assert make_run().run() == ["analysis", "reports"]
    assert make_run().run() == []

    next((tmp_path / "results" / "q2").glob("part-*")).write_text("cut short")
    assert make_run().run() == ["analysis", "reports"]
    assert get_data_file_mtimes(tmp_path / "joined") == joined_mtimes
    assert_same_rows(tuples(make_run().row_counts()), messy.stated("full_run"))
    assert (
        len(list((tmp_path / "results").iterdir())),
        len(list((tmp_path / "reports").iterdir())),
    ) == (10, 5)
    assert spark.sql("SELECT count(*) FROM resumed_study.analysis_view").first()[0] > 0


@pytest.fixture
def small_run(spark, tmp_path):
    write_part(
        tmp_path / "charts.parquet",
        "charts",
        [chart_row(day="2020-05-01"), chart_row(day="2021-05-01")],
    )
    write_part(tmp_path / "features.parquet", "features", [feature_row()])
    return partial(
        StudyRun,
        spark,
        *(
            str(tmp_path / name)
            for name in ("charts.parquet", "features.parquet", "out")
        ),
    )


def test_stage_rejects_upstream_output_from_different_parameters_or_input(
    small_run, tmp_path
):
    with pytest.raises(InputError, match="needs stage 'split'"):
        small_run().run("prepare")
    for stage in STAGE_NAMES[:3]:
        small_run().run(stage)
    with pytest.raises(InputError, match="needs stage 'prepare'"):
        small_run(Study(year=2020)).run("analysis")

    write_part(tmp_path / "charts.parquet", "charts", [chart_row(day="2021-06-01")])
    with pytest.raises(InputError, match="needs stage 'split'"):
        small_run().run("analysis")
    small_run().run("split")
    assert [
        path.name for path in Path(small_run().folder.monthly_charts).glob("ym=*")
    ] == ["ym=2021-06"]


def test_failed_stage_blocks_downstream_stages(small_run, tmp_path):
    with stopping_at(full_run, "store_joined_table"):
        small_run().run()
    assert not (tmp_path / "out" / "results").exists()


def test_missing_input_fails_before_writing_output(spark, messy_dir, tmp_path):
    with pytest.raises(InputError, match="not found.*features"):
        StudyRun(
            spark,
            f"{messy_dir}/charts.parquet",
            str(tmp_path / "features"),
            str(tmp_path),
        ).run()
    assert not list(tmp_path.iterdir())


def test_run_rejects_output_path_overlapping_input(spark, messy_dir, tmp_path):
    with pytest.raises(InputError, match="overlaps the input"):
        StudyRun(
            spark,
            f"{messy_dir}/charts.parquet",
            str(tmp_path / "raw" / "features" / "all.csv"),
            str(tmp_path),
        )
