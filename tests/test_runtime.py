"""Tests for shared scratch storage, concurrent Spark actions and the CLI."""

from types import SimpleNamespace

import pytest

from hustings.cli import find_jobs, main
from hustings.filesystem import FilePath
from hustings.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.tables import (
    make_employment_row,
    report,
    collect_sorted_tuples,
    write_tables,
)


def make_mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        (scratch_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    FilePath(spark, str(tmp_path)).discard()
    assert not FilePath(spark, scratch_files[0]).exists()
    assert outer_df.count() == 2 and tmp_path.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(find_jobs()) <= set(help_tokens)


def test_cli_runs_job_and_writes_outputs(spark, tmp_path, out_dir, capsys):
    rows = [
        make_employment_row(geo, status, 4.0, 2011)
        for geo in ("1001", "2001")
        for status in ("2", "1T2")
    ]
    data_dir = write_tables(tmp_path, employment_obs=rows)
    save_path = str(tmp_path / "saved")
    options = [
        "--out-dir",
        out_dir,
        "--department",
        "01",
        "--years",
        "2011",
        "--save",
        save_path,
    ]
    main(
        ["clean_unemployment", data_dir, *options, "--save-csv", str(tmp_path / "csv")]
    )
    (csv_file,) = (tmp_path / "csv").glob("part-*")
    assert csv_file.read_text().splitlines()[1] == "01001,2011,4.0,4.0,100.0"
    assert "01001" in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.parquet(save_path)) == [
        ("01001", 2011, 4.0, 4.0, 100.0)
    ]
    assert report(out_dir, "unemployment")["rows"]["filtered"] == 2
