"""Streams that are stopped, restarted and fed more files."""

import os
import shutil
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hustings.sources.keyed_table import KeyedTable
from hustings.sources.schemas import MODEL_FEATURES, SchemaError
from hustings.sources.warehouse import Warehouse
from hustings.statements import load_statement
from hustings.streaming import sinks, votes
from hustings.streaming.crime import read_current_crime_rates, stream_crime_rates
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    make_crime_row,
    make_election_result_row,
    make_source_table,
    collect_sorted_tuples,
)


class LandingZone:
    """A data folder into which one source table arrives in five files."""

    def __init__(self, folder: Path, data_dir: str, source: str):
        self.data_dir = str(folder)
        shutil.copytree(
            data_dir, folder, ignore=shutil.ignore_patterns(f"{source}.parquet")
        )
        self._table = pq.read_table(f"{data_dir}/{source}.parquet")
        self._folder = folder / f"{source}.parquet"
        self._folder.mkdir()

    def land(self, *numbers: int) -> None:
        for number in numbers:
            pq.write_table(self._table[number::5], self._folder / f"{number}.parquet")


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (votes.stream_commune_votes, "votes_2022"),
        (votes.stream_department_leader, "votes_2022"),
        (votes.stream_count_progress, "votes_2022"),
        (votes.stream_station_updates, "votes_2022_updates"),
        (stream_crime_rates, "crime_obs"),
    ],
)
def test_a_stream_starts_empty_resumes_after_a_crash_and_takes_up_new_files(
    spark, awkward_data, tmp_path, out_dir, monkeypatch, job, source
):
    def crash_after_storing(table, changes, revision):
        merge(table, changes, revision)
        if revision == 1:
            raise RuntimeError("made-up crash")

    landing = LandingZone(tmp_path / "data", awkward_data, source)
    merge = KeyedTable.merge
    assert job(spark, landing.data_dir, out_dir).collect() == []
    landing.land(4, 0, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "merge", crash_after_storing)
        job(spark, landing.data_dir, out_dir)

    landing.land(3, 1)
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    result = job(spark, landing.data_dir, out_dir)
    assert_same_rows(
        result.toArrow(), run_sql(load_statement(job.__name__), awkward_data)
    )


def test_a_single_file_is_streamed_in_several_batches_and_only_once(
    spark, small_data, out_dir
):
    first = collect_sorted_tuples(
        votes.stream_count_progress(spark, small_data, out_dir)
    )
    assert (
        collect_sorted_tuples(votes.stream_count_progress(spark, small_data, out_dir))
        == first
    )
    assert (
        len(
            list(
                Path(out_dir, "checkpoints", "count_progress", "commits").glob("[0-9]")
            )
        )
        == 3
    )


def test_a_folders_only_file_takes_several_batches_too(
    spark, awkward_data, tmp_path, out_dir
):
    landing = LandingZone(tmp_path / "landing zone é", awkward_data, "votes_2022")
    landing.land(0)
    votes.stream_count_progress(spark, landing.data_dir, out_dir)
    assert (
        len(
            list(
                Path(out_dir, "checkpoints", "count_progress", "commits").glob("[0-9]")
            )
        )
        == 3
    )
    landing.land(1, 2, 3, 4)
    result = votes.stream_count_progress(spark, landing.data_dir, out_dir)
    assert_same_rows(
        result.toArrow(), run_sql(load_statement("stream_count_progress"), awkward_data)
    )


def test_files_that_differ_from_the_declared_sheet_stop_the_stream(spark, tmp_path):
    renamed = make_source_table("votes_2022", []).rename_columns(
        {"unnamed_30": "nom_2"}
    )
    pq.write_table(renamed, tmp_path / "votes_2022.parquet")
    with pytest.raises(SchemaError, match="unnamed_30"):
        votes.stream_commune_votes(spark, str(tmp_path))


def test_the_recount_stream_keeps_only_message_ids_as_state(spark, small_data, out_dir):
    votes.stream_station_updates(spark, small_data, out_dir)
    (checkpoint,) = Path(out_dir, "checkpoints").iterdir()
    state = spark.read.format("state-metadata").load(str(checkpoint))
    assert collect_sorted_tuples(state, "operatorName") == [("dedupe",)]


def test_late_repeated_and_incomplete_recounts_leave_each_stations_latest(
    spark, tmp_path, out_dir, monkeypatch
):
    def recount(update_id, hour, **cells):
        entered = None if hour is None else datetime(2022, 4, 11, hour, tzinfo=UTC)
        return make_election_result_row(
            2022, update_id=update_id, saisi_le=entered, **cells
        )

    def deliver(name, *rows):
        pq.write_table(
            make_source_table("votes_2022_updates", rows), folder / f"{name}.parquet"
        )
        stations = votes.stream_station_updates(spark, str(tmp_path), out_dir)
        assert collect_sorted_tuples(
            votes.read_current_station_updates(Warehouse(spark, out_dir))
        ) == collect_sorted_tuples(stations)
        return collect_sorted_tuples(
            stations, "code_bureau", "update_id", "votants", "n_updates"
        )

    (folder := tmp_path / "votes_2022_updates.parquet").mkdir()
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    assert votes.stream_station_updates(spark, str(tmp_path), out_dir).collect() == []

    # These recounts are made up for the test.
    first = recount(5, 10, votants=50)
    unnumbered = recount(None, None, code_bureau="")
    nowhere = [recount(1, 23, code_bureau=None), recount(2, 23, code_commune=None)]
    blank = ("", None, 0, 1)
    assert deliver("a", first, first, unnumbered, *nowhere) == [
        blank,
        ("0001", 5, 50, 1),
    ]
    older = [recount(4, 10), recount(8, 9), recount(9, None)]
    assert deliver("b", first, unnumbered, *older) == [blank, ("0001", 5, 50, 4)]

    # Without its commit, the batch that the snapshot already holds is run again.
    for commit in Path(out_dir, "checkpoints", "station_recounts", "commits").glob(
        "*1*"
    ):
        commit.unlink()
    assert deliver("c", *older, recount(6, 10, votants=None)) == [
        blank,
        ("0001", 6, None, 5),
    ]
    assert deliver("empty") == [blank, ("0001", 6, None, 5)]


def test_each_batch_brings_the_crime_rates_of_its_communes_up_to_date(
    spark, tmp_path, out_dir, monkeypatch
):
    def merge_and_look(table, changes, revision):
        changed = merge(table, changes, revision).count()
        rates = read_current_crime_rates(Warehouse(spark, out_dir))
        seen.append(
            (changed, collect_sorted_tuples(rates, "code_geo", "taux_delinquance"))
        )

    (folder := tmp_path / "crime_obs.parquet").mkdir()
    arrivals = [("59001", 1.0, 100.0), ("59002", 2.0, 100.0), ("59001", 5.0, 300.0)]
    for number, row in enumerate(arrivals):
        path = folder / f"{number}.parquet"
        pq.write_table(make_source_table("crime_obs", [make_crime_row(*row)]), path)
        os.utime(path, (time.time() + number - 10,) * 2)
    seen, merge = [], KeyedTable.merge
    monkeypatch.setattr(KeyedTable, "merge", merge_and_look)
    stream_crime_rates(spark, str(tmp_path), out_dir)
    assert seen == [
        (1, [("59001", 10)]),
        (1, [("59001", 10), ("59002", 20)]),
        (1, [("59001", 30), ("59002", 20)]),
    ]
    assert not Path(out_dir, "checkpoints", "crime_rates", "state").exists()


def test_a_late_flag_withdraws_the_unflagged_crime_rows(spark, tmp_path, out_dir):
    def deliver(name, *rows):
        pq.write_table(make_source_table("crime_obs", rows), folder / f"{name}.parquet")
        rates = stream_crime_rates(spark, str(tmp_path), out_dir)
        return collect_sorted_tuples(rates, "code_geo", "nb_faits_total")

    (folder := tmp_path / "crime_obs.parquet").mkdir()
    unflagged = [
        make_crime_row(code, 1.0, 10.0, est_diffuse=None) for code in ("59001", "59002")
    ]
    assert deliver("a", *unflagged) == [("59001", 1.0), ("59002", 1.0)]
    assert deliver("b", make_crime_row("59002", 5.0, 10.0)) == [("59002", 5.0)]
