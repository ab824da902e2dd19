"""Tests for the population, unemployment and crime jobs on small handwritten inputs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hustings.plans.indicators import population
from hustings.plans.indicators.crime import (
    WIDE_RATES_TABLE,
    clean_crime,
    crime_indicator_pivot,
    crime_rates_wide,
)
from hustings.plans.indicators.crime_delivery import (
    CURRENT_CRIME_TABLE,
    DELIVERED_LINES_TABLE,
    crime_file_load,
    crime_year_refresh,
)
from hustings.plans.indicators.population import (
    clean_population_2011_2016,
    clean_population_2021,
)
from hustings.plans.indicators.unemployment import (
    clean_unemployment,
    employment_delimited_load,
    read_employment_export,
)
from tests.tables import (
    make_crime_file_rows,
    get_file_mtimes,
    make_employment_row,
    make_crime_row,
    report,
    make_census_sheet_rows,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

DETAILED_SHEET = [
    ["Titre"],
    [
        "Population\nmunicipale",
        "Code commune",
        "Nom de la commune",
        " Code département",
    ],
    ["461", "1", "Bourg", "59"],
    ["1 234", "2", "Val", "1"],
    ["Source : recensement"],
]


def list_curated_tables(out_dir):
    return sorted(path.name for path in Path(out_dir, "curated").iterdir())


def test_census_writes_per_year_and_combined_tables(spark, tmp_path, out_dir):
    sheets = [
        *make_census_sheet_rows(2011, "59", DETAILED_SHEET),
        *make_census_sheet_rows(2016, "59", DETAILED_SHEET[1:3]),
        *make_census_sheet_rows(
            2016, "02", [["Code région", "Habitants"], ["32", "5"]]
        ),
    ]
    data_dir = write_tables(tmp_path, population_sheets=sheets)
    curated_df = clean_population_2011_2016(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        curated_df, "annee", "code_commune", "population_municipale", "code_canton"
    ) == [
        (2011, "01002", None, None),
        (2011, "59001", 461.0, None),
        (2016, "59001", 461.0, None),
    ]
    assert list_curated_tables(out_dir) == [
        "population_2011",
        "population_2011_2016",
        "population_2016",
    ]
    (rejected_sheet,) = spark.read.parquet(
        f"{out_dir}/reports/rejected_sheets_2016"
    ).collect()
    assert (rejected_sheet.departement, rejected_sheet.names) == (
        "02",
        ["Code région", "Habitants"],
    )
    assert report(out_dir, "population_2011_2016")["years"]["2011"] == {
        "n_rows": 2,
        "n_communes": 2,
        "n_missing": 11,
        "min_population": 461.0,
        "max_population": 461.0,
    }


def test_empty_census_year_writes_no_table(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, population_sheets=make_census_sheet_rows(2016, "59", DETAILED_SHEET)
    )
    curated_df = clean_population_2011_2016(spark, data_dir, out_dir, department="01")
    assert collect_sorted_tuples(curated_df, "code_commune") == [("01002",)]
    assert list_curated_tables(out_dir) == ["population_2016"]
    assert (
        clean_population_2011_2016(spark, data_dir, department="75").columns
        == curated_df.columns
    )


def test_census_failures_are_isolated_per_year(spark, tmp_path, out_dir, monkeypatch):
    def fail_in_2011(sheets, department):
        return original_detailed_population(sheets, department).where(
            F.assert_true(F.col("annee") != 2011).isNull()
        )

    original_detailed_population = population.detailed_population
    monkeypatch.setattr(population, "detailed_population", fail_in_2011)
    sheets = make_census_sheet_rows(
        2011, "59", DETAILED_SHEET
    ) + make_census_sheet_rows(2016, "59", DETAILED_SHEET)
    data_dir = write_tables(tmp_path, population_sheets=sheets)
    assert collect_sorted_tuples(
        clean_population_2011_2016(spark, data_dir, out_dir), "annee"
    ) == [(2016,), (2016,)]
    assert list_curated_tables(out_dir) == ["population_2016"]
    assert list(report(out_dir, "population_2011_2016")["failed_years"]) == ["2011"]


def test_clean_population_2021_accepts_custom_year_header_line_and_table(
    spark, tmp_path, out_dir
):
    header = [
        "Pop. TOTALE",
        "Nom de la commune",
        "Commune (code)",
        "Population municipale",
    ]
    communes = [["4 235", "Val", " 2", "4\xa0203"], ["x", None, "3", "5"]]
    sheets = [
        *make_census_sheet_rows(2026, "2A", [[], header, *communes]),
        *make_census_sheet_rows(2026, "2B", [[], header[1:], ["Pré", "1", "9"]]),
    ]
    data_dir = write_tables(tmp_path, population_sheets=sheets)
    clean_population_2021(
        spark, data_dir, out_dir, year=2026, header_line=1, table="census"
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{out_dir}/census")) == [
        ("2A002", "002", "Val", 4203, 4235, 2026),
        ("2A003", "003", None, 5, None, 2026),
    ]
    rejected_df = spark.read.parquet(f"{out_dir}/reports/rejected_sheets_2026")
    assert collect_sorted_tuples(rejected_df) == [(2026, "2B", ["totale"], header[1:])]
    summary = report(out_dir, "population_2026")["years"]["2026"]
    assert (summary["median_population"], summary["total_population"]) == (2104.0, 4208)


def test_unemployment_join_keeps_duplicate_keys_and_drops_unmatched_rows(
    spark, tmp_path, out_dir
):
    rows = [
        make_employment_row("59001", "2", 10.0),
        make_employment_row(" 59001", "2", 20.0),
        make_employment_row("59001", "1T2", 80.0),
        make_employment_row("59002", "2", 5.0),
        make_employment_row("59", "2", 1.0),
        make_employment_row("59", "1T2", 1.0),
        make_employment_row("59001", "1T2", 1.0, year=2011),
    ]
    data_dir = write_tables(tmp_path, employment_obs=rows)
    rates_df = clean_unemployment(spark, data_dir, out_dir, department="59")
    assert collect_sorted_tuples(rates_df) == [
        ("59001", 2016, 10.0, 80.0, 12.5),
        ("59001", 2016, 20.0, 80.0, 25.0),
    ]
    assert rates_df.where("annee = 2022").count() == 0
    assert report(out_dir, "unemployment") == {
        "rows": {"read": 5, "filtered": 4, "unemployed": 3, "active": 1},
        "years": {
            "2016": {"n_rows": 2, "n_communes": 1, "min_rate": 12.5, "max_rate": 25.0}
        },
    }


def test_read_employment_export_scans_only_requested_year_partition(
    spark, tmp_path, out_dir
):
    rows = [make_employment_row("01001", "2", 1.0, year) for year in (2016, 2022, None)]
    employment_delimited_load(
        spark, write_tables(tmp_path, employment_obs=rows), out_dir
    )
    export_dir = Path(out_dir, "exports", "employment_obs")
    (export_dir / "time_period=2016" / "damaged.csv").write_text(
        "made up to stop any load\nx\n"
    )
    loaded_df = read_employment_export(spark, str(export_dir), 2022)
    assert collect_sorted_tuples(loaded_df, "row_id", "geo", "time_period") == [
        (2, "01001", 2022)
    ]


@pytest.mark.parametrize(
    ("flags", "n_cases"),
    [
        (["DIFF", "ndiff", None], 1.0),
        (["diff", "diff ", "diff"], 5.0),
        ([None, None, None], 7.0),
    ],
)
def test_clean_crime_filters_to_published_rows_unless_all_flags_are_null(
    spark, tmp_path, flags, n_cases
):
    rows = [
        make_crime_row("59001", 2.0**i, 100.0, est_diffuse=flag)
        for i, flag in enumerate(flags)
    ]
    rows += [
        make_crime_row("59001", None, 100.0),
        make_crime_row("59001", 9.0, 100.0, annee=2019),
    ]
    curated_df = clean_crime(spark, write_tables(tmp_path, crime_obs=rows))
    assert collect_sorted_tuples(curated_df) == [
        ("59001", 2016, n_cases, 100.0, 1, 10 * n_cases)
    ]


def test_clean_crime_reports_row_counts_after_each_filter(spark, tmp_path, out_dir):
    rows = [
        make_crime_row("1001", 3.0, 100.0),
        make_crime_row("01001", None, 300.0, taux_pour_mille="1,5", indicateur="VOLS"),
        make_crime_row("01002", 1.0, 0.0),
        make_crime_row("01003", 1.0, 9.0, est_diffuse="ndiff"),
        make_crime_row("01004", None, 9.0),
        make_crime_row(None, 1.0, 9.0),
    ]
    curated_df = clean_crime(spark, write_tables(tmp_path, crime_obs=rows), out_dir)
    assert collect_sorted_tuples(curated_df) == [
        ("01001", 2016, 3.0, 200.0, 2, 15.0),
        ("01002", 2016, 1.0, 0.0, 1, None),
    ]
    expected_rates = dict.fromkeys(["min_rate", "median_rate", "max_rate"], 15.0)
    assert report(out_dir, "crime") == {
        "rows": {"read": 6, "filtered": 5, "with_figures": 4, "published": 3},
        "years": {"2016": {"n_communes": 2, **expected_rates}},
    }


def test_missing_crime_code_column_error_lists_available_columns(spark, tmp_path):
    table = make_source_table("crime_obs", []).rename_columns({"codgeo_2025": "zone"})
    pq.write_table(table, tmp_path / "crime_obs.parquet")
    with pytest.raises(ValueError, match="codgeo.*zone"):
        clean_crime(spark, str(tmp_path))


def test_crime_pivot_resolves_column_name_collisions(spark, tmp_path, out_dir):
    labels = ["Vols (nuit)", "VOLS NUIT", "Annee"]
    rows = [
        make_crime_row("59001", i + 1.0, 1000.0, indicateur=label)
        for i, label in enumerate(labels)
    ]
    rows.append(make_crime_row("59002", 4.0, 1000.0, indicateur="Annee"))
    data_dir = write_tables(tmp_path, crime_obs=rows)
    crime_indicator_pivot(spark, data_dir, out_dir)
    wide_df = spark.read.parquet(f"{out_dir}/{WIDE_RATES_TABLE}")
    assert collect_sorted_tuples(
        wide_df, "code_geo", "annee", "vols_nuit__2", "vols_nuit__1", "annee__1"
    ) == [
        ("59001", 2016, 1.0, 2.0, 3.0),
        ("59002", 2016, None, None, 4.0),
    ]
    expected_collisions = {
        "Annee": "annee__1",
        "VOLS NUIT": "vols_nuit__1",
        "Vols (nuit)": "vols_nuit__2",
    }
    assert report(out_dir, "crime_by_kind")["clashing_labels"] == expected_collisions


def test_crime_pivot_supports_high_cardinality_offence_types(spark, tmp_path):
    rows = [
        make_crime_row("59001", 1.0, 1000.0, indicateur=f"Kind {i:05d}")
        for i in range(10_001)
    ]
    wide_df = crime_rates_wide(
        spark, write_tables(tmp_path, crime_obs=rows), as_columns=True
    )
    assert wide_df.columns == [
        "code_geo",
        "annee",
        *(f"kind_{i:05d}" for i in range(10_001)),
    ]


def test_malformed_lines_are_quarantined_with_rejection_reason(
    spark, tmp_path, out_dir
):
    # These malformed lines are synthetic.
    malformed_lines = ['2022;"1;x', "2022;1", "soon;1;x"]
    lines = ["annee;CODGEO;indicateur", '2022;1001;"Dépôts; ""x"""', *malformed_lines]
    file_rows = make_crime_file_rows("a.csv", lines) + make_crime_file_rows(
        "b.csv", ["annee;zone", "2022;1"]
    )
    loaded_df = crime_file_load(
        spark, write_tables(tmp_path, crime_lines=file_rows), out_dir
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("a.csv", 1, "01001", 2022, 'Dépôts; "x"', *[None] * 5)
    ]
    rejected_df = spark.read.parquet(
        f"{out_dir}/{DELIVERED_LINES_TABLE}/accepted=false"
    )
    assert collect_sorted_tuples(
        rejected_df, "fichier", "ligne", "reason", "octets"
    ) == [
        ("a.csv", 2, "broken_quoting", b'2022;"1;x'),
        ("a.csv", 3, "wrong_field_count", b"2022;1"),
        ("a.csv", 4, "malformed_annee", b"soon;1;x"),
        ("b.csv", 1, "no_code_column", b"2022;1"),
    ]
    invalid_files_df = spark.read.parquet(
        f"{out_dir}/reports/files_without_code_column"
    )
    assert collect_sorted_tuples(invalid_files_df) == [("b.csv", ["annee", "zone"])]


def test_crime_refresh_overwrites_only_delivered_year_partitions(
    spark, tmp_path, out_dir
):
    def run_refresh(*lines):
        delivery_rows = make_crime_file_rows(
            "a.csv", ["codgeo;annee;nombre;insee_pop", *lines]
        )
        data_dir = write_tables(
            tmp_path, crime_obs=observations, crime_lines=delivery_rows
        )
        return collect_sorted_tuples(
            crime_year_refresh(spark, data_dir, out_dir), "annee", "code_geo", "origin"
        )

    observations = [
        make_crime_row("59001", 1.0, 10.0, annee=year) for year in (2016, 2022)
    ]
    assert run_refresh() == [(2016, "59001", "initial"), (2022, "59001", "initial")]
    unchanged_partition = Path(out_dir, CURRENT_CRIME_TABLE, "annee=2016")
    original_mtimes = get_file_mtimes(unchanged_partition)
    assert run_refresh("59002;2022;1;10", "59003;2023;1;10") == [
        (2016, "59001", "initial"),
        (2022, "59002", "delivery"),
        (2023, "59003", "delivery"),
    ]
    assert get_file_mtimes(unchanged_partition) == original_mtimes
