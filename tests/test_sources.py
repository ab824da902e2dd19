"""Tests for file readers and writers, schema enforcement and stored tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hustings.filesystem import FilePath
from hustings.plans.audits.files import inferred_columns
from hustings.plans.elections.curated import clean_votes_2017
from hustings.plans.indicators.crime import clean_crime
from hustings.plans.indicators.crime_delivery import crime_file_check
from hustings.plans.indicators.population import (
    clean_population_2011_2016,
    clean_population_2021,
)
from hustings.plans.indicators.unemployment import (
    clean_unemployment,
    unemployment_by_age,
)
from hustings.runtime import create_small_dataframe
from hustings.sources.delimited import (
    TitledFiles,
    read_delimited,
    write_delimited,
    write_titled,
)
from hustings.sources.keyed_table import KeyedTable
from hustings.sources.lines import read_lines, split_fields, unquote
from hustings.sources.schemas import SchemaError, enforce_schema, parse_ddl, to_ddl
from hustings.sources.warehouse import YEAR_PARTITION_COLUMNS, Warehouse
from tests.tables import get_file_mtimes, report, collect_sorted_tuples

SCHEMA = parse_ddl("row_id bigint, text string, number double")
TEXTS = [
    *("007", " padded\t", "", None, "NA", "null", "#1", "été"),
    *(
        'a;"b",c',
        '"',
        "back\\slash\\",
        "a\nb",
        "a\r\nb\r",
        "\n\n",
        "row_id;text;number",
        "Title",
    ),
    *(";\n;", ";\n;", '"\n"'),
]
ROWS = [
    (number, text, [0.1 + 0.2, None, -1e-300][number % 3])
    for number, text in enumerate(TEXTS)
]


@pytest.fixture
def tiny_splits(spark):
    """Return a session that reads even small files as multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    return session


def test_delimited_round_trip_preserves_values(spark, out_dir):
    write_delimited(create_small_dataframe(spark, ROWS, to_ddl(SCHEMA)), out_dir)
    assert collect_sorted_tuples(read_delimited(spark, out_dir, SCHEMA)) == ROWS


def test_read_delimited_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id;number;text\n1;2;3\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delimited(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("title_lines", [[], ["Title", "", ""], ['a stray " quote']])
def test_titled_files_round_trip_preserves_values(tiny_splits, out_dir, title_lines):
    df = create_small_dataframe(tiny_splits, ROWS, to_ddl(SCHEMA))
    write_titled(df.repartition(2), out_dir, title_lines)
    files = list(Path(out_dir).glob("part-*"))
    preamble = [*title_lines, "row_id;text;number"]
    assert [file.read_text().split("\n")[: len(preamble)] for file in files] == [
        preamble,
        preamble,
    ]

    reader = TitledFiles(tiny_splits, out_dir, len(title_lines))
    assert reader.header() == list(SCHEMA)
    assert collect_sorted_tuples(reader.read(SCHEMA)) == ROWS


def test_titled_files_reject_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Title\na;b\n")
    (tmp_path / "b.csv").write_text("Title\nb;a\n")
    with pytest.raises(SchemaError, match="headers differ"):
        TitledFiles(spark, str(tmp_path), 1).header()


def test_line_numbers_are_consecutive_across_input_splits(tiny_splits, tmp_path):
    lines = [b"line %d \xe9" % number if number % 7 else b"" for number in range(60)]
    for name in "ab":
        (tmp_path / name).write_bytes(b"\n".join(lines) + b"\n")
    lines_df = read_lines(tiny_splits, str(tmp_path))
    assert collect_sorted_tuples(lines_df, "ligne", "octets") == sorted(
        2 * list(enumerate(lines))
    )
    by_row_id = collect_sorted_tuples(lines_df, "fichier", "row_id", "ligne")
    assert [line for *_, line in by_row_id] == 2 * list(range(60))


def test_records_are_split_at_unquoted_semicolons(spark):
    expected = {
        'a;"b;""c""";;""': ["a", 'b;"c"', "", ""],
        "": [""],
        '"open;b': None,
        'a"b;c': None,
        '"a"b;c': None,
        '"' + 'x""' * 50_000 + '"' + ";" * 20_000: ['x"' * 50_000] + [""] * 20_000,
    }
    records_df = create_small_dataframe(spark, zip(expected), "record string")
    fields_df = records_df.select(
        "record", F.transform(split_fields(F.col("record")), unquote)
    )
    assert dict(fields_df.collect()) == expected


def test_schema_inference_keeps_codes_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code_geo,nom,n,taux\n01001,Val,3,\n01002,,5,2.5\n")
    assert collect_sorted_tuples(inferred_columns(spark, str(tmp_path))) == [
        ("code_geo", 1, "string", False, 2, 0, None, None, None),
        ("n", 3, "int", True, 2, 0, 3.0, 4.0, 5.0),
        ("nom", 2, "string", False, 1, 1, None, None, None),
        ("taux", 4, "double", True, 1, 1, 2.5, 2.5, 2.5),
    ]


def test_enforce_schema_widens_numeric_types_and_converts_nan_to_null(spark):
    df = create_small_dataframe(
        spark, [(1, float("nan"), "x")], "a int, b double, other string"
    )
    result_df = enforce_schema(
        df, parse_ddl("a bigint, b double, c int"), "table", optional=["c"]
    )
    assert result_df.dtypes == [("a", "bigint"), ("b", "double"), ("other", "string")]
    assert collect_sorted_tuples(result_df) == [(1, None, "x")]


def test_enforce_schema_reports_all_errors(spark):
    df = create_small_dataframe(spark, [], "code int")
    with pytest.raises(
        SchemaError, match="column n is missing; column code is int, not string"
    ):
        enforce_schema(df, parse_ddl("code string, n int"), "table")


def test_clean_unemployment_reads_raw_csv(spark, tmp_path):
    (tmp_path / "employment_obs.csv").write_text(
        "GEO;GEO_OBJECT;SEX;AGE;PCS;EMPSTA_ENQ;TIME_PERIOD;OBS_VALUE\n"
        '"1001";COM;_T;Y15T64;_T;2;2016;25.16765\n'
        '"01001";COM;_T;Y15T64;_T;1T2;2016;176.77701\n'
        '"2A004";COM;_T;Y15T64;_T;2;2022;\n'
        '"2A004";COM;_T;Y15T64;_T;1T2;2022;10\n'
    )
    assert collect_sorted_tuples(clean_unemployment(spark, str(tmp_path))) == [
        ("01001", 2016, 25.16765, 176.77701, 14.24),
        ("2A004", 2022, None, 10.0, None),
    ]


def test_clean_crime_reads_raw_latin_1_csv(spark, tmp_path):
    (tmp_path / "crime_obs.csv").write_text(
        '"annee";"COD_GEO_2024";"indicateur";"unite_de_compte";"nombre";"taux_pour_mille";'
        '"est_diffuse";"insee_pop"\r\n'
        '2016;"1001";"Dépôts; ""sauvages""";"Plainte";180;"1,5";"diff";4440\r\n'
        '2016;"01001";"Dèpôts; ""sauvages""";"Plainte";3;NA;"diff";4440\r\n'
        '2016;"01001";"Vols";"Plainte";NA;;"diff";9\r\n',
        encoding="latin-1",
    )
    assert collect_sorted_tuples(clean_crime(spark, str(tmp_path))) == [
        ("01001", 2016, 183.0, 4440.0, 2, 41.22)
    ]


def test_crime_file_check_validates_each_file_in_directory(spark, tmp_path):
    (source_dir := tmp_path / "crime_lines.csv").mkdir()
    (source_dir / "a.csv").write_bytes(
        b'annee;"CODGEO"\r\n2022;"59001"\r\nsoon;"59002"\r\n'
    )
    (source_dir / "b.csv").write_bytes(b"zone\n1\n")
    results = collect_sorted_tuples(
        crime_file_check(spark, str(tmp_path)).drop("fichier")
    )
    assert results == [
        (1, None, 1, 0, 1, "no_code_column"),
        (2, "CODGEO", 2, 1, 1, "has_rejects"),
    ]


def test_clean_votes_reads_csv_columns_by_position(spark, tmp_path):
    fixed_fields = "1;Plaine;4;Bourg;20;5;25;15;75;1;5;6.67;0;0;0;14;70;93.33"
    candidate_fields = "2;F;ÉTOILE;Ada;9;45;64.29;;;;;;;;1;M;ROCHE;Léo;5;25;35.71;stray"
    header = ";".join(["Code du département", *[""] * 39])
    (tmp_path / "votes_2017.csv").write_text(
        f"Title\n\n\n{header}\n{fixed_fields};{candidate_fields}\n"
    )
    curated_df = clean_votes_2017(spark, str(tmp_path))
    assert collect_sorted_tuples(
        curated_df, "code_departement", "code_commune", "exprimes", "nom", "voix"
    ) == [
        ("01", "00004", 14, "ROCHE", 5),
        ("01", "00004", 14, "ÉTOILE", 9),
    ]


def test_clean_population_reads_census_csv_exports(spark, tmp_path):
    (source_dir := tmp_path / "population_sheets.csv").mkdir()
    header = '"Code\ncommune";Nom de la commune;Population municipale;Population totale'
    body = '4;"Val; haut";4 203;\n;;;\n'
    (source_dir / "2021_2A.csv").write_text("Title" + "\n" * 7 + f"{header}\n{body}")
    curated_df = clean_population_2021(spark, str(tmp_path))
    assert collect_sorted_tuples(curated_df) == [
        ("2A004", "004", "Val; haut", 4203, None, 2021)
    ]


@pytest.mark.parametrize(
    ("tenth", "ninetieth", "broken"),
    [('Val "haut', 'Bas"', []), ('"Val', '"Bas', [10, 90]), ('"Val', 'Bas"', [10])],
)
def test_unbalanced_quotes_do_not_affect_other_rows(
    spark, tmp_path, out_dir, tenth, ninetieth, broken
):
    (source_dir := tmp_path / "population_sheets.csv").mkdir()
    names = dict.fromkeys(range(1, 101), "Bourg") | {10: tenth, 90: ninetieth}
    lines = ["Code département;Code commune;Nom de la commune;Population municipale"]
    lines += [f"59;{code};{name};5" for code, name in names.items()]
    (source_dir / "2016_59.csv").write_text("\n".join(lines))
    curated_df = clean_population_2011_2016(spark, str(tmp_path), out_dir)
    expected = [
        (f"59{code:03d}", name) for code, name in names.items() if code not in broken
    ]
    assert (
        collect_sorted_tuples(curated_df, "code_commune", "libelle_commune") == expected
    )
    assert report(out_dir, "population_2011_2016")["n_broken_lines"] == len(broken)
    if broken:
        rejected_df = Warehouse(spark, out_dir).read("reports/broken_lines_2011_2016")
        assert collect_sorted_tuples(rejected_df) == [
            (2016, "59", line, "broken_quoting") for line in broken
        ]


@pytest.mark.parametrize("larger", ["1_first", "2_revised"])
def test_file_precedence_follows_name_order_regardless_of_size(
    tiny_splits, tmp_path, larger
):
    (source_dir := tmp_path / "employment_obs.csv").mkdir()
    for name, unemployed in (("1_first", 10), ("2_revised", 99)):
        lines = ["geo;geo_object;pcs;age;empsta_enq;time_period;obs_value"]
        lines += ["59;DEP;_T;Y15T64;2;2016;1"] * 8 * (name == larger)
        lines += [
            f"59001;COM;_T;Y15T64;2;2016;{unemployed}",
            "59001;COM;_T;Y15T64;1T2;2016;100",
        ]
        (source_dir / f"{name}.csv").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        unemployment_by_age(tiny_splits, str(tmp_path)), "taux_chomage"
    ) == [(10.0,)]


def test_warehouse_overwrites_full_table_or_year_partitions(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    schema = "annee int, x string"
    warehouse.write(
        "t",
        create_small_dataframe(spark, [(2011, "gone")], schema),
        YEAR_PARTITION_COLUMNS,
    )
    overwritten_df = warehouse.write(
        "t",
        create_small_dataframe(spark, [(2016, "a"), (2022, "b")], schema),
        YEAR_PARTITION_COLUMNS,
    )
    assert collect_sorted_tuples(overwritten_df) == [(2016, "a"), (2022, "b")]
    updated_df = warehouse.replace_partitions(
        "t",
        create_small_dataframe(spark, [(2022, "c")], schema),
        YEAR_PARTITION_COLUMNS,
    )
    assert collect_sorted_tuples(updated_df) == [(2016, "a"), (2022, "c")]
    assert collect_sorted_tuples(warehouse.read("t", 2016)) == [(2016, "a")]
    assert collect_sorted_tuples(warehouse.read("t", 2011)) == []
    warehouse.write(
        "t", create_small_dataframe(spark, [], schema), YEAR_PARTITION_COLUMNS
    )
    empty_df = warehouse.read("t")
    assert (empty_df.columns, empty_df.count()) == (["annee", "x"], 0)


def test_warehouse_does_not_read_or_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (notes_path := tmp_path / "t" / "notes.txt").write_text("keep")
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    with pytest.raises(FileExistsError, match="notes.txt"):
        warehouse.write("t", spark.range(1))
    assert notes_path.read_text() == "keep"


def test_keyed_table_returns_latest_committed_row_per_key(spark, out_dir):
    def make_df(**values):
        return create_small_dataframe(spark, values.items(), "key string, x int")

    table = KeyedTable(FilePath(spark, out_dir), ["key"], make_df().schema)
    assert collect_sorted_tuples(table.read()) == []
    table.merge(make_df(a=1, b=1, c=1))
    initial_mtimes = get_file_mtimes(out_dir)
    table.merge(make_df(b=2, d=2))
    table.merge(make_df(b=None))
    expected = [("a", 1), ("b", None), ("c", 1), ("d", 2)]
    assert collect_sorted_tuples(table.read()) == expected
    assert initial_mtimes.items() <= get_file_mtimes(out_dir).items()

    table.merge(make_df(a=99))
    Path(out_dir, "changes", "3", "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == expected

    table.compact()
    table.merge(make_df(c=3))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("d", 2),
    ]
    assert not any("changes/0" in file for file in table.read().inputFiles())
