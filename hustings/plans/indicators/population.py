"""Parse census sheets into population tables.

Each sheet has title rows above its header and its own column order. Headers are reduced to one
small row of column positions per sheet, which is joined to the data rows to extract their cells.
No sheet is ever collected to the driver or shuffled into a single partition.
"""

import logging
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import commune_code, department_code, in_department
from hustings.functions.numbers import parse_decimal, parse_head_count, percent
from hustings.functions.text import contains_all, contains_any, trim
from hustings.operators.columns import union_by_name
from hustings.operators.joins import join_group_summary
from hustings.operators.profiling import count_null_cells
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.operators.ranking import first_row_per_key
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import Inputs
from hustings.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    collect_metrics_by_year,
)

logger = logging.getLogger(__name__)

SHEET_KEY = ("annee", "departement")

# Detailed sheets (up to 2016) have fixed column names, with region and department on every row.
DETAILED_YEARS = (2011, 2016)
DETAILED_TABLE = "curated/population_2011_2016"
HEADER_MARKERS = ("Code région", "Code département", "Nom de la commune")
DEFAULT_HEADER_LINE = 8
DETAILED_HEADERS = {
    "code_region": "Code région",
    "code_departement": "Code département",
    "code_arrondissement": "Code arrondissement",
    "code_canton": "Code canton",
    "code_commune": "Code commune",
    "libelle_commune": "Nom de la commune",
    "population_municipale": "Population municipale",
    "population_comptee_a_part": "Population comptée à part",
    "population_totale": "Population totale",
}
DETAILED_REQUIRED_COLUMNS = ("code_departement", "code_commune", "libelle_commune")

# Compact sheets (from 2021) have fewer columns, matched by keyword because their names vary.
COMPACT_YEAR = 2021
COMPACT_HEADER_LINE = 7
COMPACT_KEYWORDS = {
    "code_commune": ("code", "commune"),
    "libelle_commune": ("nom", "commune"),
    "population_municipale": ("municipale",),
    "population_totale": ("totale",),
}

CENSUS_YEARS = (*DETAILED_YEARS, COMPACT_YEAR)


def get_population_table_name(year: int) -> str:
    """Return the curated table name for a census year."""
    return f"curated/population_{year}"


def find_headers(sheets: DataFrame) -> DataFrame:
    """Return each sheet's ``header_ligne``, ``found`` flag and cleaned column ``names``.

    The header is the first row containing one of ``HEADER_MARKERS``, falling back to
    ``DEFAULT_HEADER_LINE`` with ``found`` set to false. Sheets with neither are omitted.
    """
    has_marker = contains_any(
        F.array_join("cellules", " "), HEADER_MARKERS, ignore_case=False
    )
    candidates = sheets.withColumn("found", has_marker).where(
        f"found OR ligne = {DEFAULT_HEADER_LINE}"
    )
    headers = first_row_per_key(
        candidates, SHEET_KEY, F.struct(~F.col("found"), "ligne", "row_id")
    )
    column_names = F.transform(
        "cellules",
        lambda cell: F.coalesce(F.translate(trim(cell), "\n\r", " "), F.lit("")),
    )
    return headers.select(
        *SHEET_KEY,
        F.col("ligne").alias("header_ligne"),
        "found",
        column_names.alias("names"),
    )


def detect_detailed_layouts(sheets: DataFrame) -> DataFrame:
    """Return each detailed sheet's header and 1-based column positions (``place``, 0 if absent)."""
    positions = [
        F.array_position("names", header).alias(name)
        for name, header in DETAILED_HEADERS.items()
    ]
    return find_headers(sheets).withColumn("place", F.struct(*positions))


def detect_compact_layouts(sheets: DataFrame, header_line: int) -> DataFrame:
    """Return each compact sheet's header and 1-based column positions (``place``, 0 if absent)."""

    def find_position(keywords: Sequence[str]) -> Column:
        matches = F.transform("names", lambda name: contains_all(name, keywords))
        return F.array_position(matches, True)

    headers = first_row_per_key(sheets.where(F.col("ligne") == header_line), SHEET_KEY)
    positions = [
        find_position(keywords).alias(name)
        for name, keywords in COMPACT_KEYWORDS.items()
    ]
    renamed = headers.withColumnsRenamed({"ligne": "header_ligne", "cellules": "names"})
    return renamed.withColumn("place", F.struct(*positions))


def detailed_population(sheets: DataFrame, department: str | None = None) -> DataFrame:
    """Parse detailed sheets into commune rows with ``row_id``.

    ``code_commune`` holds the full geographic code, including the department prefix.
    """
    data_rows = _extract_data_rows(
        sheets, detect_detailed_layouts(sheets), DETAILED_HEADERS
    )
    return (
        data_rows.dropna(subset=DETAILED_REQUIRED_COLUMNS)
        .withColumn("code_departement", department_code("code_departement"))
        .where(in_department(F.col("code_departement"), department))
        .select(
            F.concat("code_departement", commune_code("code_commune")).alias(
                "code_commune"
            ),
            "libelle_commune",
            "code_region",
            "code_departement",
            "code_arrondissement",
            "code_canton",
            parse_decimal("population_municipale").alias("population_municipale"),
            parse_decimal("population_comptee_a_part").alias(
                "population_comptee_a_part"
            ),
            parse_decimal("population_totale").alias("population_totale"),
            "annee",
            "row_id",
        )
    )


def parse_compact_population(
    sheets: DataFrame,
    department: str | None = None,
    header_line: int = COMPACT_HEADER_LINE,
) -> DataFrame:
    """Parse the compact sheets that have all four columns into commune rows with ``row_id``."""
    sheets = sheets.where(in_department(department_code("departement"), department))
    valid_layouts = detect_compact_layouts(sheets, header_line).where(
        "least(place.*) > 0"
    )
    return (
        _extract_data_rows(sheets, valid_layouts, COMPACT_KEYWORDS)
        .dropna(subset=["code_commune"])
        .withColumn("code_commune", commune_code("code_commune"))
        .select(
            F.concat("departement", "code_commune").alias("code_geo"),
            "code_commune",
            "libelle_commune",
            parse_head_count("population_municipale").alias("population_municipale"),
            parse_head_count("population_totale").alias("population_totale"),
            "annee",
            "row_id",
        )
    )


def load_census_sheets(inputs: Inputs, years: Collection[int]) -> DataFrame:
    """Load the raw sheet rows for the given census years."""
    return inputs.population_sheets().where(F.col("annee").isin(list(years)))


def load_populations(
    inputs: Inputs, years: Collection[int] = CENSUS_YEARS
) -> DataFrame:
    """Load curated rows for the given census years in a common schema, without deduplicating."""
    detailed_years = [year for year in years if year in DETAILED_YEARS]
    compact_years = [year for year in years if year not in DETAILED_YEARS]

    def load_detailed() -> DataFrame:
        population = detailed_population(
            load_census_sheets(inputs, detailed_years), inputs.department
        )
        return population.withColumnRenamed("code_commune", "code_geo")

    def load_compact() -> DataFrame:
        return parse_compact_population(
            load_census_sheets(inputs, compact_years), inputs.department
        )

    loaders = ((load_detailed, detailed_years), (load_compact, compact_years))
    required_loaders = [loader for loader, loader_years in loaders if loader_years]
    return union_by_name(run_concurrently(inputs.spark, *required_loaders)).select(
        "row_id",
        "annee",
        "code_geo",
        F.col("population_municipale").cast("double"),
        F.col("population_totale").cast("double"),
    )


def flag_census_rows_in_scope(
    inputs: Inputs, years: Collection[int], department: str
) -> DataFrame:
    """Return a ``kept`` flag per census source row, true if it matches the years and department.

    Detailed sheets specify the department per row; compact sheets specify it once per sheet.
    """
    layouts = detect_detailed_layouts(
        load_census_sheets(inputs, set(years) & set(DETAILED_YEARS))
    )
    positions = layouts.select(
        *SHEET_KEY, F.col("place.code_departement").cast("int").alias("place")
    )
    row_department = F.when(
        F.col("annee").isin(*DETAILED_YEARS), F.get("cellules", F.col("place") - 1)
    )
    matches_department = in_department(
        department_code(row_department.otherwise(F.col("departement"))), department
    )
    sheet_rows = join_group_summary(inputs.population_sheets(), positions, SHEET_KEY)
    return sheet_rows.select(
        (F.col("annee").isin(list(years)) & matches_department).alias("kept")
    )


def sheet_header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header line and column names of each 2011 and 2016 census sheet."""
    sheets = load_census_sheets(Inputs(spark, data_dir), DETAILED_YEARS)
    headers = materialize(
        find_headers(sheets).withColumn("names", F.array_join("names", "|"))
    )
    return (
        join_group_summary(
            sheets, headers.select(*SHEET_KEY, "header_ligne"), SHEET_KEY
        )
        .fillna({"header_ligne": DEFAULT_HEADER_LINE})
        .groupBy(*SHEET_KEY, "header_ligne")
        .agg(F.count_if(F.col("ligne") > F.col("header_ligne")).alias("n_rows_below"))
        .join(headers.drop("header_ligne"), list(SHEET_KEY), "left")
        .fillna({"found": False})
        .select(*headers.columns, "n_rows_below")
    )


def clean_population_2011_2016(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Curate the 2011 and 2016 census sheets, detecting the header row of each.

    Years are processed independently: a failed or empty year is reported and its table is not
    written. The combined table requires both years. The job fails only if both years fail.
    """
    sheets = load_census_sheets(Inputs(spark, data_dir), DETAILED_YEARS)
    warehouse = Warehouse(spark, out_dir)
    required_headers = {
        name: DETAILED_HEADERS[name] for name in DETAILED_REQUIRED_COLUMNS
    }
    n_rejected: dict[int, int] = {}
    failures: dict[int, Exception] = {}

    def write_year(year: int) -> DataFrame | None:
        year_sheets = sheets.where(F.col("annee") == year)
        try:
            rejected = _find_rejected_sheets(
                year_sheets, detect_detailed_layouts(year_sheets), required_headers
            )
            n_rejected[year], population = run_concurrently(
                spark,
                lambda: warehouse.report_rows(f"rejected_sheets_{year}", rejected),
                lambda: detailed_population(year_sheets, department).drop("row_id"),
            )
            return (
                None
                if population.isEmpty()
                else warehouse.write(get_population_table_name(year), population)
            )
        except Exception as error:
            logger.exception("the census of %s could not be curated", year)
            failures[year] = error
            return None

    yearly_results = run_concurrently(
        spark, *(partial(write_year, year) for year in DETAILED_YEARS)
    )
    if len(failures) == len(DETAILED_YEARS):
        raise ExceptionGroup("no census year could be curated", list(failures.values()))

    stored_tables = [df for df in yearly_results if df is not None]
    result = union_by_name(
        stored_tables or [detailed_population(sheets.limit(0)).drop("row_id")]
    )
    if len(stored_tables) == len(DETAILED_YEARS):
        result = warehouse.write(DETAILED_TABLE, result, YEAR_PARTITION_COLUMNS)
    warehouse.report(
        "population_2011_2016",
        n_rejected_sheets=n_rejected,
        n_broken_lines=_quarantine_malformed_lines(sheets, warehouse, "2011_2016"),
        failed_years={year: str(error) for year, error in failures.items()},
        years=collect_metrics_by_year(
            result.groupBy("annee").agg(*_summary_aggregates(result, "code_commune"))
        ),
    )
    return result


def clean_population_2021(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    year: int = COMPACT_YEAR,
    header_line: int = COMPACT_HEADER_LINE,
    table: str | None = None,
) -> DataFrame:
    """Curate compact census sheets (2021 by default), matching their columns by keyword."""
    sheets = load_census_sheets(Inputs(spark, data_dir), [year])
    warehouse = Warehouse(spark, out_dir)

    def write_population() -> DataFrame:
        population = parse_compact_population(sheets, department, header_line).drop(
            "row_id"
        )
        return warehouse.write(table or get_population_table_name(year), population)

    required_headers = {
        name: " + ".join(keywords) for name, keywords in COMPACT_KEYWORDS.items()
    }
    rejected = _find_rejected_sheets(
        sheets, detect_compact_layouts(sheets, header_line), required_headers
    )
    stored, n_rejected = run_concurrently(
        spark,
        write_population,
        lambda: warehouse.report_rows(f"rejected_sheets_{year}", rejected),
    )
    summary = aggregate_with_quantiles(
        stored,
        YEAR_PARTITION_COLUMNS,
        "population_municipale",
        {"median_population": 0.5},
        *_summary_aggregates(stored, "code_geo"),
        F.try_sum("population_municipale").alias("total_population"),
    )
    warehouse.report(
        f"population_{year}",
        n_rejected_sheets=n_rejected,
        n_broken_lines=_quarantine_malformed_lines(sheets, warehouse, str(year)),
        years=collect_metrics_by_year(summary),
    )
    return stored


def population_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's population growth and presence status across the three censuses."""
    first_year, middle_year, last_year = CENSUS_YEARS
    row_id_by_year = {
        year: F.when(F.col("annee") == year, F.col("row_id")) for year in CENSUS_YEARS
    }
    populations = {
        year: F.min_by("population_municipale", row_id_by_year[year])
        for year in CENSUS_YEARS
    }
    status = (
        F.when(F.count(row_id_by_year[last_year]) == 0, "vanished")
        .when(F.count(row_id_by_year[first_year]) == 0, "appeared")
        .when(F.count(row_id_by_year[middle_year]) == 0, "gap")
        .otherwise("stable")
    )
    return (
        load_populations(Inputs(spark, data_dir))
        .groupBy("code_geo")
        .agg(
            *(populations[year].alias(f"pop_{year}") for year in CENSUS_YEARS),
            percent(
                populations[last_year] - populations[first_year],
                populations[first_year],
            ).alias("growth_pct"),
            status.alias("status"),
        )
    )


def _extract_data_rows(
    sheets: DataFrame, layouts: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return the rows below each sheet's header, extracting each column as text by position."""
    positions = layouts.select(*SHEET_KEY, "header_ligne", "place")
    cell_exprs = [f"get(cellules, int(place.{name}) - 1) AS {name}" for name in columns]
    return (
        join_group_summary(sheets, positions, SHEET_KEY, "inner")
        .where("ligne > header_ligne")
        .selectExpr("row_id", *SHEET_KEY, *cell_exprs)
    )


def _find_rejected_sheets(
    sheets: DataFrame, layouts: DataFrame, required: dict[str, str]
) -> DataFrame:
    """Return the sheets that lack a required column, with their missing and actual headers."""
    missing_headers = [
        F.when(F.coalesce(F.col("place")[name], F.lit(0)) == 0, expected_header)
        for name, expected_header in required.items()
    ]
    return (
        sheets.select(*SHEET_KEY)
        .distinct()
        .join(layouts, list(SHEET_KEY), "left")
        .select(
            *SHEET_KEY,
            F.array_compact(F.array(*missing_headers)).alias("missing"),
            "names",
        )
        .where(F.size("missing") > 0)
    )


def _quarantine_malformed_lines(
    sheets: DataFrame, warehouse: Warehouse, years: str
) -> int:
    """Quarantine text export lines that could not be split into cells, and return their count."""
    malformed_lines = sheets.where(F.col("cellules").isNull())
    report_name = f"broken_lines_{years}"
    if malformed_lines.isEmpty() and not warehouse.has(f"reports/{report_name}"):
        return 0
    reason = F.lit("broken_quoting").alias("reason")
    return warehouse.report_rows(
        report_name, malformed_lines.select(*SHEET_KEY, "ligne", reason)
    )


def _summary_aggregates(rows: DataFrame, code: str) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_distinct(code).alias("n_communes"),
        count_null_cells(rows.columns).alias("n_missing"),
        F.min("population_municipale").alias("min_population"),
        F.max("population_municipale").alias("max_population"),
    ]
