"""Load the raw sources in a data directory and validate them against their declared schemas.

A source called ``name`` is read from the Parquet file or directory ``name.parquet``. If that does
not exist, the publisher's ';'-separated files are read from the file or directory ``name.csv``.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.filesystem import FilePath
from hustings.functions.codes import (
    department_code,
    department_of,
    full_code,
    geo_code,
    in_department,
    may_be_in_department,
)
from hustings.operators.blocks import block_numbers, name_block_columns
from hustings.operators.columns import find_column, quoted
from hustings.runtime import run_concurrently, materialize
from hustings.sources import parties, published, schemas
from hustings.sources.schemas import RESULT_SHEETS, Schema, SchemaError, enforce_schema
from hustings.sources.warehouse import Warehouse

ELECTION_YEARS = tuple(RESULT_SHEETS)
STATION_YEAR = 2022
DATASET_TABLE = "final/dataset"


@dataclass(frozen=True)
class Inputs:
    """Loader for the sources in ``folder``, optionally filtered to one ``department``."""

    spark: SparkSession
    folder: str
    department: str | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def votes(self, year: int) -> DataFrame:
        """Load an election's result sheet, parsed by :func:`parse_result_sheet`."""
        if year not in RESULT_SHEETS:
            raise ValueError(
                f"no sheet layout is declared for {year}, only for {ELECTION_YEARS}"
            )
        raw = self.raw(
            f"votes_{year}",
            lambda spark, path: published.read_result_sheet(spark, path, year),
        )
        return parse_result_sheet(raw, year).where(
            result_in_department(self.department)
        )

    def elections(
        self, years: Collection[int] = ELECTION_YEARS
    ) -> dict[int, DataFrame]:
        """Load the result sheets of several elections concurrently, keyed by year."""
        loaders = {year: partial(self.votes, year) for year in years}
        return dict(zip(loaders, run_concurrently(self.spark, *loaders.values())))

    def recounts(self) -> DataFrame:
        """Load reissued polling-station results, parsed by :func:`parse_recount_sheet`."""
        sheet = parse_recount_sheet(self.raw(f"votes_{STATION_YEAR}_updates"))
        return sheet.where(result_in_department(self.department))

    def employment(self) -> DataFrame:
        """Load weighted headcounts by area, year and category, adding each area's ``code_geo``."""
        df = self._declared(
            "employment_obs", schemas.EMPLOYMENT, published.read_employment
        )
        df = df.where(may_be_in_department("geo", self.department))
        with_geo_code = df.withColumn("code_geo", full_code("geo"))
        return with_geo_code.where(area_in_department(self.department))

    def crime(self) -> DataFrame:
        """Load recorded offences, parsed by :func:`parse_crime_observations`."""
        raw = self.raw("crime_obs", published.read_crime)
        code_col = find_column(raw.columns, schemas.CRIME_CODE_FRAGMENTS)
        df = parse_crime_observations(
            raw.where(may_be_in_department(quoted(code_col), self.department))
        )
        return df.where(area_in_department(self.department))

    def curated_lines(self) -> DataFrame:
        """Load the externally curated CSV files, one row per line."""
        return self._declared(
            "curated_lines", schemas.CURATED_LINES, published.read_curated_lines
        )

    def crime_lines(self) -> DataFrame:
        """Load a batch of crime files, one row per undecoded line."""
        return self._declared(
            "crime_lines", schemas.CRIME_LINES, published.read_crime_lines
        )

    def population_sheets(self) -> DataFrame:
        """Load all departments' census sheets, one row per sheet row with its cells in an array."""
        return self._declared(
            "population_sheets",
            schemas.POPULATION_SHEETS,
            published.read_population_sheets,
        )

    def candidate_parties(self) -> DataFrame:
        """Load the candidate-to-party lookup table, falling back to the built-in mapping."""
        if not self.has("candidate_parties"):
            return parties.standard_candidate_parties(self.spark)
        return self._declared(
            "candidate_parties",
            schemas.CANDIDATE_PARTIES,
            published.read_candidate_parties,
        )

    def party_blocs(self) -> DataFrame:
        """Load the party-to-bloc lookup table, falling back to the built-in mapping."""
        if not self.has("party_blocs"):
            return parties.standard_party_blocs(self.spark)
        return self._declared(
            "party_blocs", schemas.PARTY_BLOCS, published.read_party_blocs
        )

    def labelled_communes(self) -> DataFrame:
        """Load communes with their winning bloc and any available model features.

        An output directory has no such source, so the model dataset built there is used instead.
        """
        name = "labelled_communes"
        warehouse = Warehouse(self.spark, self.folder)
        if not self.has(name) and warehouse.has(DATASET_TABLE):
            dataset = warehouse.read(DATASET_TABLE)
            with_row_id = dataset.select(
                F.monotonically_increasing_id().alias("row_id"), "*"
            )
            return labelled_rows(materialize(with_row_id))
        return labelled_rows(self.raw(name, published.read_labelled_communes))

    def path(self, name: str, file_format: str = "parquet") -> FilePath:
        """Return the path of a source in the given file format."""
        return FilePath(self.spark, str(self.folder)) / f"{name}.{file_format}"

    def has(self, name: str) -> bool:
        """Return whether the source exists as Parquet or CSV."""
        return self.path(name).exists() or self.path(name, "csv").exists()

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes when a source's file is added, removed or rewritten."""
        paths = [
            self.path(name, file_format)
            for name in names
            for file_format in ("parquet", "csv")
        ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([str(path) for path in paths if path.exists()])
        (fingerprint,) = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return str(fingerprint)

    def raw(
        self,
        name: str,
        read_csv: Callable[[SparkSession, str], DataFrame] | None = None,
    ) -> DataFrame:
        """Load a source without validation, memoised so that its files are listed only once."""
        if name not in self._opened:
            csv_path = self.path(name, "csv")
            if read_csv and not self.path(name).exists() and csv_path.exists():
                self._opened[name] = read_csv(self.spark, str(csv_path))
            else:
                self._opened[name] = self.spark.read.parquet(str(self.path(name)))
        return self._opened[name]

    def _declared(
        self,
        name: str,
        schema: Schema,
        read_csv: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        return enforce_schema(self.raw(name, read_csv), schema, name).select(*schema)


def result_in_department(department: str | None) -> Column:
    """Build a department filter for result sheets; always true if no department is given."""
    exact_match = in_department(department_code("code_departement"), department)
    return may_be_in_department("code_departement", department) & exact_match


def area_in_department(department: str | None) -> Column:
    """Build a department filter on ``code_geo``; always true if no department is given."""
    return in_department(department_of("code_geo"), department)


def parse_result_sheet(
    raw: DataFrame, year: int, id_schema: Schema = schemas.ROW_ID
) -> DataFrame:
    """Validate a result sheet, rename candidate columns to ``<field>_<n>`` and add ``code_geo``.

    Candidate blocks are identified by position only; their number is derived from the column count.
    """
    layout = RESULT_SHEETS[year]
    source = f"result sheet of {year}"
    fixed_schema = {**id_schema, **schemas.ENTRY_TIME, **layout.fixed}
    missing_cols = [
        name for name in (*id_schema, *layout.fixed) if name not in raw.columns
    ]
    if missing_cols:
        raise SchemaError(
            f"{source}: fixed columns are missing: {', '.join(missing_cols)}"
        )

    renamed_df = name_block_columns(raw, fixed_schema, list(layout.block))
    block_schema = {
        f"{name}_{number}": dtype
        for number in block_numbers(renamed_df, "nom")
        for name, dtype in layout.block.items()
    }
    if not block_schema:
        raise SchemaError(f"{source}: there is no complete candidate block")
    sheet = enforce_schema(
        renamed_df, fixed_schema | block_schema, source, optional=schemas.ENTRY_TIME
    )
    return sheet.withColumn("code_geo", geo_code("code_departement", "code_commune"))


def parse_recount_sheet(raw: DataFrame) -> DataFrame:
    """Parse and validate station recounts, keyed by ``update_id`` with timestamp ``saisi_le``."""
    return parse_result_sheet(raw, STATION_YEAR, schemas.UPDATE_ID | schemas.ENTRY_TIME)


def parse_crime_observations(raw: DataFrame) -> DataFrame:
    """Validate crime rows and normalise the commune column, matched by name, to ``code_geo``."""
    code_col = find_column(raw.columns, schemas.CRIME_CODE_FRAGMENTS)
    schema = schemas.ROW_ID | {"code_geo": "string"} | schemas.CRIME_FIELDS
    df = enforce_schema(
        raw.withColumnRenamed(code_col, "code_geo"), schema, "crime_obs"
    )
    return df.withColumn("code_geo", full_code("code_geo")).select(*schema)


def labelled_rows(raw: DataFrame) -> DataFrame:
    """Validate the schema of the labelled communes, treating model features as optional."""
    return enforce_schema(
        raw, schemas.LABELLED_COMMUNES, "labelled_communes", schemas.MODEL_FEATURES
    )
