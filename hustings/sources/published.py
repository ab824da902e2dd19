"""Readers for sources in their published formats: ';'-delimited files and spreadsheet exports.

Each reader returns the same table as the source's Parquet version, including ``row_id``.
Rows from multiple files are numbered in path order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.columns import quoted
from hustings.sources import schemas
from hustings.sources.delimited import (
    COMMAS,
    Dialect,
    TitledFiles,
    read_delimited,
    read_header,
)
from hustings.sources.lines import (
    with_line_numbers,
    join_quoted_lines,
    read_lines,
    split_fields,
    unquote,
    strip_carriage_return,
)
from hustings.sources.schemas import RESULT_SHEETS, Schema, SchemaError

# These files have no multiline records, so large files can be split across tasks.
PLAIN_DIALECT = Dialect(multi_line=False)
CRIME_DIALECT = Dialect(encoding="ISO-8859-1", missing="NA", multi_line=False)

# A census export is named after its year and department, like 2016_59.csv.
_CENSUS_FILE_NAME_PATTERN = r"([0-9]{4})_([^/_.]+)\.[^/]*\z"


def read_result_sheet(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read election result sheet exports, mapping columns by position rather than by header."""
    layout = RESULT_SHEETS[year]
    files = TitledFiles(spark, path, layout.title_lines)
    header = files.header()
    n_blocks, n_extra = divmod(len(header) - len(layout.fixed), len(layout.block))
    if n_blocks < 1:
        raise SchemaError(
            f"{path}: too few columns for a result sheet of {year}: {header}"
        )
    candidate_schema = {
        f"{name}_{index}": dtype
        for index in range(1, n_blocks + 1)
        for name, dtype in layout.block.items()
    }
    extra_schema = {f"extra_{index}": "string" for index in range(1, n_extra + 1)}
    return files.read({**layout.fixed, **candidate_schema, **extra_schema})


def read_population_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read census sheet exports, one file per year and department. Empty cells become null.

    Rows with malformed quoting have null ``cellules`` and are reported by downstream jobs.
    """
    lines = (
        read_lines(spark, path)
        .withColumn("text", F.decode("octets", "UTF-8"))
        .drop("octets")
    )
    fields = split_fields(strip_carriage_return(F.col("text")), inner_quotes=True)
    has_valid_name = F.col("fichier").rlike(_CENSUS_FILE_NAME_PATTERN)
    error_message = F.concat(
        F.lit("a census file must be named <year>_<department>: "), "fichier"
    )
    year = F.when(
        has_valid_name, F.regexp_extract("fichier", _CENSUS_FILE_NAME_PATTERN, 1)
    )
    return join_quoted_lines(lines).select(
        "row_id",
        year.otherwise(F.raise_error(error_message)).cast("int").alias("annee"),
        F.regexp_extract("fichier", _CENSUS_FILE_NAME_PATTERN, 2).alias("departement"),
        "ligne",
        F.transform(fields, lambda cell: F.nullif(unquote(cell), F.lit(""))).alias(
            "cellules"
        ),
    )


def read_employment(spark: SparkSession, path: str) -> DataFrame:
    """Read employment files, allowing extra columns and uppercase column names."""
    return _read_by_name(spark, path, schemas.EMPLOYMENT, PLAIN_DIALECT)


def read_crime(spark: SparkSession, path: str) -> DataFrame:
    """Read quoted Latin-1 crime files that share the same header."""
    return _read_by_name(
        spark, path, schemas.ROW_ID | schemas.CRIME_FIELDS, CRIME_DIALECT
    )


def read_crime_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from crime files whose headers may differ."""
    line = F.col("octets")
    stripped_line = F.when(
        F.endswith(line, F.lit(b"\r")), F.substring(line, 1, F.length(line) - 1)
    )
    return read_lines(spark, path).withColumn("octets", stripped_line.otherwise(line))


def read_curated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from curated UTF-8 files, stored in one directory per table."""
    text = F.regexp_replace(F.decode("octets", "UTF-8"), r"\A\x{FEFF}", "")
    table_name = F.split_part("fichier", F.lit("/"), F.lit(-2))
    return read_lines(spark, path).withColumns(
        {"dossier": table_name, "texte": strip_carriage_return(text)}
    )


def read_candidate_parties(spark: SparkSession, path: str) -> DataFrame:
    """Read the candidate-to-party lookup table."""
    return _read_by_name(spark, path, schemas.CANDIDATE_PARTIES, PLAIN_DIALECT)


def read_party_blocs(spark: SparkSession, path: str) -> DataFrame:
    """Read the party-to-bloc lookup table."""
    return _read_by_name(spark, path, schemas.PARTY_BLOCS, PLAIN_DIALECT)


def read_labelled_communes(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated training and test sets, such as exports of the model dataset."""
    return _read_by_name(spark, path, schemas.LABELLED_COMMUNES, COMMAS)


def _read_by_name(
    spark: SparkSession, path: str, declared_schema: Schema, dialect: Dialect
) -> DataFrame:
    """Read files, matching columns by name and ignoring case. Undeclared columns are strings."""
    column_names = [name.lower() for name in read_header(spark, path, dialect)]
    schema = {name: declared_schema.get(name, "string") for name in column_names}
    df = read_delimited(spark, path, schema, dialect)
    if "row_id" in declared_schema and "row_id" not in column_names:
        df = with_line_numbers(df).select("row_id", *map(quoted, column_names))
    string_columns = [name for name, dtype in schema.items() if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in string_columns}
    )
