"""Lossless reading and writing of delimited text files.

A round trip preserves leading zeros, surrounding whitespace, and embedded separators, quotes and
line breaks. Null (an unquoted empty field) stays distinct from the empty string (``""``).
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hustings.sources.lines import join_quoted_lines, read_lines, strip_carriage_return
from hustings.sources.schemas import Schema, SchemaError, enforce_schema, to_ddl

# A multiline CSV file is not splittable and is read by one task, so exports cap the rows per file.
ROWS_PER_FILE = 2_000_000

# Spark reads empty strings as null unless nullValue is a sentinel that matches no real value.
_UNIQUE_SENTINEL = uuid.uuid4().hex

_ROWS_PER_PARTITION_ID = 2**33


@dataclass(frozen=True)
class Dialect:
    """Format options for a set of delimited files."""

    separator: str = ";"
    encoding: str = "UTF-8"
    missing: str | None = None
    multi_line: bool = True

    def reader_options(self) -> dict[str, str]:
        """Return options for Spark's CSV reader, set to fail fast on malformed rows."""
        options = self._shared_options() | {
            "nullValue": self.missing or _UNIQUE_SENTINEL,
            "mode": "FAILFAST",
        }
        return options | (
            {"multiLine": "true", "lineSep": "\n"} if self.multi_line else {}
        )

    def writer_options(self) -> dict[str, str]:
        """Return options for Spark's CSV writer."""
        return self._shared_options() | {
            "nullValue": self.missing or "",
            "lineSep": "\n",
        }

    def _shared_options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


SEMICOLONS = Dialect(";")
COMMAS = Dialect(",")


def write_delimited(
    df: DataFrame,
    path: str,
    dialect: Dialect = SEMICOLONS,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a DataFrame as delimited files, each with a header line."""
    writer = df.write.options(
        **dialect.writer_options(), maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path, mode=mode, header=True)


def read_delimited(
    spark: SparkSession, path: str, schema: Schema, dialect: Dialect = SEMICOLONS
) -> DataFrame:
    """Read delimited files with an explicit schema, failing if a header does not match it."""
    reader = spark.read.options(**dialect.reader_options())
    return reader.csv(path, to_ddl(schema), header=True, enforceSchema=False)


def read_header(
    spark: SparkSession, path: str, dialect: Dialect = SEMICOLONS
) -> list[str]:
    """Return the column names from the header of one of the files."""
    return spark.read.options(**dialect.reader_options()).csv(path, header=True).columns


def read_inferred(
    spark: SparkSession,
    path: str,
    dialect: Dialect = COMMAS,
    string_prefixes: Collection[str] = ("code_",),
) -> DataFrame:
    """Read delimited files, inferring the schema from all rows.

    Columns whose names start with one of ``string_prefixes`` are always read as strings. If read
    as numbers, codes would lose their leading zeros and be mistaken for measures.
    """
    reader = spark.read.options(
        **dialect.reader_options(), header=True, enforceSchema=False
    )
    inferred_schema = reader.csv(path, inferSchema=True).schema
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.startswith(tuple(string_prefixes))
            else field
        )
        for field in inferred_schema
    ]
    return enforce_schema(reader.csv(path, StructType(fields)), {}, path)


def write_titled(
    df: DataFrame, path: str, title_lines: Sequence[str], dialect: Dialect = SEMICOLONS
) -> None:
    """Write one UTF-8 file per partition, with the title lines and header before the data rows."""
    preamble = "".join(
        f"{line}\n" for line in [*title_lines, dialect.separator.join(df.columns)]
    )
    is_first_in_partition = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID == 0
    )
    record = F.to_csv(F.struct("*"), dialect.writer_options())
    text = F.concat(F.when(is_first_in_partition, preamble).otherwise(""), record)
    df.select(text).write.option("maxRecordsPerFile", 0).text(path)


class TitledFiles:
    """Reader for delimited files with ``n_title_lines`` lines of free text before the header."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_title_lines: int,
        dialect: Dialect = SEMICOLONS,
    ):
        self._path = path
        self._dialect = dialect
        lines = read_lines(spark, path).withColumn(
            "text", F.decode("octets", dialect.encoding)
        )
        self._headers = lines.where(F.col("ligne") == n_title_lines)
        self._body = lines.where(F.col("ligne") > n_title_lines).drop("octets")

    def header(self) -> list[str]:
        """Return the column names, which must match across files, or ``[]`` if all are empty."""
        headers = (
            self._headers.select(strip_carriage_return(F.col("text")))
            .distinct()
            .take(2)
        )
        if len(headers) > 1:
            raise SchemaError(
                f"{self._path}: headers differ: {headers[0][0]!r}, {headers[1][0]!r}"
            )
        names = headers[0][0].split(self._dialect.separator) if headers else []
        return [name.strip('"') for name in names]

    def read(self, schema: Schema) -> DataFrame:
        """Parse the data rows, mapping fields to ``schema`` by position.

        If the schema has no ``row_id``, one is added that increases in file order.
        """
        record = strip_carriage_return(F.col("text"))
        fields = F.from_csv(
            record, F.lit(to_ddl(schema)), self._dialect.reader_options()
        )
        records = join_quoted_lines(self._body, self._dialect.separator)
        parsed = records.select("row_id", fields.alias("fields"))
        return parsed.select(*([] if "row_id" in schema else ["row_id"]), "fields.*")
