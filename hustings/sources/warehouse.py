"""Manage the tables, exports and reports in a job's output directory."""

import json
import logging
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.filesystem import SUCCESS_MARKER_OPTIONS, FilePath
from hustings.operators.columns import quoted
from hustings.runtime import new_temp_path
from hustings.sources.delimited import COMMAS, Dialect, write_delimited

logger = logging.getLogger(__name__)

YEAR_PARTITION_COLUMNS = ("annee",)

_SCHEMA_FILE = "_schema.json"
_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")


class Warehouse:
    """Parquet tables and reports under ``folder``, by default a new path in shared temp storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            FilePath(spark, str(folder)) if folder else new_temp_path(spark, "output")
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite a table and return a DataFrame backed by the written files.

        A table partitioned by year can be read in full or one year at a time.
        """
        return self._store(name, df, partition_by, "static")

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` using dynamic partition overwrite and return the full table."""
        return self._store(name, df, partition_by, "dynamic")

    def has(self, name: str) -> bool:
        """Return whether the table is committed and has a schema file."""
        table_path = self.folder / name
        return (
            table_path.is_committed()
            and (table_path / _SCHEMA_FILE).read_json() is not None
        )

    def read(self, name: str, year: int | None = None) -> DataFrame:
        """Read a table, optionally filtered by year. Return an empty DataFrame if no rows match."""
        if not self.has(name):
            raise FileNotFoundError(
                f"there is no complete table at {self.folder / name}"
            )
        schema = StructType.fromJson((self.folder / name / _SCHEMA_FILE).read_json())
        df = self._open(name, schema)
        return df if year is None else df.where(F.col("annee") == year)

    def export(
        self,
        name: str,
        df: DataFrame,
        dialect: Dialect = COMMAS,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write delimited files with a header under ``exports/`` and return their directory."""
        export_path = str(self._replaceable(f"exports/{name}"))
        write_delimited(df, export_path, dialect, partition_by, mode="overwrite")
        return export_path

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        path = self.folder / "reports" / f"{name}.json"
        path.write_json(metrics)
        logger.info("%s: %s", path, json.dumps(metrics, ensure_ascii=False))

    def report_rows(self, name: str, df: DataFrame) -> int:
        """Write a report of any size to the table ``reports/<name>`` and return its row count."""
        return self.write(f"reports/{name}", df).count()

    def _store(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> DataFrame:
        table_path = self._replaceable(name)
        writer = df.write.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode=overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(str(table_path), mode="overwrite")
        if (table_path / _SCHEMA_FILE).read_json() is None:
            (table_path / _SCHEMA_FILE).write_json(df.schema.jsonValue())
        return self._open(name, df.schema)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(str(self.folder / name))
        return df.selectExpr(*map(quoted, schema.names))

    def _replaceable(self, name: str) -> FilePath:
        """Return a table's path, raising if it contains anything other than Spark output."""
        table_path = self.folder / name
        unexpected_entries = [
            entry.name
            for entry in table_path.children()
            if not _TABLE_ENTRY_PATTERN.match(entry.name)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"{table_path} is not replaced, since it holds {unexpected_entries[:5]}"
            )
        return table_path


def collect_metrics(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size summary, such as one row per year, as dictionaries for a report."""
    return [row.asDict() for row in summary.collect()]


def collect_metrics_by_year(summary: DataFrame) -> dict[int, dict[str, Any]]:
    """Collect a summary with one row per ``annee`` into a dictionary keyed by year."""
    return dict(sorted((row.pop("annee"), row) for row in collect_metrics(summary)))
