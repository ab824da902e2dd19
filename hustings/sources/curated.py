"""Parse externally curated tables delivered as CSV files, each with its own header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.numbers import parse_decimal, parse_whole
from hustings.operators.joins import join_group_summary
from hustings.operators.ranking import first_row_per_key
from hustings.runtime import materialize
from hustings.sources.lines import split_fields, unquote
from hustings.sources.schemas import Schema, SchemaError

MISSING_VALUES = ("", "NA")

_PARSERS = {"string": lambda text: text, "double": parse_decimal, "bigint": parse_whole}


class CuratedTables:
    """Parser that extracts the ``table_schemas`` columns of several tables in a single pass.

    A line is valid if it is correctly quoted and has as many fields as its file's header. Columns
    missing from a file are null for its rows, as are non-numeric values in numeric columns.
    """

    def __init__(self, lines: DataFrame, table_schemas: Mapping[str, Schema]):
        self._needed = table_schemas
        lines = lines.where(F.col("dossier").isin(list(table_schemas)))
        file_keys = ["dossier", "fichier"]
        required_cols = F.create_map(
            *(
                F.lit(x)
                for name in table_schemas
                for x in (name, [*table_schemas[name]])
            )
        )
        positions = F.transform(
            required_cols[F.col("dossier")],
            lambda name: F.array_position("names", name),
        )
        headers = materialize(
            first_row_per_key(lines.where(F.col("ligne") == 0), file_keys)
            .withColumn("names", F.transform(_fields(), unquote))
            .select(
                *file_keys,
                F.array_size("names").alias("n_columns"),
                positions.alias("places"),
            )
        )
        self._check(headers)

        reject_reason = (
            F.when(F.col("n_columns").isNull(), "no_header")
            .when(F.col("texte") == "", "blank")
            .when(F.col("fields").isNull(), "broken_quoting")
            .when(F.size("fields") != F.col("n_columns"), "wrong_field_count")
        )
        values = F.transform("places", lambda pos: F.get("fields", pos.cast("int") - 1))
        self._parsed = materialize(
            join_group_summary(lines.where(F.col("ligne") > 0), headers, file_keys)
            .withColumn("fields", _fields())
            .select(
                "row_id",
                *file_keys,
                "ligne",
                reject_reason.alias("reason"),
                values.alias("values"),
            )
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's valid rows, with ``row_id`` and the columns in its schema."""
        columns = []
        for pos, (column, dtype) in enumerate(self._needed[name].items()):
            text = unquote(F.col("values")[pos])
            columns.append(
                _PARSERS[dtype](F.when(~text.isin(*MISSING_VALUES), text)).alias(column)
            )
        valid_df = self._parsed.where(
            (F.col("dossier") == name) & F.col("reason").isNull()
        )
        return valid_df.select("row_id", *columns)

    def rejected(self) -> DataFrame:
        """Return the ``dossier``, ``fichier``, ``ligne`` and ``reason`` of each rejected line."""
        return self._parsed.dropna(subset=["reason"]).drop("row_id", "values")

    def _check(self, headers: DataFrame) -> None:
        positions = headers.select("dossier", F.posexplode("places"))
        presence_rows = (
            positions.groupBy("dossier", "pos").agg(F.max("col") > 0).collect()
        )
        is_present = {
            (name, pos): in_any_file for name, pos, in_any_file in presence_rows
        }
        errors = []
        for name, schema in self._needed.items():
            if (name, 0) not in is_present:
                errors.append(f"the curated table {name} is missing")
            elif missing_cols := [
                c for pos, c in enumerate(schema) if not is_present[name, pos]
            ]:
                errors.append(f"no file of {name} has {', '.join(missing_cols)}")
        if errors:
            raise SchemaError("; ".join(errors))


def _fields() -> Column:
    return split_fields(F.col("texte"), ",")
