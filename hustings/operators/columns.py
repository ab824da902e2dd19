"""Helpers for finding, naming and aligning columns. None of them triggers a Spark action."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from hustings.functions import ColumnOrName


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_column(names: Sequence[str], substrings: Sequence[str]) -> str:
    """Return the first column name that contains any of the substrings, ignoring case."""
    pattern = re.compile("|".join(map(re.escape, substrings)), re.IGNORECASE)
    matches = list(filter(pattern.search, names))
    if not matches:
        raise ValueError(
            f"no column name contains one of {list(substrings)}: found {list(names)}"
        )
    return matches[0]


def to_snake_case(label: ColumnOrName) -> Column:
    """Convert a label to snake_case, joining runs of ASCII letters and digits with underscores."""
    # Avoid Spark's ``lower``, which first loads the full Unicode case tables. Outside A-Z, only two
    # uppercase characters have a lowercase form that contains ASCII.
    expanded = F.replace(label, F.lit("İ"), F.lit("İ".lower()))
    uppercase_chars = string.ascii_uppercase + "\N{KELVIN SIGN}"
    lowered = F.translate(expanded, uppercase_chars, uppercase_chars.lower())
    return F.btrim(F.regexp_replace(lowered, "[^a-z0-9]+", "_"), F.lit("_"))


def deduplicate_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Suffix empty, duplicate or ``taken`` names with ``__1``, ``__2``, etc., preserving order."""
    counts = Counter([*names, *taken, ""])
    suffixes = defaultdict(lambda: count(1))
    return [
        f"{name}__{next(suffixes[name])}" if counts[name] > 1 else name
        for name in names
    ]


def columns_of_type(
    df: DataFrame, data_type: type[DataType] = NumericType
) -> list[str]:
    """Return the names of the columns of the given data type (numeric by default)."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name: str = "measure",
) -> DataFrame:
    """Unpivot ``value_cols`` to long format, with labels in ``name`` and doubles in ``value``."""
    casts = [
        f"CAST({quoted(column)} AS DOUBLE) AS {quoted(column)}" for column in value_cols
    ]
    return df.selectExpr(*map(quoted, id_cols), *casts).unpivot(
        list(id_cols), None, name, "value"
    )
