"""Helpers for wide tables with repeating blocks of columns, such as one block per candidate.

:func:`name_block_columns` renames the columns of block ``n`` to ``<field>_<n>``; the other
functions expect those names.
"""

from collections.abc import Collection, Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_NUMBER = "block_no"


def name_block_columns(
    df: DataFrame, fixed_cols: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Rename all columns except ``fixed_cols`` by position, for any number of blocks.

    Columns left over after the last complete block become ``extra_1``, ``extra_2`` and so on.
    """
    n_blocks, n_extra = divmod(
        sum(name not in fixed_cols for name in df.columns), len(fields)
    )
    new_names = iter(
        [f"{field}_{number}" for number in range(1, n_blocks + 1) for field in fields]
        + [f"extra_{number}" for number in range(1, n_extra + 1)]
    )
    return df.toDF(
        *(name if name in fixed_cols else next(new_names) for name in df.columns)
    )


def block_numbers(df: DataFrame, field: str) -> list[int]:
    """Return the consecutive block numbers, starting at 1, that have a column for ``field``."""
    columns = set(df.columns)
    return list(takewhile(lambda number: f"{field}_{number}" in columns, count(1)))


def block_columns(df: DataFrame, fields: Sequence[str]) -> list[str]:
    """Return the column names for the given fields, ordered by block."""
    return [
        f"{field}_{number}"
        for number in block_numbers(df, fields[0])
        for field in fields
    ]


def explode_blocks(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each row into one row per block, adding ``block_no`` and the block's fields.

    Pass only the fields you need so that column pruning can skip the rest.
    """
    block_exprs = [
        ", ".join([str(number), *(f"{field}_{number}" for field in fields)])
        for number in block_numbers(df, fields[0])
    ]
    aliases = ", ".join([BLOCK_NUMBER, *fields])
    return df.selectExpr(
        "*", f"stack({len(block_exprs)}, {', '.join(block_exprs)}) AS ({aliases})"
    )


def sum_blocks(df: DataFrame, field: str, *, where_present: str) -> Column:
    """Sum ``field`` per row across blocks with a non-null ``where_present``. Nulls count as 0."""
    terms = [
        f"if({where_present}_{number} IS NULL, 0L, coalesce({field}_{number}, 0L))"
        for number in block_numbers(df, field)
    ]
    return F.expr(" + ".join(terms))
