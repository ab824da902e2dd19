"""Lookup and argmax expressions over a small, fixed set of alternatives."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small ``mapping``, returning ``default`` for unmatched or null keys."""
    matches = [
        F.when(key == map_key, F.lit(value)) for map_key, value in mapping.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def argmax_key(values: Mapping[Any, Column]) -> Column:
    """Return the key of the maximum value. Ties resolve to the first key in the mapping."""
    max_value = F.array_max(F.array(*values.values()))
    return F.coalesce(
        *(F.when(value == max_value, F.lit(key)) for key, value in values.items())
    )


def top_two_margin(values: Mapping[Any, Column]) -> Column:
    """Return the largest value minus the second largest (0 on a tie). Needs at least two values."""
    descending = F.sort_array(F.array(*values.values()), asc=False)
    return descending[0] - descending[1]
