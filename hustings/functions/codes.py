"""Expressions for normalizing and filtering geographic codes.

Codes are strings ('2A', '01'), and sources often drop their leading zeros. A geo code is a
department code of two or more characters followed by a three-character commune code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions import ColumnOrName
from hustings.functions.text import WHITE_SPACE, trim, zero_pad

DEPARTMENT_WIDTH = 2
COMMUNE_WIDTH = 3
GEO_WIDTH = DEPARTMENT_WIDTH + COMMUNE_WIDTH


def department_code(code: ColumnOrName) -> Column:
    """Trim and zero-pad a department code: ' 1' becomes '01'."""
    return zero_pad(trim(code), DEPARTMENT_WIDTH)


def commune_code(code: ColumnOrName) -> Column:
    """Trim and zero-pad a commune's code within its department: '9' becomes '009'."""
    return zero_pad(trim(code), COMMUNE_WIDTH)


def full_code(code: ColumnOrName) -> Column:
    """Trim and zero-pad a code to the width of a geo code: '1053' becomes '01053'."""
    return zero_pad(trim(code), GEO_WIDTH)


def geo_code(department: ColumnOrName, commune: ColumnOrName) -> Column:
    """Build the geo code for an election result row; null if either code is null."""
    return F.concat(
        department_code(department), extract_commune_code(commune_code(commune))
    )


def department_of(code_geo: ColumnOrName) -> Column:
    """Extract the department code from a geo code."""
    return F.substring(code_geo, 1, F.length(code_geo) - COMMUNE_WIDTH)


def extract_commune_code(code_geo: ColumnOrName) -> Column:
    """Extract the commune code from a geo code."""
    return F.substring(code_geo, -COMMUNE_WIDTH, COMMUNE_WIDTH)


def in_department(code: Column, department: str | None) -> Column:
    """Return whether a padded code matches ``department``; always true if that is ``None``."""
    return (
        F.lit(True)
        if department is None
        else code == department_code(F.lit(department))
    )


def may_be_in_department(raw_code_col: str, department: str | None) -> Column:
    """Build a looser :func:`in_department` filter on the raw column, for predicate pushdown."""
    if department is None:
        return F.lit(True)
    return F.col(raw_code_col).contains(department.strip(WHITE_SPACE).lstrip("0"))
