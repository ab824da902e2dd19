"""Column expressions. All use only Spark built-in functions, so they run in generated code."""

from pyspark.sql import Column

ColumnOrName = Column | str
