"""Read text files as numbered lines, merge multiline records, and split records into fields.

Spark's CSV reader requires the same header on the first line of every file. Use this module for
files with title lines or differing headers. Large files are still split across tasks.

All regex quantifiers are possessive, so lines of any length match without backtracking.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.operators.joins import join_group_summary
from hustings.operators.ranking import with_position
from hustings.runtime import materialize

# Quotes spanning more lines are treated as unmatched, and the lines between as separate records.
MAX_RECORD_LINES = 64

_LINES_PER_BUCKET = 1_000_000
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add the file path (``fichier``), line number (``ligne``) and ``row_id`` to a file scan.

    Both numbers are zero-based: ``ligne`` restarts in each file, while ``row_id`` continues across
    files in path order. Each split's offset is derived from the row counts of the preceding splits.
    The scan is materialized first, because a second scan might split the files differently.
    """
    split_keys = ["fichier", "_start"]
    df = materialize(
        scan_df.withColumns(
            {
                "fichier": F.col("_metadata.file_path"),
                "_start": F.col("_metadata.file_block_start"),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    windows = {
        "row_id": Window.partitionBy(F.struct()).orderBy(*split_keys),
        "ligne": Window.partitionBy("fichier").orderBy("_start"),
    }
    offsets = [
        (F.sum("size").over(window) - F.col("size") - F.col("first")).alias(name)
        for name, window in windows.items()
    ]
    split_stats = df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    return (
        join_group_summary(
            df,
            split_stats.select(*split_keys, F.struct(*offsets).alias("_shift")),
            split_keys,
        )
        .withColumns(
            {name: F.col("_serial") + F.col("_shift")[name] for name in windows}
        )
        .drop("_start", "_serial", "_shift")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as raw bytes (``octets``), numbered by :func:`with_line_numbers`."""
    scan_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = with_line_numbers(
        scan_df.select(F.col("value").cast("binary").alias("octets"))
    )
    return lines.select("row_id", "fichier", "ligne", "octets")


def join_quoted_lines(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Merge lines (``row_id``, ``fichier``, ``ligne``, ``text``) into records with the same schema.

    A quoted value may contain line breaks. A multiline record starts on a line that ends inside a
    quoted field, and ends on the next line with an odd number of quotes, provided that line closes
    the field. Only multiline records are regrouped; an unmatched quote does not affect other lines.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    unbalanced_lines = lines.where(quote_count % 2 == 1)
    if unbalanced_lines.isEmpty():
        return lines
    line_numbers = F.explode(F.sequence("record", "end")).alias("ligne")
    spans = _find_multiline_record_spans(unbalanced_lines, separator).withColumnRenamed(
        "ligne", "record"
    )
    spans = spans.select("fichier", "record", line_numbers)
    tagged_lines = join_group_summary(lines, spans, ["fichier", "ligne"])
    sorted_lines = F.sort_array(F.collect_list(F.struct("ligne", "text")))
    multiline_records = (
        tagged_lines.where(F.col("record").isNotNull())
        .groupBy("fichier", "record")
        .agg(
            F.min("row_id").alias("row_id"),
            F.min("ligne").alias("ligne"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    return (
        tagged_lines.where(F.col("record").isNull())
        .unionByName(multiline_records)
        .select(*lines.columns)
    )


def split_fields(
    record: Column, separator: str = ";", *, inner_quotes: bool = False
) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed.

    A field is either fully enclosed in double quotes, with embedded quotes doubled, or contains no
    quotes. With ``inner_quotes``, unquoted fields may contain literal quotes, except at the start.
    """
    field_pattern = _build_field_pattern(separator, inner_quotes)
    sep_pattern = re.escape(separator)
    terminated_record = F.concat(record, F.lit(separator))
    return F.when(
        terminated_record.rlike(rf"\A(?:{field_pattern}{sep_pattern})*+\z"),
        F.regexp_extract_all(
            terminated_record, F.lit(f"({field_pattern}){sep_pattern}"), 1
        ),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(record, r"\r\z", "")


def _build_field_pattern(separator: str, inner_quotes: bool) -> str:
    sep_pattern = re.escape(separator)
    unquoted_pattern = (
        f'(?!")[^{sep_pattern}]*+' if inner_quotes else f'[^"{sep_pattern}]*+'
    )
    return f'(?:"{_QUOTED_CONTENT_PATTERN}"|{unquoted_pattern})'


def _find_multiline_record_spans(
    unbalanced_lines: DataFrame, separator: str
) -> DataFrame:
    """Return the first (``ligne``) and last (``end``) line number of each multiline record."""
    field_pattern = _build_field_pattern(separator, inner_quotes=True)
    sep_pattern = re.escape(separator)
    boundaries = unbalanced_lines.select(
        "fichier",
        "ligne",
        F.floor(F.col("ligne") / _LINES_PER_BUCKET).alias("stretch"),
        F.col("text")
        .rlike(rf'\A(?:{field_pattern}{sep_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z')
        .alias("opens"),
        F.col("text")
        .rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{sep_pattern}{field_pattern})*+\r?\z')
        .alias("closes"),
    )
    indexed_lines = materialize(
        with_position(boundaries, ["fichier"], ["ligne"], F.col("stretch"))
    )
    next_lines = indexed_lines.selectExpr(
        "fichier", "position - 1 AS position", "ligne AS end", "closes"
    )
    pairs = indexed_lines.drop("closes").join(next_lines, ["fichier", "position"])
    is_valid_span = (
        F.col("opens")
        & F.col("closes")
        & (F.col("end") - F.col("ligne") < MAX_RECORD_LINES)
    )

    # A line can match as both an end and a start, so keep every other pair in a run of valid pairs.
    invalid_position = F.when(~is_valid_span, F.col("position"))
    bucket_window = Window.partitionBy("fichier").orderBy("stretch")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_invalid_positions = pairs.groupBy("fichier", "stretch").agg(
        F.max(invalid_position).alias("carried")
    )
    prior_invalid_positions = prior_invalid_positions.withColumn(
        "carried", F.max("carried").over(preceding_buckets)
    )
    last_invalid_in_bucket = F.max(invalid_position).over(
        Window.partitionBy("fichier", "stretch").orderBy("position")
    )
    return (
        pairs.join(prior_invalid_positions, ["fichier", "stretch"])
        .withColumn(
            "turn",
            F.col("position")
            - F.coalesce(last_invalid_in_bucket, "carried", F.lit(-1)),
        )
        .where(is_valid_span & (F.col("turn") % 2 == 1))
    )
