"""Load and validate deliveries of raw crime files, and merge them into the crime table.

The files are Latin-1 encoded, each has its own header, and any line may be malformed. Lines are
parsed within their partitions, using the column positions from their file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import full_code
from hustings.functions.text import contains_any
from hustings.operators.joins import join_group_summary
from hustings.operators.ranking import first_row_per_key
from hustings.plans.indicators.crime import crime_rates, filter_valid_observations
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import Inputs
from hustings.sources.lines import split_fields, unquote
from hustings.sources.schemas import CRIME_CODE_FRAGMENTS, CRIME_FIELDS
from hustings.sources.warehouse import YEAR_PARTITION_COLUMNS, Warehouse

DELIVERED_LINES_TABLE = "curated/crime_delivery"
CURRENT_CRIME_TABLE = "current/crime"

ENCODING = "ISO-8859-1"
MISSING_VALUES = ("", "NA")

_COUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_NUMBER_PATTERNS = {
    "annee": r"\A[0-9]{1,4}\z",
    "nombre": _COUNT_PATTERN,
    "insee_pop": _COUNT_PATTERN,
}
_COLUMNS = ("code_geo", *CRIME_FIELDS)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header, if any, into column ``names`` and 1-based positions (``place``)."""
    headers = first_row_per_key(lines.where(F.col("ligne") == 0), ["fichier"])
    code_matches = F.transform(
        "names", lambda name: contains_any(name, CRIME_CODE_FRAGMENTS)
    )
    positions = [F.array_position(code_matches, True).alias("code_geo")]
    positions += [F.array_position("names", name).alias(name) for name in CRIME_FIELDS]
    return (
        headers.select("fichier", F.transform(_fields(), unquote).alias("names"))
        .withColumns(
            {"n_columns": F.array_size("names"), "place": F.struct(*positions)}
        )
        .withColumn("code_column", _get_field_for_column("names", "code_geo"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, with header metadata and any rejection ``reason``."""
    split_lines = (
        join_group_summary(lines, parse_file_headers(lines).drop("names"), ["fichier"])
        .withColumn("fields", _fields())
        .withColumns(
            {name: unquote(_get_field_for_column("fields", name)) for name in _COLUMNS}
        )
        .replace(list(MISSING_VALUES), None, list(_COLUMNS))
    )
    reason = (
        F.when(F.col("ligne") <= 0, "header")
        .when(F.col("code_column").isNull(), "no_code_column")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.col("n_columns"), "wrong_field_count")
    )
    for name, pattern in _NUMBER_PATTERNS.items():
        reason = reason.when(~F.col(name).rlike(pattern), f"malformed_{name}")
    return split_lines.select(
        "fichier",
        "ligne",
        full_code("code_geo").alias("code_geo"),
        *(
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in CRIME_FIELDS.items()
        ),
        "n_columns",
        "code_column",
        "octets",
        reason.alias("reason"),
    )


def compute_delivery_rates(lines: DataFrame) -> DataFrame:
    """Compute curated crime rates from a single delivery, for all the years it contains."""
    parsed = materialize(parse_lines(lines).select(*_COLUMNS, "reason"))
    return crime_rates(
        filter_valid_observations(parsed.where(F.col("reason").isNull()), years=None)
    )


def apply_delivery(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Overwrite or add the delivered year partitions, leaving other years unchanged.

    Each new partition depends only on the delivery, so this is idempotent and safe to retry
    after an interruption.
    """
    delivery_rates = rates.withColumn("origin", F.lit("delivery"))
    return warehouse.replace_partitions(
        CURRENT_CRIME_TABLE, delivery_rates, YEAR_PARTITION_COLUMNS
    )


def crime_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a delivery of crime files into one typed table, quarantining malformed lines.

    Rejected lines are written to the ``accepted=false`` partition with their file, line number,
    raw bytes and rejection reason.
    """
    lines = Inputs(spark, data_dir).crime_lines()
    warehouse = Warehouse(spark, out_dir)

    def write_parsed_lines() -> DataFrame:
        is_accepted = F.col("reason").isNull()
        parsed = (
            parse_lines(lines)
            .where(F.col("ligne") > 0)
            .drop("n_columns", "code_column")
        )
        flagged_lines = parsed.withColumns(
            {"accepted": is_accepted, "octets": F.when(~is_accepted, F.col("octets"))}
        )
        return warehouse.write(DELIVERED_LINES_TABLE, flagged_lines, ["accepted"])

    files = (
        lines.select("fichier")
        .distinct()
        .join(parse_file_headers(lines), "fichier", "left")
    )
    invalid_files = files.where(F.col("code_column").isNull()).select(
        "fichier", "names"
    )
    stored, n_invalid_files = run_concurrently(
        spark,
        write_parsed_lines,
        lambda: warehouse.report_rows("files_without_code_column", invalid_files),
    )
    rejection_counts = stored.where("NOT accepted").groupBy("reason").count()
    warehouse.report(
        "crime_delivery",
        n_files_without_code_column=n_invalid_files,
        rejected_lines=dict(sorted(rejection_counts.collect())),
    )
    return stored.where("accepted").select("fichier", "ligne", *_COLUMNS)


def crime_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's code column, accepted and rejected line counts, and status."""
    status = (
        F.when(F.col("code_column").isNull(), "no_code_column")
        .when(F.col("n_lines") == 0, "empty")
        .when(F.col("n_rejected") > 0, "has_rejects")
        .otherwise("ok")
    )
    return (
        parse_lines(Inputs(spark, data_dir).crime_lines())
        .groupBy("fichier", "n_columns", "code_column")
        .agg(
            F.count_if(F.col("ligne") > 0).alias("n_lines"),
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        )
        .withColumn("n_rejected", F.col("n_lines") - F.col("n_accepted"))
        .withColumn("status", status)
    )


def crime_year_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    applications: int = 2,
) -> DataFrame:
    """Write the initial crime table if missing, then overwrite the years a delivery covers.

    ``applications`` is the number of times to apply the delivery. The operation is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def write_initial_table() -> None:
        if not warehouse.has(CURRENT_CRIME_TABLE):
            initial_rates = crime_rates(filter_valid_observations(inputs.crime()))
            with_origin = initial_rates.withColumn("origin", F.lit("initial"))
            warehouse.write(CURRENT_CRIME_TABLE, with_origin, YEAR_PARTITION_COLUMNS)

    _, rates = run_concurrently(
        spark,
        write_initial_table,
        lambda: materialize(compute_delivery_rates(inputs.crime_lines())),
    )
    stored = apply_delivery(warehouse, rates)
    for _ in range(applications - 1):
        stored = apply_delivery(warehouse, rates)
    return stored


def _fields() -> Column:
    return split_fields(F.decode("octets", ENCODING))


def _get_field_for_column(array_column: str, column: str) -> Column:
    """Return the array element at the column's position, or null if the file lacks the column."""
    return F.expr(f"get({array_column}, int(place.{column}) - 1)")
