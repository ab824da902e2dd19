"""Preprocess labelled communes into model inputs. All statistics use only the training year."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.columns import unpivot_numeric_columns
from hustings.operators.ranking import (
    first_row_per_key,
    with_range_partitioned_position,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.schemas import LABEL, MODEL_FEATURES

TRAIN_YEAR = 2017
TEST_YEAR = 2022


@dataclass(frozen=True)
class FeatureScale:
    """A feature's fill value, and its mean and population standard deviation after imputation."""

    fill: float
    mean: float
    deviation: float

    def filled(self, feature: str) -> Column:
        """Cast the feature to double and replace nulls with the fill value."""
        return F.expr(f"coalesce(double({feature}), {sql_double(self.fill)})")

    def standardize(self, feature: str) -> Column:
        """Return the z-score of an already imputed feature. A constant feature is only centred."""
        mean = sql_double(self.mean)
        stddev = sql_double(self.deviation or 1.0)
        return F.expr(f"({feature} - {mean}) / {stddev}")


@dataclass(frozen=True)
class TrainTestData:
    """Preprocessed training and test rows, identified by ``key``.

    ``scales`` covers the ``features`` that have non-null training values; models use only those.
    """

    rows: DataFrame
    key: str
    train_year: int
    features: tuple[str, ...]
    scales: dict[str, FeatureScale]
    n_train: int
    n_test: int

    def class_sizes(self) -> DataFrame:
        """Return the ``count`` of training rows per label."""
        return self.rows.where(self.is_training).groupBy(LABEL).count()

    def class_table(self) -> DataFrame:
        """Return each training label with its ``class_index``, assigned in code point order."""
        ranked = with_range_partitioned_position(self.class_sizes(), [], [LABEL])
        return ranked.select(LABEL, F.col("position").cast("int").alias("class_index"))

    @cached_property
    def classes(self) -> list[str]:
        """The training labels, ordered by class index.

        Collected to the driver for use by models, which hold per-class parameters anyway.
        """
        return sorted(label for label, _ in self.class_sizes().collect())

    @property
    def is_training(self) -> Column:
        """A predicate that selects the training rows."""
        return F.col("annee") == self.train_year

    def vector(self, *, scaled: bool) -> Column:
        """Assemble the usable features into an array, or ``[0.0]`` if there are none."""
        values = [
            scale.standardize(name) if scaled else F.col(name)
            for name, scale in self.scales.items()
        ]
        return F.array(*(values or [F.lit(0.0)]))

    def class_index(self, label: Column) -> Column:
        """Encode a label as its class index, or null if it was not seen in training."""
        return (
            F.nullif(F.array_position(self._class_array(), label), F.lit(0)).cast("int")
            - 1
        )

    def class_name(self, index: Column) -> Column:
        """Decode a class index to its label."""
        return F.get(self._class_array(), index.cast("int"))

    def _class_array(self) -> Column:
        return F.lit(self.classes).cast("array<string>")


def prepare(
    communes: DataFrame,
    *,
    key: str = "row_id",
    features: Sequence[str] = tuple(MODEL_FEATURES),
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> TrainTestData:
    """Deduplicate by commune and year, impute nulls with training means, and drop unlabelled rows.

    Deduplication keeps the first row by ``key``. The means are computed before the label filter,
    so they include unlabelled training rows. Features missing from the table are ignored.
    """
    feature_cols = tuple(name for name in features if name in communes.columns)
    if not feature_cols:
        raise ValueError(f"the table has none of the features {list(features)}")
    deduped = materialize(deduplicate_communes(communes, key, (train_year, test_year)))
    is_training = F.col("annee") == train_year
    has_label = F.col(LABEL).isNotNull()

    counts = deduped.where(has_label).agg(
        F.count_if(is_training), F.count_if(~is_training)
    )
    statistics, (n_train, n_test) = run_concurrently(
        communes.sparkSession,
        compute_feature_scales(deduped.where(is_training), feature_cols).collect,
        counts.first,
    )
    fitted_scales = {
        row.feature: FeatureScale(row.fill, row.mean, row.deviation)
        for row in statistics
        if row.fill is not None
    }
    scales = {
        name: fitted_scales[name] for name in feature_cols if name in fitted_scales
    }
    df = deduped.where(has_label).withColumns(
        {name: F.expr(f"double({name})") for name in feature_cols}
    )
    imputed = (
        df.fillna({name: scale.fill for name, scale in scales.items()})
        if scales
        else df
    )
    return TrainTestData(
        imputed, key, train_year, feature_cols, scales, n_train, n_test
    )


def deduplicate_communes(
    communes: DataFrame,
    key: str = "row_id",
    years: Sequence[int] = (TRAIN_YEAR, TEST_YEAR),
) -> DataFrame:
    """Filter to ``years`` and keep the row with the lowest ``key`` per year and ``code_geo``."""
    filtered = communes.where(F.col("annee").isin(list(years)))
    return first_row_per_key(filtered, ["annee", "code_geo"], key).select(
        *communes.columns
    )


def sql_double(value: float) -> str:
    """Format a float as a SQL expression that evaluates to exactly the same double."""
    return f"double('{value!r}')"


def compute_feature_scales(
    train_df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the :class:`FeatureScale` fields and ``n_train`` per group and ``feature``.

    ``n_train`` counts labelled rows, while the fill value is the mean over all rows. The mean and
    standard deviation describe the labelled rows after imputation, and are pooled from the moments
    of their observed values and the fill value.
    """

    def exact_mean(value: Column) -> Column:
        """Compute the mean, exactly for a constant column so that imputation keeps it constant."""
        return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
            F.avg(value)
        )

    observed = F.when(F.col(LABEL).isNotNull(), F.col("value"))
    fill = exact_mean(F.col("value"))
    observed_mean = F.coalesce(exact_mean(observed), fill)
    observed_var = F.when(
        F.min(observed) < F.max(observed), F.var_pop(observed)
    ).otherwise(0.0)
    coverage = F.zeroifnull(F.try_divide(F.count(observed), F.count(LABEL)))
    delta = fill - observed_mean
    return (
        unpivot_numeric_columns(train_df, [*group_cols, LABEL], features, "feature")
        .groupBy(*group_cols, "feature")
        .agg(
            fill.alias("fill"),
            (observed_mean + (1 - coverage) * delta).alias("mean"),
            F.sqrt(coverage * (observed_var + (1 - coverage) * delta * delta)).alias(
                "deviation"
            ),
            F.count(LABEL).alias("n_train"),
        )
    )
