"""Feature preparation: imputation, scaling, label encoding and cross-validation folds."""

import math
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.choices import lookup
from hustings.learning.experiment import with_folds
from hustings.learning.preparation import TEST_YEAR, TRAIN_YEAR, TrainTestData, prepare
from hustings.operators.columns import unpivot_numeric_columns
from hustings.operators.joins import join_group_summary
from hustings.plans.datasets.model_dataset import BLOC_CODES
from hustings.plans.indicators.socio import PRIMARY_MEASURES
from hustings.plans.models.quality import training_and_test_rows
from hustings.runtime import run_concurrently, create_small_dataframe
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL
from hustings.sources.warehouse import Warehouse, collect_metrics_by_year

# The rank error of an approximate median is at most the number of values divided by this.
MEDIAN_ACCURACY = 10_000


def load_learning_set(spark: SparkSession, data_dir: str) -> TrainTestData:
    """Load the labelled communes and prepare the training and test data."""
    return prepare(Inputs(spark, data_dir).labelled_communes())


def prepare_and_report(communes: DataFrame, warehouse: Warehouse) -> TrainTestData:
    """Prepare the communes, and report dropped row counts and the means used for imputation."""
    counts_df = communes.groupBy("annee").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct("code_geo")).alias("n_communes"),
    )
    data, counts_by_year = run_concurrently(
        warehouse.spark,
        lambda: prepare(communes),
        lambda: collect_metrics_by_year(counts_df),
    )
    for year, counts in counts_by_year.items():
        counts["n_labelled"] = {TRAIN_YEAR: data.n_train, TEST_YEAR: data.n_test}[year]
        counts["n_repeated"] = counts["n_rows"] - counts["n_communes"]
        counts["n_unlabelled"] = counts["n_communes"] - counts["n_labelled"]
    warehouse.report(
        "preparation",
        years=counts_by_year,
        fill_means={name: scale.fill for name, scale in data.scales.items()},
        features_without_training_values=sorted(set(data.features) - set(data.scales)),
    )
    return data


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one labelled row per commune and year, imputing features with training means."""
    communes = training_and_test_rows(Inputs(spark, data_dir))
    data = prepare_and_report(communes, Warehouse(spark, out_dir))
    return data.rows.select("row_id", "annee", "code_geo", *data.features, LABEL)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the prepared features of both years using training-year statistics.

    A feature with no training values cannot be scaled and is returned as null.
    """
    data = load_learning_set(spark, data_dir)
    scaled_cols = dict.fromkeys(data.features, F.lit(None).cast("double"))
    scaled_cols |= {
        name: scale.standardize(name) for name, scale in data.scales.items()
    }
    return data.rows.withColumns(scaled_cols).select("row_id", "annee", *data.features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature pair on the training set.

    The correlation is null if either feature is constant.
    """
    data = load_learning_set(spark, data_dir)
    coefficients = {}
    if data.n_train > 1:
        vectors = array_to_vector(data.vector(scaled=True)).alias("features")
        train_df = data.rows.where(data.is_training).select(vectors)
        (matrix,) = Correlation.corr(train_df, "features").first()
        for (column, feature_b), (row, feature_a) in combinations(
            enumerate(data.scales), 2
        ):
            if not math.isnan(value := float(matrix[row, column])):
                coefficients[feature_a, feature_b] = max(-1.0, min(1.0, value))
    return create_small_dataframe(
        spark,
        [
            (feature_a, feature_b, coefficients.get((feature_a, feature_b)))
            for feature_b, feature_a in combinations(data.features, 2)
        ],
        "feature_a string, feature_b string, correlation double",
    )


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each label as a class index fitted on the training labels and as a fixed bloc code.

    Test labels unseen in training get a null index and are reported.
    """
    data = load_learning_set(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    classes = data.class_table()
    encoded = join_group_summary(
        data.rows, classes.withColumn("decoded", F.col(LABEL)), [LABEL]
    )
    unseen = (
        encoded.where(F.isnull("class_index"))
        .groupBy(LABEL)
        .agg(F.count("*").alias("n_rows"))
    )
    n_classes, n_unseen = run_concurrently(
        spark,
        lambda: warehouse.report_rows("classes", classes),
        lambda: warehouse.report_rows("unseen_labels", unseen),
    )
    warehouse.report("labels", n_classes=n_classes, n_unseen_labels=n_unseen)
    bloc_code = lookup(F.col(LABEL), BLOC_CODES).alias("bloc_code")
    return encoded.select("row_id", "annee", LABEL, "class_index", "decoded", bloc_code)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five shuffled folds, stratified by class."""
    return with_folds(load_learning_set(spark, data_dir)).select(
        "row_id", LABEL, "fold"
    )


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing indicators with a single-pass approximate median per election year."""
    communes = Inputs(spark, data_dir).labelled_communes()
    group_keys = ["annee", "measure"]
    long_df = unpivot_numeric_columns(communes, ["row_id", "annee"], PRIMARY_MEASURES)
    median = F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median")
    return join_group_summary(
        long_df, long_df.groupBy(*group_keys).agg(median), group_keys
    ).select(
        "row_id",
        *group_keys,
        F.col("value").alias("original"),
        F.coalesce("value", "median").alias("value"),
    )
