"""Single-classifier jobs: train on the 2017 communes and predict the 2022 communes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.learning import boosting, forest, logistic, neighbours, svm
from hustings.learning.experiment import TEST, Experiment
from hustings.plans.models.features import load_learning_set
from hustings.runtime import run_concurrently, create_small_dataframe
from hustings.sources.schemas import LABEL

N_IMPORTANT_FEATURES = 15


def random_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's winning bloc with a random forest."""
    return _predict_test_set(spark, data_dir, forest.predict)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's winning bloc and its probability with logistic regression."""
    return _predict_test_set(spark, data_dir, logistic.predict, "probability")


def rbf_svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's winning bloc with an RBF-kernel SVM."""
    return _predict_test_set(spark, data_dir, svm.predict)


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's winning bloc with k-nearest neighbours (k = 7)."""
    return _predict_test_set(spark, data_dir, neighbours.predict, "n_votes")


def gradient_boosting_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's winning bloc with gradient-boosted trees."""
    return _predict_test_set(spark, data_dir, boosting.predict)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bloc's logistic coefficients and intercept, fitted on standardised features."""
    data = load_learning_set(spark, data_dir)
    model = logistic.fit(Experiment(data))[TEST]
    terms = []
    for bloc, weights in model.weights.items():
        terms += [
            (bloc, feature, weights.get(feature, 0.0)) for feature in data.features
        ]
        terms.append((bloc, "intercept", model.intercepts[bloc]))
    return create_small_dataframe(
        spark, terms, "bloc string, term string, coefficient double"
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance for random forest and for gradient boosting."""
    data = load_learning_set(spark, data_dir)
    importance_fns = {
        "Random Forest": forest.importances,
        "Gradient Boosting": boosting.importances,
    }
    results = run_concurrently(
        spark, *(partial(fn, data) for fn in importance_fns.values())
    )
    rows = []
    for model, result in zip(importance_fns, results):
        importances = dict.fromkeys(sorted(data.features), 0.0) | result
        ranked = sorted(importances, key=importances.get, reverse=True)[
            :N_IMPORTANT_FEATURES
        ]
        rows += [
            (model, rank, feature, importances[feature])
            for rank, feature in enumerate(ranked, 1)
        ]
    return create_small_dataframe(
        spark, rows, "model string, rang int, feature string, importance double"
    )


def approx_nearest_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven nearest training communes for each test commune by approximate search.

    Nearly all results match those of an exact search.
    """
    data = load_learning_set(spark, data_dir)
    neighbours_df = neighbours.nearest_neighbours(
        Experiment(data), reach=neighbours.APPROXIMATE_REACH
    )
    return neighbours_df.select(
        F.col("id").alias("row_id"),
        "rang",
        "neighbour_id",
        data.class_name(F.col("class_index")).alias("neighbour_bloc"),
        "distance",
    )


def _predict_test_set(
    spark: SparkSession,
    data_dir: str,
    predict: Callable[[Experiment], DataFrame],
    *extra_cols: str
) -> DataFrame:
    predictions = predict(Experiment(load_learning_set(spark, data_dir)))
    return predictions.select("row_id", "code_geo", LABEL, "prediction", *extra_cols)
