"""Train and evaluate one model per department, for all departments in a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.learning.grouped import predict_by_group
from hustings.learning.preparation import TRAIN_YEAR, deduplicate_communes
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL
from hustings.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "models/department_predictions"


def department_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a separate logistic regression for each department and predict its test communes.

    Reports row counts, accuracy and weighted F1 per department. Departments without training rows
    are also reported, and their communes get no prediction. Rows without a geo code are skipped.
    """
    warehouse = Warehouse(spark, out_dir)
    communes = Inputs(spark, data_dir).labelled_communes().dropna(subset=["code_geo"])
    communes = communes.withColumn("group", department_of("code_geo"))
    predictions = predict_by_group(communes).withColumnRenamed("group", "departement")
    columns = [
        "row_id",
        "departement",
        "code_geo",
        LABEL,
        "n_train",
        "prediction",
        "probability",
    ]
    saved_predictions = warehouse.write(PREDICTIONS_TABLE, predictions.select(*columns))

    is_training = F.col("annee") == TRAIN_YEAR
    has_label = F.col(LABEL).isNotNull()
    row_counts = (
        deduplicate_communes(
            communes.select("row_id", "annee", "code_geo", "group", LABEL)
        )
        .groupBy(F.col("group").alias("departement"))
        .agg(
            F.count_if(has_label & is_training).alias("n_train"),
            F.count_if(has_label & ~is_training).alias("n_test"),
        )
    )
    scores = materialize(
        row_counts.join(_compute_test_metrics(saved_predictions), "departement", "left")
    )
    untrained = scores.where(F.col("n_train") == 0).select("departement", "n_test")
    n_departments, n_untrained = run_concurrently(
        spark,
        lambda: warehouse.report_rows("department_scores", scores),
        lambda: warehouse.report_rows("departments_without_training_rows", untrained),
    )
    warehouse.report(
        "departments", n_departments=n_departments, n_untrained=n_untrained
    )
    return saved_predictions


def _compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each department that has a model."""
    is_actual = F.col("label") == F.col(LABEL)
    is_predicted = F.col("label") == F.col("prediction")
    support = F.count_if(is_actual)
    n_correct = F.count_if(is_actual & is_predicted)
    f1 = 2 * n_correct / (support + F.count_if(is_predicted))
    return (
        predictions.dropna(subset=["prediction"])
        .withColumn("label", F.explode(F.array_distinct(F.array(LABEL, "prediction"))))
        .groupBy("departement", "label")
        .agg(support.alias("support"), n_correct.alias("n_correct"), f1.alias("f1"))
        .groupBy("departement")
        .agg(
            (F.sum("n_correct") / F.sum("support")).alias("test_accuracy"),
            (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("test_f1"),
        )
    )
