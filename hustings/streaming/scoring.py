"""Predict the winning bloc for a stream of communes using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.learning import logistic
from hustings.learning.experiment import TEST, Experiment
from hustings.learning.logistic import LogisticModel
from hustings.learning.preparation import TEST_YEAR, prepare
from hustings.sources.inputs import Inputs, labelled_rows
from hustings.sources.schemas import LABELLED_COMMUNES, MODEL_FEATURES
from hustings.sources.warehouse import Warehouse
from hustings.streaming.feeds import read_source_stream
from hustings.streaming.sinks import append

MODEL_FILE = "models/logistic.json"


def track_predictions(
    communes: DataFrame, model: LogisticModel, warehouse: Warehouse
) -> DataFrame:
    """Append the prediction and the number of imputed features for each incoming commune."""
    null_indicators = [
        f"int({name} IS NULL)" for name in MODEL_FEATURES if name in communes.columns
    ]
    scored_df = model.score(communes).withColumn(
        "n_filled", F.expr(" + ".join(null_indicators))
    )
    predictions = scored_df.select("row_id", "code_geo", "n_filled", "prediction")
    return append(predictions, warehouse, "predictions")


def stream_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the 2022 communes as a stream, using the logistic model in the output directory.

    The first run fits the model and saves it with its feature means and scaling parameters. Later
    runs only load it, so all predictions in the table come from the same model.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    model_path = warehouse.folder / MODEL_FILE
    if LogisticModel.load(model_path) is None:
        logistic.fit(Experiment(prepare(inputs.labelled_communes())))[TEST].save(
            model_path
        )

    source_path = inputs.path("labelled_communes")
    communes = read_source_stream(
        source_path, LABELLED_COMMUNES, labelled_rows, warehouse, "predictions"
    )
    test_communes = communes.where(F.col("annee") == TEST_YEAR)
    return track_predictions(test_communes, LogisticModel.load(model_path), warehouse)
