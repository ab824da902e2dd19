"""Forecasts that exclude the target election's vote shares, and the end-to-end pipeline.

The label is the bloc with the largest share, so using those shares as features leaks the target.
The two forecasts here measure how well the result can be predicted before the election.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.learning import logistic
from hustings.learning.evaluation import predict_with, rank_models
from hustings.learning.experiment import Experiment
from hustings.learning.preparation import TEST_YEAR, TRAIN_YEAR, prepare
from hustings.plans.datasets.model_dataset import join_indicators
from hustings.plans.datasets.rebuild import (
    DATASET_STAGE,
    build_dataset_stages,
    run_stages,
)
from hustings.plans.elections.candidates import BLOC_SHARE_COLUMNS
from hustings.plans.elections.trends import pair_consecutive_results
from hustings.plans.indicators.socio import (
    PRIMARY_MEASURES,
    SOURCE_YEARS,
    build_commune_indicators,
)
from hustings.plans.models.comparison import model_answers
from hustings.runtime import run_concurrently, create_small_dataframe
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL
from hustings.sources.warehouse import Warehouse

PREPARED_TABLE = "models/prepared"
TEST_SCORES_TABLE = "models/test_scores"
PREDICTIONS_TABLE = "models/predictions"


def indicator_only_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test commune's bloc using only unemployment, population and crime.

    ``baseline`` is the majority class in the training set, which a useful forecast has to beat.
    """
    data = prepare(
        Inputs(spark, data_dir).labelled_communes(), features=PRIMARY_MEASURES
    )
    predictions = logistic.predict(Experiment(data))
    majority_class = data.class_sizes().orderBy(F.desc("count"), LABEL).first()
    baseline = F.lit(majority_class[LABEL]).alias("baseline")
    return predictions.select("row_id", "code_geo", LABEL, "prediction", baseline)


def next_election_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each commune's 2022 winner from its 2017 vote shares and its indicators.

    The model is trained on the 2012 shares, with the 2017 winners as labels.
    """
    inputs = Inputs(spark, data_dir)
    pairs, indicators = run_concurrently(
        spark,
        lambda: pair_consecutive_results(inputs),
        lambda: build_commune_indicators(inputs),
    )
    samples = pairs.dropna(subset=["earlier", "later"]).select(
        F.col("annee_to").alias("annee"),
        "code_geo",
        *(
            F.col("earlier")[share].alias(share)
            for share in BLOC_SHARE_COLUMNS.values()
        ),
        F.col("earlier")[LABEL].alias("previous_winner"),
        F.col("later")[LABEL].alias(LABEL),
    )
    features = [*BLOC_SHARE_COLUMNS.values(), *PRIMARY_MEASURES]
    data = prepare(
        join_indicators(samples, indicators), key="code_geo", features=features
    )
    predictions = logistic.predict(Experiment(data))
    return predictions.select("code_geo", LABEL, "previous_winner", "prediction")


def raw_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Run the pipeline from the raw sources and return the best model's prediction per commune.

    All sources are validated before processing starts. Each stage's output is saved, and a rerun
    with the same ``out_dir`` reuses completed stages whose source files have not changed.
    """
    source_years = {
        year: SOURCE_YEARS[year]
        for year in (train_year, test_year)
        if year in SOURCE_YEARS
    }
    if len(source_years) != 2:
        raise ValueError(
            f"the training and the test year must be two of {list(SOURCE_YEARS)}"
        )
    warehouse = Warehouse(spark, out_dir)
    stages = build_dataset_stages(
        Inputs(spark, data_dir, department), source_years, vote_years=()
    )
    settings = {
        "data": str(data_dir),
        "department": department,
        "pairing": source_years,
    }
    stage_results, source_counts = run_concurrently(
        spark,
        lambda: run_stages(stages, warehouse, settings, side_by_side=True),
        lambda: {
            stage.name: sum(source.count() for source in stage.sources)
            for stage in stages
        },
    )

    dataset = stage_results[DATASET_STAGE]
    data = prepare(
        dataset.rows, key="code_geo", train_year=train_year, test_year=test_year
    )
    data = replace(data, rows=warehouse.write(PREPARED_TABLE, data.rows))
    predictions = predict_with(data)
    ranking = rank_models(predictions, data.classes)
    scores_schema = (
        "model string, test_accuracy double, test_f1 double, n_errors bigint"
    )
    warehouse.write(
        TEST_SCORES_TABLE, create_small_dataframe(spark, ranking, scores_schema)
    )
    best_predictions = model_answers(data, predictions, ranking[0].model).select(
        "code_geo", "libelle_commune", LABEL, "model", "prediction", "correct"
    )

    row_counts = {
        stage.name: {
            "rows_in": source_counts[stage.name]
            + sum(stage_results[name].n_rows for name in stage.needs),
            "rows_out": stage_results[stage.name].n_rows,
        }
        for stage in stages
    }
    row_counts["prepare"] = {
        "rows_in": dataset.n_rows,
        "rows_out": data.n_train + data.n_test,
    }
    row_counts["predict"] = {
        "rows_in": data.n_train + data.n_test,
        "rows_out": data.n_test,
    }
    warehouse.report(
        "raw_to_predictions", best_model=ranking[0].model, stages=row_counts
    )
    return warehouse.write(PREDICTIONS_TABLE, best_predictions)
