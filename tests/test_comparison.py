"""Test prediction scoring and the jobs that run all five classifiers."""

import pyarrow.parquet as pq
import pytest
from hustings.plans.elections.candidates import BLOC_SHARE_COLUMNS
from hustings.plans.models.classifiers import feature_importances
from hustings.plans.models.forecasts import TEST_SCORES_TABLE, raw_to_predictions
from hustings.sources.schemas import LABEL, SchemaError
from hustings.statements import load_statement
from tests.awkward import write_learnable_communes
from tests.comparison import run_sql
from tests.tables import (
    SCHEMAS,
    report,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

PREDICTIONS_SCHEMA = f"model string, split int, {LABEL} string, prediction string"


@pytest.fixture(scope="module")
def communes(tmp_path_factory):
    return write_learnable_communes(tmp_path_factory.mktemp("learnable"))


def test_bloc_shares_have_highest_importance_in_tree_models(spark, communes):
    importances = (
        feature_importances(spark, communes).orderBy("rang").toArrow().to_pandas()
    )
    assert set(importances.model) == {"Random Forest", "Gradient Boosting"}
    for _, rows in importances.groupby("model"):
        assert list(rows.rang) == list(range(1, 16))
        assert rows.feature.is_unique and rows.importance.is_monotonic_decreasing
        assert rows.importance.sum() == pytest.approx(1)
        uninformative = rows[
            rows.feature.isin(["pct_abstention", "pct_cand2", "pct_cand5"])
        ]
        assert set(uninformative.importance) == {0}
        assert set(rows.feature[:3]) < set(BLOC_SHARE_COLUMNS.values())


def test_raw_to_predictions_end_to_end(spark, medium_data, out_dir):
    predictions_df = raw_to_predictions(spark, medium_data, out_dir)
    dataset = run_sql(load_statement("build_model_dataset"), medium_data).to_pandas()
    expected = dataset[dataset.annee == 2022][["code_geo", "libelle_commune", LABEL]]
    assert collect_sorted_tuples(predictions_df, *expected) == sorted(
        expected.itertuples(index=False, name=None)
    )

    scores_df = spark.read.parquet(f"{out_dir}/{TEST_SCORES_TABLE}")
    scores = dict(collect_sorted_tuples(scores_df, "model", "test_accuracy"))
    predictions = predictions_df.toArrow().to_pandas()
    (model,) = set(predictions.model)
    assert predictions.correct.mean() == scores[model] == max(scores.values()) >= 0.85
    stages = report(out_dir, "raw_to_predictions")["stages"]
    assert stages["build_model_dataset"]["rows_out"] == len(dataset)
    assert (
        spark.read.parquet(f"{out_dir}/models/prepared").count()
        == stages["prepare"]["rows_out"]
    )
    assert all(
        0 < stage["rows_in"] and 0 < stage["rows_out"] for stage in stages.values()
    )


def test_department_filter_and_custom_years_on_edge_case_data(spark, awkward_data):
    years = {"train_year": 2012, "test_year": 2017}
    predictions_df = raw_to_predictions(spark, awkward_data, department="59", **years)
    shares = run_sql(load_statement("commune_bloc_shares"), awkward_data).to_pandas()
    winners = shares[shares.code_geo.str[:-3] == "59"].set_index(["annee", "code_geo"])[
        LABEL
    ]
    assert collect_sorted_tuples(predictions_df, "code_geo", LABEL) == sorted(
        winners[2017].items()
    )
    assert {
        label for (label,) in collect_sorted_tuples(predictions_df, "prediction")
    } <= set(winners[2012])


def test_invalid_schema_or_years_fail_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **dict.fromkeys(SCHEMAS, []))
    swapped_columns = {"nombre": "est_diffuse", "est_diffuse": "nombre"}
    invalid_table = make_source_table("crime_obs", []).rename_columns(swapped_columns)
    pq.write_table(invalid_table, f"{data_dir}/crime_obs.parquet")
    with pytest.raises(SchemaError, match="nombre is string, not double"):
        raw_to_predictions(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="must be two of"):
        raw_to_predictions(spark, data_dir, str(tmp_path / "out"), train_year=2022)
    assert not (tmp_path / "out").exists()
