"""Tests for per-department models, compared with reference models fitted on each group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.learning.grouped import predict_by_group
from hustings.plans.models.departments import department_models
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL, MODEL_FEATURES
from hustings.sources.warehouse import Warehouse
from tests.learning_checks import ReferenceLogisticRegression
from tests.tables import collect_sorted_tuples, write_tables


def compute_reference_probabilities(group_pdf):
    deduped_pdf = group_pdf.sort_index().drop_duplicates(["annee", "code_geo"])
    features_pdf = deduped_pdf[list(MODEL_FEATURES)].astype(float)
    features_pdf = features_pdf.fillna(features_pdf[deduped_pdf.annee == 2017].mean())[
        deduped_pdf[LABEL].notna()
    ]
    is_training = deduped_pdf.annee[features_pdf.index] == 2017
    feature_cols = [
        name for name in features_pdf if features_pdf[is_training][name].nunique() > 1
    ]
    scaled_pdf = (features_pdf - features_pdf[is_training].mean()) / features_pdf[
        is_training
    ].std(ddof=0)
    scaled_pdf[LABEL] = deduped_pdf[LABEL]
    return ReferenceLogisticRegression(
        scaled_pdf[is_training], feature_cols
    ).probabilities(scaled_pdf[~is_training])


@pytest.mark.parametrize("task_rows", [100, 10_000])
def test_small_and_large_groups_match_reference_models(spark, medium_data, task_rows):
    communes_df = (
        Inputs(spark, medium_data).labelled_communes().dropna(subset=["code_geo"])
    )
    skewed_key = F.floor(F.sqrt(F.pmod(F.hash("code_geo"), F.lit(9)))).cast("string")
    communes_df = communes_df.withColumn("group", skewed_key)
    predictions_pdf = (
        predict_by_group(communes_df, task_rows)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )
    assert predictions_pdf.n_train.min() < 100 < predictions_pdf.n_train.median()
    for group, group_pdf in (
        communes_df.toArrow().to_pandas().set_index("row_id").groupby("group")
    ):
        expected = compute_reference_probabilities(group_pdf)
        actual = predictions_pdf[predictions_pdf.group == group].sort_index()
        assert actual.prediction.equals(expected.idxmax(axis=1))
        np.testing.assert_allclose(actual.probability, expected.max(axis=1), atol=1e-3)


def test_reports_departments_with_single_class_or_no_training_rows(
    spark, tmp_path, out_dir
):
    cases = [
        (2017, "01001", "GAUCHE"),
        (2017, "01001", "DROITE"),
        (2022, "01001", "GAUCHE"),
        (2022, "01002", "CENTRE"),
        (2017, "2A001", None),
        (2022, "2A001", "DROITE"),
        (2017, "971001", "DIVERS"),
        (2022, None, "DROITE"),
    ]
    rows = [dict(zip(("annee", "code_geo", LABEL), case)) for case in cases]
    predictions_df = department_models(
        spark, write_tables(tmp_path, labelled_communes=rows), out_dir
    )
    assert collect_sorted_tuples(predictions_df) == [
        (3, "01", "01001", "GAUCHE", 1, "GAUCHE", 1),
        (4, "01", "01002", "CENTRE", 1, "GAUCHE", 1),
        (6, "2A", "2A001", "DROITE", 0, None, None),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_tuples(warehouse.read("reports/department_scores")) == [
        ("01", 1, 2, 0.5, 1 / 3),
        ("2A", 0, 1, None, None),
        ("971", 1, 0, None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read("reports/departments_without_training_rows")
    ) == [("2A", 1)]
