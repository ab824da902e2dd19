"""Test feature preparation, folds and classifiers against brute force or held-out accuracy."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hustings.learning.experiment import FOLDS, TEST, Experiment, with_folds
from hustings.learning.passes import sum_over_blocks
from hustings.learning.preparation import prepare
from hustings.plans.indicators.socio import PRIMARY_MEASURES
from hustings.plans.models import classifiers
from hustings.plans.models.features import (
    encode_labels,
    load_learning_set,
    prepare_features,
    standardize_features,
    stratified_folds,
)
from hustings.plans.models.forecasts import (
    indicator_only_forecast,
    next_election_forecast,
)
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL
from hustings.statements import load_statement
from tests.comparison import run_sql
from tests.learning_checks import (
    ReferenceLogisticRegression,
    get_nearest_neighbors,
    load_standardized_splits,
)
from tests.tables import report, collect_sorted_tuples, write_tables


def to_indexed_pandas(df, key="row_id"):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def make_labelled_row(year, geo_code, label, **features):
    return {"annee": year, "code_geo": geo_code, LABEL: label, **features}


def test_reports_preparation_stats_and_unseen_labels(spark, tmp_path, out_dir):
    rows = [
        make_labelled_row(2017, "a", "GAUCHE", inscrits=10),
        make_labelled_row(2017, "a", "DROITE", inscrits=999),
        make_labelled_row(2017, "b", None, inscrits=30),
        make_labelled_row(2022, "a", "CENTRE", votants=5),
    ]
    data_dir = write_tables(tmp_path, labelled_communes=rows)
    prepared_df = prepare_features(spark, data_dir, out_dir)
    assert collect_sorted_tuples(prepared_df, "row_id", "inscrits", "votants") == [
        (1, 10.0, None),
        (4, 20.0, 5.0),
    ]
    stats = report(out_dir, "preparation")
    assert stats["fill_means"] == {"inscrits": 20.0}
    assert "votants" in stats["features_without_training_values"]
    expected_counts = {
        "n_rows": 3,
        "n_communes": 2,
        "n_labelled": 1,
        "n_repeated": 1,
        "n_unlabelled": 1,
    }
    assert stats["years"]["2017"] == expected_counts

    encode_labels(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/reports/unseen_labels")
    ) == [("CENTRE", 1)]


def test_constant_feature_stays_constant_after_imputation(spark, tmp_path):
    values = [0.1, 0.1, 0.1, None]
    rows = [
        make_labelled_row(2017, str(n), "GAUCHE", pct_cand1=value)
        for n, value in enumerate(values)
    ]
    rows.append(make_labelled_row(2022, "a", "X", pct_cand1=2.1))
    data_dir = write_tables(tmp_path, labelled_communes=rows)
    assert collect_sorted_tuples(
        standardize_features(spark, data_dir), "pct_cand1"
    ) == [(0.0,)] * 4 + [(2.0,)]


def test_prepare_skips_missing_feature_columns(spark, small_data):
    communes_df = (
        Inputs(spark, small_data).labelled_communes().drop("taux_chomage", "inscrits")
    )
    assert len(prepare(communes_df).scales) == 15


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_folds_are_balanced_shuffled_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    folds = to_indexed_pandas(stratified_folds(spark, data_dir))
    assert folds[LABEL].equals(load_standardized_splits(data_dir)[0][LABEL])
    sizes = pd.crosstab(folds[LABEL], folds.fold, margins=True)[list(FOLDS)]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    fold_deltas = folds.groupby(LABEL).fold.diff() % 5
    assert fold_deltas.value_counts(normalize=True).max() < 0.4

    repartitioned_df = (
        Inputs(spark, data_dir).labelled_communes().repartition(7, "inscrits")
    )
    data = prepare(repartitioned_df)
    assert to_indexed_pandas(with_folds(data)).fold.equals(folds.fold)
    assert not to_indexed_pandas(with_folds(data, seed=1)).fold.equals(folds.fold)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_knn_predictions_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train, test, features = load_standardized_splits(data_dir)
    expected = [
        (row_id, *Counter(sorted(train[LABEL][neighbors.index])).most_common(1)[0])
        for row_id, neighbors in get_nearest_neighbors(train, test, features).items()
    ]
    predictions_df = classifiers.knn_predict(spark, data_dir)
    assert (
        collect_sorted_tuples(predictions_df, "row_id", "prediction", "n_votes")
        == expected
    )


def test_all_training_rows_are_neighbors_when_fewer_than_k(spark, tmp_path):
    rows = [
        make_labelled_row(2017, "a", "GAUCHE", inscrits=0),
        make_labelled_row(2017, "b", "DROITE", inscrits=2),
    ]
    data_dir = write_tables(
        tmp_path,
        labelled_communes=[*rows, make_labelled_row(2022, "a", "X", inscrits=1)],
    )
    neighbors_df = classifiers.approx_nearest_communes(spark, data_dir)
    assert collect_sorted_tuples(neighbors_df) == [
        (3, 1, 1, "GAUCHE", 1.0),
        (3, 2, 2, "DROITE", 1.0),
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_logistic_predictions_match_reference_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train, test, features = load_standardized_splits(data_dir)
    expected_probs = ReferenceLogisticRegression(train, features).probabilities(test)
    actual = to_indexed_pandas(classifiers.logistic_predict(spark, data_dir))
    assert (actual.prediction == expected_probs.idxmax(axis=1)).mean() >= 0.995
    np.testing.assert_allclose(
        actual.probability, expected_probs.max(axis=1), atol=0.005
    )


def test_logistic_coefficients_minimize_objective(spark, awkward_data):
    train, _, features = load_standardized_splits(awkward_data)
    reference = ReferenceLogisticRegression(train, features)
    terms = classifiers.logistic_coefficients(spark, awkward_data).toArrow().to_pandas()
    coefficients = terms.pivot(index="bloc", columns="term", values="coefficient")
    assert coefficients.shape == (len(reference.classes), 18)
    assert not coefficients[["pct_cand5", "taux_delinquance"]].to_numpy().any()
    assert coefficients.intercept.sum() == pytest.approx(0, abs=1e-9)
    loss = reference.objective(coefficients[[*features, "intercept"]].to_numpy())
    assert loss == pytest.approx(reference.objective(reference.weights), rel=1e-4)


def test_indicator_forecast_uses_only_primary_measures(spark, medium_data):
    train, test, _ = load_standardized_splits(medium_data)
    expected_probs = ReferenceLogisticRegression(
        train, list(PRIMARY_MEASURES)
    ).probabilities(test)
    actual = to_indexed_pandas(indicator_only_forecast(spark, medium_data))
    assert (actual.prediction == expected_probs.idxmax(axis=1)).mean() >= 0.995
    assert set(actual.baseline) == {train[LABEL].mode()[0]}


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_next_election_forecast_uses_previous_election_results(spark, request, data):
    data_dir = request.getfixturevalue(data)
    shares, indicators = (
        run_sql(load_statement(name), data_dir).to_pandas()
        for name in ("commune_bloc_shares", "socio_indicators")
    )
    lagged = shares.assign(annee=shares.annee + 5).rename(
        columns={LABEL: "previous_winner"}
    )
    samples = lagged.merge(shares[["annee", "code_geo", LABEL]]).merge(
        indicators, how="left"
    )
    samples = samples.set_index("code_geo").sort_index()
    is_training = samples.annee == 2017
    all_features = [*shares.filter(like="pct_").columns, *PRIMARY_MEASURES]
    features = [
        name for name in all_features if samples[is_training][name].nunique() > 1
    ]
    imputed = samples[features].fillna(samples[is_training][features].mean())
    samples[features] = (imputed - imputed[is_training].mean()) / imputed[
        is_training
    ].std(ddof=0)
    expected_probs = ReferenceLogisticRegression(
        samples[is_training], features
    ).probabilities(samples[~is_training])

    actual = to_indexed_pandas(next_election_forecast(spark, data_dir), "code_geo")
    winner_columns = [LABEL, "previous_winner"]
    assert actual[winner_columns].equals(samples[~is_training][winner_columns])
    assert (actual.prediction == expected_probs.idxmax(axis=1)).mean() >= 0.995


@pytest.mark.parametrize(
    ("job", "least_accuracy"),
    [
        (classifiers.random_forest_predict, 0.93),
        (classifiers.gradient_boosting_predict, 0.93),
        (classifiers.rbf_svm_predict, 0.87),
    ],
)
def test_classifier_meets_accuracy_threshold_on_held_out_election(
    spark, medium_data, job, least_accuracy
):
    actual = to_indexed_pandas(job(spark, medium_data))
    assert actual[LABEL].equals(load_standardized_splits(medium_data)[1][LABEL])
    assert (actual.prediction == actual[LABEL]).mean() >= least_accuracy


@pytest.fixture(scope="module")
def same_but_for_the_holdout(spark, small_data):
    """Return the dataset, a baseline experiment and one with altered holdout features and labels."""
    dataset = load_learning_set(spark, small_data)
    baseline = Experiment(dataset, (TEST, 3))
    perturbed = Experiment(dataset, (3,))
    overrides = {name: 7 - 3 * F.col(name) for name in dataset.features} | {
        LABEL: F.lit("DIVERS")
    }
    is_held_out = F.col("split") == 3
    perturbed.rows = perturbed.rows.withColumns(
        {
            name: F.when(is_held_out, expr).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )
    return dataset, baseline, perturbed


def test_sum_over_blocks_tree_reduces_many_partitions(spark):
    numbers_rdd = spark.sparkContext.parallelize(range(30), 40)
    assert sum_over_blocks(
        numbers_rdd, lambda number: np.array([number, 1])
    ).tolist() == [435, 30]
