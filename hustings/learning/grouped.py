"""Logistic regression per group of communes, with independent preprocessing and fitting.

Imputation, scaling and scoring use ordinary joins and aggregations. A group small enough for one
task is fitted in that task. Larger groups are distributed across all tasks and fitted in shared
passes, using the same optimizer steps and converging to the same minimum.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hustings.learning.experiment import MAX_ROWS_PER_TASK
from hustings.learning.logistic import loss_terms, minimise_log_loss, with_likeliest
from hustings.learning.passes import Block, as_matrix, cached_blocks, sum_over_blocks
from hustings.learning.preparation import (
    TRAIN_YEAR,
    deduplicate_communes,
    compute_feature_scales,
)
from hustings.operators.columns import union_by_name
from hustings.operators.joins import join_group_summary
from hustings.runtime import enable_checkpoints, materialize, create_small_dataframe
from hustings.sources.schemas import LABEL, MODEL_FEATURES

_LARGE_GROUP_BATCH_SIZE = 500
_MODELS_SCHEMA = "group string, classes array<string>, weights array<array<double>>"


def predict_by_group(
    communes: DataFrame, rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Fit a model per ``group`` and return the preprocessed test rows with their predictions.

    Adds ``n_train``, ``prediction`` and ``probability``; the last two are null for groups with no
    training rows. ``group`` must be functionally dependent on ``code_geo``.
    """
    scaled = materialize(_standardize_features(communes))
    train_df = scaled.where(F.col("annee") == TRAIN_YEAR)
    is_large = F.col("n_train") > rows_per_task
    models = [
        train_df.where(~is_large)
        .groupBy("group")
        .applyInArrow(_fit_in_task, _MODELS_SCHEMA)
    ]
    grouped = train_df.where(is_large).groupBy("group", "n_train")
    large_groups = grouped.agg(
        F.sort_array(F.collect_set(LABEL)).alias("classes")
    ).collect()
    for groups in batched(sorted(large_groups), _LARGE_GROUP_BATCH_SIZE):
        models.append(_fit_distributed(train_df, groups, rows_per_task))

    test_df = scaled.where(F.col("annee") != TRAIN_YEAR)
    with_model = join_group_summary(
        test_df, materialize(union_by_name(models)), ["group"]
    )
    scored = with_likeliest(
        with_model, F.transform("weights", _linear_score), F.col("classes")
    )
    return scored.drop("classes", "weights", "features")


def _linear_score(weights: Column) -> Column:
    terms = F.zip_with(
        weights, F.array_append("features", 1.0), lambda weight, x: weight * x
    )
    return F.reduce(terms, F.lit(0.0), lambda acc, term: acc + term)


def _standardize_features(communes: DataFrame) -> DataFrame:
    """Return labelled rows with ``features`` standardized per group, or 0 if stats are missing."""
    features = [name for name in MODEL_FEATURES if name in communes.columns]
    deduped = materialize(deduplicate_communes(communes))
    scale_entry = F.struct("feature", F.struct("fill", "mean", "deviation"))
    scales = (
        compute_feature_scales(
            deduped.where(F.col("annee") == TRAIN_YEAR), features, ["group"]
        )
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(scale_entry)).alias("scales"),
            F.max("n_train").alias("n_train"),
        )
    )
    scaled_values = [
        (F.coalesce(F.col(name).cast("double"), stats["fill"]) - stats["mean"])
        / F.coalesce(F.nullifzero(stats["deviation"]), F.lit(1.0))
        for name in features
        for stats in [F.col("scales")[name]]
    ]
    return join_group_summary(deduped.dropna(subset=[LABEL]), scales, ["group"]).select(
        *("row_id", "annee", "group", "code_geo", LABEL),
        F.zeroifnull("n_train").alias("n_train"),
        F.array(*map(F.zeroifnull, scaled_values)).alias("features"),
    )


def _fit_in_task(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("row_id")
    classes, class_index = np.unique(rows[LABEL].to_numpy(), return_inverse=True)
    features = as_matrix(rows["features"])
    shapes = {0: (len(classes), features.shape[1] + 1)}
    weights = minimise_log_loss(
        lambda trials: loss_terms(trials[0], features, class_index), shapes
    )
    return pa.table(
        {
            "group": rows["group"][:1],
            "classes": [classes.tolist()],
            "weights": [weights[0].tolist()],
        }
    )


def _fit_distributed(
    train_df: DataFrame, groups: Sequence[Row], rows_per_task: int
) -> DataFrame:
    """Fit large groups in shared passes. In the cached blocks, ``split`` holds the group index."""
    spark = train_df.sparkSession
    enable_checkpoints(spark)
    group_rows = [(row.group, index, row.classes) for index, row in enumerate(groups)]
    groups_df = create_small_dataframe(
        spark, group_rows, "group string, split int, classes array<string>"
    )
    examples = (
        join_group_summary(train_df, groups_df, ["group"], "inner")
        .withColumn("class_index", F.array_position("classes", F.col(LABEL)) - 1)
        .repartition(
            math.ceil(sum(row.n_train for row in groups) / rows_per_task), "row_id"
        )
        .sortWithinPartitions("split", "row_id")
    )
    n_coefficients = train_df.select(F.size("features")).first()[0] + 1
    shapes = {index: (len(classes), n_coefficients) for _, index, classes in group_rows}
    with cached_blocks(examples) as blocks:
        weights = minimise_log_loss(
            lambda trials: sum_over_blocks(blocks, partial(_terms, trials)), shapes
        )
    models = [
        (group, classes, weights[index].tolist())
        for group, index, classes in group_rows
    ]
    return create_small_dataframe(spark, models, _MODELS_SCHEMA)


def _terms(trials: Mapping[int, np.ndarray], block: Block) -> np.ndarray:
    terms = (
        loss_terms(trial, *block.where(block.split == i)[:2])
        for i, trial in trials.items()
    )
    return np.concatenate(list(terms))
