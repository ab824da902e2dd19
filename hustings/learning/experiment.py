"""Train/test and cross-validation splits.

Every row has a ``split``: its fold if it is a training row, otherwise ``TEST``. Holding out a
split means fitting on the training rows outside it and predicting the rows inside it. Testing and
cross-validation are thus the same operation, and a model can handle several holdouts in one pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.learning import SEED
from hustings.learning.preparation import TrainTestData
from hustings.operators.ranking import with_position
from hustings.runtime import enable_checkpoints, materialize
from hustings.sources.schemas import LABEL

N_FOLDS = 5
FOLDS = tuple(range(N_FOLDS))
TEST = -1

MAX_ROWS_PER_TASK = 200_000

# The compute cost per row is high, so even small datasets benefit from a few parallel tasks.
_SMALL_SET_TASKS = 8
_SMALL_SET_ROWS_PER_TASK = 1_500


class Experiment:
    """A dataset and its holdout splits. ``rows`` holds every row, with a ``split`` column."""

    def __init__(self, data: TrainTestData, holdouts: Sequence[int] = (TEST,)):
        if not data.classes:
            raise ValueError(
                f"there are no labelled rows of {data.train_year} to learn from"
            )
        self.data = data
        self.holdouts = tuple(holdouts)
        self.spark = data.rows.sparkSession
        self.rows = data.rows.withColumn(
            "split", F.when(data.is_training, 0).otherwise(TEST)
        )
        if self.holdouts != (TEST,):
            folds_df = materialize(with_folds(data).withColumnRenamed("fold", "split"))
            self.rows = folds_df.unionByName(self.targets(TEST))
        enable_checkpoints(self.spark)

    def targets(self, *holdouts: int) -> DataFrame:
        """Return the rows to predict for the given holdouts (default: all holdouts)."""
        return self.rows.where(F.col("split").isin(list(holdouts or self.holdouts)))

    def examples(self, *, scaled: bool) -> DataFrame:
        """Return training rows as ``id``, ``split``, ``class_index`` and a ``features`` array."""
        return self.rows.where(self.data.is_training).select(
            F.col(self.data.key).alias("id"),
            "split",
            self.data.class_index(F.col(LABEL)).alias("class_index"),
            self.data.vector(scaled=scaled).alias("features"),
        )

    def arrange(self, examples: DataFrame) -> DataFrame:
        """Repartition and sort the examples deterministically by ``id``.

        This makes a seeded model reproducible regardless of input order or partitioning.
        """
        n_rows = self.data.n_train
        small_set_tasks = min(
            _SMALL_SET_TASKS, math.ceil(n_rows / _SMALL_SET_ROWS_PER_TASK)
        )
        n_partitions = max(2, small_set_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))
        return examples.repartition(n_partitions, "id").sortWithinPartitions("id")


def with_folds(
    data: TrainTestData, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the training rows with a shuffled, stratified ``fold`` column.

    Rows are ordered by class, then by a seeded hash of their key, and assigned to folds
    round-robin. Fold sizes therefore differ by at most one row, both per class and overall.
    """
    key_hash = F.xxhash64(F.lit(seed), data.key)
    bucket_bits = max(4, (data.n_train // MAX_ROWS_PER_TASK).bit_length())
    bucket = F.struct(LABEL, F.shiftright(key_hash, 64 - bucket_bits))
    ranked = with_position(
        data.rows.where(data.is_training), [], [key_hash, data.key], bucket
    )
    return ranked.withColumn("fold", (F.col("position") % n_folds).cast("int")).drop(
        "position"
    )
