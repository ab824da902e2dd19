"""Tests for classifier data transfer, shuffle and memory costs on random synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle
from hustings.learning.passes import PartitionedSum, sum_over_blocks
from hustings.plans.models.features import load_learning_set
from hustings.sources.schemas import LABEL
from tests.tables import write_tables

VOTE_SHARE_COLUMNS = ("pct_gauche", "pct_centre", "pct_droite", "pct_divers")


@pytest.fixture(scope="module")
def communes(spark, tmp_path_factory):
    rows = [
        {
            "annee": 2017 if i < 1_000 else 2022,
            "code_geo": str(i),
            LABEL: VOTE_SHARE_COLUMNS[np.argmax(vote_shares)],
        }
        | dict(zip(VOTE_SHARE_COLUMNS, vote_shares))
        for i, vote_shares in enumerate(
            np.random.default_rng(0).random((21_000, 4)).tolist()
        )
    ]
    data_dir = tmp_path_factory.mktemp("communes")
    return load_learning_set(spark, write_tables(data_dir, labelled_communes=rows))


@pytest.fixture
def fetched_bytes(monkeypatch):
    result_sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(cloudpickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return result_sizes


@pytest.mark.parametrize("n_tasks", [1, 2, 40])
def test_partitioned_sum_finalizes_each_part_separately(spark, n_tasks):
    numbers_rdd = spark.sparkContext.parallelize(range(30), n_tasks)
    aggregation = PartitionedSum(
        3,
        lambda n: np.array([1, n, n * n]),
        lambda part_index, total: (part_index, total),
    )
    assert sum_over_blocks(numbers_rdd, aggregation) == [(0, 30), (1, 435), (2, 8_555)]
