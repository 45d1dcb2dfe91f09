"""Tests for summing over cached partitions."""

import numpy as np
from pyspark import TaskContext

from helixrisk.models.training_set import FAN_IN, sum_partitions


def test_final_aggregation_runs_on_executors(spark):
    rdd = spark.sparkContext.parallelize(range(100), FAN_IN + 2)
    result = sum_partitions(
        rdd,
        lambda partition: np.array([1, sum(partition)]),
        lambda total: (*total, bool(TaskContext.get())),
    )
    assert result == (FAN_IN + 2, 4950, True)
