"""Tests that parameter averaging within an epoch passes results between tasks, not through the driver."""

import numpy as np

from helixrisk.models.network import NetworkSettings, fit_network
from helixrisk.models.training_set import FAN_IN, TrainingSet, sum_iteratively
from tests.support import jobs_of, generate_noisy_examples


def test_each_iteration_receives_previous_total(spark):
    rdds = [
        spark.sparkContext.parallelize(range(size), FAN_IN + 2) for size in (40, 3, 5)
    ]
    total = sum_iteratively(
        rdds, lambda value, previous_total: previous_total + value, np.array([1])
    )
    assert total.tolist() == [5 * (3 * (40 + 780) + 3) + 10]


def test_job_count_is_independent_of_averaging_frequency(spark):
    data = TrainingSet.of(generate_noisy_examples(spark), 5)

    def count_jobs(steps_per_average: int) -> int:
        with jobs_of(spark) as jobs:
            fit_network(
                data, NetworkSettings(max_epochs=2, steps_per_average=steps_per_average)
            )
        return len(jobs)

    assert count_jobs(5) == count_jobs(256)
