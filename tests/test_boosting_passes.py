"""Tests that training-pass optimisations preserve exact sums."""

import gc

import numpy as np
import pytest
from riskloom.models.passes import sum_partitions

N_BINS = (2, 64, 1, 300, 3, 2, 17, 256, 5)


def test_sums_twelve_partitions_in_one_stage_with_worker_gc_frozen(spark, request):
    sc = spark.sparkContext
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    sc.setLocalProperty("spark.jobGroup.id", "one pass")
    rdd = sc.parallelize(range(12), 12)
    (sums,) = sum_partitions(
        rdd, lambda partition: [np.array([sum(partition), gc.get_freeze_count() > 0])]
    )
    (job_id,) = sc.statusTracker().getJobIdsForGroup("one pass")
    assert sums.tolist() == [66, 12]
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1
