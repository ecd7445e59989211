"""Test key overlap when the number of keys exceeds the rows-per-task target."""

from smeltery.operators.quality import key_overlap
from smeltery.runtime.sizing import (
    ROWS_PER_TASK_SETTING,
    SMALL_INPUT_SETTING,
    get_shuffle_partitions,
)
from tests.comparison import collect_sorted
from tests.sessions import create_isolated_session

SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: "2000",
    SMALL_INPUT_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_key_overlap_distributes_large_input_across_tasks(spark):
    session = create_isolated_session(spark, SMALL_TASK_SETTINGS)
    sc = session.sparkContext
    initial_shuffle_partitions = get_shuffle_partitions(session)
    keys_df = session.range(100_000, numPartitions=2).selectExpr(
        "nullif(id % 70000, 0) AS key", "id < 60000 AS is_left"
    )
    sc.setLocalProperty("spark.jobGroup.id", "overlap")
    try:
        assert collect_sorted(key_overlap(keys_df)) == [(29_999, 30_000, 10_000)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("overlap")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= 20
    )
    assert get_shuffle_partitions(session) == initial_shuffle_partitions
