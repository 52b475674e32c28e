"""Helpers for capturing the shuffle metrics and physical plans of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    """Total shuffle records written, and the physical plan of each SQL execution."""

    shuffled_rows: int
    plans: list[str]


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = (
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        execution.physicalPlanDescription()
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == job_group
    ]
    return ExecutionMetrics(
        sum(attempt.shuffleWriteRecords() for attempt in attempts), plans
    )
