"""Test that results are unchanged after repeated loss of executor shuffle files and cached blocks."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from marginlens.llm import queries
from tests.llm.corpus import sort_rows


def lose_executor_data(spark, done: threading.Event) -> set[int]:
    """Drop all map outputs and cached blocks between jobs and once during each job. Return the affected job IDs."""
    sc, affected_jobs = spark.sparkContext, set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    while not done.wait(0.01):
        active_jobs = set(sc.statusTracker().getActiveJobsIds())
        if not active_jobs & affected_jobs:
            map_output_tracker.removeOutputsOnExecutor(sc._jsc.sc().env().executorId())
            for cached_rdd in sc._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        affected_jobs |= active_jobs
    return affected_jobs


def has_recomputed_stages(spark, job_id: int) -> bool:
    """Return whether the job ran multiple stages, which implies recomputation because AQE runs each stage as its own job."""
    status_tracker = spark.sparkContext.statusTracker()
    stages = map(
        status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
    )
    return (
        sum(stage is not None and stage.numCompletedTasks > 0 for stage in stages) > 1
    )


def in_any_order_of_adding(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_scores,
        queries.url_verdicts,
        queries.repeated_passages,
        queries.nearest_embeddings,
    ],
)
def test_results_are_unchanged_after_executor_data_loss(spark, small_dir, query):
    expected = sort_rows(query(spark, small_dir).collect())
    done = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        data_loss_future = pool.submit(lose_executor_data, spark, done)
        try:
            actual = sort_rows(query(spark, small_dir).collect())
        finally:
            done.set()
    assert any(
        has_recomputed_stages(spark, job_id) for job_id in data_loss_future.result()
    )
    assert expected and actual == [
        tuple(map(in_any_order_of_adding, row)) for row in expected
    ]
