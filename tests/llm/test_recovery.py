"""Tests that results are unchanged when running tasks are killed and shuffle output is lost."""

import random
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from pricetrail.llm import queries


@contextmanager
def losing_executors(spark, share_of_jobs=0.5):
    """Simulate executor loss for a fraction of jobs, once each, and count the killed tasks."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    running_tasks = context.taskScheduler().taskIdToTaskSetManager()
    rng = random.Random(0)
    stop_event = threading.Event()
    seen_jobs = set()
    kill_counts = Counter()

    def inject_failures():
        while not stop_event.wait(rng.uniform(0.005, 0.1)):
            new_jobs = set(tracker.getActiveJobsIds()) - seen_jobs
            seen_jobs.update(new_jobs)
            if new_jobs and rng.random() < share_of_jobs:
                context.env().mapOutputTracker().removeOutputsOnExecutor(
                    context.env().executorId()
                )
                for task_id in running_tasks.keySet().toArray():
                    kill_counts["tasks"] += context.killTaskAttempt(
                        task_id, False, "lost in a test"
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield kill_counts
        finally:
            stop_event.set()
        future.result()


OTHER_QUERIES = [
    queries.benchmark_contamination,
    queries.source_mix,
    queries.line_dedup,
    queries.balanced_shards,
    queries.toxicity_grades,
    queries.jaccard_classes,
    queries.nearest_neighbours,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        *(pytest.param(q, marks=pytest.mark.exhaustive) for q in OTHER_QUERIES),
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, medium_folder, query):
    expected = sorted(query(spark, medium_folder).collect(), key=repr)
    with losing_executors(spark) as kill_counts:
        for _ in range(20):
            assert sorted(query(spark, medium_folder).collect(), key=repr) == expected
            if kill_counts["tasks"]:
                break
    assert kill_counts["tasks"]
