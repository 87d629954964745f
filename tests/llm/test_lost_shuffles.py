"""Jobs whose stages must stay consistent return the same rows when Spark recomputes lost shuffle output."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.llm import jobs
from tests.support.compare import assert_same_rows, rows_of


def run_with_shuffle_loss(spark, action):
    """Run an action, simulating the loss of the only host's shuffle files each time a Spark job starts."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    last_job_count = scheduler.numTotalJobs()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                last_job_count = job_count
            time.sleep(0.002)
    return future.result()


@pytest.mark.parametrize(
    "job", [jobs.document_shards, jobs.packed_documents, jobs.duplicate_embeddings]
)
def test_output_is_unchanged_after_shuffle_file_loss(spark, sample_dir, job):
    def run_job() -> list[tuple]:
        return rows_of(job(spark, sample_dir))

    assert_same_rows(run_with_shuffle_loss(spark, run_job), run_job())
