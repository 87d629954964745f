"""Python workers release their working memory when a task finishes."""

import os
import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.columns import make_text_udf


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Reads /proc and needs malloc_trim"
)
def test_worker_releases_memory_after_memory_intensive_task(spark):
    def get_rss_mb(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    retained_arrays = []

    def allocate_and_measure(texts: pa.Array) -> pa.Array:
        arrays = [np.ones(50_000, np.uint8) for _ in range(4_000)]
        # Retain a few arrays beyond the call so the heap cannot shrink on its own.
        retained_arrays.extend(arrays[::-100])
        return pa.array([[os.getpid(), get_rss_mb(os.getpid())]] * len(texts))

    memory_udf = make_text_udf(allocate_and_measure, "array<long>")
    ((worker_pid, peak_mb),) = (
        spark.range(1, numPartitions=1)
        .select(memory_udf(col("id").cast("string")))
        .collect()[0]
    )
    assert get_rss_mb(worker_pid) < peak_mb - 150
