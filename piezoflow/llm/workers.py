"""Helpers for functions that run in Spark's Python workers."""

from __future__ import annotations

import gc
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the session's workers, once per application.

    Functions that run in workers import it; on a cluster it is often installed
    on the submitting machine only.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def acyclic(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Runs a task without Python's search for reference cycles.

    Functions that handle millions of pieces of text make no cycles, and the search
    would take a quarter of their time.
    """
    def task(batches):
        gc.disable()
        try:
            yield from run(batches)
        finally:
            gc.enable()
    return task
