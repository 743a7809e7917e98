"""Handing long texts to Python workers, a few at a time so that their memory stays small."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts that are Python strings at one time.
AT_ONCE = 200
#: Rows in an Arrow batch of documents. Spark's default of 10,000 suits short rows.
BATCH_ROWS = "1000"


def prepare_workers(spark: SparkSession) -> None:
    """Set the session's Arrow batches to a size for whole documents, and let workers import this.

    Workers look for the package where it was imported here. On a cluster without that
    folder it comes with ``--py-files`` or an installation.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    environment = spark.sparkContext.environment
    home = str(Path(__file__).resolve().parents[2])
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p and p != home]
    environment["PYTHONPATH"] = os.pathsep.join([home, *paths])


def each_text(texts: pa.Array) -> Iterator[str]:
    """The texts of a batch in order, nulls as empty ones."""
    for start in range(0, len(texts), AT_ONCE):
        for text in texts.slice(start, AT_ONCE).to_pylist():
            yield text or ""
