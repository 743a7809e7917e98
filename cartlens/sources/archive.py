"""The long-term archive of scored carts: many small export files as a few large ones per day.

Each run adds the committed files that no earlier run has archived. It writes their
rows under ``rows/run=…/day=…`` and then lists the files under ``files/run=…``. Readers
see only runs with such a list, so a run that broke off leaves nothing behind that
counts, and a repeated run adds no row twice. One run may write at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlens.functions.time import utc_day
from cartlens.schemas import EXPORT_ROW
from cartlens.sources.exports import csv_files, scan_exports

_RUN = T.StructField("run", T.StringType())
ARCHIVED_FILE = T.StructType([T.StructField("path", T.StringType()), _RUN])
ARCHIVED_ROW = T.StructType([*EXPORT_ROW.fields, _RUN, T.StructField("day", T.DateType())])


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, empty while there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def archive_exports(files: DataFrame, archive: str) -> None:
    """Add the good lines of all ``files`` that are not in the archive yet, divided by day.

    The rebalance before the write gives each day few files and splits a very large day.
    """
    spark = files.sparkSession
    known = _table(spark, f"{archive}/files", ARCHIVED_FILE)
    new = csv_files(files).join(known, "path", "left_anti")
    if new.select("path").isEmpty():
        return
    run = uuid.uuid4().hex
    # Both writes see the listings taken above, so they cover the same files.
    rows = scan_exports(new).withColumn("day", utc_day("window_start"))
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{archive}/rows/run={run}")
    new.select("path").write.parquet(f"{archive}/files/run={run}")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived rows with their file's path and their day."""
    finished = _table(spark, f"{archive}/files", ARCHIVED_FILE).select("run").distinct()
    rows = _table(spark, f"{archive}/rows", ARCHIVED_ROW)
    return rows.join(finished, "run", "left_semi").drop("run")
