"""Materialising an intermediate result once, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Needed where several parts of one plan must see the same rows in the
    same partitions, such as pieces numbered by ``spark_partition_id()``
    after a range repartition: the range partitioner samples with a seed
    that differs between two evaluations, so without a single written copy
    the pieces could be cut at different bounds. The copy also survives a
    lost executor, unlike a cache.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return df.checkpoint(eager=True)
