"""Intermediate tables in the cluster's shared folder, deleted by the run that wrote them."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from headway.sources.tables import run_dir


class Staging:
    """Writes intermediate results as Parquet tables and removes them when told to.

    A written table survives the loss of executors, cuts lineage and gives
    adaptive execution real sizes.  :meth:`drop` removes only folders that
    this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self._paths: dict[int, str] = {}
        self._keep: list[DataFrame] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = run_dir(self.spark, self.job)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        self._keep.append(table)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the folders behind ``tables``, which no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)

    def drop_all_but(self, *kept: DataFrame) -> None:
        """Delete everything written so far except the folders behind ``kept``."""
        self.drop(*[t for t in self._keep if id(t) in self._paths and all(t is not k for k in kept)])

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files behind tables written so far, before the next large shuffle.

        Spark deletes them once the objects that refer to them are collected
        as garbage, which may otherwise take until long after the job.  Python
        lets go of its references to them first, hence two turns.
        """
        for _ in range(2):
            gc.collect()
            self.spark.sparkContext._jvm.System.gc()
            time.sleep(1.5)
