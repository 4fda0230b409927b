"""Intermediate tables of one run, written under the shared checkpoint folder.

A written table cuts the lineage: a lost executor costs the tasks it was
running, not the passes before them.  Shuffle files of a pass, and tables that
only it needed, are dropped as soon as its own table stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.workspace import run_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Run:
    """A fresh folder for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.paths: list[tuple[DataFrame, str]] = []

    def keep(self, table: DataFrame, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
        """Write ``table`` and return it as read from the shared folder.

        ``instead_of`` names earlier tables of this run that nothing reads any more.
        """
        path = f"{self.folder}/table-{len(self.paths) + 1}"
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            table.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        kept = self.spark.read.schema(table.schema).parquet(path)
        self.paths.append((kept, path))
        for old, its_path in self.paths:
            if any(old is x for x in instead_of):
                where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(its_path)
                where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
        return kept
