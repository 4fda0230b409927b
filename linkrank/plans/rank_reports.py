"""Human-readable rank reports: one line per airport.

Lines read ``<id> has rank:  <rank> .`` (two spaces after the colon), the
established report format.  They are written as a text folder instead of
being printed by the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.formatting import double_text, half_up_3
from linkrank.sources.tables import read_table
from linkrank.workspace import run_dir


def format_ranks(ranks: DataFrame, rank_text) -> DataFrame:
    """``id, line`` for a rank vector ``(id, rank)``."""
    return ranks.select(
        "id",
        F.concat(F.col("id").cast("string"), F.lit(" has rank:  "), rank_text, F.lit(" .")).alias("line"),
    )


def write_ranks_text(report: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text folder."""
    report.select("line").write.text(path)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_ranks").select(F.col("airport_id").alias("id"), "rank")


def rank_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored vector as report lines, shortest round-trip rank text; also written as text."""
    report = format_ranks(_stored(spark, data_dir), double_text(F.col("rank")))
    path = out_dir or run_dir(spark, "rank-report-lines")
    report.write.parquet(path)
    stored = spark.read.parquet(path)
    write_ranks_text(stored, f"{path}-text")
    return stored


def rank_report_three_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vector as report lines with ranks rounded half up to three decimals."""
    return format_ranks(_stored(spark, data_dir), half_up_3(F.col("rank")))
