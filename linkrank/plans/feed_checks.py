"""Validation and lateness reports on the flight feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.flights import latest_deliveries
from linkrank.sources.tables import read_table
from linkrank.workspace import run_dir

SECONDS_PER_DAY = 86400


def month_close_seconds(date_col: str = "fl_date"):
    """Epoch seconds of 00:00 UTC on the first day of the month after ``date_col``.

    Worked out from day numbers, so the session time zone plays no part.
    """
    return F.unix_date(F.add_months(F.trunc(F.col(date_col), "month"), 1)).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds(ts_col: str):
    """Epoch seconds (fractional) of a timestamp, independent of the session time zone."""
    return F.unix_micros(F.col(ts_col)) / 1_000_000


def _sides(df: DataFrame, id_cols=("origin_airport_id", "dest_airport_id"), extra=()) -> DataFrame:
    """One row per side (origin, dest) of each flight row."""
    sides = F.array(
        F.struct(F.lit("origin").alias("side"), F.col(id_cols[0]).alias("airport_id"), *[F.col(f"{c}_o").alias(c) for c in extra]),
        F.struct(F.lit("dest").alias("side"), F.col(id_cols[1]).alias("airport_id"), *[F.col(f"{c}_d").alias(c) for c in extra]),
    )
    return df.select("*", F.explode(sides).alias("s")).select("*", "s.*").drop("s")


def flights_unknown_airports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flight rows naming an airport id missing from the airport list; written as quarantine."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "ingested_at", "origin_airport_id", "dest_airport_id"
    )
    known = read_table(spark, data_dir, "airports").select("airport_id")
    sides = _sides(flights).select("flight_id", "ingested_at", "side", "airport_id").where(F.col("airport_id").isNotNull())
    bad = sides.join(known, "airport_id", "left_anti").select("flight_id", "ingested_at", "side", "airport_id").distinct()
    path = out_dir or run_dir(spark, "flights-unknown-airports")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def flights_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest deliveries whose keyed-in code disagrees with the listed code for the id."""
    latest = latest_deliveries(
        read_table(spark, data_dir, "flights"), ["origin_airport_id", "dest_airport_id", "origin", "dest"]
    ).select(
        "flight_id", "origin_airport_id", "dest_airport_id",
        F.col("origin").alias("given_code_o"), F.col("dest").alias("given_code_d"),
    )
    sides = _sides(latest, extra=("given_code",)).select("flight_id", "side", "airport_id", "given_code")
    listed = read_table(spark, data_dir, "airports").select("airport_id", F.col("code").alias("listed_code"))
    return (
        sides.where(F.col("airport_id").isNotNull() & F.col("given_code").isNotNull())
        .join(listed, "airport_id", "inner")
        .where(F.upper(F.trim("given_code")) != F.col("listed_code"))
        .select("flight_id", "side", "airport_id", "given_code", "listed_code")
    )


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: deliveries, deliveries at or after the month's close, and the worst lag in days."""
    f = read_table(spark, data_dir, "flights").select("fl_date", "ingested_at")
    lag = epoch_seconds("ingested_at") - month_close_seconds("fl_date")
    late = lag >= 0
    return (
        f.select(F.trunc("fl_date", "month").alias("month"), lag.alias("lag"), late.alias("late"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("late").alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("late"), F.floor(F.col("lag") / SECONDS_PER_DAY))), F.lit(0))
            .cast("int").alias("max_lag_days"),
        )
    )
