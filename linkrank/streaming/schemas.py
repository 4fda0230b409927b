"""Schemas of stream inputs (file streams need them up front)."""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_num", T.IntegerType()),
    T.StructField("origin_airport_id", T.LongType()),
    T.StructField("dest_airport_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("sched_dep", T.TimestampType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
