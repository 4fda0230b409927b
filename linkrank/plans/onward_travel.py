"""Which airports lose or regain onward travel from one month's flights to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.onward import updated_ways
from linkrank.sources.flights import flight_edges, month_start
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir, run_dir

WAYS = "id bigint, ways_before bigint, ways bigint"


def airport_onward_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Airports whose onward travel begins or ends with a month: ``(month, id, ways_before, ways)``.

    ``ways`` counts the airports that a month's flights reach without a stop and
    from which a journey can go on for ever; an airport with 0 leads only to dead
    ends.  ``ways_before`` is that of the month before, null if the airport had no
    flights yet.  The counts of every airport are stored under ``out_dir``, and
    each month updates those before it by the routes that opened or closed.
    """
    checkpoint_dir(spark)
    path = out_dir or run_dir(spark, "airport-onward-travel")
    edges = flight_edges(read_table(spark, data_dir, "flights"), ["fl_date"])
    flown = edges.groupBy(month_start().alias("month"), "src", "dst").agg(F.count("*").alias("edges")).checkpoint(eager=True)
    first, last = flown.agg(F.min("month"), F.max("month")).first()
    ways = spark.createDataFrame([], WAYS)
    if first is None:
        return ways.select(F.lit(None).cast("date").alias("month"), "*")
    months = spark.sql("SELECT explode(sequence(:first, :last, INTERVAL 1 MONTH)) AS month", {"first": first, "last": last})
    for (month,) in months.collect():
        now = F.col("month") == month
        near = flown.where(now | (F.col("month") == F.add_months(F.lit(month), -1)))
        routes = near.groupBy("src", "dst").agg(F.sum(F.when(~now, F.col("edges")).otherwise(0)).alias("before"), F.sum(F.when(now, F.col("edges")).otherwise(0)).alias("after"))
        updated_ways(routes, ways).write.parquet(f"{path}/month={month}")
        ways = spark.read.schema(WAYS).parquet(f"{path}/month={month}")
    stored = spark.read.schema(f"{WAYS}, month date").parquet(path)
    return stored.where("(coalesce(ways_before, 0) > 0) != (ways > 0)").select("month", "id", "ways_before", "ways")
