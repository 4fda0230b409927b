"""Rank runs that survive a stop.

After every step the rank vector is written to ``<state>/step=N``; the
write's ``_SUCCESS`` marker makes the step complete.  A restart finds the
latest complete step and continues from it, numbering steps from there, so
no step is counted twice and the result equals an uninterrupted run (each
step depends only on the previous vector, and N comes from the graph, not
from the vector).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.plans.flight_graph import edges
from linkrank.plans.pagerank import pagerank
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir


def resumable_ranks(edge_table: DataFrame, state: str, steps: int, **kwargs) -> DataFrame:
    """Run ``steps`` taxed steps, saving each; resume from ``state`` if it holds saved steps."""
    spark = edge_table.sparkSession
    done = [n for n in storage.finished_versions(spark, state, "step=") if n <= steps]
    last = done[-1] if done else 0
    if last == steps:
        return spark.read.parquet(f"{state}/step={steps}")

    def save(step: int, ranks: DataFrame) -> None:
        ranks.write.mode("overwrite").parquet(f"{state}/step={step}")

    init = spark.read.parquet(f"{state}/step={last}") if last else "uniform"
    pagerank(edge_table, init=init, start_step=last, max_iter=steps, tol=None, trace=False, on_step=save, **kwargs)
    return spark.read.parquet(f"{state}/step={steps}")


def feed_state_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder where ``job`` saves its steps: the same one as long as the feed holds the same rows."""
    row_hash = F.xxhash64("flight_id", "ingested_at", "origin_airport_id", "dest_airport_id")
    content = read_table(spark, data_dir, "flights").agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    name = hashlib.sha256(f"{data_dir}|{content[0]}|{content[1]}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rsplit('/', 1)[0]}/linkrank-state/{job}-{name}"


def airport_ranks_resume(spark: SparkSession, data_dir: str, state: str | None = None, steps: int = 40) -> DataFrame:
    """Forty-step airport ranks; a run after a stop over the same feed continues with the last saved step."""
    state = state or feed_state_dir(spark, data_dir, "airport-ranks-resume")
    return resumable_ranks(edges(spark, data_dir), state, steps)
