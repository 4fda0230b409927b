"""Jobs over the raw monthly CSV exports (the ``flight_lines`` table).

Each job reads the line table, drops each file's header line by position and
the blank lines, splits fields at every comma and takes field 3 to field 4
as an edge.  Jobs that rank also set the invalid lines aside in a
quarantine table (file, line_no, line, reason) and write the rank table,
under a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, layout
from linkrank.plans.pagerank import pagerank
from linkrank.sources import flight_files as ff
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir, run_dir

MONTH = "2030-12"
PARTITIONS = 24


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def _month(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return ff.in_folder(_lines(spark, data_dir), month)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except each file's first, unchanged (blank lines, header copies and all)."""
    return ff.without_header(_lines(spark, data_dir)).select("file", "line_no", "line")


def csv_header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except those equal to their own file's header line."""
    return ff.without_header_copies(_lines(spark, data_dir)).select("file", "line_no", "line")


def csv_edges_int(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One month's valid lines as integer edges ``file, line_no, src, dst``; the others are written as quarantine."""
    lines = _month(spark, data_dir)
    ff.rejected_lines(lines, "int").write.parquet(f"{out_dir or run_dir(spark, 'csv-edges-int')}/quarantine")
    return ff.edges_from_lines(lines, "int")


def csv_edges_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month's lines as text edges; ``012345`` and ``12345`` stay different."""
    return ff.edges_from_lines(_month(spark, data_dir), "string")


def csv_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line of every file that gives no integer edge, with its reason; written as quarantine."""
    path = out_dir or run_dir(spark, "csv-line-rejects")
    ff.rejected_lines(_lines(spark, data_dir), "int").write.parquet(path)
    return spark.read.parquet(path)


def csv_union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve months' valid lines as one edge table; nothing deduplicated."""
    e = ff.edges_from_lines(_lines(spark, data_dir), "int")
    return ff.with_month(e).select("month", "file", "line_no", "src", "dst")


def csv_month_dead_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month folder: dead ends (destinations never an origin) and vertices."""
    e = ff.with_month(ff.edges_from_lines(_lines(spark, data_dir), "int")).select("month", "src", "dst")
    return graph.degrees(e, ["month"]).groupBy("month").agg(
        F.count_if(F.col("out_edges") == 0).alias("dead_ends"), F.count(F.lit(1)).alias("vertices")
    )


class _Prepared:
    """The valid edges of a month (or year), its other lines written as quarantine.

    Each output reads the lines on its own: a second scan costs less than
    keeping the text of every line.
    """

    def __init__(self, spark, lines, id_type, job, out_dir):
        self.spark = spark
        self.path = out_dir or run_dir(spark, job)
        ff.rejected_lines(lines, id_type).write.parquet(f"{self.path}/quarantine")
        cast = "bigint" if id_type == "int" else "string"
        self.edges = ff.edges_from_lines(lines, id_type).select(
            F.col("src").cast(cast).alias("src"), F.col("dst").cast(cast).alias("dst")
        )

    def write_ranks(self, ranks: DataFrame) -> DataFrame:
        ranks.write.parquet(f"{self.path}/ranks")
        return self.spark.read.parquet(f"{self.path}/ranks")


def _with_iterations(run) -> DataFrame:
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def csv_month_ranks_fixed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten taxed steps over one month's files."""
    prep = _Prepared(spark, _month(spark, data_dir), "int", "csv-month-ranks-fixed", out_dir)
    return prep.write_ranks(pagerank(prep.edges, max_iter=10, tol=None, trace=False).ranks)


def csv_month_ranks_converged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One month ranked until no airport moves by more than 0.001.

    Also written: the quarantine, the dead-end count and the per-step trace.
    """
    prep = _Prepared(spark, _month(spark, data_dir), "int", "csv-month-ranks-converged", out_dir)
    checkpoint_dir(spark)
    links = graph.transitions(prep.edges).checkpoint(eager=True)
    graph.dead_ends(links).agg(F.count(F.lit(1)).alias("dead_ends")).write.parquet(f"{prep.path}/dead_ends")
    run = pagerank(links=links, max_iter=50, tol=0.001)
    run.trace.write.parquet(f"{prep.path}/trace")
    return prep.write_ranks(_with_iterations(run))


def csv_month_ranks_string_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One month ranked with ids kept as text, until settled."""
    prep = _Prepared(spark, _month(spark, data_dir), "string", "csv-month-ranks-string-ids", out_dir)
    return prep.write_ranks(_with_iterations(pagerank(prep.edges, max_iter=50, tol=0.001)))


def csv_month_ranks_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One month ranked with links held in 24 partitions by origin for the whole loop."""
    prep = _Prepared(spark, _month(spark, data_dir), "int", "csv-month-ranks-partitioned", out_dir)
    links = graph.transitions(prep.edges)
    laid = layout.partition_by_key(links, "src", PARTITIONS)
    layout.observed_summary(laid).write.parquet(f"{prep.path}/partition_rows")
    run = pagerank(links=laid, max_iter=50, tol=0.001, strategy="partitioned",
                   num_partitions=PARTITIONS, placement="modulo")
    laid.unpersist()
    return prep.write_ranks(_with_iterations(run))


def csv_month_ranks_degree_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One month's links written once with their out-degree, then ranked from that table."""
    prep = _Prepared(spark, _month(spark, data_dir), "int", "csv-month-ranks-degree-table", out_dir)
    graph.transitions(prep.edges).select("src", "dst", "edges", "out_degree").write.parquet(f"{prep.path}/links")
    stored = graph.transitions_from_counts(spark.read.parquet(f"{prep.path}/links"))
    return prep.write_ranks(_with_iterations(pagerank(links=stored, max_iter=50, tol=0.001)))


def csv_year_ranks_broadcast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All twelve months together, ranks broadcast each step, until settled."""
    prep = _Prepared(spark, _lines(spark, data_dir), "int", "csv-year-ranks-broadcast", out_dir)
    return prep.write_ranks(_with_iterations(pagerank(prep.edges, max_iter=50, tol=0.001, strategy="broadcast")))


def csv_year_ranks_string_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve months, ids kept as text, ten taxed steps."""
    e = ff.edges_from_lines(_lines(spark, data_dir), "string").select("src", "dst")
    return pagerank(e, max_iter=10, tol=None, trace=False).ranks


def csv_month_ranks_all_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every month's own graph ranked in one keyed run, each month until its ranks settle.

    Also written: the quarantine, the count of unsettled airports per month and step, and the ranks.
    """
    lines = _lines(spark, data_dir)
    path = out_dir or run_dir(spark, "csv-month-ranks-all-months")
    ff.rejected_lines(lines, "int").write.parquet(f"{path}/quarantine")
    edges = ff.with_month(ff.edges_from_lines(lines, "int"))
    run = pagerank(edges.select("month", F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")), keys=["month"], max_iter=50, tol=0.001)
    run.trace.select("month", "step", "unconverged").write.parquet(f"{path}/trace")
    run.ranks.select("month", "id", "rank", "iterations").write.parquet(f"{path}/ranks")
    return spark.read.parquet(f"{path}/ranks")


def monthly_links(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load CSV files, each in its month's folder, into a link table ``month, src, dst, edges, out_degree``.

    Written by month under ``out_dir``, beside the quarantine of invalid lines
    with their file and reason.  The edges of a month sum to its valid lines,
    however its files are cut for reading.
    """
    path = out_dir or run_dir(spark, "csv-monthly-links")
    lines = ff.stage_text_files(spark, folder, f"{path}/lines")
    lines.where("reason IS NOT NULL").select("file", "line_no", "line", "reason").write.parquet(f"{path}/quarantine")
    links = graph.transitions(ff.with_month(lines.where("reason IS NULL")), ["month"]).drop("p")
    links.write.partitionBy("month").parquet(f"{path}/links")
    return spark.read.schema(links.schema).parquet(f"{path}/links").select(links.columns)
