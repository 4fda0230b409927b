"""Mix sources of documents to target token counts by entropy balancing.

Each source is to give a set number of words, and no document may be taken
more than twice.  Among all ways to do that, the mix stays closest to taking
every document once: the maximum-entropy solution, in which the odds of a
document's rate are tilted exponentially by its length.  One number per source
describes the tilt; Newton steps on the convex dual find it from grouped
sizes, and the rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Relative distance from its target at which a source counts as balanced.
TOLERANCE = 1e-9
#: Draws of a source fall into so many bins; a fill grants whole bins.
BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\x09-\\x0D; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Rows (source, size) to (source, source_size, documents, target).

    Weights repeat over the sources in code-point order, null last.  A source
    whose share exceeds its most copies stops there, and the rest is shared
    again: sources are filled in the order in which a rising level meets them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("documents").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sources.withColumn("weight", F.get(weights, place % len(WEIGHTS)))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    most = MOST_COPIES * F.col("source_size")
    sources = sources.withColumn("most", most).withColumn("wanted", SHARE * F.sum("source_size").over(every))
    used = F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = (F.col("wanted") - used) / open_weight * F.col("weight") >= F.col("most")
    sources = sources.withColumn("full", full)
    rest = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    level = rest / F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(every)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return sources.withColumn("target", target).select("source", "source_size", "documents", "full", "target")


def rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Expected copies of a document: odds against the most copies tilted by its relative length."""
    return MOST_COPIES / (1 + F.exp(-tilt * size / mean))


def balance(run: Run, sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to every source the ``tilt`` at which its documents' rates meet the target.

    From a tilt of 0 the Newton steps approach the solution from one side, so
    they need no line search.  Sources at their most copies need no tilt.
    """
    mean = F.col("source_size") / F.col("documents")
    tilts = run.keep(targets.withColumn("mean", mean).withColumn("tilt", F.lit(0.0)))
    while True:
        copies = rate(F.col("tilt"), F.col("size"), F.col("mean"))
        cells = sizes.join(tilts.filter("NOT full AND source_size > 0"), sizes["source"].eqNullSafe(tilts["source"]))
        words = F.col("documents_of_size") * F.col("size")
        slope = words * F.col("size") / F.col("mean") * copies * (1 - copies / MOST_COPIES)
        steps = cells.groupBy(tilts["source"]).agg(F.sum(words * copies).alias("now"), F.sum(slope).alias("slope"))
        steps = steps.withColumnRenamed("source", "of")
        moved = tilts.join(steps, tilts["source"].eqNullSafe(steps["of"]), "left")
        gap = F.coalesce((F.col("target") - F.col("now")) / F.col("source_size"), F.lit(0.0))
        step = F.when((F.abs(gap) > TOLERANCE) & (F.col("slope") > 0), gap * F.col("source_size") / F.col("slope")).otherwise(0.0)
        moved = run.keep(moved.select(*(tilts[c] for c in tilts.columns if c != "tilt"), (F.col("tilt") + step).alias("tilt"), (step != 0).alias("moves")))
        tilts = moved.drop("moves")
        if moved.filter("moves").isEmpty():
            return tilts


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters a mix with set words per source.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``size`` in words, ``source_size``, ``target`` (both of its source),
    ``copies`` (0 to 2) and ``taken`` (``copies * size``).  A null source is a
    source of its own.  Null and empty texts have size 0 and are taken once.
    The same rows give the same mix; rows that repeat are taken alike.
    """
    run = Run(docs.sparkSession, "source-mixing")
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs[source_col].alias("source"), F.xxhash64(docs[id_col]).alias("draw"), word_count(docs[text_col]).alias("size")
    )
    sized = run.keep(rows.select("source", "draw", "size"))
    sizes = run.keep(sized.groupBy("source", "size").agg(F.count("*").alias("documents_of_size")))
    targets = source_targets(sizes.selectExpr("source", "size * documents_of_size AS size", "documents_of_size AS documents"))
    tilts = balance(run, sizes, targets).withColumnRenamed("source", "of")

    def tilted(table: DataFrame) -> DataFrame:
        """Add whole copies that are certain, and the bin in which a further one is drawn."""
        table = table.join(tilts, table["source"].eqNullSafe(tilts["of"]))
        copies = F.when(F.col("size") == 0, 1.0).when(F.col("full"), F.lit(float(MOST_COPIES))).otherwise(rate(F.col("tilt"), F.col("size"), F.col("mean")))
        table = table.withColumn("sure", F.floor(copies)).withColumn("part", copies - F.col("sure"))
        draw = (F.pmod(F.xxhash64("draw", F.lit(7)), F.lit(1 << 30)) + 0.5) / (1 << 30)
        return table.withColumn("bin", F.when(F.col("part") > 0, F.floor(BINS * draw / (draw + F.col("part"))).cast("int")).otherwise(BINS))

    drawn = run.keep(tilted(sized).select("of", "target", "size", "sure", "bin"))
    state = drawn.groupBy("of", "target").agg(F.sum(F.col("sure") * F.col("size")).alias("certain"))
    no_rules = F.expr("CAST(array() AS array<struct<room: double, cut: int>>)")
    state = run.keep(state.select("of", (F.col("target") - F.col("certain")).alias("room"), no_rules.alias("rules")))
    gains = True
    while gains:
        state = run.keep(_fill(drawn, state))
        gains = not state.filter("element_at(rules, -1).cut >= 0").isEmpty()

    state = state.select(F.col("of").alias("rules_of"), "rules")
    out = tilted(rows)
    out = out.join(state, out["of"].eqNullSafe(state["rules_of"]))
    copies = F.col("sure") + _added().cast("long")
    return out.select("row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _added() -> Column:
    """Whether one of the source's rules grants the document its further copy."""
    return F.exists("rules", lambda r: (F.col("size") <= r["room"]) & (F.col("bin") <= r["cut"]))


def _fill(drawn: DataFrame, state: DataFrame) -> DataFrame:
    """Grant further copies in the order of the draws while they fit the words a source still lacks.

    What is left is less than the next bin, so a later fill goes on with the
    documents that are small enough.  A source that gains nothing more gets a
    rule that grants nothing.
    """
    waiting = drawn.drop("target").withColumnRenamed("of", "own")
    waiting = waiting.join(state, waiting["own"].eqNullSafe(state["of"])).filter(f"bin < {BINS} AND size <= room").filter(~_added())
    bins = waiting.groupBy("own", "room", "bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("own").orderBy("bin"))).filter("upto <= room")
    cuts = bins.groupBy("own").agg(F.max("bin").alias("cut"), F.max("upto").alias("filled"))
    rule = F.struct("room", F.coalesce("cut", F.lit(-1)).alias("cut"))
    filled = state.join(cuts, state["of"].eqNullSafe(cuts["own"]), "left")
    return filled.select("of", (F.col("room") - F.coalesce("filled", F.lit(0))).alias("room"), F.concat("rules", F.array(rule)).alias("rules"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with the target of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken", "copies")
