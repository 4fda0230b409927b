"""Collapse logged chat snapshots and render what remains as training text.

Services log a conversation again after every exchange, so a log holds each
long conversation many times over, cut short.  A rolling hash over its first
turns identifies every prefix of a conversation; a conversation whose whole
hash is a prefix of a longer one goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
#: Characters after which a conversation's text goes on in another row.
ROW_CHARS = 1 << 26


def _rendered(template: str) -> Column:
    """One turn in the given template; a null role or text is empty."""
    before, after = template.split("{role}")
    between, after = after.split("{text}")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def _placed(run: Run, turns: DataFrame) -> DataFrame:
    """Turns in order, with ``at`` (rising in that order), ``part`` (the piece of the table) and ``own``.

    A range of ids and turns makes a piece, so a long conversation is cut over
    many.  ``own`` tells turns without a conversation id apart.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    placed = turns.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    return run.keep(placed.withColumn("own", F.when(F.col("conv_id").isNull(), F.col("at"))))


def _prefixes(run: Run, placed: DataFrame) -> DataFrame:
    """One row per turn: (conv_id, own, at, place, n_turns, hash, chars): the hash of all turns up to it, the characters before it.

    A prefix is the exclusive or of its turns' hashes, each taken with its
    place.  Every piece sums its own turns and carries the sums of the pieces
    before it, one row per conversation and piece.
    """
    whole = Window.partitionBy("conv_id", "own")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    same = ["conv_id", "own", "part"]

    def carried(rows: DataFrame, sums: DataFrame) -> DataFrame:
        on = [rows[c].eqNullSafe(sums[c]) for c in same]
        return rows.join(sums, on).drop(*(sums[c] for c in same))

    said = F.xxhash64(F.coalesce("role", F.lit("")), F.lit(0), F.coalesce("text", F.lit("")))
    chars = F.coalesce(F.length("role"), F.lit(0)) + F.coalesce(F.length("text"), F.lit(0)).cast("long")
    turns = placed.select(*same, "at", said.alias("said"), chars.alias("chars"))
    counts = turns.groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    counts = counts.select(*same, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(whole).alias("n_turns"))
    place = F.col("at") - F.col("first") + F.col("earlier") + 1
    turns = carried(turns, counts).select(*same, "at", "n_turns", "chars", place.alias("place"), F.xxhash64(place, "said").alias("one"))
    turns = run.keep(turns)
    sums = turns.groupBy(*same).agg(F.bit_xor("one").alias("all"), F.sum("chars").alias("size"))
    sums = sums.select(*same, F.coalesce(F.bit_xor("all").over(before), F.lit(0)).alias("carry"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("chars_before"))
    within = Window.partitionBy(*same).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    turns = carried(turns.select(*same, "at", "place", "n_turns", F.bit_xor("one").over(within).alias("here"), (F.sum("chars").over(within) - F.col("chars")).alias("chars")), sums)
    hashes = F.col("here").bitwiseXOR(F.col("carry")).alias("hash")
    return run.keep(turns.select("conv_id", "own", "at", "place", "n_turns", hashes, (F.col("chars") + F.col("chars_before")).alias("chars")))


def maximal_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """Turns (conv_id, turn, role, text) to one rendered row per maximal conversation.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (logged conversations with
    exactly these turns; the smallest id stands for them), ``text`` and
    ``piece``: 0, and rising where a text too long for one row goes on in
    further ones.  Turns
    run by number, null first, then role and text; a repeated row counts once.
    A turn without a conversation id is a conversation of its own.  Columns
    other than the four are left out.
    """
    run = Run(turns.sparkSession, "chat-format")
    placed = _placed(run, turns.select("conv_id", "turn", "role", "text").distinct())
    prefixes = _prefixes(run, placed)

    last = F.col("place") == F.col("n_turns")
    stands = F.min(F.struct(F.col("conv_id").isNull().alias("none"), "conv_id", "own")).alias("of")
    ended = prefixes.filter(last).groupBy("hash", "place").agg(stands, F.count("*").alias("n_copies"))
    longer = prefixes.filter(~last).select("hash", "place").distinct()
    maximal = ended.join(longer, ["hash", "place"], "left_anti").select("of.conv_id", "of.own", F.col("place").alias("n_turns"), "n_copies")

    same = [prefixes[c].eqNullSafe(maximal[c]) for c in ("conv_id", "own")]
    wanted = prefixes.join(maximal, same).select("at", prefixes["conv_id"], prefixes["own"], maximal["n_turns"], "n_copies", F.floor(F.col("chars") / ROW_CHARS).alias("piece"))
    said = placed.select("at", _rendered(template).alias("text")).join(wanted, "at")
    texts = said.groupBy("conv_id", "own", "n_turns", "n_copies", "piece").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("turns"))
    return texts.select("conv_id", "n_turns", "n_copies", F.array_join("turns.text", "").alias("text"), "piece")


def chat_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered for training."""
    return maximal_conversations(read_table(spark, data_dir, "conversations"))
