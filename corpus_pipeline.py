"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's table to the shared checkpoint folder and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkrank.llm import decontamination, near_dedup, source_mixing, substring_dedup, toxicity
from linkrank.llm.repeats import keyed
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    lexicon = toxicity.learn_lexicon(toxicity.labelled_documents(spark, data_dir))
    return toxicity.score_toxicity(docs, lexicon).filter("score < 0.5").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group; repeated rows count once."""
    kept = near_dedup.near_duplicates(docs).filter("kept")
    return kept.select("row.*").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere; documents of which nothing remains go."""
    cut = substring_dedup.remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text).withField("n_chars", F.when(changed, F.length("kept").cast("long")).otherwise(F.col("row.n_chars")))
    return cut.filter("n_removed = 0 OR n_removed < n_words").select(row.alias("row")).select("row.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = keyed(docs, "doc_id", "text")
    found = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"), id_col="key")
    return docs.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how often the training mix takes each document."""
    mix = source_mixing.mix_sources(docs)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    return mix.select(*own, "size", "source_size", "target", "copies", "taken")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``: what the training mix takes, with each text as it remains."""
    tables = Run(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir))
    return docs
