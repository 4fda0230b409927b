"""Which hashes occur in more than one place, told to every document that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def repeated_by_document(places: DataFrame) -> DataFrame:
    """Rows (hash, key), one per place, to (key, hashes): the hashes seen at least twice.

    The count is summed before the shuffle.  Its result is dealt out anew, so
    that the join has a plain shuffle on either side and Spark can split a
    passage shared by a third of all documents over many tasks.  A document's
    list is no longer than the document.
    """
    twice = places.groupBy("hash").count().filter("count > 1").select("hash").hint("rebalance")
    return places.join(twice, "hash", "left_semi").groupBy("key").agg(F.collect_set("hash").alias("hashes"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows as one struct, with their text and a key that any re-read gives again.

    Rows that repeat an id and its text share a key, and with it their result.
    """
    return docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("key"),
        docs[text_col].alias("text"),
    )
