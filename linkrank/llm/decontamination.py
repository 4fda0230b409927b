"""Find benchmark items inside documents, small edits allowed.

An item may differ from a passage by a share of its length.  Cut into one
piece more than it may have edits, at least one piece must stand in the
passage unchanged.  An Aho-Corasick automaton finds the pieces of all items in
one pass over a text, and Myers' bit-parallel algorithm measures the edit
distance around each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from linkrank.sources.tables import read_table

#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 20
#: Bytes of items that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20

_PLAIN = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))


def plain(text: str | None) -> str:
    """Lower-case words by single spaces, ASCII punctuation dropped; one character per UTF-8 byte."""
    return b" ".join((text or "").encode().translate(_PLAIN).split()).decode("latin-1")


def distance_within(item: str, passage: str, most: int) -> int | None:
    """Fewest edits between the item and any part of the passage, or null above ``most``."""
    size = len(item)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, now, best = every, 0, size, size
    for c in passage:
        same = masks.get(c, 0)
        vertical = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        up = falls | (every & ~(across | rises))
        down = rises & across
        now += bool(up & top) - bool(down & top)
        up, down = (up << 1) & every, (down << 1) & every
        rises = down | (every & ~(vertical | up))
        falls = up & vertical
        best = min(best, now)
    return best if best <= most else None


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than it may have edits: (offset, piece).

    An item that may have none is a single piece, with the ends of its words.
    """
    if len(item) < BYTES_PER_EDIT:
        return [(-1, f" {item} ")]
    n = len(item) // BYTES_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def item_hits(items: list[tuple[int | None, str]]):
    """Batches of (id, text) to a row (id, item_id, edits) for every item in a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = defaultdict(list)
        for n, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                places[piece].append((n, offset))
        found = ahocorasick.Automaton()
        for piece, at in places.items():
            found.add_word(piece, (len(piece), at))
        if not places:
            return
        found.make_automaton()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                text = f" {plain(text.as_py())} "
                best: dict[int, int] = {}
                tried: set[tuple[int, int]] = set()
                for end, (size, at) in found.iter(text):
                    for n, offset in at:
                        item = items[n][1]
                        most = len(item) // BYTES_PER_EDIT
                        start = end + 1 - size - offset
                        if best.get(n) == 0 or (n, start) in tried:
                            continue
                        tried.add((n, start))
                        if text.startswith(item, max(start, 0)):
                            best[n] = 0
                        elif (fewer := best.get(n, most + 1) - 1) and (edits := distance_within(item, text[max(start - fewer, 0) : start + len(item) + fewer], fewer)) is not None:
                            best[n] = edits
                rows += [(row, items[n][0], edits) for n, edits in best.items()]
            if rows:
                row, item, edits = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(edits, pa.int64())], ["id", "item_id", "edits"])

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Items in plain form, in lists of bounded size."""
    block, size = [], 0
    for r in items.toLocalIterator():
        item = plain(r["text"])
        if item:
            block.append((r["item_id"], item))
            size += len(item)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it contains.

    Returns ``doc_id``, ``item_id`` and ``edits``, the fewest that turn the item
    into some passage of the document, at most one in twenty bytes.
    Case, ASCII punctuation and spacing do not matter.  Null and empty texts
    contain nothing, and items below twenty bytes count where they stand
    unchanged as whole words.  Rows that repeat give repeated pairs.  Any number of items is searched for, in blocks
    with one pass over the documents each.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("item_id", T.LongType()), T.StructField("edits", T.LongType())])
    found = None
    for block in _blocks(items.select("item_id", "text")):
        hits = texts.mapInArrow(item_hits(block), schema)
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole but for small edits."""
    return contaminated(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
