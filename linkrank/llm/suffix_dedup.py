"""Remove byte strings that already occur earlier in a corpus.

A string of ``width`` bytes counts as repeated when it also starts earlier: in
a document with a smaller id, or before in the same one.  Anchors cut the work
down: of every ``width`` bytes the half-width string with the least hash is
the anchor, so equal strings have equal anchors.  The strings of one anchor
form a segment; where a whole segment occurs earlier, all of them do.  Only in
first segments whose anchor stands in different surroundings are single
strings compared.  There a suffix sort finds equal ones: prefix hashes and
binary search give the common extension of two suffixes in a logarithmic
number of steps, merge sorts order them by it, and equal strings are verified
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from linkrank.llm import text_arrays as ta
from linkrank.llm.repeats import keyed, repeated_by_document
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

WIDTH = 100
#: Low bits of a sliding minimum hold the place in the chunk that it comes from.
_PLACE = np.uint64((1 << 28) - 1)


def _prefix(chunk: ta.Chunk) -> np.ndarray:
    return ta.prefix_hashes(chunk.data.astype(np.uint64) + np.uint64(1))


def segments(chunk: ta.Chunk, prefix: np.ndarray, width: int):
    """Strings of a chunk by anchor: anchor hash, text, first start and number of starts."""
    starts = len(chunk.data) - width + 1
    none = np.zeros(0, np.int64)
    if starts <= 0:
        return none.astype(np.uint64), none, none, none
    half = width // 2
    hashes = ta.sliding_hashes(prefix, half)
    least, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    needed = width - half + 1
    while 2 * span <= needed:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if needed > span:
        least = np.minimum(least[: len(least) - (needed - span)], least[needed - span :])
    anchor = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.bounds))[:starts]
    inside = np.flatnonzero(np.arange(starts) + width <= chunk.bounds[text + 1])
    anchor = anchor[inside]
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text[inside], prepend=-1)) if len(inside) else none
    count = np.diff(np.append(first, len(inside)))
    return hashes[anchor[first]], text[inside[first]], inside[first], count


def _extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, width: int) -> np.ndarray:
    """Length of the common extension of suffixes a and b, up to ``width``; ``known`` bytes agree."""
    low, high = known.copy(), np.full(len(a), width)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = ta.span_hashes(prefix, a, a + middle) == ta.span_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``width`` bytes; returns the order and a class for each place in it.

    A merge sort by the first bytes groups the suffixes.  Every further pass
    holds those of an unsettled group against its first one and merge sorts
    them by side, common extension and next byte.
    """
    n, head = len(start), min(8, width)
    lead = np.zeros(n, np.uint64)
    for i in range(head):
        lead = (lead << np.uint64(8)) | data[start + i]
    order = np.argsort(lead, kind="stable")
    lead = lead[order]
    group = np.searchsorted(lead, lead)
    known = np.full(n, head)
    active = np.flatnonzero((np.bincount(group, minlength=n)[group] > 1) & (known < width)) if n else group
    while len(active):
        own, label = order[active], group[active]
        lead = np.searchsorted(label, label)
        a, b = start[own], start[own[lead]]
        shared = _extension(prefix, a, b, known[active], width)
        ends = shared >= width
        at = np.minimum(shared, width - 1)
        x, y = data[a + at].astype(np.int64), data[b + at].astype(np.int64)
        side = np.where(ends, 0, np.sign(x - y))
        near = np.where(ends, 0, -side * shared)
        byte = np.where(ends, 0, x)
        turn = np.lexsort((byte, near, side, label))
        order[active], known[active] = own[turn], np.where(ends, width, shared + 1)[turn]
        keys = np.stack([label, side, near, byte])[:, turn]
        new = np.ones(len(active), bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        group[active] = active[first[np.cumsum(new) - 1]]
        size = np.diff(np.append(first, len(active)))
        active = active[(size[np.cumsum(new) - 1] > 1) & (known[active] < width)]
    return order, group


def _spans(column: pa.Array, chunk: ta.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lists of (start, size) by row: text of the chunk, start in the whole text and size of each."""
    lists = column.slice(chunk.first, len(chunk.bounds) - 1)
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    flat = lists.flatten()
    return row, flat.field(0).to_numpy().astype(np.int64), flat.field(1).to_numpy().astype(np.int64)


def anchor_places(width: int):
    """Batches of (key, text) to one row (hash, key) for every anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = ta.unsigned(batch.column(0))
            for chunk in ta.pieces(batch.column(1), width - 1):
                anchor, text, _, _ = segments(chunk, _prefix(chunk), width)
                yield pa.record_batch([ta.signed(anchor), ta.signed(keys[chunk.first + text])], ["hash", "key"])

    return run


def segment_places(width: int):
    """Batches of (key, id, text, repeated anchors) to a row for every segment around one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ta.pieces(batch.column(2), width - 1):
                prefix = _prefix(chunk)
                anchor, text, start, size = segments(chunk, prefix, width)
                known = ta.unsigned(batch.column(3).slice(chunk.first, len(chunk.bounds) - 1).flatten())
                some = np.isin(anchor, known)
                anchor, text, start, size = anchor[some], text[some], start[some], size[some]
                whole = ta.span_hashes(prefix, start, start + size + width - 1)
                row = pa.array(chunk.first + text)
                columns = [ta.signed(anchor), ta.signed(whole), batch.column(1).take(row), batch.column(0).take(row), pa.array(start - chunk.bounds[text] + chunk.offset), pa.array(size)]
                yield pa.record_batch(columns, ["anchor", "segment", "id", "key", "start", "size"])

    return run


def string_places(width: int):
    """Batches of (key, id, text, segments) to a row per string; those repeated within the chunk are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            last, ids = batch.column(1).is_null().to_numpy(zero_copy_only=False), pc.fill_null(batch.column(1), 0).to_numpy()
            for chunk in ta.pieces(batch.column(2), width - 1):
                text, first, size = _spans(batch.column(3), chunk)
                first, last_start = first - chunk.offset, np.diff(chunk.bounds)[text] - width
                first, size = np.maximum(first, 0), np.minimum(first + size - 1, last_start) - np.maximum(first, 0) + 1
                inside = size > 0
                text, first, size = text[inside], first[inside], size[inside]
                start = np.repeat(first + chunk.bounds[text], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                text = np.repeat(text, size)
                row = chunk.first + text
                rank = np.lexsort((start, keys[row], ids[row], last[row]))
                start, text = start[rank], text[rank]
                prefix = _prefix(chunk)
                order, group = sort_suffixes(chunk.data, prefix, start, width)
                lead = order[group]
                equal = np.flatnonzero(lead != order)
                for i in range(width):
                    equal = equal[chunk.data[start[order[equal]] + i] == chunk.data[start[lead[equal]] + i]]
                repeated = np.zeros(len(start), bool)
                repeated[order[equal]] = True
                row = pa.array(chunk.first + text)
                columns = [ta.signed(ta.span_hashes(prefix, start, start + width)), batch.column(1).take(row), batch.column(0).take(row), pa.array(start - chunk.bounds[text] + chunk.offset), pa.array(repeated)]
                yield pa.record_batch(columns, ["string", "id", "key", "start", "repeated"])

    return run


def without_spans(width: int):
    """Batches of (row, text, repeated spans) to (row, n_bytes, n_removed, n_spans, kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for chunk in ta.chunks(batch.column(1)):
                text, start, size = _spans(batch.column(2), chunk)
                change = np.zeros(len(chunk.data) + 1, np.int32)
                np.add.at(change, start + chunk.bounds[text], 1)
                np.add.at(change, start + chunk.bounds[text] + size + width - 1, -1)
                gone = np.cumsum(change[:-1], out=change[:-1]) > 0
                opens = gone & ~np.insert(gone[:-1], 0, False) if len(gone) else gone
                inner = chunk.bounds[:-1][chunk.bounds[:-1] < len(gone)]
                opens[inner] = gone[inner]
                removed, runs = (np.array([np.count_nonzero(x[a:b]) for a, b in zip(chunk.bounds, chunk.bounds[1:])]) for x in (gone, opens))
                bytes_ = np.diff(chunk.bounds)
                left = chunk.data[~gone].tobytes()
                ends = np.cumsum(bytes_ - removed)
                kept = [left[a:b] for a, b in zip(np.append(0, ends), ends)]
                for own, new in zip(columns, (bytes_, removed, runs, kept)):
                    own.extend(new)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, types)], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_earlier_strings(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``width`` bytes that also starts earlier.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    other bytes).  Strings are judged on the input and never cross documents.
    Null texts are empty; null ids come last, in an order of their own.  Rows
    that repeat an id and its text are one document and get the same result.
    """
    run = Run(docs.sparkSession, "suffix-dedup")
    docs = keyed(docs, id_col, text_col)
    texts = docs.select("key", F.col(f"row.`{id_col}`").cast("long").alias("id"), "text")
    anchors = run.keep(texts.select("key", "text").mapInArrow(anchor_places(width), "hash long, key long"))
    anchored = run.keep(repeated_by_document(anchors), instead_of=(anchors,))

    near = texts.join(anchored, "key").select("key", "id", "text", "hashes")
    found = run.keep(near.mapInArrow(segment_places(width), "anchor long, segment long, id long, key long, start long, size long"), instead_of=(anchored,))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "key", "start")
    # a key and a start tell places apart, so only these two of a first place go into the joins
    first_place = F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start")
    not_first = "key != first_key OR start != first_start"
    firsts = run.keep(found.groupBy("anchor", "segment").agg(F.min(place).alias("first"), F.max("size").alias("size"), F.count("*").alias("places")))
    later = found.join(firsts.filter("places > 1").select("anchor", "segment", *first_place), ["anchor", "segment"]).filter(not_first)
    later = run.keep(later.select("key", F.struct("start", "size").alias("span")), instead_of=(found,))
    varied = firsts.groupBy("anchor").count().filter("count > 1").select("anchor").hint("rebalance")
    varied = firsts.join(varied, "anchor", "left_semi").select("first.key", F.struct("first.start", "size").alias("span"))

    unsettled = texts.join(varied.groupBy("key").agg(F.collect_set("span").alias("spans")), "key").select("key", "id", "text", "spans")
    strings = run.keep(unsettled.mapInArrow(string_places(width), "string long, id long, key long, start long, repeated boolean"), instead_of=(firsts,))
    one = F.struct("start", F.lit(1).cast("long").alias("size")).alias("span")
    near_by = strings.filter("repeated").select("key", one)
    # the sort has settled those; of each string, only a chunk's first one can be the first of all
    leads = strings.filter("NOT repeated").drop("repeated")
    twice = run.keep(leads.groupBy("string").count().filter("count > 1").select("string"))
    shared = run.keep(leads.join(twice, "string", "left_semi"), instead_of=(twice,))
    earliest = shared.groupBy("string").agg(F.min(place).alias("first")).select("string", *first_place).hint("rebalance")
    again = shared.join(earliest, "string").filter(not_first).select("key", one)

    spans = later.union(again).union(near_by).groupBy("key").agg(F.collect_set("span").alias("spans"))
    spans = run.keep(spans, instead_of=(later, strings, shared))
    # the row holds the text already, so it is taken from there after the join
    told = docs.select("key", "row").join(spans, "key", "left").select("row", F.col(f"row.`{text_col}`").alias("text"), "spans")
    schema = T.StructType([told.schema["row"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields])
    return told.mapInArrow(without_spans(width), schema)


def string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What strings of 100 bytes seen earlier cost each document, with a digest of the bytes it keeps."""
    out = remove_earlier_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
