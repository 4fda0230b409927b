"""Remove word passages that occur more than once in a corpus.

A passage of ``window`` words counts as repeated when the same words start
anywhere else, in the same document or another.  Hashing every window would
shuffle one row per word.  Instead shorter anchors are hashed at the positions
of a difference cover only: positions whose remainder modulo ``period`` lies
in a small set that contains every difference.  Two equal windows then have an
anchor at the same offset whose position is covered on both sides.  Windows
are hashed in full only around anchors that were seen twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from linkrank.llm import text_arrays as ta
from linkrank.llm.repeats import keyed, repeated_by_document
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

#: Difference covers by period: every remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

WINDOW = 35
PLACES = "hash long, key long"


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves an anchor of two fifths of the window, and its cover."""
    period = max(p for p in COVERS if p == 1 or p - 1 <= 0.6 * window)
    covered = np.zeros(period, bool)
    covered[list(COVERS[period])] = True
    return period, covered


def _same_text(words: ta.Words, width: int) -> np.ndarray:
    return words.text[width - 1 :] == words.text[: len(words.text) - width + 1]


def _anchors(words: ta.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor at a covered position."""
    period, covered = cover_for(window)
    width = window - period + 1
    hashes = ta.window_hashes(words.hash, width)
    at = np.flatnonzero(_same_text(words, width) & covered[words.place[: len(hashes)] % period]) if len(hashes) else np.zeros(0, np.int64)
    return at, hashes[at]


def anchor_places(window: int):
    """Batches of (key, text) to one row (hash, key) for every anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = ta.unsigned(batch.column(0))
            for chunk in ta.chunks(batch.column(1)):
                words = ta.words(chunk)
                at, hashes = _anchors(words, window)
                yield pa.record_batch([ta.signed(hashes), ta.signed(keys[chunk.first + words.text[at]])], ["hash", "key"])

    return run


def _listed(column: pa.Array, chunk: ta.Chunk) -> np.ndarray:
    """All hashes listed for the chunk's rows; each is repeated somewhere, so they need no split by row."""
    return ta.unsigned(column.slice(chunk.first, len(chunk.bounds) - 1).flatten())


def window_places(window: int):
    """Batches of (key, text, hashes of repeated anchors) to a row for every window around one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        period, _ = cover_for(window)
        for batch in batches:
            keys = ta.unsigned(batch.column(0))
            for chunk in ta.chunks(batch.column(1)):
                words = ta.words(chunk)
                if len(words.hash) < window:
                    continue
                at, hashes = _anchors(words, window)
                at = at[np.isin(hashes, _listed(batch.column(2), chunk))]
                near = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(near, np.maximum(at - period + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                hashes = ta.window_hashes(words.hash, window)
                start = np.flatnonzero((np.cumsum(near)[: len(hashes)] > 0) & _same_text(words, window))
                yield pa.record_batch([ta.signed(hashes[start]), ta.signed(keys[chunk.first + words.text[start]])], ["hash", "key"])

    return run


def without_repeats(window: int):
    """Batches of (row, text, hashes of repeated windows) to (row, n_words, n_removed, kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for chunk in ta.chunks(batch.column(1)):
                words = ta.words(chunk)
                change = np.zeros(len(words.hash) + 1, np.int64)
                if len(words.hash) >= window and len(listed := _listed(batch.column(2), chunk)):
                    start = np.flatnonzero(np.isin(ta.window_hashes(words.hash, window), listed) & _same_text(words, window))
                    change[start] += 1
                    change[start + window] -= 1
                stays = np.cumsum(change[:-1]) == 0
                n = len(chunk.bounds) - 1
                count = np.bincount(words.text, minlength=n)
                gone = np.bincount(words.text[~stays], minlength=n)
                kept += ta.joined(chunk, words, stays)
                total.append(count)
                removed.append(gone)
            if kept:
                yield pa.record_batch(
                    [batch.column(0), pa.array(np.concatenate(total)), pa.array(np.concatenate(removed)), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["row", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a repeated window of ``window`` words.

    Returns one row per input row: ``row`` (the input row as a struct, so no
    column name can clash), ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.  All occurrences go, the first too,
    and windows are judged on the input.  Null and empty texts have no words;
    texts below ``window`` words stay whole.  Ids may be null or repeat: each
    row is a document, so a repeated row counts as another place.
    """
    run = Run(docs.sparkSession, "substring-dedup")
    docs = keyed(docs, id_col, text_col)
    texts = docs.select("key", "text")
    anchors = run.keep(texts.mapInArrow(anchor_places(window), PLACES))
    anchored = run.keep(repeated_by_document(anchors), instead_of=(anchors,))
    near = texts.join(anchored, "key").select("key", "text", "hashes")
    windows = run.keep(near.mapInArrow(window_places(window), PLACES), instead_of=(anchored,))
    repeated = run.keep(repeated_by_document(windows), instead_of=(windows,))
    told = docs.join(repeated, "key", "left").select("row", "text", "hashes")
    schema = T.StructType([told.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept string").fields])
    return told.mapInArrow(without_repeats(window), schema)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated 35-word passages cost each document, with a digest of the words it keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
