"""Group the spellings of a corpus: which words are one edit apart, and which of them is usual.

A permuterm index marks the end of a word and files all its rotations.  The
rotation that ends in a word's i-th letter is, without that letter, the same
for every word that has another letter there (a replacement), and it is a whole
rotation of the word that lacks the letter (an insertion or deletion).  So
words one edit apart meet in the group of such a shortened rotation.  No group
is larger than the alphabet and one.

Rotations are filed by four independent 31-bit hashes of theirs, so a word of
a million letters costs a million short rows and not a million long strings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linkrank.llm.runs import Run

#: A run of letters A-Z, a-z and U+00C0-U+00FF; and a byte of UTF-8 text at which none goes on.
LETTERS = re.compile("([A-Za-z\xc0-\xff]+)")
BETWEEN = re.compile(rb"[^A-Za-z\x80-\xbf\xc3]")

PIECE_BYTES = 1 << 20
COUNTED_WORDS = 200_000
CHUNK_LETTERS = 1 << 18

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_013, 741_103_597, 1_597_334_677)
END = 0x110000
NONE = np.iinfo(np.int64).max


def lower_pieces(text: bytes | None) -> Iterator[str]:
    """A UTF-8 text, A-Z lower-cased, in parts of about ``PIECE_BYTES`` that cut no run of letters."""
    start, text = 0, text or b""
    while start < len(text):
        gap = BETWEEN.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().decode()
        start = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to (word, n), summed over as many texts as memory allows."""

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            for piece in lower_pieces(text.as_py()):
                counts.update(LETTERS.findall(piece))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
    yield rows()


def _powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo the prime for i below ``n``."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out[:n]


def _rotations(words: list[str], ids: np.ndarray) -> pa.RecordBatch:
    """Every rotation of the words, once whole and once without its last letter.

    An entry is four times the word's id, plus 2 for a whole rotation, or plus 1
    for a left-out letter that does not repeat the one before it: leaving out
    either of two equal neighbours gives the same word, which then counts once.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    size = np.array([len(w) for w in words])
    end = np.cumsum(size)
    of = np.repeat(np.arange(len(words)), 2 * size + 1)
    place = np.arange(len(of)) - np.repeat(np.cumsum(2 * size + 1) - (2 * size + 1), 2 * size + 1)
    shorter = place >= size[of]
    start = (end - size)[of]
    cut = start + np.where(shorter, place - size[of], place)
    after, end = cut + ~shorter, end[of]
    first = ~shorter & ((cut == start) | (letters[np.minimum(cut, len(letters) - 1)] != letters[cut - 1]))

    hashes = []
    for base in BASES:
        up, down = _powers(base, len(letters) + 2), _powers(pow(base, -1, PRIME), len(letters) + 2)
        prefix = np.zeros(len(letters) + 1, np.int64)
        np.cumsum((letters + 1) * up[: len(letters)] % PRIME, out=prefix[1:])
        tail = (prefix[end] - prefix[after]) % PRIME * down[after] % PRIME
        head = (prefix[cut] - prefix[start]) % PRIME * down[start] % PRIME * up[end - after + 1] % PRIME
        hashes.append((tail + (END + 1) * up[end - after] + head) % PRIME)
    keys = [(hashes[i] << 31) | hashes[i + 1] for i in (0, 2)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, ids[of] * 4 + shorter * 2 + first)], ["key", "key2", "entry"])


def _file_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids = batch.column(1).to_pylist(), batch.column(0).to_numpy(zero_copy_only=False)
        start = letters = 0
        for i, word in enumerate(words):
            letters += len(word)
            if letters > CHUNK_LETTERS or i == len(words) - 1:
                yield _rotations(words[start : i + 1], ids[start : i + 1])
                start, letters = i + 1, 0


def _neighbours(key: np.ndarray, key2: np.ndarray, entry: np.ndarray) -> pa.RecordBatch:
    """Whole groups of equal rotations to (id, n, best): near words of each member, and the lowest id among them.

    Two words of one length are near wherever they meet; a shorter word only
    those whose left-out letter is the first of its kind.  The two lowest ids
    of a group answer for all its members, so no pairs are formed.
    """
    start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])))
    group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(key))))
    word, shorter, first = entry >> 2, (entry & 2) > 0, (entry & 1) > 0

    def lowest(which: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(which, word, NONE), start)[group]

    low = lowest(~shorter)
    other = np.where(word == low, lowest(~shorter & (word != low)), low)
    cut = lowest(shorter)
    joined = first & (cut < NONE)
    n = np.where(shorter, np.add.reduceat(first.astype(np.int64), start)[group], np.add.reduceat((~shorter).astype(np.int64), start)[group] - 1 + joined)
    best = np.where(shorter, lowest(first), np.minimum(other, np.where(joined, cut, NONE)))
    near = n > 0
    return pa.RecordBatch.from_arrays([pa.array(x[near]) for x in (word, n, best)], ["id", "n", "best"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rotations to what ``_neighbours`` finds; a group that a batch leaves open goes on with the next."""
    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, [c.to_numpy() for c in batch.columns]], axis=1)
        last = np.flatnonzero((rows[0] != rows[0, -1:]) | (rows[1] != rows[1, -1:]))
        if len(last):
            yield _neighbours(*rows[:, : last[-1] + 1])
            rows = rows[:, last[-1] + 1 :]
    if rows.shape[1]:
        yield _neighbours(*rows)


def _near(words: DataFrame) -> DataFrame:
    """Words (id, word) to (id, n_near, best): how many are one edit away, and the lowest id among them."""
    filed = words.select("id", "word").mapInArrow(_file_rotations, "key long, key2 long, entry long")
    in_order = filed.repartition("key").sortWithinPartitions("key", "key2")
    found = in_order.mapInArrow(_scan, "id long, n long, best long")
    return found.groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def _roots(run: Run, forms: DataFrame) -> DataFrame:
    """Links (id, form) to (id, root), doubling the way covered in each round."""
    links = forms.select("id", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step = run.keep(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = step.select("id", "root")
        if step.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word of the corpus: its near words and the usual form among them.

    Words are maximal runs of A-Z, a-z and U+00C0-U+00FF in the whole texts,
    A-Z lower-cased, that have ``min_letters`` letters and occur ``min_count``
    times.  Near words differ by one inserted, deleted or replaced letter.  The
    form is the near word that occurs most (ties: the smallest in code-point
    order), if it occurs at least ``times`` (above 1) as often; ``root`` is
    where following forms ends.

    Returns word, form, root, n, n_near, form_n.  Null and empty texts have no
    words, repeated rows count each time, and other columns are left out.  A
    table without words gives no rows.
    """
    if times <= 1:
        raise ValueError("a usual form must be more frequent: times > 1")
    run = Run(docs.sparkSession, "spelling-variants")
    counted = docs.select(docs[f"`{text_col}`"].cast("binary").alias("text")).mapInArrow(_count_words, "word string, n long")
    counted = counted.groupBy("word").agg(F.sum("n").alias("n")).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    # Ids rise from the most frequent word on, so the best of some words is the lowest id.
    words = run.keep(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))

    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = run.keep(words.join(_near(words), "id", "left").join(best, "best", "left").withColumn("usual", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))))
    roots = _roots(run, near.filter("usual").select("id", F.col("best").alias("form")))
    root = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return near.join(root, "id", "left").select(
        "word",
        F.when(F.col("usual"), F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("usual"), F.col("form_n")).alias("form_n"),
    )
