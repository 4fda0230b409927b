"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: accented, styled and look-alike letters and digit
substitutions become plain letters, and invisible signs go, so a disguised word matches its entry.  Entries are whole words
or word stems that stand out in labelled toxic texts; an Aho-Corasick
automaton finds all of them in one pass.  The weights that match, less those
inside exception phrases, are divided by a measure of the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from linkrank.sources.tables import read_table

#: Letters that look like Latin ones and are no variants of them.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "А": "a", "В": "b", "Е": "e", "І": "i", "Ј": "j", "К": "k", "М": "m", "Н": "h", "О": "o", "Р": "p", "С": "c", "Ѕ": "s", "Т": "t", "У": "y", "Х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "Α": "a", "Β": "b", "Ε": "e", "Ζ": "z", "Η": "h", "Ι": "i", "Κ": "k", "Μ": "m", "Ν": "n", "Ο": "o", "Ρ": "p", "Τ": "t", "Υ": "y", "Χ": "x",
    "ı": "i", "ł": "l", "Ł": "l", "ø": "o", "Ø": "o", "đ": "d", "Đ": "d",
}
#: Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases that hold a word of abuse.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "clown fish", "pathetic fallacy", "pond scum", "idiot proof")

STEMS = range(4, 9)
LONGEST_WORD = 24
#: Evidence (natural log of the likelihood ratio) that an entry needs.
EVIDENCE = 12.0
#: Most entries of a lexicon, strongest evidence first.
ENTRIES = 2000
#: Labelled documents to learn from at most, picked by a hash of their ids.
LABELLED = 30_000

#: Accents, once they are apart from their letters, and signs that take no room.
_UNSEEN = re.compile("[\u0300-\u036F\u00AD\u200B-\u200F\u2060-\u2064\uFE00-\uFE0F\uFEFF]+")
_ALIKE = [(k.encode(), v.encode()) for k, v in LOOK_ALIKES.items()]
_PLAIN = bytes(ord(STAND_INS.get(c, c.lower() if c.isalnum() or i > 127 else " ")) if i < 128 else i for i, c in enumerate(map(chr, range(256))))


class Lexicon(NamedTuple):
    """Weights by entry (folded, led by a space), and the length-normalised weight that scores 0.5."""

    weights: dict[str, float]
    cut: float


def fold(text: str | None) -> str:
    """Folded text, one character per UTF-8 byte, words apart by spaces."""
    text = text or ""
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    data = text.encode()
    if not data.isascii():
        for alike, plain in _ALIKE:
            if alike in data:
                data = data.replace(alike, plain)
    return f" {data.translate(_PLAIN).decode('latin-1')} "


def _entries(folded: str) -> set[str]:
    """Every whole word and stem of a folded text."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) <= LONGEST_WORD} | {f" {w[:k]}" for w in words for k in STEMS if len(w) >= k}


def entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (text, toxic) to (entry, toxic texts with it, clean texts with it), summed by batch."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, bad in zip(batch.column(0), batch.column(1).to_pylist()):
            (toxic if bad else clean).update(_entries(fold(text.as_py())))
        entries = list(toxic | clean)
        rows = [pa.array([e.encode("latin-1") for e in entries], pa.binary()), *(pa.array([c[e] for e in entries], pa.int64()) for c in (toxic, clean))]
        yield pa.record_batch(rows, ["entry", "toxic", "clean"])


def _chosen(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the entries that no shorter entry already stands for."""
    weights: dict[str, float] = {}
    for r in sorted(rows, key=lambda r: (-r["toxic"], r["clean"], len(r["entry"]), bytes(r["entry"]))):
        entry = bytes(r["entry"]).decode("latin-1")
        if not any(entry[:k] in weights for k in range(2, len(entry) + 1)) and not any(e.startswith(entry) for e in weights):
            weights[entry] = math.log((r["toxic"] + 0.5) * (clean + 1) / ((r["clean"] + 0.5) * (toxic + 1)))
    return weights


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Choose and weigh entries from rows (text, toxic); rows without a label don't count.

    An entry must be far more frequent in toxic texts than chance allows.
    The cut is the length-normalised weight that tells the classes apart best.
    """
    labelled = labelled.filter("toxic IS NOT NULL").select("text", (F.col("toxic") > 0).alias("toxic"))
    seen = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = seen.get(True, 0), seen.get(False, 0)
    if not toxic or not clean:
        return Lexicon({}, 1.0)
    share = toxic / (toxic + clean)
    counts = labelled.mapInArrow(entry_counts, "entry binary, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    both = F.col("toxic") + F.col("clean")
    part = lambda n, of: F.when(n > 0, n * F.log(n / both / of)).otherwise(0.0)
    evidence = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    strong = counts.withColumn("evidence", evidence).filter((F.col("evidence") >= EVIDENCE) & (F.col("toxic") / both > 0.5 + share / 2))
    weights = _chosen(strong.orderBy(F.desc("evidence"), "entry").limit(ENTRIES).collect(), toxic, clean)
    density = F.floor(F.col("density") * 20).cast("int").alias("bin")
    scored = labelled.select("text", "toxic").mapInArrow(_densities(weights, ["toxic"]), "toxic boolean, density double")
    bins = sorted(map(tuple, scored.groupBy(density, "toxic").count().collect()))
    wrong, best, cut = clean, clean, 0
    for level in sorted({b for b, _, _ in bins}):
        if wrong < best:
            best, cut = wrong, level
        wrong += sum(n if bad else -n for b, bad, n in bins if b == level)
    return Lexicon(weights, max(cut, 1) / 20)


def _densities(weights: dict[str, float], others: list[str]):
    """Batches of (text, others...) to (others..., density)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ahocorasick.Automaton()
        for entry, weight in weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in EXCEPTIONS:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                folded = fold(text.as_py())
                hits = [(end - size + 1, end, weight) for end, (size, weight) in found.iter(folded)]
                if hits:
                    spared = [(a, b) for a, b, w in hits if w is None]
                    total = sum(w for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in spared))
                    out[i] = total / math.log2(2 + folded.count(" "))
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(out)], [*others, "density"])

    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1; 0.5 and more means toxic.

    Returns one row per input row: ``row`` (the input row as a struct) and
    ``score``.  Null and empty texts score 0.
    """
    rows = docs.select(docs[text_col].alias("text"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("density", T.DoubleType())])
    scored = rows.mapInArrow(_densities(lexicon.weights, ["row"]), schema)
    return scored.select("row", (F.col("density") / (F.col("density") + lexicon.cut)).alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from learning: a fifth of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with toxicity labels that the lexicon may learn from.

    At most ``LABELLED`` labels are used, few enough to send to every task, so no text is shuffled.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out() & F.col("toxic").isNotNull())
    labels = labels.orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, with those marked whose labels were not learned from."""
    lexicon = learn_lexicon(labelled_documents(spark, data_dir))
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), lexicon)
    return scored.select("row.doc_id", "score").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
