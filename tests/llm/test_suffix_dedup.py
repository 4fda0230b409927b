"""Earlier strings against a plain search, the suffix order against sorted()."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import suffix_dedup as sd
from linkrank.llm import text_arrays as ta
from tests.llm.corpus import documents, made_up_texts


def expected(texts, width):
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            string = data[i : i + width]
            if string in seen:
                gone[i : i + width] = True
            seen.add(string)
        runs = int((gone[:-1] & ~np.insert(gone[:-1], 0, False)[: len(data)]).sum())
        out.append((len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])))
    return out


@pytest.mark.parametrize("width,seed", [(100, 1), (100, 2), (12, 3)])
def test_matches_plain_search(spark, width, seed):
    texts = made_up_texts(seed, 30) + ["ab" * 300, "b" + "ab" * 90]
    got = sd.remove_earlier_strings(documents(spark, texts), width).selectExpr("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(got, key=lambda r: r[0])] == expected(texts, width)


def test_suffix_order():
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 400), rng.integers(97, 100, 300), np.full(300, 97)]).astype(np.uint8)
    data = np.concatenate([data, data[100:500]])
    start = rng.permutation(len(data) - 40)
    order, group = sd.sort_suffixes(data, ta.prefix_hashes(data.astype(np.uint64) + np.uint64(1)), start, 40)
    strings = [data[s : s + 40].tobytes() for s in start[order]]
    assert strings == sorted(strings)
    assert all((strings[i] == strings[i - 1]) == (group[i] == group[i - 1]) for i in range(1, len(strings)))


def test_odd_ids_and_empty_table(spark):
    text = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 150)))
    docs = spark.createDataFrame([(None, text, 1), (3, text, 2), (3, text, 2), (8, "x" + text, 3)], "doc_id long, text string, kept int")
    got = sd.remove_earlier_strings(docs).selectExpr("row.kept AS mine", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 150), (2, 0), (2, 0), (3, 150)]
    assert sd.remove_earlier_strings(documents(spark, [])).collect() == []


def test_null_ids_keep_one_copy_of_a_shared_passage(spark):
    rng = np.random.default_rng(5)

    def letters(n):
        return "".join(map(chr, rng.integers(97, 123, n)))

    shared = letters(260)
    docs = documents(spark, [letters(150) + shared + letters(150) for _ in range(8)], [None] * 8)
    ordered = [r["text"] for r in docs.orderBy(F.xxhash64("doc_id", "text")).collect()]
    got = {r["text"]: (*r[1:4], bytes(r[4])) for r in sd.remove_earlier_strings(docs.coalesce(1)).selectExpr("row.text", "n_bytes", "n_removed", "n_spans", "kept").collect()}
    assert [got[t] for t in ordered] == expected(ordered, sd.WIDTH)


def test_repeats_across_the_pieces_of_a_long_text(spark):
    rng = np.random.default_rng(8)
    passage, *fill = ("".join(map(chr, rng.integers(97, 123, n))) for n in (3000, ta.CHUNK_BYTES - 1500, 40_000, 500))
    texts = [passage[500:1200], fill[0] + passage + fill[1] + passage[200:] + fill[2], "y" * 90 + passage[:1700]]
    got = sd.remove_earlier_strings(documents(spark, texts)).selectExpr("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(got, key=lambda r: r[0])] == expected(texts, sd.WIDTH)


@pytest.fixture
def setting(spark):
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_strings_repeated_both_within_a_chunk_and_across_chunks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")  # each task cuts its own texts into chunks
    texts = made_up_texts(4, 40) + ["ab" * 300, "b" + "ab" * 90]
    got = sd.remove_earlier_strings(documents(spark, texts), 12).selectExpr("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(got, key=lambda r: r[0])] == expected(texts, 12)


def test_a_text_is_shuffled_once_with_its_row(spark, setting):
    def shuffled(node):
        columns, children = node.output(), node.children()
        own = [[columns.apply(i).name() for i in range(columns.size())]] if node.nodeName() == "Exchange" else []
        return own + [c for i in range(children.size()) for c in shuffled(children.apply(i))]

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    out = sd.remove_earlier_strings(documents(spark, ["a" * 150, "b" + "a" * 150]))
    assert shuffled(out._jdf.queryExecution().executedPlan().initialPlan()) == [["key", "row"], ["key", "spans"]]
