"""Source mixing, chat collapse and license scan against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

from linkrank.llm import chat_format, license_scan, source_mixing
from tests.llm.corpus import documents, made_up_texts


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, rest = {}, 1.5 * sum(sizes.values())
    open_ = set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if rest * weight[s] / total >= 2 * sizes[s]}
        if not full:
            return target | {s: rest * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "b", "B", "é", "\U0001F600", "�", None, "tiny"]) if i % 3 else "a", 0.5) for i in range(3000)]
    rows += [(None, None, "a", None), (None, "x y", "nul", None), (None, "x y", "nul", None), (5, "", "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    first, again = (source_mixing.mix_sources(docs).selectExpr("row.doc_id", "row.source", "size", "source_size", "target", "copies", "taken").collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        assert r["size"] or r["copies"] == 1
        assert 0 <= r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    wanted = plain_targets(sizes)
    for s in sizes:
        assert abs(target[s] - wanted[s]) < 1e-6 * max(1, wanted[s])
        assert abs(taken[s] - target[s]) <= 60


def test_mix_of_nothing(spark):
    assert source_mixing.mix_sources(documents(spark, [])).collect() == []


def test_stored_documents_meet_targets(spark, data_root):
    rows = source_mixing.source_mix(spark, os.path.join(data_root, "sf0.01"))
    off = rows.groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert max(abs(r[2] - r[1]) / r[1] for r in off) < 0.05


def test_snapshots_collapse(spark):
    # Made-up chat turns.
    chats = {1: ["hi", "yes?"], 2: ["hi", "yes?", "how?", "so"], 3: ["hi", "no"], 4: ["hi", "yes?", "how?", "so"], 5: ["hi"], 6: ["solo"], 7: [None, "x"]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t, "extra") for c, ts in chats.items() for i, t in enumerate(ts)]
    rows += [rows[0], (None, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns string")
    got = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in chat_format.maximal_conversations(turns).collect()}
    assert {k: v[:2] for k, v in got.items()} == {2: (4, 2), 3: (2, 1), 6: (1, 1), 7: (2, 1), None: (1, 1)}
    assert got[3][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert chat_format.maximal_conversations(turns.filter("false")).collect() == []


def test_long_conversation_and_turns_without_id(spark, monkeypatch):
    # Made-up chat turns: 1 and 3 are equal, 2 is an earlier snapshot of them.
    monkeypatch.setattr(chat_format, "ROW_CHARS", 4000)
    rows = [(c, i, "user", f"line {i % 7}") for c, n in ((1, 1500), (2, 1000), (3, 1500)) for i in range(n)]
    rows += [(None, i, "user", t) for i, t in enumerate(["a", "b", "b", "line 0"])]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = chat_format.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    lone = sorted((r["n_turns"], r["n_copies"], r["text"]) for r in got if r["conv_id"] is None)
    assert lone == [(1, n, f"<|im_start|>user\n{t}<|im_end|>\n") for n, t in ((1, "a"), (2, "b"))]
    long = sorted((r for r in got if r["conv_id"] is not None), key=lambda r: r["piece"])
    assert {(r["conv_id"], r["n_turns"], r["n_copies"]) for r in long} == {(1, 1500, 2)}
    assert [r["piece"] for r in long] == list(range(len(long))) and len(long) > 2
    assert "".join(r["text"] for r in long) == "".join(f"<|im_start|>user\nline {i % 7}<|im_end|>\n" for i in range(1500))


def test_licenses(spark):
    notices = license_scan.NOTICES
    rng = random.Random(1)
    texts, wanted = [], []
    for i in range(200):
        name = rng.choice(sorted(notices))
        lead, tail = (" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(0, 40))) for _ in range(2))
        texts.append(f"{lead}\n{notices[name].upper()}. {tail}" if i % 2 else f"{lead} licensed {tail}")
        wanted.append([name] if i % 2 else [])
    texts += [None, "", "the", notices["MIT"] + " " + notices["Apache-2.0"]] + made_up_texts(1, 5)
    wanted += [[], [], [], ["Apache-2.0", "MIT"]] + [[]] * (len(texts) - len(wanted) - 4)
    got = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(documents(spark, texts)).selectExpr("row.doc_id", "licenses").collect()}
    assert [got[i] for i in range(len(texts))] == wanted
    assert license_scan.scan_licenses(documents(spark, [])).collect() == []


def test_usual_wordings_and_license_texts(spark):
    wanted = {
        "Licensed under the MIT License": ["MIT"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["MIT"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["BSD"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": ["GPL-3.0"],
        "Choose the Apache License, Version 2.0, or the GNU General Public License, version 3": ["Apache-2.0", "GPL-3.0"],
        "This work is under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "the license of the driver was granted at MIT": [],
    }
    wanted |= {f"see {w} here": [k] for k, wordings in license_scan.TEMPLATES.items() for w in wordings}
    texts = list(wanted)
    got = {r["text"]: r["licenses"] for r in license_scan.scan_licenses(documents(spark, texts)).selectExpr("row.text", "licenses").collect()}
    assert got == wanted


def telling_pairs(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return {(a, b) for a, b in zip(words, words[1:]) if len(a + b) >= license_scan.TELLING}


def test_license_texts_with_changed_words(spark):
    rng = random.Random(2)
    texts = ["Permission is hereby granted to any person who asks for the rights to use the library", "the License and the Software of this list"]
    for passage in license_scan.PASSAGES.values():
        for changes in (0, 1, 2, 3, 4, 12):
            words = passage.split()
            for at in rng.sample(range(len(words)), changes):
                words[at] = rng.choice(["individual", "program", "zzz"])
            texts.append(" ".join(f"w{rng.randrange(500)}" for _ in range(50)) + " " + " ".join(words) + " and so on")
    passages = {k: telling_pairs(v) for k, v in license_scan.PASSAGES.items()}
    wanted = [sorted(k for k, v in passages.items() if len(v & telling_pairs(t)) >= license_scan.CONTAINED * len(v)) for t in texts]
    assert sum(map(len, wanted)) >= 4 * len(passages) and wanted[:2] == [[], []]
    notices = {"none": ["no such wording at all"]}
    got = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(documents(spark, texts), notices).selectExpr("row.doc_id", "licenses").collect()}
    assert [got[i] for i in range(len(texts))] == wanted
