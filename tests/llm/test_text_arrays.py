"""Words and hashes of texts that are worked on in parts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import text_arrays as ta
from tests.llm.corpus import made_up_texts


@pytest.mark.parametrize("size", [1, 7, 64])
def test_parts_do_not_change_words_or_windows(size):
    (chunk,) = ta.chunks(pa.array(made_up_texts(6, 20)))
    whole, parts = ta.words(chunk, lower=True), ta.words(chunk, lower=True, size=size)
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts))
    assert np.array_equal(ta.window_hashes(whole.hash, 5), ta.window_hashes(whole.hash, 5, size))


def test_joined_words():
    texts = [*made_up_texts(7, 20), "", "a  b\tc ", None, " d"]
    (chunk,) = ta.chunks(pa.array(texts))
    words = ta.words(chunk)
    stays = np.random.default_rng(1).random(len(words.text)) < 0.6
    own, want = iter(stays), []
    for t in texts:
        want.append(" ".join([w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "") if next(own)]).encode())
    assert ta.joined(chunk, words, stays) == want
    assert ta.joined(chunk, words, stays & False) == [b""] * len(texts)


def test_every_string_starts_in_one_piece():
    texts = ["x", None, "abcdefghijklmnopqrstuvwxyz" * 3, "", "0123456789" * 2, "end"]
    starts = []
    for piece in ta.pieces(pa.array(texts), 4, 10):
        for i, (a, b) in enumerate(zip(piece.bounds, piece.bounds[1:])):
            starts += [(piece.first + i, piece.offset + p - a, piece.data[p : p + 5].tobytes().decode()) for p in range(a, b - 4)]
    assert sorted(starts) == [(n, p, t[p : p + 5]) for n, t in enumerate(texts) if t for p in range(len(t) - 4)]
