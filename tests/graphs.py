"""Small textbook graphs for the tests, written as ``A:BCD`` adjacency text.

``A:BCD`` means edges from A to B, C and D; ``E:`` is an empty list.
"""

from __future__ import annotations

STRONG = "A:BCD B:AD C:A D:BC"
TRAP = "A:BCD B:AD C:C D:BC"
DEAD1 = "A:BCD B:AD C: D:BC"
DEAD2 = "A:BCD B:AD C:E D:BC E:"
CORE = "A:BD B:AD D:B"


def adjacency(text: str) -> list[tuple[str, list[str]]]:
    rows = []
    for item in text.split():
        src, dsts = item.split(":")
        rows.append((src, list(dsts)))
    return rows


def edges(text: str) -> list[tuple[str, str]]:
    return [(s, d) for s, ds in adjacency(text) for d in ds]


def sources(text: str) -> list[str]:
    return sorted({s for s, _ in adjacency(text)})
