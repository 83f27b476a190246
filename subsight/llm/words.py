"""Runs of letters or other characters in whole texts of any length."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

# Characters searched at once: bounds the list of runs that a long text holds in memory.
PIECE_CHARS = 1 << 20


def lower_ascii(text: str) -> str:
    """The text with A to Z lower-cased and every other character as it is."""
    return text.encode().lower().decode()


def runs_by_piece(text: str, run: re.Pattern[str]) -> Iterator[list[str]]:
    """All maximal matches of ``run`` (one repeated character class), in order, a list per piece of the text."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE_CHARS
        crossing = run.match(text, end) if end < len(text) else None
        end = crossing.end() if crossing else end  # a run that reaches beyond the piece is not cut
        yield run.findall(text, begin, end)
        begin = end


def count_runs(text: str | None, run: re.Pattern[str]) -> Counter[str]:
    """How often each match of ``run`` occurs in a text, with A to Z lower-cased; null has none."""
    counts: Counter[str] = Counter()
    for found in runs_by_piece(lower_ascii(text or ""), run):
        counts.update(found)
    return counts
