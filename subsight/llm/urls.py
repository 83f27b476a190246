"""Judge URLs by many wildcard rules at once, with a bit-parallel automaton.

All rules are packed into one row of 64-bit words, one bit per rule position. Each byte of a URL
moves the states of every rule by a shift and two masks (Shift-And), for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.shingles import utf8_parts


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        literal = "".join(f"\\{c}" if c in "*?\\" else c for c in self.name)
        return f"{literal}**", f"*.{literal}**"


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


class GlobAutomaton:
    """Matches byte strings against many globs simultaneously.

    ``*`` stands for any text without a slash, ``**`` for any text, ``?`` for one character other
    than a slash, a backslash for the next character itself. A glob fits a whole string.
    """

    def __init__(self, globs: list[str]) -> None:
        steps: list[set[int] | None] = []  # bytes that lead to each position; None: a glob's start
        stays: list[set[int]] = []  # bytes on which a position remains active
        starts, finals = [], []
        no_slash = set(range(256)) - {47}
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            stays.append(set())
            i = 0
            while i < len(glob):
                if glob.startswith("**", i):
                    stays[-1] |= set(range(256))
                    i += 2
                elif glob[i] == "*":
                    stays[-1] |= no_slash
                    i += 1
                elif glob[i] == "?":
                    steps.append(no_slash - set(range(0x80, 0xC0)))
                    stays.append(set(range(0x80, 0xC0)))  # the further bytes of one character
                    i += 1
                else:
                    i += glob[i] == "\\" and i + 1 < len(glob)
                    for byte in glob[i].encode():
                        steps.append({byte})
                        stays.append(set())
                    i += 1
            finals.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.enter = self._masks(steps)
        self.stay = self._masks(stays)
        self.start = self._pack([i in set(starts) for i in range(len(steps))])
        self.finals = np.array(finals, dtype=np.int64)

    def _pack(self, bits: list[bool]) -> np.ndarray:
        padded = np.zeros(self.words * 64, dtype=bool)
        padded[: len(bits)] = bits
        return np.packbits(padded, bitorder="little").view("<u8")

    def _masks(self, sets: list[set[int] | None]) -> np.ndarray:
        return np.stack([self._pack([s is not None and byte in s for s in sets]) for byte in range(256)])

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which glob (column) fits which string (row)."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        active = len(order)
        for step in range(int(lengths[0]) if len(order) else 0):
            while active and lengths[active - 1] <= step:
                active -= 1
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            byte = data[begin[:active] + step]
            state[:active] = (moved & self.enter[byte]) | (now & self.stay[byte])
        fits = np.empty((len(order), len(self.finals)), dtype=bool)
        fits[order] = (state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1)
        return fits


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _longest_rule(rules: tuple[UrlRule, ...]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # The longest rule comes first; of equally long ones, a block.
    ranked = sorted(range(len(rules)), key=lambda i: (-len(rules[i].name), rules[i].verdict != "block", i))
    globs = [glob for i in ranked for glob in rules[i].globs]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        names = pa.array([rules[i].name for i in ranked] + [None], pa.string())
        verdicts = pa.array([rules[i].verdict for i in ranked] + [None], pa.string())
        for batch in batches:
            fits = automaton.match(*utf8_parts(batch["_canonical"]))
            fits = np.concatenate((fits[:, ::2] | fits[:, 1::2], np.ones((len(fits), 1), dtype=bool)), axis=1)
            best = pa.array(fits.argmax(axis=1))
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "_canonical"]
            kept = [name for name in batch.schema.names if name != "_canonical"]
            yield pa.RecordBatch.from_arrays([*columns, names.take(best), verdicts.take(best)], names=[*kept, "rule", "verdict"])

    return judge


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = DEFAULT_RULES,
    default: str = "allow",
    keep: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict; ``default`` where none fits.

    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict`` for every row. Null
    URLs and those without ``://`` have an empty host and path and fit no rule. Of equally long
    rules, one that blocks wins.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema.fields)
    judged = parts.withColumn("_canonical", F.concat("host", "path")).mapInArrow(
        _longest_rule(rules), f"{schema}, rule string, verdict string"
    )
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
