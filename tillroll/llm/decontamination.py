"""Find documents that hold benchmark passages, whole, in part or in another order."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name

#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 8 << 20
#: Share of an item's words that a clean document stays below.
MOST = 0.5

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def running_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash, modulo 2^64, of each window of ``length`` codes."""
    if len(codes) < length:
        return np.empty(0, np.uint64)
    hashes = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        hashes = hashes * _BASE + codes[k:len(codes) - length + 1 + k]
    return hashes


def _matches(item: list[str], words: list[str], item_codes: np.ndarray, codes: np.ndarray, item_free: np.ndarray,
             free: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Longest matches of unmarked words, of at least ``length``, as (length, item start, text start)."""
    def open_windows(unmarked: np.ndarray) -> np.ndarray:
        used = np.concatenate([[0], np.cumsum(~unmarked)])
        return used[length:] == used[:-length]

    starts: dict[int, list[int]] = {}
    for i in np.flatnonzero(open_windows(item_free)):
        starts.setdefault(int(running_hashes(item_codes[i:i + length], length)[0]), []).append(int(i))
    hashes = running_hashes(codes, length)
    at = np.flatnonzero(open_windows(free) & np.isin(hashes, np.fromiter(starts, np.uint64, len(starts))))
    found = []
    for j in at.tolist():
        for i in starts[int(hashes[j])]:
            if i and j and item_free[i - 1] and free[j - 1] and item[i - 1] == words[j - 1]:
                continue  # part of the match that starts a word earlier
            n = 0
            while i + n < len(item) and j + n < len(words) and item_free[i + n] and free[j + n] and item[i + n] == words[j + n]:
                n += 1
            if n >= length:
                found.append((n, i, j))
    return found


def greedy_tiles(item: list[str], words: list[str], shortest: int = 5) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (item start, text start, length) of non-overlapping matches.

    The longest match between unmarked words is marked again and again until none of
    ``shortest`` words is left.  Of equally long ones, the first in the item, then in the text,
    is marked.  Passages in another order are matched piece by piece.
    """
    if min(len(item), len(words)) < shortest:
        return []
    code = {w: i + 1 for i, w in enumerate(dict.fromkeys(item))}
    item_codes = np.array([code[w] for w in item], np.uint64)
    codes = np.array([code.get(w, 0) for w in words], np.uint64)
    item_free, free, tiles = np.ones(len(item), bool), codes > 0, []
    waiting = _matches(item, words, item_codes, codes, item_free, free, shortest)
    while waiting:
        n, i, j = min(waiting, key=lambda m: (-m[0], m[1], m[2]))
        item_free[i:i + n] = free[j:j + n] = False
        tiles.append((i, j, n))
        if any(a < i + n and i < a + m or b < j + n and j < b + m for m, a, b in waiting if (m, a, b) != (n, i, j)):
            waiting = _matches(item, words, item_codes, codes, item_free, free, shortest)
        else:
            waiting.remove((n, i, j))
    return tiles


class _Seeds:
    """The runs of ``shortest`` words of some benchmark items, for look-up in a text."""

    def __init__(self, items: list[tuple[object, str]], shortest: int):
        self.shortest, self.items = shortest, [(i, w) for i, text in items if len(w := _words(text)) >= shortest]
        hashes = [running_hashes(self._codes(w), shortest) for _, w in self.items]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        values = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    def best(self, text: str | None) -> tuple[object, float, int] | None:
        """The item that the text covers most, the covered share and the number of tiles."""
        words = _words(text)
        hashes = running_hashes(self._codes(words), self.shortest)
        if not len(self.values) or not len(hashes):
            return None
        at = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        shared = np.unique(hashes[self.values[at] == hashes])
        left, right = np.searchsorted(self.values, shared), np.searchsorted(self.values, shared, "right")
        found = None
        for k in sorted({int(o) for a, b in zip(left, right) for o in self.owner[a:b]}):
            name, item = self.items[k]
            tiles = greedy_tiles(item, words, self.shortest)
            covered = sum(n for _, _, n in tiles) / len(item)
            if tiles and (found is None or covered > found[1]):
                found = name, covered, len(tiles)
        return found


def _comes_first(match: tuple, other: tuple) -> bool:
    """Whether an (item, coverage) covers more, or as much of an item with a smaller id, null first."""
    if match[1] != other[1] or other[0] is None:
        return match[1] > other[1]
    return match[0] is None or match[0] < other[0]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, text: str = "text", item: str = "item_id",
                      overlap: str = "overlap") -> DataFrame:
    """``docs`` with ``overlap``: the benchmark item that each text covers most.

    ``overlap`` is a struct of ``item_id``, ``coverage`` (the share of the item's words under
    tiles) and ``tiles``; null without a common run of ``shortest`` words.  Case and
    punctuation don't count.  Items of fewer words are too short to prove a leak and never
    match; null texts hold nothing.  Ties go to the item that comes first by id.

    The benchmark is the query set.  It is cut into blocks of at most a few megabytes, and
    every document meets each block once, so documents are never shuffled.
    """
    size = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    kind = benchmark.schema[item].dataType.simpleString()
    block = F.pmod(F.xxhash64(item), F.lit(blocks))
    out = docs.withColumn(overlap, F.lit(None).cast(f"struct<item_id:{kind},coverage:double,tiles:int>"))
    spark, place = docs.sparkSession, out.columns.index(overlap)
    for number in range(blocks):
        rows = benchmark.where(block == number).where(F.col("text").isNotNull()).select(item, "text").orderBy(item, "text").collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def compared(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            seeds = _Seeds(sent.value, shortest)
            for batch in batches:
                found = batch.column(place).to_pylist()
                for i, value in enumerate(batch.column(batch.schema.get_field_index(text))):
                    best = seeds.best(value.as_py())
                    if best and (found[i] is None or _comes_first(best, (found[i]["item_id"], found[i]["coverage"]))):
                        found[i] = {"item_id": best[0], "coverage": best[1], "tiles": best[2]}
                yield batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))

        out = out.mapInArrow(compared, out.schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most: float = MOST, **options) -> DataFrame:
    """The rows of ``docs`` that cover less than ``most`` of every benchmark item's words."""
    name = free_name(docs, "_overlap")
    found = benchmark_overlap(docs, benchmark, overlap=name, **options)
    return found.where(F.coalesce(F.col(name)["coverage"], F.lit(0.0)) < most).drop(name)
