"""Find stretches of a text that repeat with a fixed period, and cut them to one period.

A run is a longest stretch of words in which words a period apart are equal.  Templates
that were filled in a loop, stuck generators and copied table rows leave such runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name

#: Words shorter runs than this are ordinary language ("very, very").
SHORTEST = 12
#: Words appended at a time: the memory of one step follows this, not the text's length.
STEP = 1 << 18

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Hashes are polynomials in this base modulo this prime.
_BASE, _PRIME = 1_234_567_891, (1 << 31) - 1
#: Powers of the base and of its inverse, as far as a task has needed them.
_POWERS: dict[int, np.ndarray] = {}
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``, from 0 on."""
    known = _POWERS.get(base, np.ones(1, np.int64))
    while len(known) < n:
        known = np.concatenate([known, known * pow(base, len(known), _PRIME) % _PRIME])
    _POWERS[base] = known
    return known


class SquareCatcher:
    """Finds the runs of a sequence of words while it grows.

    Once a block of ``h`` words (``h`` a power of two) is complete, its catcher compares it
    with every stretch of ``h`` words that ends in newly appended words and starts between
    ``2h`` and ``4h`` words after it.  A square whose half is that long holds such a block
    and its copy, so none is missed.  Halves under eight words have blocks of four words, one at
    every second word.  A match is widened to both sides; if it reaches the
    end, it waits for more words.  Squares that overlap with the same period widen to the
    same stretch, which is the run.

    Blocks and stretches are compared by running Karp-Rabin hashes, for all appended words
    at once.  Every run is then confirmed word by word, so hashes only cost time.
    """

    def __init__(self, shortest: int = SHORTEST):
        self.shortest = shortest
        self.ids: dict[str, int] = {}
        self.words = np.empty(0, np.int64)
        self.sums, self.powers = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.waiting = np.empty((0, 2), np.int64)
        self.found: dict[tuple[int, int], int] = {}

    def append(self, words: list[str]) -> None:
        """Add words to the end of the sequence."""
        if not words:
            return
        ids, before = self.ids, len(self.words)
        new = np.fromiter([ids.setdefault(w, len(ids) + 1) for w in words], np.int64, len(words))
        self.words = np.concatenate([self.words, new])
        n = len(self.words)
        terms = new * _powers(_BASE, n)[before:n] % _PRIME
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(terms)])
        self.powers = _powers(pow(_BASE, -1, _PRIME), n)
        seeds = [self.waiting]
        self.waiting = np.empty((0, 2), np.int64)
        seeds.append(self._catch(4, 2, 1, 8, before))
        size = 4
        while 3 * size <= len(self.words):
            seeds.append(self._catch(size, size, 2 * size, 4 * size, before))
            size *= 2
        if any(map(len, seeds)):
            self._widen(np.concatenate(seeds))

    def _hash(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) % _PRIME * self.powers[at] % _PRIME

    def _catch(self, size: int, every: int, low: int, high: int, before: int) -> np.ndarray:
        """Starts of blocks of ``size`` words, each with a period from ``low`` to ``high`` at which a new copy ends."""
        n = len(self.words)
        first = max(0, (before - high - size + 1) // every)
        starts = np.arange(first * every, n - size - low + 1, every)
        if not len(starts):
            return np.empty((0, 2), np.int64)
        first, last = starts[0], n - size + 1
        hashes = np.full(n - first + high, -1)  # of the stretches from each word on; -1 past the end
        hashes[:last - first] = (self.sums[first + size:] - self.sums[first:last]) % _PRIME * self.powers[first:last] % _PRIME
        view = np.lib.stride_tricks.as_strided(hashes[low:], (len(starts), high - low), (8 * every, 8), writeable=False)
        same = view == hashes[:every * len(starts):every, None]
        if not same.any():
            return np.empty((0, 2), np.int64)
        same[1:] &= ~same[:-1]  # the block before has the same period: one seed is enough
        row, column = np.nonzero(same)
        at, period = starts[row], column + low
        new = (at + period + size <= n) & ((at + period + size > before) | (row == 0))
        return np.stack([at[new], period[new]], 1)

    def _widen(self, seeds: np.ndarray) -> None:
        at, period = seeds.T
        n = len(self.words)

        def longest(most: np.ndarray, back: bool) -> np.ndarray:
            """How far the text equals itself a period later, by binary search over hashes."""
            low, step = np.zeros_like(most), 1 << int(most.max(initial=0)).bit_length()
            while step := step >> 1:
                more = low + step
                fits = np.flatnonzero(more <= most)
                a, m = at[fits] - (more[fits] if back else 0), more[fits]
                equal = self._hash(a, m) == self._hash(a + period[fits], m)
                low[fits[equal]] += step
            return low

        start = at - longest(at.copy(), True)
        end = at + period + longest(n - at - period, False)
        stays = end == n
        self.waiting = np.unique(np.stack([start[stays], period[stays]], 1), axis=0)
        square = end - start >= np.maximum(2 * period, self.shortest)
        order = np.lexsort([period[square], end[square], start[square]])
        runs = np.stack([start[square], end[square], period[square], at[square]], 1)[order]
        if len(runs):
            # a stretch also has the multiples of its period: keep the smallest
            runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])]
        for _, _, p, seed in runs.tolist():
            a, b = self._confirmed(seed, p)
            if b - a >= max(2 * p, self.shortest):
                self.found[a, p] = b

    def _confirmed(self, at: int, period: int) -> tuple[int, int]:
        """The stretch with that period around ``at``, compared word by word."""
        def equal(one: np.ndarray, other: np.ndarray) -> int:
            done, step = 0, 64
            while done < len(one):
                differ = np.flatnonzero(one[done:done + step] != other[done:done + step])
                if len(differ):
                    return done + int(differ[0])
                done, step = done + step, 2 * step
            return len(one)

        words = self.words
        right = equal(words[at:len(words) - period], words[at + period:])
        left = equal(words[:at][::-1], words[period:at + period][::-1])
        return at - left, at + period + right

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start, then period."""
        smallest: dict[tuple[int, int], int] = {}
        for (a, p), b in self.found.items():
            smallest[a, b] = min(p, smallest.get((a, b), p))
        return sorted((a, b - a, p) for (a, b), p in smallest.items())


def find_runs(words: list[str], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words and two periods."""
    catcher = SquareCatcher(shortest)
    for at in range(0, len(words), STEP):
        catcher.append(words[at:at + STEP])
    return catcher.runs()


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` without those that only continue a run after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k]


def mark_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the ``runs`` of each text and the text ``collapsed`` to one period of each.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists start, length and
    smallest period, by start, then period.  ``collapsed`` holds the words that are left, with
    one blank between.  Null and empty texts have no runs and collapse to an empty text.
    Both columns replace columns of those names.  Each text is judged alone: no shuffle.
    """
    docs = docs.drop(runs, collapsed)
    place, names = free_name(docs, runs), free_name(docs, collapsed)
    schema = docs.selectExpr("*", f"cast(null as {RUNS}) as `{place}`", f"'' as `{names}`").schema
    schema[names].nullable = True
    at = docs.columns.index(text)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, left = [], []
            for value in batch.column(at):
                words = _WORD.findall(value.as_py() or "")
                found = find_runs(words, shortest) if len(words) >= shortest else []
                listed.append([{"start": a, "length": n, "period": p} for a, n, p in found])
                left.append(" ".join(collapse(words, found) if found else words))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(listed, kind), pa.array(left, pa.string())],
                                             names=[*batch.schema.names, place, names])

    return docs.mapInArrow(marked, schema)


def summarise_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per document: ``key``, number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is given by ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of periods, rounded down), all null without a run; ties go to the first run,
    then to the shortest period.
    """
    marked = mark_runs(docs.select(key, text), text, shortest)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (marked.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(listed, 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select(key, "n_runs", (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
                    F.expr("top.length * 1000 div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
