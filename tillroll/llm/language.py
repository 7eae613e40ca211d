"""Tell the language of texts by unigram models over the pieces of a public vocabulary.

A word can be cut into pieces in many ways.  Its probability in a language is the sum over
all of them, which a forward pass over its characters gives without listing them.  The
piece probabilities of each language come from expectation maximisation, which counts each
piece by its share of those ways.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The answer for texts without a letter.
UNKNOWN = "und"
#: What a character outside the vocabulary has as its probability, in every language.
RARE = 1e-7
#: Words remembered by a task, and words summed over together.
REMEMBERED, TOGETHER = 300_000, 50_000
#: Longer words are read in parts, which keeps their probabilities above zero.
LONGEST = 32

_LETTERS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str | None = None) -> list[str]:
    """The lower-case letter pieces of a SentencePiece vocabulary, in its order; a ``▁`` marks those that begin a word.

    ``path`` is a model file; by default ``piece_bpe_32k.model`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [p for p in dict.fromkeys(pieces) if (rest := p.removeprefix("▁")).isalpha() and rest == rest.lower()]


def _letters(token: str) -> list[str]:
    """The words in a stretch of text without white space.  Number signs such as fractions aren't letters."""
    token = token.lower()
    if token.isalpha() and len(token) <= LONGEST:
        return [token]
    words = _LETTERS.findall(token)
    return words if token.isascii() else [w for w in words if any(map(str.isalpha, w))]


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Cuts:
    """All ways to cut some words into pieces: which pieces can stand where.

    The words are laid end to end, each between a ``▁`` and a closing zero.  ``steps`` holds arrays of (positions, positions after
    the piece, piece numbers), by position in the word, then piece length: within one of them
    every word occurs once at most, so sums over many words are built at the same time.
    """

    def __init__(self, words: list[str], vocabulary: tuple[np.ndarray, np.ndarray, int, int]):
        hashes, numbers, unknown, longest = vocabulary
        text = _codes(["▁" + w + "\0" for w in words])
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.ends = np.cumsum(self.sizes) - 1
        self.starts = self.ends + 1 - self.sizes
        place = np.arange(len(text)) - np.repeat(self.starts, self.sizes)
        left = np.repeat(self.ends, self.sizes) - np.arange(len(text))
        at = np.flatnonzero(left)
        value = np.zeros(len(at), np.uint64)
        found = []
        for length in range(1, max(longest, 2) + 1):
            value = value * _BASE + text[at + length - 1]
            row = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            known = hashes[row] == value
            piece = np.where(known, numbers[row], -1)
            # one character, or the first behind its mark, can always stand alone
            alone = (place[at] > 0) == (length == 1) if length < 3 else np.zeros(len(at), bool)
            piece[alone & (piece < 0)] = unknown
            fits = piece >= 0
            found.append(np.stack([place[at[fits]], np.full(fits.sum(), length), at[fits], piece[fits]]))
            goes_on = (known | (length == 1)) & (left[at] > length)
            at, value = at[goes_on], value[goes_on]
        found = np.concatenate(found, 1)
        key = (found[0] * 256 + found[1]).astype(np.uint16)
        order = np.argsort(key, kind="stable")
        key, found = key[order], found[:, order]
        self.steps = [(at, at + length[:1], piece) for _, length, at, piece in np.split(found, np.flatnonzero(np.diff(key)) + 1, 1) if len(at)]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The summed probability of all ways to get to each position; a word's closing zero has the word's own.

        ``chances`` has one row per piece, and may have one column per language.
        """
        sums = np.zeros((self.sizes.sum(), *chances.shape[1:]))
        sums[self.starts] = 1.0
        for at, end, piece in self.steps:
            sums[end] = sums.take(end, 0) + sums.take(at, 0) * chances.take(piece, 0)
        return sums

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, averaged over all ways to cut them, in a language with these ``chances``."""
        before = self.forward(chances)
        after = np.zeros(len(before))
        after[self.ends] = times / before[self.ends]
        pieces, counts = [np.empty(0, np.int64)], [np.empty(0)]
        for at, end, piece in reversed(self.steps):
            rest = chances.take(piece) * after.take(end)
            after[at] += rest
            pieces.append(piece)
            counts.append(before.take(at) * rest)
        return np.bincount(np.concatenate(pieces), np.concatenate(counts), len(chances))


def summed(tokens: list[str], vocabulary: tuple, chances: np.ndarray) -> np.ndarray:
    """For each token the log-probability of its words under each language, and the number of its words."""
    listed = list(map(_letters, tokens))
    found = list(chain.from_iterable(listed))
    number = {w: i for i, w in enumerate(dict.fromkeys(found))}
    sums = np.zeros((len(number), chances.shape[1] + 1))
    if number:
        cuts = Cuts(list(number), vocabulary)
        sums[:, :-1], sums[:, -1] = np.log(cuts.forward(chances)[cuts.ends]), 1
    rows = np.zeros((len(tokens), sums.shape[1]))
    sizes = np.fromiter(map(len, listed), np.int64, len(listed))
    token, word = np.repeat(np.arange(len(tokens)), sizes), np.fromiter(map(number.__getitem__, found), np.int64, len(found))
    single = sizes[token] == 1  # most tokens are one word, with nothing to add up
    rows[token[single]] = sums[word[single]]
    np.add.at(rows, token[~single], sums[word[~single]])
    return rows


def look_up(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Sorted hashes of all pieces and their beginnings, the piece numbers (-1: only a beginning), the unknown piece, the greatest length."""
    numbers = {p[:k]: -1 for p in pieces for k in range(1, len(p))} | {p: i for i, p in enumerate(pieces)}
    hashes = np.zeros(len(numbers), np.uint64)
    for length in range(1, max(map(len, numbers)) + 1):
        some = [i for i, text in enumerate(numbers) if len(text) >= length]
        hashes[some] = hashes[some] * _BASE + _codes([text[length - 1] for text in numbers if len(text) >= length])
    order = np.argsort(hashes)
    return hashes[order], np.array(list(numbers.values()))[order], len(pieces), max(map(len, pieces))


def train(labelled: DataFrame, pieces: list[str], passes: int = 1, prior: float = 0.01) -> dict[str, np.ndarray]:
    """Piece probabilities per language from all rows of ``labelled`` (``lang``, ``text``).

    Every pass reads all texts, and tasks send only expected counts: at most languages times pieces.  The
    counts are smoothed with the pieces' share in all languages together, worth ``prior`` of a language's
    counts and one piece at least.  The first pass starts from Zipf's law over the vocabulary's order, which
    already tells likely cuts from unlikely ones.  Rows with a null language are left out.
    """
    spark, size = labelled.sparkSession, len(pieces) + 1
    vocabulary = look_up(pieces)
    chances: dict[str, np.ndarray] = {}
    start = 1 / np.arange(1, size + 1)  # vocabularies list frequent pieces first
    for _ in range(passes):
        sent = spark.sparkContext.broadcast((vocabulary, chances, start / start.sum()))

        def counted(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            vocabulary, known, first = sent.value
            tokens: dict[str, Counter] = {}
            counts: dict[str, np.ndarray] = {}

            def add(lang: str) -> None:
                words = Counter()
                for token, times in tokens.pop(lang).items():
                    for word in _letters(token):
                        words[word] += times
                seen = list(words.items())
                for at in range(0, len(seen), TOGETHER):
                    some, times = zip(*seen[at:at + TOGETHER])
                    counts[lang] = counts.get(lang, 0) + Cuts(some, vocabulary).expected(known.get(lang, first), np.array(times, float))

            for batch in batches:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    seen = tokens.setdefault(lang, Counter())
                    seen.update((text.as_py() or "").split())
                    if len(seen) > REMEMBERED:
                        add(lang)
            for lang in list(tokens):
                add(lang)
            for lang, into in counts.items():
                some = np.flatnonzero(into)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(into[some])], names=["lang", "piece", "n"])

        totals = (labelled.where("lang is not null").select("lang", "text").mapInArrow(counted, "lang string, piece long, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
        if totals.empty:
            return {}
        counts = {str(lang): np.bincount(rows.piece, rows.n, size) for lang, rows in totals.groupby("lang")}
        pooled = 0.99 * sum(c / c.sum() for c in counts.values()) / len(counts) + 0.01 / size
        weight = {lang: max(1.0, prior * c.sum()) for lang, c in counts.items()}
        chances = {lang: (c + weight[lang] * pooled) / (c.sum() + weight[lang]) for lang, c in sorted(counts.items())}
        for c in chances.values():
            c[-1] = RARE
    return chances


def identify_language(docs: DataFrame, labelled: DataFrame, pieces: list[str], text: str = "text", language: str = "language", score: str = "score",
                      passes: int = 1) -> DataFrame:
    """``docs`` with the ``language`` of each text and its ``score``, which replace columns of those names.

    ``labelled`` (``lang``, ``text``) teaches the languages.  ``score`` is the language's share of the text's
    probability, all languages being equally likely beforehand; ties go to the first by name.  Null texts and
    texts without a letter are ``und`` with score 0, and so is every text if nothing was labelled.  Whole
    texts are read; each word counts as often as it occurs.
    """
    docs = docs.drop(language, score)
    chances = train(labelled, pieces, passes)
    names = list(chances)
    sent = docs.sparkSession.sparkContext.broadcast((look_up(pieces), np.stack([chances[n] for n in names], 1) if names else None))
    schema = docs.withColumn(language, F.lit("")).withColumn(score, F.lit(0.0)).schema
    at = docs.columns.index(text)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = sent.value
        known: dict[str, int] = {}  # rows of sums; the last column counts words
        rows = np.empty((0, len(names) + 1))
        for batch in batches:
            found, scores = [], []
            texts = [(value.as_py() or "").split() if names else [] for value in batch.column(at)]
            if len(known) > REMEMBERED:
                known, rows = {}, rows[:0]
            new = list({t for tokens in texts for t in tokens}.difference(known))
            for k in range(0, len(new), TOGETHER):
                rows = np.concatenate([rows, summed(new[k:k + TOGETHER], vocabulary, table)])
            known.update(zip(new, range(len(known), len(known) + len(new))))
            for tokens in texts:
                total = rows.take(np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)), 0).sum(0)
                if not total[-1]:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                share = np.exp(total[:-1] - total[:-1].max())
                best = int(share.argmax())
                found.append(names[best])
                scores.append(float(share[best] / share.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, language, score])

    return docs.mapInArrow(told, schema)
