"""Find toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import store

#: At most so many labelled documents of each class, chosen by hash, train the model.
TRAINING_DOCS = 100_000
#: At most so many units, those with the clearest evidence, form the lexicon sent to the tasks.
LEXICON_UNITS = 50_000
#: Lengths of the word beginnings that count as units beside whole words: inflected and
#: compound forms share them.
STEMS = (6, 5, 4)
#: What a word outside the lexicon takes off a segment.
DRIFT = 0.05

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def units(word: str) -> list[str]:
    """The word and its beginnings, longest first; a beginning ends in ``~``."""
    return [word, *(word[:n] + "~" for n in STEMS if len(word) >= n)]


class Lexicon(dict):
    """Log-odds of words, looked up by their longest known unit; 0 for other words."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = score = next((self.odds[u] for u in units(word) if u in self.odds), 0.0)
        return score

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words of a text, and its maximal-scoring segments."""
        scores = list(map(self.__getitem__, words := _words(text)))
        return len(words), segments([(i, s) for i, s in enumerate(scores) if s]) if any(scores) else []


def segments(scores: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), given the positions with a positive score.

    Every other position scores ``-drift``.  One pass keeps a stack of candidate segments with
    the running sums at both ends.  A new one is joined with the last that starts lower, if
    it also ends higher than that one.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for at, score in scores:
        total -= drift * (at - last)
        start, before = at, total
        total, last = total + score, at + 1
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            start, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((start, last, before, total))
    return [(a, b, after - before) for a, b, before, after in stack]


def learn_lexicon(labelled: DataFrame, strength: float = 100.0, least: float = 2.5, contexts: int = 3) -> dict[str, float]:
    """Log-odds of the units that mark toxic text, from ``text`` and ``toxic`` (0 or 1).

    Counts are numbers of documents.  A Dirichlet prior in proportion to each unit's share of all
    documents, worth ``strength`` documents, shrinks the log-odds of rare units.  A unit is a
    candidate if its log-odds exceed ``least``, and more standard errors than the greatest of so
    many units would reach by chance.  Candidates are then weighed again, now by the number of
    different words that they follow in toxic texts, at least ``contexts``: the words of a
    text that was copied many times have few.  Words that are candidates themselves don't count
    for their beginnings.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({u for w in set(_words(text)) for u in units(w)} | {""})
        names = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([counts[y][u] for u in part], pa.int64()) for y in (1, 0))],
                names=["unit", "toxic", "clean"])

    counts = store(labelled.select("text", "toxic").mapInArrow(counted, "unit string, toxic long, clean long")
                   .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where(F.col("toxic") >= contexts), "toxicity")
    total = counts.where("unit = ''").first()
    if total is None or not total.clean:
        return {}
    significance = sqrt(2 * log(counts.count()))

    def evidence(toxic: Column, clean: Column) -> tuple[Column, Column]:
        """Log-odds and their standard error."""
        prior = strength * (toxic + clean) / (total.toxic + total.clean)
        toxic, clean = toxic + prior, clean + prior
        odds = F.log(toxic / (total.toxic + strength - toxic + 1)) - F.log(clean / (total.clean + strength - clean + 1))
        return odds, F.sqrt(1 / toxic + 1 / clean)

    odds, error = evidence(F.col("toxic"), F.col("clean"))
    likely = {r.unit for r in counts.where("unit <> ''").where(odds > F.greatest(F.lit(least), significance * error))
              .orderBy(F.desc(odds / error), "unit").limit(LEXICON_UNITS).select("unit").collect()}
    sent = labelled.sparkSession.sparkContext.broadcast(likely)

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_words, batch.column(0).to_pylist())
            pairs = {(u, before) for words in texts for before, word in zip(["", *words], words)
                     for u in ([word] if word in sent.value else units(word)) if u in sent.value}
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in ([p[0] for p in pairs], [p[1] for p in pairs])], names=["unit", "before"])

    varied = (labelled.where("toxic = 1").select("text").mapInArrow(followed, "unit string, before string")
              .distinct().groupBy("unit").count().where(F.col("count") >= contexts))
    odds, _ = evidence(F.col("count"), F.col("clean"))
    return {r.unit: r.odds for r in varied.join(counts, "unit").select("unit", odds.alias("odds")).where(F.col("odds") > least).collect()}


def chance(words: int, best: float, rate: float) -> float:
    """The chance that a clean text of that length has a segment as good as ``best``.

    The best of many log-odds segments follows an extreme-value distribution, whose location
    grows with the log of the length.
    """
    return 1.0 if best <= 0 else -_expm1(-rate * words * exp(-best))


def _expm1(x: float) -> float:
    return x if abs(x) < 1e-9 else exp(x) - 1


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", significant: float = 0.05) -> DataFrame:
    """``key``, ``score`` and ``passages`` of each row of ``docs``.

    ``labels`` (``key``, ``toxic``) marks the documents to learn from; only their texts serve.
    ``score`` is the probability that a text is toxic: the share of toxic training
    documents, weighed against the chance that a clean text of that length has as good a
    best segment.  The rate of that chance is the maximum-likelihood fit over the clean
    training documents.  ``passages`` lists start word, end word (exclusive) and score of every
    segment whose own chance is below ``significant``.  Empty and null texts score like any
    text without a toxic word.  Without labels of both classes every score is 0.
    """
    chosen = None
    for toxic in (0, 1):
        ids = (labels.where(F.col("toxic") == toxic).select(F.col(key).alias("_id"), F.lit(toxic).alias("toxic")).distinct()
               .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCS))
        chosen = ids if chosen is None else chosen.unionByName(ids)
    labelled = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), F.col(key) == F.col("_id")).select("text", "toxic")
    sent = docs.sparkSession.sparkContext.broadcast(learn_lexicon(labelled))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(sent.value)
        for batch in batches:
            found = [lexicon.segments(t) for t in batch.column(0).to_pylist()]
            weight = [n * exp(-max([0.0, *(s for _, _, s in parts)])) for n, parts in found]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(weight, pa.float64())], names=["toxic", "weight"])

    fit = {r.toxic: r for r in labelled.mapInArrow(best, "toxic int, weight double")
           .groupBy("toxic").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    share = fit[1].n / (fit[0].n + fit[1].n) if len(fit) == 2 else 0.0
    rate = fit[0].n / fit[0].weight if len(fit) == 2 and fit[0].weight else 1.0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(sent.value)
        for batch in batches:
            scores, passages = [], []
            for t in batch.column(1).to_pylist():
                n, parts = lexicon.segments(t)
                p = chance(n, max([0.0, *(s for _, _, s in parts)]), rate)
                scores.append(share / (share + (1 - share) * p) if share else 0.0)
                passages.append([{"start": a, "end": b, "score": s} for a, b, s in parts if chance(n, s, rate) < significant])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=["key", "score", "passages"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(scored, f"key {kind}, score double, passages array<struct<start:int,end:int,score:double>>")
            .withColumnRenamed("key", key))
