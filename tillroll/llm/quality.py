"""Reject documents that read unlike trusted text, by perplexity under an n-gram model.

The model is an interpolated modified Kneser-Ney model over bytes of UTF-8, one per
language.  Bytes need no vocabulary and fit every script, and the number of distinct n-grams
in a block of text is small against its length.  So blocks of documents ask for the few
n-grams they hold, a join with the model's shards answers, and no text meets the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, store

#: Bytes in an n-gram.
ORDER = 4
#: Text scored together: its distinct n-grams are asked for once.
BLOCK_BYTES = 16 << 20
#: Bytes handled at a time within a block.
SEGMENT = 1 << 18
#: Rows of a batch or block handled at a time, which bounds the copies of their texts.
SLICE = 1000
#: Bits of the filter that sorts out untrusted rows before the join with the trusted ids.
SIEVE_BITS = 1 << 24
#: Key under which the model holds a language's limit.
LIMIT = -1

_DIGITS = bytes(ord("0") if chr(i).isdigit() and i < 128 else i for i in range(256))


def joined(texts: list[bytes | None], order: int) -> np.ndarray:
    """The texts' bytes with zeros before each text and after the last; digits count as one symbol."""
    gap = bytes(order - 1)
    return np.frombuffer(gap + gap.join((t or b"").translate(_DIGITS) for t in texts) + gap, np.uint8)


def number_grams(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``data`` as integers, and for each position the number of its n-gram.

    Grams grow by a byte at a time and are renumbered densely, which needs no sorting.
    """
    seen = np.bincount(data, minlength=256) > 0
    symbols = grams = np.flatnonzero(seen)
    ranks = ids = (np.cumsum(seen) - 1).astype(np.int32)[data]
    for k in range(1, order):
        code = ids[:-1] * np.int64(len(symbols)) + ranks[k:]
        seen = np.zeros(len(grams) * len(symbols), bool)
        seen[code] = True
        used = np.flatnonzero(seen)
        ids = (np.cumsum(seen, dtype=np.int32) - 1)[code]
        grams = grams[used // len(symbols)] << 8 | symbols[used % len(symbols)]
    return grams, ids


def _segments(data: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(data) - order + 1, SEGMENT):
        yield at, data[at:at + SEGMENT + order - 1]


def model_keys(grams: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the last ``k`` bytes of each gram, and of the context before its last byte."""
    tail = grams & ((1 << 8 * k) - 1)
    return tail | k << 40, tail >> 8 | (16 + k) << 40


def _by_language(table: pa.RecordBatch, lang: str, text: str) -> Iterator[tuple[str | None, np.ndarray, list[bytes | None]]]:
    """Each language's rows and the UTF-8 of their texts; a binary column holds packed texts."""
    langs = table.column(lang).to_pylist()
    packed = pa.types.is_binary(table.schema.field(text).type)
    texts = table.column(text).cast(pa.binary())
    for name in dict.fromkeys(langs):
        rows = np.array([i for i, x in enumerate(langs) if x == name], np.int64)
        found = texts.take(pa.array(rows)).to_pylist()
        yield name, rows, [t and zlib.decompress(t) for t in found] if packed else found


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def _packed(docs: DataFrame, text: str, sieve: np.ndarray | None = None, draw: str | None = None) -> DataFrame:
    """``docs`` with the texts compressed, for a shuffle; with a sieve, only rows whose ``draw`` may pass it."""
    if docs.schema[text].dataType.simpleString() == "binary":
        return docs
    sent = docs.sparkSession.sparkContext.broadcast(sieve)
    names = docs.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            if sent.value is not None:
                draws = batch.column(names.index(draw)).to_numpy(zero_copy_only=False).astype(np.int64)
                passes = np.ones(len(draws), bool)
                for bits in _sieve_bits(draws):
                    passes &= sent.value[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1) > 0
                batch = batch.filter(pa.array(passes))
            texts = [t.as_py() for t in batch.column(names.index(text)).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if t is None else zlib.compress(t, 1) if t else b"" for t in texts], pa.binary()) if n == text else c
                 for n, c in zip(names, batch.columns)], names=names)

    return docs.mapInArrow(pack, docs.withColumn(text, F.col(text).cast("binary")).schema)


def _sieve_bits(draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return draws & (SIEVE_BITS - 1), draws >> 32 & (SIEVE_BITS - 1)


def _sieve(ids: DataFrame) -> np.ndarray:
    """A Bloom filter, of a fixed size, over the column ``id``."""
    draw = F.xxhash64("id")
    bits = F.explode(F.array(draw.bitwiseAND(F.lit(SIEVE_BITS - 1)), F.shiftright(draw, 32).bitwiseAND(F.lit(SIEVE_BITS - 1))))
    words = (ids.select(bits.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    sieve = np.zeros(SIEVE_BITS >> 6, np.uint64)
    sieve[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.int64).view(np.uint64)
    return sieve


def train(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """The model of ``trusted`` (``lang``, ``text``): ``lang``, ``key``, ``value``.

    A gram's value is its discounted share of its context; a context's value is the weight it
    leaves to the next lower order.  The highest order counts occurrences, lower orders count
    the distinct bytes seen before a gram.  Each order has the three modified discounts, from
    the numbers of grams seen one to four times.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for lang, _, texts in _by_language(batch, "lang", "text"):
                for _, part in _segments(joined(texts, order), order):
                    grams, ids = number_grams(part, order)
                    real = grams & 0xFF > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * int(real.sum()), pa.string()), pa.array(grams[real]), pa.array(np.bincount(ids, minlength=len(grams))[real])],
                        names=["lang", "gram", "n"])

    top = (trusted.select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("k", F.lit(order)))
    top = store(top.select("lang", "k", "gram", "n"), "quality")
    levels = [top]
    for k in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        levels.append(levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
                      .select("lang", F.lit(k).alias("k"), "gram", "n"))
    grams = levels[0]
    for level in levels[1:]:
        grams = grams.unionByName(level)
    grams = store(grams.withColumn("lang_key", F.coalesce("lang", F.lit(""))), "quality")

    times = [F.count(F.when(F.col("n") == i, 1)).cast("double").alias(f"n{i}") for i in range(1, 5)]
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    discounts = [F.greatest(F.lit(0.1), F.least(F.lit(float(i)), F.coalesce(
        F.lit(float(i)) - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")), F.lit(i / 2)))).alias(f"d{i}")
        for i in range(1, 4)]
    discounts = store(grams.groupBy("lang_key", "k").agg(*times).select("lang_key", "k", *discounts), "quality")

    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    cut = (grams.join(discounts, ["lang_key", "k"])
           .select("lang", "lang_key", "k", "gram", "n", discount.alias("d"), F.shiftright("gram", 8).alias("context")))
    contexts = cut.groupBy("lang", "lang_key", "k", "context").agg(F.sum("n").alias("total"), F.sum("d").alias("left"))
    shares = (cut.join(contexts.drop("lang"), ["lang_key", "k", "context"])
              .select("lang", F.expr("gram | (cast(k as long) << 40)").alias("key"), ((F.col("n") - F.col("d")) / F.col("total")).alias("value")))
    weights = contexts.select("lang", F.expr("context | (cast(16 + k as long) << 40)").alias("key"), (F.col("left") / F.col("total")).alias("value"))
    return shares.unionByName(weights)


def perplexities(docs: DataFrame, model: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
                 perplexity: str = "perplexity", limit: str = "limit") -> DataFrame:
    """``docs`` with ``perplexity`` per byte and the language's ``limit``, which replace columns of those names.

    Both are null for empty and null texts and for languages that the model lacks.
    """
    docs = docs.drop(perplexity, limit)
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    block = free_name(docs, "_block")
    row = [c for c, kind in docs.dtypes if "map<" not in kind]  # not the text alone: many rows may share it
    dealt = _packed(docs.withColumn(block, F.pmod(F.xxhash64(*row), F.lit(blocks)).cast("int")), text).repartition(blocks, block)

    def asked(table: pa.Table) -> pa.Table:
        seen: dict[str | None, np.ndarray] = {}
        for batch in _slices(table.to_batches()):
            for name, _, texts in _by_language(batch, lang, text):
                grams = [number_grams(part, order)[0] for _, part in _segments(joined(texts, order), order)]
                seen[name] = np.unique(np.concatenate([seen.get(name, np.empty(0, np.int64)), *grams]))
        number, out = table.column(block)[0].as_py(), []
        for name, grams in seen.items():
            keys = np.unique(np.concatenate([[LIMIT], *(x for k in range(1, order + 1) for x in model_keys(grams, k))]))
            out.append(pa.table({"block": pa.array(np.full(len(keys), number, np.int32)),
                                 "lang": pa.repeat(pa.scalar(name, pa.string()), len(keys)), "key": pa.array(keys)}))
        return pa.concat_tables(out)

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        by = {name: (keys, values) for name, keys, values in _answers(answers)}
        parts = [score(batch, by) for batch in _slices(table.to_batches())]
        return pa.Table.from_batches(parts or [score(pa.RecordBatch.from_pylist([], table.schema), by)])

    def score(batch: pa.RecordBatch, by: dict[str | None, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        result, limits = np.full(batch.num_rows, np.nan), np.full(batch.num_rows, np.nan)
        plain: list[bytes | None] = [None] * batch.num_rows
        for name, rows, texts in _by_language(batch, lang, text):
            for row, found in zip(rows.tolist(), texts):
                plain[row] = found
            keys, values = by.get(name, (np.empty(0, np.int64), np.empty(0)))
            if len(keys) <= 1:
                continue
            if keys[0] == LIMIT:
                limits[rows] = values[0]
            data = joined(texts, order)
            sizes = np.array([len(t or b"") for t in texts])
            starts = np.cumsum(sizes + order - 1) - sizes - order + 1
            sums = np.zeros(len(texts))
            for at, part in _segments(data, order):
                grams, ids = number_grams(part, order)
                so_far = np.concatenate([[0.0], np.cumsum(np.log(_probability(grams, keys, values, order))[ids])])
                first, last = (np.clip(x - at, 0, len(ids)) for x in (starts, starts + sizes))
                sums += so_far[last] - so_far[first]
            some = sizes > 0
            result[rows[some]] = np.exp(-sums[some] / sizes[some])
        limits[np.isnan(result)] = np.nan
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != block}
        columns |= {text: pa.array(plain, pa.binary()).cast(kind), perplexity: pa.array(result, from_pandas=True), limit: pa.array(limits, from_pandas=True)}
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = pa.string() if docs.schema[text].dataType.simpleString() == "string" else pa.binary()
    schema = docs.withColumn(perplexity, F.lit(0.0)).withColumn(limit, F.lit(0.0)).schema
    for name in (perplexity, limit):
        schema[name].nullable = True
    answers = (dealt.groupBy(block).applyInArrow(asked, "block int, lang string, key long")
               .withColumn("lang_key", F.coalesce("lang", F.lit("")))
               .join(model.select(F.coalesce("lang", F.lit("")).alias("lang_key"), "key", "value"), ["lang_key", "key"])
               .select("block", "lang", "key", F.col("value").cast("float").alias("value")))
    return dealt.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(scored, schema)


def _answers(table: pa.Table) -> Iterator[tuple[str | None, np.ndarray, np.ndarray]]:
    langs = table.column("lang").combine_chunks()
    keys, values = table.column("key").to_numpy(), table.column("value").to_numpy()
    for name in langs.unique().to_pylist():
        rows = np.flatnonzero(pc.is_null(langs) if name is None else pc.fill_null(pc.equal(langs, name), False))
        rows = rows[np.argsort(keys[rows])]
        yield name, keys[rows], values[rows].astype(np.float64)


def _probability(grams: np.ndarray, keys: np.ndarray, values: np.ndarray, order: int) -> np.ndarray:
    """Interpolated probability of each gram's last byte after the bytes before it."""
    def found(key: np.ndarray, otherwise: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[at] == key, values[at], otherwise)

    chance = np.full(len(grams), 1 / 256)
    for k in range(1, order + 1):
        gram, context = model_keys(grams, k)
        chance = found(gram, 0.0) + found(context, 1.0) * chance
    return chance


def score_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.9, slack: float = 1.15, spread: float = 6.0, key: str = "doc_id", text: str = "text",
                  lang: str = "lang", order: int = ORDER, perplexity: str = "perplexity", limit: str = "limit") -> DataFrame:
    """``docs`` with their ``perplexity`` and the ``limit`` above which a text is unlike trusted text.

    Documents whose label says ``quality = 1`` are trusted.  Nine tenths of them, by hash of the
    key, train the model.  The rest set each language's limit: the given quantile of their
    perplexity, times ``slack`` plus ``spread`` over the root of a text's length in bytes.  So short
    texts, whose perplexity varies more, have a wider limit than long ones, in which mere repetition
    shows.  A language none of whose trusted documents was kept back has the greatest
    limit of all languages.  Rows stay unlimited only where no trusted document was kept back at all.
    """
    ids = labels.where("quality = 1").select(F.col(key).alias("id")).distinct()
    sieve, held = _sieve(ids), F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    columns = docs.select(F.col(key).alias("id"), F.xxhash64(key).alias("draw"), F.col(lang).alias("lang"), F.col(text).alias("text"))

    def trusted(part: Column) -> DataFrame:
        return _packed(columns.where(part), "text", sieve, "draw").join(ids, "id", "left_semi").select("lang", "text")

    model = store(train(trusted(~held), order), "quality")
    tested = perplexities(trusted(held), model, order=order).where("perplexity is not null")
    limits = store(tested.groupBy("lang").agg(F.percentile_approx("perplexity", quantile).alias("value")), "quality")
    others = model.select("lang").distinct().join(limits.select(F.col("lang").alias("tested")), F.expr("lang <=> tested"), "left_anti")
    limits = (limits.unionByName(others.select("lang", limits.agg(F.max("value").alias("value")).scalar().alias("value")))
              .select("lang", F.lit(LIMIT).cast("long").alias("key"), "value").where("value is not null"))
    full = store(model.unionByName(limits), "quality")
    wide = F.lit(slack) + F.lit(spread) / F.sqrt(F.octet_length(text))
    return perplexities(docs, full, text, lang, order, perplexity, limit).withColumn(limit, F.col(limit) * wide)


def keep_trusted_like(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose perplexity doesn't exceed their language's limit.

    Rows without a perplexity (empty or null texts, languages without trusted text) stay.
    """
    names = {n: free_name(docs, n) for n in ("perplexity", "limit")}
    scored = score_quality(docs, labels, **names, **options)
    return scored.where(F.coalesce(F.col(names["perplexity"]) <= F.col(names["limit"]), F.lit(True))).select(*docs.columns)
