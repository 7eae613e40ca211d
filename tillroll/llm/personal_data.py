"""Find and take out personal data, and the terms that give it away.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, store

#: A match that starts inside a run of these characters would have started earlier, unless the
#: last match ended there.  Skipping such starts keeps long runs from being tried at every character.
_START = r"(?:(?<![{0}])|\G)[{0}]++"

#: Kinds of personal data and their patterns; matches may still fail the tests of ``_valid``.
PATTERNS = {
    "email": _START.format(r"A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _START.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words in a row that texts are compared by, and sketches of them per text: copies with a few
#: edits agree in nearly every sketch, other texts in hardly any.
SHINGLE, SKETCHES = 3, 4


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_spans(text: Column, matches: Column, pattern: Column, kind: str) -> Column:
    """Spans (``kind``, ``start``, ``end``, ``value``) of ``matches``, all those of ``pattern`` in ``text``.

    Positions are code points, the end exclusive.  They follow from the lengths of the matches
    and of the pieces between them.
    """
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(matches.alias("value"), gaps.alias("gap"))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(F.coalesce(end, done["at"]).alias("at"),
                        F.when(step["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, place, lambda done: done["spans"])).otherwise(empty)


def personal_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with ``spans`` of emails, IP addresses, card and phone numbers, by kind and then start."""
    found = {kind: free_name(docs, f"_{kind}") for kind in PATTERNS}
    whole = F.coalesce(F.col(text), F.lit(""))
    listed = docs.withColumns({name: F.regexp_extract_all(whole, F.lit(PATTERNS[kind]), F.lit(0)) for kind, name in found.items()})

    def checked(kind: str, name: str) -> Column:
        return F.filter(find_spans(whole, F.col(name), F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))

    parts = [checked(kind, name) for kind, name in found.items()]
    return listed.withColumn(spans, F.concat(*parts)).drop(*found.values())


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))


def _sketches(terms: Column) -> Column:
    """Min-hashes of the runs of ``SHINGLE`` terms; a shorter text is a single run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - (SHINGLE - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(terms, i, SHINGLE)))
    return F.array(*(F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(seed)))) for seed in range(SKETCHES)))


def _origins(rows: DataFrame, *keys: str) -> DataFrame:
    """How many different texts, copies with edits counting once, each of ``keys`` has: ``origins``."""
    seen = rows.select(*keys, F.posexplode("sketches").alias("sketch", "value")).distinct()
    return seen.groupBy(*keys, "sketch").count().groupBy(*keys).agg(F.min("count").alias("origins"))


def revealing_terms(docs: DataFrame, text: str = "text", spans: str = "spans", least: float = 0.8, support: int = 3) -> DataFrame:
    """Terms that tell which entity a text is about: ``term``, ``disclosure``.

    An entity is the value of a span.  The disclosure of an entity by a term is their pointwise
    mutual information, over the documents of the corpus, divided by the entity's own
    information content: 1 for a term that never occurs without the entity, 0 for one that is
    independent of it.  Every term of a text that holds the entity is weighed, wherever it
    stands.  Both must meet in at least ``support`` different texts; copies, also those with a
    few edits, count as one text and so are no evidence.
    """
    holders = (docs.where(F.size(spans) > 0).groupBy(F.xxhash64(text).alias("doc"))
               .agg(F.count("*").alias("copies"), F.any_value(text).alias("t"), F.any_value(spans).alias("s"))
               .select("copies", _terms(F.col("t")).alias("terms"), F.array_distinct(F.transform("s", lambda s: F.lower(s["value"]))).alias("entities"))
               .select("copies", F.array_distinct("terms").alias("terms"), "entities", _sketches(F.col("terms")).alias("sketches")))
    holders = store(holders, "personal")
    mentions = holders.select("copies", "sketches", F.explode("entities").alias("entity"))
    holding = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    # an entity that lacks support has no term with it
    entities = store(holding.join(_origins(mentions, "entity").where(F.col("origins") >= support), "entity").drop("origins"), "personal")
    near = (holders.select("copies", "sketches", "terms", F.explode("entities").alias("entity")).join(entities.select("entity"), "entity", "left_semi")
            .select("entity", "copies", "sketches", F.explode("terms").alias("term")))
    together = near.groupBy("term", "entity").agg(F.sum("copies").alias("both")).where(F.col("both") >= support)
    # counted before the join, which then meets each term once and not each of its documents
    with_term = docs.select(F.explode(F.array_distinct(_terms(F.col(text)))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    texts = docs.count()
    information = F.log(F.lit(float(texts)) / F.col("with_entity"))
    shared = F.log(F.col("both") * F.lit(float(texts)) / (F.col("with_entity") * F.col("with_term")))
    telling = (together.join(entities, "entity").join(with_term, "term")
               .select("term", "entity", F.when(information > 0, shared / information).alias("disclosure")).where(F.col("disclosure") >= least))
    telling = store(telling, "personal")
    supported = _origins(near.join(telling, ["term", "entity"], "left_semi"), "term", "entity").where(F.col("origins") >= support)
    return telling.join(supported, ["term", "entity"]).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def disclosing_spans(docs: DataFrame, text: str = "text", spans: str = "spans", generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``docs`` with ``spans`` of personal data and of the terms that reveal it.

    Terms of a disclosure of at least ``remove`` get the kind ``giveaway``, those of at least
    ``generalise`` the kind ``hint``.  They are marked wherever they occur, after the spans of
    personal data.  ``spans`` replaces a column of that name.  Null texts count as empty and
    have no span; repeated rows get the same spans.
    """
    docs = docs.drop(spans)
    columns = docs.columns
    docs = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # no name of theirs clashes with ours
    names = dict(zip(columns, docs.columns))
    found = _disclosing(docs, names[next(c for c in columns if c.lower() == text.lower())], "spans", generalise, remove)
    return found.select(*[F.col(n).alias(c) for c, n in names.items()], F.col("spans").alias(spans))


def _disclosing(docs: DataFrame, text: str, spans: str, generalise: float, remove: float) -> DataFrame:
    based = personal_spans(docs, text, spans)
    terms = store(revealing_terms(based, text, spans, generalise), "personal")
    words = docs.select(F.xxhash64(text).alias("_doc"), F.explode(F.array_distinct(_terms(F.col(text)))).alias("term"))
    kinds = {"hint": F.col("disclosure") < remove, "giveaway": F.col("disclosure") >= remove}
    listed = [F.array_sort(F.collect_set(F.when(chosen, F.col("term")))).alias(f"_{kind}") for kind, chosen in kinds.items()]
    held = store(words.join(terms, "term").groupBy("_doc").agg(*listed), "personal")
    joined = based.join(held, F.xxhash64(text) == F.col("_doc"), "left")
    whole, every = F.coalesce(F.col(text), F.lit("")), F.col(spans)
    for kind in kinds:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(f"_{kind}", "|"), F.lit(r")(?!\p{L})"))
        more = find_spans(whole, F.regexp_extract_all(whole, pattern, F.lit(0)), pattern, kind)
        every = F.when(F.size(f"_{kind}") > 0, F.concat(every, more)).otherwise(every)
    return joined.withColumn(spans, every).drop("_doc", *(f"_{kind}" for kind in kinds))


def sanitise(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets.

    Terms that hint at it become ``[hint]``; those that give it away are removed.  Spans that
    overlap are replaced by the mark of the first.
    """
    spans = free_name(docs, "_spans")
    found = disclosing_spans(docs, text, spans, **options)

    def put(done: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "giveaway", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        before = F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], before, mark)).otherwise(done["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put,
                        lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).drop(spans)
