"""Near-duplicate groups by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frames import free_name, row_identity, store

#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 18
#: Fingerprints from which the shared upper part of the tree is fitted.
SAMPLE = 20_000


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, each shingle's hash being XXH64 with seed 42.

    A-Z are lower-cased and words end at ASCII white space.  A bit is 1 if it is set in over
    half of the hashes, repeats included.  A text of fewer words is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, count = b" ".join(tokens), max(1, len(tokens) - words + 1)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:count], ends[min(words, len(tokens)) - 1:]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, count, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long) of each row of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, F.col(text).cast("binary")).mapInArrow(hashed, f"key {kind}, fingerprint long")
            .withColumnRenamed("key", key))


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def _vantage(points: np.ndarray, reach: int) -> tuple[np.uint64, int]:
    """Of a few points, the one whose median distance leaves the fewest others near the border."""
    best = None
    for v in points[:: max(1, len(points) // 8)][:8]:
        near = _distance(points, v)
        radius = int(np.median(near))
        border = int(((near > radius - reach) & (near <= radius + reach)).sum()) + abs(2 * int((near <= radius).sum()) - len(points))
        if best is None or border < best[0]:
            best = border, v, radius
    return best[1], best[2]


def _sides(points: np.ndarray, guest: np.ndarray, vantage: np.uint64, radius: int, reach: int):
    """Masks of the residents and guests of the inner and the outer side of a vantage point.

    A resident lives on one side.  By the triangle inequality, points within ``reach`` of
    each other differ by at most that in their distance to the vantage point.  Inner
    residents near the border visit the outer side, which finds each pair once; guests
    visit every side that their partners may live on.
    """
    d = _distance(points, vantage)
    inner, to_outer = d <= radius, d + reach > radius
    return (inner & ~guest, guest & (d <= radius + reach)), (~inner & ~guest, to_outer & (guest | inner))


def fit_tree(sample: np.ndarray, depth: int, reach: int) -> list[tuple[int, int]]:
    """Vantage points and radii of a complete tree in breadth-first order."""
    level, nodes = [sample], []
    for _ in range(depth):
        below = []
        for points in level:
            vantage, radius = _vantage(points if len(points) else sample, reach)
            nodes.append((int(vantage), radius))
            inner = _distance(points, vantage) <= radius
            below += [points[inner], points[~inner]]
        level = below
    return nodes


def route(points: np.ndarray, nodes: list[tuple[int, int]], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, guest flag and fingerprint for each shard that a point lives in or visits."""
    level = [(points, np.zeros(len(points), bool))]
    depth = (len(nodes) + 1).bit_length() - 1
    for k in range(depth):
        below = []
        for i, (p, guest) in enumerate(level):
            vantage, radius = nodes[2 ** k - 1 + i]
            for residents, guests in _sides(p, guest, np.uint64(vantage), radius, reach):
                below.append((np.concatenate([p[residents], p[guests]]),
                              np.repeat([False, True], [int(residents.sum()), int(guests.sum())])))
        level = below
    return (np.repeat(np.arange(len(level)), [len(p) for p, _ in level]),
            np.concatenate([g for _, g in level]), np.concatenate([p for p, _ in level]))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``root`` maps each point to the smallest index of its group."""
    while True:
        ra, rb = root[a], root[b]
        if not (apart := ra != rb).any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]


def group_points(points: np.ndarray, guest: np.ndarray, reach: int) -> np.ndarray:
    """For each point the index of its group's first point; links have a resident at one end.

    The search splits residents by vantage points until few comparisons are left.  Points
    that no vantage point can separate are compared in blocks.
    """
    root, found, waiting = np.arange(len(points)), [], 0
    todo = [(np.flatnonzero(~guest), np.flatnonzero(guest))]
    while todo:
        here, visiting = todo.pop()
        if not len(here):
            continue
        both = np.concatenate([here, visiting])
        if len(here) * len(both) > 60_000:
            vantage, radius = _vantage(points[here], reach)
            sides = _sides(points[both], np.arange(len(both)) >= len(here), vantage, radius, reach)
            if max(int(r.sum()) for r, _ in sides) < 0.9 * len(here):
                todo += [(both[r], both[g]) for r, g in sides]
                continue
        step = max(1, 2_000_000 // len(both))
        for at in range(0, len(here), step):
            i, j = np.nonzero(np.bitwise_count(points[here[at:at + step], None] ^ points[both]) <= reach)
            i, j = here[at + i], both[j]
            found.append((i[i != j], j[i != j]))
            waiting += len(found[-1][0])
            if waiting > 500_000:
                root, found, waiting = _merge(root, *map(np.concatenate, zip(*found))), [], 0
    return _merge(root, *map(np.concatenate, zip(*found))) if found else root


def near_links(points: DataFrame, reach: int, shard_rows: int = 8_192) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values within ``reach`` bits.

    ``points`` holds distinct fingerprints.  A vantage-point tree, fitted on a bounded
    sample, deals them to shards of about ``shard_rows``; the sample decides only how even
    the shards are.  Points near a border also visit the shards across it.  Each shard links
    its groups to one of their points, so a large group gives a link per point, not per pair.
    """
    count = points.count()
    depth = max(0, (max(1, count) - 1) // shard_rows).bit_length()
    sample = [r[0] for r in points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()] if depth else []
    nodes = fit_tree(np.array(sample, np.int64).view(np.uint64), depth, reach)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, guest, value = route(batch.column(0).to_numpy().view(np.uint64), nodes, reach)
            for at in range(0, len(shard), 100_000):
                cut = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(shard[cut].astype(np.int64)), pa.array(guest[cut]), pa.array(value[cut].view(np.int64))],
                                                 names=["shard", "guest", "fingerprint"])

    def linked(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        first = group_points(values, table.column("guest").to_numpy(), reach)
        other = first != np.arange(len(first))
        return pa.table({"a": values[other].view(np.int64), "b": values[first[other]].view(np.int64)})

    return (points.select("fingerprint").mapInArrow(dealt, "shard long, guest boolean, fingerprint long")
            .groupBy("shard").applyInArrow(linked, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, reach: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``reach`` bits; the
    component is named by the smallest key that links lead to.  Copies share a fingerprint
    and are compared once.  Null keys take part but never name a component unless it has no
    other key.  An empty table gives an empty result.
    """
    prints = store(fingerprints(docs, words, key, text), "simhash")
    points = store(prints.groupBy("fingerprint").agg(F.min(key).alias("_first")), "simhash")
    groups = connected_components(near_links(points, reach)).withColumnRenamed("node", "fingerprint")
    named = store(points.join(groups, "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")), "simhash")
    smallest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    of = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, reach: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, null last.

    Rows that share a key but not a text are documents of their own.  Of repeated rows one stays.
    """
    row = free_name(docs, "_row")
    named = docs.withColumn(row, row_identity(key, text))
    groups = near_duplicate_groups(named, words, reach, row, text)
    kept = groups.where(F.col(row).eqNullSafe(F.col("component_id"))).select(row).distinct()
    return named.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
