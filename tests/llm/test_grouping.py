"""Exact and near duplicates, mixing, sharding, archives and chat windows, on small rows that the tests build."""

import gzip
import io
import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, exact_dedup, mixing, sharding, simhash, warc
from tillroll.llm.components import connected_components


def test_exact_duplicates_match_a_dictionary(spark):
    long = "One sentence. " * 900
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (2, None), (4, " \n"), (6, long), (7, long + " "), (8, long + "x"), (8, long + "x")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = Counter((i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected


def test_shared_chunk_identifier_is_an_error(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, "abd")], "doc_id long, text string")
    with pytest.raises(ValueError):
        exact_dedup.recipes(docs, identify=lambda chunk: F.length(chunk))


def test_near_groups_match_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 3_000, np.uint64)
    near = base[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64))
    dense = base[0] ^ rng.integers(0, 64, 64).astype(np.uint64)  # many points that no vantage point separates
    points = np.unique(np.concatenate([base, near, dense]))
    nodes = simhash.fit_tree(points, 3, 3)
    shard, guest, value = simhash.route(points, nodes, 3)
    at, root = {int(v): i for i, v in enumerate(points)}, np.arange(len(points))
    assert sorted(value[~guest].tolist()) == points.tolist()
    for s in range(8):
        mine = value[shard == s]
        first = simhash.group_points(mine, guest[shard == s], 3)
        root = simhash._merge(root, np.array([at[int(v)] for v in mine]), np.array([at[int(v)] for v in mine[first]]))
    plain = np.arange(len(points))
    for i in range(len(points)):
        j = np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 3)
        plain = simhash._merge(plain, np.full(len(j), i), j)
    assert (root == plain).all()


def test_near_duplicates_keep_one_row(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (7, "other words here", "c"), (8, None, None), (9, "", None), (None, "quite another text", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7, 8] and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_a_key_are_not_lost(spark):
    """Different texts under one key, or without a key, are documents of their own."""
    texts = [" ".join(f"{w}{i}" for i in range(50)) for w in ("ant", "bee", "cat", "dog")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (9, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for kept in (simhash.drop_near_duplicates(docs), exact_dedup.drop_exact_duplicates(docs)):
        assert Counter(map(tuple, kept.collect())) == Counter(set(rows) - {(9, texts[2])})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in range(100, 160)}) == 1 and found[0] != found[100]


def filled(sizes: list[int], weights: list[int]) -> list[float]:
    """Share by weight; what exceeds three times a source's size is shared again among the rest."""
    target, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while True:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > 3 * sizes[i]}
        if not full:
            return [share * weights[i] if i in open_ else target[i] for i in range(len(sizes))]
        for i in full:
            target[i] = 3.0 * sizes[i]
            left -= target[i]
        open_ -= full


def test_targets_match_repeated_sharing(spark):
    sizes, weights = [5, 1000, 40, 7, 300], [3, 1, 2, 3, 1]
    rows = spark.createDataFrame([(f"s{i}", n, float(w)) for i, (n, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert [found[f"s{i}"] for i in range(5)] == pytest.approx(filled(sizes, weights))


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", None]), "w " * rng.randrange(60), 1) for i in range(900)] + [(1, "a", None, 1), (None, "b", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    size = F.size(F.split("text", " ")) - 1
    weights = mixing.cycled_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, None: 3}
    mixed = mixing.mix(docs, weights, size)
    assert mixed.columns == docs.columns and Counter(mixed.collect()) == Counter(mixing.mix(docs, weights, size).collect())
    planned = mixing.plan_copies(docs, weights, size, copies="n").withColumn("taken", size * F.col("n")).groupBy("source").agg(F.sum("taken").alias("t"), F.max("target").alias("goal"))
    assert all(abs(r.t - r.goal) < 0.03 * r.goal for r in planned.collect())
    assert mixing.mix(docs.limit(0), weights, size).count() == 0


def test_shards_follow_weights_and_move_little(spark):
    tree = sharding.even_tree(2, 2, 2)
    grown = tree | {"new": {"rack": {"shard": (8, 1.0)}}}
    rows = spark.range(8_000).withColumnRenamed("id", "doc_id")
    both = rows.select(sharding.shard_of(tree, F.col("doc_id")).alias("a"), sharding.shard_of(grown, F.col("doc_id")).alias("b")).collect()
    assert all(r.a == r.b or r.b == 8 for r in both) and 700 < sum(r.b == 8 for r in both) < 1_080
    assert all(850 < n < 1_150 for n in Counter(r.a for r in both).values())
    odd = spark.createDataFrame([(None, 1), (None, 2), (5, 1), (5, 1)], "doc_id long, shard int")
    placed = sharding.number_slots(sharding.assign_shards(odd, tree), "shard", "doc_id", bucket_rows=1).collect()
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in Counter(r.shard for r in placed).items())
    assert len({r.shard for r in placed if r.doc_id is None}) == 1


def test_archives_round_trip(spark):
    """The pages are made up; one url holds a line break, which must not end its header."""
    big = "<p>ü</p>" * 300_000
    rows = [(4, "http://a/\r\nx", big), (2, None, big), (9, "http://b", "tiny"), (3, "http://c", "tiny"), (1, "http://d", None), (5, "http://e", ""), (4, "http://a", big)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "html")
    archives = warc.normalise_archives(warc.write_archives(pages, "page_id", "url", "html"))
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else r.payload.decode()) for r in warc.read_archives(archives).collect()}
    n = len(big.encode())
    assert found == {("urn:page:4", "revisit", "urn:page:2", n, None), ("urn:page:2", "response", None, n, big), ("urn:page:9", "response", None, 4, "tiny"),
                     ("urn:page:3", "response", None, 4, "tiny"), ("urn:page:1", "response", None, 0, ""), ("urn:page:5", "response", None, 0, "")}


def test_index_points_at_members(tmp_path):
    page = {"key": 1, "url": "http://a", "digest": "0", "refers_to": None, "payload": "x"}
    records = [warc.record(page | {"key": i, "payload": "y" * i}) for i in range(5)]
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    assert warc.normalise(f"file://{tmp_path}/in.warc.gz", f"file://{tmp_path}/out.warc.gz") == 5
    data = (tmp_path / "out.warc.gz").read_bytes()
    places = [json.loads(x) for x in io.StringIO((tmp_path / "out.warc.gz.idx").read_text())]
    assert [gzip.decompress(data[p["offset"]:p["offset"] + p["length"]]) for p in places] == records


def test_escape_is_reversible():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice(["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "end|>", "a"]) for _ in range(rng.randrange(9)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text and not re.search(r"<\||</?s>|\[/?INST\]", safe)


def test_windows_keep_every_turn_once(spark):
    """The turns are made up for the test; some hold control strings."""
    rng = random.Random(7)
    roles = ["user", "assistant"]
    rows = [(c, t, "system" if t == 0 and c % 2 else roles[t % 2], rng.choice([None, "", "<|end|> [INST]", "word " * rng.randrange(1, 60)]))
            for c in range(12) for t in range(rng.randrange(1, 40))] + [(99, t, roles[t % 2], "hi") for t in range(2_500)] + [(None, None, None, "x")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=150, history=40).collect()
    for conv in {r[0] for r in rows}:
        mine = sorted((w for w in windows if w.conv_id == conv), key=lambda w: (w.piece, w.window))
        shown = [chat.read_turns(w.text) for w in mine]
        assert [x[:2] for w, s in zip(mine, shown) for x in s[w.repeated:]] == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = [chat.unescape(w.text[s.start:s.end]) for w in mine for s in w.loss]
        assert learned == [r[3] for r in rows if r[0] == conv and r[2] == "assistant" and r[3]]
        assert all(w.tokens <= 150 or len(s) - w.repeated == 1 for w, s in zip(mine, shown))
        if conv and conv % 2 and conv != 99:
            assert all(s[0][0] == "system" for s in shown)
