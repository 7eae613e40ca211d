"""The Merkle manifest against a tree built in plain Python, over several windows and fans."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str], fan: int) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0]


@pytest.mark.parametrize("fan, window", [(2, 4), (2, 256), (3, 9)])
def test_roots_and_proofs(spark, monkeypatch, fan, window):
    monkeypatch.setattr(manifest, "WINDOW_ROWS", window)
    rows = [(i * 7 % 101, "a" if i < 60 else "é" if i < 83 else None if i < 100 else "z", f"text {i}") for i in range(101)]
    rows += [rows[5], rows[5], (None, "a", None), (3, "a", "another text of a repeated key")]
    docs = spark.createDataFrame(rows, "id long, _group string, Root string")
    leaves = docs.withColumn("leaf", manifest.digest(F.col("id"), F.col("Root"))).withColumnRenamed("Root", "_at")
    built = manifest.build_manifest(leaves, "leaf", group="_group", order="id", fan=fan).withColumns(
        {"folded": manifest.fold(F.col("leaf"), F.col("proof")), "forged": manifest.fold(F.sha2("leaf", 256), F.col("proof"))}).collect()

    by_group = {}
    for r in leaves.collect():
        by_group.setdefault(r["_group"], []).append((r.id is not None, r.id or 0, r.leaf))
    subroots = {g: plain_root([x[2] for x in sorted(v)], fan) for g, v in by_group.items()}
    root = plain_root([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))], fan)
    assert sorted((str(r.id), str(r["_at"])) for r in built) == sorted((str(a), str(c)) for a, _, c in rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r["_group"]], root, root) and r.forged != root for r in built)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "en", h("x"))], "id long, lang string, leaf string")
    only = manifest.build_manifest(docs, "leaf", "lang", "id").first()
    assert (only.proof, only.subroot, only.root) == ([], h("x"), h("x"))
    assert manifest.build_manifest(docs.limit(0), "leaf", "lang", "id").count() == 0
