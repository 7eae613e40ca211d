"""Quality, toxicity, decontamination and personal data, on small rows that the tests build."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, personal_data, quality, toxicity


def sentences(seed: int, words: list[str], n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


PLAIN = [a + b for a in ("the", "sta", "mor", "lin", "per", "con") for b in ("re", "ning", "ly", "dow", "ment", "sel")]


def test_gram_numbers_match_a_plain_count():
    data = quality.joined([b"abracadabra", None, b"2024", b""], 3)
    grams, ids = quality.number_grams(data, 3)
    plain = [int.from_bytes(bytes(data[i:i + 3]), "big") for i in range(len(data) - 2)]
    assert grams[ids].tolist() == plain and sorted(set(plain)) == sorted(grams.tolist())


def test_model_is_a_distribution(spark):
    """After any context, seen or not, the probabilities of all bytes sum to one."""
    docs = spark.createDataFrame([("en", sentences(i, PLAIN, 60)) for i in range(20)], "lang string, text string")
    rows = sorted((r.key, r.value) for r in quality.train(docs, 3).collect())
    keys, values = (np.array(x) for x in zip(*rows))
    for context in (b"th", b"zz", b"\0\0", b"e "):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert quality._probability(grams, keys, values, 3).sum() == pytest.approx(1, abs=0.01)


def test_quality_keeps_prose_and_rejects_noise(spark):
    noise = "".join(random.Random(5).choice("#%&*$@!<>{}[]") for _ in range(400))
    rows = [(i, sentences(i, PLAIN, 80), "en", "x") for i in range(60)]
    rows += [(100, noise, "en", "x"), (101, None, "en", "x"), (102, "", None, "x"), (103, noise, "xx", "x"), (1, rows[1][1], "en", "x"), (None, noise, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity string")
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    kept = quality.keep_trusted_like(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60), 1, 101, 102, 103])
    assert quality.keep_trusted_like(docs.limit(0), labels).count() == 0


def test_noise_in_a_language_without_held_documents(spark):
    """All trusted documents of the second language train its model, so it borrows its limit."""
    noise = "".join(random.Random(5).choice("#%&*$@!<>{}[]") for _ in range(400))
    held = {r.id: r.held for r in spark.range(400).selectExpr("id", "pmod(xxhash64(id), 10) = 0 as held").collect()}
    some = [i for i in range(300) if not held[i]][:20]
    rows = [(i, sentences(i, PLAIN, 80), "xx" if i in some else "en", "kept") for i in range(300)] + [(999, noise, "xx", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _trusted string")
    kept = quality.keep_trusted_like(docs, spark.range(300).selectExpr("id as doc_id", "1 as quality"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(300))


def test_perplexity_by_its_definition(spark):
    """Interpolated Kneser-Ney worked out in plain Python from the model's n-gram counts."""
    texts = [sentences(i, PLAIN, 30) for i in range(12)]
    order, data = 3, [b"\0\0" + t.encode() for t in texts]
    grams = Counter(d[i:i + order] for d in data for i in range(len(d) - order + 1))
    levels = {order: grams}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    discounts = {}
    for k, counts in levels.items():
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + 2 * n[2] else None
        discounts[k] = [min(i, max(0.1, i - (i + 1) * y * n[i + 1] / n[i])) if y is not None and n[i] else i / 2 for i in (1, 2, 3)]

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts, d = levels[len(gram)], discounts[len(gram)]
        after = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        lower = chance(gram[1:])
        if not after:
            return lower
        left = sum(d[min(n, 3) - 1] for n in after.values()) / sum(after.values())
        return max(0, after.get(gram, 0) - (d[min(after[gram], 3) - 1] if gram in after else 0)) / sum(after.values()) + left * lower

    model = quality.train(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), order)
    new = "thening morly xyz"
    row = quality.perplexities(spark.createDataFrame([("en", new)], "lang string, text string"), model, order=order).first()
    padded = b"\0\0" + new.encode()
    logs = [np.log(chance(padded[i:i + order])) for i in range(len(new))]
    assert row.text == new and row.perplexity == pytest.approx(np.exp(-np.mean(logs)), rel=1e-4)


def test_all_trusted_documents_train_the_model(spark, monkeypatch):
    """Also when more than a million documents are trusted."""
    docs = spark.createDataFrame([(i, sentences(i, PLAIN, 20), "en") for i in range(200)], "doc_id long, text string, lang string")
    labels = spark.range(1_200_000).selectExpr("id as doc_id", "1 as quality")
    train, sizes = quality.train, []
    monkeypatch.setattr(quality, "train", lambda trusted, order: sizes.append(trusted.count()) or train(trusted, order))
    quality.score_quality(docs, labels)
    assert sizes == [docs.where("pmod(xxhash64(doc_id), 10) <> 0").count()]


def brute_segments(scores: list[float]) -> set[tuple[int, int]]:
    """Maximal segments by recursion: the best segment, then the same on either side of it."""
    best = max(((sum(scores[a:b]), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0),
               key=lambda x: (round(x[0], 9), x[1], -x[2]))
    if best[0] <= 1e-9:
        return set()
    a, b = -best[1], best[2]
    return {(a, b)} | brute_segments(scores[:a]) | {(x + b, y + b) for x, y in brute_segments(scores[b:])}


def test_segments_match_the_recursive_definition():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-0.3, -0.3, -0.3, rng.random() + 0.01]) for _ in range(rng.randrange(1, 25))]
        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], drift=0.3)
        assert {(a, b) for a, b, _ in found} == brute_segments(scores)
        assert all(s == pytest.approx(sum(scores[a:b])) for a, b, s in found)


def test_toxicity_on_held_out_rows(spark):
    """Made-up texts: the toxic ones hold invented slurs, some only as beginnings of longer words."""
    def text(i: int) -> str:
        words = sentences(i, PLAIN, 60).split()
        for k in range(3 * (i % 4 == 0)):
            words.insert(random.Random(i * 7 + k).randrange(60), random.Random(i + k).choice(["grobnik", "blarg", "zwumpf" + PLAIN[i % 36]]))
        return " ".join(words)

    rows = [(i, text(i)) for i in range(600)] + [(900, None), (901, ""), (1, text(1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    held = [(r.doc_id % 4 == 0, r.score >= 0.3) for r in scored if 400 <= r.doc_id < 600]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score < 0.3 for r in scored if r.doc_id >= 900)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def brute_tiles(item: list[str], words: list[str], shortest: int) -> int:
    """Words covered when the longest match is searched anew each time."""
    a, b, covered = list(item), list(words), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = n, i, j
        n, i, j = best
        if n < shortest:
            return covered
        a[i:i + n], b[j:j + n] = [None] * n, [0] * n
        covered += n


def test_tiling_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        item, words = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        assert sum(n for _, _, n in decontamination.greedy_tiles(item, words, 2)) == brute_tiles(item, words, 2)


def test_contaminated_documents_go(spark):
    item = "Which of these rivers flows north through the old town before it meets the sea at dawn today"
    words = item.split()
    moved = " ".join(words[9:] + ["x"] + words[:9])
    rows = [(1, f"intro. {item.upper()}! more"), (2, moved), (3, " ".join(words[:6])), (4, None), (5, ""), (6, sentences(1, PLAIN, 5_000) + " " + item), (1, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, overlap string").selectExpr("doc_id", "overlap as text", "doc_id as overlap")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, "clean"), (3, rows[2][1])]
    assert kept.count() == 4 and kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_spans_match_plain_patterns(spark):
    """All addresses and numbers here are made up for the test."""
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 123-4567", "+12", " ", "é😀", "\n", "_z@q.r.s"]
    rng = random.Random(4)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(8))) for _ in range(400)] + ["", None, "7" * 30_000, "a" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_spans(docs).collect():
        expected = {(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, row.text or "")}
        found = {(s.kind, s.start, s.end) for s in row.spans}
        assert found <= expected
        assert {x for x in expected if x[0] == "email"} <= found
        assert all(x in found for x in expected if x[0] == "ip" and all(int(p) <= 255 for p in row.text[x[1]:x[2]].split(".")))


def test_revealing_terms_are_removed(spark):
    """The invented nickname only occurs near one made-up address, in different surroundings."""
    rows = [(i, f"{sentences(i, PLAIN, 12)} quixby {sentences(i + 50, PLAIN, 2)} zed@mail.example {sentences(i + 99, PLAIN, 9)}") for i in range(6)]
    rows += [(i, sentences(i, PLAIN, 40)) for i in range(10, 60)] + [(70, "Quixby was here"), (71, None), (71, None)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "[email]" in clean[0] and "zed@" not in clean[0] and "quixby" not in clean[0]
    assert clean[12] == dict(rows)[12] and clean[71] is None


def test_terms_far_from_the_entity_reveal_it(spark):
    """Made-up letters name a person at the top and give the address at the end; copies of one letter prove nothing."""
    rows = [(i, f"Dear Quixby, {sentences(i, PLAIN, 90)} yours zed@mail.example") for i in range(6)]
    letter = sentences(7, PLAIN, 90).split()
    rows += [(10 + i, " ".join(["Wumple", *letter[:40 + i], "edited", *letter[40 + i:], "kim@mail.example"])) for i in range(6)]
    rows += [(i, sentences(i, PLAIN, 40)) for i in range(20, 90)]
    docs = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.term for r in personal_data.revealing_terms(docs).collect()} == {"quixby", "dear", "yours", "zed"}


def test_columns_of_any_name_pass_through(spark):
    """Names that the operators use for themselves are ordinary columns of the input."""
    names = ["_source", "_rate", "Target", "Source_Size", "_copies", "_doc", "_hint", "_trusted", "term"]
    docs = spark.createDataFrame([(i, f"write to me{i}@example.org or call", "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    mixed = mixing.mix(docs, mixing.cycled_weights(docs), F.lit(10))
    clean = personal_data.sanitise(docs)
    assert mixed.columns == clean.columns == docs.columns
    for rows in (mixed.collect(), clean.collect()):
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert clean.where("text like 'write to [email] or call'").count() == 20


def test_equal_matches_go_to_the_first_item_however_the_benchmark_is_cut(spark, monkeypatch):
    passage = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"so {passage} it is"), (2, "nothing of it"), (3, None)], "doc_id long, text string")
    for first in (None, 3):
        items = [first, *range(4, 11)]
        benchmark = spark.createDataFrame([(i, passage) for i in reversed(items)], "item_id long, text string")
        for size in (1 << 20, 100, 40):  # one block and several
            monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
            rows = {r.doc_id: r.overlap for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
            assert (rows[1].item_id, rows[1].coverage) == (first, 1.0) and rows[2] is None and rows[3] is None
