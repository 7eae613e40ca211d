"""Runs of repeated words against a brute-force search."""

import random

from tillroll.llm.repetition import SquareCatcher, collapse, find_runs, mark_runs


def brute_runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(shortest, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def looping_words(rng: random.Random) -> list[str]:
    words, size, letters = [], rng.randrange(120), rng.choice([1, 2, 2, 5])
    while len(words) < size:
        if words and rng.random() < 0.4:
            back = rng.randrange(1, min(len(words), 40) + 1)
            for _ in range(rng.randrange(60)):
                words.append(words[-back])
        else:
            words.append(str(rng.randrange(letters)))
    return words


def test_runs_match_brute_force_however_words_are_appended():
    rng = random.Random(3)
    for _ in range(500):
        words = looping_words(rng)
        expected, catcher, at = brute_runs(words), SquareCatcher(), 0
        while at < len(words):
            step = rng.choice([1, 1, 3, 17])
            catcher.append(words[at:at + step])
            at += step
        assert find_runs(words) == catcher.runs() == expected


def test_words_that_fool_simple_hashes():
    """Hashes modulo a power of two can't tell long Thue-Morse words from their complements."""
    word, other = (["ab"[(i.bit_count() + k) % 2] for i in range(1024)] for k in (0, 1))
    assert (0, 2048, 1024) in find_runs(word + word)
    for words in (word + other, other + word + word):
        assert find_runs(words) == brute_runs(words)


def test_long_texts_take_time_in_proportion():
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    words = [str(i % 70_000) for i in range(300_000)]
    assert find_runs(words) == [(0, 300_000, 70_000)] and len(collapse(words, find_runs(words))) == 70_000


def test_marked_rows(spark):
    loop = "x " + "a b c\t" * 5
    docs = spark.createDataFrame([(1, loop, "p"), (1, loop, "p"), (2, None, None), (3, "", "q"), (None, "one word", "r")], "doc_id long, text string, Runs string")
    marked = mark_runs(docs)
    assert marked.columns == ["doc_id", "text", "runs", "collapsed"]
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in marked.collect()]
    assert rows == [(1, [(1, 15, 3)], "x a b c")] * 2 + [(2, [], ""), (3, [], ""), (None, [], "one word")]
    assert mark_runs(docs.limit(0)).count() == 0
