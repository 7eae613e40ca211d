"""Language identification: sums over all segmentations against listing them, and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.jobs import document_languages
from tillroll.llm.language import Cuts, identify_language, look_up, read_pieces, summed

PIECES = ["▁a", "▁ab", "b", "ba", "bab", "▁b", "a", "▁abab"]


def all_cuts(word: str, at: int = 0) -> list[list[int]]:
    """Every way to cut a word, as piece numbers; a character that is no piece counts as the unknown one."""
    if at == len(word):
        return [[]]
    ways, mark = [], "" if at else "▁"
    for end in range(at + 1, len(word) + 1):
        piece = mark + word[at:end]
        if piece in PIECES or end == at + 1:
            number = PIECES.index(piece) if piece in PIECES else len(PIECES)
            ways += [[number, *rest] for rest in all_cuts(word, end)]
    return ways


def test_sums_and_counts_over_all_segmentations():
    rng = np.random.default_rng(4)
    chances = rng.random((len(PIECES) + 1, 3))
    words = ["a", "abab", "babab", "é", "abéba", "ababababab"]
    cuts, times = Cuts(words, look_up(PIECES)), rng.random(len(words))
    expected = np.zeros(len(chances))
    for word, n, total in zip(words, times, cuts.forward(chances)[cuts.ends]):
        ways = all_cuts(word)
        assert total == pytest.approx(sum(chances[way].prod(0) for way in ways))
        for way in ways:
            np.add.at(expected, way, n * chances[way, 0].prod() / total[0])
    assert cuts.expected(chances[:, 0], times) == pytest.approx(expected)


def test_tokens_have_the_sum_of_their_words():
    chances = np.random.default_rng(5).random((len(PIECES) + 1, 2))
    a, joined, b, none, long = summed(["Abab", "abab-ba,abab", "ba", "12½", "b" * 33], look_up(PIECES), chances)
    assert joined == pytest.approx(2 * a + b) and joined[-1] == 3
    assert not none.any() and long[-1] == 2


def test_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(words) for _ in range(20)), lang) for i in range(40)
            for lang, words in (("xa", ["taba", "bata", "tata"]), ("xe", ["tebe", "bete", "tete"]))]
    labelled = spark.createDataFrame([*rows, (1, None, "xa"), (1, "tebe", None)], "n long, text string, lang string")
    texts = ["TABA, bata!", "tete_7", None, "", "12 ½ --- \n", "tata" * 100_000, "tebe " * 100_000, "語", "TABA, bata!"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    told = identify_language(docs.withColumn("Score", F.lit("gone")), labelled, read_pieces())
    assert told.columns == ["doc_id", "text", "lang", "language", "score"]
    found = [(r.language, r.score) for r in told.orderBy("doc_id").collect()]
    assert [f[0] for f in found] == ["xa", "xe", "und", "und", "und", "xa", "xe", "xa", "xa"]
    assert all(0 <= s <= 1 for _, s in found) and found[2][1] == 0 and found[0] == found[8]
    assert {r.language for r in identify_language(docs, labelled.limit(0), read_pieces()).collect()} == {"und"}
    assert identify_language(docs.limit(0), labelled, read_pieces()).count() == 0


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_held_out_accuracy(spark, request, tables):
    tables = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    told = document_languages(spark, tables)
    assert told.columns == ["doc_id", "held_out", "lang_pred", "score"] and told.count() == docs.count()
    right = told.where("held_out and lang_pred <> 'und'").join(docs.where("lang is not null"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
