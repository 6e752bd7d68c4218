"""Encoding against the SentencePiece library, and the best path against all paths.  Texts are made up for the tests."""
import os
import random

import numpy as np
import pytest
import sentencepiece

from boardkiln.llm import pieces
from boardkiln.llm.pieces import SHARED, UNIT, Vocabulary, _neighbours, cut_units, decoder, encode, frequent_words, open_places
from boardkiln.llm.tables import stage

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [0, 40])
def test_same_ids_as_the_library(spark, frequent):
    rng = random.Random(5)
    bits = ["the", "The", "ing", "er", " ", "  ", "é", "ß", "\n", "\t", "日本語", "🙂", "x", "1", "99", "...", "==", "\x00", "ver",
            " and", " of", "internationalization", "\x01", "end.\nNew", "a,b", "​"]
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 5, 60]))) for _ in range(300)]
    texts += ["", None, " ", "a" * 3000, "日" * 700, "   lead and trail   ", "same", "same", "=" * 77]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as word", "2 as piece")
    docs = docs.union(docs.where("doc_id = 3"))
    vocabulary, model = Vocabulary.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = encode(docs, vocabulary, frequent).withColumn("back", decoder(vocabulary)("ids")).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.ids == model.encode(r.text or "")
        assert r.back == (r.text or "")
    assert encode(docs.limit(0), vocabulary).count() == 0


def test_best_path_by_scores(spark):
    pieces = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.9, "aba": -4.4, "bab": -6.0, " ": -1.0, " a": -2.5}
    vocabulary = Vocabulary([None, *pieces], [0.0, *pieces.values()], [0] * 256, 0)

    def best(word):
        paths = {0: (0.0, ())}
        for b in range(1, len(word) + 1):
            paths[b] = max((paths[a][0] + pieces[word[a:b]], (*paths[a][1], word[a:b]))
                           for a in range(b) if a in paths and word[a:b] in pieces)
        return paths[len(word)][0]

    words = sorted({" " + "".join(random.Random(i).choices("ab", k=1 + i % 9)) for i in range(40)} | {" a?"})
    units = spark.createDataFrame([(i, x) for i, x in enumerate(words)], "id int, unit string")
    for r in cut_units(units, ["id"], vocabulary, "viterbi").collect():
        places = [i for i, c in enumerate(r.cuts) if c == ord("1")]
        found = [r.unit[a:b] for a, b in zip(places, places[1:])]
        assert "".join(found) == r.unit
        if "?" in r.unit:
            assert found == [" a", "?"]
        else:
            assert sum(pieces[p] for p in found) == pytest.approx(best(r.unit))


def test_long_texts_without_spaces(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(letters, k=4000)) for letters in ("日本語中文字漢的一是不了人我在有他这", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/")]
    docs = spark.createDataFrame([(i, f"{t} and {t} end") for i, t in enumerate(texts * 2)], "doc_id long, text string")
    vocabulary, model = Vocabulary.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert 0 < max(len(r.word.encode()) for r in frequent_words(docs, vocabulary).collect()) <= SHARED
    for t in texts:
        word = t.encode()
        places = open_places(np.frombuffer(word, np.uint8), _neighbours(vocabulary))
        assert max(np.diff([0, *places, len(word)])) < 3 * 3 * UNIT
    for r in encode(docs, vocabulary).collect():
        assert r.ids == model.encode(r.text)


def test_rare_words_are_shuffled_once_and_not_written(spark, monkeypatch):
    rng, letters = random.Random(3), []
    texts = [" ".join("".join(rng.choices("aeioulnrst", k=12)) for _ in range(50)) for _ in range(40)]

    def counted_stage(df, name):
        table = stage(df, name)
        letters.extend(len(x) for row in table.collect() for x in row if isinstance(x, str))
        return table

    monkeypatch.setattr(pieces, "stage", counted_stage)
    encoded = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Vocabulary.load(MODEL))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert all(r.ids == model.encode(r.text) for r in encoded.collect())
    assert sum(letters) < sum(map(len, texts)) / 10
    assert "ReusedExchange [_key" in encoded._jdf.queryExecution().executedPlan().toString()
