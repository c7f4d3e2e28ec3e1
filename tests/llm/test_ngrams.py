"""Text probabilities against a model that is counted word by word."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import ngrams
from tests.support import data_dir


def tokens_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            self.words.update(text)
            self.pairs.update(zip([None, *text], text))
        self.before = Counter(word for _, word in self.pairs)
        self.follow = {}
        for (first, _), n in self.pairs.items():
            self.follow.setdefault(first, []).append(n)
        self.cuts = [self.discounts(x.values()) for x in (self.before, self.pairs)]

    @staticmethod
    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1])
        return [0, *(k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3))]

    def chance(self, first, word):
        cut, pair_cut = self.cuts
        kinds = len(self.pairs)
        spared = sum(cut[min(n, 3)] for n in self.before.values()) / kinds / (len(self.words) + 1)
        alone = max(self.before[word] - cut[min(self.before[word], 3)], 0) / kinds + spared
        counts = self.follow.get(first)
        if not counts:
            return alone
        n = self.pairs[first, word]
        return (max(n - pair_cut[min(n, 3)], 0) + sum(pair_cut[min(c, 3)] for c in counts) * alone) / sum(counts)


@pytest.mark.parametrize("range_bytes", [300, 1 << 24])
def test_scores_equal_a_plain_model(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(ngrams, "RANGE_BYTES", range_bytes)  # many small ranges, or one
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('WwÉ')}{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randint(0, 60)))
             for _ in range(150)] + [None, "", "\t", "w1 " * 3000, "w1 w2", "w1 w2"]
    rows = [(i if i % 7 else None, t, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    plain, model = PlainModel(map(tokens_of, texts)), ngrams.fit_pair_model(docs)
    total = sum(plain.words.values())
    assert math.isclose(sum(plain.chance("w1", w) for w in [*plain.words, "unseen"]), 1)
    others = docs.unionByName(spark.createDataFrame([(999, "unseen w1 W1 unseen", 0.0)], docs.schema))
    found = sorted((tuple(r) for r in ngrams.score_texts(others, model).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows + [(999, "unseen w1 W1 unseen", 0.0)]:
        words = tokens_of(text)
        expected.append((doc_id, len(words), sum(w in plain.words for w in words),
                         sum(math.log10((plain.words[w] + 1) / (total + len(plain.words) + 1)) for w in words),
                         sum(math.log10(plain.chance(a, b)) for a, b in zip([None, *words], words))))
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected, key=str)]
    assert np.allclose(sorted(r[3:] for r in found), sorted(r[3:] for r in expected))


def test_neighbours_make_held_out_texts_likelier(spark):
    found = ngrams.document_scores(spark, data_dir("sf0.01")).where("held_out").selectExpr(
        "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert found[0] > found[1] + 0.4


def test_a_model_of_nothing_and_texts_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    model = ngrams.fit_pair_model(none)
    assert ngrams.score_texts(none, model).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert [tuple(r) for r in ngrams.score_texts(docs, model).collect()] == [(1, 3, 0, 0.0, 0.0)]
