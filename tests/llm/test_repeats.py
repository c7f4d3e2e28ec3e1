"""Runs of repeated words against a search that tries every period."""

import random
import re

import numpy as np

from pitwall.llm import repeats


def runs_of(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(6, 4 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randint(0, rng.choice((1, 2, 3))) for _ in range(rng.choice((0, 1, 5, 30, 90)))]
    if len(words) > 10 and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(400):
        texts = [made_up_words(rng) for _ in range(rng.randint(0, 4))]
        first = np.cumsum([0, *map(len, texts)])
        found = repeats.periodic_runs(np.array(sum(texts, []), dtype=np.uint64), first)
        assert [tuple(r) for r in found.tolist()] == [(t, *r) for t, words in enumerate(texts) for r in runs_of(words)]


def test_repeats_of_odd_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "Ha ha ha ha ha ha ha", "  é é é é é é\té", "x y " * 50_000, "go " * 6, "go " * 5]
    texts += [" ".join(f"w{x}" for x in made_up_words(rng)) for _ in range(40)] + ["a b a b a b a b"] * 3
    rows = [(i if i % 9 else None, t, 1, "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int, runs string")
    got = sorted(repeats.document_repeats(docs).collect(), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 1000 else [(0, len(words), 2)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, [tuple(r) for r in runs], " ".join(w for i, w in enumerate(words) if i not in again)))
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=str) == sorted(
        expected, key=str)
    assert repeats.repeat_digests(docs).count() == len(rows)
    assert repeats.repeat_digests(docs.limit(0)).collect() == []
