"""Every document operator on nulls, empty and long texts, repeated rows, ties and clashing columns."""

import os

import pytest

from pitwall.llm import (contamination, exact, languages, licenses, packing, shards, simhash, toxicity)
from pyspark.sql import functions as F

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, "
          "fingerprint string, key bigint, kept boolean, component string")
LONG = "the cat and the dog " * 20_000  # made up, like all texts here
ROWS = [(1, None), (2, ""), (3, " \n"), (4, "one two three four five"), (4, "one two three four five"),
        (4, "another text under the same id"), (None, "one two three four five"), (None, None),
        (5, LONG), (6, "12 34 !?"), (7, "ÄÖ ß é \U0001f600"), (8, "x" * 100_000)]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def model(kind):
    texts = ["the cat and the dog", "der Hund und die Katze"] * 4
    return (languages.LanguageModel.fit(texts, ["en", "de"] * 4) if kind == "languages"
            else toxicity.ToxicityModel.fit(texts, [0, 1] * 4))


def benchmark(spark):
    return spark.createDataFrame([(1, "one two three four five"), (None, "a b c"), (2, None)],
                                 "item_id bigint, text string")


# Operators that return a row for each document, then those that return some of the documents.
EACH = {
    "languages": lambda s, d: languages.identify_languages(d, model("languages")),
    "licenses": lambda s, d: licenses.license_matches(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, model("toxicity")),
    "shards": lambda s, d: shards.balanced_shards(d, F.length("text"), 3),
    "simhash": lambda s, d: simhash.near_duplicates(d),
    "exact": lambda s, d: exact.exact_duplicates(d),
}
SOME = {
    "languages": (lambda s, d: languages.with_known_language(d, model("languages")), 7),
    "simhash": (lambda s, d: simhash.without_near_duplicates(d), 7),
    "exact": (lambda s, d: exact.without_duplicates(d), 8),
    "contamination": (lambda s, d: contamination.without_contamination(d, benchmark(s)), 9),
}


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 8) for r in rows], SCHEMA)


@pytest.mark.parametrize("name", EACH)
def test_each_row_has_a_result(spark, name):
    result = EACH[name](spark, frame(spark, ROWS)).collect()
    assert len(result) == len(ROWS)
    assert sorted(str(r["doc_id"]) for r in result) == sorted(str(r[0]) for r in ROWS)
    assert EACH[name](spark, frame(spark, [])).collect() == []


@pytest.mark.parametrize("name", SOME)
def test_filters_keep_rows_unchanged(spark, name):
    operator, expected = SOME[name]
    docs = frame(spark, ROWS)
    result = operator(spark, docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert {(r["doc_id"], r["text"]) for r in rows} <= set(ROWS)
    assert len(rows) == expected
    assert operator(spark, frame(spark, [])).collect() == []


def test_packing_and_passages_of_odd_rows(spark):
    packed = packing.pack_documents(frame(spark, ROWS), VOCABULARY).groupBy("doc_id").agg(
        F.sum("length").alias("n")).collect()
    assert len(packed) == len({r[0] for r in ROWS})
    found = contamination.contaminated_passages(frame(spark, ROWS), benchmark(spark)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["4", "4", "None"]
    assert packing.pack_documents(frame(spark, []), VOCABULARY).collect() == []
    assert contamination.contaminated_passages(frame(spark, []), benchmark(spark)).collect() == []
