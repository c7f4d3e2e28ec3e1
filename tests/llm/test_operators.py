"""The operators against brute force, exact round trips and held-out accuracy on small tables."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import (contamination, exact, fixity, languages, licenses, packing, perspectives, shards,
                         simhash, toxicity)
from tests.support import data_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def test_forward_backward_equals_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    lengths = np.array([4, 0, 3])
    got, moved = languages.marginals(scores, moves, lengths, pairs=True)
    expected, expected_moves, begin = np.zeros((7, 3)), np.zeros((3, 3)), 0
    for n in lengths[lengths > 0]:
        weight = {p: np.exp(sum(scores[begin + t, y] for t, y in enumerate(p))
                            + sum(moves[a, b] for a, b in zip(p, p[1:])))
                  for p in itertools.product(range(3), repeat=int(n))}
        total = sum(weight.values())
        for path, w in weight.items():
            for t, y in enumerate(path):
                expected[begin + t, y] += w / total
            for a, b in zip(path, path[1:]):
                expected_moves[a, b] += w / total
        begin += n
    assert np.allclose(got, expected) and np.allclose(moved, expected_moves)


def test_languages_of_held_out_documents(spark, docs):
    result = languages.document_languages(spark, data_dir("sf0.01")).join(
        docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, n = result.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n > 0.95


def test_texts_with_letters_stay_whether_or_not_languages_are_labelled(spark):
    texts = [("en", "the cat and the dog"), ("de", "der Hund und die Katze")] * 4  # made up
    rows = [(i, t, y) for i, (y, t) in enumerate(texts)] + [(8, "die Katze und der Hund", None), (9, "12 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    for frame, expected in ((docs, [y for y, _ in texts] + ["de"]),
                            (docs.withColumn("lang", F.lit(None).cast("string")), [None] * 9)):
        kept = languages.with_known_language(frame, languages.fit_language_model(frame)).collect()
        assert [r["lang"] for r in sorted(kept)] == expected


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    result = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    right, toxic, found, n = result.agg(
        F.count_if(F.col("toxic") == F.col("predicted")), F.sum("toxic"),
        F.sum(F.col("toxic") * F.col("predicted")), F.count("*")).first()
    assert n > 500 and right / n > 0.97 and found / toxic > 0.85


def test_label_model_trusts_accurate_voters():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.4
    rates = [(0.9, 0.02), (0.8, 0.05), (0.7, 0.05), (0.5, 0.5)]
    votes = np.column_stack([rng.random(4000) < np.where(truth, a, b) for a, b in rates]).astype(float)
    guess = np.where(rng.random(4000) < 0.2, ~truth, truth)
    assert ((toxicity.label_model(votes, guess) > 0.5) == truth).mean() > 0.95


def test_license_phrases_equal_a_plain_search(spark, docs, texts):
    got = {r["doc_id"]: r for r in licenses.document_licenses(spark, data_dir("sf0.01")).collect()}
    assert sum(r["n_base"] for r in got.values()) > 10
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        places = [(i, t.label) for t in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(t.text.split())] == t.text.encode().split()]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)


def test_license_notices_need_their_key_phrases(spark):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."),
            (2, "Licensed under CC BY-NC 4.0, cc by"), (3, "Licensed beneath the Apache License, Version 2.0"),
            (4, "Licensed under the Apache Foundation License, Version 2.0"), (5, "gnu general public")]
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in licenses.license_matches(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: {"gpl", "GPL-3.0"}, 2: {"cc-by", "CC-BY-NC-4.0"}, 3: {"apache", "Apache-2.0"},
                     4: set(), 5: set()}


def test_license_notices_with_names_and_versions(spark):
    bsd = "Neither the name of {} nor the names of its contributors may be used to endorse or promote products"
    lesser = "Licensed under the GNU Lesser General Public License"
    mozilla = "This file is subject to the terms of the Mozilla Public License,"
    expected = [(bsd.format("Google Inc."), {"BSD-3-Clause"}), (bsd.format("the copyright holder"), {"BSD-3-Clause"}),
                (bsd.format("the University of Upper Lower Town, its schools"), {"BSD-3-Clause"}),
                (bsd.format("word " * 40), set()), ("Neither the name of Ann", set()),
                (f"{lesser} version 2.1", {"LGPL-2.1"}), (f"{lesser}, version 3", {"LGPL-3.0"}),
                (f"{lesser} v3 or later", {"LGPL-3.0"}), (f"{lesser} (LGPL), version 3.", {"LGPL-3.0"}),
                (f"{lesser} v2.1", {"LGPL-2.1"}), (f"{mozilla} v. 2.0.", {"MPL-2.0"}),
                (f"{mozilla} version 2.0.", {"MPL-2.0"}), (f"{mozilla} v. 1.1.", set())]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(expected)], "doc_id int, text string")
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in licenses.license_matches(docs).collect()}
    assert found == {i: labels for i, (_, labels) in enumerate(expected)}


def test_packed_pieces_restore_every_document(docs, texts):
    pieces = packing.pack_documents(docs, VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p["doc_id"], []).append((p["start"], p["ids"], p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, text in texts.items():
        own = sorted(documents[doc_id])
        ids = np.frombuffer(b"".join(x for _, x, _ in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert {n for _, _, n in own} == {len(ids)}
    used = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
        used += at
    assert used / (len(sequences) * 2048) > 0.97


def test_tokenizer_cache_gives_the_same_ids():
    odd = ["", "  ", "It's WE'LL don't'll ''s 'S 12²3 ½", "<|endoftext|> x", "a\x1cb", "İstanbul ΣΑΣ",
           "x́ É", "!!'s ?'ll", "é’s “q”\xa0z", " a\x85b", "ǅ ﬁ 中文字"]
    plain = Tokenizer.from_file(VOCABULARY)
    cached = packing.CachedTokenizer(open(VOCABULARY, encoding="utf-8").read())
    for text in odd * 2:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(
            text, add_special_tokens=False).ids


def test_packer_keeps_all_three_limits():
    rng = random.Random(5)
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=50, padding=0)
    packer, sizes = packing.Packer(limits, 0, pool=32), {}
    for key in range(300):
        n = rng.randint(1, 180)
        sizes[key] = n, rng.randint(0, n)
        packer.add(key, np.arange(n, dtype="<u4"), sizes[key][1])
    held = {}
    for key, start, ids, total, sequence, offset in packer.finished() + packer.close():
        n = len(ids) // 4
        held.setdefault(sequence, []).append((n, max(0, start + n - max(start, sizes[key][1]))))
        sizes[key] = (sizes[key][0] - n, sizes[key][1])
    assert all(left == 0 for left, _ in sizes.values())
    for parts in held.values():
        assert sum(n for n, _ in parts) <= 100 and len(parts) <= 4 and sum(x for _, x in parts) <= 50


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [(f"a{i % 3}", i * 10_000, i, f"record {i}") for i in range(300)]  # made-up records
    columns = "archive string, offset bigint, record_id bigint, payload string"
    ours = spark.createDataFrame(rows + [(None, None, None, None)], columns)
    theirs = [(a, o, r, "damaged" if r == 17 else p) for a, o, r, p in rows if r != 200]
    theirs = spark.createDataFrame(theirs + [("a1", 5, 999, "new"), rows[30], (None, None, None, None)],
                                   columns)
    found = {(r["record_id"], r["status"]) for r in fixity.audit_replicas(ours, theirs).collect()}
    assert found == {(17, "changed"), (200, "missing"), (999, "extra"), (30, "changed")}
    assert fixity.audit_replicas(ours, ours).count() == 0
    assert fixity.audit_replicas(ours.limit(0), ours.limit(0)).count() == 0
    assert fixity.audit_replicas(ours, ours.limit(0)).count() == ours.count()


def test_fixity_audit_of_many_records_without_an_offset(spark):
    rows = [("a", None, i, f"record {i}") for i in range(2000)]  # made-up records
    columns = "archive string, offset bigint, record_id bigint, payload string"
    theirs = [(a, o, r, "damaged" if r == 17 else p) for a, o, r, p in rows]
    found = fixity.audit_replicas(*(spark.createDataFrame(x, columns) for x in (rows, theirs))).collect()
    assert [(r["record_id"], r["status"]) for r in found] == [(17, "changed")]


def test_shards_are_contiguous_balanced_and_gapless(spark, texts):
    rows = shards.document_shards(spark, data_dir("sf0.01")).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(t.encode()) + 1 for k, t in texts.items()}
    held = {}
    for r in rows:
        held.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert sorted(held) == list(range(16))
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in held.values())


def test_every_speaker_becomes_the_assistant_once(spark):
    # A made-up conversation of three people.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|> all"), (1, 2, "Bo", None),
             (1, 70, "Cy", "Hello"), (1, 3, "Ann", "Bye"), (1, 3, "Ann", "Bye"), (1, None, "Bo", "late"),
             (2, 0, "system", "alone"), (None, 0, "Ann", "no id"), (3, 0, None, "who?"), (3, 1, "Bo", "me")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = perspectives.rotate_perspectives(frame).collect()
    assert {(r["conv_id"], r["perspective"]) for r in rows} == {
        (1, "Ann"), (1, "Bo"), (1, "Cy"), (None, "Ann"), (3, "Bo")}
    for r in rows:
        own = [m["content"] + "<|im_end|>" for m in r["messages"] if m["trained"]]
        assert [r["text"][s["start"]:s["end"]] for s in r["trained_spans"]] == own
        assert all((m["role"] == "assistant") == m["trained"] for m in r["messages"])
    ann = next(r for r in rows if (r["conv_id"], r["perspective"], r["part"]) == (1, "Ann", 0))
    assert [(m["role"], m["name"]) for m in ann["messages"]] == [
        ("system", None), ("assistant", None), ("user", "Bo"), ("assistant", None)]
    assert perspectives.rotate_perspectives(frame.limit(0)).count() == 0


def test_a_dialogue_with_repeated_turn_numbers_comes_in_bounded_pieces(spark):
    # Made-up turns: many different texts under the same few numbers, or under none.
    for conversation in (1, None):
        turns = [(conversation, (None, 0, 1)[i % 3], ("Ann", "Bo")[i % 2], f"text {i:03}") for i in range(300)]
        frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
        rows = perspectives.rotate_perspectives(frame, turns_per_part=16).collect()
        assert max(len(r["messages"]) for r in rows) == 16
        expected = [t[3] for t in sorted(turns, key=lambda t: (-1 if t[1] is None else t[1], *t[2:]))]
        for speaker in ("Ann", "Bo"):
            own = sorted((r for r in rows if r["perspective"] == speaker), key=lambda r: (r["part"], r["piece"]))
            assert [m["content"] for r in own for m in r["messages"]] == expected


def test_fingerprint_equals_its_definition(texts):
    for text in [*list(texts.values())[:40], "", "One", "A b\tC", "É x y z É"]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(11)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2)
    for _ in range(3):  # chains of copies with up to five bits changed
        bits = rng.integers(0, 64, (len(prints), 5)).astype(np.uint64)
        used = np.arange(5) < rng.integers(0, 6, (len(prints), 1))
        prints = np.concatenate((prints, prints ^ np.bitwise_xor.reduce(
            np.where(used, np.uint64(1) << bits, np.uint64(0)), axis=1)))
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints) <= simhash.MAX_DISTANCE
    root = np.arange(len(prints))
    while True:
        least = np.where(near, root, len(prints)).min(axis=1)
        if (least == root).all():
            break
        root = least
    monkeypatch.setattr(simhash, "CELL_PRINTS", 40)
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", 25)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 64)
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint bigint")
    got = np.arange(len(prints))
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    for r in simhash.fingerprint_links(frame).collect():
        simhash._merge(got, np.array([place[r["src"]]]), np.array([place[r["dst"]]]))
    assert (got == root).all()


def test_near_copies_share_the_smallest_id(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, base), (4, base + " end"), (7, base.upper()), (2, "quite another text of a few words")]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 2: 2}


def test_passages_are_found_despite_substitutions(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    item = [rng.choice(words) for _ in range(40)]
    changed = [x if i % 6 else "other" for i, x in enumerate(item)]
    clean = [rng.choice(words) for _ in range(400)]
    rows = [(1, " ".join(clean[:50] + changed + clean[50:])), (2, " ".join(clean)),
            (3, " ".join(clean[:9] + item[5:20]).upper()), (4, " ".join(item[:8] + clean))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    tests = spark.createDataFrame([("a", " ".join(item)), ("b", "too short")], "item_id string, text string")
    found = contamination.contaminated_passages(docs, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, "a"), (3, "a")}
    assert next(r for r in found if r["doc_id"] == 3)["word"] == 9


def test_every_pattern_of_a_fifth_of_the_words_is_found():
    for length in range(4, 17):
        item = [f"w{i}" for i in range(length)]
        window = min(length, contamination.WINDOW_WORDS)
        texts = [" ".join("other" if i in changed else x for i, x in enumerate(item))
                 for changed in itertools.combinations(range(window), window // 5)]
        found = contamination.TestSet.build([0], [" ".join(item)]).search(pa.array(texts))
        assert sorted(found["text"]) == (list(range(len(texts))) if length >= 5 else [])


def test_a_passage_that_many_texts_and_items_share_is_compared_in_portions(monkeypatch):
    shared = " ".join(f"s{i}" for i in range(20))
    tests = contamination.TestSet.build(range(30), [f"{shared} item {i}" for i in range(30)])
    texts = pa.array([f"start {i} {shared} {shared}" for i in range(20)] + ["nothing of that at all here"])
    whole = tests.search(texts)
    assert sorted(zip(whole["text"], whole["item"])) == [(t, i) for t in range(20) for i in range(30)]
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", 7)
    parts = tests.search(texts)
    assert all(np.array_equal(whole[k], parts[k]) for k in whole)


def test_a_large_test_set_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 40)
    items = [(i, " ".join(f"i{i}w{j}" for j in range(16))) for i in range(6)]
    tests = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame(items[:4] + [(9, "nothing of that")], "doc_id int, text string")
    found = contamination.contaminated_passages(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(4)]
    assert [r["doc_id"] for r in contamination.without_contamination(docs, tests).collect()] == [9]


def test_blocks_of_a_test_set_are_released_and_hold_no_repeated_items(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 200)
    held, most, built = set(), [], []
    context, build = type(spark.sparkContext), contamination.TestSet.build
    broadcast = context.broadcast

    def counted(self, value):
        shared = broadcast(self, value)
        destroy = shared.destroy
        shared.destroy = lambda *a: (held.discard(id(shared)), destroy(*a))
        held.add(id(shared))
        most.append(len(held))
        return shared

    monkeypatch.setattr(context, "broadcast", counted)
    monkeypatch.setattr(contamination.TestSet, "build",
                        lambda items, texts: built.append(len(texts)) or build(items, texts))
    items = [(i, " ".join(f"i{i}w{j}" for j in range(16))) for i in range(6)]
    tests = spark.createDataFrame(items + items[:1] * 20, "item_id int, text string")
    docs = spark.createDataFrame(items[:2] + [(9, "nothing of that")], "doc_id int, text string")
    found = contamination.contaminated_passages(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0)] * 21 + [(1, 1)]
    assert len(built) > 1 and sum(built) == 6 and max(most) == 1
    held.clear()
    assert [r["doc_id"] for r in contamination.without_contamination(docs, tests).collect()] == [9]
    assert max(most) == 1


def test_exact_duplicates_equal_grouping_by_text(docs, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    for r in exact.exact_duplicates(docs).collect():
        own = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"]) == (max(own), len(own))
        assert r["kept"] == (r["doc_id"] == max(own))
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_directory_splits_only_overfull_buckets(spark):
    keys = [i << 40 for i in range(100)] + [(1 << 62) + 5, -7]  # most keys share their leading bits
    depth, directory = exact.bucket_directory(
        spark.createDataFrame([(k,) for k in keys], "key bigint"), bucket_keys=10)
    slots = {r["slot"]: r["bucket"] for r in directory.collect()}
    held = {}
    for key in keys:
        held.setdefault(slots[(key % (1 << 64)) >> (64 - depth)], set()).add(key)
    assert max(map(len, held.values())) <= 10
    assert min(b["depth"] for b in held) <= 2 < depth


def test_word_hashes_depend_on_the_word_alone():
    from pitwall.llm.words import ALNUM, Words, word_hashes

    words = Words(pa.array(["ab cd", "", "cd", "x-ab"]), ALNUM)
    assert words.counts.tolist() == [2, 0, 1, 2]
    assert words.hashes().tolist() == word_hashes(["ab", "cd", "cd", "x", "ab"]).tolist()


def test_random_characters_get_the_tokenizers_ids():
    rng = random.Random(8)
    letters = "aZİıſßΣςÅéﬁǅ'’s1²½ \n!¡中̱̣́̇ͅẛK\U0001f600"  # marks that change places
    plain = Tokenizer.from_file(VOCABULARY)
    cached = packing.CachedTokenizer(open(VOCABULARY, encoding="utf-8").read())
    for text in ["İ̱"] + ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(20_000)]:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(
            text, add_special_tokens=False).ids, ascii(text)


def test_tiny_documents_fill_their_sequences(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(
        F.lit("a "), (F.col("id") % 6).cast("int")).alias("text")).coalesce(1)
    sequences = packing.packed_digests(docs, VOCABULARY).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    held, count, most = sequences.agg(F.sum("n"), F.count("*"), F.max("n")).first()
    assert most <= 2048 and held / (count * 2048) > 0.95


def test_stretches_show_where_a_text_changes_languages(spark, docs):
    model = languages.fit_language_model(docs)
    parts = {r["lang"]: " ".join(re.findall(r"[^\W\d_]+", r["text"])[:60]) for r in docs.where(
        "lang in ('en', 'de') and length(text) > 3000").collect()}
    mixed = spark.createDataFrame([(1, f"{parts['en']}. {parts['de']}"), (2, "12"), (3, None)], "doc_id int, text string")
    found = {r["doc_id"]: r["stretches"] for r in languages.identify_languages(mixed, model).collect()}
    assert found[2] == found[3] == []
    assert found[1][0]["start"] == 0 and found[1][-1]["end"] == 120
    assert all(a["end"] == b["start"] for a, b in zip(found[1], found[1][1:]))
    named = [s["language"] for s in found[1] for _ in range(s["start"], s["end"])]
    assert sum(x == y for x, y in zip(named, ["en"] * 60 + ["de"] * 60)) >= 108


def test_the_language_stage_asks_the_model_about_every_text(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 4  # made up
    model = languages.LanguageModel.fit(*map(list, zip(*texts)))
    rows = [(i, t, "zz") for i, (t, _) in enumerate(texts)] + [(8, "12", "en"), (9, None, "en")]
    kept = languages.with_known_language(
        spark.createDataFrame(rows, "doc_id int, text string, lang string"), model).collect()
    assert [(r["doc_id"], r["lang"]) for r in sorted(kept)] == [(i, y) for i, (_, y) in enumerate(texts)]


def test_linking_holds_one_block_of_fingerprints_at_a_time(monkeypatch):
    rng = np.random.default_rng(4)
    sizes, held, link = rng.integers(1, 60, 40), [], simhash.link_prints
    monkeypatch.setattr(simhash, "link_prints", lambda p, *a: held.append(len(p)) or link(p, *a))
    prints = np.arange(sizes.sum(), dtype=np.int64) * 977
    table = pa.table({"segment": np.repeat(np.arange(40) // 14, sizes), "cell": np.repeat(np.arange(40), sizes),
                      "one": np.zeros(sizes.sum(), np.int64), "two": np.zeros(sizes.sum(), np.int64),
                      "fingerprint": prints})
    assert len(list(simhash._links(iter(table.to_batches(max_chunksize=50))))) == 40
    assert held == sizes.tolist()


def test_a_texts_own_rarest_licence_words_are_looked_up():
    notice = "redistribution and use in source and binary forms with or without modification are permitted " \
             "provided that the following conditions are met"
    frequency = {w: 100 - i for i, w in enumerate(dict.fromkeys(notice.split()))}  # later words are rarer
    templates = (licenses.Template("notice", notice, ("binary forms",)), licenses.Template("x", "other words", phrase=True))
    index = licenses.TemplateIndex(templates, frequency)
    changed = notice.replace("met", "kept").replace("conditions", "rules")  # without its two rarest words
    texts = [f"start {notice} end", f"a b c {changed}", "source and binary forms", "met conditions following " + changed,
             notice.partition(" ")[2]]  # the last one lacks its first word
    looked_up = index.looked_up(pa.array(texts))
    assert looked_up[0] == {"met", "conditions", "following", "the", "that"}
    assert looked_up[1] == {"following", "the", "that", "provided", "permitted"}
    assert looked_up[2] == set() and "met" in looked_up[3]
    assert [(text, word) for text, _, word, _ in index.search(pa.array(texts))[2]] == [(0, 1), (1, 3), (3, 3), (4, 0)]
