"""Licence notices in documents, found through a positional index of rare words.

The index knows at which places of which template a licence word stands. Of the licence words that a
document has, those with the highest inverse document frequency are looked up: for each template that
could be in it, one more than may be out of place. Each place that they point to is compared word by
word, and the template's mandatory key phrases must stand there. A template with a gap for a name is
looked up in parts, which must follow each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import ALNUM, Words, text_blocks, word_hashes


GAP = "*"
GAP_WORDS = 32


@dataclass(frozen=True)
class Template:
    """Lower-case words of a notice. Every key phrase must stand at its place in it.

    A ``GAP`` between words stands for a name of up to ``GAP_WORDS`` words. A ``phrase`` counts by itself,
    wherever its words stand together.
    """

    label: str
    text: str
    keys: tuple[str, ...] = ()
    phrase: bool = False


# Phrases that name a licence.
PHRASES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
)
# Customary notices of common licences, labelled with their SPDX names.
NOTICES = (
    Template("Apache-2.0", "licensed under the apache license version 2 0",
             ("apache license version 2 0",)),
    Template("BSD-3-Clause", "neither the name of * nor the names of its contributors "
             "may be used to endorse or promote products", ("neither the name of", "endorse or promote")),
    Template("BSD-2-Clause", "redistribution and use in source and binary forms with or without "
             "modification are permitted provided that the following conditions are met",
             ("source and binary forms",)),
    Template("CC-BY-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("CC-BY-SA-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Template("CC-BY-NC-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Template("GPL-2.0", "licensed under the gnu general public license version 2",
             ("gnu general public license version 2",)),
    Template("GPL-3.0", "licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    *(Template(label, f"licensed under the gnu lesser general public license {version}",
               ("gnu lesser general public license", version.removeprefix("lgpl ").removeprefix("version ")))
      for label, number in (("LGPL-2.1", "2 1"), ("LGPL-3.0", "3"))
      for version in (f"version {number}", f"v{number}", f"lgpl version {number}", f"lgpl v{number}")),
    Template("MIT", "released under the mit license", ("mit license",)),
    Template("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files", ("permission is hereby granted",)),
    Template("MPL-2.0", "subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license", "2 0")),
    Template("Unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)
LEAST_SHARE = 0.8


def _ascii_lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _place(words: list[str], key: list[str]) -> int | None:
    """Where a key phrase stands among the words of a template's part."""
    return next((i for i in range(len(words) - len(key) + 1) if words[i:i + len(key)] == key), None)


class TemplateIndex:
    """Postings of all words of the templates' parts: word -> (part, place in it)."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[str, int]):
        self.templates = templates
        self.parts = [[part.split() for part in t.text.split(GAP)] for t in templates]
        self.words = [words for parts in self.parts for words in parts]
        self.hashes = [word_hashes(w) for w in self.words]
        owners = [t for t, parts in zip(templates, self.parts) for _ in parts]
        self.least = [1 if t.phrase else LEAST_SHARE for t in owners]
        self.keys_at = [[(at, at + len(key)) for key in map(str.split, t.keys)
                         if (at := _place(words, key)) is not None] for t, words in zip(owners, self.words)]
        # Licence words, the rarest of the corpus first.
        self.vocabulary = sorted({w for words in self.words for w in words}, key=lambda w: (frequency.get(w, 0), w))
        keys = word_hashes(self.vocabulary)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.own = [np.array(sorted({self.vocabulary.index(w) for w in words})) for words in self.words]
        self.places = [{r: np.flatnonzero([w == self.vocabulary[r] for w in words]) for r in own}
                       for words, own in zip(self.words, self.own)]
        # Words of a part that a match may have elsewhere or not at all.
        self.spare = [0 if (0, len(words)) in keys_at else int(len(words) * (1 - least) + 1e-9)
                      for words, keys_at, least in zip(self.words, self.keys_at, self.least)]

    def _chosen(self, words: Words, hashes: np.ndarray):
        """For each part: the texts that could hold it, and which of its words to look up in each.

        Also the licence words of all texts: their places and ranks by rarity.
        """
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[place] == hashes)
        rank = self.rank[place[at]]
        text = np.searchsorted(words.first, at, side="right") - 1
        has = np.zeros((len(words.counts), len(self.keys)), dtype=bool)
        has[text, rank] = True
        chosen = []
        for own, spare in zip(self.own, self.spare):
            texts = np.flatnonzero(has[:, own].sum(axis=1) >= len(own) - spare)
            held = has[np.ix_(texts, own)]
            chosen.append((texts, held & (held.cumsum(axis=1) <= spare + 1)))
        return at, rank, text, chosen

    def looked_up(self, texts: pa.Array) -> list[set[str]]:
        """The words by which each text is looked up."""
        words = Words(texts, ALNUM)
        found = [set() for _ in range(len(texts))]
        for own, (held_by, chosen) in zip(self.own, self._chosen(words, words.hashes())[3]):
            for t, row in zip(held_by, chosen):
                found[t] |= {self.vocabulary[r] for r in own[row]}
        return found

    def search(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[tuple]]:
        """The words, and (text, template, first word, share of equal words) of every match."""
        words = Words(texts, ALNUM)
        hashes = words.hashes()
        at, rank, text, chosen = self._chosen(words, hashes)
        starts = []
        for own, places, (held_by, picked) in zip(self.own, self.places, chosen):
            found = [np.zeros((0, 2), dtype=np.int64)]
            if len(held_by):
                inside = np.isin(text, held_by)
                row = np.searchsorted(held_by, text[inside])
                for column, r in enumerate(own):
                    mine = (rank[inside] == r) & picked[row, column]
                    found += [np.column_stack((text[inside][mine], at[inside][mine] - place)) for place in places[r]]
            starts.append(np.unique(np.concatenate(found), axis=0))
        matches, p = [], 0
        for t, parts in enumerate(self.parts):
            text, start, equal = self._part(p, starts[p], words, hashes)
            end = start + len(parts[0])
            for q in range(p + 1, p + len(parts)):
                next_text, next_start, next_equal = self._part(q, starts[q], words, hashes)
                if not len(next_start):
                    text = text[:0]
                    break
                # The nearest match of the next part behind each one so far.
                after = np.searchsorted(next_start, end)
                near = np.minimum(after, len(next_start) - 1)
                good = ((after < len(next_start)) & (next_text[near] == text)
                        & (next_start[near] - end <= GAP_WORDS))
                text, start, near = text[good], start[good], near[good]
                equal = equal[good] + next_equal[near]
                end = next_start[near] + len(self.words[q])
            p += len(parts)
            length = sum(map(len, parts))
            matches += [(int(d), t, max(0, int(s - words.first[d])), float(x / length))
                        for d, s, x in zip(text, start, equal)]
        return words, words.counts, sorted(matches)

    def _part(self, p: int, starts: np.ndarray, words: Words, hashes: np.ndarray):
        """(text, first word, number of equal words) where a part of a template matches, in order."""
        text, start = starts.T
        length = len(self.hashes[p])
        there = start[:, None] + np.arange(length)
        inside = (there >= words.first[text][:, None]) & (there < words.first[text + 1][:, None])
        same = inside & (hashes[np.where(inside, there, 0)] == self.hashes[p])
        equal = same.sum(axis=1)
        good = equal / length >= self.least[p]
        for begin, end in self.keys_at[p]:
            good &= same[:, begin:end].all(axis=1)
        order = np.argsort(start[good], kind="stable")
        return text[good][order], start[good][order], equal[good][order]


def word_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a small vocabulary stands."""
    hashes = word_hashes(vocabulary)
    order = np.argsort(hashes)
    keys = hashes[order]

    def count(batches):
        for batch in batches:
            held = np.zeros(len(keys), dtype=np.int64)
            for part in text_blocks(batch, "text"):
                words = Words(_ascii_lower(part["text"]), ALNUM)
                own = words.hashes()
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                known = keys[place] == own
                pairs = np.unique(words.owner()[known] * len(keys) + place[known])
                held += np.bincount(pairs % len(keys), minlength=len(keys))
            yield pa.record_batch({"word": pa.array(order), "documents": pa.array(held)})

    counts = (docs.select("text").mapInArrow(count, "word bigint, documents bigint")
              .groupBy("word").agg(F.sum("documents").alias("documents")))
    return {vocabulary[r["word"]]: r["documents"] for r in counts.collect()}  # one row per word


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """(doc_id, n_words, matches) of each document.

    ``matches`` lists label, phrase (whether a plain phrase matched), word (where it starts, from 0)
    and share (of the template's words in place). Letters A to Z count in lower case. A null or empty
    text has no words and no matches; repeated rows are returned as often as they occur, other
    columns are ignored, and an empty table gives no rows.
    """
    vocabulary = sorted({w for t in templates for w in t.text.replace(GAP, " ").split()})
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary))
    kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()),
                      ("share", pa.float64())])

    def scan(batches):
        for batch in batches:
            for part in text_blocks(batch, "text"):
                _, counts, found = index.search(_ascii_lower(part["text"]))
                offsets = np.searchsorted([m[0] for m in found], np.arange(part.num_rows + 1))
                rows = [{"label": templates[t].label, "phrase": templates[t].phrase, "word": w,
                         "share": x} for _, t, w, x in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows, kind))],
                    ["doc_id", "n_words", "matches"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, n_words bigint, "
              "matches array<struct<label:string,phrase:boolean,word:bigint,share:double>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with their labels."""
    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    base = F.filter("matches", lambda m: m["phrase"])
    places = F.transform(base, lambda m: m["word"])
    return (license_matches(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
                    F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                    labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])),
                               F.lit(0.0)).alias("score")))
