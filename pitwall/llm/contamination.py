"""Benchmark passages inside documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them, so a hit survives
substitutions there. The hashes of a test set's seeds are joined with those of every document, and
the words around each hit are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import ALNUM, Words, mixed, text_blocks
from pitwall.session import checkpoint_root

# Wherever a fifth of a window's words differ, one of these masks still fits between them.
MASKS = ("11111", "1101011", "11010011", "101001011", "111011")
SHORT_MASKS = ("1111", "10111", "11011", "11101")  # for items of LEAST_WORDS to SHORT_WORDS words
LEAST_WORDS, SHORT_WORDS = 5, 6
WINDOW_WORDS = 15
LEAST_SHARE = 0.8
BLOCK_CHARS = 16_000_000  # of the test set that one pass over the documents searches for
HITS_AT_ONCE = 50_000
_ODD = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(len(MASKS[0]))]


def _read(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(pc.fill_null(texts, "")), ALNUM)


def _seeds(words: Words, hashes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all places where ``mask`` fits into one text, and their hashes."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    places = np.flatnonzero(room >= len(mask))
    if not len(places):
        return places, np.zeros(0, np.uint64)
    kept = [i for i, c in enumerate(mask) if c == "1"]
    total = sum(hashes[i:len(hashes) - len(mask) + 1 + i] * odd for i, odd in zip(kept, _ODD))
    return places, mixed(total)[places]


@dataclass
class TestSet:
    """Seeds and words of test items. ``item`` holds the item of each word's text."""

    item: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by mask: filter, hashes, places

    @classmethod
    def build(cls, items: list, texts: list[str]) -> TestSet:
        words = _read(pa.array(texts, pa.string()))
        hashes, seeds = words.hashes(), []
        lengths = np.repeat(words.counts, words.counts)
        short = (lengths >= LEAST_WORDS) & (lengths <= SHORT_WORDS)
        for mask in MASKS + SHORT_MASKS:
            places, values = _seeds(words, hashes, mask)
            if mask in SHORT_MASKS:
                places, values = places[short[places]], values[short[places]]
            order = np.argsort(values, kind="stable")
            bits = np.zeros(1 << 20, dtype=bool)
            bits[values >> np.uint64(44)] = True
            seeds.append((bits, values[order], places[order]))
        return cls(np.array(items), words.first, hashes, seeds)

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The best window of each (text, item) that overlaps enough: text, item, word, share."""
        words = _read(texts)
        hashes = words.hashes()
        best = (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)
        for hits in self._hits(words, hashes):
            found = self._verify(words, hashes, hits)
            text, item, word, share = (np.concatenate(x) for x in zip(best, found))
            order = np.lexsort((word, -share, item, text))
            text, item, word, share = (x[order] for x in (text, item, word, share))
            first = np.ones(len(text), dtype=bool)
            first[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
            best = text[first], item[first], word[first], share[first]
        return dict(zip(("text", "item", "word", "share"), best))

    def _hits(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """(word of the texts, word of the items) where equal seeds start.

        A passage that many texts and items share has very many hits, so they come in portions.
        """
        for mask, (bits, values, places) in zip(MASKS + SHORT_MASKS, self.seeds):
            if not len(values):
                continue
            at, seeds = _seeds(words, hashes, mask)
            maybe = bits[seeds >> np.uint64(44)]
            at, seeds = at[maybe], seeds[maybe]
            low, high = (np.searchsorted(values, seeds, side=s) for s in ("left", "right"))
            at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
            total, begin = np.cumsum(counts), 0
            while begin < len(at):
                before = total[begin] - counts[begin]
                end = max(begin + 1, int(np.searchsorted(total, before + HITS_AT_ONCE, side="right")))
                n = counts[begin:end]
                hit = np.arange(n.sum()) + np.repeat(low[begin:end] - np.cumsum(n) + n, n)
                yield np.column_stack((np.repeat(at[begin:end], n), places[hit]))
                begin = end

    def _verify(self, words: Words, hashes: np.ndarray, hits: np.ndarray):
        """Compare the words around each hit; keep windows with enough equal words."""
        at, place = hits.T
        text = np.searchsorted(words.first, at, side="right") - 1
        item = np.searchsorted(self.first, place, side="right") - 1
        length = self.first[item + 1] - self.first[item]
        window = np.minimum(length, WINDOW_WORDS)
        around = np.arange(-WINDOW_WORDS, WINDOW_WORDS + max(map(len, MASKS)))
        there, here = place[:, None] + around, at[:, None] + around
        inside = ((there >= self.first[item][:, None]) & (there < self.first[item + 1][:, None])
                  & (here >= words.first[text][:, None]) & (here < words.first[text + 1][:, None]))
        same = inside & (self.hashes[np.where(inside, there, 0)] == hashes[np.where(inside, here, 0)])
        sums = np.pad(np.cumsum(same, axis=1), ((0, 0), (1, 0)))
        starts = np.arange(len(around))[None, :]
        ends = np.minimum(starts + window[:, None], len(around))
        equal = np.take_along_axis(sums, ends, axis=1) - sums[:, :-1]
        best = equal.argmax(axis=1)
        share = np.take_along_axis(equal, best[:, None], axis=1)[:, 0] / window
        good = share >= LEAST_SHARE
        word = (at - words.first[text] + around[0] + best)[good]
        return text[good], item[good], np.maximum(word, 0), share[good]


def _test_sets(benchmark: DataFrame):
    """The test set in blocks of about ``BLOCK_CHARS``, each built when the one before is done with.

    Yields the items' names, how often each was delivered, the block and whether it is the last.
    """
    items = (benchmark.select("item_id", "text").where("text is not null")
             .groupBy("item_id", "text").agg(F.count("*").alias("times")))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ([r["item_id"] for r in rows], np.array([r["times"] for r in rows], np.int64),
               TestSet.build(range(len(rows)), [r["text"] for r in rows]), block == blocks - 1)


def _finished(part: DataFrame, shared) -> DataFrame:
    """Store what one block gives and release the block."""
    checkpoint_root(part.sparkSession)
    part = part.checkpoint(eager=True)
    shared.destroy()
    return part


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, word, share) of each test item that a document repeats.

    A document repeats an item if, in some window of ``WINDOW_WORDS`` words (or the whole of a
    shorter item), at least ``LEAST_SHARE`` of the words stand at the same places. ``word`` is where
    the best window starts in the document. Case and punctuation don't count. Items under five words
    are too short to identify a source and are never found. Null and empty texts repeat nothing,
    repeated rows are reported each, other columns are ignored, and empty tables give no rows.
    """
    spark, found = docs.sparkSession, None
    key = docs.schema["doc_id"].dataType.simpleString()
    item_key = benchmark.schema["item_id"].dataType.simpleString()
    for names, times, block, last in _test_sets(benchmark):
        shared = spark.sparkContext.broadcast((names, times, block))

        def search(batches, shared=shared):
            names, times, tests = shared.value
            for batch in batches:
                for part in text_blocks(batch, "text"):
                    hits = tests.search(part["text"])
                    hits = {k: np.repeat(v, times[hits["item"]]) for k, v in hits.items()}
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(hits["text"])),
                         pa.array([names[i] for i in hits["item"]], ITEM_TYPES.get(item_key)),
                         pa.array(hits["word"]), pa.array(hits["share"])],
                        ["doc_id", "item_id", "word", "share"])

        part = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {key}, item_id {item_key}, word bigint, share double")
        part = part if last else _finished(part, shared)
        found = part if found is None else found.unionByName(part)
    return found


ITEM_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat a test item; all columns stay as they are."""
    for _, _, block, last in _test_sets(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches, shared=shared):
            for batch in batches:
                for part in text_blocks(batch, "text"):
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[shared.value.search(part["text"])["text"]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
        docs = docs if last else _finished(docs, shared)
    return docs


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return contaminated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                                 spark.read.parquet(f"{source_dir}/benchmark.parquet"))
