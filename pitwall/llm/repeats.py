"""Stretches of a text in which the same words come round again and again.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so that equal stretches have
equal names. If a stretch occurs again within its own length, the distance is a period. Inside a run
this holds for one word after the other, so the next occurrences form an arithmetic progression; where
it begins and ends, the run does. Each period is looked up at the shortest stretch that is as long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import Words, text_blocks

WORD_BYTES = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of every run, in this order, of texts that follow each other.

    ``names`` are the words as integers, and the words of text i are those from ``first[i]`` to
    ``first[i + 1]``. A run repeats its smallest period at least ``LEAST_PERIODS`` times, has at least
    ``LEAST_WORDS`` words and can't be longer on either side.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = first[owner + 1] - np.arange(len(names))  # words up to the end of the text
    places, found, size = np.arange(len(names)), [], 1
    while len(places):
        # Equal stretches side by side, those of a text in the order of their places.
        order = np.argsort(names, kind="stable")
        place, name = places[order], names[order]
        same = name[1:] == name[:-1]
        again = same & (owner[place[1:]] == owner[place[:-1]])
        distance = np.zeros(len(left), dtype=np.int64)
        distance[place[:-1][again]] = np.diff(place)[again]
        # Periods up to half this length were found before.
        distance[(distance <= size // 2) | (distance > size)] = 0
        edge = np.flatnonzero(np.diff(distance, prepend=0, append=0))
        begin, end = edge[:-1], edge[1:]
        begin, end = begin[distance[begin] > 0], end[distance[begin] > 0]
        period = distance[begin]
        length = end - begin - 1 + period + size
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.column_stack((owner[begin], begin - first[owner[begin]], length, period))[long])
        # A stretch that occurs twice in a text has two halves that do.
        twice = np.append(again, False) | np.append(False, again)
        short = np.zeros(len(left), dtype=np.int64)
        short[place[twice]] = np.cumsum(np.append(True, ~same))[twice]
        places = places[left[places] >= 2 * size]
        places = places[(short[places] > 0) & (short[places + size] > 0)]
        names = short[places] * (len(left) + 1) + short[places + size]
        size *= 2
    found = np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, joined by blanks, without those that repeat a run's first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    begin = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    lengths = words.ends[kept] - words.starts[kept] + 1  # each word with a blank behind it
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - ends + lengths, lengths)
    data = words.data[source]
    data[ends - 1] = 32
    offsets = np.concatenate(([0], ends))[np.searchsorted(kept, words.first)]
    return pc.utf8_rtrim(pa.LargeStringArray.from_buffers(
        len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)), " ")


def document_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of each document.

    ``runs`` lists start (the first word's number, from 0), length and period in words, by start and
    then period. ``collapsed`` has the text's words joined by single blanks, each run cut down to its
    first period. Words are parted by ASCII white space, and compared as they are. A null or empty text
    has no runs and collapses to an empty one; repeated rows are returned as often as they occur, other
    columns are ignored, and an empty table gives no rows.
    """
    def run(batches):
        for batch in batches:
            for part in text_blocks(batch, "text"):
                words = Words(part["text"], WORD_BYTES)
                runs = periodic_runs(words.hashes(), words.first)
                offsets = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
                fields = [pa.array(x) for x in runs[:, 1:].T]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUN))),
                     _collapsed(words, runs).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {key}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest one, and digests of all runs and of what is left."""
    longest = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)),
        a["period"] - b["period"]).cast("int"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                  F.lit("\n")))
    return (document_repeats(docs)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.get(longest, 0).alias("longest"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
