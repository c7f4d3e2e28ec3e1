"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, cut into segments. If two fingerprints differ in at most four bits, some
segment differs in no more bits than its radius. So each segment has a table, in which a small
Hamming ball around the segment's value is looked up, and the full distance of every match is
verified. Tasks return the links that join separate groups, never all pairs of a group.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.session import new_work_dir

# (lowest bit, bits, radius): the radii plus one add up to one more than the largest distance.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
MAX_DISTANCE = 4
SHINGLE_WORDS = 4
CELL_PRINTS = 32_768  # fingerprints that share a part of a table, on average
BLOCK_PRINTS = 1_000_000  # a fuller part is split into blocks, and every pair of blocks compared
PAIRS_AT_ONCE = 1 << 21
BLOCK = ("segment", "cell", "one", "two")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined, ends, at = b" ".join(tokens), [], -1
    for token in tokens:
        at += len(token) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1:] or [at])],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, *columns: str) -> DataFrame:
    """(columns, fingerprint as a signed 64-bit integer) of each document; a null text is empty."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t) for t in batch["text"].to_pylist()], dtype="<u8")
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(prints.view("<i8"))],
                [*columns, "fingerprint"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return (docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, kinds + "fingerprint bigint"))


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``roots`` names the least member of each group."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_prints(prints: np.ndarray, low: int, bits: int, radius: int,
                distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each of the distinct ``prints``, the place of a print that stands for its group.

    Prints link if their segment differs in at most ``radius`` (0 or 1) bits and the whole in at most
    ``distance``.
    """
    value = (prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)
    order = np.argsort(value, kind="stable")
    value, prints = value[order], prints[order]
    roots = np.arange(len(prints))
    for flip in [0, *(1 << b for b in range(bits))][:1 if radius == 0 else None]:
        source = np.flatnonzero((value & np.uint64(flip)) == 0)
        wanted = value[source] ^ np.uint64(flip)
        begin = np.searchsorted(value, wanted, side="left") if flip else source + 1
        end = np.searchsorted(value, wanted, side="right")
        some = end > begin
        source, begin, end = source[some], begin[some], end[some]
        at = 0
        while at < len(source):
            total = np.cumsum(end[at:at + 65536] - begin[at:at + 65536])
            step = max(1, int(np.searchsorted(total, PAIRS_AT_ONCE)))
            a, i, j = source[at:at + step], begin[at:at + step], end[at:at + step]
            at += step
            # A stretch that is already one group with the source needs no comparison.
            changes = np.concatenate(([0], np.cumsum(roots[1:] != roots[:-1])))
            new = (changes[i] != changes[j - 1]) | (roots[i] != roots[a])
            a, i, n = a[new], i[new], (j - i)[new]
            b = np.arange(n.sum()) + np.repeat(i - np.cumsum(n) + n, n)
            a = np.repeat(a, n)
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            _merge(roots, a[near], b[near])
    found = np.empty(len(prints), dtype=np.int64)
    found[order] = order[roots]
    return found


def _block_links(block: tuple, pieces: list[np.ndarray]) -> pa.RecordBatch:
    own = np.unique(np.concatenate(pieces)).view(np.uint64)
    root = link_prints(own, *SEGMENTS[block[0]])
    linked = root != np.arange(len(own))
    return pa.record_batch({"src": own[linked].view(np.int64), "dst": own[root[linked]].view(np.int64)})


def _links(batches):
    """Link the fingerprints of one partition, which come block by block; only one block is held."""
    block, pieces = None, []
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy() for c in BLOCK])
        prints = batch["fingerprint"].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
            if begin == end:
                continue
            if (key := tuple(keys[begin].tolist())) != block:
                if pieces:
                    yield _block_links(block, pieces)
                block, pieces = key, []
            pieces.append(prints[begin:end])
    if pieces:
        yield _block_links(block, pieces)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that join the distinct ``fingerprint`` values within ``MAX_DISTANCE``."""
    top = max(0, min(21, math.ceil(math.log2(max(prints.count(), 1) / CELL_PRINTS))))
    cells = []
    for i, (low, bits, radius) in enumerate(SEGMENTS):
        own = F.shiftrightunsigned("fingerprint", low + bits - top).bitwiseAND(F.lit((1 << top) - 1))
        # A ball that reaches into another part of the table: the side with the 0 bit visits.
        visits = [F.when(own.bitwiseAND(F.lit(1 << b)) == 0, own + F.lit(1 << b))
                  for b in range(top if radius else 0)]
        cells.append(prints.select("fingerprint", F.lit(i).alias("segment"),
                                   F.explode(F.array_compact(F.array(own, *visits))).alias("cell")))
    rows = reduce(DataFrame.unionByName, cells)
    blocks = rows.groupBy("segment", "cell").agg(
        F.ceil(F.count("*") / BLOCK_PRINTS).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    return (rows.join(blocks, ["segment", "cell"])
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select("segment", "fingerprint", "cell", F.least(block, "other").alias("one"),
                    F.greatest(block, "other").alias("two"))
            .repartition(*BLOCK).sortWithinPartitions(*BLOCK)
            .mapInArrow(_links, "src bigint, dst bigint"))


def _grouped(docs: DataFrame, *columns: str) -> DataFrame:
    """(columns, fingerprint, component, component_id) of each document.

    ``component`` is a fingerprint that stands for the group, ``component_id`` its smallest doc_id.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "simhash")
    with_fingerprints(docs, *columns).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    fingerprint_links(prints).distinct().write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    groups = (connected_components(links.select(F.col("src").alias("id")), links)
              .withColumnRenamed("id", "fingerprint"))
    linked = prints.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(linked.select("fingerprint", "component").join(least, "component"), "fingerprint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``component_id`` is the smallest doc_id that chains of linked fingerprints reach; null ids are
    left out of it. Equal fingerprints are linked, those of texts without words too, which include
    null texts. Repeated rows are returned as often as they occur, other columns are ignored, and an
    empty table gives no rows.
    """
    return _grouped(docs, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    The document with the smallest doc_id stays, or among equal ids the one whose text has the
    smallest hash; null ids rank first. Rows that repeat both doc_id and text stay or go together, so
    exact duplicates should be removed before.
    """
    key = "hash of the text"
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias(key))
    kept = (_grouped(keyed, "doc_id", key).groupBy("component")
            .agg(F.min(F.struct("doc_id", key)).alias("row"))
            .select(F.col("row.doc_id").alias("kept id"), F.col("row")[key].alias("kept hash")))
    return docs.join(kept, (F.xxhash64(docs["text"]) == kept["kept hash"])
                     & docs["doc_id"].eqNullSafe(kept["kept id"]), "left_semi")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
