"""Text probabilities by an interpolated word-pair model with modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbours. A pair is one 64-bit key: the high bits name its first
word, the low bits its second, so the pairs of a context stand together in sorted order. Keys are dealt
to ranges of nearly equal size, and the owner of a range writes its sorted keys and counts to the shared
work folder. Scoring tasks map these arrays into memory and look up a block of text at a time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.languages import held_out
from pitwall.llm.repeats import WORD_BYTES
from pitwall.llm.words import Words, text_blocks
from pitwall.session import new_work_dir

END = np.uint64(0x9FB21C651E98DF25)  # closes each text, and stands before the first word of the next
LOW_BITS = 28  # of a pair's key; the other 36 name the word that its group shares
GROUP = ~np.uint64((1 << LOW_BITS) - 1)
KINDS = ("words", "pairs", "endings")  # endings are pairs turned round, to count a word's neighbours
RANGE_BYTES = 16 << 20  # of text for each range of keys
TOKENS_AT_ONCE = 1 << 21
SAMPLE_TEXTS = 2000  # from which the borders of the ranges are taken


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text with ``END`` behind them, and how many each text has."""
    words = Words(pc.ascii_lower(texts), WORD_BYTES)
    counts = words.counts + 1
    tokens = np.full(counts.sum(), END)
    inner = np.ones(len(tokens), dtype=bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = words.hashes()
    return tokens, counts


def _keys(tokens: np.ndarray, kind: str) -> np.ndarray:
    before = np.append(END, tokens[:-1])[:len(tokens)]
    shift = np.uint64(64 - LOW_BITS)
    return {"words": lambda: tokens, "pairs": lambda: before & GROUP | tokens >> shift,
            "endings": lambda: tokens & GROUP | before >> shift}[kind]()


def _packed(values: np.ndarray) -> bytes:
    """The bytes of integers, all first ones together and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct values of sorted ``keys``, each with the sums of its ``columns``."""
    if not len(keys):
        return keys, *columns
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(c, first) for c in columns)


def _by_size(counts: np.ndarray) -> list[np.ndarray]:
    """Whether each count is 1, is 2, or is more."""
    return [(counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64)]


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not ones or not twos or not threes:
        return np.array([0, 0.5, 0.75, 1.0])  # too few counts to estimate from
    share = ones / (ones + 2 * twos)
    found = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.95, 2.95])])


@dataclass
class HashArray:
    """Sorted keys with columns of counts, in one file for each range of keys.

    A group of pairs may run over a border. ``edges`` then has its counts as a whole.
    """

    borders: np.ndarray
    columns: int
    files: dict[int, tuple[str, int]] = field(default_factory=dict)
    edges: dict[int, np.ndarray] = field(default_factory=dict)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_maps"}

    def _mapped(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        maps = self.__dict__.setdefault("_maps", {})
        if part not in maps:
            uri, size = self.files[part]
            store, path = fs.FileSystem.from_uri(uri)
            if not isinstance(store, fs.LocalFileSystem):  # a store that can't be mapped: keep a copy
                with tempfile.NamedTemporaryFile(delete=False) as copy, store.open_input_file(path) as file:
                    copy.write(file.read())
                path = copy.name
            maps[part] = (np.memmap(path, "<u8", "r", shape=(size,)),
                          np.memmap(path, "<u4", "r", offset=8 * size, shape=(self.columns, size)))
        return maps[part]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """A row of counts for each key; zeros where it is absent."""
        order = np.argsort(keys)
        wanted = keys[order]
        found = np.zeros((self.columns, len(keys)), dtype=np.int64)
        begins = np.concatenate(([0], np.searchsorted(wanted, self.borders), [len(wanted)]))
        for part, (begin, end) in enumerate(zip(begins, begins[1:])):
            if begin < end and part in self.files:
                own, counts = self._mapped(part)
                place = np.minimum(np.searchsorted(own, wanted[begin:end]), len(own) - 1)
                found[:, begin:end] = counts[:, place] * (own[place] == wanted[begin:end])
        for key, counts in self.edges.items():
            begin, end = (np.searchsorted(wanted, np.uint64(key), side=s) for s in ("left", "right"))
            found[:, begin:end] = counts[:, None]
        result = np.empty_like(found)
        result[:, order] = found
        return result


@dataclass
class PairModel:
    """Counts of words, pairs, contexts and endings, with the discounts of either level."""

    words: HashArray
    pairs: HashArray
    contexts: HashArray  # tokens, and pairs that occur once, twice and more often
    endings: HashArray  # different words before a word
    tokens: int = 0
    vocabulary: int = 0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    spared: float = 1.0  # what word discounts leave to all words alike
    kinds: int = 0  # different pairs

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each token of whole texts was seen, and its log10 probability after the one before."""
        known = self.words.get(tokens)[0]
        before = self.endings.get(tokens & GROUP)[0]
        chance = np.full(len(tokens), self.spared / (self.vocabulary + 1))
        if self.kinds:
            chance += np.maximum(before - self.word_discounts[np.minimum(before, 3)], 0) / self.kinds
        count = self.pairs.get(_keys(tokens, "pairs"))[0]
        context = np.append(END, tokens[:-1])[:len(tokens)] & GROUP
        total, *sizes = self.contexts.get(context)
        left = self.pair_discounts[1:] @ np.array(sizes)
        seen = np.maximum(total, 1)
        pair = np.maximum(count - self.pair_discounts[np.minimum(count, 3)], 0) / seen + left / seen * chance
        return known, np.log10(np.where(total > 0, pair, chance))


def _counted(batches: Iterator[pa.RecordBatch], borders: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count the keys of a task's texts; one row for each range that has some."""
    def flush(held):
        tokens = np.concatenate(held)
        held.clear()
        for number, kind in enumerate(KINDS):
            keys, counts = np.unique(_keys(tokens, kind), return_counts=True)
            ends = np.concatenate(([0], np.searchsorted(keys, borders[kind]), [len(keys)]))
            some = np.flatnonzero(np.diff(ends))
            rows = [(keys[a:b], counts[a:b]) for a, b in zip(ends[some], ends[some + 1])]
            yield pa.record_batch({
                "kind": pa.array(np.full(len(some), number, np.int32)), "part": pa.array(some.astype(np.int32)),
                "keys": pa.array([_packed(np.diff(k, prepend=np.uint64(0))) for k, _ in rows], pa.binary()),
                "counts": pa.array([_packed(c.astype("<u4")) if kind != "endings" else b"" for _, c in rows],
                                   pa.binary())})

    held = []
    for batch in batches:
        for part in text_blocks(batch, "text"):
            held.append(_tokens(part["text"])[0])
            if sum(map(len, held)) >= TOKENS_AT_ONCE:
                yield from flush(held)
    if held:
        yield from flush(held)


def _write(folder: str, keys: np.ndarray, *columns: np.ndarray) -> str:
    """Write keys and columns to a file of their own, which no other attempt of the task touches."""
    uri = f"{folder}/{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as file:
        file.write(keys.astype("<u8").tobytes())
        for column in columns:
            file.write(column.astype("<u4").tobytes())
    return uri


def _merged(table: pa.Table, folder: str) -> pa.Table:
    """Write the arrays of one range of keys; return their files and what the whole model needs."""
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    keys = np.concatenate([np.cumsum(_unpacked(x, "<u8"), dtype=np.uint64) for x in table["keys"].to_pylist()])
    if KINDS[kind] == "endings":
        keys = np.unique(keys)
        counts = np.ones(len(keys), dtype=np.int64)
    else:
        counts = np.concatenate([_unpacked(x, "<u4") for x in table["counts"].to_pylist()]).astype(np.int64)
        order = np.argsort(keys)
        keys, counts = _summed(keys[order], counts[order])
    arrays = {}
    if KINDS[kind] != "endings":
        arrays[KINDS[kind]] = keys, counts
    if KINDS[kind] == "pairs":
        arrays["contexts"] = _summed(keys & GROUP, counts, *_by_size(counts))
    if KINDS[kind] == "endings":
        arrays["endings"] = _summed(keys & GROUP, counts)
    rows = []
    for name, (keys, *columns) in arrays.items():
        ends = [0, len(keys) - 1][:len(keys)] if name in ("contexts", "endings") else []
        # Groups at the borders are counted where all their parts are known.
        inner = np.delete(columns[0], ends)
        rows.append({"name": name, "part": part, "file": _write(folder, keys, *columns), "size": len(keys),
                     "total": int(columns[0].sum()), "sizes": [int((inner == n).sum()) for n in (1, 2, 3, 4)],
                     "more": int((inner > 4).sum()),
                     "edges": [[int(keys[i].view(np.int64)), *(int(c[i]) for c in columns)] for i in sorted({*ends})]})
    return pa.Table.from_pylist(rows, schema=_MERGED)


_MERGED = pa.schema([("name", pa.string()), ("part", pa.int32()), ("file", pa.string()), ("size", pa.int64()),
                     ("total", pa.int64()), ("sizes", pa.list_(pa.int64())), ("more", pa.int64()),
                     ("edges", pa.list_(pa.list_(pa.int64())))])


def fit_pair_model(docs: DataFrame) -> PairModel:
    """Count all words and pairs of ``docs``; nothing is left out, however rare.

    The Spark driver receives a few numbers for each range of keys. Only the borders of the ranges come
    from a sample, so they affect the sizes of files and no count.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    size, rows = texts.agg(F.sum(F.octet_length("text") + 1), F.count("*")).first()
    parts = -(-(size or 0) // RANGE_BYTES)
    sample = texts.where(F.rand(3) * (rows or 1) < SAMPLE_TEXTS).select(
        F.substr("text", F.lit(1), F.lit(4000)).alias("text")).limit(2 * SAMPLE_TEXTS).toArrow()
    seen = _tokens(pa.concat_arrays(sample["text"].chunks or [pa.array([], pa.string())]))[0]
    seen = {kind: _keys(seen, kind) for kind in KINDS}
    borders = {k: np.unique(np.quantile(np.unique(v), np.arange(1, parts) / parts, method="nearest"))
               if len(v) and parts > 1 else np.zeros(0, np.uint64) for k, v in seen.items()}
    folder = new_work_dir(docs.sparkSession, "ngrams")
    found = (texts.mapInArrow(lambda batches: _counted(batches, borders),
                              "kind int, part int, keys binary, counts binary")
             .groupBy("kind", "part").applyInArrow(
                 lambda table: _merged(table, folder),
                 "name string, part int, file string, size bigint, total bigint, sizes array<bigint>, "
                 "more bigint, edges array<array<bigint>>").collect())

    model = PairModel(*(HashArray(borders[k], n) for k, n in (
        ("words", 1), ("pairs", 1), ("pairs", 4), ("endings", 1))))
    sizes = {name: np.zeros(5, dtype=np.int64) for name in ("words", "pairs", "contexts", "endings")}
    for row in found:
        array = getattr(model, row["name"])
        array.files[row["part"]] = row["file"], row["size"]
        sizes[row["name"]] += np.array([*row["sizes"], row["more"]])
        for key, *counts in row["edges"]:
            key %= 1 << 64
            array.edges[key] = array.edges.get(key, 0) + np.array(counts)
    for counts in model.endings.edges.values():
        sizes["endings"][min(int(counts[0]), 5) - 1] += 1
    model.tokens = sum(r["total"] for r in found if r["name"] == "words")
    model.vocabulary = int(sizes["words"].sum())
    model.kinds = sum(r["total"] for r in found if r["name"] == "endings")
    model.pair_discounts = _discounts(*sizes["pairs"][:4].tolist())
    model.word_discounts = _discounts(*sizes["endings"][:4].tolist())
    if model.kinds:
        ones, twos, *more = sizes["endings"]
        model.spared = float(model.word_discounts[1:] @ [ones, twos, sum(more)] / model.kinds)
    return model


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each document.

    ``score`` is the log10 probability of the whole text, its end included; perplexity is
    10 ** (-score / n_tokens). ``base_score`` is that of a model which counts single words and adds one
    to each count. ``n_known`` tokens were seen in training. Words are parted by ASCII white space, and
    A to Z count in lower case. A null or empty text has its end as its only token; repeated rows are
    returned as often as they occur, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for part in text_blocks(batch, "text"):
                tokens, counts = _tokens(part["text"])
                known, chance = model.score(tokens)
                base = np.log10((known + 1) / (model.tokens + model.vocabulary + 1))
                first = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts), pa.array(np.add.reduceat((known > 0).astype(np.int64), first)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(chance, first))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {key}, n_tokens bigint, n_known bigint, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of every document; a seventh of them is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_pair_model(docs.where(~held_out(7, 2)))
    return score_texts(docs, model).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
