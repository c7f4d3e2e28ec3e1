"""Token sequences of full length, packed by vector bin packing.

Each task tokenizes its documents and packs them as it goes, so no row is shuffled. A sequence has
three limits: tokens, segments and loss-bearing tokens. The next example is the one whose demands
have the largest dot product with what the sequence has left.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most. ``padding``: a larger gap is filled by cutting an example."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    padding: int = 8

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=float)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """The ids of each run of characters between white space, encoded at its first use."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    LETTERS = _byte_letters()

    def __init__(self, tokenizer):
        super().__init__()
        self.words: dict[str, bytes] = {}  # by normalized word
        self.normal, self.model = tokenizer.normalizer.normalize_str, tokenizer.model

    def __missing__(self, run: str) -> bytes:
        normal = run if run.isascii() and run.islower() else self.normal(run)
        ids = b"".join([self.words.get(w) or self._word(w) for w in self.WORDS.findall(normal)])
        self[run] = ids
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.LETTERS)
        self.words[word] = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
        return self.words[word]

    def clear(self) -> None:
        super().clear()
        self.words.clear()


class CachedTokenizer:
    """A lower-casing byte-level word BPE, with ids as packed little-endian unsigned 32-bit integers.

    Such a tokenizer never joins text across white space, so each distinct run is encoded once and
    kept while the cache has room. Texts with special tokens, or with separators that Python alone
    takes for white space, go through the tokenizer as a whole.
    """

    APART = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")

    def __init__(self, definition: str, room: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.room, self.known = room, WordIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.APART):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if len(self.known) > self.room:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, (text.lower() if text.isascii() else text).split()))


class Packer:
    """Turns a stream of examples into sequences; holds a bounded number of open examples."""

    def __init__(self, limits: Limits, first_id: int, pool: int = 512):
        self.limits, self.pool = limits, pool
        self.full = limits.vector()
        self.sequence = first_id
        self.open_tokens = 0
        self.examples: list[tuple] = []  # key, ids, first id, end id, prompt length
        self.pieces: list[tuple] = []  # key, start, ids, all ids of the document, sequence, offset

    def add(self, key, ids: np.ndarray, prompt: int = 0) -> None:
        """Queue an example, of which the ids after the first ``prompt`` bear loss."""
        start = 0
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while len(ids) - start >= whole:  # full sequences of one long document
            self._place(key, ids, start, start + whole, 0)
            self.sequence += 1
            start += whole
        if start < len(ids):
            self.examples.append((key, ids, start, len(ids), prompt))
            self.open_tokens += len(ids) - start
            if len(self.examples) >= self.pool and self.open_tokens >= 4 * self.limits.tokens:
                self._pack(self.pool // 4, self.limits.tokens)

    def _place(self, key, ids, start, end, offset) -> None:
        self.pieces.append((key, start, ids[start:end].tobytes(), len(ids), self.sequence, offset))

    @staticmethod
    def _demand(start: int, end: int, prompt: int) -> tuple[int, int, int]:
        return end - start, 1, max(0, end - max(start, prompt))

    def _pack(self, leave: int, least: int = 1) -> None:
        """Fill sequences until at most ``leave`` examples or less than ``least`` ids are open."""
        demands = np.array([self._demand(*x[2:]) for x in self.examples], dtype=float).reshape(-1, 3).T
        shares = demands / self.full[:, None]
        open_ = np.ones(len(self.examples), dtype=bool)
        count = len(self.examples)
        while count > leave and self.open_tokens >= least:
            left, offset = self.full.copy(), 0
            while count:
                fits = (open_ & (demands[0] <= left[0]) & (demands[1] <= left[1])
                        & (demands[2] <= left[2]))
                value = np.where(fits, (left / self.full) @ shares, -1)
                best = int(value.argmax())
                taken = int(demands[0, best])
                if not fits[best]:
                    if left[0] <= self.limits.padding or left[1] < 1 or left[2] < 1:
                        break
                    # Nothing fits whole: cut the example with the most tokens.
                    best = int(np.where(open_, demands[0], -1).argmax())
                    taken = int(min(left[0], left[2], demands[0, best]))
                key, ids, start, end, prompt = self.examples[best]
                self._place(key, ids, start, start + taken, offset)
                offset += taken
                self.open_tokens -= taken
                left -= self._demand(start, start + taken, prompt)
                start += taken
                if start < end:
                    self.examples[best] = (key, ids, start, end, prompt)
                    demands[:, best] = self._demand(start, end, prompt)
                    shares[:, best] = demands[:, best] / self.full
                else:
                    open_[best] = False
                    count -= 1
            self.sequence += 1
        self.examples = [x for x, still in zip(self.examples, open_) if still]

    def finished(self) -> list[tuple]:
        pieces, self.pieces = self.pieces, []
        return pieces

    def close(self) -> list[tuple]:
        self._pack(0)
        return self.finished()


_TOKENIZERS: dict[str, CachedTokenizer] = {}  # one for each Python worker


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits(),
                   prompt_chars: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences, one row per piece of a document.

    Returns doc_id, start (the document's ids before the piece), length, ids (packed little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset (the piece's place in the
    sequence). Each document's ids end with ``END_ID``. ``vocabulary`` is a tokenizer file that the
    Spark driver reads. All ids bear loss unless ``prompt_chars`` names a column with the length of
    the prompt at the start of the text.

    A null text is empty and still gives its end id. Repeated rows are packed each on its own, null
    ids are carried through, long texts fill sequences of their own, and other columns are ignored.
    An empty table gives no rows.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    prompt = F.coalesce(F.col(prompt_chars), F.lit(0)) if prompt_chars else F.lit(0)
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        if not _TOKENIZERS:
            _TOKENIZERS["words"] = CachedTokenizer(definition)
        tokenizer = _TOKENIZERS["words"]
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        end = np.array([END_ID], dtype="<u4").tobytes()

        def rows(pieces, schema=None):
            keys, starts, ids, lengths, sequences, offsets = zip(*pieces)
            return pa.record_batch({
                "doc_id": pa.array(keys, kinds["doc_id"]), "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array(lengths, pa.int64()),
                "sequence_id": pa.array(sequences, pa.int64()),
                "offset": pa.array(offsets, pa.int64())})

        kinds = {}
        for batch in batches:
            kinds["doc_id"] = batch.schema.field("doc_id").type
            for key, text, head in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "head"))):
                ids = np.frombuffer(tokenizer.encode(text) + end, dtype="<u4")
                packer.add(key, ids, len(tokenizer.encode(text[:head])) // 4 if head else 0)
                if len(packer.pieces) >= 2000:
                    yield rows(packer.finished())
        if pieces := packer.close():
            yield rows(pieces)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        prompt.cast("int").alias("head"))
            .mapInArrow(pack, f"doc_id {key_type}, start bigint, length bigint, ids binary, "
                              "doc_tokens bigint, sequence_id bigint, offset bigint"))


def packed_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The packed pieces of ``docs``, with a checksum in place of the ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    limits = Limits(segments=Limits.tokens)  # so that the shortest documents fill sequences too
    return pack_documents(docs, vocabulary, limits).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences."""
    return packed_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
