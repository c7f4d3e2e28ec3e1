"""Language identification by a linear-chain conditional random field over words.

Affixes, character n-grams and the word itself score each language for a word, and learned
transitions tie it to its neighbours, so a stretch in another language stands out inside a document.
Forward-backward gives the probability of each language for each word; a document's language is the
one that covers most of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import LETTERS, Words, text_blocks

UNKNOWN = "und"
TABLE_BITS = 18  # of the table of feature weights
AFFIX_BYTES = (2, 3, 4)
NGRAM_BYTES = 3
STRETCH_WORDS = 256  # words that one chain covers; longer texts have several
STRETCH = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())])


@dataclass(frozen=True)
class Training:
    """The bounded sample that a model is fitted on, and how."""

    documents: int = 400  # of each language
    chars: int = 4000  # of one stretch from each
    chains: int = 400  # for each language
    chain_words: int = 48
    rounds: int = 25
    rate: float = 0.5
    shrink: float = 1e-4


def _read(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(pc.fill_null(texts, "")), LETTERS)


def _has_letters(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}")


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word's affixes and of the word (one row each), those of all n-grams, and
    where each word's n-grams begin. A word's first n-gram starts at the mark before it."""
    shift = np.uint64(64 - TABLE_BITS)
    own = [words.hashes()]
    kinds = np.arange(1, 2 * len(AFFIX_BYTES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for size, before, after in zip(AFFIX_BYTES, kinds[::2], kinds[1::2]):
        own.append(words.hashes(words.starts, np.minimum(words.starts + size, words.ends)) ^ before)
        own.append(words.hashes(np.maximum(words.ends - size, words.starts), words.ends) ^ after)
    own = np.column_stack([(x >> shift).astype(np.int32) for x in own])
    data = np.concatenate((np.zeros(1, np.uint8), words.data, np.zeros(1, np.uint8))).astype(np.uint32)
    data[1:-1][~LETTERS[words.data]] = 0
    code = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:])
    rows = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
    inside = LETTERS[words.data]
    lengths = words.ends - words.starts
    return own, rows[inside].astype(np.int32), np.cumsum(lengths) - lengths


def _scores(weights: np.ndarray, features) -> np.ndarray:
    own, ngrams, begins = features
    if not len(own):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    total = np.add.reduceat(weights[ngrams], begins, axis=0)
    for column in own.T:
        total += weights[column]
    return total


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray,
              pairs: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that follow each other in ``scores``.

    ``moves`` holds the weights of going from one label to another. Returns each word's label
    probabilities, and with ``pairs`` also the expected number of moves between labels.
    """
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = local.copy(), np.ones_like(local)
    longest = int(lengths.max(initial=0))
    still = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # chains longer than t
    for t in range(longest):
        at = begins[:still[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begins[:still[t + 1]] + t
        back[at] = (back[at + 1] * local[at + 1]) @ step.T
        back[at] /= back[at].sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    if not pairs:
        return both
    inner = np.ones(len(scores), dtype=bool)
    inner[begins[lengths > 0]] = False
    at = np.flatnonzero(inner)
    moved = ahead[at - 1][:, :, None] * step * (local[at] * back[at])[:, None, :]
    return both, (moved / moved.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class LanguageModel:
    """Feature weights and transitions of a fitted field."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], how: Training = Training()) -> LanguageModel:
        """Fit by gradient ascent on chains that are spliced from texts of different languages."""
        names = sorted(set(languages))
        size = len(names)
        weights = np.zeros((1 << TABLE_BITS, size), np.float32)
        moves = np.zeros((size, size), np.float32)
        words = _read(pa.array(texts, pa.string()))
        if size < 2 or not len(words):
            return cls(names, weights, moves)
        label = np.array([names.index(x) for x in languages])
        random = np.random.default_rng(7)
        chosen, truth = [], []
        own = [np.flatnonzero((label == y) & (words.counts > 0)) for y in range(size)]
        for chain in range(how.chains * size):
            left = how.chain_words
            y = chain % size
            while left:
                if len(own[y]):
                    text = random.choice(own[y])
                    n = min(left, int(random.integers(8, how.chain_words + 1)), int(words.counts[text]))
                    start = words.first[text] + random.integers(0, words.counts[text] - n + 1)
                    chosen.append(np.arange(start, start + n))
                    truth.append(np.full(n, y))
                    left -= n
                y = int(random.integers(size))
        chosen, truth = np.concatenate(chosen), np.concatenate(truth)
        rows, ngrams, begins = _features(words)
        sizes = np.diff(np.append(begins, len(ngrams)))[chosen]
        begin = np.cumsum(sizes) - sizes
        grams = ngrams[np.arange(sizes.sum()) + np.repeat(begins[chosen] - begin, sizes)]
        features = rows[chosen], grams, begin
        lengths = np.full(how.chains * size, how.chain_words)
        right = np.eye(size)[truth]
        inner = np.arange(len(truth)) % how.chain_words > 0
        moved = np.zeros((size, size))
        np.add.at(moved, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
        seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        for _ in range(how.rounds):
            belief, expected = marginals(_scores(weights, features).astype(float), moves, lengths, True)
            error = right - belief
            slope = np.empty_like(weights)
            for y in range(size):
                total = np.bincount(grams, np.repeat(error[:, y], sizes), 1 << TABLE_BITS)
                for column in features[0].T:
                    total += np.bincount(column, error[:, y], 1 << TABLE_BITS)
                slope[:, y] = total / len(truth) - how.shrink * weights[:, y]
            slope_moves = (moved - expected) / len(truth) - how.shrink * moves
            for table, change, past in ((weights, slope, seen), (moves, slope_moves, seen_moves)):
                past += change * change
                table += how.rate * change / np.sqrt(past) * (np.abs(change) > 1e-9)
        return cls(names, weights, moves)

    def word_beliefs(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts, with the probability of each language for each word."""
        words = _read(texts)
        whole, rest = np.divmod(words.counts, STRETCH_WORDS)
        chains = np.repeat(np.full(len(texts), STRETCH_WORDS), whole + 1)
        chains[np.cumsum(whole + 1) - 1] = rest
        return words, marginals(_scores(self.weights, _features(words)), self.moves, chains)

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray, pa.Array]:
        """The language of each text, the share of the text in it, and its stretches by language."""
        if not self.languages:
            none = pa.ListArray.from_arrays(np.zeros(len(texts) + 1, np.int32), pa.array([], STRETCH))
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), none
        words, belief = self.word_beliefs(texts)
        letters = words.ends - words.starts
        shares = np.zeros((len(texts), len(self.languages)))
        for y in range(len(self.languages)):
            shares[:, y] = np.bincount(words.owner(), belief[:, y] * letters, len(texts))
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
        known = _has_letters(texts).to_numpy(False)
        best = shares.argmax(axis=1)
        return ([self.languages[y] if ok else UNKNOWN for y, ok in zip(best, known)],
                np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0),
                self._stretches(words, belief.argmax(axis=1), known))

    def _stretches(self, words: Words, label: np.ndarray, known: np.ndarray) -> pa.Array:
        owner = words.owner()
        change = np.ones(len(words), dtype=bool)
        change[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(change)
        end = np.append(begin[1:], len(words))[:len(begin)]
        kept = known[owner[begin]]
        begin, end = begin[kept], end[kept]
        text = owner[begin]
        fields = [pa.array(begin - words.first[text]), pa.array(end - words.first[text]),
                  pa.array(self.languages, pa.string()).take(pa.array(label[begin]))]
        offsets = np.searchsorted(text, np.arange(len(known) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(STRETCH)))


def fit_language_model(labelled: DataFrame, how: Training = Training()) -> LanguageModel:
    """Fit a model on a bounded sample of rows with ``text`` and ``lang``; null ones are left out.

    The sample has about ``how.documents`` texts of each language, with a stretch of ``how.chars``
    characters from anywhere in each.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit([], [], how)
    share = F.create_map([F.lit(x) for k, n in counts.items() for x in (k, how.documents / n)])
    pick = F.xxhash64("doc_id")
    start = F.pmod(pick, F.greatest(F.length("text") - how.chars, F.lit(1))) + 1
    sample = (rows.where(F.pmod(pick, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
              .select("lang", F.col("text").substr(start.cast("int"), F.lit(how.chars)).alias("text"))
              .limit(2 * how.documents * len(counts)).collect())
    texts = sorted({r["text"]: r["lang"] for r in sample}.items())
    return LanguageModel.fit([t for t, _ in texts], [y for _, y in texts], how)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, stretches) of each document, from its whole text alone.

    ``score`` is the share of the text's letters in that language. ``stretches`` lists where the text
    changes languages: the number of each stretch's first word (from 0) and of the one behind it, and the
    language. Words are runs of letters. Texts without letters, null ones
    included, are ``UNKNOWN`` with score 0 and no stretches, as are all if the model has no languages. Repeated rows
    are returned as often as they occur, other columns are ignored, an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in text_blocks(batch, "text"):
                names, scores, stretches = shared.value.label(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(scores), stretches],
                    ["doc_id", "lang_pred", "score", "stretches"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, lang_pred string, score double, "
             "stretches array<struct<start:bigint,end:bigint,language:string>>")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows in which the model finds no language; ``lang`` is the one it finds.

    The model reads every text whole. Texts without letters, null and empty ones included, have no
    language. If the model knows no languages, all texts with letters stay, with ``lang`` unchanged.
    Repeated rows are kept as often as they occur, other columns stay as they are, and an empty table
    gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in text_blocks(batch, "text"):
                if not shared.value.languages:
                    yield part.filter(_has_letters(part["text"]))
                    continue
                names = pa.array(shared.value.label(part["text"])[0], pa.string())
                place = part.schema.get_field_index("lang")
                field = part.schema.field(place)
                yield part.set_column(place, field, names.cast(field.type)).filter(pc.not_equal(names, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)


def held_out(parts: int, part: int):
    """Whether a document is kept out of training: the checksum of its id names one part of several."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"),
                                                  "lang_pred", "score", "stretches")
