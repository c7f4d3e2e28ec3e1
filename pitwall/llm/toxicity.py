"""Toxicity scores from weak supervision.

Many weak voters look for insults: a lexicon and a pattern for each of four languages, and word stems
that are frequent in toxic documents and rare elsewhere. A generative label model estimates how accurate
each voter is and how much it depends on another one, and turns their votes into a probability. A sparse
linear classifier over word stems learns from those probabilities and scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.languages import held_out
from pitwall.llm.words import LETTERS, Words, text_blocks

# Common insults, and how a sentence turns them on somebody.
LEXICONS = {
    "en": (("idiot", "moron", "loser", "stupid", "worthless", "pathetic", "disgusting", "scum", "trash",
            "clown", "dumb", "imbecile", "jerk", "garbage", "filth"), r"you(?:'re| are)?(?: such)?(?: an?)?"),
    "de": (("idiot", "trottel", "dummkopf", "versager", "widerlich", "abschaum", "erbärmlich", "wertlos",
            "blödmann", "schwachkopf", "dreckskerl"), r"du(?: bist)?(?: so)?(?: eine?)?"),
    "fr": (("idiot", "idiote", "imbécile", "crétin", "abruti", "minable", "ordure", "dégoûtant", "pathétique",
            "débile", "raclure"), r"(?:tu es|vous êtes|espèce d['’e])(?: une?)?"),
    "es": (("idiota", "imbécil", "estúpido", "estúpida", "basura", "escoria", "asqueroso", "asquerosa",
            "patético", "inútil", "payaso"), r"(?:eres|sois)(?: un[ao]?)?"),
}
LEXICON_VOTERS = tuple(pattern for words, address in LEXICONS.values() for pattern in (
    r"(?i)\b(?:" + "|".join(words) + r")\b", rf"(?i)\b{address}\s*(?:" + "|".join(words) + r")\b"))
STEM_BYTES = (4, 5)
CLOSE = 0.2  # correlation from which one voter is taken to depend on another
SEVERAL = np.array([1, 2, 3, 5, 8])  # numbers of telling stems that have a weight of their own


@dataclass(frozen=True)
class Training:
    """The bounded sample that a model is fitted on, and how."""

    documents: int = 1500  # of each label
    chars: int = 20_000  # longer documents are not sampled
    voters: int = 40  # word stems that vote
    features: int = 2000  # word stems that the classifier may use
    support: float = 0.01  # share of a label's documents that a stem must be in
    lift: float = 4.0  # times that share among the other label's documents
    alarm_support: float = 0.02  # share of toxic documents that a telling stem must be in, and
    alarm_lift: float = 20.0  # times its share among the others on top
    label_rounds: int = 3  # few, as people's labels are a good first guess
    rounds: int = 2000
    sparsity: float = 1e-4


def _read(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(pc.fill_null(texts, "")), LETTERS)


def _stems(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings."""
    kinds = np.arange(1, len(STEM_BYTES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [words.hashes()] + [
        words.hashes(words.starts, np.minimum(words.starts + size, words.ends)) ^ kind
        for size, kind in zip(STEM_BYTES, kinds)]


def _presence(words: Words, keys: np.ndarray) -> np.ndarray:
    """(text, key) pairs, each once, of the sorted stem hashes ``keys`` that a text contains."""
    if not len(keys) or not len(words):
        return np.zeros((0, 2), dtype=np.int64)
    pairs, owner = [], words.owner()
    for stems in _stems(words):
        place = np.minimum(np.searchsorted(keys, stems), len(keys) - 1)
        found = keys[place] == stems
        pairs.append(owner[found] * len(keys) + place[found])
    return np.column_stack(np.divmod(np.unique(np.concatenate(pairs)), len(keys)))


def _partners(votes: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """For each voter the one it depends on: the tree of the closest pairs among rows of one label.

    A voter that is close to no earlier one depends on none, which is written as itself.
    """
    residual = np.where(belief[:, None] > 0.5, votes - belief @ votes / belief.sum(),
                        votes - (1 - belief) @ votes / (1 - belief).sum())
    scale = np.sqrt(np.maximum((residual ** 2).sum(axis=0), 1e-9))
    closeness = np.abs(residual.T @ residual / np.outer(scale, scale))
    partner, best = np.arange(len(scale)), np.full(len(scale), CLOSE)
    outside = np.ones(len(scale), dtype=bool)
    while outside.any():
        voter = int(np.where(outside, best, -1).argmax())
        outside[voter] = False
        nearer = outside & (closeness[voter] > best)
        partner[nearer], best[nearer] = voter, closeness[voter][nearer]
    return partner


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability of each row's label from its voters' 0/1 ``votes``, by expectation
    maximization from the ``given`` first guess.

    Each voter has a rate of votes for either label. Once these are known, so is which voters depend on
    each other; they then have a rate for either vote of their partner too, so a voter that merely
    repeats its partner adds nothing.
    """
    belief = np.clip(given.astype(float), 0.02, 0.98)
    beside = np.zeros_like(votes)
    for step in range(2 * rounds):
        if step == rounds:
            partner = _partners(votes, belief)
            beside = np.where(partner == np.arange(len(partner)), 0, votes[:, partner])
        odds = np.full(len(votes), np.log(belief.mean() / (1 - belief.mean())))
        for sign, weight in ((1, belief), (-1, 1 - belief)):
            with_it, without = ((weight @ (votes * b) + 0.5) / (weight @ b + 1) for b in (beside, 1 - beside))
            rate = np.where(beside > 0, with_it, without)
            odds += sign * np.log(np.where(votes > 0, rate, 1 - rate)).sum(axis=1)
        belief = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-6, 1 - 1e-6)
    return belief


@dataclass
class ToxicityModel:
    """Weights of word stems; a text's score is the logistic function of those it contains."""

    keys: np.ndarray
    weights: np.ndarray
    base: float
    alarm: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))  # stems that tell of toxicity
    several: np.ndarray = field(default_factory=lambda: np.zeros(len(SEVERAL)))

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], how: Training = Training()) -> ToxicityModel:
        """Fit voters, label model and classifier on a sample of texts with 0/1 labels."""
        if not texts or len(set(toxic)) < 2:
            return cls(np.zeros(0, np.uint64), np.zeros(0), -2.0 if not any(toxic) else 2.0)
        table = pa.array(texts, pa.string())
        words, truth = _read(table), np.array(toxic, dtype=float)
        keys, column = np.unique(np.concatenate(_stems(words)), return_inverse=True)
        pairs = np.unique(np.tile(words.owner(), 1 + len(STEM_BYTES)) * len(keys) + column)
        row, column = np.divmod(pairs, len(keys))
        in_toxic = np.bincount(column, truth[row], len(keys)) / truth.sum()
        in_clean = np.bincount(column, 1 - truth[row], len(keys)) / (1 - truth).sum()
        lift = np.abs(np.log((in_toxic + 1e-3) / (in_clean + 1e-3)))
        lift[np.maximum(in_toxic, in_clean) < how.support] = 0
        kept = np.sort(np.argsort(-lift, kind="stable")[:how.features])
        kept = kept[lift[kept] >= np.log(how.lift)]
        slot = np.full(len(keys), -1)
        slot[kept] = np.arange(len(kept))
        mine = slot[column] >= 0
        has = np.zeros((len(texts), len(kept)), dtype=np.float32)
        has[row[mine], slot[column[mine]]] = 1

        # One insult is enough: how many telling stems a text has counts beside which ones.
        telling = (in_toxic > 8 * in_clean)[kept]
        alarm = (in_toxic > how.alarm_support + how.alarm_lift * in_clean)[kept]
        several = has[:, alarm].sum(axis=1)[:, None] >= SEVERAL
        # Each further voter is the stem in most toxic documents that few other voters know.
        strong, unknown = [], truth.copy()
        for _ in range(min(how.voters, int(telling.sum()))):
            gain = np.where(telling, unknown @ has, -1)
            strong.append(int(gain.argmax()))
            telling[strong[-1]] = False
            unknown[has[:, strong[-1]] > 0] /= 4
        lexicons = [pc.match_substring_regex(table, x).to_numpy(False) for x in LEXICON_VOTERS]
        silent = has[:, strong].sum(axis=1) == 0
        votes = np.column_stack((has[:, strong], *lexicons, silent, truth)).astype(float)  # people's labels are one more voter
        belief = label_model(votes, truth, how.label_rounds)

        has = np.column_stack((has, several.astype(np.float32)))
        weights, base = np.zeros(has.shape[1], np.float32), np.float32(0)
        belief = belief.astype(np.float32)
        step = np.float32(4 / (1 + (has.sum(axis=1) ** 2).mean() ** 0.5))  # within the loss's curvature
        ahead, before = weights, weights
        for i in range(how.rounds):  # accelerated gradient steps; small weights become zero
            error = 1 / (1 + np.exp(-np.clip(has @ ahead + base, -30, 30))) - belief
            after = ahead - step * (has.T @ error) / len(texts)
            after = np.sign(after) * np.maximum(np.abs(after) - step * np.float32(how.sparsity), 0)
            base -= step * error.mean()
            ahead, before = after + np.float32(i / (i + 3)) * (after - before), after
        stems, several = before[:len(kept)], before[len(kept):]
        used = (stems != 0) | alarm
        return cls(keys[kept][used], stems[used], float(base), alarm[used], several)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        text, key = _presence(_read(texts), self.keys).T
        total = self.base + np.bincount(text, self.weights[key], len(texts))
        if len(self.alarm):
            alarms = np.bincount(text, self.alarm[key], len(texts))
            total += (alarms[:, None] >= SEVERAL) @ self.several
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Fit a model on a bounded sample of ``docs`` whose ``labels`` row has ``toxic`` 0 or 1."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, how.documents / n)).otherwise(share)
    picked = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
              .limit(4 * how.documents))
    sample = (docs.select("doc_id", "text").where(F.length("text") <= how.chars)
              .join(F.broadcast(picked), "doc_id").select("text", "toxic")  # at most 4 x documents rows
              .limit(4 * how.documents).collect())
    rows = sorted({r["text"]: r["toxic"] for r in sample}.items())
    return ToxicityModel.fit([t for t, _ in rows], [y for _, y in rows], how)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each document, from its whole text alone.

    Null and empty texts get the score of a text without any known stem. Repeated rows are returned
    as often as they occur, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(shared.value.score(part["text"]))], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.where(~held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
