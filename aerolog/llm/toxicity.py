"""Toxicity scores from bags of subwords.

A word is the bag of its character n-grams and itself, each with an embedding. Embeddings are averaged over a passage and a linear softmax turns the average into a
score; both are trained jointly. A misspelt insult shares most n-grams, and so most of its
vector, with the known spelling. Few words make a document toxic, so its score is that of
its most toxic passage, however long the rest is.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.labels import fold, labelled_sample
from aerolog.llm.texts import kept, map_texts, saved
from aerolog.sources.tables import read_table

DIMENSIONS = 4
PASSAGE_WORDS = 6
EPOCHS = 30
DECAY = 1e-5

# Subwords in fewer documents of the sample get no vector: they would be learned by heart.
LEAST_DOCUMENTS = 5

# Documents that the model is fitted on, and the length of their texts together. Texts are
# learned and scored whole.
TRAINING_DOCUMENTS = 3_000
TRAINING_CHARACTERS = 24_000_000

MAX_WORDS = 500_000

_words = re.compile(r"""[^\s.,;:!?()"]+""").findall


def subwords(word: str) -> list[str]:
    """A word and its n-grams of 3 and 4 characters, with its ends marked."""
    marked = f"<{word}>"
    return [marked, *[marked[i:i + 3] for i in range(len(marked) - 2)],
            *[marked[i:i + 4] for i in range(len(marked) - 3)]]


def fit(texts: list[str], labels: list[int], seed: int = 0) -> dict[str, float]:
    """The log odds that each subword adds, its embedding times the softmax weights.

    The empty string has the bias. First every passage learns its document's label; in the
    second half of the epochs only the most toxic passage of each document does. Adam steps
    over all of the sample.
    """
    if len(set(labels)) < 2:
        return {"": -9.0 if 1 not in labels else 9.0}
    split = [_words(t.lower()) or [""] for t in texts]
    vocabulary: dict[str, int] = {}
    word = np.array([vocabulary.setdefault(w, len(vocabulary)) for ws in split for w in ws])
    names: dict[str, int] = {}
    grams = [[names.setdefault(g, len(names)) for g in subwords(w)] for w in vocabulary]
    size = np.array([len(g) for g in grams])
    gram = np.concatenate(grams)
    doc_of_word = np.repeat(np.arange(len(split)), [len(ws) for ws in split])
    seen = np.unique(doc_of_word * len(vocabulary) + word) % len(vocabulary)
    in_docs = np.bincount(gram, np.repeat(np.bincount(seen, minlength=len(vocabulary)), size))
    common = in_docs[gram] >= LEAST_DOCUMENTS
    used, gram = np.unique(gram[common], return_inverse=True)
    owner = np.repeat(np.arange(len(size)), size)[common]
    by_gram = np.argsort(gram, kind="stable")
    gram_starts = np.searchsorted(gram[by_gram], np.arange(len(used)))
    word_of_gram = owner[by_gram]
    starts = np.searchsorted(owner, np.arange(len(size)))
    some = np.bincount(owner, minlength=len(size)) > 0
    gram = np.append(gram, 0)
    by_word = np.argsort(word, kind="stable")
    word_starts = np.searchsorted(word[by_word], np.arange(len(size)))
    lengths = [min(PASSAGE_WORDS, len(ws) - at) for ws in split for at in range(0, len(ws), PASSAGE_WORDS)]
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    passage = np.repeat(np.arange(len(lengths)), lengths)
    per_doc = np.array([-(-len(ws) // PASSAGE_WORDS) for ws in split])
    doc = np.repeat(np.arange(len(split)), per_doc)
    doc_starts = np.concatenate(([0], np.cumsum(per_doc)[:-1]))
    target = np.array(labels, np.float32)[doc]
    total = np.add.reduceat(size[word], first).astype(np.float32)

    random = np.random.default_rng(seed)
    params = [random.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32),
              random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for epoch in range(EPOCHS):
        table, weights, bias = params
        words = np.add.reduceat(table[gram], starts) * some[:, None]
        mean = np.add.reduceat(words[word], first) / total[:, None]
        odds = mean @ weights + bias
        chance = 1 / (1 + np.exp(odds[:, 0] - odds[:, 1]))
        share = 1 / per_doc[doc]
        if epoch >= EPOCHS // 2:
            share = (chance == np.maximum.reduceat(chance, doc_starts)[doc]).astype(np.float32)
        error = (chance - target) * share / len(split)
        d_odds = np.stack([-error, error], axis=1).astype(np.float32)
        d_words = np.add.reduceat((d_odds @ weights.T / total[:, None])[passage][by_word], word_starts)
        slopes = [np.add.reduceat(d_words[word_of_gram], gram_starts), mean.T @ d_odds, d_odds.sum(axis=0)]
        for p, g, (m, v) in zip(params, slopes, moments, strict=True):
            g = g + DECAY * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9 ** (epoch + 1))) / (np.sqrt(v / (1 - 0.99 ** (epoch + 1))) + 1e-8)
    table, weights, bias = params
    strings = list(names)
    adds = (table @ (weights[:, 1] - weights[:, 0])).tolist()
    return {"": float(bias[1] - bias[0])} | {strings[u]: a for u, a in zip(used, adds, strict=True)}


class Scorer:
    """Scores whole texts with a fitted model; each distinct word is looked up once."""

    def __init__(self, model: dict[str, float]):
        self.model = model
        self.known: dict[str, tuple[float, int]] = {}

    def score(self, text: str | None) -> float:
        """The chance of the most toxic passage; 0 if there are no words."""
        words = _words((text or "").lower())
        if not words:
            return 0.0
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known, adds = self.known, self.model.get
        for word in set(words).difference(known):
            grams = subwords(word)
            known[word] = (sum(filter(None, map(adds, grams))), len(grams))
        odds, counts = np.array([known[w] for w in words]).T
        at = np.arange(0, len(words), PASSAGE_WORDS)
        best = (np.add.reduceat(odds, at) / np.add.reduceat(counts, at)).max() + self.model[""]
        return float(1 / (1 + np.exp(-np.clip(best, -50, 50))))


def _scorer(model: Broadcast) -> Scorer:
    return kept(("toxicity", model), lambda: Scorer(model.value))


def score_toxicity(docs: DataFrame, model: dict[str, float], text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) of every whole text; null and empty texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = _scorer(shared)
        return lambda texts: {"score": [scorer.score(t) for t in texts]}

    return map_texts(docs, make, "score double", text, keep)


def fit_toxicity(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS,
                 characters: int = TRAINING_CHARACTERS) -> dict[str, float]:
    """A model from a balanced sample of about ``at_most`` labelled documents of any length.

    Where their texts together exceed ``characters``, texts are taken in random order as long
    as they fit.
    """
    sample = saved(labelled_sample(docs, labels, "toxic", at_most).withColumn("place", F.xxhash64("text")), "toxicity_sample")
    room, chosen = characters, set()
    for place, size in sorted(map(tuple, sample.select("place", F.length("text")).distinct().collect())):
        if size <= room:
            room -= size
            chosen.add(place)
    rows = sample.where(F.col("place").isin(chosen)).collect()
    rows.sort(key=lambda r: (r["text"], r["label"]))
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels outside fold 0 of 5."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
