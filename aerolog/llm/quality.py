"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet junk often fills just some passages. Each passage is
encoded, gated attention weights say how much it matters, and the weighted sum of the
passages' codes gives the document's score. Encoder, attention and output are learned
together from document labels.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.labels import fold, labelled_sample
from aerolog.llm.texts import map_texts
from aerolog.sources.tables import read_table

PASSAGE_WORDS = 64
HIDDEN = 12
EPOCHS = 400

# Documents that the model is fitted on, half of each label; all documents are scored.
TRAINING_DOCUMENTS = 6_000

# Classes of characters whose shares describe a passage.
CLASSES = ("space", "lower", "upper", "digit", "stop", "ascii symbol", "other")
FEATURES = len(CLASSES) + 6


@functools.cache
def _classes() -> np.ndarray:
    """Code point -> index in ``CLASSES``."""
    table = np.full(0x110000, CLASSES.index("other"), np.int8)
    for point in range(0x3000):
        char = chr(point)
        table[point] = (0 if char.isspace() else 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit()
                        else 4 if char in ".,;:!?'\"()-" else 5 if point < 128 else 6)
    return table


def passage_features(text: str | None) -> np.ndarray:
    """One row for each passage of a whole text: shares of character classes and how words
    repeat. An empty text is one passage of zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    starts = range(0, len(words), PASSAGE_WORDS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    at = np.arange(0, len(words), PASSAGE_WORDS)
    count = np.diff(np.append(at, len(words)))
    characters = np.add.reduceat(lengths, at)
    kinds = _classes()[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    passage = np.repeat(np.arange(len(at)), characters)
    shares = np.bincount(passage * len(CLASSES) + kinds, minlength=len(at) * len(CLASSES))
    shares = shares.reshape(len(at), len(CLASSES)) / characters[:, None]
    distinct = np.array([len(set(words[i:i + PASSAGE_WORDS])) for i in starts]) / count
    repeats = np.array([sum(map(str.__eq__, words[i:i + PASSAGE_WORDS], words[i + 1:i + PASSAGE_WORDS])) for i in starts]) / count
    longest = np.maximum.reduceat(lengths, at)
    rest = [distinct, repeats, characters / count / 10, np.log1p(longest) / 4, count / PASSAGE_WORDS,
            np.full(len(at), np.log1p(len(words)) / 10)]
    return np.column_stack([shares, *rest]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _forward(model: list[np.ndarray], x: np.ndarray, starts: np.ndarray, doc: np.ndarray) -> tuple:
    """Codes, gates, attention and scores; ``starts`` are the documents' first passages."""
    encode, shift, signal, gate, weigh, out, bias = model
    code = np.tanh(x @ encode + shift)
    s, g = np.tanh(code @ signal), _sigmoid(code @ gate)
    matter = (s * g) @ weigh
    matter = np.exp(matter - np.maximum.reduceat(matter, starts)[doc])
    attention = matter / np.add.reduceat(matter, starts)[doc]
    pooled = np.add.reduceat(attention[:, None] * code, starts)
    return code, s, g, attention, pooled, _sigmoid(pooled @ out + bias[0])


def fit(passages: list[np.ndarray], labels: list[int], prior: float = 0.5, seed: int = 0) -> list[np.ndarray]:
    """Learn from documents' passage features and labels, with Adam over the whole sample.

    ``prior`` is the share of label 1 among all labelled documents, which scores reflect
    although the sample is balanced.
    """
    random = np.random.default_rng(seed)
    shapes = ((FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,))
    model = [random.normal(0, 0.4, s) for s in shapes]
    if len(set(labels)) < 2:
        model[5][:], model[6][:] = 0, 9 * (2 * np.mean(labels) - 1) if labels else 0
        return model
    x, y = np.concatenate(passages).astype(np.float64), np.array(labels, np.float64)
    size = np.array([len(p) for p in passages])
    starts, doc = np.concatenate(([0], np.cumsum(size)[:-1])), np.repeat(np.arange(len(size)), size)
    weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean())) / len(y)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    for epoch in range(1, EPOCHS + 1):
        encode, shift, signal, gate, weigh, out, bias = model
        code, s, g, attention, pooled, score = _forward(model, x, starts, doc)
        error = (score - y) * weight
        d_pooled = (error[:, None] * out)[doc]
        d_attention = (d_pooled * code).sum(axis=1)
        d_matter = attention * (d_attention - np.add.reduceat(attention * d_attention, starts)[doc])
        d_s, d_g = (d_matter[:, None] * weigh * k for k in (g * (1 - s * s), s * g * (1 - g)))
        d_code = (attention[:, None] * d_pooled + d_s @ signal.T + d_g @ gate.T) * (1 - code * code)
        slopes = [x.T @ d_code, d_code.sum(axis=0), code.T @ d_s, code.T @ d_g,
                  (s * g).T @ d_matter, pooled.T @ error, np.array([error.sum()])]
        for p, slope, (m, v) in zip(model, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            p -= 0.02 * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.99 ** epoch)) + 1e-9)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> list[np.ndarray]:
    """A model from a bounded, balanced sample of labelled documents.

    Passages are encoded by Spark; only their features, never texts, reach the driver.
    """
    prior = labels.agg(F.avg(F.col("quality").cast("double")).alias("share")).first()["share"]

    def make():
        return lambda texts: {"features": [passage_features(t).ravel().tolist() for t in texts]}

    sample = labelled_sample(docs, labels, "quality", at_most)
    rows = sorted(map_texts(sample, make, "features array<float>", "text", ("label",)).collect())
    passages = [np.array(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(passages, [r["label"] for r in rows], prior or 0.0)


def score_quality(docs: DataFrame, model: list[np.ndarray], text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) of every whole text.

    Null and empty texts are scored as one empty passage.
    """
    def make():
        def of_texts(texts):
            passages = [passage_features(t) for t in texts]
            size = np.array([len(p) for p in passages])
            starts, doc = np.concatenate(([0], np.cumsum(size)[:-1])), np.repeat(np.arange(len(size)), size)
            return {"score": _forward(model, np.concatenate(passages), starts, doc)[-1].tolist()}
        return of_texts

    return map_texts(docs, make, "score double", text, keep)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model of the labels outside fold 0 of 5."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
