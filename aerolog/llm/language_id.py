"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter three-gram is its letters' vectors,
permuted by their positions and multiplied (bound) component by component. A text is the
sum (bundle) of its three-grams, and a language the sum of its texts' unit vectors. A
document belongs to the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.labels import fold
from aerolog.llm.texts import map_texts
from aerolog.sources.tables import read_table

DIMENSIONS = 1024

# Documents of each language that its prototype is fitted on, at most about; every document is
# classified.
TRAINING_DOCUMENTS = 5_000

UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Code point -> lower-case letter, 0 for everything that is no letter."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            table[point] = ord(letter.lower()[0])
    return table


@functools.lru_cache(maxsize=20_000)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct three-grams of a text, as 63-bit numbers, with their counts.

    Runs of other characters count as one space; a text without letters has none.
    """
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.concatenate(([0], letters, [0]))
    letters = letters[np.concatenate(([True], (letters[1:] > 0) | (letters[:-1] > 0)))]
    return np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of whole texts; zero for a text without letters."""
    found = [_grams(t) for t in texts]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    counts = np.zeros((len(texts), len(grams)), np.float32)
    counts[np.repeat(np.arange(len(texts)), [len(g) for g, _ in found]), where] = np.concatenate([c for _, c in found])
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(grams), 4096):
        bound = np.ones((len(grams[at:at + 4096]), DIMENSIONS), np.int8)
        for position, shift in enumerate((42, 21, 0)):
            letters, index = np.unique(grams[at:at + 4096] >> shift & 0x1FFFFF, return_inverse=True)
            bound *= np.stack([np.roll(_letter_vector(int(x)), position) for x in letters])[index]
        vectors += counts[:, at:at + 4096] @ bound.astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def fit_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id",
                   at_most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """A unit prototype for each language of ``docs``, less what all languages share.

    Rows without text or language teach nothing. Of a language with more than
    ``at_most`` rows, a share chosen by a hash of the id is used; others are used whole. The bundles are summed by Spark; only one vector
    for each language reaches the driver.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = usable.groupBy(lang).agg(F.count(F.lit(1)).alias("_rows"))
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000))
    chosen = usable.join(F.broadcast(rows), lang).where(spread * F.col("_rows") < at_most * 1_000_000)

    def make():
        return lambda texts: {"vector": text_vectors(texts).tolist()}

    sums = (map_texts(chosen, make, "vector array<float>", text, (lang,))
            .select(F.col(lang).alias("lang"), F.posexplode("vector").alias("at", "x"))
            .groupBy("lang", "at").agg(F.sum("x").alias("x")).collect())
    bundles: dict[str, np.ndarray] = {}
    for row in sums:
        bundles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["x"]
    unit = {k: v / np.linalg.norm(v) for k, v in bundles.items() if v.any()}
    if len(unit) < 2:
        return unit
    shared = np.mean(list(unit.values()), axis=0)
    return {k: (v - shared) / max(np.linalg.norm(v - shared), 1e-12) for k, v in sorted(unit.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    The score is the chosen language's share in a softmax over the cosines. A null text,
    one without letters, or any text if no language was learned, is ``und`` with score 0.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[k] for k in names], np.float32).reshape(len(names), DIMENSIONS)

    def make():
        def of_texts(texts):
            vectors = text_vectors(texts)
            if not names:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
            cosines = (vectors @ matrix.T).astype(np.float64)
            odds = np.exp(10 * (cosines - cosines.max(axis=1, keepdims=True)))
            score, best, any_letter = 1 / odds.sum(axis=1), cosines.argmax(axis=1), vectors.any(axis=1)
            return {"lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, any_letter, strict=True)],
                    "score": np.where(any_letter, score, 0.0).tolist()}
        return of_texts

    return map_texts(docs, make, "lang_pred string, score double", text, keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from prototypes of two thirds of the documents.

    Fold 1 of 3 is held out of fitting and marked ``held_out``.
    """
    docs = read_table(spark, sf_dir, "documents")
    prototypes = fit_prototypes(docs.where(fold("doc_id", 3) != 1))
    return identify_language(docs, prototypes).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
