"""Finding benchmark passages in documents by a prefix-filtered join of word windows.

A document leaks an item if it holds a window of the item's words in their order. Windows
are sets of three-word shingles. A document that holds a window holds all its shingles, so
by the prefix filter it is enough to join on one of them, and the rarest one joins the fewest
documents: shingles are ordered by how often the whole corpus has them. Each match gives
the place where the window would lie; the places outside the document are dropped and the
rest verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.texts import ROWS_AT_ONCE, map_texts, saved
from aerolog.sources.tables import read_table

WINDOW = 10
SHINGLE = 3

# Text of benchmark items that is searched for at once. Larger benchmarks are searched for
# in several passes, so what each task holds is bounded.
BLOCK_BYTES = 4_000_000

# Words in UTF-8: ASCII letters and digits, and every character beyond ASCII.
_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; none for null."""
    return _words((text or "").encode("utf-8").lower())


class Windows:
    """The windows of some benchmark items, and the shingles they are found by.

    ``items`` are pairs of id and text. An item shorter than a window is one window.
    """

    def __init__(self, items: list[tuple[str, str | None]], length: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        found: dict[tuple[int, ...], set[int]] = {}
        for at, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - length + 1) if words else 0):
                found.setdefault(tuple(words[start:start + length]), set()).add(at)
        self.base = len(self.numbers) + 1
        self.owners = list(found.values())
        self.size = np.array([len(w) for w in found], np.int64)
        self.words = np.zeros((len(found), length), np.int64)
        for at, window in enumerate(found):
            self.words[at, :len(window)] = window
        self.all = np.unique(np.concatenate([np.empty(0, np.int64), *(
            self._codes(self.words[i, :n]) for i, n in enumerate(self.size))]))
        self.find_by(np.zeros(len(self.all), np.int64))

    def _codes(self, words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
        """One number for each shingle; fewer words than a shingle's are one shingle."""
        size = min(size, len(words))
        code = np.zeros(max(0, len(words) - size + 1), np.int64)
        for k in range(size):
            code = code * self.base + words[k:len(words) - size + 1 + k]
        return code

    def find_by(self, frequency: np.ndarray) -> None:
        """Choose each window's rarest shingle, given how often each of ``all`` occurs."""
        chosen, offset = np.zeros(len(self.size), np.int64), np.zeros(len(self.size), np.int64)
        for i, n in enumerate(self.size):
            codes = self._codes(self.words[i, :n])
            offset[i] = np.argmin(frequency[np.searchsorted(self.all, codes)])
            chosen[i] = codes[offset[i]]
        self.order = np.argsort(chosen, kind="stable")
        self.chosen, self.offset = chosen[self.order], offset[self.order]

    def shingles(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A document's word numbers, and codes and places of shingles made of item words."""
        known = self.numbers.get
        numbers = np.array([known(w, 0) for w in words], np.int64)
        codes, places = [], []
        for size in range(1, min(SHINGLE, len(words)) + 1):
            if size < SHINGLE and not (self.size == size).any():
                continue
            inside = numbers > 0
            whole = np.logical_and.reduce([inside[k:len(words) - size + 1 + k] for k in range(size)])
            place = np.flatnonzero(whole)
            if size == SHINGLE:
                codes.append(self._codes(numbers)[place])
            else:
                codes.append(self._codes(numbers, size)[place])
            places.append(place)
        empty = np.empty(0, np.int64)
        return numbers, np.concatenate([empty, *codes]), np.concatenate([empty, *places])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Ranges of word positions (end exclusive) inside windows, and the items' ids."""
        numbers, codes, places = self.shingles(words)
        first, last = (np.searchsorted(self.chosen, codes, side) for side in ("left", "right"))
        many = last - first
        if not many.any():
            return [], []
        at = np.repeat(first - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        start, window = np.repeat(places, many) - self.offset[at], self.order[at]
        inside = (start >= 0) & (start + self.size[window] <= len(words))
        start, window = start[inside], window[inside]
        same = np.ones(len(start), bool)
        for k in range(self.words.shape[1]):
            short = self.size[window] <= k
            same &= short | (numbers[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
        start, window = start[same], window[same]
        ranges = sorted({(int(s), int(s + n)) for s, n in zip(start, self.size[window], strict=True)})
        merged: list[tuple[int, int]] = []
        for begin, end in ranges:
            if merged and begin <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((begin, end))
        owners = set().union(*(self.owners[w] for w in set(window.tolist())))
        return merged, sorted({self.items[o] for o in owners})


def _frequencies(docs: DataFrame, windows: Windows, text: str) -> np.ndarray:
    """How often each shingle of the windows occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        total = np.zeros(len(windows.all) + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for t in batch.slice(at, ROWS_AT_ONCE).column(0).to_pylist():
                    codes = windows.shingles(words_of(t))[1]
                    where = np.searchsorted(windows.all, codes)
                    known = windows.all[np.minimum(where, len(windows.all) - 1)] == codes
                    total += np.bincount(where[known], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

    if not len(windows.all):
        return np.zeros(0, np.int64)
    counts = docs.select(F.make_valid_utf8(text)).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(windows.all), np.int64)
    for row in counts.collect():
        frequency[row["at"]] = row["n"]
    return frequency


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       keep: tuple[str, ...] = ("doc_id",), length: int = WINDOW) -> DataFrame:
    """``keep`` columns, ``n_words``, and where and from which items benchmark windows occur.

    ``hits`` holds ranges of word positions, end exclusive; ``items`` the ids as text. Null
    and empty documents have no words, null and empty items no windows. Repeated items
    count once; a null id is the empty string. The benchmark is handled in blocks of
    bounded size; documents are never shuffled.
    """
    wanted = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = wanted.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found, hits, items = docs.select(*keep, *([] if text in keep else [text])), [], []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in part.collect()], length)
        windows.find_by(_frequencies(docs, windows, text))
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def make(shared=shared, block=block):
            windows = shared.value

            def of_texts(texts):
                words = [words_of(t) for t in texts]
                each = [windows.find(w) for w in words]
                return {f"_words{block}": list(map(len, words)),
                        f"_hits{block}": [[{"start": s, "end": e} for s, e in h] for h, _ in each],
                        f"_items{block}": [i for _, i in each]}
            return of_texts

        columns = f"_words{block} long, _hits{block} array<struct<start: int, end: int>>, _items{block} array<string>"
        last = block == blocks - 1
        carried = [c for c in found.columns if c != text or text in keep or not last]
        found = map_texts(found, make, columns, text, tuple(carried))
        found = found if last else saved(found, "benchmark-block")
        hits.append(f"_hits{block}")
        items.append(f"_items{block}")
    return found.select(*keep, F.col("_words0").alias("n_words"), F.array_sort(F.concat(*hits)).alias("hits"),
                        F.array_sort(F.array_distinct(F.concat(*items))).alias("items"))


def words_hit(hits: Column) -> Column:
    """Number of words inside sorted ranges that may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, start, lambda a, x: F.struct(
        F.greatest(a["end"], x["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n")))["n"]


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words lie in 10-word windows of benchmark items, and of which."""
    found = benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", words_hit(F.col("hits")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
