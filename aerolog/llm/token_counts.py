"""Token counts under a unigram model, by dynamic programming shared over a trie.

The best segmentation of a string is found left to right: each position keeps the best
score that reaches it and the number of tokens on that path. These values depend on the
bytes before the position alone, so pre-tokens with a common prefix share them. Distinct
pre-tokens are put in a trie whose nodes hold the values, each computed once; the count at
a pre-token's last node is its number of tokens.
"""

from __future__ import annotations

import math

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from aerolog.llm.bpe import SPLIT_PATTERN, read_ranks, tokenizer_file
from aerolog.llm.texts import kept, map_texts
from aerolog.sources.tables import read_table

# Trie nodes at which a task starts a new trie, so that memory is bounded.
MAX_NODES = 1_000_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities of tokens by Zipf's law over the vocabulary's frequency order.

    A single byte is ranked last, as it stands for text that no longer token covers.
    """
    weights = {t: 1 / (len(ranks) if len(t) == 1 else r + 1) for t, r in ranks.items()}
    total = math.log(sum(weights.values()))
    return {token: math.log(w) - total for token, w in weights.items()}


class CountingTrie:
    """Numbers of tokens of pre-tokens in their best segmentation.

    Of equally good segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        # Tokens by their last byte's path backwards: reading a trie path from its end
        # stops as soon as no token ends that way.
        self.ends = {token[-n:] for token in scores for n in range(1, len(token) + 1)}
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        # Counts at the last nodes of the pre-tokens met so far.
        self.counts: dict[str, int] = {}

    def counts_of(self, pieces: set[str]) -> dict[str, int]:
        """Tokens of at least these pre-tokens; new ones are inserted in sorted order, which
        walks the trie depth first."""
        if len(self.best) > MAX_NODES:
            self.clear()
        for piece in sorted(pieces.difference(self.counts)):
            self.counts[piece] = self.count(piece.encode())
        return self.counts

    def count(self, piece: bytes) -> int:
        """Tokens of ``piece``, inserting the nodes that are new."""
        node, path = 0, [0]
        for end, byte in enumerate(piece, 1):
            key = node * 256 + byte
            node = self.next.get(key)
            if node is None:
                node = self.next[key] = len(self.best)
                self.best.append(self._forward(piece, end, path))
            path.append(node)
        return -self.best[node][1]

    def _forward(self, piece: bytes, end: int, path: list[int]) -> tuple[float, int]:
        """The best (score, -tokens) at ``end``, from those of the nodes before it."""
        found = []
        for start in range(end - 1, -1, -1):
            token = piece[start:end]
            if token in self.scores:
                score, fewer = self.best[path[start]]
                found.append((score + self.scores[token], fewer - 1))
            elif token not in self.ends:
                break
        if not found:
            raise ValueError("the vocabulary lacks a single byte")
        return max(found)


def _trie(scores: Broadcast) -> CountingTrie:
    return kept(("token counts", scores), lambda: CountingTrie(scores.value))


def count_tokens(docs: DataFrame, scores: dict[bytes, float], text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``keep`` columns, ``n_pretokens`` and ``n_tokens`` of every whole text.

    Each distinct pre-token is counted once while its task's trie lasts. A null or empty text has none. Repeated rows stay; other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def make():
        trie, split = _trie(shared), regex.compile(pattern).findall

        def of_texts(texts):
            pieces = [split(t or "") for t in texts]
            tokens = trie.counts_of(set().union(*pieces))
            return {"n_pretokens": list(map(len, pieces)),
                    "n_tokens": [sum(map(tokens.__getitem__, p)) for p in pieces]}
        return of_texts

    return map_texts(docs, make, "n_pretokens long, n_tokens long", text, keep)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pre-tokens and unigram tokens of every document, to plan a training run's budget."""
    scores = zipf_scores(read_ranks(tokenizer_file()))
    return count_tokens(read_table(spark, sf_dir, "documents"), scores)
