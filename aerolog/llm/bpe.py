"""Byte-level BPE as a finite-state transducer, and streaming decoding of token ids.

Merging by rank has a local rule: a sequence of tokens is the encoding of its bytes exactly
when each pair of neighbours is the encoding of its own bytes. That makes BPE a
finite-state job. While reading, every start of a vocabulary token is a hypothesis; a token
that completes one must fit the token before it. The hypotheses alive after a byte, with
the tokens they don't agree on yet, form one state of a deterministic transducer. States
are made when first reached, and a token is written as soon as all hypotheses share it,
at most one vocabulary token's length behind the input.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from itertools import chain

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from aerolog.llm.texts import TextFunction, kept, map_texts
from aerolog.sources.tables import read_table

# The split pattern of the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Sizes at which a task drops its caches and starts them anew, so that memory is bounded.
MAX_STATES = 300_000
MAX_PIECES = 300_000
MAX_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file of ``base64 id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_file(name: str = RANK_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Transducer:
    """Encodes byte strings with ``ranks`` in one pass from left to right."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The vocabulary as a trie: (node * 256 + byte) -> (the next node, 0 if no token goes
        # on from there, and the token that ends there or -1). Node 0 is the root.
        nodes = {b"": 0}
        for token in ranks:
            for n in range(1, len(token)):
                nodes.setdefault(token[:n], len(nodes))
        self.trie: dict[int, tuple[int, int]] = {
            nodes[start[:-1]] * 256 + start[-1]: (nodes.get(start, 0), ranks.get(start, -1))
            for start in nodes.keys() | ranks.keys() if start}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int, int]]] = {}
        self.pairs: dict[int, bool] = {}
        self._clear()

    def _clear(self) -> None:
        """Forget all states but the start.

        A state is the last token written and the hypotheses, two items for each: the tokens
        not yet written and the trie node of the bytes after them. The newest hypothesis is at
        the root, its tokens being what remains if the input ends here.
        """
        start = (-1, ((), 0))
        self.states: list[tuple[int, tuple]] = [start]
        self.numbers: dict[tuple[int, tuple], int] = {start: 0}
        # (state * 256 + byte) -> the next state, and the tokens written if there are any.
        self.next: dict[int, int] = {}
        self.written: dict[int, tuple[int, ...]] = {}

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int, int]]:
        """The parts that lie at one end of a token while its bytes are merged.

        Each comes with the rank reached when it is made and the rank of the merge that
        takes it up. A token that its own merges don't make has no parts.
        """
        if (token, right) not in self.edges:
            data, none = self.tokens[token], len(self.ranks)
            parts, reached, end = [data[i:i + 1] for i in range(len(data))], -1, -1 if right else 0
            found, since = [], -1
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, none), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == none:
                    break
                reached = max(reached, rank)
                if at == (len(parts) - 2 if right else 0):
                    found.append((parts[end], since, rank))
                    since = reached
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token, right] = [*found, (data, since, none)] if len(parts) == 1 else []
        return self.edges[token, right]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding; ``left`` is -1 at the start.

        It can't if at some time the parts on both sides of the border would merge before
        either is taken up on its own side.
        """
        key = (left + 1) * len(self.ranks) + right
        fit = self.pairs.get(key)
        if fit is None:
            if len(self.pairs) > MAX_PAIRS:
                self.pairs.clear()
            fit = self.pairs[key] = self._fits(left, right)
        return fit

    def _fits(self, left: int, right: int) -> bool:
        ours = self.edge(right, False)
        if left < 0 or not ours:
            return bool(ours)
        theirs, ranks = self.edge(left, True), self.ranks
        i = j = 0
        while True:
            (a, _, a_end), (b, _, b_end) = theirs[i], ours[j]
            rank = ranks.get(a + b)
            if rank is not None and rank < a_end and rank <= b_end:
                return False
            if i == len(theirs) - 1 and j == len(ours) - 1:
                return True
            if j == len(ours) - 1 or i < len(theirs) - 1 and a_end <= b_end:
                i += 1
            else:
                j += 1

    def step(self, number: int, byte: int) -> int:
        """Make the transition of a state that reads ``byte``; gives the next state.

        What is written are the tokens that all hypotheses now share.
        """
        last, hypotheses = self.states[number]
        trie, alive, whole = self.trie.get, [], None
        items = iter(hypotheses)
        for tokens, node in zip(items, items, strict=True):
            found = trie(node * 256 + byte)
            if found is None:
                continue
            node, token = found
            if token >= 0 and whole is None and self.fits(tokens[-1] if tokens else last, token):
                whole = (*tokens, token)
            if node:
                alive += (tokens, node)
        if whole is None:
            raise ValueError("the ranks lack a single byte or are no BPE merges")
        alive += (whole, 0)
        # The oldest hypothesis has mostly nothing unwritten, and then nothing is shared.
        shared = alive[0]
        if shared:
            for tokens in alive[2::2]:
                while tokens[:len(shared)] != shared:
                    shared = shared[:-1]
        if shared:
            self.written[number * 256 + byte] = shared
            n, last = len(shared), shared[-1]
            alive[::2] = [tokens[n:] for tokens in alive[::2]]
        state = (last, tuple(alive))
        then = self.numbers.setdefault(state, len(self.states))
        if then == len(self.states):
            self.states.append(state)
        self.next[number * 256 + byte] = then
        return then

    def encode(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one piece. A piece that is itself a token stays whole."""
        if data in self.ranks:
            return (self.ranks[data],)
        if len(self.states) > MAX_STATES:
            self._clear()
        follow, written, state, out = self.next, self.written, 0, []
        for byte in data:
            key = state * 256 + byte
            state = follow.get(key)
            if state is None:
                state = self.step(key >> 8, byte)
            if key in written:
                out += written[key]
        return (*out, *self.states[state][1][-2])


class _Pieces(dict):
    """Token ids of pieces, encoded when first asked for."""

    __slots__ = ("older", "transducer")

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.transducer.encode(piece.encode("utf-8"))
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Drop the pieces that weren't asked for since the last call."""
        self.older = dict(self)
        self.clear()


class Encoder:
    """Encodes whole texts: split by the pattern, then each distinct piece once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(Transducer(ranks))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of ``text``; none for null or an empty text."""
        if len(self.pieces) > MAX_PIECES:
            self.pieces.forget()
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text or ""))))


class _Held(dict):
    """Decoder state, the bytes of an unfinished character: id -> (text, next state)."""

    __slots__ = ("decoder", "held")

    def __init__(self, decoder: Decoder, held: bytes):
        super().__init__()
        self.decoder = decoder
        self.held = held

    def __missing__(self, token: int) -> tuple[str, _Held]:
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        text = utf8.decode(self.held + self.decoder.tokens[token])
        step = self[token] = (text, self.decoder.state(utf8.getstate()[0]))
        return step


class Decoder:
    """Turns a stream of ids into text, holding back only an unfinished character.

    ``feed`` may be called with chunks of any length; bytes that can't be UTF-8 become
    U+FFFD, as does a character that is unfinished at ``finish``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.states: dict[bytes, _Held] = {}
        self.now = self.state(b"")

    def state(self, held: bytes) -> _Held:
        if held not in self.states:
            self.states[held] = _Held(self, held)
        return self.states[held]

    def feed(self, ids: list[int]) -> str:
        state, out = self.now, []
        for token in ids:
            text, state = state[token]
            out.append(text)
        self.now = state
        return "".join(out)

    def finish(self) -> str:
        """The replacement for an unfinished character, if any; ready for the next text."""
        left, self.now = self.now.held, self.state(b"")
        return left.decode("utf-8", "replace")


def _coders(ranks: Broadcast) -> tuple[Encoder, Decoder]:
    """One encoder and decoder for all tasks of a Python worker, so that caches stay warm."""
    return kept(("bpe", ranks), lambda: (Encoder(ranks.value), Decoder(ranks.value)))


def _uncollected(of_texts: TextFunction) -> TextFunction:
    """``of_texts`` with the cyclic garbage collector paused during each call.

    The coders' caches hold many small tuples and no cycles, and the collector would go
    through them again and again as they grow.
    """
    def run(texts: list) -> dict[str, list]:
        collects = gc.isenabled()
        gc.disable()
        try:
            return of_texts(texts)
        finally:
            if collects:
                gc.enable()
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and ``token_ids`` of every whole text.

    A null or empty text has no tokens. Repeated rows stay repeated; an empty table gives
    an empty result. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder, _ = _coders(shared)

        def of_texts(texts):
            ids = [encoder.encode(t) for t in texts]
            return {"n_tokens": list(map(len, ids)), "token_ids": ids}
        return _uncollected(of_texts)

    return map_texts(docs, make, "n_tokens long, token_ids array<int>", text, keep)


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens, the SHA-256 of its ids and of the decoded text.

    Ids are written in decimal and joined by commas. Encoding and decoding share one pass,
    so ids never leave the task. Null and empty texts give the digests of nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder, decoder = _coders(shared)
        decimal = {i: str(i) for i in shared.value.values()}.__getitem__

        def of_texts(texts):
            out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in texts:
                ids = encoder.encode(text)
                decoded = decoder.feed(ids) + decoder.finish()
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
            return out
        return _uncollected(of_texts)

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; see :func:`round_trip_digests`."""
    return round_trip_digests(read_table(spark, sf_dir, "documents"), read_ranks(tokenizer_file()))
