"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A merge table cuts a piece of text into tokens by applying its merges in rank order. The
same cut can be found from left to right: two tokens may stand side by side exactly when
merging their joined bytes gives back these two tokens, and a cut in which all neighbours
may stand side by side is the one that the merges make. So each position has one token that
ends there in the cut of what was read so far. The transducer tells it after every byte. Its
state is the set of tokens that may be under way, each with the token before it, which looks
ahead by the longest token at most. At the end of the piece, the last token leads back to the
one before.

Most pieces are short words. All new ones of some texts go through the transducer together, a
byte at a time. A long piece goes alone, by states and transitions that are worked out when it
first needs them, and kept. Which tokens may be neighbours is found out once for both.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pubgraph.llm.memo import Memo, small_batches

# Cuts a text into the pieces that are encoded separately, as published with the ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


NO_TOKEN = 0x7FFFFFFF
LONGEST_TOGETHER = 64  # bytes
TOKENS_AT_ONCE = 65_536


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes the bytes of one piece at a time; see the module's text."""

    MOST_TRANSITIONS = 250_000  # memory bound: beyond it the automaton is built anew

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.token_lengths = np.zeros(max(self.lengths) + 1, np.int64)
        self.token_lengths[list(self.lengths)] = list(self.lengths.values())
        self._build_trie()
        self.halves = Memo(self._merge_to_two, len(ranks))
        self.left_of_border = Memo(lambda token: self._grow(token, -1), len(ranks))
        self.right_of_border = Memo(lambda token: self._grow(token, 0), len(ranks))
        self.adjacent = Memo(self._may_be_adjacent)
        self._reset()

    def _build_trie(self) -> None:
        """The tokens by their bytes: node 0 is the start, ``complete`` has the id that ends at a node."""
        self.longer: dict[int, int] = {}
        complete = [NO_TOKEN]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                grown = self.longer.setdefault(node << 8 | byte, len(complete))
                if grown == len(complete):
                    complete.append(NO_TOKEN)
                node = grown
            complete[node] = rank
        self.complete = np.array(complete)
        steps = np.fromiter(self.longer.items(), np.dtype("i8, i8"), len(self.longer))
        steps.sort()
        self.steps, self.targets = (np.ascontiguousarray(steps[name]) for name in steps.dtype.names)

    def _reset(self) -> None:
        self.adjacent.trim()
        start = ((0,), (NO_TOKEN,))  # the nodes of the tokens under way, and the token before each
        self.states = [start]
        self.numbers = {start: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def _merge_to_two(self, token: bytes) -> list[bytes]:
        """The parts that the merges, lowest rank first, have left before the last one."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks[union], i) for i in range(len(parts) - 1) if (union := parts[i] + parts[i + 1]) in self.ranks]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _grow(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of ``token`` while it is merged, from a byte to the whole.

        Each comes with the rank of the merge that makes it larger.
        """
        parts, rank = [], float("inf")
        while True:
            parts.append((token, rank))
            if len(token) == 1:
                return parts[::-1]
            rank = self.ranks[token]
            token = self.halves[token][side]

    def _may_be_adjacent(self, pair: int) -> bool:
        """Whether no merge crosses the border before both tokens, the first one in the upper 32 bits, are complete."""
        before, after = pair >> 32, self.tokens[pair & 0xFFFFFFFF]
        if len(self.halves[after]) > 2:
            return False  # no merges lead to this token
        if before == NO_TOKEN:
            return True
        before = self.tokens[before]
        left, right = self.left_of_border[before], self.right_of_border[after]
        i = j = 0
        while True:
            (end, end_grows), (start, start_grows) = left[i], right[j]
            crossing = self.ranks.get(end + start)
            if crossing is not None and crossing < end_grows and crossing <= start_grows:
                return False
            if end_grows <= start_grows:
                if i + 1 == len(left):
                    return True
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the token that ends with this byte."""
        nodes, tokens_before = [], []
        for node, before in zip(*self.states[state]):
            grown = self.longer.get(node << 8 | byte)
            if grown is None:
                continue
            nodes.append(grown)
            tokens_before.append(before)
            token = int(self.complete[grown])
            if token != NO_TOKEN and self.adjacent[before << 32 | token]:
                ending = token
        target = (*nodes, 0), (*tokens_before, ending)
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        found = self.transitions[state << 8 | byte] = (number, ending)
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.transitions) > self.MOST_TRANSITIONS:
            self._reset()
        endings, state, known = [], 0, self.transitions.get
        for byte in piece:
            state, ending = known(state << 8 | byte) or self._step(state, byte)
            endings.append(ending)
        ids, end = [], len(piece)
        while end:
            ids.append(endings[end - 1])
            end -= self.lengths[ids[-1]]
        return ids[::-1]


    def encode_together(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as 32-bit numbers; the pieces are short and not empty."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")  # those still under way are always the first ones
        lengths = lengths[order]
        longest = int(lengths.max(initial=0))
        text = np.frombuffer(b"".join(pieces[i].ljust(longest, b"\0") for i in order.tolist()), np.uint8).reshape(len(pieces), longest)
        endings = np.zeros((longest, len(pieces)), np.int64)
        piece, node, before = np.arange(len(pieces)), np.zeros(len(pieces), np.int64), np.full(len(pieces), NO_TOKEN)
        for at in range(longest):
            step = node << 8 | text[piece, at]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            goes_on = self.steps[found] == step
            piece, node, before = piece[goes_on], self.targets[found[goes_on]], before[goes_on]
            token = self.complete[node]
            complete = np.flatnonzero(token != NO_TOKEN)
            pairs, place = np.unique(before[complete] << 32 | token[complete], return_inverse=True)
            adjacent = np.fromiter(map(self.adjacent.__getitem__, pairs.tolist()), bool, len(pairs))
            ends = complete[adjacent[place]]
            endings[at, piece[ends]] = token[ends]
            under_way = int(np.searchsorted(-lengths, -(at + 1)))
            stays = piece < under_way
            start = np.arange(under_way)
            piece = np.concatenate([piece[stays], start])
            node = np.concatenate([node[stays], np.zeros(under_way, np.int64)])
            before = np.concatenate([before[stays], endings[at, :under_way]])
        self.adjacent.trim()

        back, of_piece, left = [], np.arange(len(pieces)), lengths
        while len(of_piece):
            ids = endings[left - 1, of_piece]
            back.append((of_piece, ids))
            left = left - self.token_lengths[ids]
            of_piece, left = of_piece[left > 0], left[left > 0]
        counts = np.zeros(len(pieces), np.int64)
        for of_piece, _ in back:
            counts[of_piece] += 1
        flat, ends = np.empty(counts.sum(), "<i4"), counts.cumsum()
        for steps_back, (of_piece, ids) in enumerate(back, 1):
            flat[ends[of_piece] - steps_back] = ids
        encoded: list[bytes] = [b""] * len(pieces)
        packed = flat.tobytes()
        for i, start, end in zip(order.tolist(), (4 * (ends - counts)).tolist(), (4 * ends).tolist()):
            encoded[i] = packed[start:end]
        return encoded


class Pieces:
    """The ids of pieces that were met lately, as 32-bit numbers."""

    def __init__(self, transducer: Transducer, limit: int = 100_000):
        self.transducer, self.limit = transducer, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of(self, pieces: set[str]) -> dict[str, bytes]:
        found, new = {}, []
        for piece in pieces:
            ids = self.recent.get(piece) or self.older.get(piece)
            if ids is None:
                new.append(piece)
            else:
                found[piece] = ids
        raw = [piece.encode() for piece in new]
        short = [i for i, piece in enumerate(raw) if len(piece) <= LONGEST_TOGETHER]
        found.update(zip([new[i] for i in short], self.transducer.encode_together([raw[i] for i in short])))
        for piece, long in zip(new, raw):
            if len(long) > LONGEST_TOGETHER:
                found[piece] = np.array(self.transducer.encode(long), "<i4").tobytes()
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        self.recent.update(found)
        return found


class Tokenizer:
    """The ranks on every executor: one broadcast, bounded by the size of the vocabulary."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = spark.sparkContext.broadcast(ranks)
        self.split_pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """The token ids of each whole text; null and empty texts have none."""
        return _iterator_udf(self._encoded(), "array<int>")(text)

    def encode_and_restore(self, text: Column) -> Column:
        """(ids, restored): the token ids, and whether decoding them gives the text back (null: empty)."""
        encoded, ranks = self._encoded(), self.ranks

        def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = {rank: token for token, rank in ranks.value.items()}.__getitem__
            few = []

            def noted() -> Iterator[pa.Array]:
                for texts in small_batches(batches):
                    few.append(texts)
                    yield texts

            for ids in encoded(noted()):
                texts = few.pop().to_pylist()
                restored = [_decoded(_ids(row), token) == (text or "") for row, text in zip(ids, texts)]
                yield pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

        return _iterator_udf(checked, "struct<ids: array<int>, restored: boolean>")(text)

    def _encoded(self):
        ranks, pattern = self.ranks, self.split_pattern

        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Built for each task and freed with it: an idle worker holds no memory.
            split, pieces = regex.compile(pattern).findall, Pieces(Transducer(ranks.value))
            for texts in small_batches(batches):
                rows = [split(text or "") for text in texts.to_pylist()]
                ids = pieces.ids_of(set(chain.from_iterable(rows)))
                rows = [b"".join(map(ids.__getitem__, row)) for row in rows]
                ends = np.cumsum([0, *map(len, rows)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))

        return ids_of

    def decode(self, ids: Column, tokens_at_once: int = TOKENS_AT_ONCE) -> Column:
        """The text of each list of ids, decoded as a stream of bytes; null: empty.

        A character may be spread over several tokens; bytes that form none become U+FFFD.
        """
        ranks = self.ranks

        def texts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = {rank: token for token, rank in ranks.value.items()}.__getitem__
            for batch in small_batches(batches):
                yield pa.array([_decoded(_ids(row), token, tokens_at_once) for row in batch], pa.string())

        return _iterator_udf(texts_of, "string")(ids)


def _ids(row: pa.ListScalar) -> np.ndarray:
    return np.empty(0, np.int32) if row.values is None else row.values.to_numpy()


def _decoded(ids: np.ndarray, token, tokens_at_once: int = TOKENS_AT_ONCE) -> str:
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [utf8.decode(b"".join(map(token, ids[i : i + tokens_at_once].tolist()))) for i in range(0, len(ids), tokens_at_once)]
    return "".join([*parts, utf8.decode(b"", True)])


def _iterator_udf(function, returned: str):
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, returned)
