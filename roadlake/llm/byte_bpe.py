"""Byte-level BPE encoding and decoding of whole texts.

Applying merges by rank splits a string so that re-encoding any two adjacent
tokens alone leaves them as they are, and no other split has that property.
Encoding is therefore a finite-state job: a state holds, for each way in which
a token may still be unfinished, the token before it and the bytes read so far.
``MergeTransducer`` makes these sets of hypotheses into single states the first
time that an input reaches them, and emits a token as soon as all hypotheses
agree on it, which is at most one longest token later.

Decoding feeds token bytes through an incremental UTF-8 decoder, so that a
character may be spread over tokens and over chunks of them.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from roadlake.session import ship_package

#: How texts are split before encoding, as the vocabulary requires.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept by a worker before it starts afresh, and words before the older half is dropped.
STATES, WORDS = 250_000, 150_000
_CHUNK = 4096
_SIGNS = ".,;:!?)-"
_NODE_BITS = 20
_NODE = (1 << _NODE_BITS) - 1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens of a rank file (lines of base64 token and rank), by default that in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeTransducer:
    """Encodes one piece of a text at a time; states are built when first reached.

    A state is a tuple of hypotheses, oldest first. Each is one number: the
    token before the unfinished one (-1 at the piece's start), and the trie
    node of the bytes read since. A step gives the next state and the last
    token of everything read so far, from which the way back is known.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._grow_trie()
        self.made: dict[int, tuple[int, int] | None] = {}
        self._forget_states()

    def _grow_trie(self) -> None:
        """Nodes of all token beginnings: ``children`` by node and byte, ``ending`` the token of a node, its ``depth``."""
        self.children: dict[int, int] = {}
        self.ending, self.depth, self.inner = [-1], [0], {0}
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                child = self.children.setdefault(node << 8 | byte, len(self.ending))
                if child == len(self.ending):
                    self.ending.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = child
            self.ending[node] = rank

    def _forget_states(self) -> None:
        start = (-1 << _NODE_BITS,)
        self.numbers, self.states, self.steps = {start: 0}, [start], {}
        self.pairs: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.made:
            piece = self.tokens[token]
            parts = [piece[i:i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                _, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.made[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.made[token]

    def stands(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: the piece's start).

        Undoes the merges of both tokens, last one first, as far as they touch
        the border between them. If the two neighbours there could have merged
        before one of them was used up, the border would not exist.
        """
        if before < 0:
            return True
        left, right, until = before, token, 1 << 60
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < until:
                return False
            of_left, of_right = self.halves(left), self.halves(right)
            if of_left and (left > right or not of_right):
                left, until = of_left[1], left
            elif of_right:
                # Of equal merges the left one goes first, so the border's own would win here.
                right, until = of_right[0], right + 1
            else:
                return True

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Next state, and the last token of what has been read after ``byte``."""
        children, ending, inner, pairs = self.children, self.ending, self.inner, self.pairs
        alive, last = [], -1
        for hypothesis in self.states[state]:
            before = hypothesis >> _NODE_BITS
            node = children.get((hypothesis & _NODE) << 8 | byte)
            if node is None:
                continue
            if node in inner:
                alive.append(before << _NODE_BITS | node)
            token = ending[node]
            if last < 0 <= token:
                pair = before << _NODE_BITS | token
                stands = pairs.get(pair)
                if stands is None:
                    stands = pairs[pair] = self.stands(before, token)
                if stands:
                    last = token
        alive.append(last << _NODE_BITS)
        after = tuple(alive)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = step = number, last
        return step

    def _way(self, lasts: list[int], end: int) -> list[int]:
        """The tokens of the first ``end`` bytes of ``lasts``, the last tokens after each byte."""
        way, tokens = [], self.tokens
        while end > 0:
            token = lasts[end - 1]
            way.append(token)
            end -= len(tokens[token])
        way.reverse()
        return way

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece. A piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > STATES:
            self._forget_states()
        steps, state, lasts, out = self.steps, 0, [], []
        for start in range(0, len(piece), _CHUNK):
            if start:
                # Tokens on which all hypotheses agree are certain, and go out before more is read.
                sure = os.path.commonprefix([self._way(lasts, len(lasts) - self.depth[hypothesis & _NODE])
                                             for hypothesis in self.states[state]])
                out += sure
                del lasts[:sum(len(self.tokens[token]) for token in sure)]
            for byte in piece[start:start + _CHUNK]:
                state, last = steps.get(state << 8 | byte) or self._step(state, byte)
                lasts.append(last)
        return out + self._way(lasts, len(lasts))


def plain_pattern(pattern: str) -> str:
    """``pattern`` with its Unicode classes written out, which the faster ``re`` module can read."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in _runs(regex.findall(name, characters)))
        pattern = re.sub(r"\[\^[^]]*\]|" + re.escape(name),
                         lambda m: m[0].replace(name, runs) if m[0][0] == "[" else f"[{runs}]", pattern)
        if name == r"\s":
            pattern = pattern.replace(r"\S", f"[^{runs}]")
    return pattern


def _runs(characters: list[str]) -> list[str]:
    """Maximal runs of successive code points, as their first and last characters."""
    points = np.array([ord(c) for c in characters])
    cuts = np.flatnonzero(np.diff(points) > 1)
    return [chr(a) + chr(b) for a, b in zip(points[np.r_[0, cuts + 1]], points[np.r_[cuts, len(points) - 1]])]


class TextEncoder:
    """Splits texts by ``SPLIT`` and remembers the ids of recent words.

    A blank before anything but white space always starts a piece, so texts are
    cut before such blanks first, which is far cheaper than matching the
    pattern. Words are looked up without the signs that follow them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        self.split = re.compile(plain_pattern(SPLIT)).findall
        self.spans_cuts = re.compile(r" (?:\s|$)").search
        self.cut = re.compile(plain_pattern(r" (?=\S)")).split
        self.is_letters = re.compile(plain_pattern(r"\p{L}+")).fullmatch
        #: Ids of recent words, packed: lists would take twice the room. ``older`` are those before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        encode = self.transducer.encode
        return array("i", [i for piece in self.split(text) for i in encode(piece.encode("utf-8"))]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word and the blank before it, for the first time in a while."""
        if len(self.words) >= WORDS:
            self.older, self.words = self.words, {}
        ids = self.older.get(word)
        if ids is None:
            letters = word.rstrip(_SIGNS)
            if not self.is_letters(letters):
                ids = self._pieces(" " + word)
            elif len(letters) < len(word):
                ids = self.words.get(letters) or self._word(letters)
                ids += array("i", self.transducer.encode(word[len(letters):].encode())).tobytes()
            else:
                ids = array("i", self.transducer.encode(b" " + word.encode("utf-8"))).tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens."""
        first, *words = self.cut(text) if self.spans_cuts(text) else text.split(" ")
        out = [self._pieces(first)]
        for word in words:
            out.append(self.words.get(word) or self._word(word))
        return np.frombuffer(b"".join(out), np.int32)


class StreamingDecoder:
    """Turns chunks of token ids into text; an unfinished character waits for the next chunk."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self.utf8.decode(b"".join([self.tokens[i] for i in ids]), last)


#: The encoder of this Python worker, with the name of its vocabulary. Workers outlive
#: tasks and jobs, so there is only ever one.
_kept: list[tuple[int, TextEncoder]] = []


def _encoder(ranks: _Vocabulary) -> TextEncoder:
    if not _kept or _kept[0][0] != ranks.name:
        _kept.clear()
        _kept.append((ranks.name, TextEncoder(ranks.value)))
    return _kept[0][1]


class _Vocabulary:
    """A broadcast rank table, named by its content."""

    def __init__(self, spark, ranks: dict[bytes, int]):
        self.name = hash(tuple(crc32(token, rank) for token, rank in ranks.items()))
        self.shared = spark.sparkContext.broadcast(ranks)

    @property
    def value(self) -> dict[bytes, int]:
        return self.shared.value


def _encode(batches: Iterator[pa.RecordBatch], text: str, ranks: _Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks)
    for batch in batches:
        # Batches go out in small slices: ids take more room than the text.
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            ids = [encoder.encode(t or "") for t in part[text].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield part.drop_columns([text]).append_column("token_ids", column)


def _decode(batches: Iterator[pa.RecordBatch], ranks: _Vocabulary) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in ranks.value.items()}
    for batch in batches:
        texts = []
        for ids in batch["token_ids"]:
            decoder, ids = StreamingDecoder(tokens), (ids.values.to_numpy().tolist() if ids.is_valid else [])
            parts = [decoder.feed(ids[i:i + _CHUNK]) for i in range(0, len(ids), _CHUNK)]
            texts.append("".join([*parts, decoder.feed([], last=True)]))
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def _round_trip(batches: Iterator[pa.RecordBatch], text: str, ranks: _Vocabulary) -> Iterator[pa.RecordBatch]:
    return _decode(_encode(batches, text, ranks), ranks)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with the column ``text`` replaced by its token_ids (array of int).

    A null text counts as empty and has no tokens. An existing token_ids column is replaced.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("token_ids")
    schema = StructType([f for f in rows.schema if f.name != text]).add("token_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(partial(_encode, text=text, ranks=_Vocabulary(docs.sparkSession, ranks)), schema)


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` (with token_ids) with the text that the ids stand for, in the column decoded.

    Null ids decode to an empty text; an id outside the vocabulary is an error.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("decoded")
    return rows.mapInArrow(partial(_decode, ranks=_Vocabulary(docs.sparkSession, ranks)),
                           StructType(list(rows.schema)).add("decoded", "string"))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` as ``decode_tokens`` returns it after ``encode_texts``, in one pass.

    One Python worker per task does both, which halves the memory that a task needs.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("token_ids", "decoded")
    schema = StructType([f for f in rows.schema if f.name != text]).add("token_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(partial(_round_trip, text=text, ranks=_Vocabulary(docs.sparkSession, ranks)),
                           schema.add("decoded", "string"))
