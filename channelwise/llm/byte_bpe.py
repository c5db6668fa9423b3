"""Byte-level BPE encoding and decoding of whole texts.

A list of tokens is what BPE makes of a string exactly if every two neighbours
are what BPE makes of their own bytes.  So the merges compile into a finite-state
transducer: a state holds the few ways in which the bytes read so far may still
be cut into tokens, and a token leaves as soon as all ways agree on it.  States
are made when a text first needs them.  A text is read once from left to right,
in time that grows with its length.

Decoding joins the bytes of tokens in pieces and passes them through an
incremental UTF-8 decoder, which holds back a character until it is complete.
"""

from __future__ import annotations

import array
import base64
import codecs
import gc
import hashlib
import itertools
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelwise.llm import tables

#: Where the tokenizer's texts are cut before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Transducer:
    """Cuts strings into the tokens of ``ranks`` as merging by lowest rank does.

    A state is the last id that left and the ways still possible; a way is the ids not
    yet sent and the bytes after them, the longest first.  Exactly one way ends with a
    whole token.

    Every single byte must be a token, and every token must come out whole when
    its own bytes are merged.  At most ``max_states`` states are kept, under 1 kB each;
    then the transducer starts afresh.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 350_000):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"bytes without a token: {missing}")
        self.ranks, self.max_states = ranks, max_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[int, tuple[list, list]] = {}
        self.never = max(self.bytes_of) + 1  # above every rank
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.arcs: dict[int, tuple[tuple[int, ...], int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.start = self._number(None, (((), b""),))

    def _number(self, sent: int | None, ways: tuple) -> int:
        number = self.numbers.setdefault((sent, ways), len(self.states))
        if number == len(self.states):
            self.states.append((sent, ways))
        return number

    def whole(self, state: int, byte: int) -> tuple[int, ...]:
        """The ids still to be sent if the string ends with ``byte``."""
        sent, ways = self.states[state]
        last = bytes([byte])
        for ids, part in ways:
            token = self.ranks.get(part + last)
            if token is not None:
                before = ids[-1] if ids else sent
                if before is None:
                    return (token,)
                fits = self.pairs.get((before, token))
                if fits is None:
                    fits = self.pairs[before, token] = self.stand_together(before, token)
                if fits:
                    return *ids, token
        raise AssertionError("some way always ends with a whole token")

    def arc(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        """The ids that leave when ``byte`` and more follow, and the number of the next state."""
        sent, ways = self.states[state]
        last, agreed = bytes([byte]), self.whole(state, byte)
        after = [(ids, part + last) for ids, part in ways if part + last in self.openings]
        after.append((agreed, b""))
        for ids, _ in after:
            while agreed != ids[: len(agreed)]:
                agreed = agreed[:-1]
        if agreed:
            sent, after = agreed[-1], [(ids[len(agreed) :], part) for ids, part in after]
        if all(ids for ids, _ in after):
            sent = None  # the next id follows one that is still held
        found = self.arcs[state << 8 | byte] = agreed, self._number(sent, tuple(after))
        return found

    def merges(self, token: int) -> tuple[list, list]:
        """The first and the last part of a token while its bytes are merged, each with the rank that ends it."""
        if token not in self.edges:
            raw = self.bytes_of[token]
            parts = [raw[i : i + 1] for i in range(len(raw))]
            firsts, lasts, never = [], [], self.never
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == never:
                    raise ValueError(f"the bytes of token {token} do not merge into it")
                if at == 0:
                    firsts.append((parts[0], rank))
                if at == len(parts) - 2:
                    lasts.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token] = [*firsts, (raw, never)], [*lasts, (raw, never)]
        return self.edges[token]

    def stand_together(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens: nothing merges across them first.

        Of equal merges the leftmost goes first, so one that ends the left part
        forestalls a merge across, and one that ends the right part does not.
        """
        lasts, firsts = (self.edges.get(left) or self.merges(left))[1], (self.edges.get(right) or self.merges(right))[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
            across = self.ranks.get(a + b, self.never)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == self.never:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> list[int]:
        """The ids of ``piece``, merged as one string."""
        if len(self.states) > self.max_states:
            self._restart()
        ids: list[int] = []
        state, known = self.start, self.arcs.get
        for byte in piece[:-1]:
            ready, state = known(state << 8 | byte) or self.arc(state, byte)
            if ready:
                ids += ready
        if piece:
            ids += self.whole(state, piece[-1])
        return ids


class TextEncoder(dict):
    """Ids of whole texts as 32-bit bytes; remembers those of the pieces that ``pattern`` cuts.

    Whether ``pattern`` ends a piece may depend on the next character, but on none after it.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, remembered: int = 300_000):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.find = regex.compile(pattern).findall
        self.remembered = remembered
        self.older: dict[str, bytes] = {}  # pieces of the generation before, so frequent ones stay

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array.array("i", self.transducer.encode(piece.encode("utf-8"))).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def pieces(self, text: str, window: int = 1 << 16) -> Iterator[list[str]]:
        """The pieces of ``text``, a window of characters at a time; those at its end are cut again with the next."""
        at, size = 0, window
        while len(text) - at > size:
            found = self.find(text, at, at + size)
            done = sum(map(len, found)) - sum(map(len, found[-2:]))
            if done:
                yield found[:-2]
                at, size = at + done, window
            else:
                size *= 2
        yield self.find(text, at)

    def encode(self, text: str) -> bytes:
        ids = []
        collects = gc.isenabled()
        gc.disable()  # states refer to no state, so walking through all of them would free nothing
        try:
            for found in self.pieces(text):
                ids.append(b"".join(map(self.__getitem__, found)))
                if len(self) > self.remembered:
                    self.older = dict(self)
                    self.clear()
        finally:
            if collects:
                gc.enable()
        return b"".join(ids)


def decoded(ids: Iterable[int], bytes_of: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """The text of ``ids`` in pieces; bytes that are not UTF-8 become the replacement character."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while some := list(itertools.islice(ids, step)):
        yield utf8.decode(b"".join(map(bytes_of.__getitem__, some)))
    yield utf8.decode(b"", final=True)


_kept: dict[tuple, object] = {}


def _per_process(make: Callable[[], object], *key) -> object:
    """What ``make`` returns, made once for each worker process and kept over its tasks."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def with_ids(documents: DataFrame, ranks_path: str, pattern: str = PATTERN, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of every whole ``text`` in column ``ids``, which replaces one of that name.

    NULL and empty texts have no ids.  Bytes that are not UTF-8 are encoded as the
    replacement character.  No special tokens are read or added.  Rows stay as they
    are otherwise, and nothing is shuffled.
    """
    with open(ranks_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in documents.columns if c != ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _per_process(lambda: TextEncoder(parse_ranks(ranks.value), pattern), "encode", zlib.crc32(ranks.value), pattern)
        for b in batches:
            found = [encoder.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in b.column(b.num_columns - 1)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], lists], [*others, ids])

    rows = documents.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`").cast("binary").alias("__text"))
    kinds = documents.select(*[F.col(f"`{c}`") for c in others]).schema.add(ids, T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encode, kinds)


def with_text(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ``ids`` in column ``text``, which replaces one of that name; NULL ids give empty text."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in encoded.columns if c != text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = _per_process(lambda: {rank: token for token, rank in parse_ranks(ranks.value).items()}, "decode", zlib.crc32(ranks.value))
        for b in batches:
            texts = ["".join(decoded(row.values.to_numpy() if row.is_valid else (), bytes_of)) for row in b.column(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(texts, pa.string())], [*others, text])

    rows = encoded.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{ids}`").alias("__ids"))
    return rows.mapInArrow(decode, encoded.select(*[F.col(f"`{c}`") for c in others]).schema.add(text, "string"))


def round_trip(documents: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both, by ``doc_id``.

    ``n_tokens`` counts the ids, ``ids_sha256`` is the digest of the decimal ids joined by
    commas and ``decoded_sha256`` that of the decoded text as UTF-8.  Ids and texts do not
    leave the task.  NULL texts count as empty.
    """
    with open(ranks_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _per_process(lambda: TextEncoder(parse_ranks(ranks.value), pattern), "encode", zlib.crc32(ranks.value), pattern)
        for b in batches:
            rows = []
            for text in b.column(1):
                ids = array.array("i", encoder.encode((text.as_py() or b"").decode("utf-8", "replace")))
                listed, back = hashlib.sha256(), hashlib.sha256()
                for at in range(0, len(ids), 1 << 16):
                    listed.update(("," * (at > 0) + ",".join(map(str, ids[at : at + (1 << 16)]))).encode())
                for part in decoded(ids, encoder.transducer.bytes_of):
                    back.update(part.encode())
                rows.append((len(ids), listed.hexdigest(), back.hexdigest()))
            n, listed, back = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(back, pa.string())], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded with the many-language vocabulary in the folder that ``TOKENIZER_DIR`` names, and decoded."""
    return round_trip(tables.read(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
