"""Token ids of whole documents in flat binary files.

A data set is a folder with three files for each range of documents: token
ids end to end (unsigned, 16 or 32 bits), the 64-bit position of each document's
first id (one more entry closes the last), and the 64-bit document ids.  The
list of files, with the number of ids before each, is ``shards.json``.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelwise.llm import tables

#: Stands for a NULL document id in the files.
NULL_ID = -(1 << 63)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of words.

    Such a tokenizer never merges across a space that a visible character
    follows, so a text can be cut there, and the ids of a piece are the same
    wherever it stands.  Texts with other runs of white space are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, remembered: int = 250_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if max(size - 1, end_id) < 1 << 16 else "<u4")
        self.opens = np.zeros(size, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.end = np.array([end_id], self.kind).tobytes()
        # Two generations: when the newer is full it becomes the older, so frequent words stay.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = remembered

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # leaves out the places of ids in the text
        return np.array(found.ids, self.kind)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as bytes."""
        head, *pieces = text.split(" ")
        found = list(map(self.known.get, pieces))
        missing = []
        if None in found:
            unseen = dict.fromkeys(p for p, ids in zip(pieces, found) if ids is None)
            fresh = {p: self.older.get(p) for p in unseen}
            missing = [p for p, ids in fresh.items() if ids is None]
            if any(not p or p[0].isspace() for p in missing):
                return self._ids(text).tobytes() + self.end
        ids = self._ids(" ".join([head, *missing]))
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) != len(missing):
            return self._ids(text).tobytes() + self.end
        if None in found:
            raw, width = ids.tobytes(), self.kind.itemsize
            edges = [int(c) * width for c in cuts] + [len(raw)]
            fresh.update((p, raw[a:b]) for p, a, b in zip(missing, edges, edges[1:]))
            found = [fresh[p] if ids is None else ids for p, ids in zip(pieces, found)]
            if len(self.known) + len(fresh) > self.remembered:
                self.known, self.older = {}, self.known
            self.known.update(fresh)
            ids = ids[: cuts[0]] if missing else ids
        return b"".join([ids.tobytes(), *found, self.end])


@dataclass(frozen=True)
class Shard:
    """One range of documents: name of its files, counts, and the number of ids in all earlier shards."""

    name: str
    documents: int
    ids: int
    base: int = 0


@dataclass(frozen=True)
class TokenFiles:
    """A written data set; ``width`` is the number of bytes of an id."""

    folder: str
    width: int
    shards: list[Shard]


def write(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, order: str | None = "doc_id") -> TokenFiles:
    """Encode every whole text (NULL: empty) and write the files in ascending order of column ``order``.

    Without ``order`` the documents stay as they are stored: each stretch of one of
    their files becomes a shard, in the order of files and of rows within them, and
    no text is shuffled.  Rows equal in ``order`` are ordered by their text's hash.
    ``folder`` lies on storage that the driver and all executors reach by the
    same name.  Each attempt of a task writes files of its own; only those of the
    attempts that Spark accepts are listed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = documents.sparkSession.sparkContext.broadcast(f.read())
    encoder = functools.partial(_encoder, settings, end_id)
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    rows = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    if order is None:
        rows = tables.with_place(documents, "file", "row").select(*rows, "file", "row")
    else:
        rows = documents.select(*rows, F.col(order).alias("at")).repartitionByRange("at").sortWithinPartitions("at", F.xxhash64("text"))
        rows = rows.select("doc_id", "text", F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, shard, follows = encoder(), None, None
        target, path = fs.FileSystem.from_uri(folder)
        for b in batches:
            for part in _stretches(b):
                file, row = part.column(2)[0].as_py(), part.column(3)[0].as_py()
                if (file, row) != follows:
                    if shard:
                        yield shard.close()
                    shard = _ShardWriter(target, path, text_encoder, file, row)
                shard.add(part.column(0), part.column(1))
                follows = file, row + len(part)
        if shard:
            yield shard.close()

    found = sorted(tables.in_small_batches(rows).mapInArrow(save, "file string, row long, name string, documents long, ids long, width long").collect())
    shards, base = [], 0
    for _, _, name, count, ids, _ in found:
        shards.append(Shard(name, count, ids, base))
        base += ids
    written = TokenFiles(folder, found[0][5] if found else 2, shards)
    with files.open_output_stream(f"{root}/shards.json") as out:
        out.write(json.dumps(asdict(written)).encode())
    return written


def _stretches(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``doc_id, text, file, row`` cut where a row does not follow the one before it in the same file."""
    if not b.num_rows:
        return
    row, files = b.column(3).to_numpy(), b.column(2)
    breaks = (np.diff(row) != 1) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(breaks) + 1).tolist(), b.num_rows]
    for a, z in zip(edges, edges[1:]):
        yield b.slice(a, z - a)


class _ShardWriter:
    """Writes the three files of one shard."""

    def __init__(self, target: fs.FileSystem, path: str, encoder: TextEncoder, file: str, row: int):
        self.target, self.encoder, self.first = target, encoder, (file, row)
        self.name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        self.path = f"{path}/{self.name}"
        self.out = target.open_output_stream(f"{self.path}.ids")
        self.ends, self.documents = [np.zeros(1, np.int64)], []

    def add(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        sizes = []
        for text in texts:
            raw = self.encoder.encode(text.as_py())
            self.out.write(raw)
            sizes.append(len(raw) // self.encoder.kind.itemsize)
        self.ends.append(self.ends[-1][-1] + np.cumsum(sizes, dtype=np.int64))
        self.documents.append(doc_ids.fill_null(NULL_ID).to_numpy())

    def close(self) -> pa.RecordBatch:
        """Close the files; returns the shard's row for the list of files."""
        self.out.close()
        for kind, parts in (("offsets", self.ends), ("documents", self.documents)):
            with self.target.open_output_stream(f"{self.path}.{kind}") as out:
                for part in parts:
                    out.write(part.astype("<i8").tobytes())
        file, row = self.first
        count, ids = sum(map(len, self.documents)), int(self.ends[-1][-1])
        return pa.RecordBatch.from_pydict({"file": [file], "row": [row], "name": [self.name], "documents": [count], "ids": [ids], "width": [self.encoder.kind.itemsize]})


_encoders: dict[tuple, TextEncoder] = {}


def _encoder(settings, end_id: int) -> TextEncoder:
    """One encoder for each worker process, kept over its tasks."""
    key = (zlib.crc32(settings.value.encode()), end_id)
    if key not in _encoders:
        _encoders[key] = TextEncoder(settings.value, end_id)
    return _encoders[key]


def open_files(folder: str) -> TokenFiles:
    """The data set that ``write`` left in ``folder``."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/shards.json") as f:
        found = json.loads(f.read())
    return TokenFiles(found["folder"], found["width"], [Shard(**s) for s in found["shards"]])


def flat(folder: str, name: str, kind: str, dtype: str) -> np.ndarray:
    """One flat file: memory-mapped on a mounted folder, read whole elsewhere."""
    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}.{kind}"
    if files.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with files.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_back(spark: SparkSession, written: TokenFiles, batch: int = 5000) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and the checksum covers the ids as little-endian 32-bit numbers.
    """
    folder, kind = written.folder, f"<u{written.width}"
    rows = [(s.name, s.base) for s in written.shards if s.documents]
    shards = spark.createDataFrame(rows, "name string, base long").repartition(max(1, len(rows)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, base in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids, offsets, docs = (flat(folder, name, k, d) for k, d in (("ids", kind), ("offsets", "<i8"), ("documents", "<i8")))
                for at in range(0, len(docs), batch):
                    own, edges = np.array(docs[at : at + batch]), np.array(offsets[at : at + batch + 1])
                    sums = [zlib.crc32(ids[a:z].astype("<u4").tobytes()) for a, z in zip(edges, edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NULL_ID), pa.array(base + edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(documents: DataFrame, tokenizer_file: str, end_id: int = 2, order: str | None = "doc_id") -> DataFrame:
    """Write ``documents`` by ``order`` (None: as stored) to a new folder on shared storage and read the files back."""
    spark = documents.sparkSession
    return read_back(spark, write(documents, tables.work_folder(spark, "token-files"), tokenizer_file, end_id, order))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Token files of every document, with the tokenizer that ``TOKENIZER_DIR`` holds."""
    return tokenized(tables.read(spark, base, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
