"""Text that repeats across documents, found by a depth-limited sort of suffixes.

A byte goes when a string of 50 bytes covers it that also starts in a document
with a smaller id.  Suffixes are ordered only to that depth: the first digit is
the smallest 20-byte gram of each window, which is also what deals suffixes to
tasks.  Windows whose first digit stands in one document only are settled there
and never sorted.  The others are sorted by their bytes, eight at a time and
only within ties; groups that stay equal through all 50 bytes are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.textbytes import TextSlice, slices

DEPTH = 50
GRAM = 20
_IDENTITY = np.arange(256, dtype=np.uint8)


def leading_digits(part: TextSlice, depth: int = DEPTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest gram: its hash, first window and number of windows.

    A window of ``depth`` bytes belongs to exactly one run, and equal windows
    have equal digits wherever they stand.
    """
    n = len(part.data)
    if n < depth:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - gram + 1)
    low = part.hashes(at, at + gram, _IDENTITY)
    width, have = depth - gram + 1, 1
    while have < width:  # smallest of the next `have` grams, doubled until it spans a window
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    text_of = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    inside = text_of[: len(low)] == text_of[depth - 1 :]
    fresh = inside.copy()
    fresh[1:] &= ~((low[1:] == low[:-1]) & inside[:-1] & (text_of[1 : len(low)] == text_of[: len(low) - 1]))
    first = np.flatnonzero(fresh)
    ends = np.append(first[1:], len(low))
    counts = np.minimum(np.add.reduceat(inside.astype(np.int64), first) if len(first) else first, ends - first)
    parts = -(-counts // width)  # in repetitive text a run is longer than a window; it is cut there
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(low[first], parts), np.repeat(first, parts) + width * number, np.minimum(np.repeat(counts, parts) - width * number, width)


def equal_windows(data: np.ndarray, starts: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Group number of each window, by most-significant-digit passes of eight bytes; -1 where it equals no other."""
    group = np.full(len(starts), -1)
    live, tie = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, depth, 8):
        digit = np.zeros(len(live), np.uint64)
        for j in range(at, min(at + 8, depth)):
            digit = (digit << np.uint64(8)) | data[starts[live] + j]
        order = np.lexsort((digit, tie))
        live, tie, digit = live[order], tie[order], digit[order]
        new = np.ones(len(live), bool)
        new[1:] = (tie[1:] != tie[:-1]) | (digit[1:] != digit[:-1])
        tie = np.cumsum(new) - 1
        several = np.bincount(tie, minlength=1)[tie] > 1
        live, tie = live[several], tie[several]
        if not len(live):
            return group
    group[live] = tie
    return group


def _digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to one row for each run: its digit, and its place (first byte * 64 + number of windows)."""
    for b in batches:
        ids = b.column(0).to_numpy(zero_copy_only=False)
        for part in slices(b.column(1)):
            digit, first, count = leading_digits(part)
            text = np.searchsorted(part.offsets, first, side="right") - 1
            at = (first - part.offsets[text]) * 64 + count
            yield pa.RecordBatch.from_arrays(
                [pa.array(digit.view(np.int64)), pa.array(ids[part.first_row + text].astype(np.int64)), pa.array(at.astype(np.int64))], ["digit", "doc_id", "at"])


def _of_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of ``digit, doc_id``: those whose digit stands in several documents.

    Only the last digit's rows wait for the next batch, as long as they are of one document.
    """
    held, spread = None, None
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0] if held else b
        digit, doc = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(digit)) + 1, [len(digit)]])
        several = doc[edges[:-1]] != doc[edges[1:] - 1]
        several[0] |= spread is not None and digit[0] == spread
        done = len(digit) if several[-1] else int(edges[-2])
        held, spread = (None, digit[-1]) if several[-1] else (rows.slice(done), None)
        yield rows.slice(0, done).filter(pa.array(np.repeat(several, np.diff(edges))[:done]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text, runs`` to one row for each run, with the bytes that its windows cover."""
    for b in batches:
        for doc_id, text, runs in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
            raw = text.as_py().encode("utf-8", "surrogatepass")
            digit, at = (runs.values.field(k).to_numpy() for k in ("digit", "at"))
            pieces = [raw[a // 64 : a // 64 + a % 64 + DEPTH - 1] for a in at.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), doc_id, np.int64)), pa.array(digit), pa.array(at), pa.array(pieces, pa.binary())], ["doc_id", "digit", "at", "piece"])


def _sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``digit, piece, first_id`` in order of digit: adds ``seen``, a bit for each window that an earlier document has."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        pieces, first = rows["piece"].to_pylist(), rows["first_id"].to_numpy()
        counts = np.array([len(p) - DEPTH + 1 for p in pieces])
        begins = np.cumsum([0, *map(len, pieces)])[:-1]
        owner = np.repeat(np.arange(len(pieces)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        group = equal_windows(np.frombuffer(b"".join(pieces), np.uint8), begins[owner] + offset)
        tied = group >= 0
        lowest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, group[tied], first[owner[tied]])
        hit = np.flatnonzero(tied)[lowest[group[tied]] < first[owner[tied]]]
        seen = np.zeros(len(pieces), np.int64)
        np.bitwise_or.at(seen, owner[hit], np.int64(1) << offset[hit])
        return pa.RecordBatch.from_arrays([rows["digit"].combine_chunks(), rows["piece"].combine_chunks(), pa.array(first), pa.array(seen)], ["digit", "piece", "first_id", "seen"])

    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        digits = b.column(0).to_numpy()
        last = int(np.searchsorted(digits, digits[-1]))  # rows of the last digit may go on in the next batch
        if last or held and held[-1].column(0)[-1].as_py() != digits[0]:
            if ready := [*held, *([b.slice(0, last)] if last else [])]:
                yield solve(pa.Table.from_batches(ready))
            held = []
        held.append(b.slice(last))
    if held:
        yield solve(pa.Table.from_batches(held))


def cut(raw: bytes, runs: list[tuple[int, int]], copy: bool) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes that stay, and the removed ranges; each run is a place and the bits of its repeated windows."""
    gone = np.zeros(len(raw) + 1, np.int64)
    if copy and len(raw) >= DEPTH:
        gone[0], gone[-1] = 1, -1
    for at, seen in runs:
        for i in range(at % 64):
            if seen >> i & 1:
                gone[at // 64 + i] += 1
                gone[at // 64 + i + DEPTH] -= 1
    removed = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    return np.frombuffer(raw, np.uint8)[~removed].tobytes(), list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = []
        for doc_id, text, copy, runs in zip(*(c.to_pylist() for c in b.columns)):
            raw = (text or "").encode("utf-8", "surrogatepass")
            kept, spans = cut(raw, [(r["at"], r["seen"]) for r in runs or ()], bool(copy))
            out.append((doc_id, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)], names)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, copy, runs`` of the documents that lose text: whole copies, and places with their repeated windows."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter((F.octet_length("text") >= DEPTH) & F.col("doc_id").isNotNull())
    key = texts.select("doc_id", F.md5("text").alias("key"))
    first = key.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = tables.stored(key.join(first, "key").filter("doc_id != first_id").select("doc_id").distinct(), "text-copies")
    single = texts.join(copies, "doc_id", "left_anti")

    dealt = single.mapInArrow(_digits, "digit long, doc_id long, at long").repartition("digit").sortWithinPartitions("digit", "doc_id")
    several = dealt.mapInArrow(_of_several, "digit long, doc_id long, at long")
    open_runs = tables.stored(several.groupBy("doc_id").agg(F.collect_list(F.struct("digit", "at")).alias("runs")), "open-runs")
    pieces = single.join(open_runs, "doc_id").select("doc_id", "text", "runs")
    pieces = tables.stored(pieces.mapInArrow(_pieces, "doc_id long, digit long, at long, piece binary"), "open-windows")

    # Equal pieces count once from here on, so a passage of many documents is sorted as one.
    distinct = pieces.groupBy("digit", "piece").agg(F.min("doc_id").alias("first_id"))
    ordered = distinct.repartition("digit").sortWithinPartitions("digit").select("digit", "piece", "first_id")
    judged = tables.stored(ordered.mapInArrow(_sorted_windows, "digit long, piece binary, first_id long, seen long"), "judged-windows")
    everything = F.lit(-1).cast("long")
    marked = pieces.join(judged, ["digit", "piece"]).withColumn("seen", F.when(F.col("doc_id") > F.col("first_id"), everything).otherwise(F.col("seen")))
    runs = marked.filter("seen != 0").groupBy("doc_id").agg(F.collect_list(F.struct("at", "seen")).alias("runs"))
    lost = tables.stored(runs.select("doc_id", F.lit(False).alias("copy"), "runs").unionByName(
        copies.select("doc_id", F.lit(True).alias("copy"), F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))), "repeated-runs")
    tables.discard(copies, open_runs, pieces, judged)
    return lost


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What every document loses: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are UTF-8 bytes; NULL and empty texts have none, and texts under 50
    bytes lose nothing.  The first document, by id, keeps a repeated string; a
    string that repeats within one document only stays.  Rows that share an id are
    judged as one document and lose the same places; a row with a NULL id loses
    nothing, and no other row loses text for it.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.join(repeated_runs(documents), "doc_id", "left")  # the runs grow with the corpus, so they are never broadcast
    return rows.select("doc_id", "text", "copy", "runs").mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Repeated text of all documents."""
    return remove_repeats(tables.read(spark, base, "documents"))
