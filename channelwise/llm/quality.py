"""Text quality by similarity-weighted votes of the nearest labelled texts.

Texts are described by how they are written, not by what they say: the shapes
of words and punctuation, word lengths, and repeated words and lines.  A latent
semantic projection of these term counts gives short vectors; every text is
compared with every labelled vector in blocked matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.textbytes import ALPHANUMERIC, TextSlice, slices
from channelwise.llm.toxicity import labelled_texts


def _classes() -> np.ndarray:
    """Kind of each byte, 0 to 15."""
    kinds = np.full(256, 13, np.int64)
    for kind, chars in enumerate(["\n", " \t\r\x0b\x0c", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "0123456789", None, ".", ",", "!?", "#$%&*", "|<>", "-_/\\=+", ":;'\"()[]{}"]):
        if chars:
            kinds[np.frombuffer(chars.encode(), np.uint8)] = kind
    kinds[128:] = 5
    return kinds


KINDS = _classes()
SHAPES, LENGTHS = 16**3, 24
#: Shape trigrams, word lengths, words equal to the one before, words in repeated lines.
TERMS = SHAPES + LENGTHS + 2


def term_counts(part: TextSlice) -> np.ndarray:
    """One row of term rates (per thousand runs of equal kind) for each text."""
    n = len(part)
    out = np.zeros((n, TERMS), np.float32)
    text_of = np.repeat(np.arange(n), np.diff(part.offsets))
    kinds = KINDS[part.data]
    edge = np.ones(len(kinds), bool)
    edge[1:] = (kinds[1:] != kinds[:-1]) | (text_of[1:] != text_of[:-1])
    runs, owner = kinds[edge], text_of[edge]
    if len(runs) > 2:
        whole = owner[2:] == owner[:-2]
        code = (runs[:-2] * 256 + runs[1:-1] * 16 + runs[2:])[whole]
        out[:, :SHAPES] = np.bincount(owner[2:][whole] * SHAPES + code, minlength=n * SHAPES).reshape(n, SHAPES)
    starts, ends, first = part.words(ALPHANUMERIC)
    word_of = np.repeat(np.arange(n), np.diff(first))
    length = np.minimum(ends - starts, LENGTHS) - 1
    out[:, SHAPES : SHAPES + LENGTHS] = np.bincount(word_of * LENGTHS + length, minlength=n * LENGTHS).reshape(n, LENGTHS)
    if len(starts):
        h = part.hashes(starts, ends)
        again = (h[1:] == h[:-1]) & (word_of[1:] == word_of[:-1])
        out[:, -2] = np.bincount(word_of[1:][again], minlength=n)
    lines, stops, first_line = part.words(np.arange(256) != 0x0A)
    line_of = np.repeat(np.arange(n), np.diff(first_line))
    if len(lines):
        h = part.hashes(lines, stops)
        order = np.lexsort((lines, h, line_of))
        same = (h[order][1:] == h[order][:-1]) & (line_of[order][1:] == line_of[order][:-1])
        repeated = order[1:][same]
        words_in = np.searchsorted(starts, stops[repeated]) - np.searchsorted(starts, lines[repeated])
        out[:, -1] = np.bincount(line_of[repeated], weights=words_in, minlength=n)
    return out * (1000 / np.maximum(np.bincount(owner, minlength=n), 20))[:, None]


@dataclass
class QualityModel:
    """Labelled vectors with the projection that made them."""

    terms: np.ndarray
    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def project(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts[:, self.terms]) * self.weights
        x = x @ self.projection
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine; ties go by position."""
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.zeros(len(vectors))
        cosine = vectors @ self.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1).astype(float), 1e-6) ** 8
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)

    def scores(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        found = []
        for part in slices(texts):
            for at in range(0, len(part), block):
                end = min(at + block, len(part))
                own = TextSlice(at, part.data[part.offsets[at] : part.offsets[end]], part.offsets[at : end + 1] - part.offsets[at])
                found.append(self.vote(self.project(term_counts(own))))
        return np.concatenate(found) if found else np.zeros(0)


def train(texts: pa.Array, labels: np.ndarray, size: int = 48) -> QualityModel:
    """Weigh terms by rarity, project on the ``size`` strongest directions, and keep the labelled vectors."""
    counts = np.concatenate([term_counts(part) for part in slices(texts)]) if len(texts) else np.zeros((0, TERMS), np.float32)
    spread = (counts > 0).sum(0)
    terms = np.flatnonzero(spread >= min(3, max(1, len(counts))))
    weights = np.log((len(counts) + 1) / (spread[terms] + 0.5)).astype(np.float32) + 0.3
    x = np.log1p(counts[:, terms]) * weights
    values, directions = np.linalg.eigh((x.T @ x).astype(float)) if len(terms) else (np.zeros(0), np.zeros((0, 0)))
    projection = directions[:, np.argsort(-values)[:size]].astype(np.float32)
    model = QualityModel(terms, weights, projection, np.zeros((0, projection.shape[1]), np.float32), np.asarray(labels, float))
    model.vectors = model.project(counts)
    return model


def learn(labelled: DataFrame, rows_per_class: int = 1500) -> QualityModel:
    """Train on a bounded sample of ``doc_id, text, label``: about ``rows_per_class`` texts of each class."""
    rows = tables.bounded_sample(labelled.filter("label in (0, 1)"), "label", "doc_id", rows_per_class)
    found = rows.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(found["text"].combine_chunks(), found["label"].to_numpy())


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of every whole text: ``doc_id, score``.  NULL texts score as empty ones; without labelled rows, 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(shared.value.scores(b.column(1)), pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(apply, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    documents = tables.read(spark, base, "documents")
    held_out = tables.fold("doc_id", 3) == 1
    model = learn(labelled_texts(documents, tables.read(spark, base, "labels"), "quality", ~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
