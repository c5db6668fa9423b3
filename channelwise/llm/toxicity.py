"""Toxicity scores from a convolutional text classifier.

Words and their leading letters are hashed to embedding rows; filters of
several widths run over the word sequence and each keeps its maximum over the
whole text.  A logistic layer turns the maxima into a score.

All labelled texts take part in training.  They are dealt over parts of bounded
size; in each epoch every part improves the same model on its own texts, and
Spark averages the changes.
"""

from __future__ import annotations

import copy
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables
from channelwise.llm.textbytes import ALPHANUMERIC, TextSlice, slices
from channelwise.session import bounded_broadcast

#: Bytes of a word's start that are hashed beside the whole word, so that inflected forms share weights.
STEM_BYTES = (4, 5, 6)
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
#: Logits are counted in steps of this size where a threshold is chosen.
STEP = 0.01


@dataclass
class Encoded:
    """Embedding rows of each word, with ``PAD`` blank positions after every text."""

    rows: list[np.ndarray]
    first: np.ndarray
    blank: np.ndarray


def encode(part: TextSlice, buckets: int) -> Encoded:
    """Row ``buckets`` of the embeddings is the blank; short words have blank stems."""
    starts, ends, first = part.words(ALPHANUMERIC)
    of_text = np.repeat(np.arange(len(part)), np.diff(first))
    at = np.arange(len(starts)) + PAD * of_text
    size = len(starts) + PAD * len(part)
    blank = np.ones(size, bool)
    blank[at] = False
    rows = []
    for stem in (None, *STEM_BYTES):
        stop = ends if stem is None else np.minimum(starts + stem, ends)
        ids = (part.hashes(starts, stop) ^ np.uint64((stem or 0) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(buckets)
        ids = ids.astype(np.int64)
        if stem is not None:
            ids[ends - starts < stem] = buckets
        row = np.full(size, buckets, np.int64)
        row[at] = ids
        rows.append(row)
    return Encoded(rows, first + PAD * np.arange(len(first)), blank)


@dataclass
class ToxicityModel:
    """``thresholds`` holds the cut-off of each language; other languages use 0.5."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @property
    def buckets(self) -> int:
        return len(self.embeddings) - 1

    def embed(self, text: Encoded) -> np.ndarray:
        x = self.embeddings[text.rows[0]]
        for row in text.rows[1:]:
            x += self.embeddings[row]
        return x

    def convolve(self, x: np.ndarray, blank: np.ndarray) -> list[np.ndarray]:
        """Rectified answer of each width's filters at each word."""
        out = []
        for width, f, b in zip(WIDTHS, self.filters, self.biases):
            y = x @ f[0] + b
            for j in range(1, width):
                y[:-j] += x[j:] @ f[j]
            np.maximum(y, 0, out=y)
            y[blank] = 0
            out.append(y)
        return out

    def logits(self, part: TextSlice) -> np.ndarray:
        text = encode(part, self.buckets)
        answers = self.convolve(self.embed(text), text.blank)
        pooled = np.concatenate([np.maximum.reduceat(y, text.first[:-1], axis=0) for y in answers], axis=1)
        return ((pooled @ self.weights).astype(float) + self.offset) * self.scale

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [self.logits(part) for part in slices(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))) if found else np.zeros(0)


def _row_counts(texts: list[Encoded], labels: np.ndarray, buckets: int) -> np.ndarray:
    """How many texts of each class hold each embedding row."""
    counts = np.zeros((buckets + 1, 2), np.int64)
    for text, label in zip(texts, labels):
        counts[np.unique(np.concatenate(text.rows)), int(label)] += 1
    return counts


def _start(counts: np.ndarray, n: np.ndarray, size: int = 8, filters: int = 8) -> ToxicityModel:
    """The model before training, from the numbers of texts of each class (``n``) and of those that hold each row.

    First coordinate of an embedding: shrunken log-odds of the row's words; the
    rest: small noise on rows that occur.  Without texts of both classes the
    model is finished: every text scores 0 or 1 accordingly; without texts, 0.
    """
    rng = np.random.default_rng(7)
    model = ToxicityModel(np.zeros((len(counts), size), np.float32),
                          [rng.normal(0, 0.1, (w, size, filters)).astype(np.float32) for w in WIDTHS],
                          [np.zeros(filters, np.float32) for _ in WIDTHS],
                          np.full(filters * len(WIDTHS), 0.3, np.float32), -1.0)
    for f in model.filters:
        f[:, 0] = 0.5 / len(f)
    if not n.all():
        model.weights[:] = 0
        model.offset = 30.0 if n[1] else -30.0
        return model
    odds = np.log((counts[:, 1] + 0.5) / (n[1] + 1)) - np.log((counts[:, 0] + 0.5) / (n[0] + 1))
    seen = counts.sum(1)
    model.embeddings = np.random.default_rng(1).normal(0, 0.02, (len(counts), size)).astype(np.float32)
    model.embeddings[:, 0] = 0.25 * odds * seen / (seen + 4)
    model.embeddings[seen < 2] = 0
    model.embeddings[-1] = 0
    return model


def _set_thresholds(model: ToxicityModel, steps: np.ndarray, labels: np.ndarray, counts: np.ndarray, checks: np.ndarray, languages: np.ndarray) -> None:
    """Shift the logits so that a score of 0.5 separates the classes best, and give languages thresholds of their own.

    Each entry stands for ``counts`` texts with one logit (in ``steps``), label and
    language.  Texts kept for this purpose (``checks``) decide, or all where those
    are of one class.  A language needs ten of them of either class.
    """
    def of_class(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(labels[chosen], weights=counts[chosen], minlength=2)

    chosen = checks if of_class(checks).all() else np.ones(len(checks), bool)
    cut = _best_cut(steps[chosen] * STEP, labels[chosen], counts[chosen])
    model.offset -= cut
    for name in sorted(set(languages[checks].tolist()) - {"None"}):
        own = checks & (languages == name)
        if of_class(own).min() >= 10:
            model.thresholds[name] = float(1 / (1 + np.exp(cut - _best_cut(steps[own] * STEP, labels[own], counts[own]))))


def _best_cut(values: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """Middle of the widest gap that leaves the fewest values on the wrong side, both classes weighing the same."""
    v, at = np.unique(values, return_inverse=True)
    low, high = (np.bincount(at, weights=counts * (labels == label), minlength=len(v)) for label in (0, 1))
    missed = np.concatenate([[0], np.cumsum(high)]) / high.sum()
    false = 1 - np.concatenate([[0], np.cumsum(low)]) / low.sum()
    edges = np.concatenate([[v[0] - 1], v, [v[-1] + 1]])
    wrong = missed + false
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    gap = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[gap] + edges[gap + 1]) / 2)


def _steps(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Logit of every text, counted in steps."""
    found = [model.logits(part) for part in slices(texts)]
    return np.rint(np.clip(np.concatenate(found), -30, 30) / STEP).astype(np.int64) if found else np.zeros(0, np.int64)


def train(texts: pa.Array, labels: np.ndarray, languages: list[str | None] | None = None, buckets: int = 1 << 18, epochs: int = 3) -> ToxicityModel:
    """Fit the classifier on whole texts with labels 0 and 1 that fit in memory; ``learn`` takes any number.

    Four fifths of the texts set the weights (all, where those are of one class), the last fifth the thresholds.
    """
    labels = np.asarray(labels, int)
    encoded = [encode(part, buckets) for part in slices(texts, max_bytes=1)]
    checks = np.zeros(len(labels), bool)
    checks[np.random.default_rng(7).permutation(len(labels))[: len(labels) // 5]] = True
    fit = np.flatnonzero(~checks)
    if len(set(labels[fit])) < 2:
        fit = np.arange(len(labels))
    n = np.bincount(labels[fit], minlength=2)
    model = _start(_row_counts([encoded[i] for i in fit], labels[fit], buckets), n)
    if n.all():
        for epoch in range(epochs):
            _descend(model, encoded, labels, fit, epoch)
        names = np.array([str(x) for x in languages or [None] * len(labels)])
        _set_thresholds(model, _steps(model, texts), labels, np.ones(len(labels), int), checks, names)
    return model


def _descend(model: ToxicityModel, texts: list[Encoded], labels: np.ndarray, fit: np.ndarray, epoch: int, batch: int = 32, rate: float = 0.1) -> None:
    """One epoch of Adagrad on the logistic loss; a maximum passes its gradient to the words that gave it."""
    rng = np.random.default_rng(3 + epoch)
    params = [*model.filters, *model.biases, model.weights]
    squares = [np.full_like(p, 1e-2) for p in params]
    row_squares = np.full(len(model.embeddings), 1e-2, np.float32)
    offset_square, n = 1e-2, len(model.biases[0])
    order = rng.permutation(fit)
    for at in range(0, len(order), batch):
        grads = [np.zeros_like(p) for p in params]
        offset_grad, touched, changes = 0.0, [], []
        for i in order[at : at + batch]:
            text = texts[i]
            x = model.embed(text)
            answers = model.convolve(x, text.blank)
            peaks = [y.argmax(0) for y in answers]
            pooled = np.concatenate([y[p, np.arange(n)] for y, p in zip(answers, peaks)])
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.offset, -30, 30))) - labels[i]
            error /= batch
            grads[-1] += error * pooled
            offset_grad += error
            back = np.where(pooled > 0, error * model.weights, 0)
            for k, (width, f, p) in enumerate(zip(WIDTHS, model.filters, peaks)):
                g = back[k * n : (k + 1) * n]
                grads[len(WIDTHS) + k] += g
                for j in range(width):
                    where = np.minimum(p + j, len(x) - 1)
                    grads[k][j] += (x[where] * g[:, None]).T
                    for row in text.rows:
                        touched.append(row[where])
                        changes.append(f[j].T * g[:, None])
        for p, s, g in zip(params, squares, grads):
            s += g * g
            p -= rate * g / np.sqrt(s)
        offset_square += offset_grad**2
        model.offset -= rate * offset_grad / np.sqrt(offset_square)
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        change = np.zeros((len(rows), x.shape[1]), np.float32)
        np.add.at(change, inverse, np.concatenate(changes))
        row_squares[rows] += (change**2).mean(1)
        model.embeddings[rows] -= rate * change / np.sqrt(row_squares[rows])[:, None]
        model.embeddings[-1] = 0


def _as_rows(model: ToxicityModel) -> np.ndarray:
    """All parameters in rows as wide as an embedding, the embeddings first."""
    rest = np.concatenate([*[p.ravel() for p in (*model.filters, *model.biases, model.weights)], [model.offset]])
    width = model.embeddings.shape[1]
    return np.concatenate([model.embeddings, np.pad(rest, (0, -len(rest) % width)).reshape(-1, width)])


def _change(model: ToxicityModel, rows: np.ndarray, changes: np.ndarray) -> None:
    """Add ``changes`` to the parameters that stand in ``rows`` of ``_as_rows``."""
    every = _as_rows(model)
    every[rows] += changes
    model.embeddings = every[: len(model.embeddings)].astype(np.float32)
    rest, at = every[len(model.embeddings) :].ravel(), 0
    for p in (*model.filters, *model.biases, model.weights):
        p[...] = rest[at : at + p.size].reshape(p.shape)
        at += p.size
    model.offset = float(rest[at])


def _in_parts(rows: DataFrame, size: int, schema: str, work: Callable[[pa.Array, np.ndarray, pa.Table], dict]) -> DataFrame:
    """What ``work`` makes of the texts and labels of each part: at least ``size`` rows that follow one another, or the last of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in itertools.chain(batches, [None]):
            if held and (b is None or sum(map(len, held)) >= size):
                part = pa.Table.from_batches(held)
                yield pa.RecordBatch.from_pydict(work(part["text"].combine_chunks(), part["label"].to_numpy(), part))
                held = []
            held.append(b)

    return rows.mapInArrow(run, schema)


def learn(labelled: DataFrame, rows_per_part: int = 4000, buckets: int = 1 << 18, epochs: int = 3) -> ToxicityModel:
    """Train on every row of ``doc_id, text, lang, label`` with label 0 or 1.

    A task holds one part of about ``rows_per_part`` texts at a time; the driver
    holds only the model.  A fifth of the texts, by a hash of their id, sets the
    thresholds, the others the weights (all texts, where those are of one class).
    """
    checks = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(5)) == 0
    rows = labelled.filter("label in (0, 1)").select("doc_id", "text", F.col("lang").cast("string").alias("lang"), F.col("label").cast("int").alias("label"), checks.alias("checks"))
    sizes = {(r["label"], r["checks"]): r["count"] for r in rows.groupBy("label", "checks").count().collect()}
    fitted, checked = (np.array([sizes.get((label, kept), 0) for label in (0, 1)]) for kept in (False, True))
    n = fitted if fitted.all() else fitted + checked
    if not n.all():
        return _start(np.zeros((buckets + 1, 2), np.int64), n)
    stored = tables.stored(rows, "labelled-texts")
    every = stored.coalesce(int(fitted.sum() + checked.sum()) // rows_per_part + 1)
    fit = every.filter("not checks") if fitted.all() else every

    def count(texts: pa.Array, labels: np.ndarray, part: pa.Table) -> dict:
        found = _row_counts([encode(t, buckets) for t in slices(texts, max_bytes=1)], labels, buckets)
        held = np.flatnonzero(found.any(1))
        return {"row": pa.array(held), "low": pa.array(found[held, 0]), "high": pa.array(found[held, 1])}

    counts = np.zeros((buckets + 1, 2), np.int64)
    found = _in_parts(fit, rows_per_part, "row long, low long, high long", count).groupBy("row").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).toArrow()
    counts[found["row"].to_numpy()] = np.stack([found["low"].to_numpy(), found["high"].to_numpy()], 1)
    model = _start(counts, n)
    names = [f"c{i}" for i in range(model.embeddings.shape[1])]
    context = labelled.sparkSession.sparkContext
    for epoch in range(epochs):
        shared = context.broadcast(model)

        def improve(texts: pa.Array, labels: np.ndarray, part: pa.Table) -> dict:
            own = copy.deepcopy(shared.value)
            _descend(own, [encode(t, buckets) for t in slices(texts, max_bytes=1)], labels, np.arange(len(labels)), epoch)
            changes = _as_rows(own) - _as_rows(shared.value)
            changed = np.flatnonzero(changes.any(1))
            return {"row": pa.array(changed)} | {c: pa.array(changes[changed, i].astype(float)) for i, c in enumerate(names)}

        # A parameter moves by the mean over the parts that changed it, so words of few parts learn as fast as others.
        mean = _in_parts(fit, rows_per_part, f"row long, {', '.join(f'{c} double' for c in names)}", improve).groupBy("row").agg(*[F.avg(c).alias(c) for c in names]).toArrow()
        _change(model, mean["row"].to_numpy(), np.stack([mean[c].to_numpy() for c in names], 1))
        shared.destroy()

    shared = context.broadcast(model)

    def place(texts: pa.Array, labels: np.ndarray, part: pa.Table) -> dict:
        return {"step": pa.array(_steps(shared.value, texts)), "label": pa.array(labels, pa.int64()), "checks": part["checks"].combine_chunks(), "lang": part["lang"].combine_chunks()}

    found = _in_parts(every, rows_per_part, "step long, label long, checks boolean, lang string", place).groupBy("step", "label", "checks", "lang").count().toArrow()
    _set_thresholds(model, *[found[c].to_numpy() for c in ("step", "label", "count", "checks")], np.array([str(x) for x in found["lang"].to_pylist()]))
    shared.destroy()
    tables.discard(stored)
    return model


def score(documents: DataFrame, model: ToxicityModel, lang: str | None = "lang") -> DataFrame:
    """Toxicity of every whole text: ``doc_id, score, flagged``.

    The score depends on the text alone.  ``flagged`` compares it with the
    threshold of the document's language, or with 0.5 where there is none.
    NULL texts score as empty ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    language = F.col(lang).cast("string") if lang else F.lit(None).cast("string")
    rows = documents.select("doc_id", "text", language.alias("lang"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = shared.value.scores(b.column(1))
            cut = np.array([shared.value.thresholds.get(x, 0.5) for x in b.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores), pa.array(scores >= cut, pa.bool_())], ["doc_id", "score", "flagged"])

    return rows.mapInArrow(apply, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, flagged boolean")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable) -> DataFrame:
    """``doc_id, text, lang, label`` of the documents that ``labels`` covers and ``usable`` admits."""
    known = labels.filter(usable & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    return documents.select("doc_id", "text", "lang").join(bounded_broadcast(known.dropDuplicates(["doc_id"])), "doc_id")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = tables.read(spark, base, "documents")
    held_out = tables.fold("doc_id", 5) == 0
    model = learn(labelled_texts(documents, tables.read(spark, base, "labels"), "toxic", ~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
