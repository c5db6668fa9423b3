"""Language identification by compression.

Each language has a raw-content dictionary of sample text.  A text is cut into
blocks, every block is compressed with every dictionary, and the language whose
dictionary gives the fewest bytes over all blocks wins.  Near ties are rejected.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables

#: Code of texts in which no language can be told: NULL texts and texts without a letter.
UNDETERMINED = "und"

_LETTER = r"\p{L}"
#: White space becomes a space; ASCII digits, punctuation and control characters go.
_SPACES = bytes(0x20 if b in (0x20, *range(0x09, 0x0E)) else b for b in range(256))
_DROPPED = bytes(b for b in range(128) if not (chr(b).isalpha() or b in (0x20, *range(0x09, 0x0E))))


def letters(text: str) -> bytes:
    """The lower-cased words of a text, so that case, digits and symbols cannot sway the sizes."""
    return text.lower().encode("utf-8", "replace").translate(_SPACES, _DROPPED)


@dataclass(frozen=True)
class LanguageModel:
    """Sample text by language, with the settings of the comparison.

    ``min_margin``: a text is rejected when the runner-up needs less than this
    share of bytes more than the winner.  Texts under ``short_bytes`` are written
    eight times in a row: alone they would be stored uncompressed, with equal sizes.
    """

    samples: dict[str, bytes]
    block_bytes: int = 2048
    level: int = 6
    short_bytes: int = 160
    min_margin: float = 0.005

    @functools.cached_property
    def compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        out = []
        for name in sorted(self.samples):
            known = zstandard.ZstdCompressionDict(self.samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=self.level)
            out.append((name, zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)))
        return out

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def classify(self, text: str | None, has_letter: bool) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the decision is clear enough to rely on.

        The score is the winner's share of a softmax over bytes saved.  Ties go
        to the first language by name and are rejected.
        """
        if not text or not has_letter or not self.samples:
            return UNDETERMINED, 0.0, False
        raw = b" " + letters(text) + b" "
        if len(raw) < self.short_bytes:
            raw *= 8
        blocks = [raw[i : i + self.block_bytes] for i in range(0, len(raw), self.block_bytes)]
        if len(blocks) > 1 and len(blocks[-1]) < self.block_bytes // 4:
            blocks[-2:] = [blocks[-2] + blocks[-1]]
        sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        score = 1.0 / sum(math.exp(min(0, sizes[best] - s) / 4) for s in sizes)
        rest = sizes[:best] + sizes[best + 1 :]
        clear = not rest or min(rest) - sizes[best] > self.min_margin * sizes[best]
        return self.compressors[best][0], score, clear


def learn(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          documents_per_language: int = 400, sample_bytes: int = 40_000) -> LanguageModel:
    """Dictionaries from a bounded sample of labelled texts.

    About ``documents_per_language`` texts of each language are taken by a hash
    of their id; each gives a short passage, up to ``sample_bytes`` in all.
    Rows without language or text are not used.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    chosen = tables.bounded_sample(rows, "lang", "id", documents_per_language)
    width = max(200, 2 * sample_bytes // documents_per_language)
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - width, F.lit(0)) + 1).cast("int") + 1
    parts: dict[str, list[bytes]] = {}
    for row in chosen.select("id", "lang", F.substring(F.col("text"), start, F.lit(width)).alias("part")).collect():
        parts.setdefault(row["lang"], []).append((row["id"] or 0, letters(row["part"])))
    samples = {k: b"\n".join(p for _, p in sorted(v))[:sample_bytes] for k, v in parts.items()}
    return LanguageModel({k: v for k, v in samples.items() if len(v) >= 8})


def _columns(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    letters = pc.match_substring_regex(texts, _LETTER).fill_null(False).to_pylist()
    found = [model.classify(t.as_py(), has) for t, has in zip(texts, letters)]
    lang, score, clear = zip(*found) if found else ((), (), ())
    return pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(clear, pa.bool_())


def identify(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score, reliable``.

    NULL, empty and letterless texts get ``und`` with score 0.  Other columns
    of ``documents`` are not read, so their names cannot clash.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), *_columns(model, b.column(1))], ["doc_id", "lang_pred", "score", "reliable"])

    kind = dict(rows.dtypes)["doc_id"]
    return tables.in_small_batches(rows).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def keep_identified(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns as they are."""
    position = documents.columns.index(text)

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(_columns(model, b.column(position))[2])

    return tables.in_small_batches(documents).mapInArrow(clear, documents.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, with the held-out fifth marked."""
    documents = tables.read(spark, base, "documents")
    held_out = tables.fold("doc_id", 5) == 0
    found = identify(documents, learn(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")
