"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the number of letter n-grams present in both,
normalised by how many each has.  A Nyström map over a few landmark texts turns
it into short vectors, on which one ridge regression per language is solved.
Both steps are linear in the n-gram indicators of a text, so the trained model
is one matrix and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from franchise.llm.storage import in_share

# n-grams of 1 to GRAMS letters are hashed to this many columns.
GRAMS = 4
COLUMNS = 1 << 15
# Most labelled rows of one language that the model is fitted on.
TRAIN_ROWS = 400
LANDMARKS = 256
RIDGE = 0.1
UNDETERMINED = "und"
# Texts scored in one matrix product.
BATCH = 256

NO_LETTER = re.compile(r"[\W\d_]+")


def present_grams(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams a text holds; null if it has no letter.  Case,
    digits, punctuation and the length of gaps don't count."""
    letters = NO_LETTER.sub(" ", (text or "").lower()).strip()
    # Signs such as fractions are word characters, but no letters.
    if not any(map(str.isalpha, letters)):
        return None
    points = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.zeros(COLUMNS, bool)
    rolled = np.zeros(len(points), np.uint32)
    for n in range(min(GRAMS, len(points))):
        rolled = (rolled[: len(points) - n] + points[n:]) * np.uint32(2654435761)
        rolled ^= rolled >> np.uint32(15)
        present[rolled % np.uint32(COLUMNS)] = True
    return present


@dataclass
class LanguageModel:
    """``weights[g, l]``: what n-gram ``g`` adds to language ``l``."""
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 per text."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams = [(i, g) for i, t in enumerate(texts) if (g := present_grams(t)) is not None]
        if grams and self.languages:
            held = np.stack([g for _, g in grams]).astype(np.float32)
            values = held @ self.weights / np.sqrt(held.sum(1, keepdims=True))
            best = values.argmax(1)
            for (i, _), column, value in zip(grams, best, values.max(1)):
                names[i], scores[i] = self.languages[column], min(max(float(value), 0.0), 1.0)
        return names, scores


def fit(grams: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Solve the regressions for rows of n-gram indicators and their labels."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32))
    norms = np.sqrt(grams.sum(1, keepdims=True)).astype(np.float32)
    picked = np.linspace(0, len(grams) - 1, min(landmarks, len(grams))).astype(int)
    marks = grams[picked] / norms[picked]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-5 * values.max()
    projection = marks.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    # Some rows at a time: only the landmarks are ever held as numbers.
    mapped = np.concatenate([grams[i:i + BATCH] / norms[i:i + BATCH] @ projection for i in range(0, len(grams), BATCH)]).astype(float)
    wanted = np.array([[name == other for other in languages] for name in labels], float)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return LanguageModel(languages, projection @ solved.astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows: int = TRAIN_ROWS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on at most ``rows`` texts of each language, those whose hashed ``key``
    is smallest.  Rows without a language or a letter are left out."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i.as_py(), name.as_py(), np.packbits(g).tobytes()) for i, name, t in zip(*batch.columns)
                     if (g := present_grams(t.as_py())) is not None]
            yield pa.RecordBatch.from_pylist([dict(zip(("pick", "lang", "grams"), x)) for x in found], pa.schema(
                [("pick", pa.int64()), ("lang", pa.string()), ("grams", pa.binary())]))

    known = labelled.select(F.xxhash64(F.col(key).cast("string")).alias("pick"), F.col(lang).alias("lang"),
                            F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().collect()
    sample = []
    if counts:
        wanted = F.create_map(*[x for r in counts for x in (F.lit(r.lang), F.lit(2.0 * rows / r["count"]))])
        order = Window.partitionBy("lang").orderBy("pick", F.xxhash64("text"))
        picked = (known.where(in_share(F.col("pick"), wanted[F.col("lang")]))
                  .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).drop("place"))
        sample = sorted(map(tuple, picked.mapInArrow(packed, "pick long, lang string, grams binary").collect()))
    packed_rows = np.frombuffer(b"".join(g for _, _, g in sample), np.uint8).reshape(-1, COLUMNS // 8)
    grams = np.unpackbits(packed_rows, axis=1).view(bool)
    return fit(grams, [name for _, name, _ in sample], landmarks)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns of those
    names.  Null texts and texts without a letter are ``und`` with score 0."""
    rows = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            names, scores = [], []
            for at in range(0, batch.num_rows, BATCH):
                some = model.predict(texts.slice(at, BATCH).to_pylist())
                names += some[0]
                scores += some[1].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(run, T.StructType(rows.schema.fields + added))
