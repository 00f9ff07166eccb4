"""Language identification with string kernels.

Two texts are alike if they hold the same character n-grams: the kernel counts
the n-grams of one to three letters that both contain, whatever their number,
and divides by the geometric mean of how many each contains (a blended-spectrum
presence kernel). A sample of labelled texts serves as Nystroem landmarks that
turn the kernel into features, and one kernel ridge regression per language
separates it from the rest.

N-grams are hashed to a fixed number of slots, so the kernel is a product of
0/1 matrices and the whole model folds into one weight per slot and language.
Scoring a batch of documents is a single matrix product.

Training uses a bounded sample: about ``per_language`` texts of each language.
The driver receives their n-gram bits, never texts.

Defined results for odd input: a text that is null or has no letter is ``und``
with score 0; so is every text if nothing is labelled; ties go to the language
that sorts first; rows repeated in full get equal results. Extra columns are
ignored, whatever their names.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOTS = 1 << 14
ORDERS = (1, 2, 3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), "u4", 0x110000)


def gram_slots(text: str) -> np.ndarray | None:
    """Which slots the letter n-grams of ``text`` fill; None for a text without letters."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    if not letters.any():
        return None
    # One gap between words, and one at either end.
    letters = np.concatenate([[0], letters, [0]]).astype("u8")
    letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]
    filled, gram = np.zeros(SLOTS, bool), np.zeros(len(letters), "u8")
    for n in ORDERS:
        gram = gram[:len(letters) - n + 1] * np.uint64(1 << 21) + letters[n - 1:]
        filled[((gram + np.uint64(n)) * _MIX) >> np.uint64(50)] = True
    return filled


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per slot, one column per language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score, from 0 to 1."""
        filled = [gram_slots(t) if t else None for t in texts]
        known = np.array([f is not None for f in filled], bool) & bool(self.languages)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            x = np.stack([f for f, k in zip(filled, known, strict=True) if k]).astype("f4")
            found = (x @ self.weights) / np.sqrt(x.sum(axis=1, keepdims=True))
            names[known] = np.array(self.languages, object)[found.argmax(axis=1)]
            scores[known] = np.clip(found.max(axis=1), 0, 1)
        return names.tolist(), scores


def fit_kernel(filled: np.ndarray, labels: np.ndarray, landmarks: int, ridge: float, seed: int) -> LanguageModel:
    """Ridge regressions on Nystroem features of the presence kernel; ``filled`` has one row per text."""
    languages = sorted(set(labels))
    x = filled.astype("f8") / np.sqrt(filled.sum(axis=1, keepdims=True))
    marks = x[np.random.default_rng(seed).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    sound = values > 1e-8 * values.max()
    root = vectors[:, sound] / np.sqrt(values[sound])
    features = x @ marks.T @ root
    targets = (labels[:, None] == np.array(languages, object)[None]).astype("f8")
    # Languages weigh equally, however many texts each gave.
    weight = (1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None] * len(x) / len(languages)
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]),
                             features.T @ (weight * targets))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype("f4"))


def train(labelled: DataFrame, per_language: int = 500, landmarks: int = 400, ridge: float = 1.0,
          seed: int = 5) -> LanguageModel:
    """A model from (doc_id, text, lang) rows; rows without a label or a letter are passed over."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((SLOTS, 0), "f4"))
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / (1 << 20)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, gram_slots(text)) for lang, text in zip(
                batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            found = [(lang, np.packbits(f).tobytes()) for lang, f in found if f is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.binary())], ["lang", "filled"])

    sample = rows.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text") \
                 .mapInArrow(scan, "lang string, filled binary").collect()
    if not sample:
        return LanguageModel([], np.zeros((SLOTS, 0), "f4"))
    sample.sort()
    filled = np.stack([np.unpackbits(np.frombuffer(r["filled"], "u1")) for r in sample])
    return fit_kernel(filled, np.array([r["lang"] for r in sample], object), landmarks, ridge, seed)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs``, from its text alone."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 256):
                batch = whole_batch.slice(at, 256)
                names, scores = model.predict(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
