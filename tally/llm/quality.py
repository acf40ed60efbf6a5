"""Score the quality of texts with a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.hashing import split_words, text_blocks
from tally.llm.membership import without
from tally.llm.storage import stored

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond": range(128, 256),
          "stop": map(ord, ".,;:?'\""), "sign": map(ord, "!#$%&*|<>{}[]()/\\=+_~^@`-")}
_TABLES = {name: np.isin(np.arange(256), list(codes)).astype(np.int64) for name, codes in _KINDS.items()}


def _odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, drawn towards even for small counts."""
    return np.log((part + 0.5) / (whole - part + 0.5))


def text_statistics(column: pa.Array) -> np.ndarray:
    """One line of transformed counts and shares for each text; null reads as empty."""
    out = []
    for block in text_blocks(column):
        words = split_words(block, lower=True)
        n_words = np.diff(words.bounds).astype(float)
        n_bytes = np.diff(block.offsets).astype(float)
        counts = {}
        for name, table in _TABLES.items():
            total = np.concatenate([[0], np.cumsum(table[block.data])])
            counts[name] = np.diff(total[block.offsets]).astype(float)
        newlines = np.concatenate([[0], np.cumsum(block.data == 10)])
        n_lines = np.diff(newlines[block.offsets]) + 1.0
        distinct, most, repeats = np.zeros((3, len(n_words)))
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if b > a:
                own = words.hashes[a:b]
                found = np.unique(own, return_counts=True)[1]
                distinct[i], most[i], repeats[i] = len(found), found.max(), (own[1:] == own[:-1]).sum()
        letters = counts["upper"] + counts["lower"] + counts["beyond"]
        out.append(np.stack([
            np.log1p(n_words), np.log((n_bytes + 5) / (n_words + 1)), np.log((n_words + 1) / n_lines),
            np.log((distinct + 1) / (n_words + 1) ** 0.8), _odds(most, n_words), _odds(repeats, n_words),
            _odds(counts["upper"], letters), _odds(counts["digit"], n_bytes), _odds(counts["stop"], n_bytes),
            _odds(counts["sign"], n_bytes)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 10))


class Discriminant:
    """Two Gaussian densities with shrunk covariances, and the share of each class."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float):
        """``counts``, ``sums`` and ``squares``: of the rows of class 0 and 1, their features and the products of those."""
        size = sums.shape[1]
        means = sums / np.maximum(counts, 1)[:, None]
        spread = [squares[k] / max(counts[k], 1) - np.outer(means[k], means[k]) for k in (0, 1)]
        pooled = (counts[0] * spread[0] + counts[1] * spread[1]) / max(counts.sum(), 1)
        self.prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        self.known = bool(counts.min() > size)
        self.means, self.factors, self.log_sizes = means, [], []
        for k in (0, 1):
            covariance = (1 - shrinkage) * spread[k] + shrinkage * np.diag(np.diag(pooled)) + 1e-6 * np.eye(size)
            factor = np.linalg.cholesky(covariance)
            self.factors.append(np.linalg.inv(factor))
            self.log_sizes.append(float(np.log(np.diag(factor)).sum()))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of class 1: the difference of the two log densities, each from a Mahalanobis distance."""
        if not self.known:
            return np.full(len(features), 1 / (1 + np.exp(-self.prior)))
        density = [-0.5 * (((features - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1) - self.log_sizes[k] for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1] - self.prior, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.05, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``docs`` has ``doc_id`` (long) and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The
    classifier learns from the labelled documents whose crc32 of the id as text does not divide by ``folds``; the others are
    ``held_out``. Only the text counts for a score. ``score`` is the chance of label 1, and ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts are scored like any other. With too few labels of a class every score is the
    share of label 1. Labels that are null or neither 0 nor 1 are not learned from; a label given twice counts once. Rows
    without ``doc_id`` are scored with ``held_out`` true.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                some = batch.slice(low, 2000)
                found = text_statistics(some.column("text"))
                yield pa.record_batch({"doc_id": some.column("doc_id"), "features": pa.array(list(found), pa.list_(pa.float64()))})

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))
    measured = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, features array<double>")
                      .withColumn("held_out", held_out), "text-statistics")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    learned = measured.where("NOT held_out").join(known, "doc_id").select("quality", "features")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.array(batch.column("features").to_pylist()).reshape(len(batch), -1)
            x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            quality = np.asarray(batch.column("quality"))
            for k in (0, 1):
                if (quality == k).any():
                    total[k] = total.get(k, 0) + x[quality == k].T @ x[quality == k]
        rows = [(k, i, v) for k, m in total.items() for i, v in enumerate(m.ravel().tolist())]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.float64()])], names=["k", "i", "v"])

    size = text_statistics(pa.array([""])).shape[1] + 1
    moments = np.zeros((2, size * size))
    for k, i, v in learned.mapInArrow(add_up, "k int, i int, v double").groupBy("k", "i").agg(F.sum("v")).collect():
        moments[k, i] = v
    moments = moments.reshape(2, size, size)
    model = Discriminant(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:], shrinkage)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist()).reshape(len(batch), -1)
            found = model.score(x) if len(batch) else np.empty(0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": found,
                                   "predicted": (found >= threshold).astype(np.int32)})

    return measured.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be bad; rows without ``doc_id`` stay."""
    return without(docs, stored(score_quality(docs, labels).where("predicted = 0 AND doc_id IS NOT NULL").select("doc_id").distinct(), "bad-documents"))
