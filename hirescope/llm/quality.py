"""Document quality by a regularised quadratic discriminant over document statistics.

Each text becomes a dozen numbers (shares of kinds of characters, word lengths,
repetition).  For either label the labelled documents give a mean and a
covariance, shrunk towards its diagonal.  A document's score compares its two
log-densities, taken through the Cholesky factors of the covariances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.shingles import distinct, slices, word_hashes
from hirescope.llm.storage import stored

STATISTICS = ["length", "upper", "digit", "space", "stop", "mark", "symbol", "beyond_ascii", "line", "word_length",
              "distinct", "repeated"]
#: The kind of each byte, 0 for lower-case letters and the rest.
_KIND = np.zeros(256, np.int64)
for _k, _bytes in enumerate([range(65, 91), range(48, 58), b" ", b".,", b"!?;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~",
                             range(128, 256), b"\n"], 1):
    _KIND[list(_bytes)] = _k


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null and empty texts have zeros."""
    out = [np.empty((0, len(STATISTICS)))]
    for _, data, offsets in slices(texts):
        size = np.maximum(np.diff(offsets), 1)
        kinds = _KIND[data] + np.repeat(np.arange(len(size)) * 9, np.diff(offsets))
        counts = (np.bincount(kinds, minlength=9 * len(size)).reshape(-1, 9)[:, 1:] / size[:, None]).T
        words, rows = word_hashes(data, offsets)
        n = np.diff(rows)
        row = np.repeat(np.arange(len(n), dtype=np.uint64), n)
        own = distinct((words >> np.uint64(24)) | (row << np.uint64(40)))
        different = np.bincount((own >> np.uint64(40)).astype(np.int64), minlength=len(n))
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        repeated = np.bincount(row[same].astype(np.int64), minlength=len(n))
        n1 = np.maximum(n, 1)
        out.append(np.column_stack([np.log1p(np.diff(offsets)), *np.sqrt(counts), np.log1p(size / n1),
                                    np.minimum(different / np.sqrt(n1), 50) / 10, np.sqrt(repeated / n1)]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log-determinants of both labels, and the log-odds of label 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_dets: list[float]
    odds: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        logit = np.full(len(x), self.odds)
        for sign, mean, factor, log_det in zip((-1, 1), self.means, self.factors, self.log_dets):
            logit += sign * -0.5 * (np.square((x - mean) @ factor.T).sum(axis=1) + log_det)
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def fit_quality(documents: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Fit the discriminant to all labelled rows.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1;
    other values and nulls are ignored).  Spark sums the moments; two rows reach
    the driver.  With fewer than two documents of a label only the labels'
    shares count.
    """
    names = [f"s{k}" for k in range(len(STATISTICS))]

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = text_statistics(b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, x.T)], ["doc_id", *names])

    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    rows = stored(documents.select("doc_id", "text").mapInArrow(
        statistics, "doc_id long, " + ", ".join(f"{n} double" for n in names)), "text-statistics").join(known, "doc_id")
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("quality").agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names],
                                       *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in pairs])
    found = {r["quality"]: r for r in sums.collect()}
    n = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    model = QualityModel([], [], [], float(np.log((n[1] + 0.5) / (n[0] + 0.5))))
    if min(n) < 2:
        return model
    for k in (0, 1):
        mean = np.array([found[k][name] for name in names]) / n[k]
        second = np.zeros((len(names),) * 2)
        for i, j in pairs:
            second[i, j] = second[j, i] = found[k][f"p{i}_{j}"] / n[k]
        cov = second - np.outer(mean, mean)
        weight = min(1.0, shrinkage + len(names) / n[k])
        cov = (1 - weight) * cov + weight * np.diag(np.diag(cov)) + 1e-4 * np.eye(len(names))
        factor = np.linalg.cholesky(cov)
        model.means.append(mean)
        model.factors.append(np.linalg.inv(factor))
        model.log_dets.append(float(2 * np.log(np.diag(factor)).sum()))
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column quality_score, from the text alone.

    All rows and other columns stay; a column called quality_score is replaced.
    Null and empty texts are scored as texts without any characters.
    """
    documents = documents.drop("quality_score")
    at = documents.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = pa.array(model.scores(text_statistics(b.column(at))))
            yield pa.RecordBatch.from_arrays([*b.columns, score], [*b.schema.names, "quality_score"])

    return documents.mapInArrow(scored, documents.select("*", F.lit(0.0).alias("quality_score")).schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a third of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_quality(documents.where(part != 1), spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", (part == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
