"""Product codes of vectors, with a small codebook for each part of a vector.

Components are whole numbers, so one dimension holds few distinct values.
Vectors are kept in blocks with a dictionary of the values of each dimension.
A pass over a block tabulates the squared differences of every distinct value
to all codebook entries once; the distances of the vectors' parts are then
gathered from these tables by dictionary code and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.storage import sized, stored

#: Components are multiplied by this before they are rounded down.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vectors in a block, and so the most values that a dictionary can have.
BLOCK = 8192


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with its column embedding as whole numbers, floor(scale * x); without rows that hold no finite vector."""
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(ok & (F.size("embedding") > 0), F.lit(False))).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")))


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK vectors: ids, labels, each dimension's number of values, those values, and all codes by dimension."""
    for b in batches:
        for first in range(0, len(b), BLOCK):
            part = b.slice(first, BLOCK)
            x = np.asarray(part.column("embedding").flatten()).reshape(len(part), -1)
            values, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (
                part.column("vec_id"), part.column("label"), pa.array([len(v) for v in values], pa.int64()))]
            raw = [pa.array([x.tobytes()], pa.binary()) for x in (np.concatenate(values).astype("<i8"), np.stack(codes).astype("<u2"))]
            yield pa.RecordBatch.from_arrays([*lists, *raw], ["vec_ids", "labels", "sizes", "dictionary", "codes"])


def assigned(sizes: list[int], values: np.ndarray, codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(parts, vectors): each part's nearest entry and its squared distance; ties go to the lower entry.

    ``books`` holds the entries by part, entry and position.
    """
    parts, _, width = books.shape
    ends = np.cumsum(sizes)
    near, error = (np.empty((parts, codes.shape[1]), np.int64) for _ in range(2))
    for p in range(parts):
        distance = 0
        for k in range(width):
            d = p * width + k
            table = (values[ends[d] - sizes[d]: ends[d], None] - books[p, :, k]) ** 2
            distance = distance + table[codes[d]]
        near[p] = distance.argmin(axis=1)
        error[p] = np.take_along_axis(distance, near[p][:, None], 1)[:, 0]
    return near, error


def _open(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[int], np.ndarray, np.ndarray]]:
    for k in range(len(batch)):
        row = {name: batch.column(name)[k] for name in batch.schema.names}
        sizes = row["sizes"].as_py()
        yield (row, sizes, np.frombuffer(row["dictionary"].as_buffer(), "<i8"),
               np.frombuffer(row["codes"].as_buffer(), "<u2").reshape(len(sizes), -1))


def fit_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after some rounds: all parts go to their nearest entry, which becomes their mean, rounded down."""
    for _ in range(rounds):

        def summed(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            parts, entries, width = books.shape
            sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
            for batch in batches:
                for _, sizes, values, codes in _open(batch):
                    near, _ = assigned(sizes, values, codes, books)
                    ends = np.cumsum(sizes)
                    for d in range(parts * width):
                        # How often each entry got each value of the dictionary.
                        often = np.bincount(near[d // width] * sizes[d] + codes[d], minlength=entries * sizes[d]).reshape(entries, -1)
                        sums[d // width, :, d % width] += often @ values[ends[d] - sizes[d]: ends[d]]
                    counts += np.stack([np.bincount(n, minlength=entries) for n in near])
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at]), pa.array(list(sums.reshape(-1, width)[at]), pa.list_(pa.int64()))],
                                             ["entry", "n", "sums"])

        width = books.shape[2]
        totals = blocks.select("sizes", "dictionary", "codes").mapInArrow(summed, "entry long, n long, sums array<long>").groupBy("entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums"))
        books = books.copy()
        for row in totals.collect():  # one row for each entry of the codebooks
            books.reshape(-1, width)[row.entry] = np.array(row.sums) // row.n
    return books


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) of every vector, and the codebooks as whole numbers by part, entry and position.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Rows whose embedding is null, empty or holds a null or non-finite number are
    left out; repeated rows are all kept.  All vectors need one length that
    ``parts`` divides, else ValueError is raised.  ``codes`` holds one byte for
    each part, ``error`` the summed squared distance.  A codebook starts as the
    part in the vectors of the smallest ids; of equal ids, that with the smaller
    vector comes first, and a null id comes last.  An empty table has no codes
    and codebooks without entries.
    """
    schema = "vec_id long, label int, codes binary, error long"
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("int")))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].embedding)
    if length % parts or whole.where(F.size("embedding") != length).limit(1).count():
        raise ValueError(f"vectors need one length that {parts} divides")
    blocks = stored(whole.mapInArrow(
        to_blocks, "vec_ids array<long>, labels array<int>, sizes array<long>, dictionary binary, codes binary"), "vector-blocks")
    books = np.array([r.embedding for r in first]).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = fit_codebooks(blocks, books, rounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, values, codes in _open(batch):
                near, error = assigned(sizes, values, codes, books)
                packed = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(parts), near.shape[1], [None, pa.py_buffer(np.ascontiguousarray(near.T.astype(np.uint8)))])
                yield pa.RecordBatch.from_arrays([row["vec_ids"].values, row["labels"].values, packed.cast(pa.binary()), pa.array(error.sum(axis=0))],
                                                 ["vec_id", "label", "codes", "error"])

    return blocks.mapInArrow(coded, schema), books


def restored(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Approximate vectors (scaled whole numbers) of some rows of codes."""
    return np.concatenate([books[p][codes[:, p]] for p in range(len(books))], axis=1)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all vectors, with the error of all vectors of the same label and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    labels = sized(stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
