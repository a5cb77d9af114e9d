"""Runs of lines that other documents hold too, removed but for their first place.

A text's lines are cut into chunks where a rolling hash over the last line
hashes says so, and around every long line.  The cuts depend on the lines
alone, so a passage gets the same chunks wherever it stands.  Besides, the
shortest run of lines that reaches LONG words is taken from every line onwards
and from every line backwards.  Whatever its lines, a repeated passage of so
many words consists of such runs.  Chunks and runs whose hash repeats are
compared by a digest of their exact text before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.shingles import _powers, distinct, mixed, slices, word_hashes
from hirescope.llm.storage import sized, stored

#: Every repeated run of lines with so many words is found; a line of so many is a chunk by itself.
LONG = 50
#: Chunks of fewer words are left alone: headings, notices and greetings repeat without being copies.
LEAST = 20
#: One line in so many ends a chunk by its rolling hash.
MEAN = 3


def line_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first line in the row, lines, hash) of each chunk and run of some texts that may be removed when it repeats."""
    ends = data == 10
    starts = np.zeros(len(data) + 1, bool)
    starts[1:] = ends
    starts[offsets[:-1]] = True
    starts = np.flatnonzero(starts[:-1])
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    hashes, bounds = word_hashes(data, np.append(starts, len(data)))
    words = np.diff(bounds)
    # A line is hashed by its words; white space and case are compared later with the text.
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes ^ (np.arange(len(hashes)) - np.repeat(bounds[:-1], words)).astype(np.uint64))))
    line = mixed(sums[bounds[1:]] - sums[bounds[:-1]])
    row = np.searchsorted(offsets, starts, "right") - 1
    new_row = np.append(True, row[1:] != row[:-1])
    previous = np.where(new_row, np.uint64(0), np.append(np.uint64(0), line[:-1]))
    cut = mixed(line * np.uint64(3) + previous) % np.uint64(MEAN) == 0
    long = words >= LONG
    begin = new_row | long | np.append(False, long[:-1]) | np.append(False, cut[:-1])
    first = np.flatnonzero(begin)
    count = np.diff(np.append(first, len(line)))
    total = np.append(0, np.cumsum(words))
    size = total[first + count] - total[first]
    keep = (size >= LEAST) & ((count > 1) | (size >= LONG))
    # The shortest runs of LONG words within a row, from each line with words onwards and backwards.
    at, row_start = np.arange(len(line)), np.searchsorted(row, row)
    end = np.searchsorted(total, total[:-1] + LONG)
    onwards = (words > 0) & (end <= np.searchsorted(row, row, "right"))
    start = np.searchsorted(total, total[1:] - LONG, "right") - 1
    backwards = (words > 0) & (start >= row_start)
    first = np.concatenate([first[keep], at[onwards], start[backwards]])
    count = np.concatenate([count[keep], (end - at)[onwards], (at + 1 - start)[backwards]])
    spans = distinct((first * (len(line) + 1) + count).astype(np.uint64)).astype(np.int64)
    first, count = spans // (len(line) + 1), spans % (len(line) + 1)
    up, down = _powers(len(line))
    sums = np.append(np.uint64(0), np.cumsum(line * up))
    h = mixed((sums[first + count] - sums[first]) * down[first])
    return row[first], first - row_start[first], count, h.view(np.int64)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the runs of lines that stand elsewhere before, and n_removed, the lines taken.

    ``documents`` needs doc_id and text; other columns stay, and one called
    n_removed is replaced.  A run stays in the row with the smallest doc_id,
    at its first place there.  Rows repeated with the same id and text keep the
    same lines.  Null and empty texts stay as they are.
    """
    documents = documents.drop("n_removed")
    row = F.xxhash64(F.col("doc_id"), F.col("text"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in slices(b.column(2)):
                at, line, count, h = line_chunks(data, offsets)
                at = pa.array(first + at)
                yield pa.RecordBatch.from_arrays([b.column(0).take(at), b.column(1).take(at), pa.array(line), pa.array(count), pa.array(h)],
                                                 ["row", "doc_id", "line", "lines", "h"])

    found = stored(documents.select(row.alias("row"), "doc_id", "text").mapInArrow(
        chunks, "row long, doc_id long, line long, lines long, h long"), "line-chunks")
    repeated = found.groupBy("h").count().where("count > 1").select("h")
    spots = found.join(sized(stored(repeated, "repeated-chunks")), "h").groupBy("row").agg(
        F.collect_set(F.struct("line", "lines")).alias("spots"))
    text_lines = F.split("text", "\n", -1)
    texts = F.transform("spots", lambda s: F.struct(s["line"].alias("line"), s["lines"].alias("lines"), F.unhex(F.sha2(F.array_join(
        F.slice(F.col("_lines"), (s["line"] + 1).cast("int"), s["lines"].cast("int")), "\n"), 256)).alias("digest")))
    marked = documents.select("doc_id", "text", row.alias("row")).join(sized(stored(spots, "chunk-spots")), "row")
    whole = stored(marked.withColumn("_lines", text_lines).select("row", "doc_id", texts.alias("spot"))
                   .select("row", "doc_id", F.explode_outer("spot").alias("spot")).select("row", "doc_id", "spot.*").distinct(), "chunk-texts")
    place = F.struct("doc_id", "row", "line")
    first = whole.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    # Where a run overlaps its own first place, the lines of that place stay.
    begin = F.when(F.col("row") == F.col("first.row"), F.greatest(F.col("line"), F.col("first.line") + F.col("lines"))).otherwise(F.col("line"))
    spans = (whole.join(first, "digest").where(~place.eqNullSafe(F.col("first")))
             .select("row", begin.alias("begin"), (F.col("line") + F.col("lines") - 1).alias("end")).where("begin <= end"))
    taken = spans.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")).select("row", F.array_distinct(
        F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["end"])))).alias("_taken"))

    # The lines are split once: a lambda over an array of one holds them.
    left = F.get(F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), F.col("_taken")),
        lambda k: F.get(lines, k.cast("int"))), "\n")), F.lit(0))
    joined = documents.withColumn("row_", row).join(sized(stored(taken.withColumnRenamed("row", "row_"), "taken-lines")), "row_", "left")
    same = joined.where("_taken is null").withColumn("n_removed", F.lit(0).cast("long"))
    less = joined.where("_taken is not null").withColumn("n_removed", F.size("_taken").cast("long")).withColumn("text", left)
    return less.unionByName(same).select(*documents.columns, "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines repeated from others."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "n_removed")
