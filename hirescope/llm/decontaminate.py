"""Benchmark items that stand inside documents, found by containment MinHash.

Items are short and documents long, so their Jaccard similarity says nothing;
what counts is the share of an item's five-word shingles that a document holds.
Items are partitioned by size.  Each partition keeps as many of an item's
smallest shingle hashes as make sure that a document holding the asked share of
the item holds one of them.  Documents that do are then compared with the item
shingle by shingle.  An item of fewer than five words is one shingle, and
documents then have their runs of that length too.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.storage import sized, stored

WORDS = 5
SHARE = 0.75


def _words(text):
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+"), "")


def _runs(w, n: int, of):
    """Every run of n words as ``of`` them; none if there are fewer."""
    return F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: of(*[F.get(w, i + k) for k in range(n)])))


def _with_shingles(table: DataFrame, keep: list[str], of, name: str, short: Sequence[int] = ()) -> DataFrame:
    """Distinct five-word shingles as ``of`` their words; of shorter texts the whole sequence. Also all runs of the ``short`` lengths."""
    whole = lambda *words: of(F.lit("whole"), F.concat_ws(" ", *words))
    w = F.col("_w")
    shingles = _runs(w, WORDS, of)
    shingles = F.coalesce(shingles, F.when(F.size(w) > 0, F.array(whole(w))).otherwise(F.array()))
    if short:
        shingles = F.concat(shingles, *[F.coalesce(_runs(w, n, whole), F.array()) for n in short])
    return table.select(*keep, _words(F.col("text")).alias("_w")).select(*keep, F.array_distinct(shingles).alias(name))


def short_lengths(items: DataFrame) -> list[int]:
    """The numbers of words under five that items have."""
    sizes = items.select(F.size(_words(F.col("text"))).alias("n")).where((F.col("n") > 0) & (F.col("n") < WORDS))
    return sorted(r.n for r in sizes.distinct().collect())


def item_sketches(items: DataFrame, share: float = SHARE) -> DataFrame:
    """(h, item_id): each item's smallest shingle hashes, as many as its size partition asks for.

    Partition p holds items of 2**(p-1) < n <= 2**p shingles.  A document with
    ``share`` of the n shingles lacks (1 - share) * n at most, so of one more
    than (1 - share) * 2**p of them it holds one.
    """
    hashed = _with_shingles(items, ["item_id"], F.xxhash64, "s")
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.size("s"), F.lit(1)))))
    length = (F.floor(upper * (1 - share) + 1e-9) + 1).cast("int")
    smallest = F.slice(F.array_sort("s"), F.lit(1), length)
    return hashed.select("item_id", F.explode_outer(smallest).alias("h")).where("h is not null").distinct()


def find_leaks(documents: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds at least ``share`` of an item's shingles.

    ``documents`` needs doc_id and text, ``items`` item_id and text; other
    columns are ignored.  Texts are lower-cased and split at white space.  An
    item of fewer than five words is found wherever its words stand in a row.
    Null and empty texts hold nothing and are never found; rows without an id
    aren't reported; repeated rows give one result.
    """
    documents, items = documents.where("doc_id is not null"), items.where("item_id is not null")
    short = short_lengths(items)
    sketches = sized(stored(item_sketches(items, share), "item-sketches"))
    # explode() would add a filter on the array's size and so compute the array twice; the join drops nulls anyway.
    hashed = _with_shingles(documents, ["doc_id"], F.xxhash64, "s", short).select("doc_id", F.explode_outer("s").alias("h"))
    candidates = hashed.join(sketches, "h").select("doc_id", "item_id").distinct()
    candidates = sized(stored(candidates, "leak-candidates"))
    wanted = items.select("item_id", F.col("text").alias("item_text")).join(candidates, "item_id")
    pairs = documents.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    whole = _with_shingles(pairs, ["doc_id"], _joined, "held", short)
    parts = _with_shingles(wanted.select("doc_id", "item_id", F.col("item_text").alias("text")), ["doc_id", "item_id"],
                           _joined, "item")
    held = F.size(F.array_intersect("item", "held")) / F.size("item")
    return (parts.join(whole, "doc_id").select("doc_id", "item_id", held.alias("containment"))
            .where(F.col("containment") >= share).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def _joined(*words):
    return F.concat_ws(" ", *words)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, over the whole tables."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
