"""Documents that share most of their five-word shingles, joined by tokens drawn from their whole sets.

A token is the smallest of a set's shingles in one of many random orders, so two
sets have the same one with a chance of their Jaccard similarity, however their
sizes differ.  Documents are compared only when several tokens match at once; how
many depends on the expected number of candidates, which is estimated from the
count of documents of like size.  Where more tokens must match, more are drawn, so
that a linked pair still meets.  Candidates are then compared by their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.components import components
from hirescope.llm.shingles import distinct, mixed, shingle_sets
from hirescope.llm.storage import sized, stored

#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: For so many tokens that must match at once, so many draws let a pair at the limit slip with a chance under 1e-12.
DRAWS = {2: 34, 3: 51, 4: 73}
#: Documents of one family are compared in rooms of about this many shingles.
ROOM = 1_000_000

_SEEDS = mixed(np.arange(1, 1 + max(n * k for n, k in DRAWS.items()), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def set_tokens(s: np.ndarray) -> np.ndarray:
    """For each seed, 32 bits of the set's smallest hash in that seed's order."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(s), 128):  # a part fits the processor's cache
        h = s[k: k + 128, None] ^ _SEEDS
        h *= _SEEDS
        np.minimum(low, h.min(axis=0), out=low)
    return mixed(low).astype(np.uint32)


def set_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n, k1, k2, tokens) of every row: set size, a 128-bit digest of the set, its tokens."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, k1, k2, tokens = [], [], [], []
            for _, s in shingle_sets(b.column(1)):
                n.append(len(s))
                k1.append(int(mixed(s).sum(dtype=np.uint64).view(np.int64)))
                k2.append(int(mixed(s ^ _SEEDS[0]).sum(dtype=np.uint64).view(np.int64)))
                tokens.append(set_tokens(s).tobytes() if len(s) else b"")
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(k1, pa.int64()),
                                              pa.array(k2, pa.int64()), pa.array(tokens, pa.binary())],
                                             ["doc_id", "n", "k1", "k2", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n long, k1 long, k2 long, tokens binary")


def size_band(n):
    """Sizes by powers of 4/3: linked documents are in the same or in neighbouring bands."""
    return F.floor(F.log(n.cast("double")) / math.log(4 / 3)).cast("int")


def tokens_to_match(counts: dict[int, int]) -> dict[int, int]:
    """By size band, how many tokens must match: more where more documents are candidates."""
    near = {band: sum(counts.get(band + d, 0) for d in (-1, 0, 1)) for band in counts}
    return {band: min(4, max(2, math.ceil(math.log(n + 1) / math.log(25)))) for band, n in near.items()}


def token_keys(sets: DataFrame, matches: dict[int, int]) -> DataFrame:
    """(key, rep): one row for each draw of tokens; neighbouring bands' numbers of tokens are served too."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out, reps = [], []
            for rep, band, drawn in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                tokens = np.frombuffer(drawn.as_buffer(), np.uint32).astype(np.uint64)
                for k in sorted({matches[x] for x in (band - 1, band, band + 1) if x in matches}):
                    h = np.arange(DRAWS[k], dtype=np.uint64) + np.uint64(k << 32)
                    for column in tokens[: k * DRAWS[k]].reshape(-1, k).T:
                        h = mixed(h ^ column)
                    out.append(h.view(np.int64))
                    reps.append(np.full(len(h), rep))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out)), pa.array(np.concatenate(reps))], ["key", "rep"])

    return sets.select("rep", "band", "tokens").mapInArrow(keys, "key long, rep long")


def links_among(reps: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): links that connect the same rows as all pairs of sets that are similar enough."""
    order = np.argsort(reps, kind="stable")
    reps, sets = reps[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    fresh = np.concatenate([[True], np.diff(tokens[by_token]) != 0])
    group = np.cumsum(fresh) - 1
    starts = np.append(np.flatnonzero(fresh), len(tokens))
    posting, of = owner[by_token], np.empty(len(tokens), np.int64)
    of[by_token] = group
    label, bounds = np.arange(len(sets)), np.append(0, np.cumsum(sizes))
    for k in range(len(sets)):
        mine = of[bounds[k]: bounds[k + 1]]
        lengths = starts[mine + 1] - starts[mine]
        mine, lengths = mine[lengths > 1], lengths[lengths > 1]
        if not len(mine):
            continue
        at = np.arange(lengths.sum()) + np.repeat(starts[mine] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        shared = np.bincount(posting[at], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= PERCENT * (sizes + sizes[k] - shared))
        joined = distinct(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != np.arange(len(sets)))
    return reps[moved], reps[label[moved]]


def similar_links(documents: DataFrame, families: DataFrame) -> DataFrame:
    """(a, b): links within families (rep, family, n) of candidates, by their whole sets.

    Small families share a room.  A family of more than ROOM shingles is cut
    into blocks, and each pair of blocks is compared in a room of its own, so no
    task holds more than two blocks.
    """
    totals = families.groupBy("family").agg(F.sum("n").alias("total"))
    rooms = max(1, -(-(totals.agg(F.sum("total")).first()[0] or 0) // ROOM))
    blocks = F.ceil(F.col("total") / ROOM).cast("int")
    mine = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    pairs = F.when(blocks == 1, F.array(F.struct(F.lit(-1).cast("long").alias("family"), F.pmod(F.xxhash64("family"), F.lit(rooms)).cast("int").alias("i"), F.lit(0).alias("j"))))
    pairs = pairs.otherwise(F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
        F.col("family"), F.least(mine, k).alias("i"), F.greatest(mine, k).alias("j"))))
    placed = sized(stored(families.join(totals, "family").select(F.col("rep").alias("doc_id"), pairs.alias("rooms")), "rooms"))

    def compared(table: pa.Table) -> pa.Table:
        a, b = links_among(table["doc_id"].to_numpy(), [s for _, s in shingle_sets(table["text"])])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (documents.select("doc_id", "text").join(placed, "doc_id").select("doc_id", "text", F.explode("rooms").alias("room"))
            .select("doc_id", "text", "room.*").groupBy("family", "i", "j").applyInArrow(compared, "a long, b long"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``documents`` needs doc_id and text; other columns are ignored.  Words are
    split at ASCII white space with A-Z lower-cased; a text of fewer than five
    words is one shingle; null and empty texts have none and link with nothing.
    component_id is the smallest doc_id that links lead to.  Equal sets are
    compared once.  Rows without an id are left out; a repeated row counts once.
    """
    digests = stored(set_digests(documents.where("doc_id is not null")).withColumn("row", F.monotonically_increasing_id()), "set-digests")
    filled = digests.where("n > 0")
    sets = stored(filled.groupBy("k1", "k2", "n").agg(F.min(F.struct("doc_id", "row")).alias("first"))
                  .select("k1", "k2", "n", F.col("first.doc_id").alias("rep"), F.col("first.row").alias("row")), "distinct-sets")
    # Tokens are as large as the texts, so they aren't grouped: the rows that repeat a set are left out where they stand.
    repeats = sized(stored(filled.select("row").join(sets.select("row"), "row", "left_anti"), "repeated-sets"))
    drawn = filled.join(repeats, "row", "left_anti").select(F.col("doc_id").alias("rep"), size_band(F.col("n")).alias("band"), "tokens")
    counts = {r["band"]: r["count"] for r in sets.groupBy(size_band(F.col("n")).alias("band")).count().collect()}  # at most one band for each power of 4/3
    keys = token_keys(drawn, tokens_to_match(counts))
    # The running minimum of rows in order is their first: one shuffle, and no group is held in memory.
    along = Window.partitionBy("key").orderBy("rep").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    families = components(keys.select(F.min("rep").over(along).alias("a"), F.col("rep").alias("b")).where("a < b").distinct())
    members = stored(families.select(F.col("node").alias("rep"), F.col("component").alias("family")).join(
        sets.groupBy("rep").agg(F.max("n").alias("n")), "rep"), "families")
    found = components(similar_links(documents, members))
    classes = sets.select("k1", "k2", "n", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    return (digests.drop("tokens", "row").distinct().join(sized(stored(classes, "classes")), ["k1", "k2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
