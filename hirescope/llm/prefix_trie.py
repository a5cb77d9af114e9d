"""The trie of all conversations' turns, with totals over the subtree of every node.

Each distinct sequence of first turns is a node.  Totals climb from the leaves
to the root by time-forward processing: Spark sorts the nodes by level, the
deepest first, and each node leaves its totals in a priority queue for its
parent, which comes later in that order.  The queue spills to disk.

Nodes that many conversations pass are the top of the trie.  Every subtree below
the top is a shard, whose nodes lie in one partition; the totals of the shards'
roots are summed by parent and then climb through the top in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import sized, stored

#: A node with more conversations belongs to the top, so a shard has at most so many conversations.
SHARD = 512
#: Messages that a queue holds in memory.
QUEUE = 1 << 17
#: The ids of a node's conversations are joined in pieces that span so many ids.
SPAN = 1 << 16

_NODE = "a long, b long, pa long, pb long, depth long, conv_id long, n_convs long"
_TOTALS = "n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples; what it can't hold goes to sorted runs in a file that ends with the task."""

    def __init__(self, limit: int = QUEUE):
        self.limit, self.heap, self.runs, self.files = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.heap.sort()
            file = tempfile.TemporaryFile()
            for k in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[k: k + 1000], file)
            file.seek(0)
            self.heap, self.files = [], self.files + 1
            self._next(self.files, self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, k: int, run: Iterator[tuple]) -> None:
        item = next(run, None)
        if item is not None:
            heapq.heappush(self.runs, (item, k, run))

    def pop_for(self, key: tuple) -> Iterator[tuple]:
        """Take out the items that begin with ``key``, which none comes before."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == key:
            item, k, run = heapq.heappop(self.runs)
            self._next(k, run)
            yield item


def climb(limit: int = QUEUE) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map over sorted nodes that adds their subtrees' totals and parent_conv_id, which is null for a shard's root."""
    names = ["a", "b", "pa", "pb", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, out = SpillingQueue(limit), []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * len(names))], names)

        for batch in batches:
            for a, b, up_a, up_b, depth, conv_id, n_convs, children, leaves, saved, is_root in zip(*(c.to_pylist() for c in batch.columns)):
                for child in queue.pop_for((-depth, a, b)):
                    row = child[3:]
                    children, leaves, saved = children + 1, leaves + row[8], saved + row[9]
                    out.append((*row, conv_id))
                row = (a, b, up_a, up_b, depth, conv_id, n_convs, children, leaves or 1, saved)
                if is_root:
                    out.append((*row, None))
                else:
                    queue.push((1 - depth, up_a, up_b, *row))
                if len(out) >= 10_000:
                    yield packed()
                    out.clear()
        yield packed()

    return run


def paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n, last): the nodes that each conversation passes; n counts the turn's characters.

    A node is told by 128 bits, which all turns down to it enter with their depth.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.length(text).cast("long").alias("n"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    turns = turns.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("y", "depth")})
    order = Window.partitionBy("conv_id").orderBy("depth")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumns({"a": F.bit_xor("x").over(until), "b": F.bit_xor("y").over(until), "last": F.lead("depth").over(order).isNull()})
    return turns.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.struct(
        F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b")).alias("parent"), "n", "last")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "digest"])


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of each node's ids, in order and joined by commas.

    Ids are joined in pieces of bounded length, which one task then reads in
    order; however many ids a node has, they are never gathered.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / SPAN).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    pieces = pieces.repartition("node").sortWithinPartitions("node", "span").select("node.a", "node.b", "ids")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, out = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    out.append((*now, state.hexdigest()))
                now, state = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(out)
            out = []
        if now:
            yield _digest_rows([(*now, state.hexdigest())])

    return pieces.mapInArrow(hashed, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), F.col("digest").alias("ends_sha256"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, shard: int = SHARD, queue: int = QUEUE) -> DataFrame:
    """One row for each distinct sequence of first turns, the textless root included.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Turns follow their number, null first; those of one number come in
    an order that their content fixes, and repeated rows are turns of their own.
    Null roles and texts are empty; rows without conv_id are left out.  ``ids``
    may add the conv_id of conversations without turns.  Without any
    conversation the result is empty.

    Columns: conv_id, the smallest of the node's conversations; depth;
    parent_conv_id, the parent's conv_id (null for the root); n_convs;
    n_children; n_leaves, the childless nodes of its subtree; saved_tokens, the
    characters in its subtree's last turns that are repeated by later
    conversations; ends_sha256, the digest of the ids that end here.
    """
    steps = stored(paths(conversations), "trie-paths")
    known = steps.where("depth = 1").select("conv_id")
    if ids is not None:
        known = known.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    known = stored(known, "trie-conversations")
    often = stored(steps.groupBy("node").count().where(F.col("count") > shard).select("node", F.lit(True).alias("top")), "trie-top")
    until = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rooted = steps.join(sized(often), "node", "left").withColumn(
        "shard", F.first(F.when(F.col("top").isNull(), F.col("node")), ignorenulls=True).over(until))
    nodes = stored(rooted.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("shard").alias("shard"), F.first("n").alias("n")), "trie-nodes")
    row = ["node.a", "node.b", F.col("parent.a").alias("pa"), F.col("parent.b").alias("pb"), "depth", "conv_id", "n_convs"]
    saved = ((F.col("n_convs") - 1) * F.col("n")).alias("saved_tokens")
    none = F.lit(0).cast("long")
    schema = f"{_NODE}, {_TOTALS}, parent_conv_id long"
    by_level = [F.desc("depth"), "a", "b"]
    below = stored(nodes.where("shard is not null").repartition("shard").select(
        *row, none.alias("n_children"), none.alias("n_leaves"), saved, (F.col("node") == F.col("shard")).alias("is_root"))
        .sortWithinPartitions(*by_level).mapInArrow(climb(queue), schema), "trie-shards")
    roots = below.where("parent_conv_id is null")
    sums = roots.groupBy("pa", "pb").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("shard_tokens"))
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("a"), none.alias("b"), none.alias("pa"), none.alias("pb"), none.alias("depth"), "conv_id", "n_convs", none.alias("saved_tokens"))
    top = nodes.where("shard is null").select(*row, saved).unionByName(root).join(
        sums.withColumnsRenamed({"pa": "a", "pb": "b"}), ["a", "b"], "left")
    # The top has at most one node for each SHARD conversations and level, and a single root: one task takes it.
    top = stored(top.repartition(1).select(
        "a", "b", "pa", "pb", "depth", "conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"),
        F.coalesce("n_leaves", none).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("shard_tokens", none)).alias("saved_tokens"),
        (F.col("depth") == 0).alias("is_root")).sortWithinPartitions(*by_level).mapInArrow(climb(queue), schema), "trie-top-totals")
    parents = sized(top.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id")))
    done = below.where("parent_conv_id is not null").unionByName(top).unionByName(
        roots.drop("parent_conv_id").join(parents, ["pa", "pb"]))
    turnless = known.join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti") if ids is not None else known.limit(0)
    ends = steps.where("last").select("node", "conv_id").unionByName(turnless.select(F.struct(none.alias("a"), none.alias("b")).alias("node"), "conv_id"))
    return done.withColumn("node", F.struct("a", "b")).join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
