"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  For every decision and every run of up to
DEPTH bytes before it, Spark counts how it fell in the training texts.  A
Krichevsky-Trofimov estimate stands at each node, and the weights between a node
and its longer contexts follow from how well each explains the counts.

The distinct runs of bytes are a Spark table that grows with the corpus.  Runs
that agree in the SPLIT bytes next to the decision meet in one task, which
weights all their longer contexts.  Only the nodes above, whose number has a
bound whatever the corpus, are combined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.shingles import word_hashes
from hirescope.llm.storage import stored

DEPTH = 5
#: Contexts that share this many bytes next to the decision are weighted in one task.
SPLIT = 2
#: A context seen less often counts together with its rare neighbours as one, at every size of the corpus.
LEAST = 8
#: At most so many of the most frequent runs, and of words, are looked up where they stand; all others are joined.
COMMON = 1 << 20
#: About so many distinct runs are weighted at a time.
GROUP = 1 << 19
#: Bytes of text counted or scored at a time.
_PIECE = 1 << 20
#: Ends a text; no UTF-8 text holds this byte.
_END = 255


def _texts(batch: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets, words per row): lower-cased words, each with a space, and the end."""
    rows, first, size, end = [], 0, 0, bytes([_END])
    for k, text in enumerate(batch.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").lower().split()
        rows.append((b" ".join(words) + b" " + end if words else end, len(words)))
        size += len(rows[-1][0])
        if size > _PIECE or k + 1 == len(batch):
            yield (first, np.frombuffer(b"".join(r for r, _ in rows), np.uint8), np.cumsum([0, *(len(r) for r, _ in rows)]),
                   np.array([n for _, n in rows]))
            rows, first, size = [], k + 1, 0


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, rows = word_hashes(np.where(data == _END, np.uint8(32), data), offsets)
    return codes.view(np.int64), rows


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte below the DEPTH bytes before it, the last one next to it; zeros stand before a row's first byte."""
    out, place = data.astype(np.int64), np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for d in range(1, DEPTH + 1):
        before = np.zeros(len(data), np.int64)
        before[d:] = data[:-d]
        before[place < d] = 0
        out |= before << (8 * d)
    return out


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))[: len(codes)]
    return codes[first], np.add.reduceat(n[order], first) if len(first) else n


def count_corpus(documents: DataFrame, learn: Column) -> DataFrame:
    """(kind, code, n): every run of bytes (kind 0) and word (kind 1, by hash) of all texts, and how often it stands where ``learn`` holds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: [], 1: []}

        def rows(kind: int) -> pa.RecordBatch:
            codes, n = _summed(*(np.concatenate(x) for x in zip(*held[kind])))
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), kind, np.int32)), pa.array(codes), pa.array(n)], ["kind", "code", "n"])

        for b in batches:
            learned = b.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, data, offsets, n in _texts(b.column(0)):
                words, bounds = _words(data, offsets)
                flags = learned[first: first + len(n)]
                runs = np.sort(grams(data, offsets) << 1 | np.repeat(flags, np.diff(offsets)))  # sorts faster than an order is found
                fresh = np.flatnonzero(np.append(True, runs[1:] >> 1 != runs[:-1] >> 1))
                held[0].append((runs[fresh] >> 1, np.add.reduceat(runs & 1, fresh)))
                if len(words):
                    held[1].append(_summed(words, np.repeat(flags, np.diff(bounds))))
                for kind in (0, 1):
                    if sum(len(c) for c, _ in held[kind]) > 1_500_000:
                        held[kind] = [_summed(*(np.concatenate(x) for x in zip(*held[kind])))]
                        if len(held[kind][0][0]) > 1_000_000:
                            yield rows(kind)
        for kind in (0, 1):
            if held[kind]:
                yield rows(kind)

    texts = documents.select("text", F.coalesce(learn, F.lit(False)))
    return texts.mapInArrow(counted, "kind int, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def _log_kt(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log-probability of n0 zeros and n1 ones under the Krichevsky-Trofimov estimate."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1.0) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by eight."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _node(codes: np.ndarray, t: int, depth: int) -> np.ndarray:
    """The node of decision t after the last ``depth`` bytes: the context, then the bits of the byte so far behind a leading one."""
    return ((codes >> 8 << 8) | (1 << t) | ((codes & 255) >> (8 - t))) & ((1 << (8 * depth + 8)) - 1)


def _weigh(n0, n1, below, rest0, rest1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-probability of the counts, weight of the node's own estimate, chance of a one in a rare longer context)."""
    own = _log_kt(n0, n1)
    log_w = np.logaddexp(own, below + _log_kt(rest0, rest1)) - math.log(2)
    return log_w, np.exp(own - math.log(2) - log_w), (rest1 + 0.5) / (rest0 + rest1 + 1)


def weigh_contexts(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Weights of all contexts of SPLIT bytes or more, for runs that hold every run with the same last SPLIT bytes before.

    Returns each run's eight chances of a one, as its node of SPLIT bytes gives
    them, and that depth's nodes: (id, zeros, ones, log-probability), the last
    null where the context is rare.
    """
    deepest = np.full(len(codes), SPLIT - 1)
    for d in range(SPLIT, DEPTH + 1):
        _, at = np.unique((codes >> 8) & ((1 << (8 * d)) - 1), return_inverse=True)
        deepest[np.bincount(at, n)[at] >= LEAST] = d
    chances, tops = np.full((len(codes), 8), 0.5, np.float32), []
    for t in range(8):
        bit, levels, runs, above = codes >> (7 - t) & 1, [], np.arange(len(codes)), None
        for d in range(SPLIT, DEPTH + 1):
            if d > SPLIT:
                keep = deepest[runs] >= d
                runs, above = runs[keep], at[keep]
            ids, first, at = np.unique(_node(codes[runs], t, d), return_index=True, return_inverse=True)
            n1 = np.bincount(at, n[runs] * bit[runs], len(ids))
            levels.append((ids, np.bincount(at, n[runs], len(ids)) - n1, n1, runs, at, above[first] if d > SPLIT else None))
        log_w, weights = None, []
        for k in range(len(levels) - 1, -1, -1):
            ids, n0, n1 = levels[k][:3]
            if k == len(levels) - 1:
                log_w = _log_kt(n0, n1)
                weights.append((np.ones(len(ids)), np.full(len(ids), 0.5)))
                continue
            m0, m1, parent = levels[k + 1][1], levels[k + 1][2], levels[k + 1][5]
            log_w, own, other = _weigh(n0, n1, np.bincount(parent, log_w, len(ids)), n0 - np.bincount(parent, m0, len(ids)), n1 - np.bincount(parent, m1, len(ids)))
            weights.append((own, other))
        sure = left = None
        for (ids, n0, n1, runs, at, parent), (own, other) in zip(levels, weights[::-1]):
            sure, left = (np.zeros(len(ids)), np.ones(len(ids))) if parent is None else (sure[parent], left[parent])
            one = (n1 + 0.5) / (n0 + n1 + 1)
            seen = (n0 + n1 > 0)[at]
            chances[runs[seen], t] = (sure + left * (own * one + (1 - own) * other))[at[seen]]
            sure, left = sure + left * own * one, left * (1 - own)
        ids, n0, n1, _, at, _ = levels[0]
        common = np.bincount(at, deepest >= SPLIT, len(ids)) > 0
        some = n0 + n1 > 0
        tops.append((ids[some], n0[some], n1[some], np.where(common, log_w, np.nan)[some]))
    return chances, tops


class UpperTree:
    """The nodes of up to SPLIT bytes of context, at most 256**SPLIT * 255 of them however large the corpus."""

    def __init__(self, ids: np.ndarray, n0: np.ndarray, n1: np.ndarray, log_w: np.ndarray):
        order = np.argsort(ids)
        ids, n0, n1, log_w = (x[order] for x in (ids, n0, n1, log_w))
        common = ~np.isnan(log_w)
        levels = [(ids[common], None)]
        parts = []
        for d in range(SPLIT - 1, -1, -1):
            upper, at = np.unique(ids & ((1 << (8 * d + 8)) - 1), return_inverse=True)
            total = lambda x, keep=slice(None): np.bincount(at[keep], x[keep], len(upper))
            m0, m1 = total(n0), total(n1)
            log_w, own, other = _weigh(m0, m1, total(log_w, common), m0 - total(n0, common), m1 - total(n1, common))
            parts.append((upper, m0, m1, own, other))
            levels.append((upper, at[common]))
            ids, n0, n1, common = upper, m0, m1, np.ones(len(upper), bool)
        #: For each length of context below SPLIT, from none on: node ids and their chances of a one.
        self.ones, sure, left = [], np.zeros(len(ids)), np.ones(len(ids))
        for k, (upper, m0, m1, own, other) in enumerate(reversed(parts)):
            one = (m1 + 0.5) / (m0 + m1 + 1)
            self.ones.append((upper, (sure + left * (own * one + (1 - own) * other)).astype(np.float32)))
            at = levels[SPLIT - k][1]
            sure, left = (sure + left * own * one)[at], (left * (1 - own))[at]
        #: The common nodes of SPLIT bytes, what is settled above them, and the weight left to them.
        self.ids, self.sure, self.left = levels[0][0], sure.astype(np.float32), left.astype(np.float32)

    def scores(self, codes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10-probability of each run's byte after its context, decision by decision."""
        total = np.zeros(len(codes))
        for t in range(8):
            one = np.full(len(codes), 0.5)
            for d, (ids, ones) in enumerate(self.ones):
                hit, at = _found(ids, _node(codes, t, d))
                one[hit] = ones[at]
            hit, at = _found(self.ids, _node(codes, t, SPLIT))
            one[hit] = self.sure[at] + self.left[at] * chances[hit, t]
            total += np.log10(np.where(codes >> (7 - t) & 1, one, 1 - one))
        return total


def _found(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``wanted`` stand in the ordered ids, where)."""
    if not len(ids):
        return np.zeros(len(wanted), bool), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    hit = ids[at] == wanted
    return hit, at[hit]


def score_runs(runs: DataFrame) -> DataFrame:
    """(code, n, value) of all counted runs (code, n): the log10-probability of each run's last byte after those before."""
    groups = max(64, runs.count() // GROUP)

    def weighed(table: pa.Table) -> pa.Table:
        codes, n = table["code"].to_numpy(), table["n"].to_numpy()
        chances, tops = weigh_contexts(codes, n)
        ids, n0, n1, log_w = (np.concatenate(x) for x in zip(*tops))
        place = np.arange(0, 32 * len(codes) + 1, 32, dtype=np.int64)
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(codes), [None, pa.py_buffer(place), pa.py_buffer(np.ascontiguousarray(chances))])
        none = lambda k, kind: pa.nulls(k, kind)
        return pa.table({"code": pa.array(np.append(codes, ids)), "n": pa.array(np.append(n, (n0 + n1).astype(np.int64))),
                         "chances": pa.chunked_array([packed.cast(pa.binary()), none(len(ids), pa.binary())]),
                         "ones": pa.chunked_array([none(len(codes), pa.float64()), pa.array(n1)]),
                         "log_w": pa.chunked_array([none(len(codes), pa.float64()), pa.array(log_w)])})

    group = F.pmod(F.xxhash64(F.shiftright("code", 8).bitwiseAND((1 << (8 * SPLIT)) - 1)), F.lit(groups))
    found = stored(runs.select("code", "n", group.alias("g")).groupBy("g").applyInArrow(
        weighed, "code long, n long, chances binary, ones double, log_w double"), "weighed-runs")
    top = found.where("chances is null").select("code", "n", "ones", "log_w").toArrow()
    ids, n, n1, log_w = (top[c].to_numpy() for c in top.column_names)
    shared = runs.sparkSession.sparkContext.broadcast(UpperTree(ids, n - n1, n1, log_w))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                codes = b.column(0).to_numpy()
                chances = np.frombuffer(b"".join(b.column(2).to_pylist()), np.float32).reshape(-1, 8)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(shared.value.scores(codes, chances))], ["code", "n", "value"])

    return found.where("chances is not null").select("code", "n", "chances").mapInArrow(finished, "code long, n long, value double")


class FrequentValues:
    """Values of frequent codes in a table with one slot for each hash; where several codes share one, the most frequent has it."""

    SLOTS = 22

    def __init__(self, codes: np.ndarray, n: np.ndarray, values: np.ndarray):
        order = np.argsort(n, kind="stable")
        slots = self._slots(codes[order])
        # An empty slot holds a code that belongs to another one.
        self.codes, self.values = np.zeros(1 << self.SLOTS, np.int64), np.zeros(1 << self.SLOTS)
        self.codes[0] = 1
        self.codes[slots], self.values[slots] = codes[order], values[order]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOTS)).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which codes are in the table, their values)."""
        slots = self._slots(codes)
        hit = self.codes[slots] == codes
        return hit, self.values[slots[hit]]


def _most_frequent(values: DataFrame) -> FrequentValues:
    """The most frequent rows of (code, n, value), at most COMMON of them."""
    band = F.floor(F.log2("n") * 8)
    size, least = 0, None
    for r in values.where("n > 0").groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():  # 8 bands for each doubling
        size += r["count"]
        if size > COMMON:
            break
        least = r["band"]
    table = values.where(F.lit(False) if least is None else (F.col("n") > 0) & (band >= least)).select("code", "n", "value").toArrow()
    return FrequentValues(*(table[c].to_numpy() for c in table.column_names))


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Model score and unigram score of every document, learned from the texts of rows where ``learn`` holds.

    ``documents`` needs doc_id and text; other columns are ignored.  Returns
    doc_id, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte, the model's code length.  Null and empty texts have one
    token, their end; repeated rows are all kept.  With nothing to learn from,
    every bit has an even chance.
    """
    spark = documents.sparkSession
    counts = stored(count_corpus(documents, learn), "corpus-counts")
    words, ends = counts.where("kind = 1"), documents.where(learn).count()
    total, vocabulary = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, vocabulary = total + ends, vocabulary + (ends > 0)
    unit = math.log10(total + 0.1 * (vocabulary + 1))
    words = words.select("code", "n", F.log10(F.col("n") + 0.1).alias("value"))
    runs = stored(score_runs(counts.where("kind = 0").select("code", "n")), "run-scores")
    shared = spark.sparkContext.broadcast((_most_frequent(runs), _most_frequent(words)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets, n in _texts(b.column(1)):
                row_of = lambda bounds: np.repeat(np.arange(len(n)), np.diff(bounds))
                columns = [b.column(0).slice(first, len(n)), pa.array(n + 1), pa.array(np.diff(offsets))]
                for frequent, own, row in zip(shared.value, (grams(data, offsets), None), (row_of(offsets), None)):
                    if own is None:
                        own, bounds = _words(data, offsets)
                        row = row_of(bounds)
                    hit, values = frequent.find(own)
                    rare = np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(n))))
                    columns += [pa.array(np.bincount(row[hit], values, len(n)).astype(float)), pa.array(np.bincount(row[hit], minlength=len(n))),
                                pa.LargeListArray.from_arrays(rare, own[~hit]).cast(pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "size", "score", "runs", "rare_runs", "base", "known", "rare_words"])

    schema = ("doc_id long, n_tokens long, size long, score double, runs long, rare_runs array<long>, "
              "base double, known long, rare_words array<long>")
    rows = stored(documents.select("doc_id", "text").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = lambda kind, column: rows.select("row", F.lit(kind).alias("kind"), F.explode(column).alias("code"))
    values = runs.withColumn("kind", F.lit(0)).unionByName(words.withColumn("kind", F.lit(1)))
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    others = rare(0, "rare_runs").unionByName(rare(1, "rare_words")).join(values, ["kind", "code"]).groupBy("row").agg(
        of(0, F.col("value")).alias("more_score"), of(1, F.col("value")).alias("more_base"), of(1, (F.col("n") > 0).cast("long")).alias("more_known"))
    added = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return rows.drop("rare_runs", "rare_words").join(others, "row", "left").withColumn("score", added("score", "more_score")).select(
        "doc_id", "n_tokens", (added("known", "more_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (added("base", "more_base") + math.log10(ends + 0.1) - F.col("n_tokens") * unit).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.col("size")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(documents, ~F.coalesce(held_out, F.lit(False))).withColumn("held_out", held_out)
