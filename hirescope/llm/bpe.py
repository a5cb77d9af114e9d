"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split as the vocabulary's pattern says.  The merges of the distinct
frequent words are folded by Spark's higher-order functions over their bytes,
with the ranks in a broadcast table; all texts then look them up.  The many words that
stand in a few places only are merged where they stand.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.pieces import Words, flat
from hirescope.llm.shingles import _powers, mixed, slices
from hirescope.llm.storage import stored

#: So many of the most frequent words are merged by the fold and then looked up.
COMMON = 1 << 18
#: Words of more bytes never are: the fold's time grows with the square of the length.
LONGEST = 48
_BUCKETS = 1 << 16
#: Common words are folded in so many lists; each is joined to the merges once.
_LISTS = 1 << 9
#: More than any id; and a number that tells pairs of ids from ids.
_IDS, _PAIR = 1 << 20, 1 << 42
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces and ranks of a .tiktoken file, read by the driver."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: 0 letter, 1 number, 2 other, 3 white space."""
    out = np.full(sys.maxunicode + 1, 2, np.uint8)
    for c in range(len(out)):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            out[c] = "LN".index(kind)
    out[_SPACES] = 3
    return out


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the words of some UTF-8 rows begin.

    A word is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters,
    numbers or other marks with one space before it if there is one, or white
    space; of white space before a word, its last character stands apart.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _classes()[code]
    row = np.zeros(len(code) + 1, bool)
    row[np.searchsorted(lead, offsets)] = True
    row[-1] = True
    change = row[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    start = change.copy()
    space = kind == 3
    # The last white space before a word of the same row: apart from the others, and joined to the word if it is a space.
    last = np.flatnonzero(space & np.append(change[1:], True) & ~row[1:])
    start[last] = True
    start[last[code[last] == 32] + 1] = False
    mark = np.flatnonzero((code == 39) & start)
    for tail in ("s", "t", "re", "ve", "m", "ll", "d"):
        hit = mark[mark + len(tail) < len(code)]
        for k, letter in enumerate(tail, 1):
            hit = hit[(code[hit + k] == ord(letter)) & ~row[hit + k]]
        start[hit + 1] = False
        after = hit + len(tail) + 1
        after = after[after < len(code)]
        # White space after a contraction keeps its own rule.
        start[after[~space[after - 1] & (kind[after] == 0)]] = True
    return lead[start]


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and a 64-bit number for its bytes."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = word_starts(data, offsets)
    up, down = _powers(len(data))
    return starts, mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * up, starts) * down[starts])


def word_codes_of(words: pa.ChunkedArray) -> np.ndarray:
    """The numbers of single words, as ``word_codes`` gives them."""
    raw = words.to_pylist()
    data, up_to = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    up, down = _powers(len(data))
    return mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * up, up_to[:-1]) * down[up_to[:-1]])


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, with a heap of its neighbouring pairs."""
    if word in ranks:
        return [ranks[word]]
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    heap = [(ranks[word[k: k + 2]], k, k + 1, k + 2) for k in range(len(word) - 1) if word[k: k + 2] in ranks]
    heapq.heapify(heap)
    alive = [True] * len(word)
    while heap:
        _, a, b, end = heapq.heappop(heap)
        if not alive[a] or ends[a] != b or b >= len(word) or not alive[b] or ends[b] != end:
            continue
        ends[a], alive[b] = end, False
        if end < len(word):
            before[end] = a
            if (piece := word[a: ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[piece], a, end, ends[end]))
        if (left := before[a]) >= 0 and (piece := word[left: end]) in ranks:
            heapq.heappush(heap, (ranks[piece], left, a, end))
    return [ranks[word[k: ends[k]]] for k in range(len(word)) if alive[k]]


def merge_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """The ranks as one row with the column merges: for each pair of ids that merges, the id it becomes.

    Pairs are spread over short lists [null, pair, id, pair, id, ...], since a
    lookup reads through a list.  As a literal, the megabytes of this value would
    be copied and printed with every plan that holds it.
    """
    table: list[list] = [[] for _ in range(_BUCKETS)]
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            a, b = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if a is not None and b is not None:
                own = table[(a * 40503 + b) % _BUCKETS]
                own += [*([] if own else [None]), _PAIR + a * _IDS + b, rank]
    return spark.createDataFrame(pa.table({"merges": pa.array([table], pa.list_(pa.list_(pa.int64())))}))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def folded(word: Column, table: Column) -> Column:
    """The ids of a word, given as the ids of its bytes: merges the pair of lowest rank until none merges."""

    def merged(a: Column, b: Column) -> Column:
        return _let(F.get(table, F.pmod(a * 40503 + b, F.lit(_BUCKETS)).cast("int")), lambda own: F.get(
            own, F.array_position(own, a * _IDS + b + _PAIR).cast("int")))

    def step(state: Column, _: Column) -> Column:
        ids = state["ids"]
        pairs = F.zip_with(F.slice(ids, F.lit(1), F.size(ids) - 1), F.slice(ids, F.lit(2), F.size(ids) - 1), merged)
        return F.when(~state["open"], state).otherwise(_let(pairs, lambda found: _let(F.array_min(found), lambda low: F.when(
            low.isNull(), F.struct(ids.alias("ids"), F.lit(False).alias("open"))).otherwise(_let(
                F.array_position(found, low).cast("int"), lambda at: F.struct(
                    F.concat(F.slice(ids, F.lit(1), at - 1), F.array(low), F.slice(ids, at + 2, F.size(ids))).alias("ids"),
                    (F.size(ids) > 2).alias("open")))))))

    start = F.struct(word.alias("ids"), (F.size(word) > 1).alias("open"))
    return F.aggregate(F.sequence(F.lit(2), F.greatest(F.size(word), F.lit(2))), start, step)["ids"]


def folded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(word, ids) of distinct words that aren't empty."""
    spark, single = words.sparkSession, F.array(*[F.lit(ranks[bytes([k])]).cast("bigint") for k in range(256)])

    def ids(word: Column) -> Column:
        of_bytes = F.transform(F.split(F.decode(word, "ISO-8859-1"), ""), lambda c: F.get(single, F.ascii(c)))
        return folded(of_bytes, F.col("merges")).cast("array<int>")

    lists = words.select("word", F.pmod(F.xxhash64("word"), F.lit(_LISTS)).alias("list")).repartition(
        spark.sparkContext.defaultParallelism * 2, "list").groupBy("list").agg(F.collect_list("word").alias("words"))
    pairs = F.transform("words", lambda word: F.struct(word.alias("word"), ids(word).alias("ids")))
    return lists.crossJoin(F.broadcast(merge_table(spark, ranks))).select(F.inline(pairs))


def common_words(documents: DataFrame) -> DataFrame:
    """(word, n) of the most frequent words, COMMON at most; words that no slice of text holds twice don't count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, data, offsets in slices(b.column(0)):
                starts, codes = word_codes(data, offsets)
                at, count = _first_places(codes)
                at, count = at[count > 1], count[count > 1]
                ends = np.append(starts[1:], len(data))[at]
                short = ends - starts[at] <= LONGEST
                yield pa.RecordBatch.from_arrays([pa.array(_cut(data, starts[at][short], ends[short]), pa.binary()),
                                                  pa.array(count[short], pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(COMMON)


def _first_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each distinct code in order: one place where it stands, and how often it does."""
    order = np.argsort(codes)
    first = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0)) if len(codes) else order
    return order[first], np.diff(np.append(first, len(codes)))


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


class Lexicon:
    """Words by their codes, each with its ids; ``ids`` holds those of all words in a row."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.sizes, self.begins, self.ids = codes[order], sizes[order], (np.cumsum(sizes) - sizes)[order], ids

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each code's place, and whether it is here."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def replace(self, codes: np.ndarray, ids: np.ndarray) -> None:
        """Give those words that are here one id: a word that is a piece has its id, whatever its merges give."""
        at, here = self.find(codes)
        self.sizes[at[here]], self.begins[at[here]] = 1, len(self.ids) + np.flatnonzero(here)
        self.ids = np.concatenate([self.ids, ids])


def _ids_of(data: np.ndarray, offsets: np.ndarray, common: Lexicon, ranks: dict[bytes, int], rare: Words) -> list[bytes]:
    """The ids of some rows; words that aren't common are merged here, once for a task unless ``rare`` forgets them."""
    starts, codes = word_codes(data, offsets)
    at, known = common.find(codes)
    sizes, out = np.zeros(len(codes), np.int64), np.flatnonzero(~known)
    sizes[known] = common.sizes[at[known]]
    if len(out):
        first = out[_first_places(codes[out])[0]]
        new = first[rare.missing(codes[first])]
        merged = [merge_word(w, ranks) for w in _cut(data, starts[new], np.append(starts[1:], len(data))[new])]
        rare.add(codes[new], np.array([len(m) for m in merged], np.int64), np.array([i for m in merged for i in m], np.int64))
        own = np.searchsorted(rare.codes, codes[out])
        sizes[out] = rare.sizes[own]
    to = np.append(0, np.cumsum(sizes))
    ids = np.empty(to[-1], "<u4")
    ids[flat(to[:-1][known], sizes[known])] = common.ids[flat(common.begins[at[known]], sizes[known])]
    if len(out):
        ids[flat(to[out], sizes[out])] = rare.ids[flat(rare.begins[own], sizes[out])]
    bounds = to[np.searchsorted(starts, offsets)]
    return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


Batches = Iterator[pa.RecordBatch]


def encoder(documents: DataFrame, ranks: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """A map from batches of doc_id and text to batches of doc_id and ids; merges the common words of ``documents`` first."""
    spark = documents.sparkSession
    known = stored(folded_words(stored(common_words(documents), "common-words"), ranks), "common-ids").toArrow()
    codes = [word_codes_of(known["word"].slice(k, 20_000)) for k in range(0, len(known), 20_000)]
    lists = known["ids"].combine_chunks() if len(known) else pa.array([], pa.list_(pa.int32()))
    common = Lexicon(np.concatenate([np.empty(0, np.uint64), *codes]), np.diff(lists.offsets.to_numpy()).astype(np.int64),
                     lists.flatten().to_numpy().astype(np.uint32))
    common.replace(word_codes_of(pa.chunked_array([pa.array(list(ranks), pa.binary())])), np.array(list(ranks.values()), np.uint32))
    shared = spark.sparkContext.broadcast((common, ranks))

    def encoded(batches: Batches) -> Batches:
        rare = Words()
        for b in batches:
            for first, data, offsets in slices(b.column(1)):
                ids = _ids_of(data, offsets, *shared.value, rare)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(ids)), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encoded


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) of every row: the token ids as little-endian unsigned 32-bit numbers in one binary.

    ``documents`` needs doc_id and text; other columns are ignored.  Null and
    empty texts have no ids; repeated rows are all kept.
    """
    return documents.select("doc_id", "text").mapInArrow(encoder(documents, ranks), "doc_id long, ids binary")


def decoder(ranks: dict[bytes, int], at: int) -> Callable[[Batches], Batches]:
    """A map that adds the column bytes to batches whose column ``at`` holds ids."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    data, size = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    begin = np.append(0, np.cumsum(size))[:-1]

    def joined(batches: Batches) -> Batches:
        for b in batches:
            out = []
            for ids in b.column(at).to_pylist():
                ids = np.frombuffer(ids or b"", "<u4")
                to = np.append(0, np.cumsum(size[ids]))
                out.append(data[np.arange(to[-1]) + np.repeat(begin[ids] - to[:-1], size[ids])].tobytes() if len(ids) else b"")
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.binary())], [*b.schema.names, "bytes"])

    return joined


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column bytes: the pieces of its ids, concatenated."""
    return encoded.mapInArrow(decoder(ranks, encoded.columns.index("ids")), encoded.select("*", F.lit(b"").alias("bytes")).schema)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, for a .tiktoken file."""
    ranks = read_ranks(vocabulary)
    there, back = encoder(documents, ranks), decoder(ranks, 1)  # in one Python worker, slice by slice
    return documents.select("doc_id", "text").mapInArrow(lambda b: back(there(b)), "doc_id long, ids binary, bytes binary").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents with the vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
