"""SentencePiece (BPE) encoding and decoding of whole text columns.

Texts are cut wherever no piece of the vocabulary holds both neighbouring
characters, so no merge can cross a cut.  The distinct words of a slice of text
lie in one flat array of symbols.  In each round every word finds its pair of
lowest rank and merges all places of it from the left; words without pairs
leave the array, until none is left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.shingles import _powers, mixed, slices

#: Text is handled in slices of about this many bytes, so that a task's arrays stay small.
SLICE = 1 << 18
#: Longer words (runs without any cut) are merged by a heap, whose time doesn't grow with rounds times length.
LONGEST = 512
#: A task keeps the ids of at most about so many words for its next slices, then starts anew.
KEPT = 1 << 18
SPACE = 0x2581
_BITS = 21
_NONE = np.int64(1 << 40)


class Vocabulary:
    """What merging needs of a model: pairs of symbols with the piece that they become, and the pieces' ranks.

    A symbol is the id of a piece, or ``size`` plus a code point for a character that is no piece.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], end: int, first: int):
        """``pieces`` holds text and score of the ids from ``first`` on; those before are control or byte pieces."""
        self.size, self.end, self.byte_ids = first + len(pieces), end, np.array(byte_ids)
        ids = {p: first + k for k, (p, _) in enumerate(pieces)}
        _, order = np.unique([-score for _, score in pieces], return_inverse=True)
        self.rank = np.append(np.zeros(first, np.int64), order)
        symbol = lambda p: ids.get(p, self.size + ord(p) if len(p) == 1 else None)
        pairs = {}
        for piece, own in ids.items():
            for cut in range(1, len(piece)):
                a, b = symbol(piece[:cut]), symbol(piece[cut:])
                if a is not None and b is not None:
                    pairs[(a << _BITS) + b] = own
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        long = [p for p in ids if len(p) > 1]
        letters = sorted({c for p in long for c in p})
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.inside = np.zeros((len(letters) + 1,) * 2, bool)
        for p in long:
            at = self.letter[[ord(c) for c in p]]
            self.inside[at[:-1], at[1:]] = True
        self.of_code = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for p in ids:
            if len(p) == 1:
                self.of_code[ord(p)] = ids[p]
        surface = [b""] * first + [p.replace(chr(SPACE), " ").encode() for p, _ in pieces]
        for byte, own in enumerate(byte_ids):
            surface[own] = bytes([byte])
        self.lengths = np.array([len(s) for s in surface])
        self.begins, self.bytes = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(surface), np.uint8)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols becomes, or -1."""
        key = (a.astype(np.int64) << _BITS) + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def order(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(pieces >= 0, self.rank[pieces], _NONE)


def read_model(path: str) -> Vocabulary:
    """A .model file, read by the driver.

    Only BPE models that fall back to bytes, keep white space and text as they
    are and put a space before the text are taken; others raise ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2 as schema

    model = schema.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    norm, kinds = model.normalizer_spec, [p.type for p in model.pieces]
    normal, byte = schema.ModelProto.SentencePiece.NORMAL, schema.ModelProto.SentencePiece.BYTE
    first = kinds.index(normal)
    if (model.trainer_spec.model_type != schema.TrainerSpec.BPE or norm.precompiled_charsmap or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix or not norm.escape_whitespaces or kinds.count(byte) != 256 or set(kinds[first:]) != {normal}):
        raise ValueError(f"{path} isn't a byte-fallback BPE model without text changes")
    at = {p.piece: k for k, p in enumerate(model.pieces[:first])}
    return Vocabulary([(p.piece, p.score) for p in model.pieces[first:]], [at[f"<0x{k:02X}>"] for k in range(256)],
                      at[model.trainer_spec.eos_piece], first)


def merge_long(word: np.ndarray, v: Vocabulary) -> np.ndarray:
    """One word's symbols after all merges, by a heap of its neighbouring pairs."""
    sym, after, before = word.tolist(), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    known = v.pair(word[:-1], word[1:])
    heap = [(r, k, a, b, p) for k, (r, a, b, p) in enumerate(zip(v.order(known).tolist(), sym, sym[1:], known.tolist())) if p >= 0]
    heapq.heapify(heap)
    while heap:
        _, left, a, b, piece = heapq.heappop(heap)
        right = after[left]
        if sym[left] != a or right >= len(sym) or sym[right] != b:
            continue
        sym[left], sym[right], after[left] = piece, -1, after[right]
        if after[right] < len(sym):
            before[after[right]] = left
        for x in (before[left], left):
            if x >= 0 and after[x] < len(sym):
                new = int(v.pair(np.array([sym[x]]), np.array([sym[after[x]]]))[0])
                if new >= 0:
                    heapq.heappush(heap, (int(v.rank[new]), x, sym[x], sym[after[x]], new))
    out = np.array(sym)
    return out[out >= 0]


def merge_words(sym: np.ndarray, word: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of many words after all merges, and the word of each; ``word`` numbers them in order.

    All places of a word's best pair merge in one round, unless a merge makes a
    pair that is as good or better: that one comes before the places after it.
    """
    done = []
    pair = np.full(len(sym), -1)
    inner = np.flatnonzero(word[1:] == word[:-1])
    pair[inner] = v.pair(sym[inner], sym[inner + 1])
    while len(sym):
        rank = v.order(pair)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(first, len(word)))
        best = np.minimum.reduceat(rank, first)
        if (best == _NONE).any():
            stay = np.repeat(best != _NONE, sizes)
            done.append((sym[~stay], word[~stay]))
            sym, word, pair, rank = sym[stay], word[stay], pair[stay], rank[stay]
            sizes, best = sizes[best != _NONE], best[best != _NONE]
            if not len(sym):
                break
        at = np.flatnonzero(rank == np.repeat(best, sizes))
        # Of places that overlap, every second one from the left.
        run = np.append(True, np.diff(at) != 1)
        begin = np.flatnonzero(run)
        at = at[(np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % 2 == 0]
        new, own = pair[at], word[at]
        touch = np.append(False, (at[:-1] + 2 == at[1:]) & (own[:-1] == own[1:]))
        left = at - 1
        left[touch] = at[np.flatnonzero(touch) - 1]
        has_left = (left >= 0) & (word[left] == own)
        right = np.minimum(at + 2, len(sym) - 1)
        has_right = (at + 2 < len(sym)) & (word[right] == own)
        to_left, to_right = np.full(len(at), -1), np.full(len(at), -1)
        before = np.where(touch, np.append(-1, new[:-1]), sym[left])
        to_left[has_left] = v.pair(before[has_left], new[has_left])
        to_right[has_right] = v.pair(new[has_right], sym[right[has_right]])
        sooner = np.minimum(v.order(to_left), v.order(to_right)) <= rank[at]
        if sooner.any():
            count = np.cumsum(sooner) - sooner
            begin = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            keep = count == np.repeat(count[begin], np.diff(np.append(begin, len(own))))
            at, new, left, has_left, to_left, to_right = (x[keep] for x in (at, new, left, has_left, to_left, to_right))
        sym[at], pair[at] = new, to_right
        pair[left[has_left]] = to_left[has_left]
        stay = np.ones(len(sym), bool)
        stay[at + 1] = False
        sym, word, pair = sym[stay], word[stay], pair[stay]
    if not done:
        return sym, word
    sym, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return sym[order], word[order]


def flat(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of some runs, one after another."""
    to = np.cumsum(sizes)
    return np.arange(to[-1] if len(to) else 0) + np.repeat(begins - to + sizes, sizes)


class Words:
    """Words merged before in the same task, by their hashes; ``ids`` holds those of all words in a row."""

    def __init__(self):
        self.codes, self.sizes, self.begins, self.ids = np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))

    def missing(self, codes: np.ndarray) -> np.ndarray:
        """Which of these sorted codes aren't here; all, after forgetting, when the words would be over KEPT."""
        at = np.searchsorted(self.codes, codes)
        out = np.append(self.codes, np.uint64(0))[at] != codes
        out |= at == len(self.codes)
        if len(self.codes) and len(self.codes) + out.sum() > KEPT:
            self.__init__()
            out[:] = True
        return out

    def add(self, codes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        at = np.searchsorted(self.codes, codes)
        self.codes, self.sizes = np.insert(self.codes, at, codes), np.insert(self.sizes, at, sizes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.ids = np.concatenate([self.ids, ids])


def merge_all(symbols: np.ndarray, sizes: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids in a row; the words' symbols are given in a row, with their sizes."""
    long, begins = np.flatnonzero(sizes > LONGEST), np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    short = (sizes <= LONGEST)[word]
    parts = [merge_words(symbols[short], word[short], v)]
    for k in long.tolist():
        own = merge_long(symbols[begins[k]: begins[k] + sizes[k]], v)
        parts.append((own, np.full(len(own), k)))
    sym, word = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word, kind="stable")
    sym, word = sym[order], word[order]
    strange = np.flatnonzero(sym >= v.size)
    if len(strange):  # characters that are no piece become the pieces of their bytes
        raw = [chr(c).encode() for c in (sym[strange] - v.size).tolist()]
        times = np.ones(len(sym), np.int64)
        times[strange] = [len(r) for r in raw]
        at = flat((np.cumsum(times) - times)[strange], times[strange])
        word, sym = np.repeat(word, times), np.repeat(sym, times)
        sym[at] = v.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return np.bincount(word, minlength=len(sizes)), sym


def ids_of(data: np.ndarray, offsets: np.ndarray, v: Vocabulary, known: Words) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some UTF-8 rows one after another, each row's end id included, and the bounds of the rows."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
    code[code == 32] = SPACE
    starts = np.searchsorted(lead, offsets)
    filled = np.flatnonzero(np.diff(starts))
    row_at = starts[filled] + np.arange(len(filled))
    counts, ids = np.zeros(len(offsets) - 1, np.int64), np.empty(0, np.int64)
    if len(filled):
        code = np.insert(code, starts[filled], SPACE)
        letter = v.letter[code]
        cut = np.append(True, ~v.inside[letter[:-1], letter[1:]])
        cut[row_at] = True
        begins = np.flatnonzero(cut)
        sizes = np.diff(np.append(begins, len(code)))
        up, down = _powers(len(code))
        h = mixed(np.add.reduceat((code.astype(np.uint64) + np.uint64(1)) * up, begins) * down[begins])
        order = np.argsort(h)
        fresh = np.append(True, np.diff(h[order]) != 0)
        some = order[fresh]
        new = some[known.missing(h[some])]
        if len(new):
            known.add(h[new], *merge_all(v.of_code[code[flat(begins[new], sizes[new])]].astype(np.int64), sizes[new], v))
        at = np.empty(len(h), np.int64)
        at[order] = np.searchsorted(known.codes, h[some])[np.cumsum(fresh) - 1]
        ids = known.ids[flat(known.begins[at], known.sizes[at])]
        total = np.append(0, np.cumsum(known.sizes[at]))
        counts[filled] = np.diff(total[np.append(np.searchsorted(begins, row_at), len(begins))])
    bounds = np.append(0, np.cumsum(counts + 1))
    out = np.full(bounds[-1], v.end, np.int32)
    inner = np.ones(len(out), bool)
    inner[bounds[1:] - 1] = False
    out[inner] = ids
    return out, bounds


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) of every row: its token ids and the end id.

    ``documents`` needs doc_id and text; other columns are ignored.  Null and
    empty texts have the end id alone; repeated rows are all kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for b in batches:
            for first, data, offsets in slices(b.column(1), SLICE):
                ids, bounds = ids_of(data, offsets, shared.value, known)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(lists)), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def texts_of(ids: np.ndarray, bounds: np.ndarray, v: Vocabulary) -> list[str]:
    """The texts of some rows of ids; the space that encoding puts before a text is left out again."""
    sizes = v.lengths[ids]
    raw = v.bytes[flat(v.begins[ids], sizes)].tobytes()
    to = np.append(0, np.cumsum(sizes))[bounds].tolist()
    starts = v.bytes[np.minimum(v.begins[ids[np.minimum(bounds[:-1], max(len(ids) - 1, 0))]], len(v.bytes) - 1)] if len(ids) else []
    plain = v.byte_ids[32]
    return [raw[a + (a < b and s == 32 and ids[k] != plain): b].decode("utf-8", "replace")
            for a, b, s, k in zip(to[:-1], to[1:], starts, bounds[:-1].tolist())]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the column decoded: the text of its ids; one of that name is replaced.  Null and empty lists give an empty text."""
    encoded = encoded.drop("decoded")
    shared, at = encoded.sparkSession.sparkContext.broadcast(vocabulary), encoded.columns.index("ids")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(at).fill_null([]) if b.column(at).null_count else b.column(at)
            first, ends = 0, np.asarray(lists.offsets)
            while first < len(b):  # a slice of rows at a time
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE // 4, "right")) - 1)
                ids = np.asarray(lists.values[ends[first]: ends[last]])
                texts = texts_of(ids, ends[first: last + 1] - ends[first], shared.value)
                yield pa.RecordBatch.from_arrays([*b.slice(first, last - first).columns, pa.array(texts, pa.string())], [*b.schema.names, "decoded"])
                first = last

    return encoded.mapInArrow(joined, encoded.select("*", F.lit("").alias("decoded")).schema)


def token_digests(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, for a .model file."""
    vocabulary = read_model(model)
    return decode(encode(documents, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents with the SentencePiece model in the folder TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
