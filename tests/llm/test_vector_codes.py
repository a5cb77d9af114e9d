"""Vector compression against plain Python, on vectors that are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm.vector_codes import compress, restored

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def by_hand(vectors: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, list]:
    vectors = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in vectors)
    width = len(vectors[0][1]) // parts
    part = lambda v, p: v[p * width: (p + 1) * width]
    books = [[part(v, p) for _, v in vectors[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, y)), k) for k, y in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, v in vectors:
                own[near(part(v, p), books[p])[1]].append(part(v, p))
            books[p] = [[sum(c) // len(o) for c in zip(*o)] if o else y for o, y in zip(own, books[p])]
    found = [(i, [near(part(v, p), books[p]) for p in range(parts)]) for i, v in vectors]
    return sorted((i, bytes(k for _, k in n), sum(d for d, _ in n)) for i, n in found), books


@pytest.mark.parametrize("n", [300, 5, 1])
def test_codes_match_plain_python(spark, n):
    rng = random.Random(n)
    good = [(k, np.float32([rng.choice([0.5, -0.25, rng.gauss(0, 1)]) for _ in range(12)]).tolist()) for k in range(n)]
    good += [good[0], (n + 1, [0.0] * 12), (n + 2, good[-1][1])]
    bad = [(-1, None), (-2, []), (-3, [None] + [1.0] * 11), (-4, [math.nan] * 12), (-5, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, None if i % 3 else 4, "clash", 1) for i, v in good + bad], SCHEMA).repartition(3)
    coded, books = compress(table, parts=4, entries=6, rounds=3)
    want, their_books = by_hand(good, 4, 6, 3)
    assert sorted((r.vec_id, bytes(r.codes), r.error) for r in coded.collect()) == want
    assert books.tolist() == their_books
    assert {r.vec_id: r.label for r in coded.collect()} == {i: None if i % 3 else 4 for i, _ in good}
    exact = {i: [math.floor(4096 * x) for x in v] for i, v in good}
    for i, codes, error in want:
        assert ((restored(np.frombuffer(codes, np.uint8)[None], books)[0] - exact[i]) ** 2).sum() == error


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 1, "", 1), (2, [0.5] * 7, 1, "", 1)], SCHEMA)
    coded, books = compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress(table)
    with pytest.raises(ValueError):
        compress(table.where(F.size("embedding") == 7))
