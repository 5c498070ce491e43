"""Vector codes against plain whole-number arithmetic."""

import hashlib
import math

import numpy as np

from fleetlens.llm import vector_codes

SHAPE = "vec_id long, embedding array<float>, label int, code string, error string"


def by_hand(rows, parts, entries, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept)[:entries]] for p in range(parts)]

    def near(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p, piece in enumerate(cut(v)):
                groups[p][near(piece, books[p])[1]].append(piece)
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups[p], books[p])] for p in range(parts)]
    coded = [(i, label, [near(piece, books[p]) for p, piece in enumerate(cut(v))]) for i, v, label in kept]
    return books, [(i, label, [k for _, k in found], sum(d for d, _ in found)) for i, label, found in coded]


def test_codes_equal_whole_number_arithmetic(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)], [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(300, rows[5][1], 1), (301, [0.0] * 8, 2), (302, [0.0] * 8, 2), (303, [99000.5] * 4 + [-99000.25] * 4, 2),
             (304, None, 1), (305, [1.0] * 7 + [None], 1), (306, [1.0] * 7 + [math.nan], 1), (307, [math.inf] + [1.0] * 7, None)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SHAPE).repartition(5)
    books, coded = by_hand(rows, parts=4, entries=16, rounds=3)
    vectors = vector_codes.usable_vectors(table)
    learned = vector_codes.learn_codebooks(vectors, entries=16, rounds=3)
    assert learned.entries.tolist() == books
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert learned.digest() == hashlib.sha256(text.encode()).hexdigest()
    got = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, learned)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(i, code, error) for i, _, code, error in coded]
    for r in got:
        assert r.label_error == sum(error for _, label, _, error in coded if label == r.label)


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-2**27, 2**27, (20, 33)), rng.integers(-2**27, 2**27, (9, 33))
    assert vector_codes.exact_products(a, b).tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def test_odd_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0], 1), (7, [1.0, 2.0, 3.0], None), (7, [1.0, 2.0, 3.0], None), (8, [1.0], 1), (9, [], 1), (10, [1e30, 0.0, 0.0], 1)]
    vectors = vector_codes.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    coded = vector_codes.encode_vectors(vectors, vector_codes.learn_codebooks(vectors)).collect()
    assert [(r.code, r.error) for r in coded] == [([0] * 4, 0)] * 3
    none = vectors.limit(0)
    assert vector_codes.with_label_errors(vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none))).count() == 0
