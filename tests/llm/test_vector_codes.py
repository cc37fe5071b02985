"""Vector codes against plain k-means on integers."""

import hashlib
import math
import os

import numpy as np

from canopy.llm import queries, vector_codes


def plain(rows, scale, parts, entries, rounds):
    rows = sorted(rows, key=lambda r: r[0])
    points = [[math.floor(scale * v) for v in x] for _, x in rows]
    width = len(points[0]) // parts
    codes, errors, books = [""] * len(rows), [0] * len(rows), []
    for p in range(parts):
        mine = [v[p * width:(p + 1) * width] for v in points]
        book = [list(v) for v in mine[:entries]]
        for turn in range(rounds + 1):
            nearest = [min((sum((a - b) ** 2 for a, b in zip(v, c)), e) for e, c in enumerate(book)) for v in mine]
            for e in range(len(book) if turn < rounds else 0):
                members = [v for v, (_, n) in zip(mine, nearest) if n == e]
                if members:
                    book[e] = [sum(c) // len(members) for c in zip(*members)]
        codes = [c + f"{e:02x}" for c, (_, e) in zip(codes, nearest)]
        errors = [a + d for a, (d, _) in zip(errors, nearest)]
        books.append(book)
    return {i: (c, e if e < 2**63 else None) for (i, _), c, e in zip(rows, codes, errors)}, books


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) + 3 * (i % 5)).round(2).tolist()) for i in range(600)]
    rows += [(600 + i, [0.5] * 8) for i in range(200)]
    large = [(900, [1e12] + [0.0] * 7), (901, [-3e9] * 8), (902, [2.0**40 + 1] * 8)]
    odd = [(2000, None, "x"), (2001, [1.0, None], "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] * 8, "x")]
    for rows in (rows, rows + large, rows[:5]):
        table = spark.createDataFrame([(*r, "x") for r in rows] + odd, "vec_id long, embedding array<double>, near string")
        codes, books = vector_codes.vector_codes(table.repartition(3), keep=["near"], entries=20, closest=6)
        wanted, wanted_books = plain(rows, 1024, 4, 20, 4)
        assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == wanted and books == wanted_books
        assert codes.columns == ["vec_id", "near", "code", "error"]
    codes, _ = vector_codes.vector_codes(table.limit(0))
    assert codes.count() == 0


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(500, 4)) * 50) + 1000 * (np.arange(500) % 9)[:, None]
    book = vector_codes.Codebook([[1000 * i] * 4 for i in range(9)])
    near, low, _ = vector_codes.assign(x, book, None, None, 4)
    moved = vector_codes.Codebook([[1000 * i + 3] * 4 for i in range(9)], book)
    again, _, needed = vector_codes.assign(x, moved, near, low, 3)
    assert (again[:, 0] == np.arange(500) % 9).all() and (needed == 1).all()


def test_compressed_vectors_report_errors_by_label(spark, small):
    rows = queries.compressed_vectors(spark, small).collect()
    table = spark.read.parquet(os.path.join(small, "embeddings.parquet")).collect()
    wanted, books = plain([(r.vec_id, r.embedding) for r in table], 1024, 4, 256, 4)
    assert {r.vec_id: (r.code, r.error) for r in rows} == wanted
    by_label = {}
    for r in table:
        by_label[r.label] = by_label.get(r.label, 0) + wanted[r.vec_id][1]
    label = {r.vec_id: r.label for r in table}
    assert all(r.label_error == by_label[label[r.vec_id]] for r in rows)
    text = ",".join(str(v) for book in books for entry in book for v in entry)
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(text.encode()).hexdigest()}
