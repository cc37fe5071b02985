"""WARC archives and exact vector search, against brute force."""

import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from canopy.llm import metric_tree, warc
from canopy.session import fresh_path


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in range(7):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs], lambda x: x)) == list(heapq.merge(*runs))


def test_archives_round_trip_in_global_order(spark):
    rows = [(i, f"http://{'ab'[i % 2]}.example.com/{i % 7}", f"<p>{i % 5}é</p>") for i in range(200)]
    rows += [(500, None, None), (501, "bad url\r\n", ""), (None, "http://a.example.com", "<p>1é</p>"), rows[0]]
    pages, out = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4), fresh_path(spark, "w")
    warc.write_archives(pages, out, captured=F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), sample_every=5)
    history = warc.capture_history(spark, out, range_captures=40)
    order = [(r.url_key, r.captured, -1 if r.page is None else r.page) for r in history.collect()]
    assert order == sorted(order) and len(order) == len(rows) and history.rdd.getNumPartitions() > 1
    newest = {}
    for page, _, html in rows:
        if page is not None:
            newest[html or ""] = max(newest.get(html or "", 0), page)
    expected = []
    for page, _, html in rows:
        payload, target = (html or "").encode(), newest[html or ""]
        again = page != target
        expected.append((page, "revisit" if again else "response", target if again else None, len(payload),
                         warc.digest(payload), None if again else payload))
    got = warc.read_captures(history, out).select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload").collect()
    plain = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got]
    assert sorted(plain, key=str) == sorted(expected, key=str)
    warc.write_archives(pages.limit(0), out + "-empty")
    assert warc.capture_history(spark, out + "-empty").count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(900)]
    vectors += [(900 + i, [0.5] * 8) for i in range(400)]  # a common vector, with ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, metric_tree.top_k(table, F.col("vec_id") % 50 == 0, k=7, shard=300, leaf=20).collect()))
    ids = np.array([v[0] for v in vectors])
    points = np.floor(64 * np.array([v[1] for v in vectors])).astype(int)
    expected = []
    for q in ids[ids % 50 == 0]:
        scores = points @ points[q]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:7]
        expected += [(int(q), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(best)]
    assert got == sorted(expected)
    assert metric_tree.top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_with_large_values_and_many_shards(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=6) * 10 ** rng.integers(0, 4)).tolist()) for i in range(700)]
    vectors += [(700, [1e12, 1.0, 0.0, 0.0, 0.0, 0.0]), (701, [0.0, -1e12, 3.0, 0.0, 0.0, 0.0]), (720, [1e6, 1e9, 1.0, 1.0, 1.0, 7.0]),
                (740, [1e300, 0.0, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = sorted(map(tuple, metric_tree.top_k(table, F.col("vec_id") % 20 == 0, k=5, shard=60, block=7, leaf=17).collect()))
    limit = lambda v: max(min(v, 2 ** 63 - 1), -2 ** 63)
    whole = {i: [limit(int(np.floor(64 * c)) if abs(c) < 1e200 else 2 ** 63) for c in x] for i, x in vectors}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-limit(sum(a * b for a, b in zip(x, whole[q]))), i) for i, x in whole.items() if i != q]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:5])]
    assert got == sorted(expected)
