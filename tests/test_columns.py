import duckdb
from pyspark.sql import functions as F

from canopy.functions.columns import (MINOR_BRAND, UNKNOWN_BRAND, bucket_category,
                                      keyed_uniform, label_from_flag, label_from_text)


def test_bucket_category_exact_match(spark):
    df = spark.createDataFrame([(None,), ("华为",), ("acme",), ("ACME",), ("",), (" acme",)], "b string")
    out = [r[0] for r in df.select(bucket_category("b", ["华为", "acme"])).collect()]
    assert out == [UNKNOWN_BRAND, "华为", "acme", MINOR_BRAND, MINOR_BRAND, MINOR_BRAND]


def test_label_from_text_truncates_and_nulls_junk(spark):
    # made-up label texts, including a full-width digit and out-of-range text
    vals = ["1", "0", "1.0", "1.7", "x", None, " 1", "1 ", "-1", "2", "0.7", "", "１",
            "99999999999", "-1.9", "1.", "1\n", "\t1", "1\t"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    out = [r[0] for r in df.select(label_from_text("t")).collect()]
    assert out == [1, 0, 1, 1, None, None, 1, 1, -1, 2, 0, None, None, None, -1, 1, None, None, None]


def test_label_from_flag(spark):
    df = spark.createDataFrame([(3,), (0,), (-1,), (None,)], "f int")
    assert [r[0] for r in df.select(label_from_flag("f")).collect()] == [0, 1, None, None]


def test_keyed_uniform_matches_duckdb(spark):
    keys = [f"1{i:010d}" for i in range(50)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r[0]: r[1] for r in df.select("k", keyed_uniform("k", "split")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t(k VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    exp = dict(con.sql("SELECT k, CAST('0x' || substr(md5('split:888888:' || k), 1, 8) AS BIGINT)"
                       " / 4294967296.0 FROM t").fetchall())
    assert all(abs(got[k] - exp[k]) < 1e-15 for k in keys)
    assert all(0.0 <= v < 1.0 for v in got.values())


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = sorted(df.repartition(1).select(keyed_uniform("k", "sample")).collect())
    b = sorted(df.repartition(7).select(keyed_uniform("k", "sample")).collect())
    assert a == b
