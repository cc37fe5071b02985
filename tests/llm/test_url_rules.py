"""URL rules against plain loops and against SQL; the URLs are made up for the tests."""

import os
import random

import duckdb
from pyspark.sql import functions as F

from canopy.llm import queries, url_rules


def judged(url, rules, otherwise):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h.count("."), v == "block", h + p, v) for h, p, v in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[3:] if fits else (None, otherwise))


def test_longest_rule_decides(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    paths = ["".join(rng.choice("/xy") for _ in range(rng.randint(0, 5))) for _ in range(60)]
    paths = ["/" + p if p else p for p in paths]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(80)] + [("", "", "block")]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#/y'])}" for _ in range(500)]
    urls += [None, "", "a.b/x", "://", "x\n://a.b/x\ny", "http://É.a/x://b", "http://" + "a." * 5000 + "b/" + "x" * 50_000, urls[0], urls[0]]
    pages = spark.createDataFrame([(i % 400, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")],
                                  "page_id long, url string, labels string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table, otherwise="block").collect()
    wanted = [(i, *judged(u, rules, "block")) for i, u, _ in pages.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_filter_drops_unlisted_texts_before_the_join(spark):
    """With many rules, few of the texts that are not listed get past the Bloom filter."""
    rules = spark.range(5000).select(F.concat("id", F.lit(".com")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    pages = spark.range(5000, 105_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), "id", F.lit(".com/")).alias("url"))
    assert url_rules.judge_urls(pages, rules).where("verdict = 'block'").count() == 0
    urls = pages.select(F.col("page_id").alias("id"), F.concat("page_id", F.lit(".com")).alias("host"), F.lit("/").alias("path"))
    assert url_rules._possible(urls, url_rules._listed(rules)).count() < 2000


def test_judged_urls_equal_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS FROM '{os.path.join(small, 'pages.parquet')}'")
    got = sorted(map(tuple, queries.judged_urls(spark, small).collect()))
    assert got == sorted(con.execute(queries.JUDGED_URLS_SQL).fetchall()) and len({r[3] for r in got}) > 3
