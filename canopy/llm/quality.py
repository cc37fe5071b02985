"""Document quality from the text and from the site it comes from.

A logistic classifier over simple text measures gives each document's own evidence. Grouped
sums of that evidence give the share of good text of every path and host. These shares are
shrunk, a path's towards its host's and a host's towards the global one, by strengths
estimated from how much groups differ (empirical Bayes): a path with two pages says little, a
large site speaks for itself. Evidence and site posterior add up as log-odds.

Defined results: null and empty texts are scored by their measures, all zero; a null host or
path is a group of its own; repeated rows count each; without labels every document's own
evidence is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.toxicity import labelled_sample
from canopy.session import fresh_path, ship_package


def measures(text: str | None) -> list[float]:
    """Shares of character kinds, and how varied words and lines are."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * 9
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.splitlines()
    upper, lower = count[65:91].sum(), count[97:123].sum() + count[128:].sum()
    ends = count[[33, 44, 46, 63]].sum()  # ! , . ?
    blanks = count[[9, 10, 13, 32]].sum()
    other = len(raw) - upper - lower - ends - blanks - count[48:58].sum()
    return [upper / len(raw), count[48:58].sum() / len(raw), ends / len(raw), other / len(raw),
            count[33] / len(raw), len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1),
            min(len(raw) / max(len(words), 1), 40) / 10, np.log1p(len(words)) / 10]


def _inputs(rows: list[list[float]]) -> np.ndarray:
    x = np.array(rows, float).reshape(-1, 9)
    return np.hstack([np.ones((len(x), 1)), x, np.sqrt(x), x ** 2])


def fit(texts: list[str | None], good: list[int], penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic classifier, by Newton's method."""
    x, y = _inputs([measures(t) for t in texts]), np.array(good, float)
    weights = np.zeros(x.shape[1])
    for _ in range(25 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def own_evidence(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """A column with the classifier's probability that a text is good."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        z = _inputs([measures(t) for t in texts.to_pylist()]) @ weights
        return pa.array(1 / (1 + np.exp(-np.clip(z, -8, 8))), pa.float64())

    return judge(docs[text])


def _strength(groups: DataFrame, total: float, share: float) -> float:
    """Prior weight, in documents, from the spread of group means beyond chance."""
    n, spread, squares = groups.agg(F.count("*"), F.sum(F.col("n") * (F.col("s") / F.col("n") - share) ** 2),
                                    F.sum(F.col("n") * F.col("n"))).first()
    noise = share * (1 - share)
    between = (spread - (n - 1) * noise) / max(total - squares / total, 1e-9)
    return float(np.clip(noise / between - 1, 1, 1e6)) if between > 0 else 1e6


def quality_scores(docs: DataFrame, weights: np.ndarray, host: Column, path: Column, *,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, own_score, site_score and score, each from 0 to 1."""
    at = fresh_path(docs.sparkSession, "evidence")
    name = lambda c: F.coalesce(c.cast("string"), F.lit("\0"))
    (docs.select(F.col(key).alias("doc_id"), name(host).alias("host"), name(path).alias("path"),
                 own_evidence(docs, weights, text).alias("own_score")).write.parquet(at))
    rows = docs.sparkSession.read.parquet(at)
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own_score").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total, good = hosts.agg(F.sum("n"), F.sum("s")).first()
    if not total:
        return rows.selectExpr("doc_id", "own_score", "own_score AS site_score", "own_score AS score")
    share = float(np.clip(good / total, 1e-6, 1 - 1e-6))
    by_host, by_path = _strength(hosts, total, share), _strength(paths, total, share)
    shrunk = hosts.select("host", ((F.col("s") + by_host * share) / (F.col("n") + by_host)).alias("of_host"))
    sites = (paths.join(shrunk, "host").select(
        "host", "path", ((F.col("s") + by_path * F.col("of_host")) / (F.col("n") + by_path)).alias("site_score")))
    odds = lambda c: F.ln(c / (1 - c))
    limited = lambda c: F.greatest(F.least(c, F.lit(1 - 1e-6)), F.lit(1e-6))
    z = odds(F.col("own_score")) + odds(limited(F.col("site_score"))) - float(np.log(share / (1 - share)))
    return rows.join(sites, ["host", "path"]).select(
        "doc_id", "own_score", "site_score", (1 / (1 + F.exp(-z))).alias("score"))


def fit_on(docs: DataFrame, labels: DataFrame, *, label: str = "quality", rows: int = 10_000) -> np.ndarray:
    """Fit on at most ``rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label=label, rows=rows)
    return fit([r.t for r in sample], [r.y for r in sample])
