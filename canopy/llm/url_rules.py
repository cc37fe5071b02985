"""Allow and block rules for URLs, for lists of any length: a Bloom filter, then an exact join.

A rule names a host and the start of a path. It fits the host and its subdomains where the
URL's path starts with the rule's, and the longest fitting rule decides. Rules are told apart
by shape: labels in the host and characters in the path. Cutting a URL to each shape gives
every rule text that could fit it. A blocked Bloom filter of the listed texts (each text sets
four bits of one 64-bit word) drops nearly all that are not listed, and a hash join with the
list itself removes the rest, so the result is exact whatever the filter lets through.

Defined results: a URL that is null or has no ``://`` has an empty host and path and fits no
rule; hosts are lower-cased in ASCII only; of equally long rules the one with more labels
decides; a text listed with both verdicts blocks; rules without a host are ignored; repeated
rows are judged each; without rules every URL gets the default verdict.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 16 bits a rule up to this many 64-bit words (8 MB); then it lets more through.
MAX_WORDS = 1 << 20
_WORD = "pmod(shiftrightunsigned(h, 24), {words})"
_BITS = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(h, {s}) & 63 AS int))" for s in (0, 6, 12, 18))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, port and user included, and the path without query and fragment."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def _labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _listed(rules: DataFrame) -> DataFrame:
    """One row for each rule text, with its shape."""
    return (rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"), (F.col("verdict") == "block").alias("blocks"))
            .where("host <> ''")
            .select(F.concat("host", "path").alias("text"), _labels("host").alias("labels"),
                    F.length("path").alias("chars"), "blocks")
            .groupBy("text", "labels", "chars").agg(F.max("blocks").alias("blocks")))


def _possible(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Each URL with the texts cut from it that the filter of the listed texts lets through."""
    spark = urls.sparkSession
    words = min(1 << (listed.count() // 4).bit_length(), MAX_WORDS)
    word = F.expr(_WORD.format(words=words))
    masks = (listed.select(F.xxhash64("text").alias("h")).groupBy(word.alias("id"))
             .agg(F.expr(f"bit_or({_BITS})").alias("mask")))
    bloom = (spark.range(words).join(masks, "id", "left")
             .select(F.struct("id", F.coalesce("mask", F.lit(0)).alias("mask")).alias("w"))
             .agg(F.sort_array(F.collect_list("w")).getField("mask")).scalar())
    shapes = listed.agg(F.collect_set(F.struct("labels", "chars"))).scalar()
    return (urls.where("host <> ''").select("*", F.inline(shapes))
            .where((_labels("host") >= F.col("labels")) & (F.length("path") >= F.col("chars")))
            .withColumn("text", F.expr("concat(substring_index(host, '.', -labels), left(path, chars))"))
            .withColumn("h", F.xxhash64("text"))
            .where(F.get(bloom, word).bitwiseAND(F.expr(_BITS)) == F.expr(_BITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, *, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Every row's key, host, path, deciding rule (null without one) and verdict.

    ``rules`` has columns host, path (empty or from its slash on) and verdict, "allow" or
    "block". ``otherwise`` is the verdict on URLs that no rule fits.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(key).alias("id"), F.col(url).alias("url")).select("id", host.alias("host"), path.alias("path"))
    listed = _listed(rules)
    possible = _possible(urls, listed)
    # a fitting rule as one number: the longest is the largest, and its text is cut from the URL again
    fits = possible.join(listed, ["text", "labels", "chars"]).select(
        "id", "host", "path", F.lit(0).alias("rows"),
        F.expr("shiftleft(cast(length(text) AS long), 22) + 2 * labels + int(blocks)").alias("best"))
    judged = (urls.select("*", F.lit(1).alias("rows"), F.lit(-1).cast("long").alias("best")).unionAll(fits)
              .groupBy("id", "host", "path").agg(F.max("best").alias("best"), F.sum("rows").alias("rows")))
    rule = F.expr("substring_index(host, '.', -cast((best & 4194303) >> 1 AS int))")
    rest = F.shiftright("best", 22).cast("int") - F.length(rule)
    return (judged.select("*", F.explode(F.expr("sequence(1L, rows)")))
            .select(F.col("id").alias(key), "host", "path",
                    F.when(F.col("best") >= 0, F.concat(rule, F.expr("path").substr(F.lit(1), rest))).alias("rule"),
                    F.when(F.col("best") < 0, otherwise).when(F.col("best") % 2 == 1, "block")
                    .otherwise("allow").alias("verdict")))
