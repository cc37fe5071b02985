"""Exact Jaccard join of documents on word n-grams, with vertical partitioning.

The global order of n-gram hashes is cut into fragments. A fragment holds a segment of every
document's set, so its work is bounded and a hot group of documents is spread over all
fragments. Overlaps are counted in each fragment and summed.

1. In half of the fragments, count how many n-grams of a set occur in no other set. A set can
   only have a partner if they are at most the share of its size that the threshold lets differ;
   in ordinary text that leaves little more than the near copies, and the other half of the
   n-grams need not move. Equal sets are one set from here on.
2. If two sets reach the threshold, their segments reach it in at least one fragment. There
   they share one of their rarest n-grams (prefix filter), which gives blocks of candidates.
3. Pairs of a block are not all compared. In turns, a centre from each block's largest
   component is compared with the sets outside that component and then leaves the block, and
   linked sets are merged. When little is left, sets of different components are compared
   directly. Sets in one component need no comparison, so no link between components is
   missed. Overlaps of a pair are again counted by fragment and summed.

Defined results: a text with fewer words than an n-gram has its whole word sequence as its one
n-gram; null, empty and word-free texts have an empty set and no links; repeated rows are
linked; a component without any document id has a null id; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import components
from canopy.llm.tokens import forget
from canopy.session import fresh_path, ship_package

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Blocks of more sets are compared as matrices of at most this many rows.
_CROWD = 400
#: N-grams that one fragment holds on average.
_FRAGMENT = 3_000_000


def ngram_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a whole text.

    A-Z are lower-cased; words are separated by ASCII white space.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    grams = np.zeros(n, np.uint64)
    for i in range(size):
        grams = (grams + hashed[i:i + n]) * np.uint64(_MIX[0])
        grams ^= grams >> np.uint64(29)
    return np.unique(grams * np.uint64(_MIX[1]))


def _name(grams: np.ndarray) -> bytes:
    import xxhash

    return xxhash.xxh3_128_digest(grams.tobytes())


def _cut(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Where each fragment's range of hashes begins in a sorted set, and the end."""
    edges = (np.arange(1, fragments, dtype=np.float64) * (2.0 ** 64 / fragments)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])


def ngram_join(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5,
               percent: int = 80) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for each document.

    Two documents are linked when 100 * shared >= percent * union of their n-gram sets;
    ``component_id`` is the smallest id that links lead to, the document itself included.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    work = fresh_path(spark, "ngrams")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = max(32, chars // 6 // _FRAGMENT)
    counted = fragments // 2

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For some documents at a time: a row for each counted fragment, one of them with their sizes."""
        forget()
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                sets = [ngram_set(t, size) for t in part["text"].to_pylist()]
                names = [_name(s) for s in sets]
                cuts = np.stack([_cut(s, fragments) for s in sets])
                first = {n: k for k, n in reversed(list(enumerate(names)))}
                own = sorted(k for k in first.values() if len(sets[k]))  # equal sets count once
                about = [{"doc_id": d, "n": len(s), "held": int(c[counted]), "name": n}
                         for d, s, c, n in zip(part["doc_id"].to_pylist(), sets, cuts, names)]
                carrier = names[0][0] % counted  # spreads the sizes over the fragments
                rows = []
                for f in range(counted):
                    held = [k for k in own if cuts[k, f + 1] > cuts[k, f]]
                    if held or f == carrier:
                        rows.append({
                            "fragment": f, "names": b"".join(names[k] for k in held),
                            "sizes": (cuts[held, f + 1] - cuts[held, f]).astype("<u4").tobytes(),
                            # 32 bits within a fragment's range: rare chance matches only add candidates
                            "grams": b"".join(sets[k][cuts[k, f]:cuts[k, f + 1]].astype("<u4").tobytes()
                                              for k in held),
                            "docs": about if f == carrier else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("fragment", pa.int32()), ("names", pa.binary()), ("sizes", pa.binary()),
                    ("grams", pa.binary()), ("docs", pa.list_(pa.struct(
                        [("doc_id", pa.int64()), ("n", pa.int64()), ("held", pa.int64()), ("name", pa.binary())])))]))

    def shared_ngrams(table: pa.Table) -> pa.Table:
        """Per set, how many n-grams of a fragment another set has too; and the documents that came along."""
        forget()
        column = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
        names, sizes, grams = column("names", "S16"), column("sizes", "<u4"), column("grams", "<u4")
        distinct, first = np.unique(names, return_index=True)
        once = np.zeros(len(names), bool)
        once[first] = True
        owner = np.repeat(np.arange(len(names), dtype=np.int32), sizes)
        kept = once[owner]
        owner, grams = owner[kept], grams[kept]
        order = np.argsort(grams, kind="stable")
        same = np.diff(grams[order]) == 0
        shared = np.bincount(owner[order][np.append(same, False) | np.append(False, same)],
                             minlength=len(names))
        found = np.flatnonzero(shared)
        raw = names.tobytes()
        counts = pa.table({"name": pa.array([raw[16 * k:16 * k + 16] for k in found], pa.binary()),
                           "shared": pa.array(shared[found], pa.int64())})
        about = pa.Table.from_struct_array(table["docs"].combine_chunks().flatten())
        return pa.concat_tables([counts, about], promote_options="default").select(
            ["name", "shared", "doc_id", "n", "held"])

    # n-grams move once and are not stored; only counts and sizes are
    (docs.mapInArrow(segments, "fragment int, names binary, sizes binary, grams binary, "
                               "docs array<struct<doc_id:long,n:long,held:long,name:binary>>")
     .groupBy("fragment").applyInArrow(shared_ngrams, "name binary, shared long, doc_id long, n long, held long")
     .write.parquet(os.path.join(work, "counts")))
    stored = spark.read.parquet(os.path.join(work, "counts"))
    rows = stored.where("n is not null").select("doc_id", "n", "held", "name")
    shared = stored.where("n is null").groupBy("name").agg(F.sum("shared").alias("shared"))
    sets = rows.where("n > 0").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("held").alias("held"))
    own = F.col("held") - F.coalesce("shared", F.lit(0))
    (sets.join(shared, "name", "left").where(own * 100 <= F.col("n") * (100 - percent))
     .select("name", "doc_id", own.alias("own"))
     .write.parquet(os.path.join(work, "likely")))
    likely = spark.read.parquet(os.path.join(work, "likely"))
    linked = _linked(docs, likely, os.path.join(work, "near"), size, percent)

    # smallest document id of each component, then of each document's set
    grouped = sets.join(linked, sets.name == linked.node, "left").select(
        "name", "doc_id", F.coalesce("component", "name").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.join(least, "component").select("name", "component_id")
    return (rows.join(ids, "name", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _linked(docs: DataFrame, likely: DataFrame, work: str, size: int, percent: int) -> DataFrame:
    """Components (node, component) among the sets that may have a partner."""
    spark = docs.sparkSession
    n_sets = likely.count()
    fragments = 4 * (1 + n_sets // 25_000)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch["text"].to_pylist():
                grams = ngram_set(t, size)
                cut = _cut(grams, fragments)
                out += [{"fragment": f, "name": _name(grams), "n": len(grams),
                         "grams": grams[cut[f]:cut[f + 1]].view(np.int64)}
                        for f in range(fragments) if cut[f + 1] > cut[f]]
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("fragment", pa.int32()), ("name", pa.binary()), ("n", pa.int64()),
                ("grams", pa.list_(pa.int64()))]))

    def blocks(table: pa.Table) -> pa.Table:
        """Sets by the rare n-grams that they share in a fragment."""
        lists = table["grams"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, gram, df = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((gram, df[gram], owner))
        gram, owner = gram[order], owner[order]
        place = np.arange(len(gram)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        prefix = sizes - (sizes * percent + 99) // 100 + 1
        kept = (place < prefix[owner]) & (df[gram] > 1)
        gram, owner = gram[kept], owner[kept]
        # n-grams with the same sets make one block; two random sums stand for the sets
        marks = np.random.default_rng(1).integers(0, 2**63, (2, len(sizes)), np.uint64)
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        first = np.flatnonzero(np.diff(gram, prepend=-1))
        held = np.diff(first, append=len(gram))
        if not len(first):
            return pa.table({"block": pa.array([], pa.int64()), "name": pa.array([], pa.binary()),
                             "n": pa.array([], pa.int64())})
        a, b = (np.add.reduceat(m[owner], first) for m in marks)
        order = np.lexsort((b, a))
        new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))
        chosen = np.zeros(len(first), bool)
        chosen[order[new]] = True
        kept = np.repeat(chosen & (held > 1), held)
        block = np.repeat(np.arange(len(first)), held)[kept] + (table["fragment"][0].as_py() << 40)
        return pa.table({"block": pa.array(block), "name": table["name"].take(owner[kept]),
                         "n": table["n"].take(owner[kept])})

    ids = likely.select(F.col("doc_id").alias("id")).distinct()
    (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
     .mapInArrow(segments, "fragment int, name binary, n long, grams array<long>")
     .dropDuplicates(["name", "fragment"]).write.parquet(os.path.join(work, "segments")))
    parts = spark.read.parquet(os.path.join(work, "segments"))
    (parts.groupBy("fragment").applyInArrow(blocks, "block long, name binary, n long")
     .write.parquet(os.path.join(work, "blocks")))
    # the original of many copies has hardly an n-gram of its own: such sets make good centres
    members = spark.read.parquet(os.path.join(work, "blocks")).join(likely.select("name", "own"), "name")

    known = spark.createDataFrame([], "node binary, component binary")
    before, turn = None, 0
    while True:
        turn += 1
        placed = os.path.join(work, f"members-{turn}")
        (members.join(known, members.name == known.node, "left")
         .select("block", "name", "n", "own", F.coalesce("component", "name").alias("component"))
         .write.parquet(placed))
        placed = spark.read.parquet(placed)
        # blocks that overlap prefer the same centres, so their comparisons coincide
        parties = placed.groupBy("block", "component").agg(
            F.count("*").alias("held"), F.min(F.struct(
                (F.col("own") / F.col("n")).alias("share"), "name", "n", "own")).alias("c"))
        main = parties.groupBy("block").agg(
            F.sum("held").alias("size"), F.max(F.struct("held", -F.col("c.share"), "component", "c")).alias("main"))
        main = main.where(F.col("size") > F.col("main.held")).select(
            "block", "size", F.col("main.held").alias("held"), F.col("main.component").alias("most"),
            F.col("main.c.name").alias("a"), F.col("main.c.n").alias("na"),
            F.col("main.c.own").alias("ua"))
        # comparisons if each set outside its block's largest component meets the whole block
        left = main.agg(F.sum((F.col("size") - F.col("held")) * F.col("size"))).first()[0] or 0
        if not left:
            return known
        last = left <= 2 * n_sets or (before is not None and left > 0.9 * before)
        before = left
        others = placed.join(main, "block").where("component <> most").select(
            "block", "size", "a", "na", "ua", F.col("name").alias("b"), F.col("n").alias("nb"), F.col("own").alias("ub"),
            F.col("component").alias("cb"))
        if last:
            members_of = placed.select("block", F.col("name").alias("a"), F.col("n").alias("na"),
                                       F.col("own").alias("ua"), "component")
            few = F.col("size") <= _CROWD
            pairs = others.where(few).drop("a", "na", "ua").join(members_of, "block").where("component <> cb")
            crowded = placed.join(main.where(~few).select("block", "most", "size", "held"), "block")
        else:
            pairs = others
            members = placed.join(main.select("block", "a"), "block").where("name <> a").select("block", "name", "n", "own")
        # counted n-grams that no other set has are in the union but not in the overlap
        most = F.least(F.col("na") - F.col("ua"), F.col("nb") - F.col("ub"))
        pairs = (pairs.where(most * 100 >= (most + F.col("ua") + F.col("ub")) * percent)
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = _verified(pairs, parts, percent)
        if last:
            links = links.unionAll(_links_in_crowds(crowded, parts, percent))
        known = components(links.unionAll(known.toDF("a", "b")))
        if last:
            return known


def _links_in_crowds(members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links between sets outside a large block's main component and all its other sets.

    The comparisons form a grid of cells with a bounded number of sets on either side; a cell
    returns links, not pairs.
    """
    place = lambda count: F.pmod(F.xxhash64("name"), F.ceil(count / _CROWD))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(count / _CROWD) - 1))
    outside = F.col("size") - F.col("held")
    rows = members.where("component <> most").select(
        "block", "name", "component", place(outside).alias("i"), every(F.col("size")).alias("j"), F.lit(True).alias("asks"))
    rows = rows.unionAll(members.select(
        "block", "name", "component", every(outside).alias("i"), place(F.col("size")).alias("j"), F.lit(False).alias("asks")))

    def compare(table: pa.Table) -> pa.Table:
        names, asks = table["name"].to_numpy(), table["asks"].to_numpy()
        keys, who = np.unique(np.array([n + bytes([int(a)]) for n, a in zip(names, asks)], "S17"), return_inverse=True)
        first = np.unique(who, return_index=True)[1]
        n, component = table["n"].to_numpy()[first], table["component"].to_numpy()[first]
        grams = table["grams"].combine_chunks()
        _, gram = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(who, np.diff(grams.offsets.to_numpy()))
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        side = asks[first]
        overlap = np.zeros((side.sum(), (~side).sum()), np.float32)
        for low in range(0, int(gram[-1]) + 1, 4096):  # overlaps add up over ranges of n-grams
            a, b = np.searchsorted(gram, (low, low + 4096))
            held = np.zeros((len(keys), 4096), np.float32)
            held[owner[a:b], gram[a:b] - low] = 1
            overlap += held[side] @ held[~side].T
        size = n[side][:, None] + n[~side]
        linked = (overlap * 100 >= (size - overlap) * percent) & (component[side][:, None] != component[~side])
        names, found = names[first], {}
        for x, y in zip(*np.nonzero(linked)):  # one link to a component will do
            found.setdefault((x, component[~side][y]), (names[side][x], names[~side][y]))
        return pa.table({"a": pa.array([x for x, _ in found.values()], pa.binary()),
                         "b": pa.array([y for _, y in found.values()], pa.binary())})

    return (rows.join(parts.select("name", "n", "grams"), "name").groupBy("block", "i", "j")
            .applyInArrow(compare, "a binary, b binary"))


def _verified(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold: overlaps by fragment, summed."""
    left = parts.select(F.col("name").alias("a"), "fragment", F.col("n").alias("na"), F.col("grams").alias("ga"))
    right = parts.select(F.col("name").alias("b"), "fragment", F.col("n").alias("nb"), F.col("grams").alias("gb"))
    overlap = F.sum(F.size(F.array_intersect("ga", "gb"))).alias("o")
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "na", "nb").agg(overlap)
    return counted.where(F.col("o") * 100 >= (F.col("na") + F.col("nb") - F.col("o")) * percent).select("a", "b")
