"""Packs documents into training sequences, related texts together.

Documents are sorted by their most telling shared terms, so that related ones of the whole
corpus meet, and split into bounded shards. A shard has a BM25 inverted index over token ids,
weighted with document frequencies of the whole corpus. The next unused document seeds a
sequence, the index returns the unused documents nearest to it, and they fill the sequence in
that order; documents unlike it follow only when the index has no more. The one that does not fit is cut; its rest seeds the next sequence. The last
sequence of a shard is cut to lengths that are powers of two, which need no padding.

Defined results: a null text is an empty document (only the end id, if there is one); a
document without ids gives no piece; repeated rows are packed each on their own; an empty
table gives no pieces.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.tokens import encode, forget, rest, tokenizer_path
from canopy.session import fresh_path, ship_package

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")
_K1, _B = 1.2, 0.75


class Bm25Shard:
    """Inverted index of one shard's documents."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, query_terms: int = 24):
        self.used = np.zeros(len(docs), bool)
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        size = np.array([len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts)
        doc = np.repeat(np.arange(len(docs)), size)
        length = np.array([len(d) for d in docs], float)
        norm = _K1 * (1 - _B + _B * length / max(length.mean(), 1))
        weight = idf[term] * tf * (_K1 + 1) / (tf + norm[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        held = np.bincount(term, minlength=len(idf))
        self.first = np.concatenate([[0], np.cumsum(held)])
        # a document asks with its heaviest terms that another document of the shard has too
        self.queries = []
        at = np.concatenate([[0], np.cumsum(size)])
        weight = np.where(held[term] > 1, weight, 0)
        for a, b in zip(at, at[1:]):
            best = np.argsort(-weight[a:b], kind="stable")[:query_terms]
            self.queries.append(term[a:b][best[weight[a:b][best] > 0]])

    def neighbours(self, seed: int, count: int) -> np.ndarray:
        """Up to ``count`` unused documents, best first; ties by position."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[seed]]
        if not spans:
            return np.zeros(0, int)
        scores = np.bincount(np.concatenate([self.doc[s] for s in spans]),
                             np.concatenate([self.weight[s] for s in spans]), len(self.used))
        scores[self.used] = 0
        count = min(count, len(scores))
        top = np.sort(np.argpartition(-scores, count - 1)[:count])
        top = top[np.argsort(-scores[top], kind="stable")]
        return top[scores[top] > 0]


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[tuple]:
    """Pieces (document, start, length, sequence, offset) of one shard; every id in one piece."""
    index = Bm25Shard(docs, idf)
    sequence, offset, unused = 0, 0, 0
    left = sum(map(len, docs))
    room = min(window, 1 << left.bit_length() - 1) if left else 0
    queue: list[int] = []
    seed, asked = None, 16  # what began this sequence, until the index has nothing more like it
    while left:
        while queue and index.used[queue[-1]]:
            queue.pop()
        if not queue and seed is not None:
            queue = index.neighbours(seed, asked)[::-1].tolist()
            seed, asked = seed if queue else None, 2 * asked
        if not queue:
            while index.used[unused] or not len(docs[unused]):
                unused += 1
            queue = [unused]
        doc = queue.pop()
        index.used[doc] = True
        start, seeds = 0, offset == 0
        while start < len(docs[doc]):
            length = min(room - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == room:
                sequence, offset = sequence + 1, 0
                room = min(window, 1 << left.bit_length() - 1) if left else 0
                seeds = True
        if seeds:  # if it began this sequence, its neighbours fill the rest
            queue, seed, asked = [] if offset else queue, doc if offset else None, 16


def pack_documents(docs: DataFrame, tokenizer: str | None = None, *, window: int = 4096,
                   key: str = "doc_id", text: str = "text", end_id: int | None = 2,
                   shard_tokens: int = 1 << 21) -> DataFrame:
    """Pack every whole text; returns the pieces with their ids (32-bit, little-endian).

    ``sequence_id`` is unique, not consecutive; offsets in a sequence have no gaps.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    ship_package(spark)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = [np.frombuffer(encode(t, path) + end, "<u4") for t in part["t"].to_pylist()]
                wide = [bool(len(x)) and int(x.max()) > 0xFFFF for x in ids]
                yield pa.RecordBatch.from_arrays([
                    part["k"], pa.array(wide, pa.bool_()),
                    pa.array([(x if w else x.astype("<u2")).tobytes() for x, w in zip(ids, wide)],
                             pa.binary())], names=["k", "wide", "ids"])
        rest()

    def ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u4" if w else "<u2")
                for x, w in zip(batch["ids"].to_pylist(), batch["wide"].to_pylist())]

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        found = np.zeros(0, np.int64)
        for batch in batches:
            for ids in ids_of(batch):
                if len(ids) and ids.max() >= len(found):
                    found = np.concatenate([found, np.zeros(int(ids.max()) + 1 - len(found), int)])
                found[np.unique(ids)] += 1
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], names=["term", "df"])

    stored = fresh_path(spark, "tokens")
    (docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
     .mapInArrow(tokenize, "k long, wide boolean, ids binary").write.parquet(stored))
    tokens = spark.read.parquet(stored)
    # at most a row for each id of the vocabulary
    counts = (tokens.mapInArrow(document_frequency, "term long, df long")
              .groupBy("term").agg(F.sum("df").alias("df")).toPandas())
    df = np.zeros(int(counts.term.max()) + 1 if len(counts) else 1)
    df[counts.term.to_numpy(int)] = counts.df
    total = max(df.max(), 1)
    idf = spark.sparkContext.broadcast(
        np.log1p((total - df + 0.5) / (df + 0.5)).astype(np.float32))

    size = tokens.agg(F.sum(F.length("ids") / F.when(F.col("wide"), 4).otherwise(2))).first()[0] or 0
    # a topic is to fill a shard, if the corpus does
    fills = spark.sparkContext.broadcast(df >= max(2, min(total / 8, total * shard_tokens / max(size, 1))))
    shared = spark.sparkContext.broadcast(df >= 2)

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full((len(batch), 3), -1)
            for row, ids in zip(found, ids_of(batch)):
                terms, tf = np.unique(ids, return_counts=True)
                weight = idf.value[terms] * tf / (tf + _K1) * shared.value[terms]
                if len(terms) and (broad := weight * fills.value[terms]).any():
                    row[0] = terms[broad.argmax()]
                    weight[broad.argmax()] = 0
                best = np.argsort(-weight, kind="stable")[:2]
                best = best[weight[best] > 0]
                row[1:1 + len(best)] = terms[best]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T.copy())],
                                             names=["k", "wide", "ids", "topic", "second", "third"])

    sorted_by = fresh_path(spark, "topics")
    tokens.mapInArrow(topics, "k long, wide boolean, ids binary, topic long, second long, third long"
                      ).write.parquet(sorted_by)
    # the place in the input parts the documents of a crowded topic
    order = ["topic", "second", "third", "place"]
    related = (spark.read.parquet(sorted_by).withColumn("place", F.monotonically_increasing_id())
               .repartitionByRange(*order).sortWithinPartitions(*order).select("k", "wide", "ids"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        next_id = TaskContext.get().partitionId() << 33
        for keys, ids in _shards(((k, x) for b in batches for k, x in zip(b["k"].to_pylist(), ids_of(b))),
                                 shard_tokens):
            pieces = np.array(list(pack_shard(ids, idf.value, window)), np.int64).reshape(-1, 5)
            for i in range(0, len(pieces), 1000):
                doc, start, length, sequence, offset = pieces[i:i + 1000].T
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                    pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + next_id),
                    pa.array(offset),
                    pa.array([ids[d][s:s + n].astype("<u4").tobytes()
                              for d, s, n in zip(doc, start, length)], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            next_id += int(pieces[-1, 3]) + 1 if len(pieces) else 0

    return related.mapInArrow(pack, PIECES)


def _shards(rows: Iterator[tuple], limit: int) -> Iterator[tuple[list, list]]:
    """Consecutive rows in groups that reach ``limit`` ids."""
    keys, ids, size = [], [], 0
    for k, x in rows:
        keys.append(k)
        ids.append(x)
        size += len(x)
        if size >= limit:
            yield keys, ids
            keys, ids, size = [], [], 0
    if keys:
        yield keys, ids
