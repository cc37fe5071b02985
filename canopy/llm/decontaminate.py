"""Finds benchmark passages in documents, word for word or paraphrased.

Passages are TF-IDF vectors over the benchmark's words, with document frequencies of the
whole corpus. A randomised singular value decomposition, whose products run over all
passages in Spark, gives a latent space in which benchmark and corpus weigh the same.
Document windows near a benchmark item there, or holding most of its weight among other words,
are candidates. Two checks settle them: the
longest common subsequence of words must cover most of the item, and the item's most telling
words, or its answer where the benchmark has one, must be there too.

Defined results: null and empty texts match nothing, nor do benchmark items without words;
repeated rows match alike; an empty benchmark or corpus gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.tokens import forget
from canopy.session import fresh_path, ship_package

#: ASCII letters and digits and all non-ASCII characters stay, the rest becomes blanks.
_WORDS = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))
#: A benchmark is a fixed set that every task holds; larger ones are to be split by the caller.
_MOST_BENCHMARK_CHARS = 50_000_000
_WINDOW = 32
#: Weighted words that go into one matrix of counts.
_TERMS = 500


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_WORDS).split()


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = free = (1 << len(a)) - 1
    for x in b:
        if hit := free & where.get(x, 0):
            free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


@dataclass
class Matcher:
    """Benchmark items with their vocabulary, weights and latent vectors."""

    vocabulary: dict[bytes, int]
    items: list[tuple[int, list[int], set[int]]]  # item id, word codes, telling words
    idf: np.ndarray
    space: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))
    latent: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))  # unit length
    lengths: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))  # before scaling
    least_cosine: float = 0.4
    least_common: float = 0.6

    @cached_property
    def least_words(self) -> int:
        """Words with weight that the window best placed on an item holds, at least."""
        # such a window covers 24 words of an item or all of a shorter one
        held = [(self.idf[i[1]] > 0).sum() * min(1, 0.75 * _WINDOW / len(i[1])) for i in self.items]
        return max(1, int(self.least_common * min(held, default=0)))

    @cached_property
    def least_weight(self) -> np.ndarray:
        """Length along an item's vector that makes a window a candidate, whatever else it holds."""
        share = [min(1, 0.75 * _WINDOW / len(i[1])) for i in self.items]
        return (self.least_common * self.lengths * share).astype(np.float32)

    @cached_property
    def telling(self) -> np.ndarray:
        """Whether a word is among some item's telling words."""
        flags = np.zeros(len(self.idf), bool)
        flags[list(set().union(*(i[2] for i in self.items)))] = True
        return flags

    def codes(self, text: str | None) -> np.ndarray:
        """A benchmark word's code for each word of a text, 0 for other words."""
        words = words_of(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def matches(self, many: list[np.ndarray]) -> list[list[dict]]:
        """Items found in each of some documents, the best place of each item."""
        best: list[dict[int, dict]] = [{} for _ in many]
        codes = np.concatenate([*many, np.zeros(1, np.int32)])
        ends = np.cumsum([len(c) for c in many])
        # windows half a length apart that hold enough words with weight, a telling one among them
        step = _WINDOW // 2
        count = np.array([-(-len(c) // step) for c in many], int)
        doc = np.repeat(np.arange(len(many)), count)
        starts = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * step
        starts += np.repeat(ends - [len(c) for c in many], count)
        stops = np.minimum(starts + _WINDOW, ends[doc]) if len(doc) else starts
        telling = np.append(0, np.cumsum(self.telling[codes]))
        at = np.flatnonzero(self.idf[codes] > 0)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, stops)
        busy = (last - first >= self.least_words) & (telling[stops] > telling[starts])
        if not self.items or not busy.any():
            return [[] for _ in many]
        doc, starts, first, held = doc[busy], starts[busy], first[busy], (last - first)[busy]
        offsets = np.cumsum(held) - held
        terms = codes[at[np.repeat(first - offsets, held) + np.arange(held.sum())]]
        place = np.add.reduceat(self.space[terms], offsets)
        along = place @ self.latent.T
        cosine = along / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-6)
        near_item = (cosine >= self.least_cosine) | (along >= self.least_weight)
        for w, i in zip(*(x.tolist() for x in np.nonzero(near_item))):
            name, item, answer = self.items[i]
            text, start = many[doc[w]], int(starts[w] - ends[doc[w]] + len(many[doc[w]]))
            near = text[max(0, start - len(item)):start + _WINDOW + len(item)].tolist()
            if 2 * len(answer.intersection(near)) < len(answer):
                continue
            share = common_subsequence(item, near) / len(item)
            found = best[doc[w]]
            if share >= self.least_common and share > found.get(i, {"common": 0})["common"]:
                found[i] = {"item_id": name, "word": start, "common": share, "cosine": float(cosine[w, i])}
        return [[found[i] for i in sorted(found)] for found in best]


def _passages(codes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted words of a document and the starts of its consecutive passages among them."""
    at = np.flatnonzero(idf[codes] > 0)
    return codes[at], np.flatnonzero(np.diff(at // _WINDOW, prepend=-1))


def _gram_times(many: list[np.ndarray], idf: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """A'A @ basis for the TF-IDF rows A of the documents' passages; the last column sums A's squares.

    ``weighted`` is the basis with each word's row times its weight.
    """
    out = np.zeros((len(idf), weighted.shape[1] + 1), np.float32)
    terms, held = [np.zeros(0, np.int32)], [np.zeros(0, int)]
    for codes in many:
        t, s = _passages(codes, idf)
        terms.append(t)
        held.append(np.diff(s, append=len(t)))
    terms, held = np.concatenate(terms), np.concatenate(held)
    kept = held >= 2  # one word alone says nothing about words that go together
    terms, held = terms[np.repeat(kept, held)], held[kept]
    passage, ends = np.repeat(np.arange(len(held)), held), np.cumsum(held)
    start = 0
    while start < len(terms):  # a few passages at a time, as a small matrix of word counts
        stop = ends[min(np.searchsorted(ends, start + _TERMS), len(ends) - 1)]
        found, column = np.unique(terms[start:stop], return_inverse=True)
        row = passage[start:stop] - passage[start]
        counts = np.bincount(row * len(found) + column, minlength=(row[-1] + 1) * len(found))
        counts = counts.reshape(-1, len(found)).astype(np.float32)
        out[found, :-1] += counts.T @ (counts @ weighted[found])
        out[found, -1] += counts.sum(0)
        start = stop
    out[:, :-1] *= idf[:, None]
    out[:, -1] *= idf ** 2
    return out


def fit(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
        item_text: str = "text", answer: str | None = None, rank: int = 128,
        passes: int = 2, seed: int = 5) -> Matcher:
    """Build the latent space of a corpus and a benchmark."""
    spark = docs.sparkSession
    ship_package(spark)
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    if size > _MOST_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; split it into parts of at most "
                         f"{_MOST_BENCHMARK_CHARS}")
    rows = benchmark.select(item, item_text, *[answer] * bool(answer)).distinct().collect()
    vocabulary: dict[bytes, int] = {}
    for row in rows:
        for word in words_of(row[1]) + (words_of(row[2]) if answer else []):
            vocabulary.setdefault(word, len(vocabulary) + 1)
    matcher = Matcher(vocabulary, [], np.zeros(len(vocabulary) + 1, np.float32))
    shared = spark.sparkContext.broadcast(matcher)  # of the size checked above

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [shared.value.codes(t).tobytes() for t in batch["t"].to_pylist()], pa.binary())], ["codes"])

    stored = fresh_path(spark, "benchmark-words")
    docs.select(F.col(text).alias("t")).mapInArrow(encode, "codes binary").write.parquet(stored)
    corpus = spark.read.parquet(stored)

    def summed(per_batch) -> np.ndarray:
        """Sum over all documents of an array of fixed size, merged in stages."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for i in range(0, len(batch), 200):
                    total = total + per_batch([np.frombuffer(c, np.int32)
                                               for c in batch["codes"].slice(i, 200).to_pylist()])
            if not isinstance(total, int):
                yield pa.RecordBatch.from_pydict({"sum": [total.astype(np.float32).tobytes()]})

        parts = corpus.mapInArrow(partial, "sum binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32))
        return parts.treeReduce(np.add) if not corpus.isEmpty() else np.zeros(0, np.float32)

    words = len(vocabulary) + 1

    def documents_with(many: list[np.ndarray]) -> np.ndarray:
        found = np.concatenate([np.unique(c) for c in many])
        return np.append(np.bincount(found, minlength=words), len(many))

    df = summed(documents_with)
    if not len(df) or words == 1:
        return matcher
    total = max(float(df[-1]), 1.0)
    idf = np.log((total + 1) / (df[:-1] + 0.5)).clip(0).astype(np.float32)
    coded = [[vocabulary[w] for w in words_of(row[1])] for row in rows]
    # words of everyday use count only where an item has few others, as one copied into many documents
    everyday = df[:-1] > 0.2 * total + 1
    needed = [c for c in coded if 2 * everyday[c].sum() > len(c)]
    everyday[list(set().union(*needed))] = False
    idf = np.where(everyday, 0, np.maximum(idf, 0.01)).astype(np.float32)
    idf[0] = 0
    items = []
    for row, codes in zip(rows, coded):
        if codes:
            telling = {vocabulary[w] for w in words_of(row[2])} if answer else set()
            telling = telling or set(sorted(set(codes), key=lambda c: (-idf[c], c))[:max(1, len(codes) // 4)])
            items.append((row[0], codes, telling))
    item_codes = [np.array(i[1], np.int32) for i in items]
    if not items:
        return matcher

    def products(basis: np.ndarray) -> np.ndarray:
        """Corpus and benchmark passages with equal total weight."""
        weighted = basis * idf[:, None]
        given = spark.sparkContext.broadcast((idf, weighted))
        parts = [summed(lambda many: _gram_times(many, *given.value)).reshape(words, -1),
                 _gram_times(item_codes, idf, weighted)]
        return sum(p[:, :-1] / max(p[:, -1].sum(), 1e-9) for p in parts)

    rank = min(rank, words)
    basis = np.random.default_rng(seed).normal(size=(words, rank)).astype(np.float32)
    for _ in range(passes):
        basis = np.linalg.qr(products(basis))[0].astype(np.float32)
    space = basis * idf[:, None]
    latent = np.stack([space[c].sum(0) for c in item_codes])
    lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-6)
    latent /= lengths[:, None]
    return Matcher(vocabulary, items, idf, space.astype(np.float32), latent.astype(np.float32), lengths)


def benchmark_matches(docs: DataFrame, matcher: Matcher, text: str = "text") -> Column:
    """A column with the benchmark items found in each whole text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(matcher)  # of the size that fit() checked
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()),
                               ("common", pa.float64()), ("cosine", pa.float64())]))

    @F.arrow_udf("array<struct<item_id:long,word:long,common:double,cosine:double>>")
    def found(texts: pa.Array) -> pa.Array:
        matcher, out = shared.value, []
        for i in range(0, len(texts), 200):
            out += matcher.matches([matcher.codes(t) for t in texts.slice(i, 200).to_pylist()])
        return pa.array(out, kind)

    return found(docs[text])
