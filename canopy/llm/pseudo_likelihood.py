"""Scores texts by masked pseudo-likelihood: how well both sides predict each word.

A window network adds the embeddings of the words before and after a masked word, each with
weights for its place, and predicts the word through a two-level softmax (class of similar
frequency, then word). The log-probabilities of all words of a text add up to its score.

The vocabulary comes from word counts over the whole corpus; rarer words share tokens by their
ending, and their spelling costs the logarithm of how many words share the token. Training
masks another part of every document's words in each round, until all have been masked. Each partition trains from common weights
in numpy, and the results are averaged, a few rounds long.

Defined results: null, empty and word-free texts have no tokens and a log-probability of 0;
repeated rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import ship_package

_CLASSES = _IN_CLASS = 64
_ENDINGS = 256
_SIDE = 2  # words that count on either side


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _ending(word: bytes) -> int:
    return crc32(word[-2:]) % _ENDINGS


class Vocabulary(dict):
    """Token ids by word; other words get the token of their ending."""

    def __missing__(self, word: bytes) -> int:
        return _CLASSES * _IN_CLASS - _ENDINGS + _ending(word)




@dataclass
class WindowNetwork:
    """Embeddings, place weights, and the two levels' output weights and biases."""

    words: np.ndarray  # (tokens + 1, dim); the last row stands for text edges
    places: np.ndarray  # (2 * _SIDE, dim)
    classes: np.ndarray  # (dim + 1, classes)
    members: np.ndarray  # (classes, dim + 1, words in a class)

    @classmethod
    def new(cls, dim: int = 24, seed: int = 3) -> "WindowNetwork":
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(draw(_CLASSES * _IN_CLASS + 1, dim), 1 + draw(2 * _SIDE, dim),
                   np.zeros((dim + 1, _CLASSES), np.float32),
                   np.zeros((_CLASSES, dim + 1, _IN_CLASS), np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.words, self.places, self.classes, self.members]

    def run(self, tokens: np.ndarray, at: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of the tokens at some places; with a rate, a training step too.

        ``tokens`` holds texts with ``_SIDE`` edge marks between them.
        """
        near = tokens[at[:, None] + [o for o in range(-_SIDE, _SIDE + 1) if o]]
        seen = self.words[near]
        hidden = np.tanh((seen * self.places).sum(1))
        inputs = np.hstack([hidden, np.ones((len(at), 1), np.float32)])
        group, member = np.divmod(tokens[at], _IN_CLASS)

        def level(x, weights, target):
            """Stacks of inputs, each with its weights."""
            z = x @ weights
            z -= z.max(-1, keepdims=True)
            np.exp(z, z)
            total = z.sum(-1, keepdims=True)
            at_target = np.arange(target.size) * z.shape[-1] + target.ravel()
            log_p = np.log(z.ravel()[at_target].reshape(target.shape) / total[..., 0] + 1e-30)
            if not rate:
                return log_p, None, None
            z /= total
            z.ravel()[at_target] -= 1
            return log_p, z @ weights.swapaxes(-1, -2), x.swapaxes(-1, -2) @ z

        result, back, step = level(inputs, self.classes, group)
        if rate:
            self.classes -= rate * step / np.float32(len(at) ** 0.5)
        # the words of a class fill stacks of equal height; the last is filled up with inputs of
        # zero, which change nothing
        height = max(16, len(at) // 256)
        held = np.bincount(group, minlength=_CLASSES)
        stacks = -(-held // height)
        first = np.cumsum(stacks) - stacks
        order = np.argsort(group, kind="stable")
        place = np.arange(len(at)) + np.repeat(first * height - np.cumsum(held) + held, held)
        of = np.repeat(np.arange(_CLASSES), stacks)
        x = np.zeros((len(of) * height, inputs.shape[1]), np.float32)
        x[place] = inputs[order]
        target = np.zeros(len(x), int)
        target[place] = member[order]
        log_p, to_input, step = level(x.reshape(len(of), height, -1), self.members[of], target.reshape(-1, height))
        result[order] += log_p.ravel()[place]
        if rate:
            back[order] += to_input.reshape(x.shape)[place]
            for g in np.flatnonzero(stacks > 1):
                step[first[g]] = step[first[g]:first[g] + stacks[g]].sum(0)
            used = np.flatnonzero(stacks)
            self.members[used] -= step[first[used]] * (rate / np.sqrt(held[used])).astype(np.float32)[:, None, None]
            slope = back[:, :-1] * (1 - hidden ** 2)
            self.places -= rate * (seen * slope[:, None]).sum(0) / len(at)
            change = slope[:, None] * self.places
            cell = near[..., None] * slope.shape[1] + np.arange(slope.shape[1])
            change = np.bincount(cell.ravel(), change.ravel(), self.words.size).reshape(self.words.shape)
            held = np.bincount(near.ravel())
            found = np.flatnonzero(held)
            self.words[found] -= change[found] * (rate / np.sqrt(held[found]))[:, None]
        return result


def _joined(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Tokens of texts with edge marks between them, the places of words, and words by text."""
    words = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in words], int)
    at = np.arange(sizes.sum()) + _SIDE * (1 + np.repeat(np.arange(len(words)), sizes))
    tokens = np.full(sizes.sum() + _SIDE * (len(words) + 1), _CLASSES * _IN_CLASS)
    tokens[at] = np.fromiter((vocabulary[w] for ws in words for w in ws), int, sizes.sum())
    return tokens, at, sizes, words


def _part(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part that each word of some texts belongs to, by its place and its text's length."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = (place + 1) * 0x9E3779B1 + np.repeat(sizes, sizes) * 0x85EBCA6B & 0xFFFFFFFF
    return ((mixed ^ mixed >> 15) * 0x2C1B3C6D >> 12 & 0xFFFFF) % parts


def score_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", rounds: int = 2,
                masked: float = 0.5, rate: float = 0.05) -> DataFrame:
    """Columns doc_id, n_tokens, log_prob (summed over the words) and per_token.

    There are more than ``rounds`` rounds if a share of ``masked`` needs them to reach every word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(text).alias("t"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(
                list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for i in range(0, len(batch), 500):
                for t in batch["t"].slice(i, 500).to_pylist():
                    found.update(words_of(t))
                if len(found) > 300_000:
                    yield rows()
                    found.clear()
        yield rows()

    frequent = _CLASSES * _IN_CLASS - _ENDINGS
    counts = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")) % _ENDINGS
    counts = counts.withColumn("ending", ending).persist()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).collect()
    sharing = np.ones(_ENDINGS)
    for row in counts.groupBy("ending").count().collect():
        sharing[row["ending"]] += row["count"]
    counts.unpersist()
    for row in top:
        sharing[row["ending"]] -= 1
    vocabulary = Vocabulary({bytes(r.word): i for i, r in enumerate(top)})
    spelling = np.zeros(_CLASSES * _IN_CLASS + 1)
    spelling[frequent:-1] = -np.log(np.maximum(sharing, 1))
    network = WindowNetwork.new()
    words = spark.sparkContext.broadcast((vocabulary, spelling))  # at most 4,096 entries

    parts_of_text = int(np.ceil(1 / masked))
    for turn in range(max(rounds, parts_of_text)):
        start = spark.sparkContext.broadcast(network)  # about 1 MB, whatever the corpus

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(*(a.copy() for a in start.value.arrays()))
            rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
            seen = 0
            for batch in batches:
                for i in range(0, len(batch), 500):
                    tokens, at, sizes, _ = _joined(batch["t"].slice(i, 500).to_pylist(), words.value[0])
                    at = rng.permutation(at[_part(sizes, parts_of_text) == turn % parts_of_text])
                    for part in np.array_split(at, -(-len(at) // 512) or 1):
                        if len(part):
                            own.run(tokens, part, rate)
                            seen += len(part)
            if seen:
                flat = np.concatenate([a.ravel() for a in own.arrays()]) * np.float32(seen)
                yield pa.RecordBatch.from_pydict({"w": [np.append(flat, np.float32(seen)).tobytes()]})

        parts = texts.mapInArrow(train, "w binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32))
        if not top:
            break
        total = parts.treeReduce(np.add)
        flat, arrays = total[:-1] / total[-1], []
        for a in network.arrays():
            arrays.append(flat[:a.size].reshape(a.shape).copy())
            flat = flat[a.size:]
        network = WindowNetwork(*arrays)
    final = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                tokens, at, sizes, _ = _joined(part["t"].to_pylist(), words.value[0])
                log_p = np.zeros(len(at))
                for j in range(0, len(at), 20_000):
                    log_p[j:j + 20_000] = final.value.run(tokens, at[j:j + 20_000])
                log_p += words.value[1][tokens[at]]
                total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), log_p, len(sizes))
                yield pa.RecordBatch.from_arrays([
                    part["k"], pa.array(sizes, pa.int64()), pa.array(total),
                    pa.array(total / np.maximum(sizes, 1))], ["doc_id", "n_tokens", "log_prob", "per_token"])

    return docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t")).mapInArrow(
        score, "doc_id long, n_tokens long, log_prob double, per_token double")
