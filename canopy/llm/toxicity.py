"""Toxicity scores from subword embeddings and a linear softmax.

A word is the bag of its character n-grams. Their embeddings are averaged and go
into a two-class linear softmax; embeddings and softmax are trained together, so a
misspelling or an unseen ending scores like the words that share its n-grams. A
document pools its words' scores with weights that favour the strongest ones: a few
abusive words make a text toxic however long it is.

Defined results: null, empty and word-free texts get the score of the bias alone;
repeated rows are scored alike; the order of words does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.tokens import forget
from canopy.session import ship_package

#: Lower-case ASCII letters and all non-ASCII characters stay, the rest becomes blanks.
_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_OTHERS = bytes(c for c in range(128) if not 97 <= c <= 122)
#: Words whose n-grams are expanded at once.
_WORD_BLOCK = 20_000
#: Texts whose words a worker holds at once.
_TEXT_BLOCK = 500
#: Words whose scores a worker keeps between texts; only speed depends on it.
_KEPT_WORDS = 400_000


def distinct_words(text: str | None) -> list[bytes]:
    """The distinct words of a text, lower-cased, in sorted order.

    Digits and symbols inside a word stay, as they may stand for letters; the parts between
    them count as words too, as they may be just that.
    """
    lower = (text or "").lower().encode()
    whole = {w.strip(_OTHERS) for w in lower.split()}
    return sorted(whole.union(lower.translate(_LETTERS).split()) - {b""})


def word_ngrams(words: list[bytes], buckets: int, sizes=(3, 4, 5, 6)):
    """Hashed character n-grams: arrays (word position, bucket), sorted by word position."""
    raw = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    hashed, owners, codes = raw.copy(), [], []
    for n in range(2, max(sizes) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + raw[n - 1:]
        if n in sizes:
            inside = owner[:len(hashed)] == owner[n - 1:]
            mixed = (hashed[inside] + np.uint32(n)) * np.uint32(0x9E3779B1)
            owners.append(owner[:len(hashed)][inside])
            codes.append((mixed ^ (mixed >> np.uint32(15))) & np.uint32(buckets - 1))
    owners, codes = np.concatenate(owners), np.concatenate(codes).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    return owners[order], codes[order]


def packed_ngrams(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All words' n-grams one after the other, in 4 bytes each, and their number by word."""
    counts, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(words), _WORD_BLOCK):
        block = words[start:start + _WORD_BLOCK]
        owner, found = word_ngrams(block, buckets)
        counts.append(np.bincount(owner, minlength=len(block)))
        codes.append(found.astype(np.uint32))
    return np.concatenate(codes), np.concatenate(counts)


@dataclass
class ToxicityModel:
    """Per n-gram the softmax's logit for "toxic" minus that for "clean", and the bias."""

    ngram_logits: np.ndarray
    bias: float
    sharpness: float

    def word_logits(self, words: list[bytes]) -> np.ndarray:
        owner, codes = word_ngrams(words, len(self.ngram_logits))
        count = np.bincount(owner, minlength=len(words))
        return np.bincount(owner, self.ngram_logits[codes], len(words)) / np.maximum(count, 1)

    def score(self, logits: np.ndarray) -> float:
        """Probability that a text holding words with these logits is toxic."""
        z = self.bias
        if len(logits):
            weight = np.exp(self.sharpness * (logits - logits.max()))
            z += float(weight @ logits / weight.sum())
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def fit(texts: list[str | None], toxic: list[int], *, buckets: int = 1 << 18, dim: int = 8,
        epochs: int = 8, batch: int = 128, rate: float = 0.5, sharpness: float = 4.0,
        seed: int = 7) -> ToxicityModel:
    """Train n-gram embeddings and softmax together by Adagrad.

    Pooling starts as the plain average over a text's words and sharpens from epoch to
    epoch. Both classes weigh the same in the loss.
    """
    rng = np.random.default_rng(seed)
    per_text = [distinct_words(t) for t in texts]
    vocabulary = sorted(set().union(*per_text)) if per_text else []
    place = {w: i for i, w in enumerate(vocabulary)}
    members = [np.fromiter(map(place.__getitem__, ws), np.int32, len(ws)) for ws in per_text]
    y = np.array(toxic, float)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    importance = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    codes, count = packed_ngrams(vocabulary, buckets)
    del per_text, vocabulary, place
    first = np.concatenate([[0], np.cumsum(count)])
    vectors = rng.normal(0, 0.1, (buckets, dim)).astype(np.float32)
    output, bias = rng.normal(0, 1, dim).astype(np.float32), 0.0
    seen_v, seen_o, seen_b = np.full(buckets, 1e-6), np.full(dim, 1e-6), 1e-6
    usable = np.array([i for i, m in enumerate(members) if len(m)], np.int64)
    for epoch in range(epochs):
        sharp = sharpness * epoch / max(epochs - 1, 1)
        for rows in np.array_split(rng.permutation(usable), -(-len(usable) // batch) or 1):
            if not len(rows):
                continue
            sizes = np.array([len(members[i]) for i in rows])
            words, back = np.unique(np.concatenate([members[i] for i in rows]), return_inverse=True)
            text = np.repeat(np.arange(len(rows)), sizes)
            n = count[words]
            at = np.repeat(first[words] - np.cumsum(n) + n, n) + np.arange(n.sum())
            grams, of = codes[at], np.repeat(np.arange(len(words)), n)
            logit = np.bincount(of, (vectors @ output)[grams], len(words)) / n
            s = logit[back]
            top = np.full(len(rows), -np.inf)
            np.maximum.at(top, text, s)
            weight = np.exp(sharp * (s - top[text]))
            weight /= np.bincount(text, weight)[text]
            z = np.bincount(text, weight * s) + bias
            slope = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - y[rows]) * importance[rows] / len(rows)
            per_word = np.bincount(back, weight * slope[text], len(words)) / n
            pull = np.bincount(grams, per_word[of], buckets)
            hit = np.flatnonzero(pull)
            to_output = pull[hit] @ vectors[hit]
            seen_v[hit] += pull[hit] ** 2 * float(output @ output)
            vectors[hit] -= (rate * pull[hit] / np.sqrt(seen_v[hit]))[:, None] * output
            seen_o += to_output ** 2
            output -= (0.1 * rate * to_output / np.sqrt(seen_o)).astype(np.float32)
            seen_b += slope.sum() ** 2
            bias -= 0.1 * rate * slope.sum() / np.sqrt(seen_b)
    return ToxicityModel((vectors @ output).astype(np.float32), float(bias), sharpness)


def labelled_sample(docs: DataFrame, labels: DataFrame, *, label: str = "toxic",
                    key: str = "doc_id", text: str = "text", rows: int = 5000) -> list:
    """At most ``rows`` labelled texts, picked by a hash of their key, for the driver to fit on.

    A key labelled more than once counts as toxic if any of its labels says so.
    """
    one = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
           .groupBy(F.col(key).alias("k")).agg(F.max(label).cast("int").alias("y"))
           .orderBy(F.xxhash64("k"), "k").limit(rows))
    picked = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(one), "k")
    return picked.orderBy(F.xxhash64("k"), "k", "t").limit(rows).select("t", "y").collect()


def fit_on(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", key: str = "doc_id",
           text: str = "text", rows: int = 5000, **options) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents; without any, every text scores 0.5."""
    sample = labelled_sample(docs, labels, label=label, key=key, text=text, rows=rows)
    if not sample:
        return ToxicityModel(np.zeros(1 << 10, np.float32), 0.0, 4.0)
    return fit([r.t for r in sample], [r.y for r in sample], **options)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column with each whole text's score from 0 to 1 (the higher, the likelier toxic)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed 1 MB
    known: dict[bytes, float] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        forget()
        scorer = shared.value
        if len(known) > _KEPT_WORDS:
            known.clear()
        scores = []
        for start in range(0, len(texts), _TEXT_BLOCK):
            per_text = [distinct_words(t) for t in texts[start:start + _TEXT_BLOCK].to_pylist()]
            new = [w for w in set().union(*per_text) if w not in known]
            for at in range(0, len(new), _WORD_BLOCK):
                block = new[at:at + _WORD_BLOCK]
                known.update(zip(block, scorer.word_logits(block).tolist()))
            scores += [scorer.score(np.fromiter(map(known.__getitem__, ws), float, len(ws))) for ws in per_text]
        return pa.array(scores, pa.float64())

    return score(docs[text])
