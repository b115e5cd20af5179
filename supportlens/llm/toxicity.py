"""Toxicity classifier: averaged subword embeddings with a linear softmax on top.

Words are bags of their character n-grams, so an unseen spelling or ending shares
most of its vectors with known words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.llm.words import byte_rows, mix, powers, prefix_sums, small_batches, split_words

#: Rows of each label on which the classifier is fitted at most.
ROWS_PER_LABEL = 2000

#: Characters of the n-grams, vectors in the table and numbers in a vector.
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
WIDTH = 8

#: Characters of a text that are read in fitting; scoring reads whole texts.
FITTED_CHARS = 20_000

#: Standard errors by which an n-gram's share of toxic and of other training rows must differ
#: for it to get a vector; all others count as nothing. Few rows of a label can't show such
#: differences, so the limit falls with the root of their number, but not below the second.
CLEAR_DIFFERENCE, LEAST_DIFFERENCE = 6.0, 3.0

#: Passes over the training rows, rows in a step and the size of the steps.
EPOCHS = 8
STEP_ROWS = 64
LEARNING_RATE = 0.05

#: Part by which each step shrinks what it touches, against fitting single rows.
DECAY = 0.05

#: Scale of a text's average vector. A few words in a hundred decide, so the average is small.
SCALE = 30.0

#: Neutral words that every text has on top, so that one odd word doesn't decide a short text.
NEUTRAL_WORDS = 20

#: Words whose score a task remembers.
REMEMBERED = 500_000

_BASE = 0xD1342543DE82EF95


def word_grams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, with its limits: (buckets, ends).

    Word i has the buckets from ends[i] up to ends[i + 1]. A word counts with a space on
    both sides, and has its whole self as one more gram.
    """
    codes = np.frombuffer((b" " + b" ".join(words) + b" ").decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    spaces = np.flatnonzero(codes == 0x20)
    n_words = len(words)
    power, inverse = powers(_BASE, len(codes) + 1), powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    sums = prefix_sums(codes * power[:-1])
    owner = np.repeat(np.arange(n_words), np.diff(spaces))  # by position, the closing space left out
    owners, buckets = [np.arange(n_words)], [mix((sums[spaces[1:] + 1] - sums[spaces[:-1]]) * inverse[spaces[:-1]])]
    last = spaces[1:][owner]
    for n in GRAMS:
        start = np.flatnonzero(np.arange(len(owner)) + n - 1 <= last)
        owners.append(owner[start])
        buckets.append(mix((sums[start + n] - sums[start]) * inverse[start] + np.uint64(n)))
    who, what = np.concatenate(owners), np.concatenate(buckets) % np.uint64(BUCKETS)
    order = np.argsort(who, kind="stable")
    return what[order].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(who, minlength=n_words))))


@dataclass
class Toxicity:
    """A fitted classifier: the part of each n-gram in the score of its word, and the bias."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: Sequence[bytes]) -> np.ndarray:
        grams, ends = word_grams(words)
        return np.add.reduceat(self.weights[grams], ends[:-1]) / np.diff(ends)

    def score(self, texts: Sequence[bytes | None], known: dict[bytes, float]) -> list[float]:
        """The probability of each text to be toxic. ``known`` remembers words between calls."""
        words = [split_words(text) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = list({w for own in words for w in own if w not in known})
        if new:
            known.update(zip(new, self.word_scores(new).tolist(), strict=True))
        means = [sum(map(known.__getitem__, own)) / (len(own) + NEUTRAL_WORDS) for own in words]
        return (1 / (1 + np.exp(-np.clip(np.array(means) + self.bias, -700, 700)))).tolist()


def text_features(texts: Sequence[bytes | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as an average of vectors: (buckets, weights, ends), the weights of a text summing to at most one.

    Only the ``wanted`` buckets are kept, so memory doesn't grow with all that the texts hold.
    """
    buckets, weights, sizes = [], [], []
    for text in texts:
        words = split_words(text)
        if not words:
            sizes.append(0)
            continue
        kinds = sorted(set(words))
        place = {w: i for i, w in enumerate(kinds)}
        counts = np.bincount([place[w] for w in words])
        grams, ends = word_grams(kinds)
        share = np.repeat(counts / np.diff(ends) / (len(words) + NEUTRAL_WORDS), np.diff(ends))
        kept = wanted[grams]
        used, at = np.unique(grams[kept], return_inverse=True)
        buckets.append(used)
        weights.append(np.bincount(at, share[kept]).astype(np.float32))
        sizes.append(len(used))
    return (
        np.concatenate([*buckets, np.empty(0, np.int32)]),
        np.concatenate([*weights, np.empty(0, np.float32)]),
        np.cumsum([0, *sizes]),
    )


def telling_grams(texts: Sequence[bytes | None], y: np.ndarray) -> np.ndarray:
    """For each bucket, whether toxic rows have it clearly more or less often than others."""
    n = np.bincount(y, minlength=2)
    rows_with = np.zeros((2, BUCKETS))
    for text, label in zip(texts, y, strict=True):
        if words := split_words(text):
            rows_with[label, np.unique(word_grams(list(set(words)))[0])] += 1
    share = rows_with.sum(axis=0) / n.sum()
    error = np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    limit = min(CLEAR_DIFFERENCE, max(LEAST_DIFFERENCE, np.sqrt(n.min()) / 1.5))
    return np.abs(rows_with[1] / n[1] - rows_with[0] / n[0]) > limit * error


def fit(texts: Sequence[bytes | None], labels: Sequence[int], seed: int = 7) -> Toxicity:
    """Fit vectors and softmax together by Adam on the given rows.

    Repeated texts count once. Without rows of both labels the
    score is the share of toxic rows, or 0 without any row.
    """
    once = dict(zip(texts, labels, strict=True))
    texts, y = list(once), np.array(list(once.values()), dtype=np.int64)
    if len(set(y.tolist())) < 2:
        return Toxicity(np.zeros(BUCKETS, np.float32), 20.0 if len(y) and y[0] else -20.0)
    buckets, weights, ends = text_features(texts, telling_grams(texts, y))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, WIDTH)).astype(np.float32)
    top = rng.normal(0, 0.3, (WIDTH, 2)).astype(np.float32)
    bias = np.log(np.bincount(y, minlength=2) / len(y)).astype(np.float32)
    parts = [vectors, top, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for at in range(0, len(y), STEP_ROWS):
            rows = order[at : at + STEP_ROWS]
            sizes = ends[rows + 1] - ends[rows]
            entries = np.repeat(ends[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            owner = np.repeat(np.arange(len(rows)), sizes)
            used, place = np.unique(buckets[entries], return_inverse=True)
            share = np.zeros((len(rows), len(used)), np.float32)
            share[owner, place] = weights[entries] * SCALE
            hidden = share @ vectors[used]
            logits = hidden @ top + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            odds[np.arange(len(rows)), y[rows]] -= 1
            odds /= np.float32(len(rows))
            slopes = [share.T @ (odds @ top.T), hidden.T @ odds, odds.sum(axis=0)]
            step += 1
            rate = LEARNING_RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for part, (first, second), slope, at_rows in zip(parts, moments, slopes, (used, slice(None), slice(None)), strict=True):
                first[at_rows] = 0.9 * first[at_rows] + 0.1 * slope
                second[at_rows] = 0.99 * second[at_rows] + 0.01 * slope**2
                part[at_rows] -= rate * (first[at_rows] / (np.sqrt(second[at_rows]) + 1e-6) + DECAY * part[at_rows])
    seen = np.bincount(buckets, minlength=BUCKETS) > 0
    return Toxicity(vectors @ (top[:, 1] - top[:, 0]) * np.float32(SCALE) * seen, float(bias[1] - bias[0]))


def held_out(id_col: Column, parts: int = 5) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text is divisible by ``parts``."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % parts == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL, chars: int = FITTED_CHARS) -> Toxicity:
    """Fit a classifier on labelled rows that are not held out.

    At most ``rows_per_label`` rows of each label are used, drawn by a hash of the id.
    Rows without a label count as unlabelled; of an id with several labels the largest holds,
    and of one with several texts the last in order. Of a text the first ``chars`` are read,
    so the driver gets a bounded number of bytes.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("_label"))
    drawn = None
    for label in (0, 1):
        some = known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label)
        drawn = some if drawn is None else drawn.unionByName(some)
    texts = docs.select(F.col(id_col).alias("_id"), F.substring(text_col, 1, chars).cast("binary").alias("_text"))
    rows = texts.join(F.broadcast(drawn), "_id").groupBy("_id").agg(F.max("_text").alias("_text"), F.max("_label").alias("_label"))
    rows = sorted(rows.collect(), key=lambda r: r["_id"])
    return fit([bytes(r["_text"]) if r["_text"] else None for r in rows], [r["_label"] for r in rows])


def score_toxicity(docs: DataFrame, model: Toxicity, text_col: str = "text") -> DataFrame:
    """``docs`` with the column toxicity added (replacing one of that name): 0 to 1 for the whole text.

    Null texts and texts without words get the score of an empty one.
    """
    kept = docs.select(*[c for c in docs.columns if c != "toxicity"])
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))  # BUCKETS numbers
    at = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = Toxicity(*sent.value), {}
        for batch in small_batches(batches, 256):
            scores = pa.array(model.score(byte_rows(batch.column(at)), known), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
