"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

E-mail addresses, IP addresses, card and phone numbers are found by patterns. A
conditional random field then labels every other token that holds a digit or an @. Its
factors join neighbouring tokens and also distant ones that are equal or end in the same
digits, so a number that is found once is also found where it is repeated in part or
written in another way.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")

#: Labels of a token: 0 for none, then the kinds.
LABELS = 1 + len(KINDS)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")
NOT_SPACE = re.compile(r"\S+")
SPACE = re.compile(r"\s")

#: Texts on which the field is fitted at most, and characters of each; all texts are scanned whole.
TRAINING_TEXTS, FITTED_CHARS = 1000, 20_000

#: Buckets of features, passes of messages, steps of fitting and their size.
FEATURES = 1 << 12
PASSES = 8
STEPS = 80
LEARNING_RATE = 0.1
DECAY = 0.01

#: Share of the training tokens whose own features are hidden, so that their neighbours have to tell.
HIDDEN = 0.3

#: Least probability of a label that is reported.
SURE = 0.5


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find, in order; the kind is its place in :data:`KINDS`.

    Matches of one kind don't overlap. Patterns never go over a character twice, so long
    runs of letters or digits take no longer than other text.
    """
    out, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            out.append((start, last := found.end(), 0))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            out.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdecimal, m[0])) <= 15:
            out.append((*m.span(), 3))
    return sorted((a, b, k) for a, b, k in out)


@dataclass
class Tokens:
    """The tokens of several texts that may be personal data, as nodes of one graph."""

    text: np.ndarray  # which text
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray  # the kind plus one where a pattern found it, else 0
    features: np.ndarray  # a row of feature buckets each
    links: np.ndarray  # rows (token, later token, kind of link)


#: Kinds of links: neighbours, equal tokens, and tokens that end in the same four digits.
NEXT, EQUAL, SIMILAR = range(3)


def token_features(token: str, before: str, after: str) -> list[int]:
    digits = sum(map(str.isdecimal, token))
    shape = re.sub(r"(.)\1+", r"\1", "".join("9" if c.isdecimal() else "a" if c.isalpha() else c for c in token[:64]))
    told = (f"n{min(digits, 20)}", f"s{shape}", f"l{min(len(token), 40) // 4}", f"f{token[0]}", f"b{before.lower()}", f"a{after.lower()}")
    return [zlib.crc32(t.encode("utf-8", "replace")) % FEATURES for t in told]


def read_tokens(texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int, int]]]) -> Tokens:
    """Tokens with a digit or an @, cut off white space and surrounding punctuation."""
    rows, features, links = [], [], []
    for i, (text, found) in enumerate(zip(texts, spans, strict=True)):
        seen: dict[tuple[int, str], int] = {}
        by_kind = [[(a, b) for a, b, k in reversed(found) if k == kind] for kind in range(len(KINDS))]
        at = 0
        previous_end, before = -1, ""
        while m := DIGIT_OR_AT.search(text, at):
            start = m.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            gap = SPACE.search(text, m.end())
            end = at = gap.start() if gap else len(text)
            if start > 0:  # the word before, of at most 24 characters
                before = text[max(0, start - 25) : start].split()[-1:] or [""]
                before = before[0]
            follows = text[start - 1 : start].isspace() and previous_end == start - 1
            previous_end = end
            after = (text[end : end + 25].split() or [""])[0]
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while end > start and not text[end - 1].isalnum() and text[end - 1] != ")":
                end -= 1
            if start == end:
                previous_end = -1
                continue
            label = 0
            for k, waiting in enumerate(by_kind):
                while waiting and waiting[-1][1] <= start:
                    waiting.pop()
                if waiting and waiting[-1][0] < end:
                    label = label or k + 1
            node, token = len(rows), text[start:end]
            rows.append((i, start, end, label))
            features.append(token_features(token, before, after))
            if follows and node and rows[node - 1][0] == i:
                links.append((node - 1, node, NEXT))
            plain = "".join(filter(str.isalnum, token)).lower()
            # Each token is linked to the last one like it, which joins all of them in a chain.
            alike = [(EQUAL, plain)]
            if len(tail := "".join(filter(str.isdecimal, token))) >= 4:
                alike.append((SIMILAR, tail[-4:]))
            for key in alike:
                if key in seen:
                    links.append((seen[key], node, key[0]))
                seen[key] = node
    nodes = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return Tokens(*nodes.T, np.array(features, dtype=np.int64).reshape(len(rows), len(features[0]) if features else 0), np.array(links, dtype=np.int64).reshape(-1, 3))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SkipChainField:
    """Weights of each feature for each label, and of the labels on both ends of each kind of link."""

    own: np.ndarray
    pairs: np.ndarray

    def beliefs(self, tokens: Tokens, known: np.ndarray, hidden: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each token's labels and of both labels of each link.

        Loopy belief propagation: in each pass every link sends what its ends believe
        without it. ``known`` are the tokens whose label is given.
        """
        own = self.own[tokens.features].sum(axis=1)
        if hidden is not None:
            own = np.where(hidden[:, None], 0.0, own)
        own = np.where(known[:, None] & (np.arange(LABELS) != tokens.label[:, None]), -30.0, own)
        a, b, kind = tokens.links.T
        weights = self.pairs[kind]
        to_a, to_b = np.zeros((2, len(a), LABELS))
        for _ in range(PASSES + 1):
            total = own.copy()
            np.add.at(total, a, to_a)
            np.add.at(total, b, to_b)
            from_a, from_b = total[a] - to_a, total[b] - to_b
            new_b, new_a = log_sum(from_a[:, :, None] + weights, 1), log_sum(from_b[:, None, :] + weights, 2)
            # Half of the old message keeps loops from swinging.
            to_b = (to_b + new_b - new_b.mean(axis=1, keepdims=True)) / 2
            to_a = (to_a + new_a - new_a.mean(axis=1, keepdims=True)) / 2
        both = from_a[:, :, None] + from_b[:, None, :] + weights
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True)) if len(a) else both
        odds = np.exp(total - total.max(axis=1, keepdims=True)) if len(total) else total
        return odds / odds.sum(axis=1, keepdims=True), both / both.sum(axis=(1, 2), keepdims=True)


def fit(texts: Sequence[str], seed: int = 7) -> SkipChainField:
    """Fit the field on texts whose labels are what the patterns find.

    The weights follow the difference between the observed labels and those believed.
    In each step the features of some tokens are hidden, and only hidden tokens lack their
    label while others show theirs, as they do when the field is used.
    """
    tokens = read_tokens(texts, [exact_spans(t) for t in texts])
    field = SkipChainField(np.zeros((FEATURES, LABELS)), np.zeros((3, LABELS, LABELS)))
    n = len(tokens.label)
    if not n:
        field.own[:, 0] = 1.0
        return field
    rng = np.random.default_rng(seed)
    truth = np.eye(LABELS)[tokens.label]
    a, b, kind = tokens.links.T
    squares = [np.zeros_like(field.own), np.zeros_like(field.pairs)]
    for _ in range(STEPS):
        asked = rng.random(n) < 0.5
        hidden = asked & (rng.random(n) < HIDDEN)
        odds, both = field.beliefs(tokens, ~asked & (tokens.label > 0), hidden)
        wrong = np.where(asked[:, None], truth - odds, 0.0)
        own = np.zeros_like(field.own)
        np.add.at(own, tokens.features, np.where(hidden[:, None], 0.0, wrong)[:, None, :])
        pairs = np.zeros_like(field.pairs)
        some = asked[a] | asked[b]
        np.add.at(pairs, kind[some], truth[a[some], :, None] * truth[b[some], None, :] - both[some])
        for part, slope, square in zip((field.own, field.pairs), (own, pairs), squares, strict=True):
            slope = slope / n - DECAY * part / n
            square += slope**2
            part += LEARNING_RATE * slope / (np.sqrt(square) + 1e-9)
    return field


def find_spans(field: SkipChainField, texts: Sequence[str | None]) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text the spans of the patterns and those that the field adds, which overlap none of the former."""
    filled = [t or "" for t in texts]
    exact = [exact_spans(t) for t in filled]
    tokens = read_tokens(filled, exact)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(tokens.label):
        odds = field.beliefs(tokens, tokens.label > 0)[0]
        new = np.flatnonzero((tokens.label == 0) & (odds[:, 0] < 1 - SURE) & (odds.max(axis=1) >= SURE))
        for i in new.tolist():
            added[tokens.text[i]].append((int(tokens.start[i]), int(tokens.end[i]), int(odds[i].argmax()) - 1))
    return list(zip(exact, added, strict=True))


def train(docs: DataFrame, text_col: str = "text", most: int = TRAINING_TEXTS) -> SkipChainField:
    """Fit the field on at most ``most`` texts that seem to hold personal data, drawn by their hash, and on the first :data:`FITTED_CHARS` characters of each."""
    start = F.substring(text_col, 1, FITTED_CHARS)
    likely = docs.select(start.alias("text"), F.xxhash64(text_col).alias("hash")).where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]{12}|\+[0-9]|[0-9]\.[0-9]+\.[0-9]"))
    # Only hashes are compared across the table; the texts follow once the drawn ones are known.
    last = likely.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    rows = likely.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text")).collect()
    return fit([r["text"] for r in sorted(rows, key=lambda r: r["hash"])])


def written(spans: Sequence[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def scan_personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: (id, n_email, n_ip, n_card, n_phone, exact_spans, spans).

    The counts and ``exact_spans`` are what the patterns find, ``spans`` also has what the
    field adds; both are written as by :func:`written`, in characters from 0 with the end
    excluded. Texts are read whole; null and empty ones hold nothing. Other columns are
    not read, and repeated rows give repeated results.
    """
    sent = docs.sparkSession.sparkContext.broadcast((field.own, field.pairs))  # of fixed size
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SkipChainField(*sent.value)
        for batch in small_batches(batches, 256):
            found = find_spans(field, batch.column(1).to_pylist())
            counts = [pa.array([sum(k == i for *_, k in exact) for exact, _ in found], pa.int64()) for i in range(len(KINDS))]
            texts = [pa.array(column, pa.string()) for column in ([written(e) for e, _ in found], [written([*e, *more]) for e, more in found])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *texts], ["id", *(f"n_{k}" for k in KINDS), "exact_spans", "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, exact_spans string, spans string")
