"""Finding passages of benchmark items in documents."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.llm.words import byte_rows, small_batches, split_words

#: Consecutive words of an item that must occur in a document.
WINDOW_WORDS = 10

#: Bytes of benchmark text that are matched in one pass over the documents.
BLOCK_BYTES = 32 << 20

SPAN = T.StructType([T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())])
ARROW_SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))


def shingles(words: Sequence[bytes]) -> Iterator[tuple[bytes, ...]]:
    """Pairs of neighbouring words; a single word stands for itself."""
    return zip(words, words[1:], strict=False) if len(words) > 1 else iter([tuple(words)] if words else [])


def item_windows(words: Sequence[bytes], size: int = WINDOW_WORDS) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``size`` words; an item of fewer words, but not none, is one window."""
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield tuple(words[i : i + size])


#: Item windows by a shingle of theirs: where it stands in the window, the window, its items.
Index = dict[tuple[bytes, ...], list[tuple[int, list[bytes], list[str]]]]


def window_index(items: Sequence[tuple[str, list[bytes]]], counts: dict[tuple[bytes, ...], int], size: int) -> Index:
    """Index the windows of items by the rarest of their shingles.

    A text contains a window only if it contains all of its shingles, so the rarest
    one alone is the prefix that has to be looked up. Where it stands in the window
    fixes the only place to compare.
    """
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, words in items:
        for window in item_windows(words, size):
            owners[window].add(item_id)
    index = defaultdict(list)
    for window, ids in owners.items():
        _, at = min((counts.get(s, 0), i) for i, s in enumerate(shingles(window)))
        index[window[at : at + 2]].append((at, list(window), sorted(ids)))
    return dict(index)


def search(index: Index, words: list[bytes], singles: bool) -> tuple[list[tuple[int, int]], set[str]]:
    """Places (first word, end) of windows in a text and the items that own them.

    ``singles`` says whether some windows are single words.
    """
    spans, ids = [], set()
    hits = [(i, index[s]) for i, s in enumerate(zip(words, words[1:], strict=False)) if s in index]
    if singles:
        hits += [(i, index[(w,)]) for i, w in enumerate(words) if (w,) in index]
    for i, entries in hits:
        for at, window, owners in entries:
            first, end = i - at, i - at + len(window)
            # The text must be long enough on both sides of the shingle.
            if first >= 0 and end <= len(words) and words[first:end] == window:
                spans.append((first, end))
                ids.update(owners)
    return merge_spans(spans), ids


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def shingle_counts(docs: DataFrame, wanted: set[tuple[bytes, ...]], text_col: str) -> dict[tuple[bytes, ...], int]:
    """In how many of all documents each wanted shingle occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[bytes, ...], int] = defaultdict(int)
        alone = any(len(s) == 1 for s in sent.value)
        for batch in small_batches(batches):
            for text in byte_rows(batch.column(0)):
                words = split_words(text)
                found = sent.value.intersection(zip(words, words[1:], strict=False))
                if alone:
                    found |= sent.value.intersection((w,) for w in words)
                for s in found:
                    counts[s] += 1
        keys = [b" ".join(s) for s in counts]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts.values(), pa.int64())], ["shingle", "n"])

    counted = docs.select(text_col).mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n"))
    return {tuple(bytes(s).split(b" ")): n for s, n in counted.collect()}


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the columns n_words, spans and items added (replacing such names).

    ``spans`` are the runs of words, counted from 0 up to their end, that lie in an
    occurrence of ``window_words`` consecutive words of an item; an item of fewer words
    must occur whole. ``items`` are the sorted ids, as strings, of the items found.

    Items are taken in blocks of at most about ``block_bytes`` of text, each sent to the
    tasks as an index, so a benchmark of any size is matched in full; documents stay
    where they are and are never shuffled. Null and empty texts have no words; items
    without words are never found; a null item id counts as the empty string.
    """
    taken = ("n_words", "spans", "items")
    out = docs.select(*[c for c in docs.columns if c not in taken]).withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(T.ArrayType(SPAN)), "items": F.array().cast("array<string>")}
    )
    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for b in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()  # at most about one block
        block = [(r["id"], split_words(r["text"].encode())) for r in rows]
        counts = shingle_counts(docs, {s for _, words in block for s in shingles(words)}, text_col)
        out = _match(out, window_index(block, counts, window_words), text_col)
    return out


def _match(docs: DataFrame, index: Index, text_col: str) -> DataFrame:
    """Add what one block of items finds to n_words, spans and items, the last three columns."""
    sent = docs.sparkSession.sparkContext.broadcast(index)
    at = docs.columns.index(text_col)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles = any(len(s) == 1 for s in sent.value)
        for batch in small_batches(batches):
            *kept, _, spans, items = batch.columns
            counts, all_spans, all_items = [], [], []
            for text, old_spans, old_items in zip(byte_rows(batch.column(at)), spans.to_pylist(), items.to_pylist(), strict=True):
                words = split_words(text)
                found, ids = search(sent.value, words, singles)
                counts.append(len(words))
                merged = merge_spans([*found, *((s["first_word"], s["end_word"]) for s in old_spans)])
                all_spans.append([{"first_word": a, "end_word": b} for a, b in merged])
                all_items.append(sorted(ids.union(old_items)))
            added = [pa.array(counts, pa.int64()), pa.array(all_spans, ARROW_SPANS), pa.array(all_items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*kept, *added], batch.schema.names)

    return docs.mapInArrow(match, docs.schema)


def hit_words(spans: str = "spans"):
    """Number of words that lie in any of the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def ids_digest(ids: Sequence[str]) -> str:
    """SHA-256 of comma-joined ids, as lower-case hexadecimal digits."""
    return hashlib.sha256(",".join(ids).encode()).hexdigest()


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item; see :func:`find_passages`."""
    marked = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    found = find_passages(marked, items, text_col="_text")
    return found.where(F.size("items") == 0).select("_row.*")
