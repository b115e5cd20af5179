"""Which tokens of one tokenizer stand for which tokens of another.

Two encodings of a text are cut wherever tokens of both end at the same byte. Most
pieces hold one token of each with the same bytes; these are counted by token id in one
vector. Only the pairs of the other pieces are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.words import small_batches
from supportlens.workspace import run_folder

#: Files inside the folder that TOKENIZER_DIR names.
BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: How byte-level vocabularies of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ids of the second tokenizer are below this; a pair of ids is one number.
SECOND_IDS = 1 << 24

#: A pair that makes up at least this part of all pairs of texts is looked up in every task;
#: there can be no more such pairs than its inverse.
COMMON_PAIRS = 1 << 16


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenizerPair:
    """A byte-level tokenizer (first) and a SentencePiece model (second), given by their files' contents."""

    first_file: bytes
    second_file: bytes

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        spec = json.loads(self.first_file)
        letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids don't follow the order of the merges")
        return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}

    @cached_property
    def first(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def second(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.second_file)

    @cached_property
    def first_bytes(self) -> list[bytes]:
        out = [b""] * (max(self._ranks.values()) + 1)
        for token, i in self._ranks.items():
            out[i] = token
        return out

    @cached_property
    def second_bytes(self) -> list[bytes]:
        p, out = self.second, []
        for i in range(p.vocab_size()):
            piece = p.id_to_piece(i)
            out.append(bytes([int(piece[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) or p.is_unknown(i) else piece.replace("▁", " ").encode())
        return out

    @cached_property
    def same_bytes(self) -> np.ndarray:
        """For each id of the first tokenizer that of the second with the same bytes, or -1."""
        # Written backwards, pieces come after the single bytes that a model only falls back on.
        whole = {b: i for i, b in enumerate(self.second_bytes) if b and self.second.is_byte(i)}
        whole |= {b: i for i, b in enumerate(self.second_bytes) if b and not self.second.is_byte(i)}
        return np.array([whole.get(b, -1) if b else -1 for b in self.first_bytes], dtype=np.int64)


def load_pair(folder: str | None = None) -> TokenizerPair:
    """The two tokenizers in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_PAIR_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return TokenizerPair(*files)


def joined_bytes(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of the ids one after the other, and where each ends."""
    if not len(ids):
        return memoryview(b""), np.zeros(0, dtype=np.int64)
    taken = table.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], dtype=np.int64)[1 : len(ids) + 1]
    return memoryview(taken.buffers()[2] or b"").cast("B")[: ends[-1]], ends


def repeated(owner: np.ndarray, value: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (owner, value) in order, with the sum of their ``times``."""
    if not len(owner):
        return owner, value, np.zeros(0, dtype=np.int64)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))))
    times = np.ones(len(owner), dtype=np.int64) if times is None else times[order]
    return owner[first], value[first], np.add.reduceat(times, first)


class Aligner:
    """Aligns the two encodings of many texts at once."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.first_table, self.second_table = pa.array(pair.first_bytes, pa.large_binary()), pa.array(pair.second_bytes, pa.large_binary())
        # Every id as text with what may follow it, for the digests of the groups.
        self.written = pa.array([b"%d%s" % (i, end) for end in (b",", b"|", b";") for i in range(self.n_ids)], pa.large_binary())

    @property
    def n_ids(self) -> int:
        return max(len(self.pair.first_bytes), len(self.pair.second_bytes))

    def encode(self, texts: Sequence[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both encodings of each text; none for a text that either of them changes."""
        filled = [t or "" for t in texts]
        first = [np.array(self.pair.first.encode_ordinary(" " + t) if t else [], dtype=np.int64) for t in filled]
        second = [np.array(ids, dtype=np.int64) for ids in self.pair.second.encode(filled, num_threads=1)]
        for i, text in enumerate(filled):
            wanted = (" " + text).encode()
            if not text or any(joined_bytes(t, ids[i])[0] != wanted for t, ids in ((self.first_table, first), (self.second_table, second))):
                first[i] = second[i] = np.zeros(0, dtype=np.int64)
        return first, second

    def align(self, texts: Sequence[str | None]) -> pa.RecordBatch:
        """One row per text: see :func:`aligned_texts`."""
        first, second = self.encode(texts)
        n_a, n_b = np.array([len(i) for i in first]), np.array([len(i) for i in second])
        a, b = np.concatenate(first), np.concatenate(second)
        ends_a, ends_b = joined_bytes(self.first_table, a)[1], joined_bytes(self.second_table, b)[1]
        # Both encodings of a text have as many bytes, so all texts can be cut together.
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        text_a, text_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        text = text_a[np.cumsum(size_a) - 1]

        start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        single = (size_a == 1) & (size_b == 1)
        exact = single.copy()
        exact[single] = self.pair.same_bytes[a[start_a[single]]] == b[start_b[single]]
        # All other groups: each of their ids once, then every id of one side with every id of the other.
        odd_a, odd_b = ~exact[group_a], ~exact[group_b]
        ga, va, ta = repeated(group_a[odd_a], a[odd_a])
        gb, vb, tb = repeated(group_b[odd_b], b[odd_b])
        n_vb = np.bincount(gb, minlength=len(cuts))
        at = np.repeat(np.arange(len(ga)), n_vb[ga])
        inside = np.arange(len(at)) - np.repeat(np.cumsum(n_vb[ga]) - n_vb[ga], n_vb[ga])
        other = (np.cumsum(n_vb) - n_vb)[ga[at]] + inside
        pa_, pb_, times, where = va[at], vb[other], ta[at] * tb[other], text[ga[at]]
        own = self.pair.same_bytes[pa_] == pb_
        same = repeated(np.concatenate((text[exact], where[own])), np.concatenate((a[start_a[exact]], pa_[own])), np.concatenate((np.ones(exact.sum(), dtype=np.int64), times[own])))
        rest = repeated(where[~own], pa_[~own] * SECOND_IDS + pb_[~own], times[~own])

        def lists(rows: np.ndarray, values: np.ndarray) -> pa.ListArray:
            ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(texts)))))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

        def per_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(text, values, minlength=len(texts)).astype(np.int64) if len(text) else np.zeros(len(texts), np.int64))

        columns = {
            "n_a": pa.array(n_a, pa.int64()),
            "n_b": pa.array(n_b, pa.int64()),
            "n_groups": per_text(np.ones(len(cuts))),
            "n_links": per_text(size_a * size_b),
            "groups_sha256": pa.array(self.digests(a, b, group_a, group_b, start_a, start_b, size_a, size_b, n_a + n_b), pa.string()),
            "same": lists(same[0], same[1]),
            "same_times": lists(same[0], same[2]),
            "pairs": lists(rest[0], rest[1]),
            "pair_times": lists(rest[0], rest[2]),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def digests(self, a, b, group_a, group_b, start_a, start_b, size_a, size_b, sizes) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        written = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[start_a + size_a - 1], last_b[start_b + size_b - 1] = 1, 2
        written[np.arange(len(a)) + start_b[group_a]] = a + last_a * self.n_ids
        written[np.arange(len(b)) + (start_a + size_a)[group_b]] = b + last_b * self.n_ids
        data, ends = joined_bytes(self.written, written)
        limits = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))]
        return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)]


ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>"
)


def aligned_texts(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: (id, n_a, n_b, n_groups, n_links, groups_sha256, same, same_times, pairs, pair_times).

    ``same`` has the ids of the first tokenizer that are linked to the id of the second
    with the same bytes, ``pairs`` the other linked pairs as one number each (first id *
    :data:`SECOND_IDS` + second id). The times tell how often. Null and empty texts, and
    texts whose bytes an encoding does not keep, have no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast((pair.first_file, pair.second_file))  # files of a few megabytes

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in small_batches(batches, 64):
            aligner = aligner or Aligner(TokenizerPair(*sent.value))
            found = aligner.align(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *found.schema.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(align, f"id {kind}, {ALIGNED}")


def texts_with_same(aligned: DataFrame, n_ids: int) -> np.ndarray:
    """For each id of the first tokenizer, the texts that link it to the id with the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_ids)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["a", "n"])

    out = np.zeros(n_ids, dtype=np.int64)
    for a, n in aligned.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n")).collect():  # a line per id
        out[a] = n
    return out


def align_tokenizers(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all ``docs``: (texts, pairs).

    ``pairs`` has a row for each pair of ids linked anywhere: (a, b, texts, best), the
    number of texts that link them and whether no other partner of ``a`` has more.
    ``texts`` has a row per row of ``docs``: (id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256). Each link weighs as many texts as hold its pair: count_sum
    adds them up, n_best counts the links that are their first id's best, ties included.

    See :func:`aligned_texts` for odd texts. Other columns are not read; rows may repeat.
    Few pairs make up most links: those are looked up where the texts are. The others are
    joined, and none of them is common enough to fill a task.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'alignment')}/texts"
    aligned_texts(docs, pair, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    n_ids = len(pair.first_bytes)
    same = texts_with_same(aligned, n_ids)
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = F.floor(F.col("pair") / SECOND_IDS)
    best = same.copy()
    for a, n in counted.groupBy(first.alias("a")).agg(F.max("n")).collect():  # a line per id
        best[a] = max(best[a], n)
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_PAIRS >= total
    common = np.array(sorted(map(tuple, counted.where(is_common).collect())), dtype=np.int64).reshape(-1, 2)
    sent = spark.sparkContext.broadcast((same, best, common))  # as long as the vocabulary, and COMMON_PAIRS rows at most

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the pairs known here add to each text, and the pairs left."""
        same, best, common = sent.value
        for batch in batches:
            *kept, ids, times, pairs, pair_times = batch.columns
            n_rows = batch.num_rows
            row = np.repeat(np.arange(n_rows), ids.value_lengths().to_numpy())
            v, t = ids.flatten().to_numpy(), times.flatten().to_numpy()
            pair_row = np.repeat(np.arange(n_rows), pairs.value_lengths().to_numpy())
            p, pt = pairs.flatten().to_numpy(), pair_times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(common[:, 0], p), max(0, len(common) - 1))
            known = common[at, 0] == p if len(common) else np.zeros(len(p), dtype=bool)
            n = common[at[known], 1]
            is_best = best[p[known] // SECOND_IDS] == n
            sums, bests = np.zeros(n_rows, np.int64), np.zeros(n_rows, np.int64)
            np.add.at(sums, row, t * same[v])
            np.add.at(bests, row, t * (same[v] == best[v]))
            np.add.at(sums, pair_row[known], pt[known] * n)
            np.add.at(bests, pair_row[known], pt[known] * is_best)
            ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(pair_row[~known], minlength=n_rows)))), pa.int32())
            left = pa.StructArray.from_arrays([pa.array(p[~known]), pa.array(pt[~known])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums), pa.array(bests), pa.ListArray.from_arrays(ends, left)], [*batch.schema.names[:-4], "sums", "bests", "left"])

    kind = aligned.schema["id"].dataType.simpleString()
    plain = ["n_a", "n_b", "n_groups", "n_links"]
    weighed_path = f"{run_folder(spark, 'alignment')}/weighed"
    aligned.select("row", "id", *plain, "groups_sha256", "same", "same_times", "pairs", "pair_times").mapInArrow(
        weigh, f"row long, id {kind}, {', '.join(f'{c} long' for c in plain)}, groups_sha256 string, sums long, bests long, left array<struct<pair long, times long>>"
    ).write.parquet(weighed_path)
    weighed = spark.read.parquet(weighed_path)

    ids = spark.createDataFrame(pa.table({"a": np.arange(n_ids), "b": pair.same_bytes, "same": same, "most": best}))
    judged = counted.withColumn("a", first).join(F.broadcast(ids.select("a", "most")), "a").withColumn("best", F.col("n") == F.col("most"))
    rare = judged.where(~is_common).select("pair", "n", "best")
    more = weighed.select("row", F.explode("left").alias("link")).select("row", "link.*").join(rare, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")
    )
    none = F.lit(0).cast("long")
    texts = weighed.join(more, "row", "left").select(
        "id", *plain, (F.col("bests") + F.coalesce("more_best", none)).alias("n_best"), (F.col("sums") + F.coalesce("more_sum", none)).alias("count_sum"), "groups_sha256"
    )
    pairs = judged.select("a", (F.col("pair") % SECOND_IDS).alias("b"), F.col("n").alias("texts"), "best").unionByName(
        ids.where("same > 0").select("a", "b", F.col("same").alias("texts"), (F.col("same") == F.col("most")).alias("best"))
    )
    return texts, pairs
