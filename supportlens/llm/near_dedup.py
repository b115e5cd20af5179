"""Near-duplicate texts found by Order MinHash and verified by alignment."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.rows import one_row_each
from supportlens.llm.words import byte_rows, mix, powers, prefix_sums, small_batches, word_hashes
from supportlens.operators.graph import connected_components
from supportlens.workspace import checkpoint_root

#: Words in a k-mer.
KMER_WORDS = 5

#: Least share of words that an alignment leaves unedited.
SIMILARITY = 0.8

#: Sketches of each text and k-mers in each sketch.
SKETCHES = 40
KMERS_KEPT = 2

#: Numbers ranked in one step, which bounds the memory that long texts take.
RANKED_AT_ONCE = 1 << 20

#: Diagonals on either side that an alignment follows at first.
FIRST_BAND = 6

#: Cells of an alignment's band that are held as a table.
BAND_CELLS = 1 << 21

#: Steps between lengths that the short name of a text tells apart, as a logarithm, and their number.
LENGTH_STEP = 0.02
LENGTHS = 1 << 11

#: Words in the runs by which texts left apart by their sketches meet.
RUN_WORDS = 2

#: Buckets in which these runs are counted to tell rare ones, and those of a text's word histogram.
RUN_BUCKETS = 1 << 18
HISTOGRAM = 512

#: Most texts that are paired by name where they meet; where more do, blocks of so many are compared.
FEW = 16
BLOCK = 256

_STEP = 0xD1342543DE82EF95


def labelled_kmers(words: np.ndarray, k: int = KMER_WORDS) -> np.ndarray:
    """A hash for every run of k words that also counts its earlier occurrences.

    A text of fewer words is one k-mer.
    """
    if not len(words):
        return words
    n = max(1, len(words) - k + 1)
    kmers = np.zeros(n, dtype=np.uint64)
    steps = powers(_STEP, k)
    for i in range(min(k, len(words))):
        kmers += words[i : i + n] * steps[i]
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.ones(n, dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    occurrence = np.empty(n, dtype=np.uint64)
    occurrence[order] = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return mix(kmers + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_minhash(words: np.ndarray, sketches: int = SKETCHES, kept: int = KMERS_KEPT) -> np.ndarray:
    """Order MinHash sketches of a text given as word hashes.

    Each sketch takes the ``kept`` labelled k-mers that come first in a pseudo-random
    order of its own and joins them in the order of the text, so moving a passage
    changes sketches as editing does. A text without words has none.
    """
    kmers = labelled_kmers(words)
    n = len(kmers)
    if not n:
        return np.empty(0, dtype=np.int64)
    kept = min(kept, n)
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64))
    out = mix(np.arange(sketches, dtype=np.uint64))
    block = max(1, RANKED_AT_ONCE // n)
    for i in range(0, sketches, block):
        ranks = (kmers ^ seeds[i : i + block, None]) * np.uint64(0x9FB21C651E98DF25)
        ranks ^= ranks >> np.uint64(32)
        first = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
        for column in kmers[first].T:
            out[i : i + block] = mix(out[i : i + block] * np.uint64(31) + column)
    return out.view(np.int64)


def word_edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Words to insert, delete or replace between two texts, or None if it takes more than ``most``.

    Banded alignment: only diagonals near those of the texts' ends are followed at
    first, which settles most near-duplicates; the band widens until ``most`` edits
    can't leave it. A narrow band may count more edits than the best alignment needs,
    but never turns a pair down. What both texts begin and end with needs no edits, and
    if that leaves little of one text, it is aligned word by word.
    """
    if len(a) > len(b):
        a, b = b, a
    for _ in range(2):
        differ = np.flatnonzero(a != b[: len(a)])
        same = int(differ[0]) if len(differ) else len(a)
        a, b = a[same:][::-1], b[same:][::-1]
    if len(a) <= most:
        return _edits_by_words(a, b, most)
    band = min(most, FIRST_BAND)
    while (found := _edits_in_band(a, b, band, most)) is None and band < most:
        band = min(most, 6 * band)
    return found


def _edits_by_words(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Edits between ``a`` and the longer ``b``: a row of the table of all alignments for each word of ``a``."""
    if len(b) - len(a) > most:
        return None
    places = np.arange(len(b) + 1)
    row = places
    for word in a:
        best = row + 1
        np.minimum(best[1:], row[:-1] + (b != word), out=best[1:])
        row = np.minimum.accumulate(best - places) + places
        if row.min() > most:
            return None
    return int(row[-1]) if row[-1] <= most else None


def _edits_in_band(a: np.ndarray, b: np.ndarray, band: int, most: int) -> int | None:
    """Edits between ``a`` and the longer ``b`` on diagonals at most ``band`` beside those of their ends.

    For each number of edits it keeps how far every diagonal reaches into ``a``, and
    jumps over stretches of equal words.
    """
    n, m = len(a), len(b)
    goal = m - n
    if goal > most:
        return None
    first, last = max(-n, -band), min(m, goal + band)
    diagonal = np.arange(first, last + 1)
    slide = _stretches(a, b, first, last) if len(diagonal) * n <= BAND_CELLS else _hashed_stretches(a, b)
    start, limit = np.maximum(0, -diagonal), np.minimum(n, m - diagonal)
    # One place more on either side stands for the diagonals outside the band.
    reach = np.full(len(diagonal) + 2, -2, dtype=np.int64)
    reach[1 - first] = slide(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))[0]
    for edits in range(most + 1):
        if reach[1 + goal - first] >= n:
            return edits
        best = np.minimum(np.maximum(np.maximum(reach[1:-1], reach[2:]) + 1, reach[:-2]), limit)
        reach[1:-1] = np.where(best >= start, slide(np.maximum(best, start), diagonal), -2)
    return None


def _stretches(a: np.ndarray, b: np.ndarray, first: int, last: int):
    """Where the equal words from a place in ``a`` end, looked up in a table of the whole band."""
    n = len(a)
    places = np.arange(n, dtype=np.int32)
    padded = np.concatenate((np.zeros(max(0, -first), b.dtype), b, np.zeros(max(0, last + n - len(b)), b.dtype)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, n)[first + max(0, -first) :][: last - first + 1]
    ends = np.full((last - first + 1, n + 1), n, dtype=np.int32)
    # Read backwards: the nearest place at which the words differ.
    ends[:, :n] = np.minimum.accumulate(np.where(rows == a, np.int32(n), places)[:, ::-1], axis=1)[:, ::-1]
    limit = len(b) - np.arange(first, last + 1)
    return lambda i, diagonal: np.minimum(ends[diagonal - first, i], limit[diagonal - first])


def _hashed_stretches(a: np.ndarray, b: np.ndarray):
    """The same for long texts without the table: polynomial hashes of ever shorter stretches are compared."""
    n, m = len(a), len(b)
    power = powers(_STEP, m + 1)
    sa, sb = prefix_sums(a * power[:n]), prefix_sums(b * power[:m])

    def slide(i: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        step, shift = 1 << n.bit_length(), power[np.abs(diagonal)]
        while step:
            j = i + diagonal
            fits = (i + step <= n) & (j + step <= m)
            to_i, to_j = np.where(fits, i + step, i), np.where(fits, j + step, j)
            left, right = sa[to_i] - sa[i], sb[to_j] - sb[j]
            same = np.where(diagonal >= 0, left * shift == right, left == right * shift)
            i = np.where(fits & same, to_i, i)
            step >>= 1
        return i

    return slide


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two texts' words, repeats counted."""
    both = np.sort(np.concatenate((a, b)))
    values, sizes = np.unique(both, return_counts=True)
    mine = np.searchsorted(np.sort(a), values, side="right") - np.searchsorted(np.sort(a), values)
    return int(np.minimum(mine, sizes - mine).sum())


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether an alignment leaves at least the share ``least`` of the longer text's words unedited.

    Texts without words are like no other.
    """
    longer = max(len(a), len(b))
    most = int(longer * (1 - least) + 1e-9)
    if not longer or abs(len(a) - len(b)) > most or common_words(a, b) < longer - most:
        return False
    return word_edits(a, b, most) is not None


def short_names(digests: Sequence[bytes], lengths: Sequence[int]) -> np.ndarray:
    """A text's digest and number of words in one number, which groups and joins cheaply.

    The upper bits are the start of the digest; the lower ones tell the length in
    steps of :data:`LENGTH_STEP` on a logarithmic scale. Should two texts share a
    name, both are compared wherever one is.
    """
    start = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8").astype(np.uint64)
    steps = (np.log(np.maximum(lengths, 1)) / LENGTH_STEP).astype(np.uint64)
    return (start * np.uint64(LENGTHS) + steps).view(np.int64)


def rare_runs(words: np.ndarray, size: int, texts_with: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """The runs of ``size`` words of a text of which each near-duplicate has at least one among its own such runs.

    An edit changes at most as many runs as a run has words, which bounds how many runs of a
    text its near-duplicates may lack. If all texts order their runs alike, the first ones,
    one more than may be lacking, therefore meet. Any order does; by ``texts_with``, see
    :func:`bucket_counts`, rare runs come first, so a passage that many texts repeat brings few
    of them together. A run's repeats count as runs of their own.
    """
    own = labelled_kmers(words, size)
    # A longer near-duplicate may have one edit more than this text's length allows.
    first = size * (int(len(words) * (1 - least) + 1e-9) + 1)
    return own[np.lexsort((own, texts_with[own % np.uint64(len(texts_with))]))[:first]]


def bucket_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many of the ``texts`` (text) a run of ``size`` words of each of :data:`RUN_BUCKETS` buckets occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RUN_BUCKETS, dtype=np.int64)
        for batch in small_batches(batches):
            for text in byte_rows(batch.column(0)):
                counts[np.unique(labelled_kmers(word_hashes(text), size) % np.uint64(RUN_BUCKETS)).astype(np.int64)] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(RUN_BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # a line per bucket
        out[bucket] = n
    return out


def sketched_texts(texts: DataFrame) -> DataFrame:
    """Name and sketches of each of the ``texts`` (id, text): (id, name, keys)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = [word_hashes(t) for t in byte_rows(batch.column(1))]
            keys = [order_minhash(w) for w in words]
            ends = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys), pa.int64()))
            numbers = short_names(batch.column(0).to_pylist(), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers), lists], ["id", "name", "keys"])

    return texts.mapInArrow(sketch, "id binary, name long, keys array<long>")


def different_pairs(pairs: DataFrame, least: float) -> DataFrame:
    """Each pair of names (name, other) once, as (a, b), without those whose lengths differ too much."""
    # Every word by which one text is longer is an edit, so lengths alone rule out most chance meetings.
    steps = F.abs(F.col("name").bitwiseAND(LENGTHS - 1) - F.col("other").bitwiseAND(LENGTHS - 1))
    near = pairs.where((F.col("name") != F.col("other")) & (steps <= int(-np.log(least) / LENGTH_STEP) + 1))
    return near.select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()


def named_texts(texts: DataFrame, sketched: DataFrame, names: DataFrame) -> DataFrame:
    """The texts with one of the ``names``, each once: (id, text, name)."""
    wanted = sketched.select("id", "name").join(names.distinct(), "name", "left_semi").distinct()
    # Copies of a text are combined before they travel.
    return texts.groupBy("id").agg(F.first("text").alias("text")).join(wanted, "id")


def verified(pairs: DataFrame, named: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs`` of names (a, b) that are :func:`similar`, as pairs of ids."""
    left = named.select(F.col("name").alias("a"), F.col("id").alias("id_a"), F.col("text").alias("text_a"))
    right = named.select(F.col("name").alias("b"), F.col("id").alias("id_b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            alike = [similar(word_hashes(x), word_hashes(y), least) for x, y in zip(byte_rows(batch.column(2)), byte_rows(batch.column(3)), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(left, "a").join(right, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "text_a", "text_b")
    return both.mapInArrow(verify, "a binary, b binary")


def rare_places(named: DataFrame, least: float) -> DataFrame:
    """The :func:`rare_runs` of each of the ``named`` texts as rows (name, place, earlier).

    ``earlier`` is the text's run before this one in the order that all texts share, the first run being its own.
    """
    # Where more words may differ, edits could change every longer run of a short text.
    size = RUN_WORDS if least >= 0.75 else 1
    sent = named.sparkSession.sparkContext.broadcast(bucket_counts(named, size))  # of fixed size

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            places = [rare_runs(word_hashes(t), size, sent.value, least).view(np.int64) for t in byte_rows(batch.column(1))]
            earlier = [np.concatenate((p[:1], p[:-1])) for p in places]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(p) for p in places]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(np.concatenate(places)), pa.array(np.concatenate(earlier))], ["name", "place", "earlier"])

    return named.select("name", "text").mapInArrow(spread, "name long, place long, earlier long")


def meetings(places: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``places`` where texts of several classes meet, as (place, name, component, n), n being how many do.

    Texts that share a passage share many places. A place is left out if all its texts have the
    same earlier one, where they meet as well, and of those where exactly the same texts meet, one is kept.
    """
    told = places.join(labels.select("name", "component"), "name").checkpoint()
    met = told.groupBy("place").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor("name").alias("x"), F.bit_xor(F.xxhash64("name")).alias("y"),
        F.min("earlier").alias("from"), F.max("earlier").alias("to"),
    )
    needed = met.where((F.col("low") < F.col("high")) & ((F.col("from") < F.col("to")) | (F.col("from") == F.col("place"))))
    return told.drop("earlier").join(needed.groupBy("n", "x", "y").agg(F.min("place").alias("place")).select("place", "n"), "place").checkpoint()


def pairs_of_few(met: DataFrame, least: float) -> DataFrame:
    """All pairs of names (a, b) of different classes that meet where at most :data:`FEW` texts do."""
    texts = met.where(F.col("n") <= FEW).groupBy("place").agg(F.collect_list(F.struct("component", "name")).alias("texts"))
    one = texts.select("texts", F.explode("texts").alias("one"))
    others = F.filter("texts", lambda t: t["component"] > F.col("one.component"))
    return different_pairs(one.select(F.col("one.name").alias("name"), F.explode(others).alias("other")).select("name", F.col("other.name").alias("other")), least)


def crowded_places(met: DataFrame) -> DataFrame:
    """The places where more than :data:`FEW` texts meet, without those whose texts all meet in one larger place.

    ``before`` names the largest place of a text, where it is another one: texts that
    have it in common are compared there.
    """
    crowded = met.where(F.col("n") > FEW)
    largest = crowded.groupBy("name").agg(F.max(F.struct("n", "place")).alias("top"))
    told = crowded.join(largest, "name")
    tops = told.groupBy("n", "place").agg(F.min("top").alias("low"), F.max("top").alias("high"))
    needed = tops.where((F.col("low") < F.col("high")) | (F.col("high.place") == F.col("place")))
    before = F.when(F.col("top.place") != F.col("place"), F.col("top.place"))
    return told.join(needed.select("place"), "place", "left_semi").select("place", "name", "component", "n", before.alias("before"))


def links_in_blocks(crowded: DataFrame, named: DataFrame, least: float) -> DataFrame:
    """Pairs of ids (a, b) that are :func:`similar` and join all classes that near-duplicates in a crowded place connect.

    The texts of a place are dealt to blocks, and every two blocks are compared by a task
    of their own, which holds no more than their texts. Texts that a link has already
    joined there are not compared again.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = crowded.withColumn("block", F.pmod(F.xxhash64("name", F.lit(1)), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    told = dealt.select("name", "component", "place", "before", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")

    def compare(table: pa.Table) -> pa.Table:
        texts = byte_rows(table.column("text").combine_chunks())
        ids, block = table.column("id").to_pylist(), table.column("block").to_numpy()
        across = len(np.unique(block)) > 1
        hashes, histograms = [word_hashes(t) for t in texts], word_histograms(texts).astype(np.int16)
        lengths = np.array([len(h) for h in hashes])
        classes = np.unique(np.array(table.column("component").to_pylist(), dtype=object), return_inverse=True)[1]
        before = table.column("before").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        found = []
        for i in range(len(ids) - 1):
            later = slice(i + 1, None)
            may = may_be_similar(histograms[i], histograms[later], lengths[i], lengths[later], least)
            if before[i] >= 0:
                may &= before[later] != before[i]
            if across:
                may &= block[later] != block[i]
            for j in np.flatnonzero(may) + i + 1:
                if classes[i] != classes[j] and similar(hashes[i], hashes[j], least):
                    found.append((ids[i], ids[j]))
                    classes[classes == classes[j]] = classes[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return told.join(named, "name").groupBy("place", "low", "high").applyInArrow(compare, "a binary, b binary")


def word_histograms(texts: Sequence[bytes | None]) -> np.ndarray:
    """How many words of each text fall into each of :data:`HISTOGRAM` buckets, at most 255."""
    counts = [np.bincount((word_hashes(t) % np.uint64(HISTOGRAM)).astype(np.int64), minlength=HISTOGRAM) for t in texts]
    return np.minimum(np.array(counts).reshape(-1, HISTOGRAM), 255).astype(np.uint8)


def may_be_similar(a: np.ndarray, b: np.ndarray, len_a: np.ndarray, len_b: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs of :func:`word_histograms` leave room for enough common words.

    Each common word is in the same bucket of both, so the histograms of near-duplicates
    can't differ by more than the words that they don't share.
    """
    longer = np.maximum(len_a, len_b)
    common = longer - (longer * (1 - least) + 1e-9).astype(np.int64)
    return np.abs(a.astype(np.int16) - b).sum(axis=1) <= len_a + len_b - 2 * common


def plausible(pairs: DataFrame, named: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` of names (a, b) without those that their word histograms rule out."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = byte_rows(batch.column(1))
            rows = [row.tobytes() for row in word_histograms(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), pa.array([len(word_hashes(t)) for t in texts], pa.int64())], ["name", "words", "n"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(-1, HISTOGRAM) for i in (2, 4))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(a, b, batch.column(3).to_numpy(), batch.column(5).to_numpy(), least)))

    told = named.select("name", "text").mapInArrow(describe, "name long, words binary, n long").checkpoint()
    left, right = (told.select(F.col("name").alias(end), F.col("words").alias(f"words_{end}"), F.col("n").alias(f"n_{end}")) for end in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "words_a", "n_a", "words_b", "n_b").mapInArrow(keep, "a long, b long")


def with_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, name, component) with those classes joined that ``links`` of ids (a, b) connect."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_class")), end)
    joined = connected_components(fewer_links(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct()), "a", "b")
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return labels.join(joined, "component", "left").select("id", "name", F.coalesce("whole", "component").alias("component")).checkpoint()


def text_classes(docs: DataFrame, text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Classes of different texts that are near-duplicates, directly or through others: (text_id, component).

    Texts are named by their MD5 digests; one without near-duplicates is its own component.
    Texts that share a sketch form a group. First every text is compared with two others of
    each of its groups, those with the smallest and the largest of :func:`short_names`,
    which settles groups of copies at two comparisons a member. Members that are still in
    different classes are then compared wherever their :func:`rare_runs` allow them to be
    near-duplicates: by pairs where few texts meet, in blocks where many do. No such pair
    that shares a sketch is passed over.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("id"), "text")
    sketched = sketched_texts(texts).checkpoint()
    members = sketched.select("name", F.explode("keys").alias("key"))
    ends = members.groupBy("key").agg(F.min("name").alias("first"), F.max("name").alias("last")).where(F.col("first") < F.col("last"))
    grouped = members.join(ends, "key").select("first", "last", "name").distinct().checkpoint()

    pairs = different_pairs(grouped.select("name", F.explode(F.array("first", "last")).alias("other")), least).checkpoint()
    named = named_texts(texts, sketched, pairs.select(F.col("a").alias("name")).union(pairs.select("b")))
    links = verified(pairs, named, least).checkpoint()
    found = connected_components(fewer_links(links), "a", "b").select(F.col("node").alias("id"), "component")
    labels = sketched.select("id", "name").distinct().join(found, "id", "left").select("id", "name", F.coalesce("component", "id").alias("component")).checkpoint()

    between = grouped.where((F.col("name") != F.col("first")) & (F.col("name") != F.col("last"))).join(labels.drop("id"), "name")
    unsettled = between.groupBy("first", "last").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = between.join(unsettled.select("first", "last"), ["first", "last"], "left_semi").select("name").checkpoint()
    named = named_texts(texts, sketched, rest).checkpoint()
    places = rare_places(named, least).checkpoint()
    met = meetings(places, labels)
    pairs = plausible(pairs_of_few(met, least), named, least).checkpoint()
    links = verified(pairs, named, least).union(links_in_blocks(crowded_places(met), named, least)).checkpoint()
    return with_links(labels, links).select(F.col("id").alias("text_id"), "component").distinct()


def fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that join the same texts into the same classes, with most of the redundant ones gone.

    In a large class every text is linked to many of those it was compared with. Each
    link a - b with a < b becomes b - m and a - m, where m is the smallest text linked to
    a. Most links of a class then lead to the same few texts, and repeats fall away.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    lowest = ordered.union(ordered.select("b", "a")).groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = ordered.join(lowest, "a").select(F.col("low").alias("a"), "b")
    return moved.union(lowest.select("low", "a")).where(F.col("a") != F.col("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: (id, class_id, class_size, text_id, component).

    The texts of each of the :func:`text_classes` and copies of them form a class, named
    by its smallest id. A text without words is like its own
    copies only. Null ids never name a class that has others. ``text_id`` is the MD5
    digest of the text. ``component`` tells classes apart even if their ids are null or repeated. Columns other than the id and the text are not read.
    """
    groups = text_classes(docs, text_col, least)
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).alias("text_id"))
    texts = rows.groupBy("text_id").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    grouped = texts.join(groups, "text_id")
    classes = grouped.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    named = grouped.select("text_id", "component").join(classes, "component")
    return rows.join(named, "text_id").select("id", "class_id", "class_size", "text_id", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of :func:`near_duplicates`: that with the class's id."""
    classes = near_duplicates(docs, id_col, text_col)
    best = classes.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_id")).alias("best"))
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(id_col).alias("_id"),
        F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).alias("_text"),
    )
    return one_row_each(keyed, best.select(F.col("best.id").alias("_id"), F.col("best.text_id").alias("_text")), ["_id", "_text"]).select("row.*")
