"""Search for short license notices that tolerates typing errors."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from supportlens.llm.words import byte_rows, small_batches, split_words


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, its label and the typing errors it may have."""

    phrase: str
    label: str
    edits: int

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """The phrase cut into edits + 1 pieces with their offsets.

        Errors can touch at most ``edits`` pieces, so one always occurs unchanged.
        """
        text, n = self.phrase.encode(), self.edits + 1
        cuts = [len(text) * i // n for i in range(n + 1)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        """The phrase as whole words with at most ``edits`` errors, as few as possible."""
        return regex.compile(b"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(self.phrase.encode(), literal_spaces=True), self.edits))


#: Short notices. About one error in ten characters is let pass, none in the shortest.
NOTICES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
    Notice("all rights reserved", "proprietary", 1),
)

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("label", T.StringType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("edits", T.IntegerType()),
            T.StructField("matched", T.StringType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
)


def find_notices(words: Sequence[bytes], notices: Sequence[Notice] = NOTICES) -> list[dict]:
    """Places of the notices among a text's words, in order of their first word.

    A place is where a piece of the phrase occurs unchanged and the words around it
    match the whole phrase within its errors. Exact places are all reported; inexact
    ones only where they don't overlap a better place of the same notice.
    """
    text = b" ".join(words)
    found, starts = [], None
    for notice in notices:
        size, spare = len(notice.phrase), notice.edits
        places: dict[tuple[int, int], int] = {}
        for offset, seed in notice.seeds:
            at = text.find(seed)
            while at >= 0:
                end = text.find(b" ", min(len(text), at - offset + size + 2 * spare))
                # Matching starts at words: a search would not begin with a letter too many.
                for start in range(max(0, at - offset - spare), at - offset + spare + 1):
                    if (start == 0 or text[start - 1] == 32) and (m := notice.pattern.match(text, start, len(text) if end < 0 else end)):
                        places[m.span()] = sum(m.fuzzy_counts)
                at = text.find(seed, at + 1)
        taken: list[tuple[int, int]] = []
        for (a, b), edits in sorted(places.items(), key=lambda p: (p[1], p[0])):
            if edits and any(a < d and c < b for c, d in taken):
                continue
            taken.append((a, b))
            if starts is None:
                starts, n = [], 0
                for w in words:
                    starts.append(n)
                    n += len(w) + 1
            first = bisect_right(starts, a) - 1
            found.append(
                {
                    "label": notice.label,
                    "first_word": first,
                    "n_words": bisect_right(starts, b - 1) - first,
                    "edits": edits,
                    "matched": text[a:b].decode("utf-8", "replace"),
                    "similarity": 1 - edits / size,
                }
            )
    return sorted(found, key=lambda p: (p["first_word"], p["label"]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Per row of ``docs``: (id, n_words, notices), the last an array of places.

    Each place has its label, first word (from 0), number of words, errors, the text
    matched and a similarity from 0 to 1. Texts are searched whole, one row at a time;
    null and empty texts have no words. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_words", T.LongType()), T.StructField("notices", SPANS)])
    arrow = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()), ("matched", pa.string()), ("similarity", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, places = [], []
            for text in byte_rows(batch.column(1)):
                words = split_words(text)
                counts.append(len(words))
                places.append(find_notices(words, notices))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, arrow)], ["id", "n_words", "notices"])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
