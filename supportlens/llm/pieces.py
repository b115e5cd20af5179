"""SentencePiece encoding and decoding with a Viterbi search over many words at once."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from supportlens.llm.words import mix, powers, small_batches

#: File of the model inside the folder that TOKENIZER_DIR names.
MODEL_FILE = "piece_bpe_32k.model"

#: Mark that pieces have for a space, and the code that stands for the mark itself in a text.
SPACE_MARK = "▁"
OWN_MARK = 0x110000

#: Table cells filled at once, and words and pairs of pieces that a process remembers.
CELLS = 1 << 21
REMEMBERED = 400_000
REMEMBERED_PAIRS = 2_000_000

#: Words longer than this are first cut wherever no piece reaches over the cut.
LONG_WORD = 64

_BASE = 0xD1342543DE82EF95

#: A run of spaces with the characters up to the next space.
UNIT = re.compile(" +[^ ]*")


class Pieces:
    """The pieces of a merge (BPE) model with a search for the model's own split of words.

    The search goes from prefix to prefix. A piece can end a prefix only if merging the
    text of the piece before it and its own gives back these two; of all pieces that end
    somewhere exactly one does, so the splits found are those that the merges make.

    A character that no piece covers is written as its UTF-8 bytes. Pieces never hold a
    space after another character, so a text is split word by word.
    """

    def __init__(self, model: bytes):
        self.model = model
        self.known: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    def __reduce__(self) -> tuple:
        return Pieces, (self.model,)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        """The pieces that merges make, with their scores: the higher one is merged first."""
        p = self._processor
        found = {p.id_to_piece(i): p.get_score(i) for i in range(p.vocab_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in found):
            raise ValueError("the model has pieces that span words")
        if not set("".join(found)) <= found.keys():
            raise ValueError("the model has pieces with letters that are no pieces themselves")
        return found

    @cached_property
    def _names(self) -> list[str]:
        return [self._processor.id_to_piece(i) for i in range(self._processor.vocab_size())]

    @cached_property
    def _tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: the sorted hashes of the pieces so long, and their ids."""
        ids = {piece: i for i, piece in enumerate(self._names) if piece in self._scores}
        out = []
        for n in range(1, max(map(len, ids)) + 1):
            found = [piece for piece in ids if len(piece) == n]
            codes = np.array([list(map(ord, piece)) for piece in found], dtype=np.uint64).reshape(-1, n)
            keys = mix((codes * powers(_BASE, n)).sum(axis=1, dtype=np.uint64))
            order = np.argsort(keys)
            if (np.diff(keys[order].view(np.int64)) == 0).any():
                raise ValueError("two pieces have the same hash")
            out.append((keys[order], np.array([ids[piece] for piece in found], dtype=np.int32)[order]))
        return out

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the neighbours with the best score until none is left."""
        parts = list(text)
        scores, none = self._scores, -np.inf
        gains = [scores.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = scores.get(parts[i - 1] + parts[i], none)
            if i < len(gains):
                gains[i] = scores.get(parts[i] + parts[i + 1], none)
        return parts

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it; negative ids stand for a start or bytes, which merge with nothing."""
        pairs = np.where(before < 0, -1, before.astype(np.int64) << 32 | piece).tolist()
        known = self._fits
        if len(known) > REMEMBERED_PAIRS:
            known.clear()
        known[-1] = True
        for pair in set(pairs).difference(known):
            two = [self._names[pair >> 32], self._names[pair & 0xFFFFFFFF]]
            known[pair] = self.merged("".join(two)) == two
        return np.fromiter(map(known.__getitem__, pairs), dtype=bool, count=len(pairs))

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self._processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """What each id stands for in a text."""
        p, out = self._processor, []
        for i in range(p.vocab_size()):
            piece = p.id_to_piece(i)
            out.append(bytes([int(piece[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else piece.replace(SPACE_MARK, " ").encode())
        return out

    def split(self, units: Sequence[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers; words of equal length advance together."""
        if any(len(unit) > LONG_WORD for unit in units):
            parts = [self.cut(unit) if len(unit) > LONG_WORD else [unit] for unit in units]
            ids = iter(self._split_words([part for own in parts for part in own]))
            return [b"".join(next(ids) for _ in own) for own in parts]
        return self._split_words(units)

    def cut(self, unit: str) -> list[str]:
        """A long word cut at all places over which no piece reaches."""
        out, rest = [], ""
        for at in range(0, len(unit), CELLS // 64):
            # A piece may reach over the block's end, so what follows the last cut waits for the next block.
            block = rest + unit[at : at + CELLS // 64]
            reached = np.zeros(len(block) + 1, dtype=np.int64)
            for n, known, _ in self._probe([block], len(block)):
                if n > 1:
                    start = np.flatnonzero(known[0])
                    np.add.at(reached, start + 1, 1)
                    np.add.at(reached, start + n, -1)
            open_end = len(block) - len(self._tables) if at + CELLS // 64 < len(unit) else len(block)
            cuts = [i for i in np.flatnonzero(np.cumsum(reached)[:-1] == 0).tolist() if 0 < i < open_end]
            out += [block[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
            rest = block[cuts[-1] :] if cuts else block
        return [*out, rest]

    def _codes(self, units: Sequence[str], length: int) -> np.ndarray:
        codes = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32).reshape(len(units), length)
        return np.where(codes == ord(SPACE_MARK), OWN_MARK, np.where(codes == 0x20, ord(SPACE_MARK), codes))

    def _probe(self, units: Sequence[str], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length n, whether a piece starts at each place of each unit, and which."""
        power, inverse = powers(_BASE, length), powers(pow(_BASE, -1, 1 << 64), length)
        sums = np.zeros((len(units), length + 1), dtype=np.uint64)
        np.cumsum(self._codes(units, length) * power, axis=1, dtype=np.uint64, out=sums[:, 1:])
        for n, (keys, ids) in enumerate(self._tables[:length], 1):
            if not len(keys):
                continue
            probe = mix((sums[:, n:] - sums[:, :-n]) * inverse[: length - n + 1])
            place = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            yield n, keys[place] == probe, ids[place]

    def _split_words(self, units: Sequence[str]) -> list[bytes]:
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, unit in enumerate(units):
            by_length[len(unit)].append(i)
        out: list[bytes] = [b""] * len(units)
        for length, places in by_length.items():
            rows = max(1, CELLS // ((length + 1) * len(self._tables)))
            for at in range(0, len(places), rows):
                some = places[at : at + rows]
                for i, ids in zip(some, self._viterbi([units[i] for i in some], length), strict=True):
                    out[i] = ids
        return out

    def _viterbi(self, units: list[str], length: int) -> Iterator[bytes]:
        longest = min(len(self._tables), length)
        codes = self._codes(units, length)
        # For each end and length: that piece, column 0 the longest.
        piece = np.full((len(units), length + 1, longest), -1, dtype=np.int32)
        for n, known, ids in self._probe(units, length):
            piece[:, n:, longest - n] = np.where(known, ids, -1)
        last = np.full((len(units), longest + length + 1), -1, dtype=np.int32)
        back = np.full((len(units), length + 1), longest - 1, dtype=np.int64)
        every = np.arange(len(units))
        for end in range(1, length + 1):
            # The last letter alone ends the prefix where no longer piece can.
            unit, way = np.nonzero(piece[:, end, :-1] >= 0)
            fitting = self.fits(last[unit, end + way], piece[unit, end, way])
            back[unit[fitting], end] = way[fitting]
            last[:, longest + end] = piece[every, end, back[:, end]]
        # Walk back from the ends; units that are through stay at 0.
        place, chosen, count = np.full(len(units), length), np.full((len(units), length), -1, dtype=np.int32), np.zeros(len(units), dtype=np.int64)
        unknown = np.zeros(len(units), dtype=bool)
        live = every
        while len(live):
            ends = place[live]
            ways = back[live, ends]
            found = piece[live, ends, ways]
            lost = found < 0
            if lost.any():
                unknown[live[lost]] = True
                found[lost] = -2 - codes[live[lost], ends[lost] - 1].astype(np.int32)
            count[live] += 1
            chosen[live, length - count[live]] = found
            place[live] = ends - (longest - ways)
            live = live[place[live] > 0]
        for i, (row, n) in enumerate(zip(chosen, count.tolist(), strict=True)):
            yield self._with_bytes(row[length - n :]) if unknown[i] else row[length - n :].tobytes()

    def _with_bytes(self, ids: np.ndarray) -> bytes:
        out = []
        for i in ids.tolist():
            if i >= 0:
                out.append(i)
            else:
                char = {OWN_MARK: SPACE_MARK, ord(SPACE_MARK): " "}.get(-2 - i) or chr(-2 - i)
                out.extend(self.byte_ids[list(char.encode())].tolist())
        return np.array(out, dtype=np.int32).tobytes()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")

    def decode_lists(self, lists: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; the bytes of all lists are put together in one step."""
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        taken = pa.array(self.piece_bytes, pa.large_binary()).take(lists.flatten())
        places = np.frombuffer(taken.buffers()[1], dtype=np.int64)[ends] if len(taken) else ends
        data = memoryview(taken.buffers()[2] or b"")
        texts = [bytes(data[a:b]).removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(places[:-1], places[1:], strict=True)]
        return [text if valid else None for text, valid in zip(texts, lists.is_valid().to_pylist(), strict=True)]


def encode_batch(pieces: Pieces, texts: Sequence[str | None]) -> list[np.ndarray]:
    """The ids of each text; words are remembered between calls."""
    known = pieces.known
    units = [UNIT.findall(" " + text) if text else [] for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list({u for own in units for u in own if u not in known})
    known.update(zip(new, pieces.split(new), strict=True))
    return [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.int32) for own in units]


def load_pieces(path: str | None = None) -> Pieces:
    """The model in the file ``path``, by default :data:`MODEL_FILE` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return Pieces(f.read())


def encode_texts(docs: DataFrame, pieces: Pieces, text_col: str = "text") -> DataFrame:
    """``docs`` with the column token_ids added (replacing one of that name).

    The ids are those that the model's own merges give. Null and empty texts have no ids.
    Decoding gives back every text exactly.
    """
    kept = docs.select(*[c for c in docs.columns if c != "token_ids"])
    sent = docs.sparkSession.sparkContext.broadcast(pieces)  # a file of a few megabytes; each process keeps what it has learnt about words
    at = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        for batch in small_batches(batches, 1024):
            ids = encode_batch(pieces, batch.column(at).to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode_texts(docs: DataFrame, pieces: Pieces, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the column decoded added (replacing one of that name): the text of the ids; null ids give null."""
    kept = docs.select(*[c for c in docs.columns if c != "decoded"])
    sent = docs.sparkSession.sparkContext.broadcast(pieces)
    at = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        for batch in small_batches(batches, 256):
            texts = pieces.decode_lists(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
