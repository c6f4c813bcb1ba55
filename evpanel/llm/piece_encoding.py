"""Subword pieces of whole texts, with the bytes of the text that each one covers.

A sentence-piece model normalises a text before it cuts it: a compiled character
map replaces the longest entry at each place, and spaces become a visible mark.
Here both steps are done apart from the cutting, and every normalised character
keeps the place of the text it came from. The ``sentencepiece`` library cuts the
normalised text, and the borders of the pieces are carried back to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.llm.encoding import slices
from evpanel.llm.staging import small_batches

SPACE_MARK = "▁"

# Field numbers of the model file's messages.
TRAINER, NORMALIZER = 2, 3
SPACE_AFTER_WORDS, BYTE_PIECES = 24, 35
CHARACTER_MAP, DUMMY_PREFIX, DROP_EXTRA_SPACES, MARK_SPACES = 2, 3, 4, 5


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at : at + size]
        at += size


class CharacterMap:
    """A compiled map from character sequences to what replaces them.

    It holds the size of a double-array trie, the trie's 32-bit units and the
    replacements, each ended by a zero byte. A unit keeps the byte that leads to
    it, the distance to its children and whether an entry ends there; the entry's
    unit then holds the place of its replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that stands at a place."""
        if not self.units:
            return None
        found = None
        place = self._children(0, 0)
        for end in range(at, len(data)):
            place ^= data[end]
            if place >= len(self.units) or self.units[place] & 0x800000FF != data[end]:
                break
            ends_here = self.units[place] >> 8 & 1
            place = self._children(place, place)
            if ends_here:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(0, start)]

    def _children(self, unit: int, place: int) -> int:
        value = self.units[unit]
        return place ^ (value >> 10) << ((value & 0x200) >> 6)


class Normaliser:
    """The normalisation that a model file asks for, with source places."""

    def __init__(self, model: bytes):
        found = dict(message_fields(dict(message_fields(model)).get(NORMALIZER, b"")))
        self.map = CharacterMap(found.get(CHARACTER_MAP) or bytes(4))
        self.prefix = bool(found.get(DUMMY_PREFIX, 1))
        self.squeeze = bool(found.get(DROP_EXTRA_SPACES, 1))
        self.space = (SPACE_MARK if found.get(MARK_SPACES, 1) else " ").encode()

    def _plain(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All characters stay as they are, but for the mark of spaces."""
        source = np.frombuffer(data, dtype=np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        sizes = np.where(source[starts] == 0x20, len(self.space), np.diff(starts, append=len(data)))
        return data.replace(b" ", self.space), starts, sizes

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Replace the longest entry at each place; drop leading, repeated and
        trailing spaces if the model says so."""
        out, starts, at = [], [], 0
        after_space = self.squeeze
        while at < len(data):
            size = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            size, new = self.map.longest(data, at) or (size, data[at : at + size])
            if after_space:
                new = new.lstrip(b" ")
            if new:
                out.append(new)
                starts.append(at)
                after_space = self.squeeze and new.endswith(b" ")
            at += size
        out = [new.replace(b" ", self.space) for new in out]
        while self.squeeze and out and out[-1].endswith(self.space):
            out[-1] = out[-1].removesuffix(self.space)
            if not out[-1]:
                out.pop()
                starts.pop()
        return b"".join(out), np.array(starts, dtype=np.int64), np.array([len(x) for x in out], dtype=np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its characters or replacements
        the first byte there and in the source."""
        data = text.encode()
        out, starts, sizes = self._mapped(data) if self.map.units or self.squeeze else self._plain(data)
        lead = self.space if self.prefix and out else b""
        return (lead + out).decode(), len(lead) + np.cumsum(sizes) - sizes, starts


class PieceCoder:
    """Encodes and decodes with a sentence-piece model that has byte pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        trainer = dict(message_fields(dict(message_fields(model))[TRAINER]))
        if trainer.get(SPACE_AFTER_WORDS) or not trainer.get(BYTE_PIECES):
            raise ValueError(f"{path}: only models with byte pieces and leading space marks are supported")
        self.normaliser = Normaliser(model)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A later field of the same number overrides: this copy cuts without normalising.
        no_changes = bytes([CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, DROP_EXTRA_SPACES << 3, 0])
        bare = model + bytes([NORMALIZER << 3 | 2, len(no_changes)]) + no_changes
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=bare)
        names = map(self.whole.id_to_piece, range(self.whole.vocab_size()))
        self.width = np.array([1 if self.whole.is_byte(n) else len(name.encode()) for n, name in enumerate(names)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids between the begin and the end id, and the first byte of the text
        that each of them covers; it covers all up to the next one's."""
        normal, places, sources = self.normaliser.normalise(text)
        ids = self.cutter.encode(normal, return_type="numpy")
        borders = np.cumsum(self.width[ids]) - self.width[ids]
        starts = sources[np.maximum(np.searchsorted(places, borders, side="right") - 1, 0)] if len(ids) else ids
        end = len(text.encode())
        return np.concatenate([[self.whole.bos_id()], ids, [self.whole.eos_id()]]), np.concatenate([[0], starts, [end]])


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """One coder per Python worker."""
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts into pieces and decode them again.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit
    integers, with the begin and end id), starts (first byte of the UTF-8 text
    that each id covers, up to the next one's) and decoded. A character written
    as several byte pieces belongs to the last of them. Null texts count as
    empty: they have the begin and end id only. Repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                coded = [coder.encode(text or "") for text in part.column("text").to_pylist()]
                decoded = [coder.whole.decode(ids.tolist()) for ids, _ in coded]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([ids.astype("<u4").tobytes() for ids, _ in coded], pa.binary()),
                        pa.array([starts.astype(np.int32) for _, starts in coded], pa.list_(pa.int32())),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "starts", "decoded"],
                )

    small_batches(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, starts array<int>, decoded string")
