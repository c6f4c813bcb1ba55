"""Byte-pair encoding that reuses content-defined chunks.

A rolling hash over the last bytes decides where a chunk ends, so a passage
that stands in several documents is cut into the same chunks in each. Each
distinct chunk is encoded once per Python worker. A chunk's ids are certain
only between its first and last sure word start; what lies around a join of
two chunks is encoded anew from the last sure start before it to the first one
after it. At both ends of that stretch the encodings agree with the whole
text's, and where a chunk has no sure start the stretch grows over it.

Sure starts are spaces before a visible character: the tokenizer always cuts
there, whatever stands before.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.llm.encoding import byte_letters
from evpanel.llm.staging import small_batches
from evpanel.llm.textarrays import segments

WINDOW = 12  # bytes under the rolling hash
CHUNK_BITS = 8  # a chunk has 2**8 bytes on average
REMEMBERED = 100_000  # chunks and joins remembered per worker

#: How the byte-level vocabulary's tokenizer cuts a text before merging bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space before printable ASCII or a Latin-1 letter, as UTF-8 bytes.
SURE_START = re.compile(rb" (?=[!-~\xc3])")


class ChunkEncoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.coder = tiktoken.Encoding("bytes", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=added)
        self.added = re.compile(b"|".join(re.escape(a.encode()) for a in added) or rb"(?!)").search
        self.chunks: dict[bytes, tuple[bytes, array, bytes] | None] = {}
        self.joins: dict[bytes, array] = {}

    def plain(self, text: bytes) -> array:
        if self.added(text):
            return array("I", self.coder.encode(text.decode(), allowed_special="all"))
        return array("I", self.coder.encode_ordinary(text.decode()))

    def _chunk(self, text: bytes) -> tuple[bytes, array, bytes] | None:
        """Text before the first sure start, ids up to the last, text after it."""
        first = SURE_START.search(text)
        if first is None:
            return None
        last = text.rfind(b" ")
        while not SURE_START.match(text, last):
            last = text.rfind(b" ", 0, last)
        return text[: first.start()], self.plain(text[first.start() : last]), text[last:]

    def encode(self, text: bytes, cuts: list[int]) -> array:
        """Ids of a text that is cut into chunks at ``cuts`` (its ends included)."""
        if len(self.chunks) >= REMEMBERED or len(self.joins) >= REMEMBERED:
            self.chunks.clear()
            self.joins.clear()
        out = array("I")
        unsure: list[bytes] = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            chunk = text[start:end]
            if chunk not in self.chunks:
                self.chunks[chunk] = self._chunk(chunk)
            if (parts := self.chunks[chunk]) is None:
                unsure.append(chunk)
                continue
            head, ids, tail = parts
            out += self._join(b"".join([*unsure, head]))
            out += ids
            unsure = [tail]
        return out + self._join(b"".join(unsure))

    def _join(self, text: bytes) -> array:
        if text not in self.joins:
            self.joins[text] = self.plain(text)
        return self.joins[text]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker, whose chunks later tasks share."""
    return ChunkEncoder(path)


def chunk_cuts(data: np.ndarray, prefix: np.ndarray, hashes) -> np.ndarray:
    """Positions where the rolling hash of the last WINDOW bytes ends a chunk;
    never inside a UTF-8 character."""
    ends = np.arange(WINDOW, len(data))
    rolling = hashes(prefix, ends - WINDOW, ends)
    return ends[((rolling & np.uint64((1 << CHUNK_BITS) - 1)) == 0) & (data[ends] & 0xC0 != 0x80)]


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit
    integers) and decoded (the text that the ids stand for). Null texts count
    as empty and have no ids. Special tokens written out in a text become their
    ids, as the tokenizer file says.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        for batch in batches:
            for part in segments(batch.column("text")):
                cuts = chunk_cuts(part.data, part.prefix(), part.range_hashes)
                data = part.data.tobytes()
                spots = np.searchsorted(cuts, part.bounds)
                packed, decoded = [], []
                for n in range(part.texts):
                    start, end = int(part.bounds[n]), int(part.bounds[n + 1])
                    inner = (cuts[spots[n] : spots[n + 1]] - start).tolist()
                    edges = [0, *(c for c in inner if c > 0), end - start]
                    ids = encoder.encode(data[start:end], edges) if end > start else array("I")
                    packed.append(np.asarray(ids, dtype="<u4").tobytes())
                    decoded.append(encoder.coder.decode(ids.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.texts), pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    small_batches(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")
