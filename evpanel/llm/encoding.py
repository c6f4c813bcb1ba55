"""Token ids of whole text columns, encoding each distinct piece once.

A byte-pair tokenizer first cuts a text into pretokens and then encodes each
on its own. Most spaces are certain cuts, so a text is split there, every
distinct piece is encoded once per Python worker by the ``tokenizers``
library, and the ids are gathered back in text order. Texts in which a space
is not a certain cut are encoded whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces remembered per worker; the memory is emptied when it is full.
REMEMBERED_PIECES = 700_000
SLICE_BYTES = 4 << 20
MISSES_AT_ONCE = 2_000

_BLANK = r"[\s\x0b\x85\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space inside a run of white space, or text that may hold an added token.
_UNCERTAIN = rf"{_BLANK} (?:{_BLANK}|$)|^ (?:{_BLANK}|$)|<\||\x00"

#: A word of Latin letters and the punctuation after it: two pretokens at most.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|]*)").fullmatch
_FOLDED_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,!?;:|]*)").fullmatch


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from code point 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Encodes string columns with one tokenizer file.

    ``folds`` says that the tokenizer lower-cases its input and drops white
    space, which lets more pieces be shared.
    """

    def __init__(self, path: str, folds: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.folds = folds
        self.known: dict[str, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))
        self.word = _FOLDED_WORD if folds else _WORD
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.mark_id = next(((t.content, i) for i, t in added.items()), (None, None))

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _pretoken(self, text: str) -> bytes:
        """Ids of a text that is known to be one pretoken."""
        if text not in self.known:
            tokens = self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
            self.known[text] = array("I", [t.id for t in tokens]).tobytes()
        return self.known[text]

    def _learn(self, pieces: list[str]) -> None:
        """Encode unseen pieces: plain words by the tokenizer's model, all
        others by the whole tokenizer, many at a time and set apart by an added
        token."""
        if len(self.known) + len(pieces) > REMEMBERED_PIECES:
            self.known.clear()
        others = []
        for piece in pieces:
            if found := self.word(piece):
                word, marks = found.groups()
                self.known[piece] = self._pretoken(word) + self._pretoken(marks) if marks else self._pretoken(word)
            else:
                others.append(piece)
        pieces = others
        for i in range(0, len(pieces), MISSES_AT_ONCE):
            part = pieces[i : i + MISSES_AT_ONCE]
            ids = []
            if self.mark is not None:
                joined = self.tokenizer.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0].ids
                ids = np.split(np.array(joined, dtype=np.uint32), np.flatnonzero(np.array(joined) == self.mark_id))
            if len(ids) != len(part):
                ids = [self.whole(p) for p in part]
            else:
                ids[1:] = [x[1:] for x in ids[1:]]
            self.known.update(zip(part, (x.tobytes() for x in ids), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids of each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        certain = pc.invert(pc.match_substring_regex(texts, _UNCERTAIN))
        plain = pc.if_else(certain, texts, "")
        if self.folds:
            plain = pc.replace_substring(pc.ascii_lower(plain), "\n", " ")
        else:
            plain = pc.replace_substring(plain, " ", "\x00 ")
        pieces = pc.split_pattern(plain, " " if self.folds else "\x00")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        unseen = [p for p in distinct if p not in self.known]
        if len(self.known) + len(unseen) > REMEMBERED_PIECES:
            unseen = distinct  # the memory is emptied first
        self._learn(unseen)
        packed = [self.known[p] for p in distinct]
        flat = np.frombuffer(b"".join(packed), dtype=np.uint32)
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        first = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        ids = flat[ragged(first[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        counts = np.diff(bounds)
        whole = np.flatnonzero(~certain.to_numpy(zero_copy_only=False))
        if len(whole):
            parts, at = [], 0
            for row in whole:
                parts += [ids[at : bounds[row]], self.whole(texts[int(row)].as_py())]
                counts[row], at = len(parts[-1]), bounds[row + 1]
            ids = np.concatenate([*parts, ids[at:]])
        return ids, counts


@lru_cache(maxsize=4)
def piece_encoder(path: str, folds: bool = False) -> PieceEncoder:
    """One encoder per Python worker, whose memory later tasks share."""
    return PieceEncoder(path, folds)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole texts of about SLICE_BYTES together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        reach = (ends[row - 1] if row else 0) + SLICE_BYTES
        last = max(int(np.searchsorted(ends, reach, side="right")), row + 1)
        yield batch.slice(row, last - row)
        row = last
