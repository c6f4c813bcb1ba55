"""Removal of passages that repeat across documents, by spans of sentences.

Every text is cut into sentences. Only a sentence that is longer than a span is
cut further, where the words around a place say so, as it could not repeat in
part otherwise. Equal words thus get equal cuts, wherever in such a sentence they
stand. From each piece on, the shortest run that is long enough is hashed. All spans are compared globally; the first occurrence of a span
(smallest document id, then position) stays, and the pieces under any later one
are removed. Of a passage that starts or ends within a piece, the words up to
the nearest cut stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import small_batches
from evpanel.llm.textarrays import Segment, mix, segments

#: Bytes that end a sentence after the word they stand in or behind.
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(b".!?\n")] = True
#: The same for characters of other scripts.
_MARKS = np.array([ord(c) for c in "։؟۔।॥།༎၊။።፧፨។៕。！．？｡"])
#: Scripts without spaces between words: first and last character, and how many
#: characters count as a word.
_UNSPACED = [
    (0x0E00, 0x0EFF, 4),  # Thai, Lao
    (0x1000, 0x109F, 4),  # Burmese
    (0x1780, 0x17FF, 4),  # Khmer
    (0x3000, 0x30FF, 2),  # kana and punctuation
    (0x3400, 0x9FFF, 2),  # Han
    (0xF900, 0xFAFF, 2),
    (0xFF00, 0xFFEF, 2),  # full-width and half-width forms
]
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
#: A span's text, first piece and length share one number, as all spans are
#: shuffled. The text's mark tells apart texts that share an id.
LENGTH_BITS, FIRST_BITS, MARK_BITS = 10, 26, 27


@dataclass(frozen=True)
class SpanRule:
    """Spans that are compared: ``words`` at least, and either ``sentences``
    whole sentences or ``longest`` words, so a long sentence can repeat by itself.
    In scripts without spaces, two or four characters count as a word.

    Only sentences of more than ``longest`` words are cut within; there, a cut has
    no other within ``reach`` words, unless words repeat.
    """

    sentences: int = 2
    words: int = 12
    longest: int = 20
    reach: int = 2


@dataclass
class Pieces:
    """Pieces of all texts of a segment, in order."""

    words: Segment  # the segment, with its words as they count here
    first: np.ndarray  # first word of each piece, and the number of words
    before: np.ndarray  # length in words of all that stands before each of these
    closes: np.ndarray  # whether a sentence ends with the piece
    owner: np.ndarray  # text of each piece


def split_words(segment: Segment) -> tuple[Segment, np.ndarray, np.ndarray]:
    """The segment with each character of an unspaced script as a word, how many
    such words make up one of the others, and which bytes end a sentence."""
    data, marks = segment.data, _IS_MARK[segment.data]
    at = np.flatnonzero((data >= 0xC0) & (data < 0xF0))  # characters of two or three bytes
    lead, second = data[at].astype(np.int64), data[at + 1].astype(np.int64) & 63
    third = data[np.minimum(at + 2, len(data) - 1)].astype(np.int64) & 63
    code = np.where(lead < 0xE0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third)
    marks[at[np.isin(code, _MARKS)]] = True
    share = np.zeros(len(at), dtype=np.int64)
    for low, high, characters in _UNSPACED:
        share[(code >= low) & (code <= high)] = characters
    at, share = at[share > 0], share[share > 0]
    if not len(at):
        return segment, np.ones(len(segment.starts), dtype=np.int64), marks
    after = at + 3
    after = after[after < segment.ends[np.searchsorted(segment.starts, at, side="right") - 1]]
    starts = np.unique(np.concatenate([segment.starts, at, after]))
    word = np.searchsorted(segment.starts, starts, side="right") - 1
    ends = np.minimum(segment.ends[word], np.append(starts[1:], len(data)))
    shares = np.ones(len(starts), dtype=np.int64)
    shares[np.searchsorted(starts, at)] = share
    return replace(segment, starts=starts, ends=ends, owner=segment.owner[word]), shares, marks


def cut_pieces(segment: Segment, rule: SpanRule) -> Pieces:
    """Cut after each sentence, and in sentences longer than a span after each word
    that draws the least value within reach. A word draws from itself and the word
    before; a sentence end draws the least of all."""
    segment, shares, marks = split_words(segment)
    words, owner = segment.word_hashes(), segment.owner
    marks = np.concatenate([[0], np.cumsum(marks)])
    closes = np.diff(marks[np.append(segment.starts, len(segment.data))]) > 0
    closes[np.append(owner[1:] != owner[:-1], True)[: len(owner)]] = True
    draw = words.copy()
    draw[1:] = mix(words[:-1] * _STRIDE + words[1:]) | np.uint64(1)
    draw[closes] = 0
    least = np.ones(len(draw), dtype=bool)
    reach = rule.reach * shares
    for k in range(1, int(reach.max(initial=0)) + 1):
        same = owner[k:] == owner[:-k]
        least[k:] &= ~(same & (draw[:-k] < draw[k:]) & (reach[k:] >= k))
        least[:-k] &= ~(same & (draw[k:] < draw[:-k]) & (reach[:-k] >= k))
    before = np.concatenate([[0], np.cumsum(1 / shares)])
    ends = np.flatnonzero(closes)
    sizes = np.diff(before[np.concatenate([[0], ends + 1])])
    within = np.repeat(sizes > rule.longest, np.diff(ends, prepend=-1))
    last = np.flatnonzero(closes | (least & within))
    first = np.concatenate([[0], last + 1])
    return Pieces(segment, first, before[first], closes[last], owner[last])


def split_sentences(text: str, rule: SpanRule) -> list[str]:
    """Pieces of a text; joined, they are the text again."""
    out = []
    for segment in segments(pa.array([text], pa.string())):
        pieces = cut_pieces(segment, rule)
        starts = pieces.words.starts[pieces.first[1:-1]].tolist()
        data = segment.data.tobytes()
        out += [data[a:b].decode() for a, b in zip([0, *starts], [*starts, len(data)], strict=True)]
    return out


def span_hashes(segment: Segment, rule: SpanRule) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first piece, piece after the last, and hash of every span; pieces
    count from 0 in each text."""
    pieces = cut_pieces(segment, rule)
    words, count = pieces.words, len(pieces.owner)
    hashes = words.range_hashes(words.prefix(), words.starts[pieces.first[:-1]], words.ends[pieces.first[1:] - 1])
    starts = np.arange(count)
    # A sentence that began before the span is not a whole one.
    begun = np.append(False, ~pieces.closes[:-1])[:count]
    closing = np.append(np.flatnonzero(pieces.closes), np.full(rule.sentences + 1, count))
    whole = closing[np.searchsorted(closing[: -rule.sentences - 1], starts) + begun + rule.sentences - 1] + 1
    ends = np.maximum(whole, np.searchsorted(pieces.before, pieces.before[:-1] + rule.words))
    ends = np.minimum(ends, np.searchsorted(pieces.before, pieces.before[:-1] + max(rule.longest, rule.words)))
    bounds = np.searchsorted(pieces.owner, np.arange(segment.texts + 1))
    inside = ends <= bounds[pieces.owner + 1]
    starts, ends = starts[inside], ends[inside]
    value, length = np.zeros(len(starts), dtype=np.uint64), ends - starts
    for k in range(int(length.max()) if len(length) else 0):
        more = length > k
        value[more] = mix(value[more] * _STRIDE + hashes[starts[more] + k])
    owner = pieces.owner[starts]
    return owner, starts - bounds[owner], ends - bounds[owner], value


def remove_repeated_passages(
    docs: DataFrame, rule: SpanRule | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every passage that an earlier document, or the same one earlier,
    already holds.

    Returns the columns ``record`` (the input row as a struct, so no input
    column can clash), ``text`` (what stays) and ``n_removed`` (pieces
    removed). Null texts stay null. Rows that repeat id and text count as one
    document and are treated alike; different texts under one id are documents of
    their own. Rows without an id and texts without a span come back as they are.
    An empty table stays empty.
    """
    rule = rule or SpanRule()
    small_batches(docs)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
            for part in segments(batch.column("text")):
                owner, first, end, value = span_hashes(part, rule)
                place = (marks[part.first + owner] << FIRST_BITS | first) << LENGTH_BITS | end - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part.first + owner]), pa.array(place), pa.array(value.view(np.int64))],
                    ["doc_id", "place", "span"],
                )

    def mark(text: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(text), 64 - MARK_BITS)

    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), mark(text).alias("mark"))
    rows = rows.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    found = rows.mapInArrow(spans, "doc_id long, place long, span long")
    place = F.struct("doc_id", "place")
    kept = found.groupBy("span").agg(F.min(place).alias("keeper"), F.count("*").alias("n")).filter("n > 1")
    # The inverted key gives the join its own exchanges, apart from the count's, so
    # that adaptive execution can split a span that very many documents hold.
    keepers = kept.select(F.bitwise_not("span").alias("key"), "keeper")
    later = found.withColumn("key", F.bitwise_not("span")).join(keepers, "key").filter(place > F.col("keeper"))

    def parts(packed: str) -> tuple[Column, Column, Column]:
        first = F.shiftright(packed, LENGTH_BITS).bitwiseAND((1 << FIRST_BITS) - 1)
        end = first + F.col(packed).bitwiseAND((1 << LENGTH_BITS) - 1)
        return F.shiftright(packed, LENGTH_BITS + FIRST_BITS), first.cast("int"), end.cast("int")

    # Of a span that overlaps its own first occurrence, only the rest goes.
    (own, first, end), (kept, _, kept_end) = parts("place"), parts("keeper.place")
    same = (F.col("doc_id") == F.col("keeper.doc_id")) & (own == kept)
    first = F.when(same, F.greatest(first, kept_end)).otherwise(first)
    later = later.select("doc_id", own.alias("mark"), first.alias("first"), end.alias("end")).filter("first < end")
    cuts = later.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("first", "end")).alias("cuts"))

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept_texts, removed = [], []
        for text, cut_ranges in zip(texts, ranges, strict=True):
            text, cut_ranges = text.as_py(), cut_ranges.as_py()
            count = 0
            if text is not None and cut_ranges:
                sentences = split_sentences(text, rule)
                edge = np.zeros(len(sentences) + 1, dtype=np.int64)
                np.add.at(edge, [min(r["first"], len(sentences)) for r in cut_ranges], 1)
                np.add.at(edge, [min(r["end"], len(sentences)) for r in cut_ranges], -1)
                gone = np.cumsum(edge)[:-1] > 0
                text = "".join(s for s, g in zip(sentences, gone.tolist(), strict=True) if not g)
                count = int(gone.sum())
            kept_texts.append(text)
            removed.append(count)
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(removed, pa.int32())], ["text", "n_removed"]
        )

    whole = docs.select(F.struct(*docs.columns).alias("record"), docs[id_col].cast("long").alias("doc_id"), mark(text).alias("mark"))
    text = F.col("record")[text_col].cast("string")
    result = F.arrow_udf(cut, "text string, n_removed int")(text, F.col("cuts"))
    return whole.join(cuts, ["doc_id", "mark"], "left").select("record", result.alias("result")).select("record", "result.*")
