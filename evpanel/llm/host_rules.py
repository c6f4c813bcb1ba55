"""Quality rules for documents, judged together with their host.

Each text is measured once and held against simple rules. Rule failures are
then counted per host; a host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to them, so that a host with few documents is not
condemned for one of them. Documents of a host whose drawn-in rate is too high
go with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import small_batches, staged
from evpanel.llm.textarrays import Segment, lines, mix, segments

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Characters that mark layout or markup rather than prose: # * $ % & | < >
_IS_SYMBOL = np.zeros(256, dtype=np.int64)
_IS_SYMBOL[list(b"#*$%&|<>")] = 1


@dataclass(frozen=True)
class RuleLimits:
    """Bounds of the rules; a document fails outside any of them."""

    min_words: int = 50
    max_repeat_share: float = 0.5  # words in three-word windows that occur again
    max_symbols_per_word: float = 0.3
    max_host_failure: float = 0.8  # drawn-in failure rate of a whole host


def _text_sums(segment: Segment, values: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[segment.bounds[1:]] - total[segment.bounds[:-1]]


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, hash) pairs in text order: does the pair occur twice or more,
    and is it a repetition of an earlier one."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


def _measure(segment: Segment) -> list[np.ndarray]:
    prefix = segment.prefix()
    words = segment.range_hashes(prefix, segment.starts, segment.ends)
    owner, n = segment.owner, segment.texts
    inside = np.zeros(len(segment.data) + 1, dtype=np.int8)
    inside[segment.starts] += 1
    np.subtract.at(inside, segment.ends, 1) if len(segment.ends) else None
    chars = (np.cumsum(inside[:-1]) > 0) & (segment.data & 0xC0 != 0x80)

    line_starts, line_ends, line_owner = lines(segment)
    _, again = _repeated(line_owner, segment.range_hashes(prefix, line_starts, line_ends))

    # windows of three words of one text
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(words) > 2 else np.zeros(0, dtype=np.int64)
    window = mix(mix(mix(words[at]) + words[at + 1]) + words[at + 2]) if len(at) else np.zeros(0, np.uint64)
    twice, _ = _repeated(owner[at], window)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return [
        segment.word_counts(),
        _text_sums(segment, chars),
        _text_sums(segment, _IS_SYMBOL[segment.data]),
        np.bincount(line_owner[again], minlength=n),
        np.bincount(owner[covered], minlength=n),
    ]


def _counts_of(texts: pa.Array) -> pa.Array:
    parts = [_measure(s) for s in segments(texts)] or [[np.zeros(0)] * len(COUNTS)]
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)]
    return pa.StructArray.from_arrays(columns, COUNTS)


def text_counts(text: Column) -> Column:
    """Measures of each text as a struct; a null text counts as empty.

    n_words: runs of bytes other than space and 0x09 to 0x0D; word_chars: code
    points in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words inside
    three-word windows that occur twice or more, the first time included.
    """
    return F.arrow_udf(_counts_of, ", ".join(f"{c} long" for c in COUNTS))(text.cast("string"))


def base_failure(counts: Column, limits: RuleLimits) -> Column:
    """Too short, or mostly repetition."""
    return (counts["n_words"] < limits.min_words) | (
        counts["n_repeat_words"] > limits.max_repeat_share * counts["n_words"]
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution whose mean and variance are those of
    the hosts' failure rates (columns n and failed), each host weighed by its
    documents. Without spread between hosts, one host counts for nothing
    against the mean: the prior is then as heavy as 1,000 documents."""
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(
        F.sum("failed").alias("f"), F.sum("n").alias("n"), F.sum(F.col("n") * rate * rate).alias("squares")
    ).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = min(max(total["f"] / total["n"], 1e-6), 1 - 1e-6)
    variance = max(total["squares"] / total["n"] - mean * mean, 0.0)
    weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def apply_rules(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", limits: RuleLimits | None = None
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns the columns ``record`` (the input row as a struct, so no input
    column can clash), ``counts`` (see text_counts), ``base_failed``,
    ``host_failure`` (drawn-in failure rate, null without a host) and ``kept``.
    Documents without a host are judged by their text alone. Null and empty
    texts fail. Repeated rows are judged each. An empty table stays empty.
    """
    limits = limits or RuleLimits()
    small_batches(docs)
    rows = docs.select(
        F.struct(*docs.columns).alias("record"),
        docs[host_col].cast("string").alias("host"),
        text_counts(docs[text_col]).alias("counts"),
    )
    base = base_failure(F.col("counts"), limits)
    noisy = F.col("counts.n_symbols") > limits.max_symbols_per_word * F.col("counts.n_words")
    rows = rows.withColumns({"base_failed": base, "failed": base | noisy})
    hosts = (
        rows.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    )
    hosts = staged(hosts, "host-totals")  # texts are measured once for them, and once for the result
    a, b = beta_prior(hosts)
    hosts = hosts.select("host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_failure"))
    kept = ~F.col("failed") & (F.coalesce("host_failure", F.lit(0.0)) <= limits.max_host_failure)
    return rows.join(hosts, "host", "left").select(
        "record", "counts", "base_failed", "host_failure", kept.alias("kept")
    )
