"""Document quality from a conditional random field over its lines.

Every line is good or bad. A linear chain ties a line's state to its features,
to those of the lines around it and to the states next to it. Labels exist for
documents only, so in training every line has its document's label. A
document's score is the mean probability of its lines to be good, weighted by
their length and scaled so that it is the chance of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import small_batches
from evpanel.llm.textarrays import Segment, lines, segments, words_in_ranges

#: Byte groups whose share of a line is a feature.
GROUPS = {
    "markup": b"#*$%&|<>{}[]=_\\/@~^",
    "stress": b"!?",
    "stops": b".,;:",
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
}
OWN_FEATURES = len(GROUPS) + 4
FEATURES = 3 * OWN_FEATURES + 1  # of the line, the one before and the one after, and a constant


@dataclass(frozen=True)
class Training:
    """``documents`` bounds the labelled documents that the weights are fitted on,
    and ``lines`` the lines of each."""

    documents: int = 4000
    lines: int = 400
    steps: int = 400
    rate: float = 0.1
    shrink: float = 1e-4


def line_features(segment: Segment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and its text; a text without words
    has one line of length 1 without features."""
    starts, ends, owner = lines(segment)
    blank = np.setdiff1d(np.arange(segment.texts), owner)
    size = np.maximum(ends - starts, 1)
    columns = []
    for group in GROUPS.values():
        member = np.zeros(256, dtype=np.int64)
        member[list(group)] = 1
        total = np.concatenate([[0], np.cumsum(member[segment.data])])
        columns.append((total[ends] - total[starts]) / size)
    words = words_in_ranges(segment, starts, ends)
    line_of = np.repeat(np.arange(len(starts)), words)
    hashed = segment.word_hashes() ^ (line_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(hashed, return_index=True)
    distinct = np.bincount(line_of[first], minlength=len(starts))
    columns += [distinct / np.maximum(words, 1), np.log1p(words), size / np.maximum(words, 1) / 10, np.ones(len(starts))]
    own = np.stack(columns, axis=1) if len(starts) else np.zeros((0, OWN_FEATURES))
    owner = np.concatenate([owner, blank])
    order = np.argsort(owner, kind="stable")
    own = np.concatenate([own, np.zeros((len(blank), OWN_FEATURES))])[order]
    size, owner = np.concatenate([size, np.ones(len(blank), dtype=size.dtype)])[order], owner[order]
    same = (owner[1:] == owner[:-1])[:, None]
    zero = np.zeros((1, OWN_FEATURES))
    before = np.concatenate([zero, own[:-1] * same])
    after = np.concatenate([own[1:] * same, zero])
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, owner


def marginals(scores: np.ndarray, lengths: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``scores`` holds the log-potential of a line being good against bad, chain
    after chain. Returns each line's probabilities of (bad, good) and the
    expected number of each pair of neighbouring states.
    """
    potential = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    first = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")
    tie = np.exp(ties)
    forward, backward = np.zeros_like(potential), np.ones_like(potential)
    for t, n in enumerate(active):
        at = first[:n] + t
        forward[at] = potential[at] * (forward[at - 1] @ tie if t else 1.0)
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        ahead = potential[at + 1] * backward[at + 1]
        both = forward[at][:, :, None] * tie * ahead[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at] = ahead @ tie.T
        backward[at] /= backward[at].sum(axis=1, keepdims=True)
    out = forward * backward
    return out / out.sum(axis=1, keepdims=True), pairs


@dataclass
class LineModel:
    weights: np.ndarray
    ties: np.ndarray
    scale: np.ndarray  # slope and offset from log-odds of a text's mean to log-odds of its label

    def log_odds(self, features: np.ndarray, size: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines of each text."""
        good = marginals(features @ self.weights, np.bincount(owner, minlength=texts), self.ties)[0][:, 1]
        share = np.bincount(owner, weights=good * size, minlength=texts) / np.bincount(owner, weights=size, minlength=texts)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share) - np.log1p(-share)

    def scores(self, segment: Segment) -> np.ndarray:
        """Quality of each text of a segment, from 0 to 1."""
        odds = self.log_odds(*line_features(segment), segment.texts)
        return 1 / (1 + np.exp(-(self.scale[0] * odds + self.scale[1])))


def fit_scale(odds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the log-odds, by Newton's method."""
    design, scale = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-design @ scale))
        slope = design.T @ (label - chance) - 0.1 * (scale - [1.0, 0.0])
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        scale = scale + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return scale


def train(texts: DataFrame, labels: DataFrame, setup: Training | None = None) -> LineModel:
    """Fit the field to texts (id, text) and their labels (id, label: 0 or 1).

    At most ``setup.documents`` texts are used, those with the smallest hashed
    ids. They are chosen by ids alone, so only their own text is handed on. Of a
    text with more than ``setup.lines`` lines, so many from its middle are used.
    Rows with a null label or id are left out. Without any row, all weights are
    zero and every score is one half.
    """
    setup = setup or Training()
    small_batches(texts)
    sample = labels.filter("id IS NOT NULL AND label IS NOT NULL").select("id", "label")
    sample = sample.join(texts.select("id"), "id", "left_semi")
    sample = sample.orderBy(F.xxhash64("id"), "id", "label").limit(setup.documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch.column("text")):
                features, size, owner = line_features(part)
                features = np.concatenate([features, size[:, None]], axis=1)
                edges = np.searchsorted(owner, np.arange(part.texts + 1))
                skip = np.maximum(np.diff(edges) - setup.lines, 0) // 2
                starts = edges[:-1] + skip
                packed = [features[a : min(a + setup.lines, b)].tobytes() for a, b in zip(starts, edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.texts), batch.column("label").slice(part.first, part.texts), pa.array(packed, pa.binary())],
                    ["id", "label", "features"],
                )

    chosen = texts.select("id", "text").join(F.broadcast(sample), "id").select("id", "label", "text")
    table = chosen.mapInArrow(measure, "id long, label int, features binary").toArrow().sort_by("id")
    chains = [np.frombuffer(f, dtype=np.float64).reshape(-1, FEATURES + 1) for f in table["features"].to_pylist()]
    weights, ties = np.zeros(FEATURES), np.zeros((2, 2))
    if not chains:
        return LineModel(weights, ties, np.array([1.0, 0.0]))
    features, lengths = np.concatenate(chains), np.array([len(c) for c in chains])
    features, size = features[:, :-1], features[:, -1]
    label = table["label"].to_numpy()
    truth = np.repeat(label, lengths)
    seen = np.diag([float((lengths - 1)[label == s].sum()) for s in (0, 1)])
    first, second = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, setup.steps + 1):  # Adam on the mean log-likelihood
        states, pairs = marginals(features @ weights, lengths, ties)
        slope = np.concatenate([features.T @ (truth - states[:, 1]), (seen - pairs).ravel()]) / len(features)
        slope -= setup.shrink * np.concatenate([weights, ties.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = setup.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, ties = weights + move[:FEATURES], ties + move[FEATURES:].reshape(2, 2)
    model = LineModel(weights, ties, np.array([1.0, 0.0]))
    model.scale = fit_scale(model.log_odds(features, size, np.repeat(np.arange(len(label)), lengths), len(label)), label)
    return model


def quality(text: Column, model: LineModel) -> Column:
    """Score of a text from 0 to 1; null and empty texts are one blank line."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(s) for s in segments(texts))]))

    return F.arrow_udf(run, "double")(text.cast("string"))
