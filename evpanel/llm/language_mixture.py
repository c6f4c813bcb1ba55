"""Languages of a document as a mixture, from letter n-gram likelihoods.

Each known language has a distribution over hashed byte trigrams, counted over
all labelled documents. A document is taken as a mixture of languages whose
proportions expectation-maximisation estimates. The language set grows one
language at a time for as long as the likelihood gains more than a penalty for
the added proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import small_batches
from evpanel.llm.textarrays import Segment, segments

GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
ROUNDS = 12
#: Weight of the penalty log(n) / 2 of an added language; trigrams overlap, so
#: each byte is evidence three times.
PENALTY = 3.0
UNKNOWN = "und"


def _grams(segment: Segment) -> np.ndarray:
    """Bucket of the trigram that starts at each byte but the last two."""
    data = segment.data.astype(np.uint32)
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


@dataclass
class LanguageModel:
    """Trigram likelihoods of each language: languages x GRAMS numbers, and each
    language's part of all trigrams seen."""

    languages: list[str]
    likelihood: np.ndarray
    prior: np.ndarray

    def __post_init__(self) -> None:
        # A language's own texts have its mean log-likelihood, texts of a language
        # that nobody labelled the mean over all buckets. Halfway lies the border.
        log = np.log(self.likelihood)
        self.border = ((self.likelihood * log).sum(axis=1) + log.mean(axis=1)) / 2

    def fits(self, grams: np.ndarray, shares: np.ndarray) -> bool:
        """Whether a text is as likely as one in its languages should be."""
        return not len(grams) or float(np.log(shares @ self.likelihood[:, grams]).mean()) >= shares @ self.border

    def mixture(self, grams: np.ndarray) -> np.ndarray:
        """Language proportions of a text with these trigram buckets; without any,
        those of the training texts."""
        if not len(grams):
            return self.prior
        shares = np.zeros(len(self.languages))
        counts = np.bincount(grams, minlength=GRAMS)
        seen = np.flatnonzero(counts)
        counts = counts[seen].astype(np.float64)
        each = self.likelihood[:, seen]
        alone = np.log(each) @ counts
        best = int(np.argmax(alone))
        shares[best] = 1.0
        if len(self.languages) == 1 or not len(seen):
            return shares
        value = alone[best]
        penalty = PENALTY * np.log(counts.sum()) / 2
        order = np.argsort(-self._fit(each, counts)[0], kind="stable")
        chosen = [best]
        for language in order[order != best]:
            chosen.append(int(language))
            part, gained = self._fit(each[chosen], counts)
            if gained - value <= penalty:
                break
            value, shares[chosen] = gained, part
        return shares

    @staticmethod
    def _fit(each: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and their log-likelihood."""
        part = np.full(len(each), 1 / len(each))
        total = counts.sum()
        for _ in range(ROUNDS):
            part = part * (each @ (counts / (part @ each))) / total
        return part, float(counts @ np.log(part @ each))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams of all documents with a language label.

    The model has one row of GRAMS numbers for each label, however many
    documents there are. Null labels and null texts teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("lang").to_pylist()
            for part in segments(batch.column("text"), lower=True):
                grams = _grams(part) if len(part.data) > 2 else np.zeros(0, np.uint32)
                for n in range(part.texts):
                    own = grams[part.bounds[n] : max(part.bounds[n + 1] - 2, part.bounds[n])]
                    label = labels[part.first + n]
                    if label not in totals:
                        totals[label] = np.zeros(GRAMS, dtype=np.int64)
                    totals[label] += np.bincount(own, minlength=GRAMS)
        for label, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                ["lang", "gram", "n"],
            )

    small_batches(docs)
    rows = docs.select(docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    totals = np.zeros((len(languages), GRAMS))
    at = np.searchsorted(languages, table["lang"].to_pylist()) if languages else []
    totals[at, table["gram"].to_numpy()] = table["n"].to_numpy()
    prior = totals.sum(axis=1) / max(totals.sum(), 1)
    return LanguageModel(languages, (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True), prior)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of lang (largest share of the mixture), score (that share), shares
    (of every language of the model, in its order) and known (false if the text is
    far less likely than texts in these languages are).

    A text that is null or has no letter, and every text if the model knows no
    language, is ``und`` with score 0 and not known.
    """

    @F.arrow_udf("lang string, score double, shares array<double>, known boolean")
    def run(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        langs, scores, shares, known = [], [], [], []
        for part in segments(texts, lower=True):
            grams = _grams(part) if len(part.data) > 2 else np.zeros(0, np.uint32)
            for n in range(part.texts):
                if not lettered[part.first + n] or not model.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    shares.append([0.0] * len(model.languages))
                    known.append(False)
                    continue
                text_grams = grams[part.bounds[n] : max(part.bounds[n + 1] - 2, part.bounds[n])]
                own = model.mixture(text_grams)
                best = int(np.argmax(own))
                langs.append(model.languages[best])
                scores.append(float(min(own[best], 1.0)))
                shares.append(own.tolist())
                known.append(model.fits(text_grams, own))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.list_(pa.float64())), pa.array(known, pa.bool_())],
            ["lang", "score", "shares", "known"],
        )

    return run(text.cast("string"))
