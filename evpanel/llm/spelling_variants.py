"""Spelling variants of words, each tied to the common form it comes from.

Two words are near if one code point was inserted, deleted or replaced. Half of
the shorter word then stands unchanged at the start or at the end of both, so
words are gathered by such halves. Within a gathering, a trie holds the words by
how many letters they have of each of several groups, one group a level. A search
goes down the trie with one letter too many and one too few to spend, and compares
only the words of the leaves that it reaches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import staged

LEVELS = 12  # letter groups: a code point belongs to the group of its number modulo this
GATHERED = 5_000  # words that are gathered by a half alone
WORDS_PER_TASK = 50_000


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class LetterTrie:
    """Words by the number of letters they have of each group."""

    def __init__(self) -> None:
        self.root: dict = {}

    @staticmethod
    def counts(word: str) -> list[int]:
        out = [0] * LEVELS
        for letter in word:
            out[ord(letter) % LEVELS] += 1
        return out

    def add(self, word: str, counts: Sequence[int]) -> None:
        node = self.root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(word)

    def near(self, word: str, counts: Sequence[int]) -> Iterator[str]:
        """Words in the trie that are one edit away."""
        ahead = [(self.root, 0, 1, 1)]  # node, level, letters it may have more and fewer
        while ahead:
            node, level, more, fewer = ahead.pop()
            if level == LEVELS:
                yield from (other for other in node if one_edit(word, other))
                continue
            count = counts[level]
            if count in node:
                ahead.append((node[count], level + 1, more, fewer))
            if more and count + 1 in node:
                ahead.append((node[count + 1], level + 1, 0, fewer))
            if fewer and count - 1 in node:
                ahead.append((node[count - 1], level + 1, more, 0))


def near_pairs(words: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Every pair of near words once."""
    trie = LetterTrie()
    for word in words:
        counts = trie.counts(word)
        for other in trie.near(word, counts):
            yield word, other
        trie.add(word, counts)


def _by_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part large gatherings by the letters of their words, all or all but one:
    near words agree in one of these."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            letters = Counter(row["word"])
            for less in ("", *letters):
                left = letters - Counter(less)
                out.append((row["half"] + "|" + "".join(f"{c}{n}" for c, n in sorted(left.items())), row["word"]))
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.string()) for k in (0, 1)], ["half", "word"])


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs (a, b) of near words of a table of distinct words, each once."""
    size = F.char_length("word")

    def halves(shorter):
        k = F.floor(shorter / 2).cast("int")
        name = F.concat(shorter.cast("string"), F.lit("<"), F.substring("word", F.lit(1), k))
        return name, F.concat(shorter.cast("string"), F.lit(">"), F.substring("word", size - k + 1, k))

    # a word is the shorter of a pair, or as long, or the longer one
    names = F.array(*halves(size), *(F.when(size > min_length, half) for half in halves(size - 1)))
    gathered = words.select(F.explode(names).alias("half"), "word").filter("half IS NOT NULL")
    sizes = gathered.groupBy("half").count().filter("count > 1")
    gathered = staged(gathered.join(sizes, "half"), "word-halves")
    large = gathered.filter(F.col("count") > GATHERED).select("half", "word").mapInArrow(_by_letters, "half string, word string")
    groups = gathered.filter(F.col("count") <= GATHERED).select("half", "word").union(large)
    # a search takes long for its few bytes, so the number of tasks follows the rows
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, gathered.count() // WORDS_PER_TASK)
    groups = groups.repartition(tasks, "half").groupBy("half").agg(F.collect_list("word").alias("words"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [sorted(pair) for words in batch.column("words").to_pylist() for pair in near_pairs(words)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["a", "b"])

    return groups.filter(F.size("words") > 1).select("words").mapInArrow(search, "a string, b string").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that is reached from each word with a form.

    Every round doubles the steps taken; a form is several times as frequent as
    its word, so few rounds reach the end.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(links.join(further, "root", "left"), "word-forms")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Frequent words and the form each is a variant of.

    ``words`` has one row per occurrence, in the column word. Words with at least
    ``min_length`` code points and ``min_count`` occurrences take part; null and
    shorter ones don't. Returns word, n (occurrences), n_near (near words), form
    (the most frequent near word, ties by code points, if it occurs at least
    ``times`` as often; else null), form_n and root (the last form that is
    reached, or the word itself). Without words, the result is empty.
    """
    counted = words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = staged(counted.filter(F.col("n") >= min_count), "word-counts")
    pairs = near_words(counted.select("word"), min_length)
    pairs = staged(pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")), "near-words")
    others = pairs.select(F.col("p.a").alias("word"), F.col("p.b").alias("near")).join(
        counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"
    )
    best = others.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    is_form = F.col("near_n") >= times * F.col("n")
    judged = staged(
        counted.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
        ),
        "word-neighbours",
    )
    roots = follow_forms(judged.filter("form IS NOT NULL"))
    joined = judged.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
