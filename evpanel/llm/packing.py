"""Packing documents into training sequences with a grouping genetic algorithm.

Texts are encoded once and cut only where they exceed a sequence. The pieces
are dealt into problems of bounded size. Every problem is solved by several
islands, each with its own population of packings:

* crossover injects whole well-filled sequences of one packing into another,
  removes sequences that now repeat a piece, and packs the pieces that lost
  their place into the best-fitting gaps;
* between rounds each island's best packing migrates to the next island.

Islands are rows of a table, so Spark spreads them and migration is a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpanel.llm.encoding import piece_encoder, slices
from evpanel.llm.staging import small_batches, staged


@dataclass(frozen=True)
class PackingSetup:
    """Sequence length and size of the search."""

    capacity: int = 2048
    problem: int = 4096  # pieces packed together, on average
    islands: int = 3
    population: int = 3
    offspring: int = 4  # per island and round
    rounds: int = 2


def encode_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, folds: bool, id_col: str, text_col: str
) -> DataFrame:
    """Token ids of every document with its end id, cut into pieces of at most
    ``capacity``. ``spread`` deals pieces evenly, also those of repeated rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = piece_encoder(tokenizer_file, folds), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode(part.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                first = np.cumsum(counts) - counts
                pieces = -(-counts // capacity)
                whose = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(whose)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(counts[whose] - start, capacity)
                at = first[whose] + start
                packed = [ids[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                spread = seen + np.arange(len(whose))
                seen += len(whose)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(whose)),
                        pa.array(number.astype(np.int32)),
                        pa.array(start),
                        pa.array(length.astype(np.int64)),
                        pa.array(spread),
                        pa.array(packed, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "spread", "ids"],
                )
        encoder.known.clear()  # the worker goes on to other steps

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = rows.mapInArrow(run, "doc_id long, piece int, start long, length long, spread long, ids binary")
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


class Gaps:
    """Sequences by the room they have left; finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit r is set if a sequence has room r

    def add(self, sequence: int, room: int) -> None:
        self.rooms[room].append(sequence)
        self.open |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        fitting = self.open >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.rooms[room].pop()
        if not self.rooms[room]:
            self.open ^= 1 << room
        return sequence, room


def best_fit(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> np.ndarray:
    """Place all pieces marked -1, longest first, each in the tightest gap."""
    packing = packing.copy()
    placed = packing >= 0
    _, packing[placed] = np.unique(packing[placed], return_inverse=True)
    used = np.bincount(packing[placed], weights=lengths[placed]).astype(np.int64)
    gaps, count = Gaps(capacity), len(used)
    for sequence, total in enumerate(used.tolist()):
        gaps.add(sequence, capacity - total)
    homeless = np.flatnonzero(~placed)
    for piece in homeless[np.argsort(-lengths[homeless], kind="stable")].tolist():
        length = int(lengths[piece])
        found = gaps.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        packing[piece] = found[0]
        gaps.add(found[0], found[1] - length)
    return packing


def fitness(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of as many, those filled more unevenly."""
    used = np.bincount(packing, weights=lengths)
    return -len(used), float(np.square(used / capacity).sum())


def crossover(
    lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """Inject well-filled sequences of the father into the mother."""
    filled = np.bincount(father, weights=lengths)
    chance = np.square(filled / capacity) * 0.5
    chosen = rng.random(len(filled)) < chance
    injected = chosen[father]
    child = mother.copy()
    child[np.isin(mother, np.unique(mother[injected]))] = -1  # these sequences hold a piece twice now
    child[injected] = father[injected] + len(lengths)
    return best_fit(lengths, child, capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], setup: PackingSetup, seed: list[int]) -> list[np.ndarray]:
    """One round on one island; the best packings come first."""
    rng = np.random.default_rng(seed)
    nothing = np.full(len(lengths), -1, dtype=np.int64)
    while len(population) < setup.population:
        start = nothing.copy()
        if population:  # further founders keep some pieces together at random
            start = np.where(rng.random(len(lengths)) < 0.5, population[0], -1)
        population = [*population, best_fit(lengths, start, setup.capacity)]
    least = -(-int(lengths.sum()) // setup.capacity)
    for _ in range(setup.offspring):
        if -fitness(lengths, population[0], setup.capacity)[0] <= least:
            break  # no packing can have fewer sequences
        mother, father = rng.choice(len(population), 2, replace=False)
        population.append(crossover(lengths, population[mother], population[father], setup.capacity, rng))
        population.sort(key=lambda p: fitness(lengths, p, setup.capacity), reverse=True)
        population = population[: setup.population]
    return sorted(population, key=lambda p: fitness(lengths, p, setup.capacity), reverse=True)


_ISLANDS = "problem long, island int, rows array<long>, lengths array<int>, population array<array<int>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    setup: PackingSetup | None = None,
    folds: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    ids before it), length, ids (little-endian unsigned 32-bit), ids_crc32,
    sequence_id and offset (place in the sequence, without gaps). Null texts
    count as empty and consist of the end id. Repeated rows are packed each. An
    empty table gives an empty result. ``folds`` is PieceEncoder's.
    """
    setup = setup or PackingSetup()
    small_batches(docs)
    pieces = encode_pieces(docs, tokenizer_file, end_id, setup.capacity, folds, id_col, text_col)
    # the row number names a piece from here on; it is fixed by being written
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == setup.capacity
    small = pieces.filter(~full).select("row", F.col("length").cast("int").alias("length"))
    problems = max(1, -(-small.count() // setup.problem))
    islands = (
        small.groupBy(F.pmod(F.xxhash64("row"), F.lit(problems)).alias("problem"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "row")), asc=False).alias("pieces"))
        .select(
            "problem",
            F.explode(F.sequence(F.lit(0), F.lit(setup.islands - 1))).alias("island"),
            F.col("pieces.row").alias("rows"),
            F.col("pieces.length").alias("lengths"),
            F.array().cast("array<array<int>>").alias("population"),
        )
    )

    def round_of(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    one = batch.slice(row, 1)
                    lengths = one.column("lengths")[0].values.to_numpy().astype(np.int64)
                    population = [p.values.to_numpy().astype(np.int64) for p in one.column("population")[0]]
                    seed = [number, one.column("problem")[0].as_py(), one.column("island")[0].as_py()]
                    found = evolve(lengths, population, setup, seed)
                    packed = pa.array([[p.astype(np.int32) for p in found]], pa.list_(pa.list_(pa.int32())))
                    yield one.set_column(one.schema.get_field_index("population"), "population", packed)

        return run

    for number in range(setup.rounds):
        islands = staged(islands.repartition("problem", "island").mapInArrow(round_of(number), _ISLANDS), "islands")
        if number + 1 < setup.rounds:
            elites = islands.select(
                "problem", F.pmod(F.col("island") + 1, F.lit(setup.islands)).alias("island"), F.col("population")[0].alias("elite")
            )
            islands = islands.join(elites, ["problem", "island"]).select(
                "problem", "island", "rows", "lengths", F.concat("population", F.array("elite")).alias("population")
            )
    best = F.col("population")[0]
    winners = islands.withColumn("count", F.array_max(best)).groupBy("problem").agg(
        F.min(F.struct("count", "island")).alias("best")
    )
    winners = islands.join(winners.select("problem", "best.island"), ["problem", "island"])
    placed = winners.select("problem", F.explode(F.arrays_zip("rows", "lengths", best.alias("sequence"))).alias("p"))
    placed = placed.select("problem", "p.*")
    return _number(pieces, placed, problems, full)


def _number(pieces: DataFrame, placed: DataFrame, problems: int, full: Column) -> DataFrame:
    """Join placements to pieces; full pieces are sequences of their own."""
    before = F.sum("lengths").over(Window.partitionBy("problem", "sequence").orderBy("rows")) - F.col("lengths")
    shared = placed.select(
        F.col("rows").alias("row"),
        (F.col("sequence") * F.lit(2 * problems) + 2 * F.col("problem")).cast("long").alias("sequence_id"),
        before.cast("long").alias("offset"),
    )
    columns = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"]
    alone = pieces.filter(full).withColumns({"sequence_id": 2 * F.col("row") + 1, "offset": F.lit(0).cast("long")})
    return pieces.filter(~full).join(shared, "row").select(*columns).union(alone.select(*columns))
