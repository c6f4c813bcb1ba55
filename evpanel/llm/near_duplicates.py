"""Near-duplicate documents: MinHash bands, sequential Bayesian checks, exact links.

1. Every text becomes a set of word shingles. Equal sets form one class at
   once, so copies cost one row each.
2. Each class has a signature of minimum hashes. Classes that agree on a whole
   band of it are candidates for each other; candidates that are connected make
   up a family. Only links to a band's smallest member are written for this.
3. A family is dealt into blocks of bounded size. First every block meets the
   family's head, which near copies of one text mostly link to. Only members that
   don't are compared with all others, block by block.
4. Where blocks meet, signatures are compared a batch at a time. After each batch,
   pairs drop out whose similarity is below the threshold with all but ``miss`` of
   the posterior probability. Survivors are verified on their full shingle sets.
   Only spanning links are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.llm.components import connected_components
from evpanel.llm.staging import small_batches, staged
from evpanel.llm.textarrays import mix, segments, shingles

BLOCK = 128  # classes in a block, on average
COLUMNS_AT_ONCE = 8192


@dataclass(frozen=True)
class Similarity:
    """What counts as a near-duplicate and how candidates are searched.

    Texts are linked if ``100 * |A and B| >= percent * |A or B|`` for their sets
    of ``words``-word shingles. With ``bands`` of ``rows`` hashes, a pair at 80
    per cent shares no band in one case of 440, at 85 per cent in one of 13,000.
    """

    words: int = 5
    percent: int = 80
    bands: int = 20
    rows: int = 6
    batch: int = 24  # hashes compared between two looks at the posterior
    miss: float = 1e-5  # chance to drop a pair that belongs together, per look

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def least_matches(self) -> list[tuple[int, int]]:
        """(hashes compared, matches needed to stay) after each batch.

        With a uniform prior, the similarity after m matches of n has a beta
        posterior. The bound is the smallest m that leaves at least ``miss`` of
        it above the threshold.
        """
        grid = (np.arange(20_000) + 0.5) / 20_000
        above = grid >= self.percent / 100
        out = []
        for n in range(self.batch, self.hashes + 1, self.batch):
            for m in range(n + 1):
                log = m * np.log(grid) + (n - m) * np.log1p(-grid)
                weight = np.exp(log - log.max())
                if weight[above].sum() >= self.miss * weight.sum():
                    break
            out.append((n, m))
        return out


def _signatures(owner: np.ndarray, values: np.ndarray, texts: int, hashes: int) -> np.ndarray:
    """Minimum of each hash function over each text's shingles (texts x hashes)."""
    out = np.zeros((texts, hashes), dtype=np.uint32)
    filled = np.unique(owner)
    first = np.searchsorted(owner, filled)
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64))
    for k in range(hashes if len(filled) else 0):
        hashed = ((values ^ seeds[k]) * (seeds[hashes + k] | np.uint64(1))) >> np.uint64(32)
        out[filled, k] = np.minimum.reduceat(hashed, first)
    return out


def sketch_texts(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per row of (doc_id, text_hash, text): set size, two hashes of the set,
    signature and band keys (both null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch.column("text"), lower=True):
                owner, values = shingles(part, rule.words)
                sizes = np.bincount(owner, minlength=part.texts)
                signature = _signatures(owner, values, part.texts, rule.hashes)
                edges = np.searchsorted(owner, np.arange(part.texts + 1))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (values, mix(values))]
                keys = np.zeros((part.texts, rule.bands), dtype=np.uint64)
                for k in range(rule.rows):
                    keys = mix(keys * np.uint64(31) + signature[:, k :: rule.rows][:, : rule.bands])
                keys = mix(keys + np.arange(rule.bands, dtype=np.uint64)).astype(np.int64)
                empty = sizes == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(part.first, part.texts) for c in ("doc_id", "text_hash")),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array((s[edges[1:]] - s[edges[:-1]]).astype(np.int64)) for s in sums),
                        pa.array([None if e else s.astype("<u2").tobytes() for e, s in zip(empty, signature, strict=True)], pa.binary()),
                        pa.array([None if e else k for e, k in zip(empty, keys, strict=True)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return docs.mapInArrow(
        run,
        "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>",
    )


def _shingle_sets(members: DataFrame, rule: Similarity) -> DataFrame:
    """(row, family, signature, shingles): the sorted 64-bit shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch.column("text"), lower=True):
                owner, values = shingles(part, rule.words)
                edges = np.searchsorted(owner, np.arange(part.texts + 1))
                sets = [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, part.texts) for c in ("row", "family", "signature")), pa.array(sets, pa.binary())],
                    ["row", "family", "signature", "shingles"],
                )

    return members.select("row", "family", "signature", "text").mapInArrow(
        run, "row long, family long, signature binary, shingles binary"
    )


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of two lists, by matrix products over the
    shingles that stand on both sides."""
    sides = [np.concatenate(x) for x in (left, right)]
    shared = np.intersect1d(np.unique(sides[0]), np.unique(sides[1]), assume_unique=True)
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    places = []
    for sets, values in zip((left, right), sides, strict=True):
        at = np.searchsorted(shared, values)
        hit = (at < len(shared)) & (shared[np.minimum(at, len(shared) - 1)] == values) if len(shared) else np.zeros(len(at), bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((at[hit][order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit][order]))
    for start in range(0, len(shared), COLUMNS_AT_ONCE):
        parts = []
        for (at, whose), sets in zip(places, (left, right), strict=True):
            a, b = np.searchsorted(at, [start, start + COLUMNS_AT_ONCE])
            one = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
            one[whose[a:b], at[a:b] - start] = 1
            parts.append(one)
        out += parts[0] @ parts[1].T
    return out


def link_blocks(left: list[dict], right: list[dict], rule: Similarity, bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spanning links between the members of two blocks (or within one)."""
    same = left is right
    a, b = (np.array([np.frombuffer(m["signature"], dtype="<u2") for m in side]) for side in (left, right))
    rows, cols = np.nonzero(np.triu(np.ones((len(a), len(b)), dtype=bool), 1) if same else np.ones((len(a), len(b)), dtype=bool))
    matches, done = np.zeros(len(rows), dtype=np.int64), 0
    for n, needed in bounds:
        matches += (a[rows, done:n] == b[cols, done:n]).sum(axis=1)
        keep = matches >= needed
        rows, cols, matches, done = rows[keep], cols[keep], matches[keep], n
        if not len(rows):
            return []
    lefts, rights = np.unique(rows), np.unique(cols)
    sets = [[np.frombuffer(side[i]["shingles"], dtype=np.uint64) for i in own] for side, own in ((left, lefts), (right, rights))]
    shared = _intersections(*sets)[np.searchsorted(lefts, rows), np.searchsorted(rights, cols)].astype(np.int64)
    sizes = [np.array([len(s) for s in x]) for x in sets]
    union = sizes[0][np.searchsorted(lefts, rows)] + sizes[1][np.searchsorted(rights, cols)] - shared
    linked = 100 * shared >= rule.percent * union

    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in zip(rows[linked].tolist(), cols[linked].tolist(), strict=True):
        x, y = left[i]["row"], right[j]["row"]
        if find(x) != find(y):
            root[find(x)] = find(y)
            out.append((x, y))
    return out


def _verified(units: DataFrame, rule: Similarity) -> DataFrame:
    """Links (a, b) between the two sides of every unit, or within its only one."""
    bounds = rule.least_matches()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = batch.column("sides")[row].as_py()
                links = link_blocks(sides[0], sides[-1], rule, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
                )

    return units.select("sides").mapInArrow(verify, "a long, b long")


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK).cast("int")


def _family_links(sets: DataFrame, rule: Similarity) -> DataFrame:
    """Links that connect all members of each family that are linked at all.

    Blocks are grouped by one value made of family and number: rows that a join
    left together by family are dealt anew for it.
    """
    member = F.struct("row", "signature", "shingles")
    dealt = F.pmod(F.xxhash64("row"), "blocks").cast("int")

    # every block meets the family's head
    sizes = sets.groupBy("family").agg(_blocks(F.count("*")).alias("blocks"))
    is_head = F.col("row") == F.col("family")
    others = sets.filter(~is_head).join(sizes, "family").groupBy(F.struct("family", dealt.alias("block")).alias("unit"))
    heads = sets.filter(is_head).join(sizes, "family").select(
        "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.array(member).alias("head")
    )
    heads = heads.select(F.struct("family", "block").alias("unit"), "head")
    sides = F.array("head", "members").alias("sides")
    stars = others.agg(F.collect_list(member).alias("members")).join(heads, "unit").select(sides)
    stars = staged(_verified(stars, rule), "head-links")

    # the others meet each other and all that are linked to the head
    linked = stars.select(F.explode(F.array("a", "b")).alias("row")).distinct().withColumn("linked", F.lit(True))
    split = sets.join(linked, "row", "left").withColumn("linked", F.coalesce("linked", F.col("row") == F.col("family")))
    counts = split.groupBy("family").agg(
        _blocks(F.count(F.when(~F.col("linked"), 1))).alias("loose"), _blocks(F.count(F.when(F.col("linked"), 1))).alias("tied")
    )
    split = split.join(counts.filter("loose > 0"), "family")
    split = split.withColumn("blocks", F.when(F.col("linked"), F.col("tied")).otherwise(F.col("loose")))
    block = dealt + F.when(F.col("linked"), F.col("loose")).otherwise(0)
    unit = F.struct("family", "loose", "tied", block.alias("block")).alias("unit")
    packed = split.groupBy(unit).agg(F.collect_list(member).alias("members")).select("unit.*", "members")
    # loose blocks come first and meet every block; the others meet only those
    last = F.when(F.col("block") < F.col("loose"), F.col("loose") + F.col("tied")).otherwise(F.col("loose")) - 1
    units = packed.select("family", "block", "members", F.explode(F.sequence(F.lit(0), last)).alias("other"))
    units = units.groupBy("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    rest = units.agg(F.collect_list("members").alias("sides"))
    return stars.union(_verified(rest, rule))


def near_duplicates(
    docs: DataFrame, rule: Similarity | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns one row per distinct id: doc_id, n_shingles, component_id (smallest
    id reachable) and kept (whether that is the document itself). Null and
    empty texts and texts without words have no shingles and no links. Rows
    that repeat an id count as one document, which links what any of its texts
    links; n_shingles is that of its largest text. Rows without an id take no
    part. An empty table gives an empty result.
    """
    groups = document_groups(docs.filter(docs[id_col].isNotNull()), rule, id_col, text_col)
    own = F.max("n_shingles").alias("n_shingles"), F.min("group").alias("group"), F.max("group").alias("other")
    ids = staged(groups.groupBy("doc_id").agg(*own), "document-groups")
    # an id whose texts belong to different groups ties these together
    ties = groups.select("doc_id", F.col("group").alias("a")).join(ids.filter("group < other").select("doc_id", F.col("group").alias("b")), "doc_id")
    tied = connected_components(ties.select("a", "b")).select(F.col("node").alias("group"), "component")
    merged = ids.join(tied, "group", "left").withColumn("group", F.coalesce("component", "group"))
    first = merged.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    # The inverted key parts the join from the aggregation, so that a large group can be split.
    first = first.select(F.bitwise_not("group").alias("key"), "component_id")
    return merged.withColumn("key", F.bitwise_not("group")).join(first, "key").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def document_groups(
    docs: DataFrame, rule: Similarity | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every row: doc_id, text_hash (of the row's text), n_shingles,
    row (a number of its own) and group, one of its members' row numbers.

    Rows are told apart by these numbers, so repeated ids don't matter here.
    """
    rule = rule or Similarity()
    small_batches(docs)
    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # the row number is fixed by being written
    sketches = staged(sketch_texts(rows, rule).withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = sketches.filter("n_shingles > 0")
    equal = ["n_shingles", "set_a", "set_b"]
    classes = staged(filled.groupBy(*equal).agg(F.min("row").alias("leader")), "classes")
    leaders = filled.join(classes.select(F.col("leader").alias("row")), "row", "left_semi")

    banded = leaders.select("row", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("row").alias("a"), F.count("*").alias("n")).filter("n > 1")
    near = banded.join(heads, "band").select("a", F.col("row").alias("b"))
    families = connected_components(near).select(F.col("node").alias("row"), F.col("component").alias("family"))
    members = families.join(leaders.select("row", "doc_id", "text_hash", "signature"), "row")
    same = rows["doc_id"].eqNullSafe(members["doc_id"]) & (rows["text_hash"] == members["text_hash"])
    texts = rows.join(members, same).select("row", "family", "signature", "text").dropDuplicates(["row"])
    links = _family_links(staged(_shingle_sets(texts, rule), "shingle-sets"), rule)
    found = connected_components(links).select(F.col("node").alias("leader"), "component")
    joined = sketches.join(classes, equal, "left").join(found, "leader", "left")
    return joined.select("doc_id", "text_hash", "n_shingles", "row", F.coalesce("component", "leader", "row").alias("group"))
