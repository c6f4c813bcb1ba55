"""Prefix tree of conversations: which begin alike, and what sharing them saves.

Every turn becomes an id of 16 bytes: the length of its text, big-endian, and a
digest of role and text. A conversation's key is the ids of its turns in order.
Equal keys are one entry, however many conversations have it.

The sorted keys are cut into shards of neighbours. Each shard builds an adaptive
radix tree over the bytes of its keys: a node keeps the whole stretch of bytes
up to its next branching, and its table of children grows with their number.
Only byte depths at which a turn ends give rows.

All that lies below a node stands in one shard, unless the node is on the way to
the shard's first or last key. Those few nodes are counted first, for all shards
together, and their rows are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import staged

ID_BYTES = 16
LENGTH_BYTES = 4
SHARD_TURNS = 1 << 17
ID_CHUNK_BITS = 12  # conversation ids are joined to text 4,096 at a time, at most
NOBODY = hashlib.sha256().hexdigest()

#: Children that a node's small and middle tables hold.
SMALL, MIDDLE = 16, 48


class Node:
    """A node of an adaptive radix tree and the bytes that lead to it.

    Few children are found by searching the list of their first bytes, more by an
    index of 256 places, and most have a place of their own.
    """

    __slots__ = ("children", "end", "index", "label")

    def __init__(self, label: bytes, end: int | None = None):
        self.label, self.end = label, end  # end: the entry whose key ends here
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def _place(self, byte: int) -> int:
        if self.index is None:
            return byte
        return self.index.find(byte) if len(self.index) <= SMALL else self.index[byte] - 1

    def child(self, byte: int) -> Node | None:
        at = self._place(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        at = self._place(byte)
        if at >= 0:
            self.children[at] = node
            return
        if len(self.children) == SMALL:
            places = bytearray(256)
            for n, known in enumerate(self.index, start=1):
                places[known] = n
            self.index = places
        elif len(self.children) == MIDDLE:
            self.children = [self.children[n - 1] if n else None for n in self.index]
            self.index = None
            self.children[byte] = node
            return
        if len(self.index) <= SMALL:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.children) + 1
        self.children.append(node)


def shared_bytes(label: bytes, key: bytes, at: int = 0) -> int:
    """How many first bytes of ``label`` stand in ``key`` from ``at`` on."""
    if key.startswith(label, at):
        return len(label)
    low, high = 0, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if key.startswith(label[:middle], at) else (low, middle)
    return low


def radix_tree(keys: Sequence[bytes]) -> Node:
    """The tree of all keys; each is named by its place in the sequence."""
    root = Node(b"")
    for entry, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                below = Node(key[at:])
                node.put(key[at], below)
            same = shared_bytes(below.label, key, at)
            if same < len(below.label):
                upper = Node(below.label[:same])
                below.label = below.label[same:]
                upper.put(below.label[0], below)
                node.put(key[at], upper)
                below = upper
            node, at = below, at + same
        node.end = entry
    return root


def prefix_names(key: bytes) -> list[bytes]:
    """A digest for every number of first turns of a key, from none to all."""
    state = hashlib.md5()
    names = [state.digest()]
    for at in range(0, len(key), ID_BYTES):
        state.update(key[at : at + ID_BYTES])
        names.append(state.digest())
    return names


EDGE_SCHEMA = "shard int, prefix binary, n long, least long, n_ends long"


def _edge_counts(table: pa.Table) -> pa.Table:
    """Counts of the nodes on the way to a shard's first and last key."""
    rows = table.select(["key", "n", "least"]).to_pylist()
    first, last = min(r["key"] for r in rows), max(r["key"] for r in rows)
    out: dict[bytes, list] = {}
    for path in dict.fromkeys((first, last)):
        names = prefix_names(path)
        own = [[0, None, 0] for _ in names]
        for row in rows:
            depth = shared_bytes(path, row["key"]) // ID_BYTES
            count = own[depth]
            count[0] += row["n"]
            count[1] = row["least"] if count[1] is None else min(count[1], row["least"])
            count[2] += row["n"] * (len(row["key"]) == depth * ID_BYTES)
        total, least = 0, None
        for name, (n, lowest, ends) in zip(reversed(names), reversed(own), strict=True):
            total += n
            least = min(x for x in (least, lowest) if x is not None)
            out[name] = [total, least, ends]
    shard = table["shard"][0].as_py()
    return pa.table(
        {
            "shard": pa.array([shard] * len(out), pa.int32()),
            "prefix": pa.array(out, pa.binary()),
            **{name: pa.array([v[k] for v in out.values()], pa.int64()) for k, name in enumerate(("n", "least", "n_ends"))},
        }
    )


NODE_SCHEMA = (
    "prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, ends_sha256 string"
)


def _shard_rows(table: pa.Table, edges: pa.Table) -> pa.Table:
    """Rows of all nodes of a shard; those shared with other shards carry the
    name of their prefix and hold this shard's part of the sums."""
    rows = table.select(["key", "n", "least", "ends_sha256"]).to_pylist()
    keys = [r["key"] for r in rows]
    shard = table["shard"][0].as_py()
    shared = {e["prefix"]: e for e in edges.to_pylist()}
    paths = {n: prefix_names(keys[n]) for n in (keys.index(min(keys)), keys.index(max(keys)))}
    order = [(radix_tree(keys), 0, -1)]
    for at, (node, start, _) in enumerate(order):  # grows while it is read: parents come before their children
        order += [(child, start + len(node.label), at) for child in node.children if child is not None]

    # from the leaves up: members, smallest id, nodes right below, leaves, savings, an entry, its path if shared
    below = [[0, None, 0, 0, 0, None, None] for _ in order]
    found: list[list[list]] = [[] for _ in order]
    for at in range(len(order) - 1, -1, -1):
        (node, start, parent), mine = order[at], below[at]
        end = start + len(node.label)
        if node.end is not None:
            row = rows[node.end]
            mine[0] += row["n"]
            mine[1] = row["least"] if mine[1] is None else min(mine[1], row["least"])
            mine[5] = node.end
            mine[6] = paths.get(node.end, mine[6])
        n, least, _, _, _, entry, path = mine
        for depth in range(end // ID_BYTES, start // ID_BYTES, -1) if end else (0,):
            counted, leaf = True, mine[2] == 0
            if path:
                edge = shared[path[depth]]
                n, least, counted, leaf = edge["n"], edge["least"], edge["home"] == shard, edge["n"] == edge["n_ends"]
            place = (depth - 1) * ID_BYTES
            size = int.from_bytes(keys[entry][place : place + LENGTH_BYTES], "big") if depth else 0
            children, mine[2] = mine[2], int(counted)
            if counted:
                mine[3] += leaf
                mine[4] += (n - 1) * size
            ends = rows[node.end]["ends_sha256"] if node.end is not None and depth * ID_BYTES == end else None
            found[at].append([path[depth] if path else None, least, depth, None, n, children, mine[3], mine[4], ends])
        if parent >= 0:
            up = below[parent]
            up[0] += mine[0]
            up[1] = mine[1] if up[1] is None else min(up[1], mine[1])
            up[2:5] = (a + b for a, b in zip(up[2:5], mine[2:5], strict=True))
            up[5], up[6] = entry, up[6] or path

    above: list[int | None] = []  # smallest member of the last turn's node at or above each tree node
    for (_, _, parent), own in zip(order, found, strict=True):
        upper = above[parent] if parent >= 0 else None
        for row in reversed(own):
            row[3], upper = upper, row[1]
        above.append(upper)
    columns = list(zip(*(row for own in found for row in own), strict=True))
    kinds = [pa.binary(), *[pa.int64()] * 7, pa.string()]
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(names, columns, kinds, strict=True)})


def _entries(conversations: DataFrame) -> DataFrame:
    """One row per distinct key: how many conversations have it, the smallest of
    their ids, and the digest of all of them in ascending order."""
    chunk = F.shiftright("conv_id", ID_CHUNK_BITS).alias("chunk")
    chunks = conversations.groupBy("key", chunk).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("least"),
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entry(key: bytes, n: int, least: int, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"key": pa.array([key], pa.binary()), "n": [n], "least": [least], "ends_sha256": [state.hexdigest()]}
            )

        key = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] == key:
                    state.update(b"," + row["ids"].encode())
                    n += row["n"]
                    continue
                if key is not None:
                    yield entry(key, n, least, state)
                key, n, least, state = row["key"], row["n"], row["least"], hashlib.sha256(row["ids"].encode())
        if key is not None:
            yield entry(key, n, least, state)

    in_order = chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids", "n", "least")
    return in_order.mapInArrow(fold, "key binary, n long, least long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; further columns don't matter.
    Turns are ordered by their number, null first, then by role and the text's
    digest. A null role or text counts as empty. Rows without a conversation id
    take no part. ``conversations`` (conv_id) may name conversations without any
    turn. Without rows, the result is empty.

    A node is named by conv_id, the smallest conversation that begins with its
    turns, and depth, their number: its text is that conversation's turn at this
    depth. parent_conv_id names the node above it, which is null for the root.
    n_convs counts the conversations that begin so, n_children the nodes right
    below, n_leaves the childless nodes at or below it. saved_bytes is the text
    that need not be read again if every node at or below is processed once.
    ends_sha256 is the digest of the comma-separated ids of the conversations
    that end here.

    A conversation's key has 16 bytes a turn and must fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0")
    digest = F.substring(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * (ID_BYTES - LENGTH_BYTES))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.concat(size, digest).alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    ids = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["id"])
    keyed = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))
    entries = staged(_entries(staged(keyed, "conversation-keys")), "conversation-entries")

    total = entries.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    tasks = turns.sparkSession.sparkContext.defaultParallelism
    shards = max(tasks, -(-total // (ID_BYTES * SHARD_TURNS)))
    dealt = staged(entries.repartitionByRange(shards, "key").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    edges = staged(dealt.groupBy("shard").applyInArrow(_edge_counts, EDGE_SCHEMA), "shard-edges")
    merged = edges.groupBy("prefix").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.sum("n_ends").alias("n_ends"), F.min("shard").alias("home")
    )
    shared = edges.select("shard", "prefix").join(merged, "prefix")
    found = dealt.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(_shard_rows, NODE_SCHEMA)
    found = staged(found, "conversation-nodes")
    parts = found.filter("prefix IS NOT NULL").groupBy("prefix", "conv_id", "depth", "parent_conv_id", "n_convs")
    sums = parts.agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")], F.max("ends_sha256").alias("ends_sha256"))
    nodes = found.filter("prefix IS NULL").unionByName(sums).drop("prefix")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY)))
