"""Token files whose ids can be read one by one without decoding a block.

Ids are stored as directly addressable codes: an id is cut into 8-bit chunks,
lowest first. Level k holds the k-th chunk of every id that has one, a
continuation bitmap that says which of them go on, and a rank directory with
the number of continuing ids before every 512th. The chunk of an id on the
next level stands at its rank among the continuing ones, so any id is found in
as many steps as it has chunks.

A file is a Parquet file of blocks; a block holds consecutive documents in
ascending id order. Spark writes and reads the files on any storage. They are not
compressed, so a single id needs a few bytes of its block and no unpacking.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpanel.llm.encoding import piece_encoder, slices
from evpanel.llm.staging import small_batches

LEVELS = 4
RANK_EVERY = 512
BLOCK_TOKENS = 1 << 16
ROW_GROUP_BYTES = 4 << 20  # what a reader of a single id has to look through at most
DOCUMENTS_PER_FILE = 20_000

BLOCK_SCHEMA = (
    "file int, block int, n_tokens long, doc_ids array<long>, ends array<long>, "
    + ", ".join(f"chunks{k} binary, more{k} binary, ranks{k} binary" for k in range(LEVELS))
)


def encode_codes(ids: np.ndarray) -> dict[str, bytes | None]:
    """Chunk levels, continuation bitmaps and rank directories of an id array."""
    out: dict[str, bytes | None] = {}
    rest = ids.astype(np.uint32)
    for k in range(LEVELS):
        more = rest >= 256
        if k and not len(rest):
            out |= {f"chunks{k}": None, f"more{k}": None, f"ranks{k}": None}
            continue
        counted = np.concatenate([[0], np.cumsum(more)])[:-1][::RANK_EVERY] if len(rest) else np.zeros(0)
        out[f"chunks{k}"] = (rest & 0xFF).astype(np.uint8).tobytes()
        out[f"more{k}"] = np.packbits(more, bitorder="little").tobytes()
        out[f"ranks{k}"] = counted.astype("<u4").tobytes()
        rest = rest[more] >> 8
    return out


def read_codes(block: dict[str, bytes | None], positions: np.ndarray | None = None) -> np.ndarray:
    """Ids at the given positions of a block, or all of them.

    Single positions are followed through the rank directories; only the bits
    between an id and the directory entry before it are counted.
    """
    chunks = np.frombuffer(block["chunks0"], dtype=np.uint8)
    if positions is None:
        where = np.arange(len(chunks))
        out = np.zeros(len(chunks), dtype=np.uint32)
        for k in range(LEVELS):
            if not len(where) or block[f"chunks{k}"] is None:
                break
            level = np.frombuffer(block[f"chunks{k}"], dtype=np.uint8)
            out[where] |= level.astype(np.uint32) << np.uint32(8 * k)
            more = np.unpackbits(np.frombuffer(block[f"more{k}"], dtype=np.uint8), count=len(level), bitorder="little")
            where = where[more.astype(bool)]
        return out
    out = np.zeros(len(positions), dtype=np.uint32)
    for n, at in enumerate(map(int, positions)):
        for k in range(LEVELS):
            out[n] |= np.uint32(block[f"chunks{k}"][at] << (8 * k))
            bits = block[f"more{k}"]
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            entry = at // RANK_EVERY
            start = entry * RANK_EVERY // 8
            rank = int.from_bytes(block[f"ranks{k}"][4 * entry : 4 * entry + 4], "little")
            before = int.from_bytes(bits[start : (at >> 3) + 1], "little") & ((1 << (at - 8 * start)) - 1)
            at = rank + before.bit_count()
    return out


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them at ``path`` in ascending id order.

    Every document ends with ``end_id``. Null texts count as empty and null ids
    come first. Rows that repeat an id are kept, next to each other. An empty
    table writes an empty set of files.

    Documents are dealt to files by quantiles of their ids, so each text is
    encoded once and only its ids are shuffled.
    """
    small_batches(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    files = max(1, -(-rows.count() // DOCUMENTS_PER_FILE))
    cuts = rows.approxQuantile("doc_id", [k / files for k in range(1, files)], 0.1 / files) if files > 1 else []
    bounds = np.array(cuts, dtype=np.float64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        narrow = encoder.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode(part.column("text"))
                kind = np.uint16 if narrow else np.uint32
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(kind)
                edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * ids.itemsize
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)]
                )
                keys = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                file = pa.array(np.searchsorted(bounds, keys, side="right").astype(np.int32))
                width = pa.array(np.full(len(counts), ids.itemsize, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [file, part.column("doc_id"), width, packed.cast(pa.binary())], ["file", "doc_id", "width", "ids"]
                )

    def block(file: int, number: int, doc_ids: list, parts: list[np.ndarray]) -> dict:
        ids = np.concatenate(parts)
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return {"file": file, "block": number, "n_tokens": len(ids), "doc_ids": doc_ids, "ends": ends} | encode_codes(ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        file, number, doc_ids, parts, held = 0, 0, [], [], 0
        for batch in batches:
            for f, doc_id, width, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= BLOCK_TOKENS or (parts and f != file):
                    yield pa.RecordBatch.from_pylist([block(file, number, doc_ids, parts)], schema=_BLOCK_ARROW)
                    number, doc_ids, parts, held = number + 1, [], [], 0
                file = f
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, dtype=np.uint16 if width == 2 else np.uint32))
                held += len(parts[-1])
        if parts:
            yield pa.RecordBatch.from_pylist([block(file, number, doc_ids, parts)], schema=_BLOCK_ARROW)

    (
        rows.mapInArrow(encode, "file int, doc_id long, width int, ids binary")
        .repartitionById(files, F.col("file"))
        .sortWithinPartitions("file", "doc_id")
        .mapInArrow(pack, BLOCK_SCHEMA)
        .write.option("compression", "none")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


_BLOCK_ARROW = pa.schema(
    [
        ("file", pa.int32()),
        ("block", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        *((f"{part}{k}", pa.binary()) for k in range(LEVELS) for part in ("chunks", "more", "ranks")),
    ]
)


def _block_starts(blocks: DataFrame) -> DataFrame:
    """(file, block, n_tokens, block_start): how many ids all files hold before
    each block."""
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start"))
    before = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("block")) - F.col("n_tokens")
    own = blocks.select("file", "block", "n_tokens", before.alias("before"))
    return own.join(files, "file").select("file", "block", "n_tokens", (F.col("file_start") + F.col("before")).alias("block_start"))


def tokens_at(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """Ids at single positions of a set of token files.

    Positions count the ids of all files from 0. Returns position and token, one
    row for each distinct position that the files have. Only the blocks that hold
    one are read, and nothing in them is decoded but the ids asked for.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # a block may reach over several stretches of BLOCK_TOKENS ids; a position lies in one
    first, last = F.col("block_start"), F.col("block_start") + F.col("n_tokens") - 1
    stretch = F.explode(F.sequence(F.floor(first / BLOCK_TOKENS), F.floor(last / BLOCK_TOKENS)))
    wanted = spark.createDataFrame([(int(p),) for p in set(positions)], "position long")
    found = (
        _block_starts(blocks)
        .withColumn("stretch", stretch)
        .join(wanted.withColumn("stretch", F.floor(F.col("position") / BLOCK_TOKENS)), "stretch")
        .where(F.col("position").between(first, last))
        .select("file", "block", "position", (F.col("position") - first).alias("at"))
    )
    asked = defaultdict(list)
    for row in found.collect():  # at most one row a position
        asked[row["file"], row["block"]].append((row["position"], row["at"]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                one = batch.slice(n, 1).to_pylist()[0]
                places = asked.get((one["file"], one["block"]))
                if places:
                    position, at = zip(*places, strict=True)
                    tokens = read_codes(one, np.array(at)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(position, pa.int64()), pa.array(tokens)], ["position", "token"])

    files, numbers = ({key[k] for key in asked} for k in (0, 1))
    touched = blocks.where(F.col("file").isin(files) & F.col("block").isin(numbers))
    return touched.drop("n_tokens", "doc_ids", "ends").mapInArrow(look_up, "position long, token long")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a set of token files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (of the ids as little-endian 32-bit integers) and, if
    asked for, ids in that form.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                ids = read_codes(one).astype("<u4")
                edges = np.array([0, *one["ends"]], dtype=np.int64)
                count = len(edges) - 1
                own = [ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
                columns = {
                    "file": pa.array([one["file"]] * count, pa.int32()),
                    "block": pa.array([one["block"]] * count, pa.int32()),
                    "doc_id": pa.array(one["doc_ids"], pa.int64()),
                    "at": pa.array(edges[:-1]),
                    "n_tokens": pa.array(np.diff(edges)),
                    "ids_crc32": pa.array([crc32(i) for i in own], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([i.tobytes() for i in own], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "file int, block int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return (
        blocks.drop("n_tokens").mapInArrow(documents, schema)
        .join(_block_starts(blocks).drop("n_tokens"), ["file", "block"])
        .select(
            "doc_id",
            (F.col("block_start") + F.col("at")).alias("start"),
            "n_tokens",
            "ids_crc32",
            *(["ids"] if with_ids else []),
        )
    )
