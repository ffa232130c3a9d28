"""Token sequences in training order, as binary shards of fixed-size records.

Sequence number i goes to slot ``permute(i)`` of the whole data set. Shard s
holds slots ``s * per_shard`` onwards, so a reader finds any slot by
arithmetic and resumes by seeking. Spark's own writer commits the shards:
they may lie on any storage Spark writes to, and a lost executor leaves no
part of one behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.llm.permutation import permute
from deskgrid.llm.tokens import default_vocabulary, shared_encoder
from deskgrid.llm.words import chunks, utf8
from deskgrid.session import fresh_folder

LENGTH = 256
ENCODED_BYTES = 4 << 20
# Tokens that are sent to their shards together: the more, the better they compress.
SENT_BYTES = 32 << 20
LEVEL = 9
# Records in one shard, about 9 MB at least and 140 MB at most, aiming at a thousand shards.
LEAST, MOST, SHARDS = 1 << 14, 1 << 18, 1000


def records_per_shard(total: int) -> int:
    """A power of two, so that few different sizes exist."""
    return min(max(LEAST, 1 << (total // SHARDS).bit_length()), MOST)


def record_type(length: int, stored: bool = True) -> np.dtype:
    """One record: its document, its place among that document's sequences, its token count, its tokens.

    In a file, Spark's text writer ends each record with a line feed.
    """
    fields = [("doc_id", "<i8"), ("part", "<u4"), ("n_tokens", "<u4"), ("tokens", "<u2", length)]
    return np.dtype(fields + [("line_feed", "u1")] * stored)


def sequences(doc_ids: np.ndarray, tokens: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """The records of documents with ``n`` of the ``tokens`` each, an end token last; cut every ``length`` tokens."""
    parts = -(-n // length)
    of = np.repeat(np.arange(len(n)), parts)
    part = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    out = np.zeros(len(of), record_type(length, stored=False))
    out["doc_id"], out["part"] = doc_ids[of], part
    out["n_tokens"] = np.minimum(n[of] - part * length, length)
    padded = np.full(len(of) * length, tokens[-1], np.uint16)
    row = np.repeat((np.cumsum(parts) - parts) * length - np.cumsum(n) + n, n)
    padded[row + np.arange(len(tokens))] = tokens
    out["tokens"] = padded.reshape(-1, length)
    return out


def write_tokens(docs: DataFrame, path: str, length: int, vocabulary: str) -> None:
    """Write each document's tokens, where its sequences begin among those of its ``task``, and how many they are."""
    narrow = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string"))

    def run(batches):
        coder, task, begin = shared_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in chunks(batches, size=ENCODED_BYTES):
            tokens, n = coder.encode(utf8(batch["text"]))
            tokens = np.insert(tokens, np.cumsum(n), coder.end).astype(np.uint16)
            parts = n // length + 1
            ends = begin + np.cumsum(parts)
            begin = int(ends[-1])
            offsets = np.concatenate([[0], np.cumsum(n + 1)]).astype(np.int32) * 2
            packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
            tasks = pa.array(np.full(len(n), task))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], tasks, pa.array(ends - parts), pa.array(parts), packed], ["doc_id", "task", "begin", "parts", "tokens"]
            )

    encoded = narrow.mapInArrow(run, "doc_id long, task long, begin long, parts long, tokens binary")
    encoded.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", LEVEL).parquet(path)


def write_training_shards(
    docs: DataFrame, path: str, key: int = 1, length: int = LENGTH, per_shard: int | None = None, vocabulary: str | None = None
) -> int:
    """Write ``docs(doc_id, text)`` to new folder ``path`` and return the number of sequences.

    Every row gives at least one sequence: a null or empty text is an end
    token alone, and repeated rows repeat. A null doc_id is written as -1.
    The last record of a document is filled up with end tokens.

    Texts are encoded once; their tokens are kept in the shared folder until
    all sequences are counted and so have a place. The driver gets two numbers per task.
    """
    spark = docs.sparkSession
    encoded = fresh_folder(spark, "tokens")
    write_tokens(docs, encoded, length, vocabulary or default_vocabulary())
    tokens = spark.read.schema("doc_id long, task long, begin long, parts long, tokens binary").parquet(encoded)
    found = sorted(tuple(r) for r in tokens.groupBy("task").agg(F.sum("parts")).collect())
    ends = np.cumsum([n for _, n in found])
    starts = {task: int(end) - n for (task, n), end in zip(found, ends, strict=True)}
    total = int(ends[-1]) if found else 0
    per_shard = per_shard or records_per_shard(total)

    def place(batches):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in chunks(batches, "tokens", SENT_BYTES):
            flat = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint16)
            n = pc.binary_length(batch["tokens"]).to_numpy().astype(np.int64) // 2
            records = sequences(batch["doc_id"].to_numpy(), flat, n, length)
            first = batch["begin"].to_numpy() + np.array([starts[task] for task in batch["task"].to_pylist()])
            yield packed(records, np.repeat(first, -(-n // length)) + records["part"], compressor)

    def packed(records, numbers, compressor):
        """A row for each shard, with its records and their numbers compressed together, those of a document side by side."""
        shard = (permute(numbers, total, key) // per_shard).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        records, numbers, shard = records[order], numbers[order], shard[order]
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        ends = [*cuts[1:], len(shard)]
        blocks = [compressor.compress(numbers[a:b].tobytes() + records[a:b].tobytes()) for a, b in zip(cuts, ends, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(shard[cuts]), pa.array(blocks, pa.binary())], ["shard", "block"])

    def unpacked(batches):
        kind = record_type(length, stored=False)
        for batch in batches:
            for shard, block in zip(batch["shard"].to_pylist(), batch["block"].to_pylist(), strict=True):
                data = zstandard.decompress(block)
                n = len(data) // (8 + kind.itemsize)
                offsets = 8 * n + np.arange(n + 1, dtype=np.int32) * kind.itemsize
                records = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                slots = pa.array(permute(np.frombuffer(data, np.int64, n), total, key))
                yield pa.RecordBatch.from_arrays([slots, records, pa.array(np.full(n, shard, np.int32))], ["slot", "record", "shard"])

    shards = max(-(-total // per_shard), 1)
    (
        tokens.mapInArrow(place, "shard int, block binary")
        .repartitionById(shards, "shard")
        .mapInArrow(unpacked, "slot long, record binary, shard int")
        .sortWithinPartitions("shard", "slot")
        .select(F.col("record").cast("string"), F.lit(per_shard).alias("per_shard"), "shard")
        .write.partitionBy("per_shard", "shard")
        .option("compression", "none")
        .option("lineSep", "\n")
        .text(path)
    )
    return total


def read_training_shards(spark: SparkSession, path: str, length: int = LENGTH) -> DataFrame:
    """``(slot, shard, doc_id, part, n_tokens, tokens)`` of every record under ``path``."""
    kind = record_type(length)

    def run(batches):
        for batch in batches:
            for per_shard, shard, content in zip(batch["per_shard"].to_pylist(), batch["shard"].to_pylist(), batch["content"], strict=True):
                whole = np.frombuffer(content.as_buffer(), kind)
                for at in range(0, len(whole), LEAST):
                    records = whole[at : at + LEAST]
                    slots = shard * per_shard + at + np.arange(len(records))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(slots),
                            pa.array(np.full(len(records), shard, np.int32)),
                            pa.array(records["doc_id"]),
                            pa.array(records["part"].astype(np.int64)),
                            pa.array(records["n_tokens"].astype(np.int64)),
                            pa.array([t[:n].astype(np.int32) for t, n in zip(records["tokens"], records["n_tokens"], strict=True)], pa.list_(pa.int32())),
                        ],
                        ["slot", "shard", "doc_id", "part", "n_tokens", "tokens"],
                    )

    schema = "path string, modificationTime timestamp, length long, content binary, per_shard long, shard int"
    files = spark.read.format("binaryFile").schema(schema).option("pathGlobFilter", "part-*").load(path)
    return files.select("per_shard", "shard", "content").mapInArrow(
        run, "slot long, shard int, doc_id long, part long, n_tokens long, tokens array<int>"
    )


def training_shards(docs: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """Write ``docs`` to a fresh shared folder and list its records, as read back, without their tokens."""
    spark = docs.sparkSession
    path = fresh_folder(spark, "training-shards")
    if not write_training_shards(docs, path, length=length, **options):
        return spark.createDataFrame([], "slot long, shard int, doc_id long, part long, n_tokens long, tokens_hash long")
    return read_training_shards(spark, path, length).select(
        "slot", "shard", "doc_id", "part", "n_tokens", F.xxhash64("tokens").alias("tokens_hash")
    )


def training_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise all ``documents`` in training order and list the records written."""
    return training_shards(spark.read.parquet(f"{folder}/documents.parquet"))
