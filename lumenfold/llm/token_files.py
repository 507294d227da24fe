"""Token ids stored as compressed documents with fast access to single ones.

A token store is a folder of two Parquet tables. ``blocks`` holds, in ascending document order,
blocks of a few megabytes: every document's serialized ids compressed on their own with one
shared zstandard dictionary, an index of where each document lies, and the dictionary's SHA-256.
``dictionary`` holds the dictionary itself. Short documents compress well because the dictionary
already knows common id sequences, and one document is read without touching its neighbours.
Spark writes and commits the files, so a lost executor only repeats its own tasks.

Ids are little-endian unsigned 32-bit integers; an end id closes every document. Null text
counts as empty. Rows without a document id come first; rows that repeat an id are stored as
separate documents side by side. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.llm import word_bpe
from lumenfold.llm.batches import text_slices, tokenizer_file
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 64 * 1024
TRAINING_DOCUMENTS = 1_000
TRAINING_CHARS = 20_000
LEVEL = 3

_ENTRY = pa.struct(
    [("doc_id", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("first_token", pa.int64())]
)
_BLOCKS = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("n_tokens", pa.int64()),
     ("docs", pa.list_(_ENTRY)), ("data", pa.binary())]
)
_BLOCKS_DDL = (
    "part int, block int, dictionary string, n_tokens bigint, "
    "docs array<struct<doc_id:bigint,at:int,size:int,first_token:bigint>>, data binary"
)


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A dictionary for :func:`write`, trained on the first ``TRAINING_DOCUMENTS`` texts.

    The bound only affects how small the files get. Too little text to train on gives an empty
    dictionary, with which documents are compressed plainly.
    """
    sample = docs.select(F.substring("text", 1, TRAINING_CHARS)).where("text is not null").limit(TRAINING_DOCUMENTS)
    encode = word_bpe.load(vocabulary).encode
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [encode(row[0]) for row in sample.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every text of ``docs`` and write the token store to the new folder ``path``."""
    spark = docs.sparkSession
    trained = train_dictionary(docs, vocabulary)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "name string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_bpe.load(vocabulary).encode, word_bpe.end_mark()
        compress = zstandard.ZstdCompressor(LEVEL, _dictionary(trained)).compress
        part, block = TaskContext.get().partitionId(), 0
        entries, frames, at, tokens = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            row = {"part": part, "block": block, "dictionary": name, "n_tokens": tokens, "docs": entries,
                   "data": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], _BLOCKS)

        for batch in text_slices(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = encode(text) + end
                frame = compress(ids)
                entries.append({"doc_id": doc_id, "at": at, "size": len(frame), "first_token": tokens})
                frames.append(frame)
                at, tokens = at + len(frame), tokens + len(ids) // word_bpe.ID_BYTES
                if at >= BLOCK_BYTES:
                    yield flush()
                    entries, frames, at, tokens, block = [], [], 0, 0, block + 1
        if entries:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS_DDL).write.parquet(f"{path}/blocks")


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def read(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents of a token store: doc_id, part, block, first_token (within the block) and ids.

    ``ids`` are the serialized ids. With ``doc_ids``, only those documents are decompressed.
    """
    # One row of at most DICTIONARY_BYTES.
    name, data = spark.read.parquet(f"{path}/dictionary").select("name", "data").first()
    trained = bytes(data)

    wanted = None if doc_ids is None else set(doc_ids)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(_dictionary(trained)).decompress
        for batch in text_slices(batches, "data"):
            for part, block, used, docs, data in zip(*(column.to_pylist() for column in batch.columns)):
                if used != name:
                    raise ValueError(f"a block of {path} was compressed with another dictionary than {name}")
                found = [d for d in docs if wanted is None or d["doc_id"] in wanted]
                ids = [decompress(data[d["at"] : d["at"] + d["size"]]) for d in found]
                columns = [
                    pa.array([d["doc_id"] for d in found], pa.int64()), pa.array([part] * len(found), pa.int32()),
                    pa.array([block] * len(found), pa.int32()), pa.array([d["first_token"] for d in found], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "block", "first_token", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select("part", "block", "dictionary", "docs", "data")
    if doc_ids is not None:
        keys = F.array(*[F.lit(int(i)).cast("bigint") for i in doc_ids]).cast("array<bigint>")
        blocks = blocks.where(F.arrays_overlap("docs.doc_id", keys))
    return blocks.mapInArrow(expand, "doc_id bigint, part int, block int, first_token bigint, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens stored before each block: sums within a part, then over the parts before it."""
    sizes = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_tokens")
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start")
    )
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before))
    return sizes.withColumn("in_part", F.coalesce(in_part, F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("in_part")).alias("block_start")
    )


def stored_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store every document's token ids, read the files back, and describe what they hold.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` covers its
    serialized ids, the end id included.
    """
    path = scratch_path(spark, "token-files")
    write(read_table(spark, folder, "documents"), path, tokenizer_file(word_bpe.VOCABULARY, tokenizer_dir))
    stored = read(spark, path).select(
        "doc_id", "part", "block", "first_token",
        (F.octet_length("ids") / word_bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return stored.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )
