"""Token ids in files of compressed byte planes with an index.

A file holds the ids of consecutive documents, cut into blocks of BLOCK ids. The four bytes
of the ids in a block are laid out as four planes, each compressed with zstandard: the high
bytes of most ids are zero and shrink to almost nothing. After the blocks comes an index:

    blocks, each: four compressed planes, one after another, then a line break
    index: zstandard frame of little-endian 64-bit integers, then its length (8 bytes),
           the format's name (8 bytes) and a line break

The integers are: file number, documents, blocks; ids of the documents; their token counts;
for each block its ids, its position and the lengths of its four planes. Any block can be read alone. Spark
writes and commits the files as text, so they lie wherever Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from renewal_health.llm.common import partitions, read_documents, staged
from renewal_health.llm.encoding import encoded, read_tokenizer
from renewal_health.session import new_work_path

BLOCK = 1 << 18
NAME = b"idplane1"
_PLANES = 4


def pack_block(ids: bytes) -> list[bytes]:
    """The compressed byte planes of little-endian 32-bit ids."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, _PLANES).T
    return [zstandard.compress(np.ascontiguousarray(plane), 3) for plane in planes]


def unpack_block(planes: list[bytes]) -> bytes:
    rows = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.array(rows).T).tobytes()


def file_parts(number: int, documents: Iterator[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The file's parts (each to be followed by a line break) for documents and their ids."""
    names, sizes, blocks, waiting, at = [], [], [], bytearray(), 0
    step = BLOCK * 4

    def block(ids: bytes) -> bytes:
        nonlocal at
        planes = pack_block(ids)
        blocks.append((len(ids) // 4, at, *map(len, planes)))
        at += sum(map(len, planes)) + 1
        return b"".join(planes)

    for name, ids in documents:
        names.append(np.iinfo(np.int64).min if name is None else name)
        sizes.append(len(ids) // 4)
        waiting += ids
        while len(waiting) >= step:
            yield block(bytes(waiting[:step]))
            del waiting[:step]
    if names:
        if waiting:
            yield block(bytes(waiting))
        index = zstandard.compress(np.concatenate([
            [number, len(names), len(blocks)], names, sizes, np.ravel(blocks)]).astype("<i8").tobytes())
        yield index + len(index).to_bytes(8, "little") + NAME


def read_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray, Iterator[bytes]]:
    """Number, document ids, token counts and the ids of each document of a file."""
    if content[-9:-1] != NAME:
        raise ValueError("not a complete file of token ids")
    size = int.from_bytes(content[-17:-9], "little")
    index = np.frombuffer(zstandard.decompress(content[-17 - size:-17]), "<i8")
    number, documents, _ = index[:3]
    names, counts = index[3:3 + documents], index[3 + documents:3 + 2 * documents]

    def texts() -> Iterator[bytes]:
        blocks = iter(index[3 + 2 * documents:].reshape(-1, 2 + _PLANES))
        ready = bytearray()
        for count in counts:
            while len(ready) < 4 * count:
                _, at, *lengths = next(blocks)
                ends = at + np.cumsum(lengths)
                ready += unpack_block([content[e - n:e] for e, n in zip(ends, lengths)])
            yield bytes(ready[:4 * count])
            del ready[:4 * count]

    return int(number), names, counts, texts()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, each followed by `end_id`, in ascending id order.

    `path` must not exist yet. Null and empty texts have the end id alone; rows with a null
    id come first; rows with one id follow each other. An empty table gives no documents.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"),
                           F.col(text_col).cast("string").alias("text"))
               .repartitionByRange(partitions(docs.sparkSession), "id")
               .sortWithinPartitions("id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = ((name, ids + end) for batch in batches for name, ids in zip(
            batch["id"].to_pylist(), encoded(tokenizer, batch["text"].to_pylist())))
        for part in file_parts(TaskContext.get().partitionId(), documents):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["part"])

    parts = ordered.mapInArrow(encode, "part binary")
    parts.select(F.col("part").cast("string").alias("value")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                number, names, counts, texts = read_file(content.as_py())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(names), number)),
                    pa.array(names, mask=names == np.iinfo(np.int64).min),
                    pa.array(np.cumsum(counts) - counts), pa.array(counts),
                    pa.array([zlib.crc32(ids) for ids in texts], pa.int64())],
                    ["file", "doc_id", "inside", "n_tokens", "ids_crc32"])

    rows = staged(files.mapInArrow(
        decode, "file long, doc_id long, inside long, n_tokens long, ids_crc32 long"), "token-index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list where each document lies in them."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, read_tokenizer())
    return read_token_files(spark, path)
