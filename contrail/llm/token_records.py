"""Token ids of a corpus as framed binary records with an offset index.

A file starts with ``HEADER`` and the width of an id in bytes.  A record is the
payload's length (uint32), the masked checksum of these four bytes, the
payload (ids, little-endian) and its masked checksum.  The index, a Parquet
table, names the file and byte offset of every record, so that records can be
read in any order; it lists only files whose task succeeded, so what a lost or
repeated task leaves behind is never read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import stored
from .token_ids import WordEncoder, vocabulary

HEADER = b"TOKREC1\n"
_PREFIX = struct.Struct("<II")
_CHECK = struct.Struct("<I")
#: Added after rotation, so that a checksum stored inside checked data does no harm.
_MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    """crc32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<I", len(payload))
    return b"".join([size, _CHECK.pack(masked_crc(size)), payload, _CHECK.pack(masked_crc(payload))])


def read_frame(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; a damaged record is an error."""
    file.seek(offset)
    head = file.read(_PREFIX.size)
    size, check = _PREFIX.unpack(head)
    if check != masked_crc(head[:4]):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = file.read(size)
    if _CHECK.unpack(file.read(_CHECK.size))[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def write_records(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                  width: int = 2) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``; returns the index.

    Files follow one another in ascending doc_id order (null first, repeated
    ids by text), as do the records of each file.  A null text gives ``end_id``
    alone.  ``width`` is 2 for vocabularies of up to 65,536 ids, else 4.  Index
    columns: doc_id, part (order of the files), file, offset, before (ids
    before the record in its file), n_tokens.
    """
    spark = docs.sparkSession
    definition = vocabulary(spark, tokenizer)
    folder = _qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        encoder = WordEncoder(definition.value)
        store, path = pa.fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as out:
            out.write(HEADER + bytes([width]))
            at, before = len(HEADER) + 1, 0
            for batch in batches:
                ids, bounds = encoder.encode(batch["text"])
                rows = {"offset": [], "before": [], "n_tokens": []}
                for start, stop in zip(bounds[:-1], bounds[1:]):
                    own = np.append(ids[start:stop], np.uint32(end_id))
                    record = frame(own.astype(f"<u{width}").tobytes())
                    out.write(record)
                    for column, value in zip(rows.values(), (at, before, len(own))):
                        column.append(value)
                    at, before = at + len(record), before + len(own)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"],
                    "part": pa.array([task.partitionId()] * batch.num_rows, pa.int32()),
                    "file": [name] * batch.num_rows, **rows})
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "key"]
    index = (docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
             .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
             .select("doc_id", "text")
             .mapInArrow(write, "doc_id long, part int, file string, offset long, before long, "
                                "n_tokens long"))
    return stored(index, f"{folder}/index")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as executors outside the JVM need it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def read_records(index: DataFrame) -> DataFrame:
    """doc_id, part, before and ids (array of long) of the records that ``index`` names."""
    return _read(index, "ids array<long>", lambda ids: {"ids": ids.tolist()})


def _read(index: DataFrame, columns: str, summary) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            found = []
            for wanted, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
                if wanted != name:
                    if file:
                        file.close()
                    store, path = pa.fs.FileSystem.from_uri(wanted)
                    file, name = store.open_input_file(path), wanted
                    head = file.read(len(HEADER) + 1)
                    if head[:-1] != HEADER:
                        raise ValueError(f"{wanted} is not a file of token records")
                    kind = f"<u{head[-1]}"
                found.append(summary(np.frombuffer(read_frame(file, offset), kind)))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "part": batch["part"], "before": batch["before"]}
                | {key: [f[key] for f in found] for key in (found[0] if found else ())})
        if file:
            file.close()
    return (index.select("doc_id", "part", "before", "file", "offset")
            .mapInArrow(read, f"doc_id long, part int, before long, {columns}"))


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and report each one.

    ``start`` is the number of ids of all documents before it.
    """
    index = write_records(read_table(spark, tables_dir, "documents"),
                          new_work_dir(spark, "token-records"), end_id=2)
    read = _read(index, "n_tokens long, ids_crc32 long", lambda ids: {
        "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})
    # One row per file, however many documents there are.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return read.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
