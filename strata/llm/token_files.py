"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames and a trailing seek table with the size and checksum
of each, in the seekable format that zstandard documents. A reader finds a document's frame in
the table and decompresses only what it needs. An index table says where each document lies.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.exact_keys import packed, travel_type, unpacked
from strata.llm.pieces import TextEncoder, default_tokenizer, frequent_pieces
from strata.sources.storage import materialize, scratch_path

_TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
#: Bytes of ids in a frame; a longer document takes several.
FRAME_BYTES = 1 << 18


class FrameWriter:
    """Writes bytes as frames of ``frame_bytes``; :meth:`close` adds the seek table."""

    def __init__(self, out: BinaryIO, frame_bytes: int = FRAME_BYTES):
        self._out, self._size, self._held, self._table = out, frame_bytes, bytearray(), []
        self._compressor = zstandard.ZstdCompressor(level=1)

    def write(self, data: bytes) -> None:
        self._held += data
        whole = len(self._held) - len(self._held) % self._size
        for at in range(0, whole, self._size):
            self._frame(bytes(self._held[at:at + self._size]))
        del self._held[:whole]

    def _frame(self, data: bytes) -> None:
        packed = self._compressor.compress(data)
        self._table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._out.write(packed)

    def close(self) -> None:
        if self._held:
            self._frame(bytes(self._held))
        table = b"".join(self._table)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(table) + 9) + table
                        + struct.pack("<IBI", len(self._table), _WITH_CHECKSUMS, _FOOTER_MAGIC))


class FrameReader:
    """Reads ranges of the bytes that a :class:`FrameWriter` was given."""

    def __init__(self, source: BinaryIO, size: int):
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _FOOTER_MAGIC or flags != _WITH_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        source.seek(size - 9 - 12 * count)
        table = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self._at = np.concatenate(([0], np.cumsum(table[:, 0])))
        self._starts = np.concatenate(([0], np.cumsum(table[:, 1])))
        self._sums, self._source, self._last = table[:, 2], source, (-1, b"")

    def _frame(self, n: int) -> bytes:
        if self._last[0] != n:
            self._source.seek(int(self._at[n]))
            packed = self._source.read(int(self._at[n + 1] - self._at[n]))
            data = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._sums[n]:
                raise ValueError(f"frame {n} is damaged")
            self._last = (n, data)
        return self._last[1]

    def read(self, start: int, length: int) -> bytes:
        """``length`` bytes from ``start``; decompresses only the frames that hold them."""
        parts, end = [], start + length
        while start < end:
            n = int(np.searchsorted(self._starts, start, "right")) - 1
            offset = start - int(self._starts[n])
            part = self._frame(n)[offset:offset + end - start]
            if not part:
                raise EOFError(f"the file ends before byte {end}")
            parts.append(part)
            start += len(part)
        return b"".join(parts)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the token ids of ``docs`` in ascending ``key`` order, each document closed by ``end_id``.

    Returns the index: ``key``, ``file``, ``position`` and ``n_tokens`` (within the file, in ids) and
    ``start`` (ids of all documents before it). ``folder`` is a path or URI that executors reach. A
    task that is run again writes a new file; only files of the index count. Null and empty texts
    have the end id alone. Rows that repeat a key follow one another; null keys come first. An empty
    table has an empty index.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    pack = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    frequent = TextEncoder(spec, pack).after_space(frequent_pieces(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(shared.value[0], pack, shared.value[1])
        end = pack([end_id])
        part, out, at = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if out is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path)
                name = f"{part:06d}-{uuid.uuid4().hex}.zst"
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                frames = FrameWriter(out)
            lengths = []
            for document in batch["text"]:
                ids = b"".join(encoder.values(document)) + end
                frames.write(ids)
                lengths.append(len(ids) // 4)
            ends = at + np.cumsum(lengths, dtype=np.int64)
            yield pd.DataFrame({"key": batch["key"], "part": part, "file": name, "position": ends - lengths,
                                "n_tokens": lengths})
            at = int(ends[-1]) if len(ends) else at
        if out is not None:
            frames.close()
            out.close()

    kind = docs.schema[key].dataType
    ordered = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key").select(packed(F.col("key"), kind).alias("key"), "text"))
    index = materialize(ordered.mapInPandas(
        write, f"key {travel_type(kind)}, part int, file string, position long, n_tokens long"), "token_index")
    # One row per file, so this window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "part").select(
        unpacked(F.col("key"), kind).alias(key), "file", "position", "n_tokens", (F.col("before") + F.col("position")).alias("start"))


def read_token_files(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The ids of the documents in ``index`` (all or some rows of it) as ``ids``, 4 bytes each, from the files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                source = f"{path}/{name}"
                with store.open_input_file(source) as opened:
                    reader = FrameReader(opened, store.get_file_info(source).size)
                    for few in _slices(rows.sort_values("position"), 512):
                        ids = [reader.read(4 * a, 4 * n) for a, n in zip(few["position"], few["n_tokens"])]
                        yield few.assign(ids=ids)

    kind = index.schema[key].dataType
    asked = index.withColumn(key, packed(F.col(key), kind))
    schema = asked.schema.simpleString()[len("struct<"):-1]
    return asked.mapInPandas(read, f"{schema},ids:binary").withColumn(key, unpacked(F.col(key), kind))


def _slices(rows: pd.DataFrame, size: int) -> Iterable[pd.DataFrame]:
    return (rows.iloc[at:at + size] for at in range(0, len(rows), size))


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write every document's token ids to files in the shared folder; report what the files hold."""
    out = scratch_path(spark, "token_files")
    index = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                              tokenizer_file or default_tokenizer("byte_bpe_50k.json"), out, end_id)
    stored = read_token_files(index.select("doc_id", "file", "position", "n_tokens", "start"), out)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
