"""Token files: ids in compressed bit or byte planes with an index of their chunks.

A file holds chunks of a fixed number of ids.  The ids of a chunk are laid out as
a matrix and transposed, so that the first bytes (or bits) of all ids come
first, then the second ones, and so on; each plane is compressed by itself with
zstandard.  High planes of small ids are nearly constant and take almost no
room.  The chunk index stands at the end of the file:

    planes of chunk 0, planes of chunk 1, ..., index, footer

``index`` has, per chunk, a 64-bit offset, a 32-bit number of ids and the 32-bit
length of each plane; ``footer`` has the numbers of chunks, of planes and of ids
in a full chunk (32 bits each) and the mark ``IDPLANE1``.  All integers are
little-endian and unsigned.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.bpe import SLICE_CHARS, encoder
from tickstream.llm.storage import open_store, publish, slices
from tickstream.session import run_dir

CHUNK_IDS = 1 << 16
FOOTER = struct.Struct("<III8s")
MARK = b"IDPLANE1"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of unsigned 32-bit ids, lowest first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return [p.tobytes() for p in planes]
    return [np.packbits((p >> b) & 1).tobytes() for p in planes for b in range(8)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of byte or bit planes."""
    if len(planes) == 4:
        rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes]).reshape(4, 8, n)
        rows = (bits << np.arange(8, dtype=np.uint8)[None, :, None]).sum(1, dtype=np.uint8)
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class PlaneWriter:
    """Writes ids to an open binary stream; no more than one chunk is held."""

    def __init__(self, out, chunk_ids: int = CHUNK_IDS, bits: bool = False):
        self.out, self.chunk_ids, self.bits = out, chunk_ids, bits
        self.held, self.n_held, self.at, self.index = [], 0, 0, []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def write(self, ids: bytes) -> None:
        """Append little-endian unsigned 32-bit ids."""
        self.held.append(ids)
        self.n_held += len(ids) // 4
        if self.n_held >= self.chunk_ids:
            data, size = b"".join(self.held), 4 * self.chunk_ids
            whole = len(data) // size * size
            for i in range(0, whole, size):
                self._chunk(data[i : i + size])
            self.held, self.n_held = [data[whole:]], (len(data) - whole) // 4

    def _chunk(self, data: bytes) -> None:
        planes = [self.compressor.compress(p) for p in to_planes(np.frombuffer(data, "<u4"), self.bits)]
        self.index.append(struct.pack(f"<QI{len(planes)}I", self.at, len(data) // 4, *map(len, planes)))
        for p in planes:
            self.out.write(p)
            self.at += len(p)

    def close(self) -> None:
        if self.n_held:
            self._chunk(b"".join(self.held))
        self.out.write(b"".join(self.index) + FOOTER.pack(len(self.index), 32 if self.bits else 4, self.chunk_ids, MARK))


class PlaneReader:
    """Reads runs of ids from an open random-access file; only the chunks that a run touches are read."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        chunks, self.planes, self.chunk_ids, mark = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != MARK:
            raise ValueError("not a file of id planes")
        entry = struct.Struct(f"<QI{self.planes}I")
        self.index = list(entry.iter_unpack(file.read_at(chunks * entry.size, size - FOOTER.size - chunks * entry.size)))
        self.last = (-1, None)
        self.decompressor = zstandard.ZstdDecompressor()

    def chunk(self, i: int) -> np.ndarray:
        if self.last[0] != i:
            at, n, *sizes = self.index[i]
            data, ends = self.file.read_at(sum(sizes), at), np.cumsum([0, *sizes])
            self.last = i, from_planes([self.decompressor.decompress(data[a:b]) for a, b in zip(ends, ends[1:])], n)
        return self.last[1]

    def read(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from place ``start`` on."""
        parts = []
        while n > 0:
            i, skip = divmod(start, self.chunk_ids)
            parts.append(self.chunk(i)[skip : skip + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1, bits: bool = False) -> DataFrame:
    """Encode all documents and write their ids, in ascending ``doc_id`` order, to token files in ``folder``.

    Each task holds one range of ids and writes one file, ``<file>.ids``; the
    files' numbers follow the order of the ranges.  Returns the written document
    index ``file, place, doc_id, start, n_tokens``: ``start`` counts the ids of
    all documents before it, ``place`` those before it in its file.  NULL texts
    count as empty, rows without ``doc_id`` come first, and each document ends
    with ``end_id``.
    """
    spark = documents.sparkSession
    end = int(end_id).to_bytes(4, "little")

    def write(batches):
        part = TaskContext.get().partitionId()
        store, path = open_store(f"{folder}/{part:06d}.ids")
        place = 0
        with publish(store, path) as out:
            planes = PlaneWriter(out, bits=bits)
            for batch in batches:
                for a, b in slices(pc.utf8_length(batch["text"]).to_pylist(), SLICE_CHARS):
                    rows = batch.slice(a, b - a)
                    ids = [x + end for x in encoder(tokenizer).encode(rows["text"].to_pylist())]
                    for x in ids:
                        planes.write(x)
                    n = np.array([len(x) // 4 for x in ids], "int64")
                    places = place + np.cumsum(n) - n
                    place += int(n.sum())
                    yield pa.record_batch(
                        [pa.array(np.full(len(n), part, "int32")), pa.array(places), rows["doc_id"], pa.array(n)], names=["file", "place", "doc_id", "n_tokens"]
                    )
            planes.close()

    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "file int, place bigint, doc_id bigint, n_tokens bigint").write.parquet(f"{folder}/documents")
    index = spark.read.parquet(f"{folder}/documents")
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("file", F.coalesce(before, F.lit(0)).alias("_before"))
    return index.join(F.broadcast(starts), "file").select("file", "place", "doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents in ``index``, read back from their files.

    Rows are read in the order of their place in the file, so each chunk is
    fetched once; rows of one file may be read by several tasks.
    """

    def read(batches):
        name, reader = None, None
        for batch in batches:
            crc = []
            for file, place, n in zip(*(batch[c].to_pylist() for c in ("file", "place", "n_tokens"))):
                if file != name:
                    store, path = open_store(f"{folder}/{file:06d}.ids")
                    name, reader = file, PlaneReader(store.open_input_file(path))
                crc.append(zlib.crc32(reader.read(place, n).tobytes()))
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = index.repartitionByRange("file", "place").sortWithinPartitions("file", "place")
    return rows.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_documents(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents to token files in a new shared folder and read every one back."""
    folder = run_dir(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer, folder, end_id), folder)
