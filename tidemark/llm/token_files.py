"""Token-id files: one compressed frame per document, found through a seek table.

A file is a series of independent zstandard frames, closed by a skippable frame
that holds the seek table of the public seekable format: compressed size,
decompressed size and checksum of each frame.  Any zstandard tool can therefore
decompress the file, and a reader of some documents fetches and decompresses
theirs only.  Frame i is document i's ids (little-endian unsigned 32-bit); the
last frame lists the document ids in the same order.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import token_ids
from tidemark.session import new_run_uri

SEEK_TABLE_MAGIC, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_DOC_ID = np.iinfo(np.int64).min


class CorruptFrame(ValueError):
    """A frame's content does not match its checksum in the seek table."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` adds the index and the seek table."""

    def __init__(self, out):
        self.out, self.entries, self.doc_ids = out, [], []
        self.compressor = zstandard.ZstdCompressor()

    def _frame(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
        self._frame(ids)

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(np.array([SEEK_TABLE_MAGIC, len(table) + 9], "<u4").tobytes() + table
                       + np.array([len(self.entries)], "<u4").tobytes() + bytes([HAS_CHECKSUMS])
                       + np.array([SEEKABLE_MAGIC], "<u4").tobytes())


class TokenFileReader:
    """Random access to the documents of a token file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(end - 9)
        footer = source.read(9)
        if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC or footer[4] != HAS_CHECKSUMS:
            raise ValueError("not a token file: no seek table at its end")
        size = int.from_bytes(footer[:4], "little") * ENTRY.itemsize
        source.seek(end - 9 - size)
        self.entries = np.frombuffer(source.read(size), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.frame(len(self.entries) - 1), "<i8")
        self.lengths = self.entries["size"][:-1].astype(np.int64) // 4

    def frame(self, i: int) -> bytes:
        self.source.seek(int(self.starts[i]))
        entry = self.entries[i]
        data = self.decompressor.decompress(self.source.read(int(entry["compressed"])), max_output_size=int(entry["size"]))
        if _checksum(data) != entry["checksum"]:
            raise CorruptFrame(f"frame {i} does not match its checksum")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """Place and ids of every document, or of those with a wanted doc_id."""
        places = range(len(self.doc_ids)) if wanted is None else np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        return ((int(i), self.frame(i)) for i in places)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in ascending doc_id order over the files.

    Returns the manifest, one row per file: ``file, part, n_docs, n_tokens``.
    Each document is its token ids and ``end_id``.  A null text is empty (the end
    id alone); null doc_ids come first; rows with the same doc_id are all kept, in
    an order set by their text; other columns are ignored.

    A task writes under a name of its own and renames the full file, so a task
    that runs again replaces the file by the same one.
    """
    def write(batches):
        from pyspark import TaskContext
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        memo, part, n_tokens = token_ids(vocabulary), TaskContext.get().partitionId(), 0
        name = f"{root}/part-{part:06d}.zst"
        draft = f"{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    ids = memo.encode(text) + end_id.to_bytes(4, "little")
                    writer.add(doc_id, ids)
                    n_tokens += len(ids) // 4
            writer.close()
        store.move(draft, name)
        yield pa.RecordBatch.from_pylist(
            [{"file": name.rsplit("/", 1)[1], "part": part, "n_docs": len(writer.doc_ids), "n_tokens": n_tokens}])

    manifest = f"{folder}/manifest"
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
     .withColumn("tie", F.xxhash64("text"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
     .mapInArrow(write, "file string, part long, n_docs long, n_tokens long")
     .write.parquet(manifest))
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of the files in ``folder``: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it, over all files.  With
    ``wanted``, only these documents are fetched and decompressed.
    """
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()  # one row per file
    starts = np.concatenate([[0], np.cumsum([f["n_tokens"] for f in files], dtype=np.int64)]).tolist()

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                with store.open_input_file(f"{root}/{file}") as source:
                    reader = TokenFileReader(source)
                    before = base + np.cumsum(reader.lengths) - reader.lengths
                    rows = []
                    for i, ids in reader.documents(wanted):
                        doc_id = int(reader.doc_ids[i])
                        rows.append({"doc_id": None if doc_id == NO_DOC_ID else doc_id, "start": int(before[i]),
                                     "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids), "ids": ids})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    names = spark.createDataFrame([(f["file"], base) for f, base in zip(files, starts)], "file string, base long")
    return names.repartition(max(1, len(files)), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def token_file_round_trip(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Write all documents to token files below the shared folder and read every one back."""
    folder = new_run_uri(docs.sparkSession, "token-files")
    write_token_files(docs, folder, vocabulary, end_id)
    return read_token_files(docs.sparkSession, folder)
