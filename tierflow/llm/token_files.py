"""Token ids in compressed files from which single documents can be read.

A file holds the ids of consecutive documents in independent Zstandard frames,
then one frame with its directory, then a seek table in the public seekable
format: a skippable frame that lists each frame's compressed size, size and
checksum (the low half of XXH64). A reader takes the seek table from the end
of the file, the directory from the last frame, and then only the frames that
hold the documents it was asked for. Any Zstandard tool can decompress a file.

Each task writes files under names of its own and reports them in a table. A
file of a task that was lost or ran twice is in no table and is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.llm.textbytes import blocks
from tierflow.llm.tokens import encoder, read_vocabulary
from tierflow.session import new_run_dir
from tierflow.sources.tables import read_table

END_ID = 2
#: Bytes of ids in a frame, before compression. Longer documents have a frame of their own.
FRAME_BYTES = 1 << 18
#: Bytes of ids in a file.
FILE_BYTES = 1 << 28

# Magic numbers of the seekable format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FILES_SCHEMA = "path string, first_id long, documents long, tokens long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file; documents come in any order, their ids as little-endian integers of ``width`` bytes."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.pressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.frames: list[tuple[int, int, int]] = []
        self.directory: list[tuple[int, int, int]] = []  # document, frame, tokens
        self.part, self.size, self.tokens = [], 0, 0

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.size and self.size + len(ids) > FRAME_BYTES:
            self._flush()
        self.directory.append((doc_id, len(self.frames), len(ids) // self.width))
        self.part.append(ids)
        self.size += len(ids)
        self.tokens += len(ids) // self.width

    def _frame(self, data: bytes) -> None:
        packed = self.pressor.compress(data)
        self.stream.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def _flush(self) -> None:
        self._frame(b"".join(self.part))
        self.part, self.size = [], 0

    def close(self) -> None:
        if self.part:
            self._flush()
        self._frame(struct.pack("<B", self.width) + np.array(self.directory, "<i8").reshape(-1, 3).tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class TokenFile:
    """Reads documents of one file; ``source`` is seekable."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        source.seek(end - 9 - 12 * n)
        self.frames = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        directory = self._frame(n - 1)
        self.width = directory[0]
        self.directory = np.frombuffer(directory, "<i8", offset=1).reshape(-1, 3)

    def _frame(self, k: int) -> bytes:
        self.source.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.frames[k, 0])))
        if _checksum(data) != self.frames[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return data

    def read(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document, ids before it in the file, its ids) of the wanted documents, or of all, in the file's order."""
        doc, frame, tokens = self.directory.T
        before = np.cumsum(tokens) - tokens
        chosen = np.arange(len(doc)) if wanted is None else np.flatnonzero(np.isin(doc, list(wanted)))
        open_frame, data, first = -1, b"", 0
        for i in chosen.tolist():
            if frame[i] != open_frame:
                open_frame, data = int(frame[i]), self._frame(int(frame[i]))
                first = int(before[np.searchsorted(frame, open_frame)])
            at = int(before[i]) - first
            yield int(doc[i]), int(before[i]), np.frombuffer(data, f"<u{self.width}", int(tokens[i]), at * self.width)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write every document's ids, closed by ``end_id``, in ascending order of document id.

    Returns one row per file: path, first_id, documents and tokens. A null
    text counts as empty and has its end id alone; a table without rows gives
    no files. Ids must be unique integers; other columns are not read.
    ``folder`` must be one that all executors can write to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        out, row = None, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.record_batch([[x] for x in (*row, len(out.directory), out.tokens)], names=["path", "first_id", "documents", "tokens"])

        for block in blocks(batches, "text"):
            for doc_id, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                if out is None:
                    name = f"tokens-{uuid.uuid4().hex}.zst"
                    out, row = TokenFileWriter(system.open_output_stream(f"{path}/{name}", compression=None), width), (f"{folder}/{name}", doc_id)
                ids = encode.encode(text or "")
                out.add(doc_id, (ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()) + end)
                if out.tokens * width >= FILE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"`{text_col}` as text")
    return stored(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, FILES_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids, as little-endian unsigned 32-bit integers."""
    # One row per file, so one task can add them up.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_file(path) as source:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFile(source).read():
                        rows.append((doc_id, base + start, ids.astype("<u4").tobytes()))
                        size += len(rows[-1][2])
                        if size >= 1 << 22:
                            yield pa.record_batch(list(zip(*rows)), names=["doc_id", "start", "ids"])
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch(list(zip(*rows)), names=["doc_id", "start", "ids"])

    placed = files.withColumn("before", before).select("path", "before")
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all ``documents`` and describe each document as its file gives it back."""
    files = write_token_files(read_table(spark, folder, "documents"), new_run_dir(spark, "tokens"), read_vocabulary())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
