"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in ascending id order, each closed by an end id, and packed
without gaps into sequences of one fixed length.  A file holds record batches
with these columns:

* ``tokens``: fixed-size list of unsigned integers, the sequence;
* ``mask``: fixed-size list of booleans, false on padding (only a file's last
  sequence has any);
* ``ends`` and ``doc_ids``: positions in the sequence where a document ends, and
  the ids of those documents.

Batch and row of a sequence follow from its number, and the fixed-size columns
need no decoding, so a memory-mapped file gives random access without copies.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pdforge.session import new_table_path
from pdforge.sources.sinks import write_table

# Sequences per record batch.
BATCH = 256
# Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000
_UNEVEN = re.compile(r" (?=\s|\Z)")
_BREAK = re.compile(r" (?=\S)")
_ONE_LINE_END = re.compile(r"\S+\n\S+")


class WordEncoder(dict):
    """Byte-level BPE ids of texts, remembered per word.

    Such a tokenizer never joins characters across a space that precedes a
    non-space, so a text's ids are those of its space-led words in a row.  Keys
    are words without their leading space, values their ids as little-endian bytes.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, dtype
        self.inner: dict[str, bytes] = {}  # ids of words and marks that no space leads

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def inner_ids(self, word: str) -> bytes:
        if word not in self.inner:
            if len(self.inner) >= REMEMBERED // 10:
                self.inner.clear()
            self.inner[word] = self.ids(word)
        return self.inner[word]

    def __missing__(self, word: str) -> bytes:
        if _ONE_LINE_END.fullmatch(word):  # a line end between words is a token run of its own
            line, _, rest = word.partition("\n")
            return self[line] + self.inner_ids("\n") + self.inner_ids(rest)
        if word[-1:] in (".", ",") and word[:-1].isalpha():  # as is a mark after letters
            found = self[word[:-1]] + self.inner_ids(word[-1])
        else:
            found = self.ids(" " + word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        first, *words = _BREAK.split(text) if _UNEVEN.search(text) else text.split(" ")
        # A text that begins with a space has an empty first part.
        return (self.ids(first) if first else b"") + b"".join([self[w] for w in words])


@lru_cache(maxsize=2)
def task_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return WordEncoder(tokenizer, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _schema(length: int, dtype: str) -> pa.Schema:
    return pa.schema({
        "tokens": pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length),
        "mask": pa.list_(pa.bool_(), length),
        "ends": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    })


class SequenceWriter:
    """Packs documents into one file; ``close`` pads the last sequence."""

    def __init__(self, sink, length: int, dtype: str):
        self.length, self.dtype = length, dtype
        self.file = pa.ipc.new_file(sink, _schema(length, dtype))
        self.parts: list[bytes] = []
        self.ends: list[int] = []
        self.doc_ids: list[int | None] = []
        self.held = self.tokens = self.documents = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n = len(ids) // np.dtype(self.dtype).itemsize
        self.parts.append(ids)
        self.held, self.tokens, self.documents = self.held + n, self.tokens + n, self.documents + 1
        self.ends.append(self.held - 1)
        self.doc_ids.append(doc_id)
        if self.held >= BATCH * self.length:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.parts), self.dtype)
        rows = -(-len(ids) // self.length) if last else len(ids) // self.length
        ends = np.array(self.ends, np.int64)
        for at in range(0, rows, BATCH):
            size = min(BATCH, rows - at)
            part = ids[at * self.length : (at + size) * self.length]
            flat = np.zeros(size * self.length, self.dtype)
            flat[: len(part)] = part
            lo, hi = np.searchsorted(ends, [at * self.length, (at + size) * self.length])
            offsets = np.searchsorted(ends[lo:hi], (at + np.arange(size + 1)) * self.length).astype(np.int32)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(flat), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(flat)) < len(part)), self.length),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array((ends[lo:hi] % self.length).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.doc_ids[lo:hi], pa.int64())),
            ], schema=_schema(self.length, self.dtype)))
        done = min(rows * self.length, len(ids))
        gone = int(np.searchsorted(ends, done))
        self.parts, self.held = [ids[done:].tobytes()], len(ids) - done
        self.ends, self.doc_ids = (ends[gone:] - done).tolist(), self.doc_ids[gone:]

    def close(self) -> None:
        self._flush(last=True)
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048, folder: str | None = None
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files and return their list, a written
    table (file, part, documents, tokens, start); ``start`` counts the tokens of all
    files before.

    A null text is empty and holds just the end id.  Rows without an id come
    first, repeated ids stay together, other columns are not read, and an empty
    table gives no files.  ``tokenizer_path`` must be readable on every executor.
    A repeated task writes a new file, and only files of finished tasks are listed.
    ``folder`` defaults to a new one in the session's shared folder.
    """
    folder = folder or new_table_path(docs.sparkSession, "token_files")
    schema = "file string, part int, documents long, tokens long"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if writer is None:
                encoder = task_encoder(tokenizer_path)
                end = np.array([end_id], encoder.dtype).tobytes()
                part = TaskContext.get().partitionId()
                system, root = fs.FileSystem.from_uri(folder)
                system.create_dir(root, recursive=True)
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
                sink = system.open_output_stream(f"{root}/{name}")
                writer = SequenceWriter(sink, sequence_length, encoder.dtype)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{folder}/{name}", "part": part, "documents": writer.documents, "tokens": writer.tokens}],
                schema=pa.schema({"file": pa.string(), "part": pa.int32(), "documents": pa.int64(), "tokens": pa.int64()}),
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = write_table(ordered.mapInArrow(written, schema), "token_file_list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Reader of one file by path or URI; local files are memory-mapped."""
    system, name = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name))


def documents_in(path: str) -> Iterator[tuple[int | None, int, int]]:
    """(doc_id, number of ids, CRC-32 of the ids as 32-bit little-endian numbers) of
    every document of a file, in order."""
    reader, count, crc = open_sequences(path), 0, 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        length = batch.schema.field("tokens").type.list_size
        ids = batch.column("tokens").flatten().to_numpy()
        used = int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
        ends = batch.column("ends")
        rows = np.repeat(np.arange(len(batch)), np.diff(ends.offsets.to_numpy()))
        at = 0
        for end, doc_id in zip(rows * length + ends.flatten().to_numpy(), batch.column("doc_ids").flatten().to_pylist()):
            part = ids[at : end + 1]
            yield doc_id, count + len(part), zlib.crc32(part.astype("<u4").tobytes(), crc)
            at, count, crc = int(end) + 1, 0, 0
        rest = ids[at:used]
        count, crc = count + len(rest), zlib.crc32(rest.astype("<u4").tobytes(), crc)


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``, read from
    the files themselves; ``start`` counts the ids of all documents before it."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy()):
                found = list(documents_in(file))
                sizes = np.array([n for _, n, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for d, _, _ in found], pa.int64()),
                        pa.array(start + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([c for _, _, c in found], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, schema)
