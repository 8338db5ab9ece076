"""Token ids in seekable files: every document can be read without its neighbours.

A file is a row of independent zstandard frames, then an index of its documents,
then a seek table with the size and checksum of every frame.  This is the public
seekable variant of the format, so plain zstandard tools decompress the same
files into one stream of little-endian 32-bit ids.  A document starts a new
frame; long ones go on over several frames of bounded size.

Documents are ordered by id over all files, and Spark's own writer commits the
files, so a lost or repeated task leaves no half-written or doubled output.

Defined results for odd input: a null or empty text holds only the end id; rows
that repeat an id stand next to each other, ordered by text; a null id comes
first; an empty table gives files without documents; texts are encoded whole;
other columns are ignored.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loopline.llm.byte_bpe import SPLIT_PATTERN
from loopline.session import arrow_batches

IDS_PER_FRAME = 1 << 18
# Compressed size at which a file is closed.
FILE_BYTES = 32 << 20
# A worker keeps this many of the words it met last, and up to as many of those before them.
KEPT_WORDS = 500_000
# Longer words hardly ever come again.
KEPT_WORD_CHARS = 40
# Ids are handed on in groups of about this many bytes.
READ_BYTES = 4 << 20
# Texts reach a worker in batches of about this size.
TEXT_BATCH = "4m"

# Numbers of the seekable zstandard format.
SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80

# Parts of a text that byte-level BPE never joins: letters and digits with a space before them, if
# anything but plain ASCII doesn't follow; else all up to a single space before a visible character,
# or to common punctuation after a letter or digit.
_WORD = re.compile(r" ?[^\W_]++(?![^\x00-\x7F])|(?s:.+?)(?= [!-~\w]|(?<=[^\W_])[,.\n]|\Z)")
_PIECE = regex.compile(SPLIT_PATTERN)


class WordIds(dict):
    """Words and their ids as little-endian 32-bit numbers.

    Words that were met lately stay known, so frequent ones are encoded once and
    rare ones don't pile up.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.model = Tokenizer.from_str(definition).model
        # Byte-level vocabularies write every byte as one visible character.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.characters = dict(zip(visible, visible)) | {b: 256 + i for i, b in enumerate(hidden)}
        self.space = " ".translate(self.characters)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isascii() and word[1:].isalpha() and word[0] == " ":
                pieces = [self.space + word[1:]]
            else:
                pieces = [p.encode().decode("latin-1").translate(self.characters) for p in _PIECE.findall(word)]
            ids = array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()
            if len(word) > KEPT_WORD_CHARS:
                return ids
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; strings of special tokens count as ordinary text."""
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The worker's known words, kept from task to task."""
    return WordIds(definition)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileBuilder:
    """Collects documents and lays them out as one file."""

    def __init__(self, id_type: pa.DataType):
        self.id_type, self.compressor = id_type, zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[bytes] = []
        self.table: list[bytes] = []
        self.documents: list[tuple[object, int]] = []
        self.size = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        for i in range(0, len(ids), 4 * IDS_PER_FRAME):
            part = ids[i:i + 4 * IDS_PER_FRAME]
            frame = self.compressor.compress(part)
            # A frame ends with the checksum of its content, which the seek table repeats.
            self._append(frame, len(part), frame[-4:])

    def _append(self, frame: bytes, content_size: int, checksum: bytes) -> None:
        self.frames.append(frame)
        self.table.append(struct.pack("<II", len(frame), content_size) + checksum)
        self.size += len(frame)

    def body(self) -> bytes:
        """The whole file but for the last four bytes, the number that marks it as seekable."""
        doc_ids, counts = zip(*self.documents)
        index = pa.record_batch({"doc_id": pa.array(doc_ids, self.id_type), "n_tokens": pa.array(counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        self._append(_skippable(SKIPPABLE_INDEX, self.compressor.compress(sink.getvalue())), 0, bytes(4))
        footer = struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE)
        return b"".join([*self.frames, _skippable(SKIPPABLE_SEEK_TABLE, b"".join(self.table) + footer)[:-4]])


class TokenFile:
    """Random access to the documents of one file; only the frames asked for are read."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.decompressor = stream, zstandard.ZstdDecompressor()
        end = stream.seek(0, 2)
        n, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable zstandard file")
        table = np.frombuffer(self._read(end - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3)
        self.offsets = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        index = self._read(self.offsets[n - 1] + 8, int(table[-1, 0]) - 8)
        documents = pa.ipc.open_stream(self.decompressor.decompress(index)).read_all()
        self.doc_ids, self.n_tokens = documents["doc_id"], documents["n_tokens"].to_numpy()
        self.first_frame = np.concatenate(([0], np.cumsum(-(-self.n_tokens // IDS_PER_FRAME))))

    def _read(self, start: int, size: int) -> bytes:
        self.stream.seek(int(start))
        return self.stream.read(int(size))

    def ids(self, document: int) -> bytes:
        """The ids of the document at this position, as little-endian 32-bit numbers.

        Raises an error if a frame doesn't match its checksum.
        """
        frames = range(self.first_frame[document], self.first_frame[document + 1])
        return b"".join(self.decompressor.decompress(self._read(a, b - a)) for f in frames
                        for a, b in [self.offsets[f:f + 2].tolist()])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, end each document with ``end_id``, and write them in ascending order of id.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = struct.pack("<I", end_id)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file = word_ids(definition), None

        def closed() -> pa.RecordBatch:
            return pa.record_batch({"body": pa.array([file.body()], pa.binary())})

        for batch in batches:
            for i, t in zip(batch["doc_id"].to_pylist(), batch["text"]):
                file = file or TokenFileBuilder(batch["doc_id"].type)
                file.add(i, words.encode(t.as_py() or "") + end)
                if file.size >= FILE_BYTES:
                    yield closed()
                    file = None
        if file:
            yield closed()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    bodies = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, "body binary")
    # One record is one file.  The text writer passes bytes on as they are and ends each
    # record with a separator: here the number that ends a seekable file.
    with arrow_batches(docs.sparkSession, TEXT_BATCH):
        bodies.select(F.col("body").cast("string")).write.option("maxRecordsPerFile", 1) \
            .option("encoding", "ISO-8859-1").option("lineSep", struct.pack("<I", SEEKABLE).decode("latin-1")).text(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """One row per document: file, doc_id, offset (ids before it in its file), n_tokens and ids.

    ``ids`` holds little-endian 32-bit numbers.  Of the files only the frames of
    the documents in ``doc_ids`` are decompressed, or all if it is not given.
    """
    wanted = None if doc_ids is None else set(doc_ids)
    id_type = "long" if not doc_ids or isinstance(doc_ids[0], int) else "string"

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                offsets = np.cumsum(file.n_tokens) - file.n_tokens
                at = [i for i, d in enumerate(file.doc_ids.to_pylist()) if wanted is None or d in wanted]
                for some in np.split(np.array(at, int), np.flatnonzero(np.diff(offsets[at] * 4 // READ_BYTES)) + 1):
                    yield pa.record_batch({
                        "file": pa.array([name] * len(some), pa.string()),
                        "doc_id": file.doc_ids.take(pa.array(some)).combine_chunks(), "offset": pa.array(offsets[some]),
                        "n_tokens": pa.array(file.n_tokens[some]),
                        "ids": pa.array([file.ids(i) for i in some.tolist()], pa.binary())})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "content")
    return files.mapInArrow(unpack, f"file string, doc_id {id_type}, offset long, n_tokens long, ids binary")


def document_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before it, to rows of ``read_token_files``.

    Only the total of each file takes part in the ordered sum.
    """
    place = [F.regexp_extract("file", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", g).cast("long") for g in (1, 2)]
    totals = documents.groupBy("file").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("total")) \
        .withColumn("before", F.coalesce(F.sum("total").over(
            W.partitionBy(F.lit(0)).orderBy(*place).rowsBetween(W.unboundedPreceding, -1)), F.lit(0).cast("long")))
    return documents.join(totals.select("file", "before"), "file") \
        .withColumn("start", F.col("before") + F.col("offset")).drop("before")
