"""Token ids as Arrow files of equal-length sequences.

The tokens of all documents, in ascending order of their ids, run through the files without a gap.
A file is Arrow's stream format with a footer; its batches hold fixed-size lists ``ids`` and
``mask`` (true where a token lies, false in the padding that ends a file), so any sequence is read
by its number from a memory-mapped file without copying or decoding. An index table beside the files
says where each document lies.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import column, read_documents
from tripframe.llm.tokens import encoded, encoder
from tripframe.session import work_path

SEQUENCE = 2048
SEQUENCES_IN_BATCH = 256
END_OF_DOCUMENT = 0
INDEX = "doc_id long, file string, part int, first long, n_tokens long"


class SequenceFile:
    """Writes a run of tokens as batches of fixed-size sequences with masks."""

    def __init__(self, folder: str, name: str, width: np.dtype, size: int) -> None:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        self.size, self.width, self.rest, self.tokens, self.written = size, width, [], 0, 0
        ids, mask = pa.list_(pa.from_numpy_dtype(width), size), pa.list_(pa.bool_(), size)
        self._schema = pa.schema([("ids", ids), ("mask", mask)])
        self._stream = store.open_output_stream(f"{path}/{name}")
        self._out = pa.ipc.new_file(self._stream, self._schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.width))
        self.tokens += len(ids)
        if self.tokens - self.written >= self.size * SEQUENCES_IN_BATCH:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        run = np.concatenate(self.rest) if self.rest else np.empty(0, self.width)
        step = self.size * SEQUENCES_IN_BATCH
        whole = len(run) if last else len(run) // step * step
        for i in range(0, whole, step):
            part = run[i : i + step]
            padded = np.zeros(-(-len(part) // self.size) * self.size, self.width)
            padded[: len(part)] = part
            columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(part))]
            self._out.write_batch(
                pa.record_batch([pa.FixedSizeListArray.from_arrays(c, self.size) for c in columns], schema=self._schema)
            )
        self.rest, self.written = [run[whole:]], self.tokens - len(run) + whole

    def close(self) -> None:
        self._write(last=True)
        self._out.close()
        self._stream.close()


def read_tokens(folder: str, name: str) -> Callable[[int, int], np.ndarray]:
    """A function (first, count) -> token ids of a file, memory-mapped where the store allows."""
    store, path = fs.FileSystem.from_uri(folder)
    local = isinstance(store, fs.LocalFileSystem)
    source = pa.memory_map(f"{path}/{name}") if local else store.open_input_file(f"{path}/{name}")
    reader = pa.ipc.open_file(source)
    size = reader.schema.field("ids").type.list_size
    step = size * SEQUENCES_IN_BATCH

    def read(first: int, count: int) -> np.ndarray:
        parts = []
        for b in range(first // step, -(-(first + count) // step)):
            run = reader.get_batch(b).column("ids").flatten().to_numpy(zero_copy_only=True)
            parts.append(run[max(0, first - b * step) : first + count - b * step])
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    return read


def _writer(folder: str, tokenizer: str, size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, context = encoder(tokenizer, word_level=False), TaskContext.get()
        part = context.partitionId()
        name = f"tokens-{part:06d}-{context.taskAttemptId()}.arrow"
        out, rows = None, []
        width = np.dtype(np.uint16 if encode.vocabulary <= 1 << 16 else np.uint32)
        stop = np.array([end], dtype=np.uint32)
        for doc, ids in encoded(batches, encode):
            out = out or SequenceFile(folder, name, width, size)
            rows.append((doc, name, part, out.tokens, len(ids) // 4 + 1))
            out.add(np.concatenate([np.frombuffer(ids, "<u4"), stop]))
        if out:
            out.close()
            types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "file", "part", "first", "n_tokens"]
            )

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, size: int = SEQUENCE, end: int = END_OF_DOCUMENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write ``docs`` under ``folder`` in ascending order of their ids; returns the index table.

    The index names the file of each document, its first token there and its number of tokens, the
    end id included. It is written once, after the files, and names only files of tasks that
    succeeded; a retried task writes a file of its own. Ids take two bytes where the vocabulary
    allows. A null or empty text is an end id alone; null ids come first; an empty table writes an
    empty index.
    """
    named = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text"))
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    ordered = named.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(f"{folder}/tokens", tokenizer, size, end), INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _checksums(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, tokens = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, tokens = file, read_tokens(f"{folder}/tokens", file)
                sums.append(zlib.crc32(tokens(first, count).astype("<u4").tobytes()))
            columns = [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def read_documents_back(folder: str, index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the token files.

    ``start`` counts the tokens of all documents before it; it comes from the files' totals, of
    which there is one per file.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total")).orderBy("part").collect()
    before, at = [], 0
    for row in totals:
        before.append((row["part"], at))
        at += row["total"]
    starts = index.sparkSession.createDataFrame(before, "part int, before long")
    placed = index.join(starts, "part").withColumn("start", F.col("before") + F.col("first"))
    return placed.select("doc_id", "file", "first", "n_tokens", "start").mapInArrow(
        _checksums(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokens_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and report each as read back from them."""
    folder = work_path(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents_back(folder, write_token_files(read_documents(spark, tables_dir), folder, path))
