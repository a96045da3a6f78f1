"""Packing documents into fixed-length training sequences by minimum bin slack.

Each task packs the documents it reads. Documents longer than a sequence fill whole sequences first;
what is left of them, and all shorter documents, wait in a pool. To fill a sequence, the longest
waiting piece is taken, and a subset-sum over the lengths of the others (a big integer is the set of
reachable sums) finds the combination that comes closest to the free space. A combination is used as
often as the waiting pieces allow. Only where no combination fills a sequence, the gap is filled by
cutting one more piece. The last tokens of a task become sequences of a power of two, which need no
padding.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import column, read_documents
from tripframe.llm.tokens import encoded, encoder

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Tokens that wait in a task's pool before it is packed.
POOL_TOKENS = 4_000_000
PACKED = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def fill(room: int, counts: Counter) -> Counter:
    """The multiset of lengths from ``counts`` whose sum comes closest to ``room`` without passing it."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:  # counts as sums of powers of two
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left, times = left - times, times * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return used


class Packer:
    """Turns (document, tokens) into pieces placed in sequences; ``emit(sequence pieces)`` gets each."""

    def __init__(self, emit: Callable[[list], None], size: int = SEQUENCE) -> None:
        self.emit, self.size, self.waiting, self.tokens = emit, size, defaultdict(list), 0

    def add(self, document: object, tokens: int) -> None:
        start = 0
        while tokens - start >= self.size:
            self.emit([(document, start, self.size)])
            start += self.size
        self._wait((document, start, tokens - start))

    def _wait(self, piece: tuple) -> None:
        if piece[2]:
            self.waiting[piece[2]].append(piece)
            self.tokens += piece[2]

    def flush(self, last: bool = False) -> None:
        """Pack the pool; less than one sequence stays, or with ``last`` nothing."""
        counts = Counter({length: len(pieces) for length, pieces in self.waiting.items()})
        take = lambda length: self.waiting[length].pop()
        while self.tokens >= self.size:
            longest = max(x for x, n in counts.items() if n)
            counts[longest] -= 1
            used = fill(self.size - longest, counts)
            counts[longest] += 1
            used[longest] += 1
            gap = self.size - sum(x * n for x, n in used.items())
            for _ in range(1 if gap else min(counts[x] // n for x, n in used.items())):
                pieces = [take(x) for x, n in used.items() for _ in range(n)]
                counts -= used
                self.tokens -= self.size - gap
                if gap:
                    document, start, length = take(cut := max(counts))
                    counts[cut] -= 1
                    self.tokens -= length
                    pieces.append((document, start, gap))
                    self._wait((document, start + gap, length - gap))
                    counts[length - gap] += 1
                self.emit(pieces)
        if last:
            rest = [p for pieces in self.waiting.values() for p in pieces]
            self.waiting.clear()
            while self.tokens:
                pieces, room = [], 1 << self.tokens.bit_length() - 1
                self.tokens -= room
                while room:
                    document, start, length = rest.pop()
                    part = min(room, length)
                    pieces.append((document, start, part))
                    room -= part
                    if length > part:
                        rest.append((document, start + part, length - part))
                self.emit(pieces)


def _packed(path: str, size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stop = encoder(path, word_level=True), end.to_bytes(4, "little")
        rows, number = [], TaskContext.get().partitionId() << 33

        def emit(pieces: list) -> None:
            nonlocal number
            offset = 0
            for (doc, ids), start, length in pieces:
                rows.append((doc, start, len(ids) // 4, number, offset, ids[4 * start : 4 * (start + length)]))
                offset += length
            number += 1

        def ready() -> pa.RecordBatch:
            names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 6
            out = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            rows.clear()
            return out

        packer = Packer(emit, size)
        for doc, ids in encoded(batches, encode):
            packer.add((doc, ids + stop), len(ids) // 4 + 1)
            if packer.tokens >= POOL_TOKENS:
                packer.flush()
            if len(rows) >= 2000:
                yield ready()
        packer.flush(last=True)
        yield ready()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END_OF_DOCUMENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    Returns doc_id, start (the document's tokens before the piece), doc_tokens (of the whole document
    with its end id), sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit).
    Every token lies in exactly one piece. Sequences are full, but for at most a dozen per task whose
    length is a smaller power of two. A null or empty text is a document of its end id alone; a null
    id is kept as null; an empty table gives no sequences.
    """
    named = docs.select(column(doc_id).cast("long"), column(text))
    return named.mapInArrow(_packed(tokenizer, size, end), PACKED)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_documents(spark, tables_dir), path)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
