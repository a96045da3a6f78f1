"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes, so their token ends are two sorted lists. Merging them, smallest first,
visits every pair of tokens that overlap. The merge is cut on diagonals into pieces of equal length, whose starts binary
searches find; all pieces then advance together, one numpy step for all, whatever the lengths of the texts.
Ends that both lists hold part the tokens into groups; a group that crosses a cut is put together by counting ends.

Pairs of ids that are often linked translate one vocabulary into the other, so links are counted over the corpus.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.text import column, read_documents, text_chunks
from tripframe.llm.tokens import encoder
from tripframe.session import work_path

STEPS = 512
#: Counts of this many of the commonest pairs go to every task (16 MB); rarer ones are joined.
COMMON_PAIRS = 1 << 20
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, counts array<long>"
_SPACE = "\u2581"  # how the piece tokenizer writes a space


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all pairs of tokens that overlap, in order, and whether both tokens end there.

    Both arrays hold ascending byte offsets of token ends, and end alike.
    """
    total = len(ends_a) + len(ends_b)
    cuts = np.arange(0, total, steps)
    low, high = np.maximum(0, cuts - len(ends_b)), np.minimum(cuts, len(ends_a))
    while (unsettled := np.flatnonzero(low < high)).size:
        middle = (low[unsettled] + high[unsettled]) // 2
        before = ends_a[middle] <= ends_b[cuts[unsettled] - 1 - middle]
        low[unsettled[before]], high[unsettled[~before]] = middle[before] + 1, middle[~before]
    a, b = low, cuts - low
    far = np.iinfo(np.int64).max
    ends_a, ends_b = np.append(ends_a, far), np.append(ends_b, far)
    path = np.empty((min(steps, total), len(cuts)), np.int64)
    for step in range(len(path)):
        if step == total - cuts[-1]:  # the last piece is the shortest
            a, b = a[:-1], b[:-1]
        path[step, : len(a)] = a
        from_a = ends_a.take(a) <= ends_b.take(b)
        a, b = a + from_a, b + ~from_a
    a = path.T.ravel()[:total]
    b = np.arange(total) - a  # a step takes one token
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    end_a, end_b = ends_a.take(a), ends_b.take(b)
    linked = (starts_a.take(a) < end_b) & (starts_b.take(b) < end_a) & (end_a < far) & (end_b < far)
    return a[linked], b[linked], (end_a == end_b)[linked]


class Aligner:
    """Tokens of texts under a byte-level tokenizer (a) and a piece tokenizer (b), and their links.

    No piece may span the start of a word: each distinct word is then encoded once and remembered.
    """

    def __init__(self, bytes_file: str, pieces_file: str, remember: int = 300_000) -> None:
        import sentencepiece

        self._encode_a = encoder(bytes_file, word_level=False)
        self._tokens_a = self._encode_a.spellings()
        self._keeps_bytes = self._encode_a.keeps_bytes()
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._tokens_b = [bytes([int(n[3:5], 16)]) if self._pieces.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self._space = self._pieces.piece_to_id(_SPACE)
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError(f"{pieces_file} has pieces that span words")
        self._words, self._remember = regex.compile(" *[^ ]+| +$"), remember
        self._memory: dict[str, bytes] = {}
        self._altered: set[str] = set()  # remembered words that their pieces don't spell
        self.sizes = len(self._tokens_a), len(self._tokens_b)
        self._lengths = [np.array([len(t) for t in tokens]) for tokens in (self._tokens_a, self._tokens_b)]
        self._written = [f"{i}{sign}" for n, signs in zip(self.sizes, (",|", ",;")) for i in range(n) for sign in signs]

    def _encode_b(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Ids of texts that start with the space that the tokenizer puts before a text, and whether they spell each word."""
        split = [self._words.findall(text) for text in texts]
        words = set().union(*split)
        new = [word for word in words if word not in self._memory]
        if len(self._memory) + len(new) > self._remember:
            self._memory, self._altered, new = {}, set(), list(words)
        for word, ids in zip(new, self._pieces.encode([word[1:] for word in new])):
            self._memory[word] = array("I", ids).tobytes()
            if b"".join(map(self._tokens_b.__getitem__, ids)) != word.encode():
                self._altered.add(word)
        self._memory[" "] = array("I", [self._space]).tobytes()
        self._altered.discard(" ")
        return [(b"".join(map(self._memory.__getitem__, words)), self._altered.isdisjoint(words)) for words in split]

    def _tokens(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids under both; none where the tokens of one don't spell the text."""
        spaced = [" " + text for text in texts]
        for text, a, (b, spelled) in zip(spaced, self._encode_a(spaced), self._encode_b(spaced)):
            if not (spelled and self._keeps_bytes):
                sides = ((self._tokens_a, a), (self._tokens_b, b))
                spelled = all(b"".join(map(tokens.__getitem__, memoryview(ids).cast("I"))) == text.encode() for tokens, ids in sides)
            yield (a, b) if spelled and text != " " else (b"", b"")

    def __call__(self, texts: list[str]) -> list[pa.Array]:
        """Per text: numbers of tokens a and b, groups and links, the groups as text, linked pairs and their counts."""
        sides = list(zip(*self._tokens(texts)))
        (ids_a, ids_b), (n_a, n_b) = zip(
            *((np.frombuffer(b"".join(side), "<u4").astype(np.int64), np.array([len(ids) // 4 for ids in side])) for side in sides)
        )
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (ids_a, ids_b)))
        a, b, closing = overlaps(ends_a, ends_b)
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[a[closing]] = last_b[b[closing]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text_a = np.repeat(np.arange(len(texts)), n_a)

        # Every group is written as its tokens a, then its tokens b.
        behind_a, behind_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + behind_b[group_a]] = 2 * ids_a + last_a
        order[np.arange(len(ids_b)) + behind_a[group_b + 1]] = 2 * (ids_b + self.sizes[0]) + last_b
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(map(self._written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip([0, *stops], stops)]

        pairs = self.sizes[0] * self.sizes[1]
        linked, counts = np.unique(text_a[a] * pairs + ids_a[a] * self.sizes[1] + ids_b[b], return_counts=True)
        offsets = np.searchsorted(linked, np.arange(len(texts) + 1) * pairs).astype(np.int32)
        n_groups, n_links = (np.bincount(of, minlength=len(texts)) for of in (text_a[last_a], text_a[a]))
        lists = (pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (linked % pairs, counts))
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(groups), *lists]


@lru_cache(maxsize=1)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return Aligner(bytes_file, pieces_file)


def align_documents(docs: DataFrame, bytes_file: str, pieces_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every document under two tokenizers, in groups that end at the same byte.

    Columns: ``row`` (a number of its own), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens that overlap),
    ``groups`` (``a1,a2|b1;a3|b2``), ``pairs`` (each linked pair of ids once, as ``a * size of b + b``) and their ``counts``.
    A text that is null or empty, or that one of the tokenizers alters, has no tokens. Ids may be null or repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(bytes_file, pieces_file)
        for keys, texts in text_chunks(batches):
            rows, ids = (pa.array(of, pa.int64()) for of in zip(*((key["row"], key["id"]) for key in keys)))
            yield pa.record_batch([rows, ids, *align(texts)], names=[part.split()[0] for part in ALIGNED.split(", ")])

    key = F.struct(F.monotonically_increasing_id().alias("row"), column(doc_id).cast("long").alias("id"))
    return docs.select(key.alias("key"), column(text).alias("text")).mapInArrow(run, ALIGNED)


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of pairs within a batch, before they are exchanged."""
    for batch in batches:
        pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        n = np.bincount(place, batch.column("counts").flatten().to_numpy(zero_copy_only=False), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs, pa.int64()), pa.array(n)], names=["pair", "n"])


def count_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, best): links of each pair of ids over all documents; ``best`` where no other id a has more with that id b."""
    totals = aligned.select("pairs", "counts").mapInArrow(_sum_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    keyed = totals.withColumn("b", F.col("pair") % size_b)
    most = keyed.groupBy("b").agg(F.max("n").alias("most"))
    return keyed.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, links: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` (links of the best pairs) and ``count_sum`` (sum over links of their pair's count).

    Both tables must be stored ones. The ``common`` commonest pairs are looked up in place; the others, each rare,
    are joined by pair.
    """
    spark = aligned.sparkSession
    top = links.orderBy(F.desc("n"), "pair").limit(common).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            lists = batch.column("pairs")
            pairs, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "counts"))
            of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            place = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
            found = pair[place] == pairs if len(pair) else np.zeros(len(pairs), bool)
            sums = []
            for value in (best, n):
                sums.append(np.zeros(len(lists), np.int64))
                np.add.at(sums[-1], of[found], counts[found] * value[place[found]])
            offsets = np.append(0, np.cumsum(np.bincount(of[~found], minlength=len(lists)))).astype(np.int32)
            rest = (pa.ListArray.from_arrays(offsets, pa.array(values[~found], pa.int64())) for values in (pairs, counts))
            yield pa.record_batch([batch.column("row"), *map(pa.array, sums), *rest], names=["row", "n_best", "count_sum", "pairs", "counts"])

    scored = aligned.select("row", "pairs", "counts").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, counts array<long>"
    )
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.counts").alias("count")
    )
    sums = rare.join(links, "pair").select(
        "row", F.when(F.col("best"), F.col("count")).otherwise(0).alias("n_best"), (F.col("count") * F.col("n")).alias("count_sum")
    )
    totals = scored.select("row", "n_best", "count_sum").unionByName(sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(totals, "row")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token groups and links of every document between a byte-level and a piece tokenizer, with their corpus-wide counts."""
    folder, tokenizers = work_path(spark, "alignment"), os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(read_documents(spark, tables_dir), *files).withColumn("groups_sha256", digest).drop("groups")
    aligned.write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    count_links(aligned, aligner(*files).sizes[1]).write.parquet(f"{folder}/links")
    return score_links(aligned, spark.read.parquet(f"{folder}/links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
