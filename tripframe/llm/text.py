"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(name: str) -> Column:
    """A column by its exact name, dots and other odd characters included."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_key(doc_id: str, text: str) -> Column:
    """A key for rows whose ids may be missing or repeated: by id, rows without one last, then by text.

    Only rows with the same id and the same text share a key.
    """
    one = column(doc_id)
    return F.struct(one.isNull().alias("no_id"), one.alias("id"), F.xxhash64(column(text)).alias("text_hash"))


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8; none for null."""
    return text.encode().split() if text else []


def text_chunks(batches: Iterable, chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null: empty) of Arrow batches with columns (id, text), about ``chars`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
