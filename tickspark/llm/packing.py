"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.llm.ranking import running_total
from tickspark.llm.storage import stored
from tickspark.llm.tokens import encoder
from tickspark.llm.words import blocks
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: Stretches of a table that are packed one after another, where its order counts.
STRETCHES = 50


def exact_fill(gap: int, available: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first.

    ``available`` has how many pieces of each length are left.
    """
    if available[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        half = np.arange(total - 1, (total - 1) // 2, -1)
        good = half[(available[half] > 0) & (available[total - half] > (half * 2 == total))]
        return [int(good[0]), total - int(good[0])] if len(good) else None

    if gap > 1 and (two := pair(gap)):
        return two
    for first in np.flatnonzero(available[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * first < gap:
            break
        available[first] -= 1
        two = pair(gap - first)
        available[first] += 1
        if two:
            return [first, *two]
    return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(how many sequences, lengths of the pieces in each) that use up ``counts`` of each length.

    The longest piece left opens a sequence. Lengths whose sum fills the gap exactly close it;
    while there are none, the longest piece that fits goes in. Each line is used as often as
    its pieces last, so the work depends on the number of lengths, not of pieces.
    """
    counts = counts.copy()
    plan = []
    while counts.any():
        items: list[int] = []
        gap = capacity
        while gap:
            fits = np.flatnonzero(counts[: gap + 1])
            if not len(fits):
                break
            more = exact_fill(gap, counts) if items and gap <= 3 * fits[-1] else None
            more = more or [int(fits[-1])]
            items += more
            for x in more:
                counts[x] -= 1
            gap -= sum(more)
        for x in items:
            counts[x] += 1
        lengths, each = np.unique(items, return_counts=True)
        times = int((counts[lengths] // each).min())
        counts[lengths] -= times * each
        plan.append((times, items))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, stretch[, ids]): each text's ids and ``end_id``, cut where longer than ``capacity``.

    The first piece takes what is over, so all others are full. A null text is empty and has
    ``end_id`` alone. ``docs`` has (doc_id, text, stretch).
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, stretch int" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            names, stretches = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for at, texts in blocks(batch.column(1)):
                rows = []
                own_rows = slice(at, at + len(texts))
                for name, stretch, ids in zip(names[own_rows], stretches[own_rows], encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        own = ids[a:b]
                        rows.append((name, piece, a, b - a, zlib.crc32(own), stretch, *[own.astype(np.int32)] * with_ids))
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=False)], names=["doc_id", "piece", "start", "length", "ids_crc32", "stretch", "ids"][: 6 + with_ids])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("stretch").cast("int")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False, stretch: Column | None = None) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into as few sequences as it can.

    Returns the columns of ``token_pieces`` but ``stretch``, with ``sequence_id`` and
    ``offset``, the piece's place there. The plan is made from the number of pieces of each
    length, at most ``capacity`` numbers; each piece finds its place by its rank among those of
    its length. With ``stretch``, a number from 0 to ``STRETCHES`` - 1 for each row, each stretch
    is packed on its own and a later one has later sequences. An empty table gives an empty
    result; repeated rows are packed each.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", (F.lit(0) if stretch is None else stretch).alias("stretch"))
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "packing")
    counts = np.zeros((1 if stretch is None else STRETCHES, capacity + 1), np.int64)
    for part, length, count in pieces.groupBy("stretch", "length").count().collect():
        counts[part, length] = count
    slots, sequence = [], 0
    taken = np.zeros_like(counts)
    for part, own in enumerate(counts):
        for times, items in packing_plan(own, capacity):
            offset = 0
            for length in items:
                slots.append((part * (capacity + 1) + length, taken[part, length], sequence, offset))
                taken[part, length] += times
                offset += length
            sequence += times
    table = np.array(slots, np.int64).reshape(-1, 4)
    before = np.cumsum(counts) - counts.ravel()  # pieces of earlier stretches and shorter lengths
    first = before[table[:, 0]] + table[:, 1]
    order = np.argsort(first)
    first, table = first[order], table[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(part: pd.Series, length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = before[part.to_numpy() * (capacity + 1) + length.to_numpy()] + rank.to_numpy()
        slot = np.searchsorted(first, at, "right") - 1
        return pd.DataFrame({"sequence_id": table[slot, 2] + at - first[slot], "offset": table[slot, 3]})

    ranked = running_total(pieces, ["stretch", "length"], 1, ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_place", place("stretch", "length", "_rank")).select(*[x for x in pieces.columns if x != "stretch"], "_place.*")


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack a table read from Parquet files so that sequences follow the order in which its rows were written.

    The order is that of the files' names and of the rows in each. Inside a stretch, a
    ``STRETCHES``-th of the rows, it gives way to full sequences.
    """
    placed = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").count()  # one row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(Window.partitionBy()).alias("total"))
    stretch = F.floor((F.col("before") + F.col("row")) * STRETCHES / F.col("total"))
    return pack_documents(placed.join(F.broadcast(files), "file"), tokenizer, capacity, stretch=stretch)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2048 tokens of the byte-level vocabulary of 50,257 ids."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
