"""Packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.tables import key_runs, prepare, written
from rowsmith.llm.tokens import token_ids

CAPACITY = 2048
END_ID = 0
# Pieces packed together in one task. A share of the table is packed on its own, which leaves at most one sequence of it part empty.
SHARE_PIECES = 100_000
# Pieces of up to this part of a sequence fill gaps; the larger ones are rounded up to so many sizes.
SMALL_PART, SIZES = 3, 1024


def _cut(folder: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(folder)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(np.frombuffer(ids_of(text or ""), dtype=np.uint32), np.uint32(END_ID)).astype("<u4", copy=False)
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["id", "piece", "start", "length", "ids_crc32"])

    return cut


def _fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """How many of each size fill `room` best, from what is left of them."""
    within = (1 << (room + 1)) - 1
    reached = [1]  # sums as bits, after each size
    for size, count in zip(sizes, counts):
        sums = reached[-1]
        for _ in range(min(count, room // size)):
            more = (sums | sums << size) & within
            if more == sums:
                break
            sums = more
        reached.append(sums)
    total, taken = reached[-1].bit_length() - 1, {}
    for k in range(len(sizes) - 1, -1, -1):
        while not reached[k] >> total & 1:
            total -= sizes[k]
            taken[k] = taken.get(k, 0) + 1
    return taken


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece, by linear grouping.

    Large pieces are sorted and cut into groups of equal number; each counts as long as the
    longest of its group. For these few sizes, the fullest configuration around the largest
    size left is used as often as the counts allow. Then the pieces take their groups'
    places with their real lengths, and small pieces go where they leave the least room.
    """
    order = np.argsort(lengths, kind="stable")
    small = order[lengths[order] <= capacity // SMALL_PART]
    large = order[len(small):]
    groups = [g.tolist() for g in np.array_split(large, min(SIZES, len(large)) or 1) if len(g)]
    sizes = [int(lengths[g[-1]]) for g in groups]
    bins: list[list[int]] = []
    while groups:
        counts = [len(g) for g in groups]
        counts[-1] -= 1
        taken = _fullest(sizes, counts, capacity - sizes[-1])
        taken[len(sizes) - 1] = taken.get(len(sizes) - 1, 0) + 1
        for _ in range(min(len(groups[k]) // n for k, n in taken.items())):
            bins.append([groups[k].pop() for k, n in taken.items() for _ in range(n)])
        left = [k for k, g in enumerate(groups) if g]
        groups, sizes = [groups[k] for k in left], [sizes[k] for k in left]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # a bit for each room that some sequence has
    for b, members in enumerate(bins):
        room = capacity - int(lengths[members].sum())
        by_room[room].append(b)
        open_rooms |= 1 << room
    for piece in small[::-1].tolist():
        size = int(lengths[piece])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
            bins[b].append(piece)
        else:
            room, b = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(b)
        open_rooms |= 1 << (room - size)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for b, members in enumerate(bins):
        sequence[members] = b
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return sequence, offset


def _pack_shares(capacity: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "piece", "start", "length", "ids_crc32"]
        for share, columns in key_runs(batches, "share", names):
            sequence, offset = pack(np.array(columns[3], dtype=np.int64), capacity)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(sequence + (share << 32)), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, share_pieces: int = SHARE_PIECES) -> DataFrame:
    """Place every document, as token ids with an end id, in sequences of `capacity` tokens.

    Longer documents are cut into full pieces, of which the first may be shorter; others stay
    whole. Returns a row for each piece: the id column, piece (from 0), start (the document's
    ids before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there). A null or empty text is the end id alone. The name
    of a special token within a text gives that token's id.
    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    columns = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = written(texts.mapInArrow(_cut(tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), columns), "pieces")
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    shares = max(1, -(-rest.count() // share_pieces))
    # Dealt by the row's place in the written table, so rows of one id or text are spread as well.
    rest = rest.withColumn("share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))
    placed = rest.repartition("share").sortWithinPartitions("share").mapInArrow(_pack_shares(capacity), columns + ", sequence_id long, offset long")
    # A full piece is a sequence of its own.
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(alone).withColumnRenamed("id", id_col)
