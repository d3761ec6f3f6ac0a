"""Exact token counts at every prefix of a text, by dynamic programming over its characters.

The last token of a prefix is the one token that ends there and may follow the last token of
what is before it. So the count at a prefix is one more than at a shorter one, and a single
pass gives the counts of all prefixes. They answer how long a text is, how many tokens its
first n characters take and where to cut it for a budget, without encoding it again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rowsmith.llm.tables import prepare
from rowsmith.llm.tokens import PIECE_CHARS, TABLE_PIECES, Pieces, PieceTable

# Pairs of tokens of which a worker remembers whether they may stand side by side.
PAIRS = 1_000_000
# Characters whose counts go back to Spark in one batch.
BATCH_CHARS = 4_000_000


def _packed(counts: list[int]) -> bytes:
    """One byte for each count where the piece is of common length, so below 256 tokens; else four."""
    return bytes(counts) if len(counts) <= PIECE_CHARS else array("i", counts).tobytes()


def _unpacked(packed: bytes, chars: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint8 if chars <= PIECE_CHARS else np.int32).astype(np.int32)


class PrefixCounts:
    """The number of tokens of every prefix of a text, as the tokenizer of a file gives it."""

    def __init__(self, path: str, table_size: int = TABLE_PIECES):
        self.pieces = Pieces(path)
        self.table = PieceTable(self._piece_counts, table_size)
        self._vocab = self.pieces.tokenizer.get_vocab(with_added_tokens=False)
        sizes: dict[str, set[int]] = {}
        for token in self._vocab:
            sizes.setdefault(token[-1], set()).add(len(token))
        self._sizes = {letter: sorted(found) for letter, found in sizes.items()}
        self._encode = self.pieces.tokenizer.model.tokenize
        self._pairs: dict[tuple[str, str], bool] = {}
        self._blanks = regex.compile(r"\s{2,}(?=\S)")

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether both stay as they are when they are encoded together."""
        if len(self._pairs) >= PAIRS:
            self._pairs.clear()
        together = [t.value for t in self._encode(before + token)]
        self._pairs[before, token] = together == ([before, token] if before else [token])
        return self._pairs[before, token]

    def _piece_counts(self, piece: str) -> bytes:
        """The count at each character of a piece."""
        if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
            # Cut off after its first letter, an ending is a mark and a letter.
            return _packed([1, 2, 1])
        text = self.pieces.spelled(piece)
        vocab, sizes, pairs = self._vocab, self._sizes, self._pairs
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for size in sizes[text[end - 1]]:
                token = text[end - size: end] if size <= end else None
                if token in vocab:
                    before = last[end - size]
                    fits = pairs.get((before, token))
                    if self._may_follow(before, token) if fits is None else fits:
                        last.append(token)
                        counts.append(counts[end - size] + 1)
                        break
            else:
                raise ValueError(f"no token ends at byte {end} of {piece!r}")
        if len(text) > len(piece):
            ends = accumulate(1 if c < "\x80" else 2 if c < "\u0800" else 3 if c < "\U00010000" else 4 for c in piece)
            counts = [0, *(counts[end] for end in ends)]
        return _packed(counts[1:])

    def _plain_counts(self, text: str) -> np.ndarray:
        """Counts for 0 to len(text) characters of a text without special tokens."""
        counts = np.zeros(len(text) + 1, dtype=np.int32)
        pieces = self.pieces.cut(text)
        if pieces:
            sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            if sizes.max() <= PIECE_CHARS:
                within = _unpacked(b"".join(map(self.table.__getitem__, pieces)), 1)
            else:
                within = np.concatenate([_unpacked(self.table[piece], len(piece)) for piece in pieces])
            whole = within[np.cumsum(sizes) - 1]
            counts[1:] = within + np.repeat(np.cumsum(whole) - whole, sizes)
            # The last of several blanks goes with what follows it; where the text ends, with those before.
            for run in self._blanks.finditer(text):
                counts[run.end()] = counts[run.start()] + _unpacked(self.table[run.group()], run.end() - run.start())[-1]
        return counts

    def __call__(self, text: str) -> np.ndarray:
        """Counts for the first 1, 2, ... characters."""
        found, before = [], 0
        for plain, special in self.pieces.parts(text):
            # Cut off, the name of a special token is plain text.
            counts = self._plain_counts(plain + (special or "")[:-1])
            found.append(counts[1:] + before)
            if special is not None:
                before += int(counts[len(plain)]) + 1
                found.append(np.array([before]))
        return np.concatenate(found).astype(np.int32)


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    """The counter of a tokenizer file, one for each worker."""
    return PrefixCounts(path)


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of = prefix_counts(path)

        def with_counts(rows: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            return pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "counts"])

        for batch in batches:
            texts, kept = batch.column(0), batch.select(range(1, batch.num_columns))
            first, found, chars = 0, [], 0
            for row in range(batch.num_rows):
                found.append(counts_of(texts[row].as_py() or ""))
                chars += len(found[-1])
                if chars >= BATCH_CHARS or row == batch.num_rows - 1:
                    yield with_counts(kept.slice(first, len(found)), found)
                    first, found, chars = row + 1, [], 0

    return count


def count_prefixes(docs: DataFrame, keep: list[str | Column], tokenizer_file: str | None = None, text_col: str = "text") -> DataFrame:
    """The exact token count at every prefix of every text.

    Returns a row for each row: the columns in `keep`, as they are, and `counts`, of which
    element n (from 1) is the number of tokens of the first n characters encoded by
    themselves. A null or empty text has no elements. The name of a special token is one
    token, as by the tokenizer's default. `tokenizer_file` is the path of a byte-level BPE;
    it defaults to byte_bpe_50k.json in the folder in TOKENIZER_DIR.
    """
    prepare(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = docs.select(*keep).schema
    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    return rows.mapInArrow(_count(path), StructType([*kept, StructField("counts", ArrayType(IntegerType()))]))


def total_tokens(counts: Column) -> Column:
    """The tokens of the whole text."""
    return F.when(F.size(counts) > 0, F.element_at(counts, -1)).otherwise(0).cast("long")


def tokens_before(counts: Column, n_chars: int) -> Column:
    """The tokens of the first `n_chars` characters, or of the whole text if it is shorter."""
    return F.when((F.size(counts) > 0) & F.lit(n_chars > 0), F.element_at(counts, F.least(F.size(counts), F.lit(max(n_chars, 1))))).otherwise(0).cast("long")


def chars_within(counts: Column, budget: int) -> Column:
    """The most characters from the start whose encoding takes at most `budget` tokens."""
    from_end = F.array_position(F.transform(F.reverse(counts), lambda c: c <= budget), True)
    return F.when(from_end > 0, F.size(counts) - from_end + 1).otherwise(0).cast("long")
