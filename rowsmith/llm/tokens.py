"""Byte-level BPE of whole texts from tables of their pieces.

The tokenizer first cuts a text into pieces (a word with the blank before it, a number, a run
of marks or of blanks) and encodes each by itself. Pieces repeat, so a worker computes what it
needs of each different piece once and keeps it in a bounded table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# How a byte-level tokenizer with its own pattern cuts texts.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Limits of a worker's table; longer pieces are computed each time.
TABLE_PIECES, PIECE_CHARS = 1_200_000, 48


class PieceTable(dict):
    """What `compute` gives for a piece, kept for pieces of common length.

    When half of the room is full, only pieces that are used again are taken over.
    """

    def __init__(self, compute: Callable[[str], bytes], size: int = TABLE_PIECES):
        super().__init__()
        self.compute, self.half, self.older = compute, max(1, size // 2), {}

    def __missing__(self, piece: str) -> bytes:
        value = self.older.get(piece) or self.compute(piece)
        if len(piece) <= PIECE_CHARS:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    letters, spare = [], 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or byte >= 0xAE:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class Pieces:
    """Cuts texts exactly as the tokenizer of a file does.

    `parts` separates the names of special tokens from the text around them, and `cut` gives
    the pieces of a part. The pattern above runs in another library than the tokenizer's own,
    with other Unicode tables. So each character is tried once in both; a text with one that
    they class differently is cut by the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"not a byte-level BPE without added blanks: {path}")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"special tokens that take in their surroundings: {path}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self._names = regex.compile("|".join(map(regex.escape, names))) if names else None
        self._find = regex.compile(PATTERN).findall
        self._alike: set[str] = set()
        self._letters = dict(enumerate(byte_letters()))

    def _own_cut(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _cut_alike(self, char: str) -> bool:
        # Beside a letter, a number and a mark, the cuts show which kind the character is.
        sample = f"a{char}a {char}1{char}!{char}"
        return self._find(sample) == self._own_cut(sample)

    def cut(self, text: str) -> list[str]:
        if not text.isascii():
            new = set(text) - self._alike
            self._alike.update(c for c in new if self._cut_alike(c))
            if not new <= self._alike:
                return self._own_cut(text)
        return self._find(text)

    def spelled(self, piece: str) -> str:
        """The piece with a letter for each byte, as in the vocabulary."""
        return piece.encode("utf-8").decode("latin-1").translate(self._letters)

    def parts(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Each stretch of plain text with the special token after it, None at the end."""
        at = 0
        for name in self._names.finditer(text) if self._names else ():
            yield text[at: name.start()], name.group()
            at = name.end()
        yield text[at:], None


class TokenIds:
    """The ids of whole texts, each different piece encoded once."""

    def __init__(self, path: str, table_size: int = TABLE_PIECES):
        self.pieces = Pieces(path)
        merge, spelled = self.pieces.tokenizer.model.tokenize, self.pieces.spelled
        self.table = PieceTable(lambda piece: array("I", [t.id for t in merge(spelled(piece))]).tobytes(), table_size)

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit numbers."""
        found = []
        for plain, special in self.pieces.parts(text):
            found.extend(map(self.table.__getitem__, self.pieces.cut(plain)))
            if special is not None:
                found.append(array("I", [self.pieces.special[special]]).tobytes())
        return b"".join(found)


@lru_cache(maxsize=2)
def token_ids(folder: str, name: str = "byte_bpe_50k.json") -> TokenIds:
    """The encoder of a tokenizer file, one for each worker."""
    return TokenIds(os.path.join(folder, name))
