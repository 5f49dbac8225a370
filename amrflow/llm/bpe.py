"""Byte-level byte-pair encoding read from a ``tokenizers`` JSON file.

A text is cut before every space that a non-space character follows.  The
encoder's own split pattern always starts a piece there, so each chunk can be
encoded alone and remembered: natural text repeats most of its chunks.  A text
with chunks that start with white space (two spaces in a row, a space before a
line break) is encoded whole instead.
"""

from __future__ import annotations

import json

# Characters with Unicode's White_Space property.
WHITE_SPACE = frozenset(map(chr, (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# The split pattern of byte-level encoders: contractions, letters, digits, other signs, white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 400_000  # chunks kept per task before the memory starts anew
LONGEST_REMEMBERED = 64


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def load(path: str) -> dict:
    """The parsed vocabulary file; refuses encoders that are not byte-level BPE."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    kind = (spec.get("pre_tokenizer") or {}).get("type")
    if spec["model"]["type"] != "BPE" or kind != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary without normalizer")
    return spec


def added_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


class Remembering(dict):
    """A dict that computes missing values with ``make`` and keeps those of short keys."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value

    def trim(self) -> None:
        """Start anew once the memory is full; call it between batches."""
        if len(self) > REMEMBERED:
            self.clear()
