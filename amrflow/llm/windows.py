"""Names for the windows of a byte string, by prefix doubling.

A window's name is mixed from the names of two shorter windows that cover it,
so all windows of 1, 2, 4, ... bytes are named in a few passes over an array.
Equal windows have equal names wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 32  # bytes of the strings that serve as anchors
BLOCK = 8  # neighbouring windows that are first judged together
SLICE = 1 << 20  # window starts handled at once


class WindowNames:
    """Names of windows of ``length`` bytes and the anchor inside each."""

    def __init__(self, length: int):
        import numpy as np

        if length <= GRAM:
            raise ValueError(f"length must exceed {GRAM}")
        draw = np.random.default_rng(length)
        self.length = length
        self.byte = draw.integers(0, 1 << 64, 256, np.uint64)
        self.factors = draw.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)

    def doubled(self, text, lengths: tuple[int, ...]):
        """Names of all windows of each of ``lengths`` in the byte array ``text``, in one doubling."""
        import numpy as np

        h, size, step, out = self.byte[text], 1, 0, {}
        while True:
            for length in lengths:
                if size <= length < 2 * size:
                    rest = length - size
                    names = h[:len(h) - rest] * self.factors[32 + step] + h[rest:]
                    names ^= names >> np.uint64(31)
                    out[length] = names * self.factors[33 + step]
            if len(out) == len(lengths):
                return [out[length] for length in lengths]
            h = h[:-size] * self.factors[step] + h[size:]
            size, step = size * 2, step + 1

    def runs(self, text):
        """Runs of window starts in the byte array ``text`` that share an anchor.

        The anchor of a window is its string of GRAM bytes with the smallest
        name, the leftmost of equals, so it depends on the window's bytes only.
        Gives arrays ``first``, ``last`` (window starts), ``anchor`` (position),
        ``gram`` (the anchor's name), ``whole`` (the name of all bytes that the
        run's windows cover, with the anchor's place in them), then the names of
        all windows and of all strings BLOCK - 1 bytes shorter.
        """
        import numpy as np

        gram, core, names = self.doubled(text, (GRAM, self.length - BLOCK + 1, self.length))
        place = np.uint64(2 * SLICE - 1)
        low = gram & ~place | np.arange(len(gram), dtype=np.uint64)
        span, reach = self.length - GRAM + 1, 1
        while reach * 2 <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if span > reach:
            low = np.minimum(low[:len(low) - (span - reach)], low[span - reach:])
        anchors = (low & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        whole = names[first] * self.factors[60] + names[last]
        whole = (whole ^ whole >> np.uint64(30)) * self.factors[61] + (
            (anchor - first) * self.length + last - first).astype(np.uint64)
        return first, last, anchor, gram[anchor], whole, names, core


BITS = 1 << 27


def slot(row, place):
    """Bit that stands for a place in a document, for columns as for integer arrays."""
    return (row % 134_217_689 * 1_048_583 + place * 7_919) % BITS


def marked(places: DataFrame):
    """Bitmap of BITS bits, as longs, of the ``row`` and ``place`` pairs in ``places``."""
    import numpy as np

    at = places.select(slot(F.col("row"), F.col("place")).alias("slot"))
    held = at.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[held["word"].to_numpy()] = held["bits"].to_numpy()
    return bits


def has(bits, row: int, places):
    """Which ``places`` of a document may be marked."""
    at = slot(row, places)
    return bits[at >> 6] >> (at & 63) & 1 == 1
