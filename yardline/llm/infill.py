"""Fill-in-the-middle transformation: texts cut at the ends of lines, sentences or words, with the middle moved last.

Every character has a class that says which unit ends after it. The classes are
kept in a wavelet matrix of two bits a character, in which the number of
characters of a class before any place is found in constant time. Ends of a unit
are the sum over the classes that end it: the end of a line also ends a
sentence and a word. A cut after k units is found by bisection on that sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# What ends after a character: nothing, a word, a sentence and a word, or a line and both.
INNER, WORD, SENTENCE, LINE = range(4)
UNITS = {"word": (WORD, SENTENCE, LINE), "sentence": (SENTENCE, LINE), "line": (LINE,)}
BLANKS, STOPS = [9, 11, 12, 13, 32], [33, 46, 63]


def classes(text: str) -> np.ndarray:
    """The class of every character. A word ends with the last blank after it, a sentence if a stop stands before its blanks."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    line, blank = points == 10, np.isin(points, BLANKS)
    last_blank = blank & ~np.append(blank[1:] | line[1:], False)
    found = np.where(last_blank, WORD, INNER).astype(np.uint8)
    # The last character before a run of blanks tells whether a sentence ends with the run.
    place = np.arange(len(points))
    solid = np.maximum.accumulate(np.where(blank, -1, place)) if len(points) else place
    ends = np.flatnonzero(last_blank & (solid >= 0))
    found[ends[np.isin(points[solid[ends]], STOPS)]] = SENTENCE
    found[line] = LINE
    return found


class Bits:
    """A bit vector with the number of ones before any place: packed bits and a count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
        self.words, self.before = packed, np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))

    def ones(self, i: int) -> int:
        word, bit = divmod(i, 64)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << bit) - 1)).bit_count()


class WaveletMatrix:
    """Ranks over a sequence of classes 0 to 3: one bit vector per binary digit, the second sorted by the first."""

    def __init__(self, found: np.ndarray):
        high = found > 1
        self.size, self.zeros, self.high = len(found), int(len(found) - high.sum()), Bits(high)
        self.low = Bits(np.concatenate([found[~high], found[high]]) & 1 == 1)

    def rank(self, kind: int, i: int) -> int:
        """How many of the first ``i`` characters have the class."""
        ones = self.high.ones(i)
        start, end = (self.zeros, self.zeros + ones) if kind > 1 else (0, i - ones)
        set_bits = self.low.ones(end) - self.low.ones(start)
        return set_bits if kind & 1 else end - start - set_bits


@dataclass
class Cuts:
    """Places in one text where units of a kind end. A text that does not end with a unit has one more, unfinished."""

    matrix: WaveletMatrix
    kinds: tuple[int, ...]

    def ended(self, i: int) -> int:
        return sum(self.matrix.rank(kind, i) for kind in self.kinds)

    def units(self) -> int:
        size = self.matrix.size
        return self.ended(size) + (size > 0 and self.ended(size) == self.ended(size - 1))

    def after(self, k: int) -> int:
        """The number of characters in the first ``k`` units."""
        low, high = 0, self.matrix.size
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.ended(middle) < k else (low, middle)
        return low


def infilled(text: str, key: str, unit: str = "line", percent: int = 100,
             suffix_first: int = 50) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of the prefix and of the middle, and the new text.

    Both cuts and the form come from the SHA-256 digest of ``key``. ``percent`` of
    the texts are transformed, and of these ``suffix_first`` per cent have the
    suffix before the prefix ('spm', else 'psm'). A text stays 'plain' when it is
    empty or holds a mark itself.
    """
    cuts = Cuts(WaveletMatrix(classes(text)), UNITS[unit])
    n, digest = cuts.units(), hashlib.sha256(key.encode()).digest()
    first, second, drawn, order = (int.from_bytes(digest[4 * i : 4 * i + 4], "big") for i in range(4))
    if not text or drawn % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (cuts.after(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return n, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def transform(docs: DataFrame, seed: int = 7, unit: str = "line", percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Columns doc_id, n_units, form, prefix_chars, middle_chars and output of every document.

    Cuts depend on the seed and the id only, so a repeated run gives the same
    texts. A null text counts as empty and a null id as an empty one; repeated
    rows are transformed each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [infilled(t or "", f"{seed}:{'' if i is None else i}", unit, percent, suffix_first)
                    for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a transformed one."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        at, middle = F.locate(second, output), F.locate(MIDDLE, output)
        begin = len(first) + 1
        return (F.substring(output, F.lit(begin), at - begin),
                F.substring(output, at + len(second), middle - at - len(second)),
                F.substring(output, middle + len(MIDDLE), F.length(output)))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", psm).when(form == "spm", F.concat(prefix, middle, suffix)).otherwise(output)
