"""Packing of documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are the binary digits of
its token count (full sequences first, then ever smaller powers of two). Each
piece is a sequence of its own, and sequences of equal length form a bucket from
which batches are drawn. So no sequence holds tokens of two documents and none
needs padding. The work is one pass without a shuffle.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yardline.llm.byte_bpe import byte_characters

CACHED_WORDS = 1_000_000
BYTE_CHARACTERS = byte_characters()
# Printable ASCII and Latin letters, which lower-case one by one and have no shorter spelling.
LATIN = re.compile("[!-~\u00c0-\u012f\u0131-\u017f]+")
# The split pattern of the vocabulary.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PIECES = ("doc_id {kind}, start long, length long, ids binary, doc_tokens long")


class WordTokens:
    """Token ids of texts, remembered per word.

    For vocabularies that lower-case the text, drop white space and split it by
    `PARTS`, so that each part is encoded by itself. Parts in Latin letters go
    straight to the tokenizer's merge model, any other word through all of it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}
        self.part_ids: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """Ids of one lower-case part, spelled in the vocabulary's byte characters."""
        spelled = part if part.isascii() else "".join(map(BYTE_CHARACTERS.__getitem__, part.encode()))
        self.part_ids[part] = ids = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        return ids

    def learn(self, words: list[bytes]) -> None:
        """Put the ids of all words into the cache."""
        others, known = [], self.part_ids
        for raw in words:
            word = raw.decode()
            if LATIN.fullmatch(word) and "<|" not in word:
                parts = PARTS.findall(word.lower())
                self.ids[raw] = b"".join([known.get(p) or self.part(p) for p in parts])
            else:
                others.append(raw)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.ids.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found, strict=True))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [text.encode().split() for text in texts]
        needed = set().union(*split)
        new = needed.difference(self.ids)
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear()
            self.part_ids.clear()
            new = needed
        self.learn(list(new))
        for words in split:
            yield b"".join(map(self.ids.__getitem__, words))


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of n tokens: full sequences, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


_loaded: dict[str, WordTokens] = {}


def pieces(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Every document's pieces, each with its ids (binary, little-endian unsigned 32-bit).

    Columns doc_id, start (tokens of the document before the piece), length,
    ids, doc_tokens (with the closing `end_id`). A null or empty text is the
    closing id alone. Repeated rows are packed each. `longest` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _loaded:
            _loaded[vocabulary] = WordTokens(vocabulary)
        words = _loaded[vocabulary]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                row, start, length, ids, total = [], [], [], [], []
                for i, tokens in enumerate(words.encode_batch([t or "" for t in part.column(1).to_pylist()])):
                    tokens += end
                    n = len(tokens) // 4
                    sizes = binary_lengths(n, longest)
                    starts = [0, *itertools.accumulate(sizes[:-1])]
                    row += [i] * len(sizes)
                    start += starts
                    length += sizes
                    ids += [tokens[4 * s : 4 * (s + k)] for s, k in zip(starts, sizes, strict=True)]
                    total += [n] * len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int32())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(kind=kind))


def pack(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048) -> DataFrame:
    """The pieces as sequences: adds bucket (log2 of the length), sequence_id and offset.

    Sequence ids are unique and ordered by bucket, so a range of ids holds
    sequences of one length; `offset` is 0, as each sequence is one piece.
    Write with partitionBy("bucket") to read one length at a time.
    """
    bucket = F.log2("length").cast("int")
    return (pieces(docs, vocabulary, end_id, longest)
            .withColumn("bucket", bucket)
            .withColumn("sequence_id", F.shiftleft(F.col("bucket").cast("long"), 58) + F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
