"""Byte-level BPE encoding and decoding.

A text is cut into chunks (a run of non-blanks with the blank before it, or
blanks), and a chunk into words by the vocabulary's split pattern. A short word
is held as one contiguous array of part ids and one of the ranks of adjacent
parts: the smallest rank is found by scanning, its boundary is deleted and the
two neighbouring ranks are refreshed, until no rank is left. Words of the same
number of parts are rows of one matrix, so each step works on all of them at
once. Long words use a linked list and a heap, whose cost does not grow with
the square of the length.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
CHUNK = regex.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# The split pattern of the vocabulary.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+"
                     rf"|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# Where a blank stands among blanks, cutting before each space would cut a word of blanks.
BLANK_RUN = re.compile(rf"[{BLANK}] [{BLANK}]|  ")
MARK = "\x1d"
NO_RANK = np.int32(2**31 - 1)
SHORT_WORD = 64
CACHED_CHUNKS = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON with vocab, merges and added tokens)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        chars = byte_characters()
        byte_of = {c: b for b, c in enumerate(chars)}
        self.byte_ids = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None

        size = 1 + max([*vocab.values(), *self.specials.values()])
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = size
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.rank_of = {int(k): r for r, k in reversed(list(enumerate(keys)))}
        order = np.argsort(keys, kind="stable")
        self.keys, self.key_ranks = keys[order], order.astype(np.int32)
        self.cache: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts, NO_RANK where they never merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], NO_RANK)

    def merge_words(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equally many parts (one per row): pairs of row numbers and their final ids."""
        done, rows = [], np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NO_RANK
            if not live.all():
                done.append((rows[~live], parts[~live]))
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
                if not len(rows):
                    return done
            here, n = np.arange(len(rows)), parts.shape[1]
            keep = np.arange(n)[None, :] != (at + 1)[:, None]
            parts = parts[keep].reshape(len(rows), n - 1)
            parts[here, at] = self.merged[best]
            keep = np.arange(n - 1)[None, :] != at[:, None]
            ranks = ranks[keep].reshape(len(rows), n - 2)
            before = at > 0
            i, k = here[before], at[before]
            ranks[i, k - 1] = self.ranks(parts[i, k - 1], parts[i, k])
            after = at < n - 2
            i, k = here[after], at[after]
            ranks[i, k] = self.ranks(parts[i, k], parts[i, k + 1])
        if len(rows):
            done.append((rows, parts))
        return done

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long word, by a heap over a linked list of parts."""
        n = len(ids)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            j = following[i]
            if j < n and (rank := self.rank_of.get(ids[i] * self.width + ids[j])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(n):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            if ids[i] != a or (j := following[i]) >= n or ids[j] != b:
                continue
            ids[i], ids[j], following[i] = int(self.merged[rank]), -1, following[j]
            if following[i] < n:
                previous[following[i]] = i
            if previous[i] >= 0:
                offer(previous[i])
            offer(i)
        return [x for x in ids if x >= 0]

    def encode_chunks(self, chunks: list[str]) -> None:
        """Put the ids of all chunks into the cache."""
        words = list(map(WORD.findall, chunks))
        ids_of: dict[str, bytes] = {}
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for w in set(itertools.chain.from_iterable(words)):
            raw = w.encode()
            if len(raw) > SHORT_WORD:
                ids = self.merge_long(self.byte_ids[np.frombuffer(raw, np.uint8)].tolist())
                ids_of[w] = np.array(ids, np.int32).tobytes()
            else:
                by_length.setdefault(len(raw), []).append((w, raw))
        for n, short in by_length.items():
            parts = self.byte_ids[np.frombuffer(b"".join(raw for _, raw in short), np.uint8)].reshape(-1, n)
            for rows, found in self.merge_words(parts):
                ids, step = found.astype(np.int32).tobytes(), 4 * found.shape[1]
                for k, i in enumerate(rows.tolist()):
                    ids_of[short[i][0]] = ids[k * step : (k + 1) * step]
        for c, ws in zip(chunks, words, strict=True):
            self.cache[c] = ids_of[ws[0]] if len(ws) == 1 else b"".join(map(ids_of.__getitem__, ws))

    def split(self, text: str) -> list[str]:
        """The text's chunks and special tokens, in order."""
        if self.special_pattern and self.special_pattern.search(text):
            return [c for part in self.special_pattern.split(text)
                    for c in ([part] if part in self.specials else CHUNK.findall(part))]
        if MARK in text or BLANK_RUN.search(text):
            return CHUNK.findall(text)
        return text.replace(" ", MARK + " ").split(MARK)  # the same words, found faster

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids (int32) of each text; the strings of special tokens become their ids."""
        split = list(map(self.split, texts))
        needed = set().union(*split)
        new = needed.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_CHUNKS:
            self.cache.clear()
            new = needed
        self.cache.update((token, np.int32(i).tobytes()) for token, i in self.specials.items())
        self.encode_chunks(list(new.difference(self.specials)))
        for chunks in split:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The vocabulary at `path`, read once per Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: columns doc_id and ids (array of int).

    A null or empty text has no ids. Repeated rows are encoded each; a null
    doc_id is kept. `vocabulary` is the file's path, readable on each worker.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = list(bpe.encode_batch([t or "" for t in part.column(1).to_pylist()]))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The text of every row of token ids: columns doc_id, ids and text. Null ids give an empty text."""
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [bpe.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
