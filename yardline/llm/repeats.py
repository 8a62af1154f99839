"""Removal of passages that a document with a smaller id holds already.

Two suffixes of documents lie below one node of the corpus's suffix tree, `width`
words deep, exactly when they start with the same `width` words. The tree is
never built whole: suffixes are split by the hash of that prefix into groups of
bounded size, each group is sorted, and every run of equal prefixes that several
documents reach is a repeat.

Before anything is shuffled, a batch of documents settles its own repeats, so it
sends each prefix once, however many of its documents hold it. Answers come back
as one bit per prefix sent, to parts of the documents that are as many as the
groups. Prefixes are compared by a 64-bit hash.

Documents are told apart by their ids or, where ids repeat, by the id and a hash
of the text. Which of two documents is earlier depends on the id alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import with_neutral_names
from yardline.llm.windows import window_hashes

WIDTH = 13
BYTES_PER_GROUP = 24_000_000
BATCH_BYTES = 16_000_000
BLANKS = re.compile(rb"([\x20\x09-\x0D]+)")


def group_of(prefixes: np.ndarray, n_groups: int) -> np.ndarray:
    """The group of each prefix hash: equal ranges of hashes, so sorted hashes have sorted groups."""
    return ((prefixes >> np.uint64(32)) * np.uint64(n_groups) >> np.uint64(32)).astype(np.int32)


def owner_type(n_columns: int) -> np.dtype:
    """What tells a document apart: its id and, where ids repeat, a hash of its text."""
    return np.dtype([("id", np.int64), ("text", np.int64)][:n_columns])


def part_of(owners: np.ndarray, n_parts: int) -> np.ndarray:
    """The part of the documents that each owner is in."""
    return reduce(np.bitwise_xor, [owners[k] for k in owners.dtype.names]) % n_parts


def packed(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def unpacked(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def held_earlier(prefixes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each prefix also occurs with a smaller owner."""
    if not len(prefixes):
        return np.zeros(0, bool)
    order = np.argsort(prefixes, kind="stable")
    ranked = prefixes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    least = np.minimum.reduceat(owners[order], first)
    found = np.empty(len(prefixes), bool)
    found[order] = owners[order] > np.repeat(least, np.diff(np.r_[first, len(ranked)]))
    return found


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded amount of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // BATCH_BYTES
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for a, b in zip(starts, [*starts[1:], len(part)], strict=True):
        yield batch.slice(a, b - a)


def rows_by(key: np.ndarray, ids: np.ndarray, counts: np.ndarray, values: list[bytes]) -> Iterator[tuple]:
    """One row per key: the key, and the ids, counts and values that have it, each as one binary."""
    order = np.argsort(key, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(key) else []:
        yield (int(key[part[0]]), ids[part].tobytes(), counts[part].astype(np.uint32).tobytes(),
               b"".join([values[i] for i in part.tolist()]))


def repeated_prefixes(docs: DataFrame, width: int, n_groups: int) -> DataFrame:
    """Bits that tell which prefixes of the documents are repeats, by part of the documents.

    `docs` has the text and then the long columns that tell documents apart, the
    id first; no two rows agree in all of them. Columns part (see `part_of`),
    prefix_group, and for the documents in it owners, counts and bits. A document's distinct prefixes are sorted. In
    group -1, bits mark those that its batch settled as repeats. The others were
    sent to their groups, and the bits of a group mark the repeats among them.
    """
    names = ["prefix_group", "settled", "owners", "counts", "prefixes"]
    kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    owner = owner_type(len(docs.columns) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            ids = np.empty(len(batch), owner)
            for name, values in zip(owner.names, batch.columns[1:], strict=True):
                ids[name] = values.to_numpy(zero_copy_only=False)
            found = [np.unique(window_hashes((t or "").encode().split(), width)) for t in batch.column(0).to_pylist()]
            prefixes, sizes = np.concatenate(found), np.array([*map(len, found)], np.int64)
            rows, ends = np.repeat(np.arange(len(ids)), sizes), np.cumsum(sizes)
            settled = held_earlier(prefixes, ids["id"][rows])
            done = np.unique(rows[settled])
            bits = [packed(settled[ends[i] - sizes[i] : ends[i]]) for i in done.tolist()]
            out = [(g, True, *x) for g, *x in rows_by(part_of(ids[done], n_groups), ids[done], sizes[done], bits)]
            prefixes, rows = prefixes[~settled], rows[~settled]
            groups = group_of(prefixes, n_groups)
            order = np.argsort(groups, kind="stable")
            prefixes, rows, groups = prefixes[order], rows[order], groups[order]
            for part in np.split(np.arange(len(groups)), np.flatnonzero(np.diff(groups)) + 1) if len(groups) else []:
                senders, n = np.unique(rows[part], return_counts=True)
                out.append((int(groups[part[0]]), False, ids[senders].tobytes(),
                            n.astype(np.uint32).tobytes(), prefixes[part].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def settle(table: pa.Table) -> pa.Table:
        rows = [*zip(*(table.column(c).to_pylist() for c in names), strict=True)]
        out = [(g, -1, *x) for g, settled, *x in rows if settled]
        if sent := [x for _, settled, *x in rows if not settled]:
            ids, counts, prefixes = (np.frombuffer(b"".join(x), kind) for x, kind in
                                     zip(zip(*sent, strict=True), (owner, np.uint32, np.uint64), strict=True))
            found = held_earlier(prefixes, np.repeat(ids["id"], counts))
            ends = np.cumsum(counts.astype(np.int64))
            some = np.flatnonzero(np.add.reduceat(found.astype(np.int64), ends - counts))
            bits = [packed(found[ends[i] - counts[i] : ends[i]]) for i in some.tolist()]
            out += [(part, rows[0][0], *x) for part, *x in
                    rows_by(part_of(ids[some], n_groups), ids[some], counts[some], bits)]
        columns = zip(*out, strict=True) if out else [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *kinds[:1], *kinds[2:]], strict=True)],
                        names=["part", "prefix_group", "owners", "counts", "bits"])

    sent = docs.mapInArrow(
        send, "prefix_group int, settled boolean, owners binary, counts binary, prefixes binary")
    return sent.groupBy("prefix_group").applyInArrow(
        settle, "part int, prefix_group int, owners binary, counts binary, bits binary")


def marks_by_document(marks: pa.Table, owner: np.dtype) -> dict[tuple, dict[int, bytes]]:
    """The rows of `repeated_prefixes` as bits by document and group."""
    found: dict[tuple, dict[int, bytes]] = {}
    for group, owners, counts, bits in zip(*(marks.column(c).to_pylist() for c in (
            "prefix_group", "owners", "counts", "bits")), strict=True):
        ends = np.cumsum((np.frombuffer(counts, np.uint32).astype(np.int64) + 7) // 8).tolist()
        for document, a, b in zip(np.frombuffer(owners, owner).tolist(), [0, *ends], ends, strict=False):
            found.setdefault(document, {})[group] = bits[a:b]
    return found


def covered_words(words: list[bytes], width: int, n_groups: int, marks: dict[int, bytes]) -> np.ndarray:
    """Which words lie in a repeated window, from the bits of `repeated_prefixes`."""
    prefixes, place = np.unique(window_hashes(words, width), return_inverse=True)
    repeated = unpacked(marks[-1], len(prefixes)) if -1 in marks else np.zeros(len(prefixes), bool)
    sent = np.flatnonzero(~repeated)
    groups = group_of(prefixes[sent], n_groups)
    for group, bits in marks.items():
        if group >= 0:
            a, b = np.searchsorted(groups, [group, group + 1])
            repeated[sent[a:b]] = unpacked(bits, b - a)
    starts = np.flatnonzero(repeated[place])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """All columns of the documents, with the text that is left, and n_removed (words taken out).

    A given column n_removed is replaced.

    A word goes if it lies in `width` consecutive words that also stand in a
    document with a smaller doc_id, as the texts were before any removal. Each
    goes with the blanks after it. Null, empty and short texts stay as they are,
    and so do rows without an id. Every row is kept: rows that share an id are
    each cut by the documents before that id, not by one another. doc_id is an
    integer.
    """
    return with_neutral_names(docs.drop("n_removed"), lambda given: _without_repeats(given, width))


def _without_repeats(docs: DataFrame, width: int) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("doc_id").alias("n")).first()
    n_groups = 1 + (size["bytes"] or 0) // BYTES_PER_GROUP
    with_id = docs.where("doc_id is not null")
    keys = [F.col("doc_id").cast("long")]
    if with_id.select("doc_id").distinct().count() < size["n"]:
        keys.append(F.xxhash64("text"))
    names = [f"document_key_{i}" for i in range(len(keys))]
    keyed = [k.alias(name) for k, name in zip(keys, names, strict=True)]
    texts = with_id.select("text", *keyed)
    marks = repeated_prefixes(texts.dropDuplicates(names) if len(keys) > 1 else texts, width, n_groups)
    columns, owner = docs.columns, owner_type(len(keys))

    def rest(text: str, marks_of: dict[int, bytes]) -> tuple[str, int]:
        """The text that is left, and how many words went."""
        parts = BLANKS.split(text.encode())
        lead = parts[0] == b""
        words, blanks = (parts[2::2], parts[3::2]) if lead else (parts[::2], parts[1::2])
        if words[-1] == b"":
            words.pop()
        gone = covered_words(words, width, n_groups, marks_of)
        kept = [w + s for w, s, g in zip(words, [*blanks, b""], gone, strict=False) if not g]
        return b"".join([*parts[: 2 * lead], *kept]).decode(), int(gone.sum())

    def cut(given: pa.Table, marks: pa.Table) -> pa.Table:
        found, first = marks_by_document(marks, owner), 1 + len(names)
        documents = zip(*(given.column(i).to_pylist() for i in range(1, first)), strict=True)
        given = given.select(range(first, first + len(columns))).rename_columns(columns)
        texts, removed = given.column("text").to_pylist(), [0] * len(given)
        for i, document in enumerate(documents):
            if document in found:
                texts[i], removed[i] = rest(texts[i], found[document])
        at = columns.index("text")
        return given.set_column(at, "text", pa.array(texts, pa.string())).append_column("n_removed", pa.array(removed, pa.int64()))

    part = F.pmod(reduce(Column.bitwiseXOR, keys), F.lit(n_groups)).cast("int")
    parts = with_id.select(part.alias("document_part"), *keyed, *[F.col(f"`{c}`") for c in columns]).groupBy("document_part")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return parts.cogroup(marks.groupBy("part")).applyInArrow(cut, f"{schema}, n_removed long").unionByName(
        docs.where("doc_id is null").withColumn("n_removed", F.lit(0).cast("long")))
