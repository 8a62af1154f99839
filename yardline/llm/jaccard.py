"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Documents meet in tiles: a tile is a band of set sizes and a few equal
min-hashes. Linked documents share a tile with a probability of 1 - 4e-7 at the
threshold itself, and more above it. Each document of a tile is first paired
with the tile's smallest id only, and these links are joined into components;
pairs between different components of a tile follow. So a large group of near
copies never turns into all its pairs. A pair is compared by its sizes and by
the differing bits of two hashed bitmaps, which bound the overlap from above,
and then exactly by intersecting the two sorted arrays of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.components import components
from yardline.llm.expressions import stored
from yardline.llm.windows import mixed, window_hashes

WIDTH = 5
PERCENT = 80
TILES, ROWS = 28, 4
BITMAP_WORDS = 32
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**32, (TILES * ROWS, 1), np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, (TILES * ROWS, 1), np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words is one shingle, one without words has none."""
    words = (text or "").encode().translate(LOWER).split()
    return np.unique(window_hashes(words, min(WIDTH, len(words)))) if words else np.zeros(0, np.uint64)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    low, least = found.astype(np.uint32), np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        values = low[at : at + 2048] * FACTORS + SHIFTS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        least = np.minimum(least, values.min(axis=1))
    return least


def sketch(text: str | None) -> tuple[int, bytes, list[int], list[int]]:
    """Size of the set, a digest of it, its tile keys, and its bitmap (the parity of the members at each bit)."""
    found = shingles(text)
    if not len(found):
        return 0, b"", [], []
    digest = np.array([found.sum(), mixed(found ^ np.uint64(0x5BD1E995)).sum()]).tobytes()
    rows = min_hashes(found).reshape(TILES, ROWS).astype(np.uint64)
    keys = np.arange(TILES, dtype=np.uint64)
    for row in rows.T:
        keys = mixed(keys * np.uint64(0x100000001B3) + row)
    bits = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    bitmap = np.packbits(bits.astype(np.uint8)).view(np.int64)
    return len(found), digest, keys.view(np.int64).tolist(), bitmap.tolist()


def sketches(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles, digest, tiles and bitmap of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_shingles", "digest", "tiles", "bitmap"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(t) for t in batch.column(1).to_pylist()]
            sizes, digests, tiles, bitmaps = zip(*found, strict=True) if found else ([], [], [], [])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(tiles, longs), pa.array(bitmaps, longs)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, tiles array<long>, bitmap array<long>")


def may_link(a: str, b: str) -> Column:
    """Whether sizes and bitmaps allow the similarity. Every differing bit stands for a shingle that only one side has."""
    differing = F.aggregate(F.zip_with(f"{a}_bitmap", f"{b}_bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda n, x: n + x)
    both = F.col(f"{a}_size") + F.col(f"{b}_size")
    sizes = 100 * F.least(f"{a}_size", f"{b}_size") >= PERCENT * F.greatest(f"{a}_size", f"{b}_size")
    return sizes & (100 * (both - differing) >= PERCENT * (both + differing))


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, by exact intersection."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, seen = [], None, None
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if last is None or b != last:
                    last, seen = b, shingles(b)
                own = shingles(a)
                common = len(np.intersect1d(own, seen, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(own) + len(seen) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    sides = [texts.select(F.col("rep").alias(side), F.col("text").alias(f"{side}_text")) for side in "ab"]
    whole = pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_text", "b_text")
    kind = pairs.schema["a"].dataType.simpleString()
    return whole.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest id reachable by links.

    Documents without words have no links and are their own component. Repeated
    rows are returned each, and rows that share an id but not their text are
    documents of their own. A row without an id takes the component of equal
    texts, or none.
    """
    ids = docs.agg(F.count("doc_id"), F.count_distinct("doc_id")).first()
    if ids[0] == ids[1]:
        return _near_duplicates(docs)
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return _near_duplicates(docs.select(key.alias("doc_id"), "text")).select("doc_id.doc_id", "n_shingles", "component_id.doc_id").toDF(
        "doc_id", "n_shingles", "component_id")


def _near_duplicates(docs: DataFrame) -> DataFrame:
    """Near duplicates of documents in which an id stands for one text."""
    all_sketches = stored(sketches(docs), "sketches")
    # Documents with equal sets form one class, represented by its smallest id.
    classes = stored(all_sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles")
                     .agg(F.min("doc_id").alias("rep"), F.first("tiles").alias("tiles"), F.first("bitmap").alias("bitmap")),
                     "shingle_classes")
    band = F.floor(F.log("n_shingles") / math.log(100 / PERCENT) + 1e-9).cast("long")
    tiles = classes.select("rep", band.alias("band"), F.explode("tiles").alias("key")).select(
        "rep", F.explode(F.array(F.xxhash64("key", "band"), F.xxhash64("key", F.col("band") + 1))).alias("tile"))
    shared = tiles.groupBy("tile").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(tiles.join(shared, "tile"), "tile_members")
    involved = members.select("rep").distinct()
    texts = stored(docs.select(F.col("doc_id").alias("rep"), "text").join(involved, "rep", "left_semi")
                   .dropDuplicates(["rep"]), "tile_texts")
    about = classes.select("rep", F.col("n_shingles").alias("size"), "bitmap").join(involved, "rep", "left_semi")
    side = lambda name: about.select(F.col("rep").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("bitmap").alias(f"{name}_bitmap"))

    first_pairs = members.where("rep != first").select(F.col("rep").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(linked(first_pairs.join(side("a"), "a").join(side("b"), "b").where(may_link("a", "b")), texts), "links")

    # What is left: pairs of a tile whose sides the first links have not brought together.
    found = components(links)
    placed = members.select("tile", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "tile", "rep", F.coalesce("component", "rep").alias("component"))
    mixed_tiles = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count("*").alias("n")).where("low != high and n > 2").select("tile")
    rest = stored(placed.join(mixed_tiles, "tile").join(about, "rep"), "mixed_tiles")
    named = lambda name: rest.select("tile", *[F.col(c).alias(f"{name}_{c}") for c in ("rep", "component", "size", "bitmap")])
    more_pairs = (named("a").join(named("b"), "tile").where("a_rep > b_rep and a_component != b_component")
                  .where(may_link("a", "b")).select(F.col("a_rep").alias("a"), F.col("b_rep").alias("b")).distinct()
                  .join(first_pairs, ["a", "b"], "left_anti"))
    more = stored(linked(more_pairs, texts), "more_links")
    if not more.isEmpty():
        found = components(links.union(more))

    of_class = classes.select("digest", "n_shingles", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "digest", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return (all_sketches.select("doc_id", "n_shingles", "digest").join(of_class, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
