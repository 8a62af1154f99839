"""Document fingerprints as Merkle trees.

A text is a list of sections (ended by an empty line) of paragraphs (ended by a
line break) of sentences. Sentences are hashed, long ones in pieces, and each
inner node hashes its children, up to the root. Equal roots mean equal texts, and where two trees
differ, only branches with different hashes need a look. The fingerprint is
written as the root and the hashes of the sentences and pieces, grouped by
paragraph and section.

Where a long sentence is cut depends on the few characters before the cut, so an
edit changes the pieces around it and the others stay as they were, also in texts
without punctuation or blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.expressions import let, stored

SECTION_END, PARAGRAPH_END, SENTENCE_END = "(?<=\n\n)(?!\n)", "(?<=\n)(?!\n)", "(?<=[.!?|] )"
# No leaf is longer than this. About one in CUT_ONE_IN places of a longer sentence is a cut, told by the
# CUT_CHARS characters before it. A cut that follows another within LEAST_CHARS is none, as in runs of one character.
LEAF_CHARS, CUT_ONE_IN, CUT_CHARS, LEAST_CHARS = 256, 64, 4, 16


def pieces(sentence: Column) -> Column:
    """The sentence, or its pieces if it is longer than a leaf."""
    def cuts(chars: Column) -> Column:
        """Places (from 0) where pieces start."""
        chosen = F.filter(F.sequence(F.lit(CUT_CHARS), F.size(chars) - 1), lambda i: F.pmod(
            F.xxhash64(*[F.get(chars, i - k) for k in range(CUT_CHARS, 0, -1)]), F.lit(CUT_ONE_IN)) == 0)
        apart = let(chosen, lambda c: F.filter(F.transform(c, lambda x, i: F.when(
            (i == 0) | (x - F.get(c, i - 1) >= LEAST_CHARS), x)), lambda x: x.isNotNull()))
        # Where no cut is near, pieces of full length follow the last one.
        return let(F.concat(F.array(F.lit(0)), apart, F.array(F.size(chars))), lambda c: F.flatten(F.transform(
            F.slice(c, 1, F.size(c) - 1), lambda x, i: F.sequence(x, F.get(c, i + 1) - 1, F.lit(LEAF_CHARS)))))

    def cut(chars: Column) -> Column:
        # Characters are taken one by one: a slice would copy the whole sentence for every piece.
        return let(cuts(chars), lambda starts: F.transform(starts, lambda a, i: F.array_join(F.transform(
            F.sequence(a, F.coalesce(F.get(starts, i + 1), F.size(chars)) - 1), lambda k: F.get(chars, k)), "")))

    return F.when(F.length(sentence) <= LEAF_CHARS, F.array(sentence)).otherwise(let(F.split(sentence, ""), cut))


def fingerprint(text: Column) -> Column:
    """Root (16 hex digits), a colon, and 8 hex digits per leaf; '/' parts sections, ' ' paragraphs, ',' leaves.

    A null text counts as empty.
    """
    def node(children: Column, separator: str) -> Column:
        return let(children, lambda found: F.struct(
            F.xxhash64(F.transform(found, lambda c: c["hash"])).alias("hash"),
            F.array_join(F.transform(found, lambda c: c["leaves"]), separator).alias("leaves")))

    def leaf(part: Column) -> Column:
        return let(F.xxhash64(part), lambda h: F.struct(h.alias("hash"), F.right(
            F.lpad(F.hex(h), 16, "0"), F.lit(8)).alias("leaves")))

    def paragraph(part: Column) -> Column:
        return node(F.transform(F.flatten(F.transform(F.split(part, SENTENCE_END), pieces)), leaf), ",")

    def section(part: Column) -> Column:
        return node(F.transform(F.split(part, PARAGRAPH_END), paragraph), " ")

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section)
    return let(node(sections, "/"), lambda root: F.concat(F.lpad(F.hex(root["hash"]), 16, "0"), F.lit(":"), root["leaves"]))


def leaves(print_: Column) -> Column:
    """The distinct leaf hashes of a fingerprint."""
    return F.array_distinct(F.split(F.substring(print_, 18, 2**31 - 1), "[/ ,]"))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two fingerprints have in common (twice the common over the sum), 1 for equal roots."""
    shared = let(F.struct(leaves(a).alias("a"), leaves(b).alias("b")), lambda s: (
        2.0 * F.size(F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"]))))
    return F.when(F.substring(a, 1, 16) == F.substring(b, 1, 16), 1.0).otherwise(shared)


def changed_sections(a: Column, b: Column) -> Column:
    """Places (from 0) of the sections of `a` that `b` does not hold in the same place; none for equal roots."""
    parts = lambda print_: F.split(F.substring(print_, 18, 2**31 - 1), "/")
    places = let(F.struct(parts(a).alias("a"), parts(b).alias("b")), lambda s: F.filter(
        F.sequence(F.lit(0), F.size(s["a"]) - 1), lambda i: ~F.get(s["a"], i).eqNullSafe(F.get(s["b"], i))))
    return F.when(F.substring(a, 1, 16) == F.substring(b, 1, 16), F.array().cast("array<int>")).otherwise(places)


def with_next(docs: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Adds the named values and next_<name>: the value of the document that follows by descending doc_id.

    The first document follows the last.

    Documents are dealt by ranges of ids of about equal counts. Within a range
    the next row is at hand; the last row of a range continues with the first of
    the range below, of which there is one per range. Of repeated ids, any order
    is taken. Null ids come last.
    """
    spark = docs.sparkSession
    n = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_id = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    cuts = docs.select(order_id.alias("x")).agg(
        F.percentile_approx("x", [k / n for k in range(1, n)], 10 * n)).first()[0] or []
    bounds = F.lit(sorted({c for c in cuts if c != float("-inf")})).cast("array<double>")
    ranged = docs.withColumn("id_range", F.size(F.filter(bounds, lambda c: c <= order_id)))
    heads = ranged.select("id_range", "doc_id").groupBy("id_range").agg(F.max("doc_id").alias("doc_id"))
    everything = Window.orderBy(F.desc("id_range"))
    wrapped = F.coalesce(F.lead("doc_id").over(everything), F.first("doc_id").over(everything))
    follows = heads.select("id_range", wrapped.alias("head_id"))
    # The few first rows are picked before their values are computed.
    head_rows = stored(docs.join(F.broadcast(heads), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "range_heads").select(
        F.col("doc_id").alias("head_id"), *[v.alias(f"head_{c}") for c, v in values.items()])
    first_below = follows.join(head_rows, "head_id", "left").drop("head_id")
    within = Window.partitionBy("id_range").orderBy(F.desc_nulls_last("doc_id"))
    last = F.lead(F.lit(True)).over(within).isNull()
    following = ranged.withColumns(values).select(
        "*", last.alias("is_last"), *[F.lead(c).over(within).alias(f"next_{c}") for c in values])
    joined = following.join(first_below, "id_range", "left")
    for c in values:
        joined = joined.withColumn(f"next_{c}", F.when(F.col("is_last"), F.col(f"head_{c}")).otherwise(F.col(f"next_{c}")))
    return joined.drop("id_range", "is_last", *[f"head_{c}" for c in values])
