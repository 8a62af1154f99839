"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one long whose bits say which rules the document fails. A policy is a
version name with the rules that count in it, so a new policy, or the effect of
leaving a rule out, reads the ledger and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import blank_words, let

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Each rule's condition for failing, over the ledger's measurements. The order gives the bits.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 40 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}


def rule_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of `width` words that occur at least twice in the document.

    Windows are compared by a 64-bit hash.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.when(i == 0, width).otherwise(
            F.least(F.lit(width), p - F.get(starts, i - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        same = lambda w, other: F.coalesce(other["hash"] == w["hash"], F.lit(False))
        return let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
                   lambda s: let(F.array_sort(F.transform(
                       F.filter(s, lambda w, i: same(w, F.get(s, i - 1)) | same(w, F.get(s, i + 1))),
                       lambda w: w["start"])), covered))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(
        windows(h), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(0)))
    return F.when(F.size(words) > width, found).otherwise(0).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every document.

    Columns doc_id, n_words, word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines, n_repeat_words (all long) and failed (long, one bit per rule).
    A null or empty text counts as one without words, which fails few_words
    alone. Repeated rows are measured each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = let(blank_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")), lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    chars = lambda kept_out: F.length(F.translate(text, kept_out, "")).cast("long")
    measures = docs.select("doc_id", measured.alias("words"), lines.alias("lines"),
                           chars(" \t\n\x0b\f\r").alias("word_chars"),
                           (F.length(text) - chars(SYMBOLS)).alias("n_symbols")).select(
        "doc_id", "words.n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines",
        "words.n_repeat_words")
    bits = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measures.withColumn("failed", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy adds: columns rule, n_failed, n_only (documents that fail no other rule of it).

    The ledger is reduced to counts per pattern of bits first, at most one row per pattern.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    return (patterns.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))
