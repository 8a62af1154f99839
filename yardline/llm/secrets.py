"""Secret scans that link the parts of a credential.

Strong patterns are reported wherever they stand. Weak candidates (a random
looking key, an address of a service) mean little alone, so they are joined by
position with the parts that complement them, and reported only where both lie
in one scope: within `SCOPE` characters of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import let, running_totals

# Strong patterns: kind, pattern, the group whose length counts, and that length at least.
STRONG = [
    ("assign", "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
# '=' may stand before a key, as in NAME=key; after it, it is the padding of something longer.
WEAK_KEY = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = "https?://[A-Za-z0-9.:_/-]+"
KINDS = ["assign", "access", "hex", "key", "endpoint"]
SCOPE = 200
SPAN = "struct<start:int,kind:int,end:int>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def located(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans (start, kind, end in characters) of the pattern's matches whose group has `least` characters or more.

    Each match starts where the text before it ends: the pieces between matches
    and the matches themselves are laid end to end.
    """
    def spans(found: Column, gaps: Column, values: Column) -> Column:
        lengths = F.transform(found, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        span = lambda match, end: F.struct((end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return let(running_totals(lengths), lambda ends: F.filter(F.transform(found, lambda match, i: F.when(
            F.length(F.get(values, i)) >= least, span(match, F.get(ends, i)))), lambda s: s.isNotNull()))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, no_spans())
               .otherwise(let(F.struct(F.split(text, pattern).alias("gaps"), (
                   F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found).alias("values")),
                   lambda x: spans(found, x["gaps"], x["values"]))))


def near(spans: Column, others: Column) -> Column:
    """The spans with one of the others in their scope."""
    return F.filter(spans, lambda s: F.exists(others, lambda o: (
        (o["start"] <= s["end"] + SCOPE) & (o["end"] + SCOPE >= s["start"]))))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"])))


def find(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text, strong and linked: arrays of spans (start, kind as place in KINDS, end), sorted.

    A null text counts as empty and has no spans; repeated rows are scanned each.
    doc_id is passed on as it is, whatever its type.
    """
    text = F.col("text")
    strong = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", "text", *[located(text, *s).alias(s[0]) for s in STRONG])
    has_parts = (F.size("access") + F.size("assign") > 0) | F.contains(text, F.lit("://"))
    weak = lambda kind, pattern: F.when(has_parts, located(text, kind, pattern)).otherwise(no_spans())
    parts = strong.select("*", weak("key", WEAK_KEY).alias("key"), weak("endpoint", ENDPOINT).alias("endpoint"))
    keys = near(apart(F.col("key"), F.concat("assign", "access", "hex")), F.concat("access", "endpoint"))
    endpoints = near(F.col("endpoint"), F.concat("access", "assign"))
    return parts.select("doc_id", "text", F.array_sort(F.concat("assign", "access", "hex")).alias("strong"),
                        F.array_sort(F.concat(keys, endpoints)).alias("linked"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every run of overlapping spans replaced by a mark. `spans` are sorted by start."""
    def cut(seen: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= seen["at"], F.concat(
            F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.array_append(seen["parts"], piece).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, lambda seen: F.concat(
        F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))))


def masked(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All columns of the documents, with every secret in the text replaced by the mark; a null text stays null."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = find(docs.select(row.alias("doc_id"), "text"))
    text = redacted(F.col("text"), F.array_sort(F.concat("strong", "linked")), mark)
    return found.select(*[F.when(F.col("text").isNotNull(), text).alias("text") if c == "text"
                          else F.col("doc_id").getField(c).alias(c) for c in docs.columns])
