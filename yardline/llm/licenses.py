"""License scans by a positional index of rare words.

Every wording has a key phrase that must stand in full: a phrase is its own, a
template has one inside. The places of all words of key phrases are indexed for
each file, and the one that the file itself holds least often proposes where the
key phrase stands. Only around these places are words compared: a share of them
is enough for a template. So nothing above that share is missed, and what is
found in a file does not depend on the others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import let

# Short phrases that count wherever all their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Longer wordings, with the key phrase that must stand inside.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("apache-2", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
LEAST_SHARE = 0.7


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and of all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def scan(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, phrases and templates: arrays of (label, start in words, share of equal words).

    `phrases` has every place of every phrase, `templates` the places where a
    longer wording stands with enough equal words and its key phrase. A null or
    empty text has no words; repeated rows are scanned each.
    """
    phrases = [(label, w.split(), w.split()) for label, w in PHRASES]
    templates = [(label, w.split(), key.split()) for label, w, key in TEMPLATES]
    indexed = sorted({w for _, _, key in [*phrases, *templates] for w in key})

    def key_places(found: Column, key: list[str]) -> Column:
        """Where the key phrase stands, proposed by its word with the fewest places in the file."""
        def posted(i: int) -> Column:
            at = F.filter(found["hits"], lambda h: (h["word"] == key[i]) & (h["at"] >= i))
            return let(F.transform(at, lambda h: h["at"] - i), lambda s: F.struct(F.size(s).alias("n"), s.alias("starts")))

        rarest = F.array_min(F.array(*map(posted, range(len(key)))))["starts"]
        return F.filter(rarest, lambda s: F.slice(found["words"], s + 1, len(key)) == texts(key))

    def places_of(found: Column, label: str, words: list[str], key: list[str]) -> Column:
        """Every place where enough words are equal and the key phrase is among them."""
        share = lambda s: F.aggregate(
            F.zip_with(F.slice(found["words"], s + 1, len(words)), texts(words), lambda a, b: F.when(a == b, 1).otherwise(0)),
            F.lit(0), lambda n, x: n + x) / F.lit(float(len(words)))
        around = F.transform(key_places(found, key), lambda s: F.sequence(F.greatest(s - (len(words) - len(key)), F.lit(0)), s))
        checked = F.transform(F.array_distinct(F.flatten(around)), lambda s: F.struct(
            F.lit(label).alias("label"), s.alias("start"), share(s).alias("share")))
        return F.filter(checked, lambda c: c["share"] >= LEAST_SHARE)

    words = license_words(F.col("text"))
    hits = lambda w: F.filter(F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
                              lambda h: h["word"].isin(indexed))
    located = let(words, lambda w: let(F.struct(w.alias("words"), hits(w).alias("hits")), lambda found: F.struct(
        F.size(w).cast("long").alias("n_words"),
        *[F.when(F.size(found["hits"]) < 2, F.array().cast("array<struct<label:string,start:int,share:double>>")).otherwise(
            F.concat(*[places_of(found, *x) for x in wordings])).alias(name)
          for name, wordings in (("phrases", phrases), ("templates", templates))])))
    return docs.select("doc_id", located.alias("found")).select("doc_id", "found.*")
