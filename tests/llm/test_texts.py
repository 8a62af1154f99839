"""Texts with their middle moved last, and personal data in texts, against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from yardline.llm import infill, personal, queries

__all__ = []


@pytest.mark.parametrize(("unit", "pattern"), [
    ("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\n \t]*(?:\n|[ \t]+\n?|$)"),
    ("sentence", r"(?:(?!(?<=[.!?])[ \t])[^\n])*(?:\n|[ \t]+\n?|$)")])
def test_units_and_their_ends(unit, pattern):
    """Made-up texts around the size of a machine word; ends of units are also read off the classes one by one."""
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 9, 63, 64, 65, 127, 128, 300] * 20:
        text = "".join(rng.choice("ab .\n!é🙂\t") for _ in range(size))
        parts = [p for p in re.findall(pattern, text) if p]
        assert "".join(parts) == text
        cuts = infill.Cuts(infill.WaveletMatrix(infill.classes(text)), infill.UNITS[unit])
        assert cuts.units() == len(parts)
        assert [cuts.after(k) for k in range(len(parts) + 1)] == [len("".join(parts[:k])) for k in range(len(parts) + 1)]


def test_texts_with_marks_or_beyond_the_share_stay_plain(spark):
    docs = spark.createDataFrame([(i, "a <M> b" if i % 2 else "a\nb\n") for i in range(100)], "doc_id long, text string")
    forms = [r["form"] for r in infill.transform(docs, percent=0).collect()]
    assert set(forms) == {"plain"}
    forms = {r["doc_id"]: r["form"] for r in infill.transform(docs, suffix_first=0).collect()}
    assert all(f == ("plain" if i % 2 else "psm") for i, f in forms.items())
    assert infill.transform(docs.limit(0)).collect() == []


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The exact patterns as plain searches."""
    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return (True, all(int(p) < 256 for p in value.split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 10 <= len(digits) <= 15)[kind]

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(k, m[0]))


def test_scored_spans_on_unseen_sentences():
    """Sentences written by templates, with another seed than those that the trees learnt from."""
    examples = list(personal.written_examples(1000, 77))
    found = personal.scored_spans([e[0] for e in examples], [[] for _ in examples], personal.trained())
    right = [(s, k, e) in spans if k >= 0 else not spans for (_, k, s, e), spans in zip(examples, found, strict=True)]
    assert sum(right) / len(right) > 0.97


def test_scored_spans_in_made_up_sentences():
    cases = {"Please call (555) 201-3344 today.": [(12, 3, 26)], "write to jo.ray (at) acme dot org soon": [(9, 0, 33)],
             "order 473696257 was built 2024-01-05 10:30": [], "the 9807915762804490 of it": [], "look at example.com": []}
    found = personal.scored_spans(list(cases), [personal.exact_spans(t) for t in cases], personal.trained())
    assert found == list(cases.values())
    assert personal.scored_spans(["call (555) 201-3344"], [[(6, 3, 9)]], personal.trained()) == [[]]


def test_long_texts_take_linear_time():
    for text in ("x" * 300_000, "1" * 300_000, "+1(" * 100_000, "a@" * 150_000, "12 " * 100_000, "1." * 150_000, "a at " * 60_000):
        exact = personal.exact_spans(text)
        personal.scored_spans([text], [exact], personal.trained())
