"""Personal data: addresses, phone and card numbers, found by exact patterns and by scored candidates.

Values in their usual form are found by pattern. Others (a phone number without
its country code, an e-mail address written out against robots, a card number
with dots, an IPv6 address) look like order numbers, dates or times. Generous
generators propose overlapping candidates for these, boosted trees score each by
its format and the words around it, and it counts when its score reaches the
threshold of its kind. The trees learn from sentences written by templates, and
each threshold is set on sentences that they have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardline.llm import quality

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, place in KINDS, end (exclusive), in characters

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Patterns start with a plain class, which is searched fastest; a look behind then tests what stands before it.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates in unusual forms. Each match is short or read once, so that long texts take linear time.
WRITTEN_AT = re.compile(r"[aA][tT](?=[\])}\s])(?<=[\[({\s]..)")
NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+(?:\s|\s?[\[({])\Z")
WRITTEN_DOMAIN = re.compile(r"(?i)[\])}]?\s?[a-z0-9-]{1,63}(?:(?:\.|\s?[\[({]dot[\])}]\s?|\sdot\s)[a-z0-9-]{1,63})+")
NUMBER = re.compile(r"[0-9](?<![0-9A-Za-z][0-9])[0-9]*+(?:[\x20()./-]{1,2}[0-9]++)*")
LONG_RUN = re.compile("[0-9]{7,19}")
HEX_GROUPS = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")

# Words before a value that speak for its kind, and words that speak against all.
CUES = {
    "email": "mail contact write reach kontakt correo courriel",
    "ip": "ip host server address client login adresse",
    "card": "card visa credit debit mastercard karte carte tarjeta",
    "phone": "phone call tel telephone fax mobile cell telefon anruf téléphone teléfono móvil",
    "other": "order invoice isbn ref version total id serial date page ticket part built at",
}
CUE_PATTERNS = [re.compile(rf"\b(?:{'|'.join(words.split())})\b") for words in CUES.values()]
CONTEXT = 40


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, 0, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Values in their usual form, sorted. Matches that fail their check are dropped."""
    found = list(emails(text))
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() > 13 and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> Iterator[Span]:
    """Everything that might be personal data in an unusual form; spans may overlap."""
    for at in WRITTEN_AT.finditer(text):
        name = NAME_BEFORE.search(text[max(0, at.start() - 64):at.start()])
        domain = WRITTEN_DOMAIN.match(text, at.end())
        if name and domain:
            yield at.start() - len(name[0]), 0, domain.end()
    if text.count(":") > 1:
        for m in HEX_GROUPS.finditer(text):
            yield m.start(), 1, m.end()
    for m in NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        # The whole number with the sign or bracket before it, and each long run of digits in it.
        opened = m.start() - (text[m.start() - 1:m.start()] in ("+", "("))
        for start, end in {(opened, m.end()), *((m.start() + p.start(), m.start() + p.end()) for p in LONG_RUN.finditer(m[0]))}:
            if 7 <= len(digits_of(text[start:end])) <= 19:
                yield start, 2, end
                yield start, 3, end


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and the words before it."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    digits = digits_of(value)
    groups = [len(g) for g in re.findall("[0-9]+", value)] or [0]
    letters = sum(map(str.isalpha, value))
    return [len(value), len(digits), letters, len(groups), max(groups), min(groups), groups[0], groups[-1],
            value[0] in "+(", value.startswith("0"), value.count("."), value.count("-"), value.count(" "), value.count(":"),
            value.count("/"), bool(re.search(r"(?i)\bdot\b|[\[({]at", value)), bool(digits) and passes_luhn(digits),
            text[end:end + 1].isalnum(), *(bool(p.search(before)) for p in CUE_PATTERNS)]


def written_examples(n: int, seed: int) -> Iterator[tuple[str, int, int, int]]:
    """Made-up sentences with the kind (-1 for none), start and end of the value in them."""
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]
    fill = lambda form: re.sub("[dhx]", lambda m: pick("0123456789abcdef" if m[0] == "h" else "0123456789"), form)
    words = "the of and in we have a new one for you this is more than it was then they said all day long".split()
    names, hosts, ends = ["jo", "ann.lee", "m_ray", "kim99", "info", "sales"], ["acme", "mail-box", "uni", "shop"], ["com", "org", "de"]
    phones = ["(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "0ddd ddddddd", "00dd ddd dddddd", "0dd/ddddddd"]
    others = ["ddddddddd", "dddddddddddddddd", "dddddddddd", "978-d-dd-dddddd-d", "20dd-0d-0d 1d", "20dd.0d.0d", "d ddd ddd ddd",
              "1d:dd:dd", "0d:dd:dd", "ddd/dddd/dd", "dddddddddddd", "dd.dd.dd.dd.dd", "d-ddddd-ddd"]

    def card() -> str:
        digits = next(d for d in iter(lambda: fill("4ddddddddddddddd"), "") if passes_luhn(d))
        return pick([".", "/", ". "]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def email() -> str:
        form = pick(["{} (at) {}.{}", "{} [at] {} [dot] {}", "{} at {} dot {}", "{}(at){}.{}"])
        return form.format(pick(names), pick(hosts), pick(ends))

    for _ in range(n):
        kind = int(random.integers(-4, 4))
        value = (email(), fill(pick(["hhhh:hhhh:hhhh:h::hh", "fe80::hhhh:hhhh", "hhhh:hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhh"])), card(),
                 fill(pick(phones)))[kind] if kind >= 0 else pick(
            [fill(pick(others)), f"{pick(words)} at {pick(hosts)}.{pick(ends)}", fill(pick(others))])
        # Some values stand without a word that tells their kind; a phone number then needs its brackets.
        cue = pick(CUES[KINDS[kind] if kind >= 0 else "other"].split())
        cued = kind in (2, 3) and value[0] != "(" or random.random() < 0.6
        before = " ".join([*(pick(words) for _ in range(random.integers(2, 9))), *([cue + pick(["", ":", " is"])] if cued else [])])
        yield f"{before} {value} {pick(words)} {pick(words)}.", kind, len(before) + 1, len(before) + 1 + len(value)


@lru_cache(maxsize=2)
def trained(precision: float = 0.98, examples: int = 2000) -> list[tuple[quality.Trees, float]]:
    """Trees and threshold for each kind: the lowest score from which on ``precision`` of the unseen candidates are right."""
    def labelled(seed: int) -> list[tuple[int, list[float], bool]]:
        return [(c[1], features(text, c), (c[1], c[0], c[2]) == (kind, start, end))
                for text, kind, start, end in written_examples(examples, seed) for c in candidates(text)]

    seen, unseen, models = labelled(1), labelled(2), []
    for k in range(len(KINDS)):
        x, y = (np.array([r[i] for r in seen if r[0] == k], float) for i in (1, 2))
        trees = quality.fit(x, y, trees=25, depth=3)
        found = sorted(((s, r[2]) for s, r in zip(
            trees.score(np.array([r[1] for r in unseen if r[0] == k], float)), [r for r in unseen if r[0] == k], strict=True)),
            reverse=True)
        right = np.cumsum([y for _, y in found]) / np.arange(1, len(found) + 1)
        enough = [s for (s, _), share in zip(found, right, strict=True) if share >= precision]
        models.append((trees, max(min(enough, default=1.0), 0.5)))
    return models


def scored_spans(texts: list[str], exact: list[list[Span]], models: list[tuple[quality.Trees, float]]) -> list[list[Span]]:
    """The candidates of each text that reach their threshold. Of overlapping ones the best stays; exact spans come first."""
    out: list[list[Span]] = [[] for _ in texts]
    proposed = [(i, c) for i, text in enumerate(texts) for c in apart(candidates(text), exact[i])]
    if not proposed:
        return out
    x = np.array([features(texts[i], c) for i, c in proposed], float)
    kinds, above = np.array([c[1] for _, c in proposed]), np.full(len(proposed), -1.0)
    for k, (trees, threshold) in enumerate(models):
        if (rows := np.flatnonzero(kinds == k)).size:
            above[rows] = trees.score(x[rows]) - threshold
    taken: dict[int, list[tuple[float, Span]]] = {}
    for (i, c), score in zip(proposed, above, strict=True):
        if score >= 0:
            taken.setdefault(i, []).append((-score, c))
    for i, ranked in taken.items():
        # Overlapping candidates form short runs, so each is compared with its run only.
        run: list[tuple[float, Span]] = []
        for score, c in sorted(ranked, key=lambda r: r[1]) + [(0.0, (1 << 62, 0, 1 << 62))]:
            if run and c[0] >= max(r[1][2] for r in run):
                kept: list[Span] = []
                for _, best in sorted(run):
                    if all(best[0] >= k[2] or best[2] <= k[0] for k in kept):
                        kept.append(best)
                out[i] += kept
                run = []
            run.append((score, c))
    return out


def apart(spans: Iterable[Span], taken: list[Span]) -> Iterator[Span]:
    """The spans that overlap none of the taken ones."""
    if not taken:
        yield from spans
        return
    starts = np.array([s for s, _, _ in taken])
    ends = np.maximum.accumulate([e for _, _, e in taken])
    for span in spans:
        before = np.searchsorted(starts, span[2])  # taken spans that start before this one ends
        if not before or ends[before - 1] <= span[0]:
            yield span


def find(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Columns doc_id, exact and scored: arrays of spans (start, kind as place in KINDS, end), sorted.

    A null text counts as empty; repeated rows are searched each. A higher
    ``precision`` raises the thresholds of scored candidates.
    """
    models, kind = trained(precision), docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    named = lambda found: [{"start": s, "kind": k, "end": e} for s, k, e in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            exact = [exact_spans(t) for t in texts]
            scored = scored_spans(texts, exact, models)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(named, exact), spans), pa.array(
                map(named, scored), spans)], ["doc_id", "exact", "scored"])

    span = "array<struct<start:int,kind:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, exact {span}, scored {span}")
