"""Quality classifier: gradient-boosted trees over document statistics.

Statistics are binned once, trees grow level by level on histograms of the
bins, and all trees are kept as flat arrays, so that scoring moves a whole batch
of documents down a tree with one numpy step per level.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["log_bytes", "log_words", "bytes_per_word", "upper", "digits", "marks", "symbols", "beyond_ascii",
              "distinct_words", "top_word", "next_same", "log_lines", "distinct_lines", "words_per_line",
              "words_with_marks", "stops_per_word"]
SAMPLE = 20_000
UPPER, DIGITS = slice(65, 91), slice(48, 58)
MARKS = [i for i in range(33, 127) if not chr(i).isalnum()]
SYMBOLS = [ord(c) for c in "#*$%&|<>!"]
MARKED = re.compile(rb"[^\s.,\x80-\xff0-9A-Za-z]\s")


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; all are 0 for an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(raw)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    seen = Counter(words)
    return [np.log1p(size), np.log1p(n), (size - n) / n, of[UPPER].sum() / size, of[DIGITS].sum() / size,
            of[MARKS].sum() / size, of[SYMBOLS].sum() / n, of[128:].sum() / size, len(seen) / n,
            max(seen.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n, np.log1p(len(lines)),
            len(set(lines)) / len(lines), np.log1p(n / len(lines)), len(MARKED.findall(raw)) / n, of[46] / n]


@dataclass
class Trees:
    """Boosted trees of equal depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        smoothing: float = 5.0) -> Trees:
    """Fit by second-order boosting of the log loss. Without both labels every score is the smoothed base rate."""
    base = (y.sum() + 1) / (len(y) + 2)
    start, inner, leaves = float(np.log(base / (1 - base))), (1 << depth) - 1, 1 << depth
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], axis=1)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    raw, rows = np.full(len(y), start), np.arange(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = y - p, p * (1 - p)
        node, split_bin = np.zeros(len(y), np.int64), np.full(inner, bins)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            for f in range(x.shape[1]):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
                gain = (g**2 / (h + smoothing) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smoothing))[:, : len(cuts[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                model.feature[t, first + better] = f
                model.threshold[t, first + better] = cuts[f][cut[better]]
                split_bin[first + better] = cut[better]
            node = 2 * node + 1 + (binned[rows, model.feature[t, node]] > split_bin[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, leaves) for w in (slope, curve))
        model.value[t] = rate * g / (h + smoothing)
        raw += model.value[t][leaf]
    return model


def with_statistics(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns and `statistics` (array of double) of each text."""
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*columns, "statistics"])

    return docs.select("text", *columns).mapInArrow(run, f"{schema}, statistics array<double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id: a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on labelled documents that are not held out.

    At most `sample` labelled rows are used, those with the smallest hash of
    their id; this bounds what the driver gathers. Null labels and labels
    without a document are left out.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["doc_id", "label"])
    found = sorted((r["doc_id"], r["label"], r["statistics"]) for r in rows.collect())
    x = np.array([r[2] for r in found], float).reshape(-1, len(STATISTICS))
    return fit(x, np.array([r[1] for r in found], float))


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """All columns of the documents and `quality_score` (0 to 1, higher for better), in place of a column of that name.

    Null texts score as empty ones.
    """
    docs = docs.drop("quality_score")
    columns = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("text")
        for batch in batches:
            x = np.array([statistics(t) for t in batch.column(at).to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*columns, "quality_score"])

    return docs.mapInArrow(run, f"{schema}, quality_score double")
