"""Evaluation operators against hand-computed and brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from tests.builders import round_styles
from yardline.plans import evaluation


def test_clusterings_are_compared_when_they_settle_slowly(spark):
    got = evaluation.adjusted_rand(spark, round_styles(spark)).first()
    # Two cuts of a circle into five even arcs agree by 0.375 at least.
    assert got["n"] == 1600 and 0.35 < got["ari"] <= 1
