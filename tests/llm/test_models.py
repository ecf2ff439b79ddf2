"""The trained models' arithmetic against plain versions of it."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meterwise.llm import boosting, toxicity


def test_flat_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 5))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    model = boosting.train(rows, labels, trees=20, depth=3)

    def walk(row):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    got = model.probabilities(rows)
    assert got.tolist() == pytest.approx([walk(row) for row in rows])
    assert np.mean((got > 0.5) == (labels == 1)) > 0.9


def test_first_split_has_the_largest_gain_of_all_cuts():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 12, size=(400, 3)).astype(float)
    labels = (rows[:, 2] > 6).astype(float)
    model = boosting.train(rows, labels, trees=1, depth=1, min_rows=1)
    error = labels - 1 / (1 + math.exp(-model.base))
    weight = (1 - abs(error)) * abs(error)

    def gain(k, cut):
        sides = [rows[:, k] <= cut, rows[:, k] > cut]
        return sum(error[side].sum() ** 2 / (weight[side].sum() + 1) for side in sides)

    best = max(gain(k, cut) for k in range(3) for cut in range(11))
    assert gain(model.feature[0, 0], model.threshold[0, 0]) == pytest.approx(best)


def test_online_learning_follows_the_formula_slot_by_slot():
    model = toxicity.FtrlProximal(slots=8, alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    z, n = [0.0] * 8, [0.0] * 8

    def weight(i):
        if abs(z[i]) <= 0.2:
            return 0.0
        return -(z[i] - math.copysign(0.2, z[i])) / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.1)

    for at, label in [([0, 1, 2], 1), ([0, 3], 0), ([0, 1, 5], 1), ([0, 2, 3], 0)] * 5:
        before = {i: weight(i) for i in at}
        error = 1 / (1 + math.exp(-sum(before.values()))) - label
        error *= toxicity.TOXIC_WEIGHT if label else 1
        for i in at:
            rate_change = (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / 0.5
            z[i] += error - rate_change * before[i]
            n[i] += error**2
        model.learn(np.array(at), label)
    assert model.weights(np.arange(8)).tolist() == pytest.approx([weight(i) for i in range(8)])
    assert weight(1) > 0 > weight(3) and weight(7) == 0
