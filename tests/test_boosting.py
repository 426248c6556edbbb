"""How the cuts of boosted trees part their rows."""

from __future__ import annotations

import numpy as np

from pitwall.operators.boosting import Tree, _margins, _reached


def test_rows_of_a_tree_are_parted_by_its_cuts():
    tree = Tree(np.array([0, -1, 1, -1, -1, -1, -1]), np.array([2, 0, 5, 0, 0, 0, 0]), np.array([0, 0.5, 0, 0, 0, 1.0, 2.0]))
    codes = np.array([[0, 3, 4, 2], [5, 5, 1, 5]], np.uint8)  # a number and a category
    assert {node: rows.tolist() for node, rows in _reached(tree, codes, 1, 2)} == {1: [0, 3], 5: [2], 6: [1]}
    assert _margins([tree], codes, 1, 2).tolist() == [0.5, 2.0, 1.0, 0.5]
