"""Vantage-point trees over Hamming distances, for exact search of all pairs within a radius.

A tree splits a set by the distance to a chosen point: near ones left, far ones right. By the
triangle inequality, whatever lies within ``reach`` of x can be right of a node only if x itself is
farther from its point than the split less ``reach``, and so for the left. ``route`` follows every
branch that these bounds leave open.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    point: np.uint64 = np.uint64(0)
    split: int = -1
    left: Node | None = None
    right: Node | None = None
    leaf: int = -1
    share: float = 0.0  # of the sample


@dataclass
class Tree:
    root: Node
    leaves: list[Node] = field(default_factory=list)


def grow(sample: np.ndarray, reach: int, leaf_share: float, tries: int = 12) -> Tree:
    """A tree from a sample of values, split until a leaf holds ``leaf_share`` of it or splitting no longer helps.

    The sample only shapes the tree; searches are exact for any values.
    """
    tree, total = Tree(Node()), max(1, len(sample))
    pick = np.random.default_rng(7)
    open_nodes = [(tree.root, sample)]
    while open_nodes:
        node, values = open_nodes.pop()
        best = None
        if len(values) > max(16, leaf_share * total):
            for point in pick.choice(values, tries):
                away = np.bitwise_count(values ^ point).astype(np.int64)
                split = int(np.median(away)) - int((away <= np.median(away)).mean() > 0.75)
                worst = max((away <= split + reach).sum(), (away > split - reach).sum())
                if 0 < (away <= split).sum() < len(values) and (best is None or worst < best[0]):
                    best = worst, point, split, away <= split
        if best and best[0] < 0.95 * len(values):
            node.point, node.split = best[1], best[2]
            node.left, node.right = Node(), Node()
            open_nodes += [(node.right, values[~best[3]]), (node.left, values[best[3]])]
        else:
            node.leaf, node.share = len(tree.leaves), len(values) / total
            tree.leaves.append(node)
    return tree


def route(tree: Tree, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (row of ``values``, leaf) for all leaves that may hold a value within ``reach``."""
    rows, leaves = [], []
    open_nodes = [(tree.root, np.arange(len(values)))]
    while open_nodes:
        node, here = open_nodes.pop()
        if not len(here):
            continue
        if node.leaf >= 0:
            rows.append(here)
            leaves.append(np.full(len(here), node.leaf))
            continue
        away = np.bitwise_count(values[here] ^ node.point).astype(np.int64)
        open_nodes += [(node.left, here[away - reach <= node.split]), (node.right, here[away + reach > node.split])]
    return (np.concatenate(rows), np.concatenate(leaves)) if rows else (np.zeros(0, int), np.zeros(0, int))
