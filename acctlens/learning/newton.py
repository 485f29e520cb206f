"""Newton boosting of trees on the log-loss (Friedman, Hastie and Tibshirani, 2000).

Each tree level is one Spark aggregation that builds gradient, Hessian and row count histograms by
node, feature and bin. Only the smaller child of a split is aggregated; its sibling's histogram is
derived by subtraction from the parent's.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np

from acctlens.learning.binned import BinnedRows, Bins, Block
from acctlens.learning.model import LOG_ODDS_PER_MARGIN
from acctlens.learning.params import BoostingParams

# In log-odds. Without this cap, a confidently misclassified row could produce an unbounded step.
_MAX_DELTA_STEP = 4
# Multiples of this sum exactly up to 2**27, so the trees do not depend on the number of tasks.
_QUANTIZATION_STEP = 2.0**-26
_NODES_PER_PASS = 96
_MAX_LOSS = -np.log(1e-15)


@dataclass
class Node:
    """A tree node with its summed negative gradient (``slope``) and Hessian (``curvature``).

    If the node is split, its children are at indices ``left`` and ``left + 1``.
    """

    slope: float
    curvature: float
    rows: float
    parent: int = -1
    left: int = -1
    feature: int = -1
    goes_left: np.ndarray | None = None

    @property
    def step(self) -> float:
        return self.slope / self.curvature if self.rows else 0.0

    def divide(
        self, block: Block, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_mask = self.goes_left.take(block.bins[self.feature].take(row_ids))
        return row_ids.compress(left_mask), row_ids.compress(~left_mask)


# Nodes in breadth-first order: the root, then children in the order of their parents.
Tree = list[Node]


def iter_tree_outputs(
    trees: Sequence[Tree], weight: float, block: Block
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the margins of a block."""
    for tree in trees:
        output = np.empty(len(block.label))
        rows_by_node = [np.arange(len(block.label))]
        for node, row_ids in zip(tree, rows_by_node):
            if node.left < 0:
                output[row_ids] = weight * node.step
            else:
                rows_by_node.extend(node.divide(block, row_ids))
        yield output


def loss_sums(trees: Sequence[Tree], weight: float, block: Block) -> np.ndarray:
    """Return the row count, followed by the total log-loss after each additional tree."""
    signed_scale = np.where(block.label == 1, -LOG_ODDS_PER_MARGIN, LOG_ODDS_PER_MARGIN)
    sums, margin = [len(signed_scale)], block.margin
    for output in iter_tree_outputs(trees, weight, block):
        margin = margin + output
        sums.append(np.logaddexp(0, signed_scale * margin).clip(max=_MAX_LOSS).sum())
    return np.array(sums)


def _compute_derivatives(block: Block) -> tuple[np.ndarray, np.ndarray]:
    prob = (1 + np.tanh(LOG_ODDS_PER_MARGIN / 2 * block.margin)) / 2
    residual = block.label - prob
    hessian = np.maximum(prob * (1 - prob), np.abs(residual) / _MAX_DELTA_STEP)
    scale = block.weight / _QUANTIZATION_STEP
    return (
        np.rint(residual * scale) * _QUANTIZATION_STEP,
        np.ceil(hessian * scale).clip(min=1) * _QUANTIZATION_STEP,
    )


def _build_histograms(
    trees: dict[int, Tree],
    wanted: Sequence[tuple[int, int]],
    params: BoostingParams,
    width: int,
    block: Block,
) -> np.ndarray:
    """Build gradient, Hessian and count histograms for each ``(round, node_id)`` in ``wanted``."""

    def get_node_rows(round_idx: int, node_id: int) -> np.ndarray:
        if node_id:
            parent_id = trees[round_idx][node_id].parent
            return get_child_rows(round_idx, parent_id)[
                node_id - trees[round_idx][parent_id].left
            ]
        rng = np.random.default_rng([params.seed % 2**64, round_idx, 1, block.number])
        return np.flatnonzero(
            rng.random(len(block.label), np.float32) < params.row_share
        )

    @cache
    def get_child_rows(round_idx: int, node_id: int) -> tuple[np.ndarray, np.ndarray]:
        return trees[round_idx][node_id].divide(
            block, get_node_rows(round_idx, node_id)
        )

    derivatives = _compute_derivatives(block)
    hists = np.empty((len(wanted), 3, len(block.bins), width))
    for round_idx in {round_idx for round_idx, _ in wanted}:
        hist_indices = [
            index for index, key in enumerate(wanted) if key[0] == round_idx
        ]
        rows_by_node = [get_node_rows(*wanted[index]) for index in hist_indices]
        get_child_rows.cache_clear()
        row_ids = np.concatenate(rows_by_node)
        node_offsets = np.repeat(
            np.arange(len(hist_indices)) * width, list(map(len, rows_by_node))
        )
        row_stats = [*(values.take(row_ids) for values in derivatives), None]
        for feature, bins in enumerate(block.bins):
            flat_bins = node_offsets + bins.take(row_ids)
            for stat_idx, values in enumerate(row_stats):
                bin_totals = np.bincount(flat_bins, values, len(hist_indices) * width)
                hists[hist_indices, stat_idx, feature] = bin_totals.reshape(-1, width)
    return hists


def _split(
    tree: Tree,
    round_idx: int,
    node_id: int,
    hist: np.ndarray,
    bins: Bins,
    params: BoostingParams,
) -> bool:
    """Apply a node's highest-gain split among sampled features. Return whether it was split."""
    node, (_, num_features, width) = tree[node_id], hist.shape
    min_samples = max(params.min_child_samples, 1)
    if node.rows < 2 * min_samples:
        return False
    order = np.tile(np.arange(width), (num_features, 1))
    sorted_hist = hist.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        # The best split is a prefix of the categories sorted by Newton step. Empty bins sort last.
        for feature in bins.categorical:
            order[feature] = np.argsort(
                hist[0, feature] / hist[1, feature], kind="stable"
            )
            sorted_hist[:, feature] = hist[:, feature, order[feature]]
        left = sorted_hist.cumsum(axis=2)
        right = left[:, :, -1:] - left
        gain = left[1] * right[1] * (left[0] / left[1] - right[0] / right[1]) ** 2
    gain[np.minimum(left[2], right[2]) < min_samples] = 0
    shuffled = np.random.default_rng(
        [params.seed % 2**64, round_idx, 2, node_id]
    ).permutation(num_features)
    gain[shuffled[int(np.ceil(params.feature_share * num_features)) :]] = 0
    feature, split_idx = divmod(int(gain.argmax()), width)
    if not gain[feature, split_idx] > 0:
        return False
    node.left, node.feature, node.goes_left = (
        len(tree),
        feature,
        order[feature].argsort() <= split_idx,
    )
    tree += [
        Node(*side[:, feature, split_idx].tolist(), parent=node_id)
        for side in (left, right)
    ]
    return True


def grow_trees(
    rows: BinnedRows, bins: Bins, params: BoostingParams, rounds: range
) -> list[Tree]:
    """Grow one tree per round from the same margins, each with its own row and feature samples."""
    trees = {round_idx: [] for round_idx in rounds}

    def aggregate_histograms(
        nodes: list[tuple[int, int]],
    ) -> dict[tuple[int, int], np.ndarray]:
        hists = {}
        for batch in batched(nodes, _NODES_PER_PASS):
            hists |= zip(
                batch,
                rows.total(
                    partial(_build_histograms, trees, batch, params, bins.width)
                ),
            )
        return hists

    level_hists = aggregate_histograms([(round_idx, 0) for round_idx in rounds])
    for (round_idx, _), hist in level_hists.items():
        trees[round_idx].append(Node(*hist[:, 0].sum(axis=1).tolist()))
    for depth in range(1, params.depth + 1):
        splits = []
        for (round_idx, node_id), hist in level_hists.items():
            tree = trees[round_idx]
            if (
                _split(tree, round_idx, node_id, hist, bins, params)
                and depth < params.depth
            ):
                children = [(round_idx, len(tree) - 2), (round_idx, len(tree) - 1)]
                splits.append(
                    (
                        hist,
                        *(
                            children
                            if tree[-2].rows <= tree[-1].rows
                            else children[::-1]
                        ),
                    )
                )
        level_hists = aggregate_histograms([smaller for _, smaller, _ in splits])
        level_hists |= {
            larger: hist - level_hists[smaller] for hist, smaller, larger in splits
        }
        level_hists = {key: level_hists[key] for key in sorted(level_hists)}
    return list(trees.values())
