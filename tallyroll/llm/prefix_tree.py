"""Find similar sets within a tile by traversing a prefix tree.

Each set is a path of weighted tokens in global order, rarest first. All probes traverse the tree
together, so the overlap with a shared prefix is computed once for the whole subtree. A probe is
pruned from a subtree once the remaining weight on either side cannot reach the required overlap.
"""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from tallyroll.llm.ragged import lengths_to_offsets, row_numbers
from tallyroll.llm.tiles import merge

# Maximum number of cells in the token-by-probe membership matrix.
TABLE_CELLS = 2**22


@dataclass
class Node:
    """A trie node for the sets sharing a prefix. ``edge`` extends the parent's prefix."""

    edge: np.ndarray
    sets: np.ndarray
    least_size: int
    most_remaining: int
    children: list[int] = field(default_factory=list)


def link_similar(percent: int, tile: list[tuple], labels: np.ndarray) -> None:
    """Merge the labels of rows whose Jaccard similarity is at least ``percent`` / 100.

    Each row has its set's ``size``, an ``indexed`` flag (false for probe-only rows), and ordered
    ``tokens`` with their ``frequencies`` and ``weights``.
    """
    if any(row.indexed for row in tile):
        tree = PrefixTree(tile)
        batch_size = max(1, TABLE_CELLS // max(1, len(tree.weights)))
        for start in range(0, len(tile), batch_size):
            tree.probe(
                range(start, min(start + batch_size, len(tile))), percent, labels
            )


class PrefixTree:
    """A path-compressed trie of a tile's indexed sets, using only tokens found in multiple rows."""

    def __init__(self, tile: list[tuple]):
        tokens = np.concatenate([row.tokens for row in tile])
        _, first_indices, inverse, counts = np.unique(tokens, True, True, True)
        frequencies = np.concatenate([row.frequencies for row in tile])[first_indices]
        order = np.argsort(frequencies, kind="stable")
        order = order[counts[order] > 1]
        rank_by_token = np.full(len(first_indices), -1)
        rank_by_token[order] = np.arange(len(order))
        self.weights = np.concatenate([row.weights for row in tile])[
            first_indices[order]
        ]
        self.sizes = np.array([row.size for row in tile])

        ranks = rank_by_token[inverse]
        rows = row_numbers(lengths_to_offsets([len(row.tokens) for row in tile]))[
            ranks >= 0
        ]
        ranks = ranks[ranks >= 0]
        self.offsets = np.searchsorted(rows, np.arange(len(tile) + 1))
        self.paths = np.split(ranks, self.offsets[1:-1])
        self.cells = rows * len(self.weights) + ranks
        self.weight_before = lengths_to_offsets(self.weights[ranks])
        self.nodes = self._grow(
            [index for index, row in enumerate(tile) if row.indexed]
        )

    def probe(self, rows: range, percent: int, labels: np.ndarray) -> None:
        """Probe the tree with a range of rows and merge their labels with those of matching sets."""
        has_token = np.zeros((len(self.weights), len(rows)), bool)
        for column, row in enumerate(rows):
            has_token[self.paths[row], column] = True

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (100 + percent) * overlap >= percent * size_sum

        stack = [(0, np.array(rows), np.zeros(len(rows)))]
        while stack:
            node_index, probes, overlaps = stack.pop()
            node = self.nodes[node_index]
            subtree_labels = labels[node.sets]
            if subtree_labels.min() == subtree_labels.max():
                is_unconnected = labels[probes] != subtree_labels[0]
                probes, overlaps = probes[is_unconnected], overlaps[is_unconnected]
            if not len(probes):
                continue

            has_edge_token = has_token[node.edge].take(probes - rows.start, axis=1)
            overlaps = overlaps + self.weights[node.edge].astype(float) @ has_edge_token
            remaining = np.minimum(
                self._weight_after(probes, node), node.most_remaining
            )
            can_match = meets_threshold(
                overlaps + remaining, self.sizes[probes] + node.least_size
            )
            probes, overlaps = probes[can_match], overlaps[can_match]
            if len(probes) and node.children:
                stack += [(child, probes, overlaps) for child in node.children]
            elif len(probes):
                # All remaining probes match the leaf's smallest set; the best matches the most sets.
                best = np.argmax(
                    (100 + percent) * overlaps - percent * self.sizes[probes]
                )
                is_match = meets_threshold(
                    overlaps[best], self.sizes[probes[best]] + self.sizes[node.sets]
                )
                merge(labels, np.append(probes, node.sets[is_match]))

    def _weight_after(self, probes: np.ndarray, node: Node) -> np.ndarray | int:
        """Return each probe's total token weight after the node's edge in the global order."""
        if not len(node.edge) or not node.most_remaining:
            return node.most_remaining
        suffix_starts = np.searchsorted(
            self.cells, probes * len(self.weights) + node.edge[-1], "right"
        )
        return (
            self.weight_before[self.offsets[probes + 1]]
            - self.weight_before[suffix_starts]
        )

    def _grow(self, indexed_rows: list[int]) -> list[Node]:
        """Build the nodes, root first. The first and last sorted paths give the common prefix."""
        nodes: list[Node] = []
        stack = [
            (None, sorted(indexed_rows, key=lambda row: self.paths[row].tolist()), 0)
        ]
        while stack:
            parent, rows, depth = stack.pop()
            first = self.paths[rows[0]][depth:]
            last = self.paths[rows[-1]][depth:]
            min_length = min(len(first), len(last))
            prefix_length = int(
                np.append(first[:min_length] != last[:min_length], True).argmax()
            )
            depth, sets = depth + prefix_length, np.array(rows)
            ends = self.offsets[sets + 1]
            suffix_starts = self.offsets[sets] + depth
            remaining = self.weight_before[ends] - self.weight_before[suffix_starts]
            node = Node(
                first[:prefix_length], sets, self.sizes[sets].min(), remaining.max()
            )
            if parent:
                parent.children.append(len(nodes))
            nodes.append(node)
            if node.most_remaining:
                branches = groupby(
                    rows, lambda row: self.paths[row][depth : depth + 1].tolist()
                )
                stack += [(node, list(branch), depth) for _, branch in branches]
        return nodes
