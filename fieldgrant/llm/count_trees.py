"""Hash-consed segment trees over term ids, for comparing term counts between groups.

Identical subtrees share one node, both within and across trees. With term ids sorted by frequency,
the long tail of a vocabulary repeats the same few runs of zeros and ones, so comparing two trees
visits far fewer distinct node pairs than there are terms.
"""

import numpy as np

# Id of the all-zero node on every level.
EMPTY_NODE = 0


class CountForest:
    """Segment trees with shared nodes, one per row of a group-by-term count matrix."""

    def __init__(self, counts: np.ndarray):
        num_groups, num_terms = counts.shape
        # Append an all-zero tree so that the empty node comes first on every level.
        padded = np.zeros(
            (num_groups + 1, 1 << max(num_terms - 1, 0).bit_length()), np.int64
        )
        padded[:num_groups, :num_terms] = counts
        self.leaves, nodes = _factorize(padded)
        """The term count stored in each leaf node."""
        self._levels: list[tuple[np.ndarray, int]] = []
        num_child_nodes = len(self.leaves)
        while nodes.shape[1] > 1:
            unique_keys, nodes = _factorize(
                nodes[:, 0::2] * num_child_nodes + nodes[:, 1::2]
            )
            self._levels.append(
                (np.array(np.divmod(unique_keys, num_child_nodes)), num_child_nodes)
            )
            num_child_nodes = len(unique_keys)
        self._roots = nodes[:num_groups, 0]

    def __len__(self) -> int:
        """Return the number of distinct nodes."""
        return len(self.leaves) + sum(children.shape[1] for children, _ in self._levels)

    def leaf_pairs(
        self, left_group: int, right_group: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct leaf pairs of two groups and the number of terms with each pair.

        Both trees are traversed together, level by level. Duplicate node pairs are collapsed into
        one weighted pair, so each is expanded, and eventually scored, only once. Subtrees that are
        empty in both trees are pruned, and their terms are omitted.
        """
        left = self._roots[[left_group]]
        right = self._roots[[right_group]]
        weights = np.ones(1, np.int64)
        for children, num_child_nodes in reversed(self._levels):
            left, right, weights = _drop_empty_pairs(left, right, weights)
            pairs, pair_ids = _factorize(
                children[:, left] * num_child_nodes + children[:, right]
            )
            weights = np.bincount(pair_ids.ravel(), np.tile(weights, 2)).astype(
                np.int64
            )
            left, right = np.divmod(pairs, num_child_nodes)
        return _drop_empty_pairs(left, right, weights)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index into them."""
    unique_keys, codes = np.unique(keys, return_inverse=True)
    return unique_keys, codes.reshape(keys.shape)


def _drop_empty_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_nonempty = (left != EMPTY_NODE) | (right != EMPTY_NODE)
    return left[is_nonempty], right[is_nonempty], weights[is_nonempty]
