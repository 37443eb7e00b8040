"""A hashed maximum-entropy language model with a hierarchical (class-factored) softmax.

Words are the leaves of a class tree. A word's probability is the product of the branch probabilities along its path,
each a softmax over the few children of one class. The logits sum one weight row per active feature, indexed by
hashing the feature with the class, so each token touches few rows regardless of vocabulary size.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from panelcast.llm.batches import (
    lengths_to_offsets,
    positions_within_segments,
    find_run_starts,
)

# Maximum children per class. The upper levels select a word family, and the lower levels a word within it.
TREE_ARITY = 8
# A token is an integer that encodes a whole word. Its lowest LEAF_BITS bits hold the leaf index.
LEAF_BITS = 20
TOKEN_TYPE = np.dtype("<u4")
BATCH_TOKENS = 2048
LEARNING_RATE = 0.035
# Updates accumulate when tokens in a batch share a feature. Cap their combined learning rate to avoid overshooting.
MAX_JOINT_RATE = 3.0
# All features predict the family. Only the first N_GRAM_FEATURES, the n-grams, also predict the word within it.
N_GRAM_FEATURES = 2

_LEAF_MASK = (1 << LEAF_BITS) - 1
_EMPTY_SLOT_LOGIT = -1e4
_HUGE_PAGE_BYTES = 2 << 20
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_FEATURE_SALTS = np.arange(1, 6, dtype=np.uint32) * _GOLDEN_RATIO_32


class Paths(NamedTuple):
    """Leaf paths in CSR layout: ``bounds`` holds offsets into the branch ids (class * TREE_ARITY + slot) in ``places``."""

    bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def climb(cls, parent_branches: np.ndarray, n_leaves: int) -> "Paths":
        """Build a forest's paths from each node's incoming branch id (-1 for roots), with leaves before classes."""
        leaves = np.arange(n_leaves, dtype=np.int32)
        branches = parent_branches[:n_leaves]
        levels = []
        while len(leaves):
            levels.append(
                (leaves := leaves[branches >= 0], branches := branches[branches >= 0])
            )
            branches = parent_branches[branches // TREE_ARITY + n_leaves]
        leaves, branches = map(np.concatenate, zip(*levels))
        return cls(
            lengths_to_offsets(np.bincount(leaves, minlength=n_leaves)).astype(
                np.int32
            ),
            branches[np.argsort(leaves)],
        )

    def choices(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``leaves`` and the branch id of every branch on the paths to those leaves."""
        starts = self.bounds.take(leaves)
        lengths = self.bounds.take(leaves + 1) - starts
        path_indices = np.arange(len(leaves)).repeat(lengths)
        positions = (starts + lengths - lengths.cumsum()).take(
            path_indices
        ) + np.arange(len(path_indices))
        return path_indices, self.places.take(positions).astype(np.int64)


class ClassTree(NamedTuple):
    """Each leaf's family, the paths to and within the families, and the log prior of each class's children."""

    families: np.ndarray
    to_family: Paths
    in_family: Paths
    prior: np.ndarray

    @classmethod
    def grow(cls, frequencies: np.ndarray, families: np.ndarray) -> "ClassTree":
        """Build a Huffman tree within each family and one over the families, so frequent words have short paths."""
        in_family, word_prior = _build_huffman_forest(frequencies, families)
        family_frequencies = np.bincount(families, frequencies)
        to_family, family_prior = _build_huffman_forest(
            family_frequencies, np.zeros(len(family_frequencies))
        )
        in_family = in_family._replace(places=in_family.places + family_prior.size)
        return cls(
            families.astype(np.uint16),
            to_family,
            in_family,
            np.concatenate((family_prior, word_prior)),
        )


def _build_huffman_forest(
    frequencies: np.ndarray, groups: np.ndarray
) -> tuple[Paths, np.ndarray]:
    classes = []
    order = np.argsort(groups, kind="stable")
    for leaves in np.split(order, find_run_starts(groups[order])[1:]):
        heapify(nodes := list(zip(frequencies[leaves].tolist(), leaves.tolist())))
        while len(nodes) > 1:
            classes.append(
                [heappop(nodes) for _ in range((len(nodes) - 2) % (TREE_ARITY - 1) + 2)]
            )
            heappush(
                nodes,
                (
                    sum(frequency for frequency, _ in classes[-1]),
                    len(frequencies) + len(classes) - 1,
                ),
            )
    sizes = np.array(list(map(len, classes)), int)
    node_frequencies, nodes = (
        np.array([node for children in classes for node in children]).reshape(-1, 2).T
    )
    branches = np.repeat(
        np.arange(len(sizes)) * TREE_ARITY, sizes
    ) + positions_within_segments(sizes)
    parent_branches = np.full(len(frequencies) + len(sizes), -1, np.int32)
    prior = np.full(len(sizes) * TREE_ARITY, _EMPTY_SLOT_LOGIT, np.float32)
    parent_branches[nodes.astype(int)] = branches
    prior[branches] = np.log(
        node_frequencies
        / np.bincount(branches // TREE_ARITY, node_frequencies).repeat(sizes)
    )
    return Paths.climb(parent_branches, len(frequencies)), prior.reshape(-1, TREE_ARITY)


class MaxEnt(NamedTuple):
    """A maximum-entropy model made up of a class tree and a hashed weight table."""

    tree: ClassTree
    weights: np.ndarray

    @classmethod
    def untrained(cls, tree: ClassTree, hash_bits: int) -> "MaxEnt":
        """Create a zero-weight model, which ignores context and predicts each leaf's prior probability."""
        return cls(tree, np.zeros((1 << hash_bits, TREE_ARITY), np.float32))

    def copy(self) -> "MaxEnt":
        """Return a model with its own copy of the weights, memory-aligned for fast single-row lookups."""
        return MaxEnt(
            self.tree._replace(prior=_aligned_copy(self.tree.prior)),
            _aligned_copy(self.weights),
        )

    def features(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a column of 32-bit hashed features for each token of the concatenated texts.

        The features are the previous word, the previous bigram, the words two and three positions back, and the
        previous word's family. Context before the start of a text is padded with token 0, the end-of-text token.
        """
        positions = positions_within_segments(lengths)
        prev1, prev2, prev3 = (
            np.roll(tokens.astype(np.uint32), lag) * (positions >= lag)
            for lag in (1, 2, 3)
        )
        values = (
            prev1,
            _mix_hash(prev1) ^ prev2,
            prev2,
            prev3,
            self.tree.families.take(prev1 & _LEAF_MASK),
        )
        return np.stack(
            [_mix_hash(value + salt) for value, salt in zip(values, _FEATURE_SALTS)]
        )

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's leaf given its context."""
        features = self.features(tokens, lengths)
        log_probs = np.zeros(len(tokens))
        for start in range(0, len(tokens), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            for token_indices, _, exp_logits, normalisers, targets in self._softmaxes(
                tokens[batch], features[:, batch]
            ):
                log_probs[batch] += np.bincount(
                    token_indices,
                    np.log(exp_logits.take(targets) / normalisers),
                    len(log_probs[batch]),
                )
        return log_probs

    def descend(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Run one epoch of mini-batch gradient descent on the log loss of the given texts.

        Each batch takes tokens at a fixed stride across all texts, so that no single text dominates an update.
        """
        # Store each token next to its features for memory locality when gathering a batch.
        examples = np.column_stack(
            (tokens.astype(np.uint32), *self.features(tokens, lengths))
        )
        # Scatter-add has a per-element cost, so update adjacent weights in pairs by viewing them as complex numbers.
        weight_pairs = self.weights.view(np.complex64).T
        n_batches = -(-len(tokens) // BATCH_TOKENS)
        for batch_index in range(n_batches):
            batch = examples[batch_index::n_batches].T.copy()
            collision_counts = list(
                accumulate(
                    np.bincount(buckets).take(buckets)
                    for buckets in (batch[1:] >> 20).astype(np.int64)
                )
            )
            for (
                token_indices,
                weight_rows,
                exp_logits,
                normalisers,
                targets,
            ) in self._softmaxes(batch[0], batch[1:]):
                exp_logits.ravel()[targets] -= normalisers
                rates = np.minimum(
                    LEARNING_RATE,
                    MAX_JOINT_RATE / collision_counts[len(weight_rows) - 1],
                    dtype=np.float32,
                )
                scales = (-rates.take(token_indices) / normalisers).astype(np.complex64)
                updates = np.multiply(
                    exp_logits.view(np.complex64).T, scales, order="C"
                )
                for feature_rows in weight_rows:
                    for column, update in zip(weight_pairs, updates):
                        np.add.at(column, feature_rows, update)

    def _softmaxes(self, tokens: np.ndarray, features: np.ndarray) -> Iterator[tuple]:
        """Yield (token indices, weight rows, exp(logits), normalisers, flat target indices) for families, then words."""
        leaves = (tokens & _LEAF_MASK).astype(np.int64)
        tree = self.tree
        family_paths = tree.to_family.choices(tree.families.take(leaves))
        word_paths = tree.in_family.choices(leaves)
        for (token_indices, branches), active_features in (
            (family_paths, features),
            (word_paths, features[:N_GRAM_FEATURES]),
        ):
            classes = branches // TREE_ARITY
            keys = active_features.take(token_indices, axis=1, mode="clip")
            keys += classes.astype(np.uint32) * _GOLDEN_RATIO_32
            weight_rows = (keys >> 33 - len(self.weights).bit_length()).astype(np.int64)
            # Indices are always in range, and mode="clip" is NumPy's fastest way to skip the bounds check.
            logits = tree.prior.take(classes, axis=0, mode="clip")
            for feature_rows in weight_rows:
                logits += self.weights.take(feature_rows, axis=0, mode="clip")
            exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
            targets = branches + (np.arange(len(branches)) - classes) * TREE_ARITY
            yield token_indices, weight_rows, exp_logits, exp_logits @ np.ones(
                TREE_ARITY, np.float32
            ), targets


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a huge-page-aligned copy, so that it spans few pages and no row straddles two cache lines."""
    buffer = np.empty(array.nbytes + 2 * _HUGE_PAGE_BYTES, np.uint8)
    aligned = np.ndarray(
        array.shape, array.dtype, buffer, offset=-buffer.ctypes.data % _HUGE_PAGE_BYTES
    )
    aligned[:] = array
    return aligned


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_32
    return (values ^ values >> 15) * _GOLDEN_RATIO_32
