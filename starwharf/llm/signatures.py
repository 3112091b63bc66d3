"""Prefix-filter signatures built from token combinations (Wang et al., "Local similarity search", 2016).

All sets use one global token order, rarest first. Tokens are partitioned into groups, and a signature is any
k tokens from one group within a set's prefix: k is 1 for rare tokens, 2 for frequent ones and 3 for the most
frequent. To match no signature of a group with n tokens, another set must be missing n - k + 1 of them. The
prefix is extended until the sum over groups exceeds the number of tokens a similar set can be missing. For any
two similar sets, the one whose prefix ends first therefore has a signature within the other's prefix.
"""

import numpy as np

from starwharf.llm.arrays import (
    positions_in_group,
    concat_ranges,
    run_lengths,
    sorted_distinct,
)

# Tokens in up to 2**4 sets are indexed individually, those in up to 2**10 in pairs and the rest in triples.
_CLASS_LEVELS = np.array([4, 10])
_MAX_ARITY = len(_CLASS_LEVELS) + 1


def min_overlap(size: int, threshold_pct: int) -> int:
    """Return the minimum number of tokens a set of this size must share with a similar set."""
    return -(-size * threshold_pct // 100)


def signatures(
    shared_tokens: np.ndarray, levels: np.ndarray, size: int, threshold_pct: int
) -> np.ndarray:
    """Compute the prefix signatures of a set of `size` tokens.

    `shared_tokens` holds the tokens that may occur in other sets, sorted by (level, token).
    Larger sets split each frequency class into more groups, keeping the number of combinations proportional
    to set size. Both sets in a pair must use the same grouping, so signatures are generated for every
    power-of-two size tier that a smaller similar set could fall into.
    """
    overlap = min_overlap(size, threshold_pct)
    arities = 1 + np.searchsorted(_CLASS_LEVELS, levels)
    signature_arrays = []
    for tier in range(overlap.bit_length() - 1, size.bit_length()):
        # Each partition adds up to three tokens to the prefix, so together they use at most half the overlap.
        n_partitions = min_overlap(1 << tier, threshold_pct) // 6
        if n_partitions:
            groups = arities * n_partitions + (shared_tokens % n_partitions).astype(
                np.int64
            )
            signature_arrays += _prefix_combination_sums(
                shared_tokens, arities, groups, len(shared_tokens) - overlap
            )
        else:
            signature_arrays.append(shared_tokens[: len(shared_tokens) - overlap + 1])
    return sorted_distinct(np.concatenate(signature_arrays))


def _prefix_combination_sums(
    tokens: np.ndarray, arities: np.ndarray, groups: np.ndarray, max_missing: int
) -> list[np.ndarray]:
    """Sum each token combination in the shortest prefix that tolerates `max_missing` missing tokens."""
    group_order = np.argsort(groups, kind="stable")
    completes_signature = np.empty(len(tokens), bool)
    completes_signature[group_order] = (
        positions_in_group(run_lengths(groups[group_order])[1]) + 1
        >= arities[group_order]
    )
    prefix = group_order[
        group_order <= np.flatnonzero(completes_signature)[max_missing]
    ]
    tokens = tokens[prefix]
    arities = arities[prefix]
    groups = groups[prefix]

    last_indices = np.arange(len(prefix))
    sums = tokens
    signature_arrays = []
    remaining_in_group = np.searchsorted(groups, groups, "right") - last_indices - 1
    for arity in range(1, _MAX_ARITY + 1):
        is_complete = arities[last_indices] == arity
        signature_arrays.append(sums[is_complete])
        n_extensions = np.where(is_complete, 0, remaining_in_group[last_indices])
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        sums = np.repeat(sums, n_extensions) + tokens[last_indices]
    return signature_arrays
