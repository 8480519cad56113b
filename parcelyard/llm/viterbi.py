"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the label (row index) on the best path for each column of ``scores``.

    The columns are the time steps of concatenated sequences with the given lengths. A path's total
    is the sum of its scores minus ``penalty`` for each label switch. Ties prefer the next step's
    label, then the lowest row index.
    """
    # Decode all sequences in lockstep. Sorting longest first makes the active ones a prefix.
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    active_counts = np.bincount(time_steps)
    step_offsets = sizes_to_offsets(active_counts)
    packed_indices = step_offsets[time_steps] + np.repeat(length_rank, lengths)
    transitions = np.column_stack(
        [step_offsets[:-2], step_offsets[1:-1], active_counts[1:]]
    )

    path_scores = np.empty(scores.shape)
    path_scores[:, packed_indices] = scores
    for prev_start, start, count in transitions:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )

    labels = path_scores.argmax(axis=0)
    is_stay_optimal = path_scores >= path_scores.max(axis=0) - penalty
    columns = np.arange(len(labels))
    for prev_start, start, count in transitions[::-1]:
        next_labels = labels[start : start + count]
        keep_label = is_stay_optimal[
            next_labels, columns[prev_start : prev_start + count]
        ]
        np.copyto(
            labels[prev_start : prev_start + count], next_labels, where=keep_label
        )
    return labels[packed_indices]
