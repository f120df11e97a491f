"""Batched Viterbi decoding with a constant penalty for every label change (Viterbi, 1967).

Sequences are concatenated and split into lanes that advance in lockstep, so one long sequence needs no more array
operations than many short ones. Each lane depends on the final path scores of the previous lane, so it starts from a
guess and is recomputed whenever those scores change. Path scores quickly converge regardless of their initial values
(Maleki, Musuvathi and Mytkowicz, 2014), so two passes per lane usually suffice. Integer scores make convergence exact.
"""

from __future__ import annotations

import numpy as np

LANE_STEPS = 128


def best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int, lane_steps: int = LANE_STEPS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and labels of the same-label spans on each sequence's best path, sorted by start.

    ``scores[label, step]`` are 32-bit integers, and sequence ``i`` covers the steps from ``offsets[i]`` to
    ``offsets[i + 1]``. Ties are broken by the lowest final label, then by the longest final span.
    """
    non_empty = np.diff(offsets) > 0
    num_steps = scores.shape[1]
    is_sequence_start = np.zeros(num_steps, bool)
    is_sequence_start[offsets[:-1][non_empty]] = True
    path_scores = _path_scores(
        scores, np.where(is_sequence_start, 0, -penalty).astype(np.int32), lane_steps
    )

    is_span_start = is_sequence_start | (np.roll(path_scores, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(num_steps, dtype=np.int32), axis=1
    )
    spans = [np.empty((3, 0), np.int64)]
    ends = offsets[1:][non_empty]
    while len(ends):
        labels = path_scores[:, ends - 1].argmax(0)
        starts = backpointers[labels, ends - 1]
        spans.append(np.stack([starts, ends, labels]))
        ends = starts[~is_sequence_start[starts]]
    all_spans = np.concatenate(spans, axis=1)
    return tuple(all_spans[:, np.argsort(all_spans[0])])


def _path_scores(scores: np.ndarray, floors: np.ndarray, lane_steps: int) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to the best score at that step.

    A path that scores below a step's floor is replaced at that step by a transition from the best path.
    """
    (num_labels, num_steps), padding = scores.shape, -scores.shape[1] % lane_steps
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, lane_steps)
        .transpose(2, 0, 1)
        .copy()
    )
    floors = np.pad(floors, (0, padding)).reshape(-1, lane_steps).T
    trellis = np.empty_like(emissions)
    initial_scores = np.zeros_like(emissions[0])
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        prev_scores = initial_scores[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(prev_scores, floor)
            step_scores -= step_scores.max(0)
            prev_scores = step_scores
        trellis[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (trellis[-1, :, :-1] != initial_scores[:, 1:]).any(0)
        )
        initial_scores[:, 1:] = trellis[-1, :, :-1]
    return trellis.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
