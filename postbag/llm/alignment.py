"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -2


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align `items` with `passages` row by row, returning the best scores and their passage spans.

    Rows must be padded with values that do not occur in the other array. Ties are broken by the
    earliest end position, then by the shortest span.
    """
    num_pairs, width = passages.shape
    # Each cell packs its score into the high digits and its alignment start into the low digits.
    max_cell_value = (MATCH * items.shape[1] - GAP * width + 1) * (width + 1)
    cell_dtype = np.int32 if max_cell_value < 2**31 else np.int64
    scale = cell_dtype(width + 1)
    zero_score_row = np.arange(width + 1, dtype=cell_dtype)
    gap_offsets = -GAP * scale * zero_score_row
    row = np.tile(zero_score_row, (num_pairs, 1))
    best = row.copy()
    for words in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == words[:, None], MATCH * scale, MISMATCH * scale
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + GAP * scale), zero_score_row[1:]
        )
        # The gap penalty is linear, so a running maximum covers any run of skipped passage words.
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        np.maximum(best, row, out=best)
    ends = (best // scale).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(num_pairs), ends], scale)
    return scores, starts, ends


def longest_common_run_lengths(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the longest common substring length, in words, for each item and its passage."""
    run_lengths = np.zeros((len(passages), passages.shape[1] + 1), np.int16)
    max_lengths = run_lengths.copy()
    for words in items.T:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (passages == words[:, None])
        np.maximum(max_lengths, run_lengths, out=max_lengths)
    return max_lengths.max(axis=1)


def max_ngrams_lost_per_point(ngram_size: int) -> float:
    """Return the maximum number of an item's n-grams that edits can break per score point lost.

    A substitution breaks `ngram_size` n-grams and an insertion breaks one fewer. Deleting or
    trimming words costs more points to break the same number.
    """
    return max(ngram_size / (MATCH - MISMATCH), (ngram_size - 1) / -GAP, 1 / MATCH)
