"""Find duplicate substrings within a block of strings using its suffix array and Burrows-Wheeler transform (BWT)."""

import numpy as np

from kithscope.llm.arrays import aggregate_over_runs, concat_ranges, find_run_starts

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. `text` must end with a unique zero sentinel."""
    size = len(text)
    position_bits = len(text).bit_length()
    prefix_length = (63 - position_bits) // _SYMBOL_BITS
    padded = np.concatenate([text, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    packed = np.sort(keys << position_bits | np.arange(size))
    suffix_array = packed & ((1 << position_bits) - 1)
    keys = packed >> position_bits
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        group_starts = find_run_starts(keys)
        group_sizes = np.diff(group_starts, append=len(keys))
        rank[suffix_array[tied]] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        by_key = np.argsort(keys, kind="stable")
        suffix_array[tied], keys, prefix_length = (
            suffixes[by_key],
            keys[by_key],
            2 * prefix_length,
        )
    return suffix_array


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) of each BWT row's suffix and the previous row's, capped at `max_lcp`.

    Uses the breadth-first method of Beller et al. (2013). Rows whose suffixes share a given prefix form an
    interval. Extending the intervals for prefix length n backwards by one symbol gives those for length n + 1,
    and the row after such an interval gets LCP n unless it is already set. Only intervals that set a new value
    are extended further. Values are therefore assigned in increasing order, so the search can stop at `max_lcp`.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_row[by_symbol] = np.append(-1, np.where(same_symbol, by_symbol[:-1], -1))
    next_row[by_symbol] = np.append(np.where(same_symbol, by_symbol[1:], size), size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # LF-mapping a symbol's first and last occurrence in an interval gives the bounds of the extended interval.
        # Extensions of the same length are disjoint, so sorting pairs up their starts and ends.
        is_first = prev_row[rows] < np.repeat(starts, widths)
        is_last = next_row[rows] >= np.repeat(ends, widths)
        starts = np.sort(lf_mapping[rows[is_first]])
        ends = np.sort(lf_mapping[rows[is_last]]) + 1
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
    return lcp[:size]


def mark_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag each byte of the flattened strings that starts a `window` also found in a string with a lower owner id."""
    lengths = np.diff(offsets)
    text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = _END
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        compute_bounded_lcp(text[suffix_array - 1], window) < window
    )
    suffix_owner_ids = np.repeat(owner_ids, lengths + 1)[suffix_array]
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[suffix_array] = suffix_owner_ids > aggregate_over_runs(
        np.minimum, suffix_owner_ids, group_starts
    )
    fits_in_string = np.arange(len(data)) + window <= np.repeat(offsets[1:], lengths)
    return is_duplicate[text >= _FIRST_BYTE] & fits_in_string
