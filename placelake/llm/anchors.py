"""Select a content-defined anchor in every sliding window of a text, so identical windows get the same anchor.

A window's anchor is the start of its k-gram with the smallest hash (its minimizer: Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share an anchor. The text covered by those windows is a *segment*.
"""

from collections.abc import Iterator

import numpy as np

from placelake.llm.batches import run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_WINDOWS_PER_CHUNK = 1 << 16


def anchor_length(window: int) -> int:
    """Return the k-gram length to hash: long enough to be rare, and short enough to keep anchors sparse."""
    return window // 7 + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _collapse_periodic_segments(
    text: np.ndarray, start: np.ndarray, end: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of segments to keep and, for the first in each run of duplicates, the run's end offset (else 0).

    Periodic text, such as a long line of dashes, has one anchor per period. ``is_run_start`` is derived from
    hashes, which can collide, so each run is verified by comparing bytes.
    """
    keep_mask = np.ones(len(start), bool)
    run_end = np.zeros(len(start), np.int64)
    first_indices = np.flatnonzero(is_run_start)
    last_indices = np.append(first_indices, len(start))[1:] - 1
    for first, last in zip(
        first_indices[last_indices > first_indices],
        last_indices[last_indices > first_indices],
    ):
        period = start[first + 1] - start[first]
        run = text[start[first] : end[last]]
        evenly_spaced = (np.diff(start[first : last + 1]) == period).all()
        if evenly_spaced and np.array_equal(run[period:], run[:-period]):
            keep_mask[first + 1 : last + 1], run_end[first] = False, end[last]
    return keep_mask, run_end


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the segments of the texts ``data[offsets[i]:offsets[i + 1]]`` as columnar batches of bounded size.

    Each segment has its text's ``row``, its ``start`` in that text, its ``length``, the ``anchor`` offset within it
    and the anchor hash as ``group``. ``periodic_length`` is nonzero if duplicate segments immediately follow. Those
    are omitted, and the value is the byte length of the periodic run from ``start``.
    """
    kgram_length = anchor_length(window)
    chunk_size = _MAX_WINDOWS_PER_CHUNK + window
    powers, inverses = (
        np.cumprod(np.full(chunk_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    positions = np.arange(chunk_size, dtype=np.uint64)
    position_mask = np.uint64((1 << chunk_size.bit_length()) - 1)
    for chunk_start in range(0, len(data) - window + 1, _MAX_WINDOWS_PER_CHUNK):
        text = data[chunk_start : chunk_start + chunk_size - 1]
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * powers[: len(text)], out=prefix_sums[1:])
        hashes = (prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]) * inverses[
            : len(prefix_sums) - kgram_length
        ]
        # Pack the position into the low bits so that the minimum identifies the leftmost smallest hash.
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)],
            window - kgram_length + 1,
        )

        is_segment_start = run_starts(minimizers)
        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + chunk_size])
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate([boundaries, boundaries - window + 1])
        is_segment_start[
            boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
        ] = True
        start = np.flatnonzero(is_segment_start)
        end = np.append(start[1:], len(minimizers)) + window - 1
        row = np.searchsorted(offsets, chunk_start + start, "right") - 1
        within_row = chunk_start + end <= offsets[row + 1]
        row = row[within_row]
        start = start[within_row]
        end = end[within_row]

        is_run_start = run_starts(
            row, end - start, (prefix_sums[end] - prefix_sums[start]) * inverses[start]
        )
        keep_mask, run_end = _collapse_periodic_segments(text, start, end, is_run_start)
        anchor = (minimizers[start] & position_mask).astype(np.int64)
        columns = {
            "row": row,
            "group": hashes[anchor].view(np.int64),
            "start": chunk_start + start - offsets[row],
            "length": end - start,
            "anchor": anchor - start,
            "periodic_length": np.maximum(run_end - start, 0),
        }
        yield {name: values[keep_mask] for name, values in columns.items()}
