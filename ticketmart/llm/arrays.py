"""Small NumPy and Arrow routines for the batches that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some thirty times the size of their text, so this bounds a task's memory.
CHUNK_BYTES = 2 << 20


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    """Cut rows into runs of about ``CHUNK_BYTES`` of text. No text is ever cut."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column."""
    for batch in batches:
        for rows in slice_by_text_size(batch["text"]):
            yield batch[rows]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weights, but for the last of each, stay under the limit."""
    firsts = np.flatnonzero(run_start_mask(offsets(weights)[:-1] // limit)).tolist()
    return map(slice, firsts, [*firsts[1:], len(weights)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; null has none."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 bits, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive integers from each ``starts[i]``, in one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    """Each key once, in order."""
    keys = np.sort(keys)
    return keys[run_start_mask(keys)]


def duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    ordered = np.sort(hashes)
    return HashSet(ordered[~run_start_mask(ordered)]).find(hashes) >= 0


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite each owner's half-open spans that overlap or touch, and sort them."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order]
    ends = ends[order]
    # Each owner gets its own stretch of one axis, so that a single running maximum serves all.
    origin = np.cumsum(run_start_mask(owners)) * (int(ends.max(initial=0)) + 1)
    covered = np.maximum.accumulate(origin + ends)
    opens = np.ones(len(owners), bool)
    opens[1:] = (origin + starts)[1:] > covered[:-1]
    return (
        owners[opens],
        starts[opens],
        (covered - origin)[np.roll(opens, -1)].astype(ends.dtype),
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The list ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class HashSet:
    """Sorted distinct 64-bit hashes, behind a table of flags that turns most misses away at once."""

    def __init__(self, hashes: np.ndarray):
        self.members = sorted_distinct(hashes)
        self._flags = np.zeros(1 << max(16, (8 * len(self.members)).bit_length()), bool)
        self._flags[self.members & (len(self._flags) - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash in ``members``, or -1."""
        found = np.full(len(hashes), -1)
        likely = np.flatnonzero(self._flags[hashes & (len(self._flags) - 1)])
        nearest = np.searchsorted(self.members, hashes[likely]).clip(
            max=len(self.members) - 1
        )
        found[likely] = np.where(self.members[nearest] == hashes[likely], nearest, -1)
        return found
