"""Vectorized tokenization and word hashing for batches of text, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketmart.llm.arrays import splitmix64, offsets, concat_ranges

SEPARATOR, LETTER, MARK = range(3)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def build_char_classes(letter_pattern: bytes, marks: bytes = b"") -> bytes:
    """Build a byte class table where each run matching ``letter_pattern`` and each single mark is a word."""
    return bytes(
        (
            LETTER
            if re.match(letter_pattern, bytes([byte]))
            else MARK if byte in marks else SEPARATOR
        )
        for byte in range(256)
    )


NON_SPACE = build_char_classes(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], char_classes: bytes = NON_SPACE) -> "Words":
        """Split UTF-8 texts into words using a table from :func:`build_char_classes`."""
        data = b"".join(texts)
        text_starts = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
        byte_classes = np.frombuffer(data.translate(char_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[:-1] & byte_classes[1:]) != LETTER
        is_boundary[text_starts] = True
        in_word = byte_classes != SEPARATOR
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word indices."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def passages(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes spanning ``lengths`` words from each start index, including separators."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        value_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(value_offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an id per word and the vocabulary as strings."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, read in eight-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<i8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths * _HASH_MULTIPLIER

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tails = (
            blocks[self.starts[word_index] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_index] - offset, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(tails + offset * _HASH_MULTIPLIER), offsets(tail_counts)[:-1]
        )
        return splitmix64(hashes)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` values."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return splitmix64(combined)
