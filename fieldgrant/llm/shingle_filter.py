"""A fixed-size, single-hash Bloom filter for a set of word shingles.

It prefilters a corpus to the passages that could match the set in a join, before any explode or
shuffle. There are no false negatives; a larger set only raises the false positive rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

from fieldgrant.llm.expressions import utf8_bytes
from fieldgrant.llm.workers import flatten_binary_array, mix64, text_udf

# A word is a run of digits, ASCII letters and non-ASCII characters. The pattern expects lowercase
# text. The table is the byte-level equivalent: it lowercases and maps non-word bytes to spaces.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = ord(" ")
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

# The filter uses about a thousand bits per shingle, capped at 2**28 bits (32 MB).
BITS_PER_SHINGLE = 1024
MAX_ADDRESS_BITS = 28

PASSAGES_SCHEMA = "n_words long, passages array<struct<first long, text string>>"
_PASSAGE_TYPE = pa.struct({"first": pa.int64(), "text": pa.string()})
_PASSAGES_TYPE = pa.struct({"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)})


class _WordIndex:
    """Byte offsets, source text indices and coarse hashes of the words in a binary text array."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary_array(texts)
        # Prefix each text with a space, and pad the end so that 8-byte reads stay in bounds.
        self.data = (
            np.insert(data, offsets[:-1], SPACE)
            .tobytes()
            .translate(WORD_TRANSLATION_TABLE)
            + b" " * 8
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

        lengths = (self.ends - self.starts).astype(np.uint64)
        byte_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        prefixes = byte_windows[self.starts] << (64 - 8 * np.minimum(lengths, 8))
        self._hashes = mix64(prefixes + lengths)

    def addresses(self, size: int, address_bits: int) -> np.ndarray:
        """Return the bit address of the `size`-word shingle starting at each word."""
        count = max(len(self._hashes) - size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(size):
            hashes += self._hashes[offset : offset + count]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - address_bits)).view(np.int64)

    def text(self, first: int, end: int) -> str:
        """Return the words in the range [`first`, `end`), joined by single spaces."""
        words = self.data[self.starts[first] : self.ends[end - 1]].split()
        return b" ".join(words).decode(errors="replace")


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter for a set of shingles, together with their distinct sizes in words."""

    bits: np.ndarray
    address_bits: int
    sizes: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build the filter from rows of `shingle` (space-separated words) and its word count `size`."""
        counts_by_size = dict(shingles.groupBy("size").count().collect())
        target_bits = max(sum(counts_by_size.values()), 1) * BITS_PER_SHINGLE
        address_bits = min(target_bits.bit_length(), MAX_ADDRESS_BITS)

        def compute_addresses(texts: pa.Array) -> pa.Array:
            words = _WordIndex(texts)
            addresses = np.zeros(len(texts), np.int64)
            for size in counts_by_size:
                size_mask = np.diff(words.firsts) == size
                addresses[size_mask] = words.addresses(size, address_bits)[
                    words.firsts[:-1][size_mask]
                ]
            return pa.array(addresses)

        address = text_udf(shingles.sparkSession, compute_addresses, "long")(
            utf8_bytes("shingle")
        )
        nonzero_cells = (
            shingles.select(address.alias("address"))
            .groupBy(shiftright("address", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(address & 63))")).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(1 << (address_bits - 6), "<i8")
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint8), address_bits, sorted(counts_by_size))

    def passages(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_words` and the `passages` formed by merging candidate shingles.

        Each passage has the 0-based index of its `first` word and its `text`. Passages never
        overlap and are never adjacent.
        """
        words = _WordIndex(texts)
        match_ends = np.zeros(len(words.starts), np.int64)
        for size in self.sizes:
            addresses = words.addresses(size, self.address_bits)
            hits = np.flatnonzero(self.bits[addresses >> 3] >> (addresses & 7) & 1)
            hits = hits[words.owners[hits] == words.owners[hits + size - 1]]
            match_ends[hits] = hits + size
        starts = np.flatnonzero(match_ends)
        ends = np.maximum.accumulate(match_ends[starts])
        after_gap = starts > np.concatenate([[0], ends])[:-1]
        is_passage_start = after_gap | (np.diff(words.owners[starts], prepend=-1) > 0)

        results = [
            {"n_words": count, "passages": []}
            for count in np.diff(words.firsts).tolist()
        ]
        for first, end in zip(
            starts[is_passage_start], ends[np.roll(is_passage_start, -1)], strict=True
        ):
            text_idx = words.owners[first]
            results[text_idx]["passages"].append(
                (first - words.firsts[text_idx], words.text(first, end))
            )
        return pa.array(results, _PASSAGES_TYPE)
