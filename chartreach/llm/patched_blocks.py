"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., ICDE 2006).

Values are grouped into blocks of 256. Each block stores its minimum and each value's delta from that minimum,
bit-packed at the width required by a given percentile of the deltas. Deltas that need more bits have their positions
and high bits stored in exception lists. An index of block offsets lets any range be decoded independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chartreach.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256
VALUE_DTYPE = np.dtype("<u4")
# A block with bit width w occupies w packed rows.
PACKED_ROW_DTYPE = np.dtype((np.uint8, BLOCK_SIZE // 8))
# A block's bit width and exception count are the offset differences to the next entry. A sentinel ends the index.
INDEX_ENTRY_DTYPE = np.dtype(
    [("minimum", "<u4"), ("first_row", "<u4"), ("first_exception", "<u4")]
)

_BLOCKS_PER_BATCH = 1024


@dataclass(frozen=True)
class PatchedBlocks:
    count: int
    index: np.ndarray
    packed_rows: np.ndarray
    exception_positions: np.ndarray
    exception_high_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, percentile: float = 95) -> PatchedBlocks:
        if not 0 < percentile <= 100:
            raise ValueError("The percentile must be above 0 and at most 100")
        padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
        deltas = (
            np.concatenate([values, padding])
            .astype(VALUE_DTYPE, copy=False)
            .reshape(-1, BLOCK_SIZE)
        )
        minimums = deltas.min(axis=1)
        deltas -= minimums[:, None]
        rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
        bit_widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(
            VALUE_DTYPE
        )

        high_bits = deltas >> bit_widths[:, None]
        exception_blocks, exception_positions = np.nonzero(high_bits)
        index = np.zeros(len(deltas) + 1, INDEX_ENTRY_DTYPE)
        index["minimum"][:-1] = minimums
        index["first_row"] = lengths_to_offsets(bit_widths)
        index["first_exception"] = lengths_to_offsets(
            np.bincount(exception_blocks, minlength=len(deltas))
        )

        packed_rows = np.empty(index["first_row"][-1], PACKED_ROW_DTYPE)
        for bit_width, block_indices, row_indices in _group_by_bit_width(index):
            bits = np.unpackbits(
                deltas[block_indices].view(np.uint8), bitorder="little"
            ).reshape(-1, 32)
            packed_rows[row_indices] = np.packbits(
                bits[:, :bit_width], bitorder="little"
            ).reshape(-1, PACKED_ROW_DTYPE.itemsize)
        exception_high_bits = high_bits[exception_blocks, exception_positions]
        exception_dtype = np.min_scalar_type(
            exception_high_bits.max(initial=0)
        ).newbyteorder("<")
        return cls(
            len(values),
            index,
            packed_rows,
            exception_positions.astype(np.uint8),
            exception_high_bits.astype(exception_dtype),
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
        stop = self.count if stop is None else stop
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"The range {start} to {stop} lies outside the {self.count} numbers"
            )
        index = self.index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]
        values = np.zeros((len(index) - 1, BLOCK_SIZE), VALUE_DTYPE)
        for bit_width, block_indices, row_indices in _group_by_bit_width(index):
            bits = np.zeros((len(block_indices) * BLOCK_SIZE, 32), np.uint8)
            bits[:, :bit_width] = np.unpackbits(
                self.packed_rows[row_indices], bitorder="little"
            ).reshape(-1, bit_width)
            values[block_indices] = (
                np.packbits(bits, bitorder="little")
                .view(VALUE_DTYPE)
                .reshape(-1, BLOCK_SIZE)
            )

        exception_slice = slice(
            index["first_exception"][0], index["first_exception"][-1]
        )
        exception_blocks = np.repeat(
            np.arange(len(values)), np.diff(index["first_exception"])
        )
        high_bits = (
            self.exception_high_bits[exception_slice].astype(VALUE_DTYPE)
            << np.diff(index["first_row"])[exception_blocks]
        )
        values[exception_blocks, self.exception_positions[exception_slice]] |= high_bits
        values += index["minimum"][:-1, None]
        return values.ravel()[start % BLOCK_SIZE :][: stop - start]


def _group_by_bit_width(
    index: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (bit width, block indices, packed row indices) for each batch of blocks with the same nonzero width."""
    bit_widths = np.diff(index["first_row"])
    for bit_width in np.unique(bit_widths[bit_widths > 0]).tolist():
        block_indices = np.flatnonzero(bit_widths == bit_width)
        for batch in np.array_split(
            block_indices, math.ceil(len(block_indices) / _BLOCKS_PER_BATCH)
        ):
            yield bit_width, batch, concat_ranges(
                index["first_row"][batch], bit_widths[batch]
            )
