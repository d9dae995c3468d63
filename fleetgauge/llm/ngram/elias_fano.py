"""Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

The low bits of each value are bit-packed. Its high bits ``h`` set bit ``h + position`` of a bit
vector, so values sharing ``h`` form a zero-delimited bucket. Queries run directly on the encoded bytes.
"""

import numpy as np

# Lookup table from byte value to the positions of its set bits, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)
_MAX_LOW_BITS = 56


class _BitSelector:
    """Select index that finds the position of the n-th set bit in a bit vector."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
        )
        self.count = self._before[-1]

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_offsets = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_offsets
            + _SET_BITS[self._bits[byte_offsets], ranks - self._before[byte_offsets]]
        )


class EliasFano:
    """An encoded sequence, queried in place from the bytes produced by :meth:`encode`."""

    def __init__(self, encoded: np.ndarray):
        size, self._width = map(int, encoded[:16].view("<i8"))
        high_bits = encoded[16 + (size * self._width + 7) // 8 :]
        self._one = _BitSelector(high_bits)
        self._zero = _BitSelector(~high_bits)
        # Overlapping 8-byte windows at every byte offset, so one lookup fetches any value's low bits.
        self._low = np.ndarray(
            len(encoded) - 16 - 7, "<i8", encoded, offset=16, strides=1
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode non-negative, non-decreasing ``values`` as a (count, width) header, low bits and high bits."""
        values = np.ascontiguousarray(values, "<i8")
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        high_bits = np.zeros((max_value >> width) + len(values) + 64, bool)
        high_bits[(values >> width) + np.arange(len(values))] = True
        header = np.array([len(values), width], "<i8").view(np.uint8)
        return np.concatenate(
            [
                header,
                np.packbits(low_bits, bitorder="little"),
                np.packbits(high_bits, bitorder="little"),
            ]
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self._width - 1)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._one(positions) - positions) << self._width | self._low_bits(
            positions
        )

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, self._zero.count - 1)
        target_low_bits = targets & (2**self._width - 1)
        end = self._zero(bucket) - bucket
        start = np.where(
            bucket > 0, self._zero(np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        bucket_sizes = end - start
        for power in reversed(range(int(bucket_sizes.max(initial=0)).bit_length())):
            active = np.flatnonzero(bucket_sizes >= 2**power)
            probes = np.minimum(start[active] + 2**power, end[active])
            below_target = np.flatnonzero(
                self._low_bits(probes - 1) < target_low_bits[active]
            )
            start[active[below_target]] = probes[below_target]
        return start, (start < end) & (self._low_bits(start) == target_low_bits)
