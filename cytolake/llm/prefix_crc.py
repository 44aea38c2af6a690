"""Compute the CRC-32 of any substring from the running CRCs of two prefixes.

The CRC register is linear over GF(2). The register for a string AB equals the register for A, shifted through
len(B) zero bytes, XOR the register for B alone. XORing in the shifted register for A therefore cancels A.
"""

from __future__ import annotations

import numpy as np

# The bit-reversed polynomial of zlib's CRC-32, and its initial and final XOR value.
POLYNOMIAL = np.uint32(0xEDB88320)
ALL_ONES = np.uint32(0xFFFFFFFF)
# The input is split into lanes of this many bytes, which are scanned together in one vectorised pass.
LANE_BYTES = 64


class CrcShiftTables:
    """Lookup tables that shift CRC registers through zero bytes, one table per base-256 digit of the distance.

    Entry ``[digit, byte_index, byte]`` is the shifted value of a register that is zero except for ``byte`` at
    ``byte_index``.
    """

    def __init__(self):
        self._identity = np.arange(256, dtype=np.uint32) << np.array(
            [[0], [8], [16], [24]], np.uint32
        )
        self._unit, self._tables = self._identity, []
        for _ in range(8):
            self._unit = self._unit >> 1 ^ (self._unit & 1) * POLYNOMIAL
        self.low_byte = self._unit[0]

    def apply(self, registers: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        for digit_index in range(-(-int(np.max(n_bytes, initial=0)).bit_length() // 8)):
            if digit_index == len(self._tables):
                self._add_table()
            registers = _apply_shift_table(
                self._tables[digit_index],
                registers,
                (n_bytes >> 8 * digit_index & 255) << 10,
            )
        return registers

    def _add_table(self) -> None:
        powers = [self._identity]
        for _ in range(256):
            powers.append(_apply_shift_table(self._unit, powers[-1], 0))
        self._unit = powers.pop()
        self._tables.append(np.array(powers))


def _apply_shift_table(
    table: np.ndarray, registers: np.ndarray, table_offset: np.ndarray | int
) -> np.ndarray:
    shifted = np.zeros_like(registers)
    for byte_index in range(4):
        shifted ^= table.take(
            table_offset + 256 * byte_index + (registers >> 8 * byte_index & 255)
        )
    return shifted


class PrefixCrcs:
    """The CRC register for every prefix of ``data``, computed in a single scan.

    Each lane's register starts at zero. The register accumulated over the preceding lanes is stored as the lane's
    carry, which is shifted and combined in when a prefix is looked up.
    """

    def __init__(self, data: np.ndarray, shift_tables: CrcShiftTables):
        n_lanes = len(data) // LANE_BYTES + 1
        self._shifts = shift_tables
        lanes = (
            np.pad(data, (0, n_lanes * LANE_BYTES - len(data)))
            .reshape(n_lanes, LANE_BYTES)
            .T.copy()
        )
        self._running = crcs = np.zeros((LANE_BYTES + 1, n_lanes), np.uint32)
        for offset, byte in enumerate(lanes):
            crcs[offset + 1] = crcs[offset] >> 8 ^ shift_tables.low_byte.take(
                crcs[offset].astype(np.uint8) ^ byte
            )

        self._carries = np.append(np.uint32(0), crcs[-1, :-1])
        stride = 1
        while stride < n_lanes:
            self._carries[stride:] ^= shift_tables.apply(
                self._carries[:-stride], stride * LANE_BYTES
            )
            stride *= 2

    def prefixes(self, ends: np.ndarray) -> np.ndarray:
        """Return the CRC register for each prefix ``data[:end]``."""
        lane, offset = np.divmod(ends, LANE_BYTES)
        return self._running[offset, lane] ^ self._shifts.apply(
            self._carries[lane], offset
        )

    def between(
        self,
        start_registers: np.ndarray,
        end_registers: np.ndarray,
        n_bytes: np.ndarray,
    ) -> np.ndarray:
        """Return zlib's CRC-32 of each substring of ``n_bytes``, given the ``prefixes`` at its start and end."""
        return (
            end_registers
            ^ self._shifts.apply(start_registers ^ ALL_ONES, n_bytes)
            ^ ALL_ONES
        )
