"""CRC-32 of many stretches of bytes at once.

A CRC is linear: every byte contributes a value that depends on the byte and on
its distance from the end of the stretch only, and the contributions are
combined by exclusive or, with a constant for the length.  Tables hold both for
stretches of up to one block; longer ones are folded block by block.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np

#: Bytes of a block, and blocks that are looked up at once.
BLOCK, AT_ONCE = 64, 1 << 13


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contributions by (distance from the end, byte), constants by length, and what a checksum becomes after one more block."""
    constants = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    places = [[zlib.crc32(bytes([byte, *bytes(distance)])) for byte in range(256)] for distance in range(BLOCK)]
    carried = [[zlib.crc32(bytes(BLOCK), byte << 8 * i) for byte in range(256)] for i in range(4)]
    return np.array(places, np.uint32) ^ constants[1:, None], constants, np.array(carried, np.uint32) ^ constants[BLOCK]


def _after_block(sums: np.ndarray) -> np.ndarray:
    """The part of a checksum that earlier bytes with these checksums leave behind one more block."""
    carried = _tables()[2]
    return np.bitwise_xor.reduce([carried[i][sums >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:start + length]`` for each span; lengths are 1 or more, and spans may overlap."""
    places, constants, _ = _tables()
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    # The first block of a span takes the odd rest, so all others are whole.
    sizes = np.full(int(blocks.sum()), BLOCK)
    sizes[first] = lengths - (blocks - 1) * BLOCK
    following = np.repeat(first + blocks, blocks) - np.arange(len(sizes)) - 1
    begins = np.repeat(starts + lengths, blocks) - following * BLOCK - sizes
    sums = np.zeros(len(sizes), np.uint32)
    for at in range(0, len(sizes), AT_ONCE):
        size = sizes[at:at + AT_ONCE]
        ends = np.cumsum(size)
        place = np.arange(ends[-1])
        byte = data[np.repeat(begins[at:at + AT_ONCE] - ends + size, size) + place]
        parts = places.ravel().take((np.repeat(ends, size) - 1 - place << 8) + byte)
        sums[at:at + AT_ONCE] = np.bitwise_xor.reduceat(parts, ends - size) ^ constants[size]
    total, step = sums[first], 1
    longer = np.flatnonzero(blocks > 1)
    while len(longer):
        total[longer] = _after_block(total[longer]) ^ sums[first[longer] + step]
        step += 1
        longer = longer[blocks[longer] > step]
    return total
