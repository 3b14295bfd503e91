"""Integer arrays in patched frame-of-reference blocks.

Each block of 128 values stores its minimum and every value's distance from it in a fixed
number of bits, chosen so that a given share of the distances fits. The others are
exceptions: their places and whole distances follow the packed bits. All parts are
little-endian 32-bit words:

    number of values, number of blocks, each block's first word and the end,
    then for each block: minimum, bits + 256 * exceptions, 4 * bits packed words,
    the exceptions' places, the exceptions' distances.

The last block is filled up with its last value.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
_LANES = BLOCK // 32


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack(values: np.ndarray, share: float = 0.98) -> bytes:
    """Encode unsigned 32-bit values; at least ``share`` of each block's distances are packed."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(3, "<u4").tobytes()
    padded = np.full(blocks * BLOCK, values[-1], np.uint32)
    padded[:n] = values
    padded = padded.reshape(blocks, BLOCK)
    lowest = padded.min(axis=1)
    distance = padded - lowest[:, None]
    rank = min(BLOCK - 1, int(np.ceil(share * BLOCK)) - 1)
    bits = _bit_lengths(np.partition(distance, rank, axis=1)[:, rank])
    block, place = np.nonzero(distance >> np.minimum(bits, 31).astype(np.uint32)[:, None] * (bits < 32)[:, None])
    exact = bits[block] < 32
    block, place = block[exact], place[exact]
    patched = np.bincount(block, minlength=blocks)
    begin = np.zeros(blocks + 1, np.int64)
    np.cumsum(2 + _LANES * bits + 2 * patched, out=begin[1:])
    begin += 3 + blocks
    out = np.zeros(begin[-1], np.uint32)
    out[0], out[1], out[2:3 + blocks] = n, blocks, begin
    out[begin[:-1]] = lowest
    out[begin[:-1] + 1] = bits + 256 * patched
    for width in np.unique(bits[bits > 0]):
        some = np.flatnonzero(bits == width)
        lanes = (distance[some].astype(np.uint64) & np.uint64((1 << int(width)) - 1)).reshape(-1, 32).T.copy()
        words = np.zeros((int(width) + 1, lanes.shape[1]), np.uint64)
        for i in range(32):
            word, shift = divmod(i * int(width), 32)
            shifted = lanes[i] << np.uint64(shift)
            words[word] |= shifted & np.uint64(0xFFFFFFFF)
            words[word + 1] |= shifted >> np.uint64(32)
        packed = words[:-1].T.reshape(len(some), -1)
        out[(begin[some] + 2)[:, None] + np.arange(packed.shape[1])] = packed
    if len(block):
        at = begin[block] + 2 + _LANES * bits[block] + np.arange(len(block)) - (np.cumsum(patched) - patched)[block]
        out[at] = place
        out[at + patched[block]] = distance[block, place]
    return out.astype("<u4", copy=False).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values that ``pack`` encoded, as unsigned 32-bit integers."""
    words = np.frombuffer(data, "<u4")
    n, blocks = int(words[0]), int(words[1])
    begin = words[2:2 + blocks].astype(np.int64)
    bits, patched = (words[begin + 1] & 255).astype(np.int64), (words[begin + 1] >> 8).astype(np.int64)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(bits[bits > 0]):
        some = np.flatnonzero(bits == width)
        packed = words[(begin[some] + 2)[:, None] + np.arange(_LANES * width)].reshape(-1, int(width)).T.astype(np.uint64)
        packed = np.vstack([packed, np.zeros((1, packed.shape[1]), np.uint64)])
        lanes = np.empty((32, packed.shape[1]), np.uint32)
        for i in range(32):
            word, shift = divmod(i * int(width), 32)
            both = packed[word] | packed[word + 1] << np.uint64(32)
            lanes[i] = both >> np.uint64(shift) & np.uint64((1 << int(width)) - 1)
        out[some] = lanes.T.reshape(len(some), BLOCK)
    if patched.any():
        block = np.repeat(np.arange(blocks), patched)
        at = begin[block] + 2 + _LANES * bits[block] + np.arange(len(block)) - (np.cumsum(patched) - patched)[block]
        out[block, words[at]] = words[at + patched[block]]
    out += words[begin][:, None] if blocks else 0
    return out.reshape(-1)[:n]
