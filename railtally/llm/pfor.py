"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers, in blocks of 128.

Each block stores its values as offsets from the block minimum, at a bit width that fits 90% of them. Block layout:

* header: the minimum, the bit width, the exception count and the number of bytes for each exception's high bits;
* low bits: one 16-byte bit plane per bit of width; and
* exceptions: their positions, followed by their high bits, one byte lane at a time.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial final block is padded with its last value."""
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER)
    percentile_rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1)
    width = _bit_length(sorted_blocks[:, percentile_rank - 1] - sorted_blocks[:, 0])
    offsets = blocks - sorted_blocks[:, :1]

    max_offset = ((1 << width.astype(np.int64)) - 1).astype(np.uint32)
    block, position = np.divmod(
        np.flatnonzero(offsets > max_offset[:, None]), BLOCK_SIZE
    )
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], width
    headers["exceptions"] = np.bincount(block, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - width + 7
    ) // 8

    planes, patches, used_mask = _padded_layout(headers)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (offsets >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
    ordinal = np.arange(len(block)) - np.searchsorted(block, block)
    high_bits = offsets[block, position] >> width[block]
    patches[block, 0, ordinal] = position
    for lane in range(1, patches.shape[1]):
        patches[block, lane, ordinal] = (high_bits >> 8 * (lane - 1)).astype(np.uint8)
    parts = (headers.view(np.uint8), planes, patches)
    return np.hstack([part.reshape(len(blocks), -1) for part in parts])[
        used_mask
    ], np.count_nonzero(used_mask, axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks in ``data``, given the byte offset of each."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    planes, patches, used_mask = _padded_layout(headers)
    padded = np.zeros(used_mask.shape, np.uint8)
    padded[used_mask] = data
    _, plane_bytes, patch_bytes = np.hsplit(
        padded, [_HEADER.itemsize, _HEADER.itemsize + planes[0].size]
    )
    planes = plane_bytes.reshape(planes.shape)
    patches = patch_bytes.reshape(patches.shape)

    values = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for low_bit in range(0, planes.shape[1], 8):
        byte = np.zeros(values.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
            byte |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit - low_bit)
        values |= byte.reshape(values.shape).astype("<u4") << low_bit
    block, ordinal = np.nonzero(
        np.arange(patches.shape[2]) < headers["exceptions"][:, None]
    )
    high_bits = np.zeros(len(block), "<u4")
    for lane in range(1, patches.shape[1]):
        high_bits |= patches[block, lane, ordinal].astype("<u4") << 8 * (lane - 1)
    values[block, patches[block, 0, ordinal]] |= high_bits << headers["width"][block]
    values += headers["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _padded_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zeroed bit-plane and exception buffers that fit any block, and a mask of the bytes each block uses."""
    width, count, high_bytes = (
        headers[name].astype(np.int16) for name in ("width", "exceptions", "high_bytes")
    )
    plane_mask = np.repeat(
        (np.arange(width.max()) < width[:, None])[:, :, None], _PLANE_BYTES, axis=2
    )
    lanes = np.arange(high_bytes.max() + 1) <= high_bytes[:, None]
    entries = np.arange(count.max()) < count[:, None]
    patch_mask = lanes[:, :, None] & entries[:, None, :]
    parts = (np.ones((len(headers), _HEADER.itemsize), bool), plane_mask, patch_mask)
    used_mask = np.hstack([part.reshape(len(headers), -1) for part in parts])
    return (
        np.zeros(plane_mask.shape, np.uint8),
        np.zeros(patch_mask.shape, np.uint8),
        used_mask,
    )
