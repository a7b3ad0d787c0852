"""Blocked Bloom filters: all bits of a key are in one 64-bit block, so a probe takes one read."""

import numpy as np

from tripscope.llm.arrays import mix64

_BITS_PER_KEY = 6


def bit_masks(keys: np.ndarray) -> np.ndarray:
    """Compute each key's bit mask within its block."""
    hashes = mix64(keys)
    mask = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_KEY):
        mask |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return mask


def block_indices(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return the block index of each key."""
    return (keys % np.uint64(n_blocks)).view(np.int64)


def build_filter(keys: np.ndarray, bits_per_key: int) -> np.ndarray:
    """Build the blocks of a Bloom filter from uniformly hashed keys."""
    blocks = np.zeros(len(keys) * bits_per_key // 64 + 1, np.uint64)
    np.bitwise_or.at(blocks, block_indices(keys, len(blocks)), bit_masks(keys))
    return blocks


def might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    mask = bit_masks(keys)
    return blocks[block_indices(keys, len(blocks))] & mask == mask
