"""Word shingling and two sketches of a shingle set: a b-bit MinHash signature and a parity bitmap."""

import numpy as np
import xxhash

# Number of symbols per signature. Each symbol is the lowest 8 bits of one MinHash value.
SYMBOLS = 128
_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SYMBOLS)], np.uint32
)
_BLOCK = 1024
_PARITY_BITS_PER_SHINGLE = 8


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return text.lower().split()


def shingles(words: list[bytes], width: int) -> set[bytes]:
    """Return the distinct shingles of `width` words. Shorter input gives one shingle, and empty input gives none."""
    width = min(width, len(words))
    return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))


def hash_shingles(shingle_set: set[bytes]) -> np.ndarray:
    """Return a 32-bit hash of each shingle, used as the input to both sketches."""
    return np.fromiter(
        map(xxhash.xxh32_intdigest, shingle_set), np.uint32, len(shingle_set)
    )


def signature(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature, packed as eight symbols per 64-bit chunk.

    The fraction of matching symbols approximates the Jaccard similarity of two sets.
    """
    min_hashes = np.full(SYMBOLS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _BLOCK):
        np.minimum(
            min_hashes,
            (_MULTIPLIERS * hashes[start : start + _BLOCK]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint8).view("<i8")


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit. Its width is a power of two that grows with the set size.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference. XORing the two halves of a bitmap gives the same set's bitmap at half the width.
    """
    width = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    np.bitwise_xor.at(bits, hashes.astype(np.int64) % width, np.uint8(1))
    return np.packbits(bits).tobytes()
