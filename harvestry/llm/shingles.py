"""Sets of word shingles as sorted integer arrays, and their bitmap signatures."""

from __future__ import annotations

import numpy as np

from harvestry.llm.text_arrays import TextSlice, mix, split_words

WORDS = 5
BITMAP_BITS = 512
HASH_BITS = 54  # what a 64-bit sort key leaves beside the row number within a slice
COMMON_BITS = 23
_STEP = np.uint64(0x2545F4914F6CDD1D)
_LOW = np.uint64((1 << HASH_BITS) - 1)


def shingle_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of five words; a text with fewer words is one run, an empty one none."""
    words = split_words(part)
    ends = np.cumsum(words.counts)
    starts = ends - words.counts
    n = len(words.hash)
    runs = np.zeros(n, np.uint64)
    for i in range(WORDS):
        runs[:max(n - i, 0)] = runs[:max(n - i, 0)] * _STEP + words.hash[i:]
    position = np.arange(n) - starts[words.row]
    whole = position <= words.counts[words.row] - WORDS
    for row in np.flatnonzero((words.counts > 0) & (words.counts < WORDS)):
        total = np.uint64(0)
        for h in words.hash[starts[row]:ends[row]]:
            total = np.uint64((int(total) * int(_STEP) + int(h) + 1) % (1 << 64))
        runs[starts[row]] = total
        whole[starts[row]] = True
    return words.row[whole], mix(runs[whole])


def shingle_sets(part: TextSlice, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted within the row: set sizes and 54-bit hashes.

    common marks hashes of frequent shingles by their lowest COMMON_BITS bits;
    those sort after the others. The order is the same for every text.
    """
    row, h = shingle_hashes(part)
    if common is None:
        key = h >> np.uint64(64 - HASH_BITS)
    else:
        late = common[h & np.uint64((1 << COMMON_BITS) - 1)].astype(np.uint64)
        key = (late << np.uint64(HASH_BITS - 1)) | (h >> np.uint64(65 - HASH_BITS))
    key = np.sort((row.astype(np.uint64) << np.uint64(HASH_BITS)) | key)
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    sizes = np.bincount((key >> np.uint64(HASH_BITS)).astype(np.int64), minlength=part.rows)
    return sizes, key & _LOW


def size_band(n: np.ndarray) -> np.ndarray:
    """The band of each set size: one more whenever bitmaps must be twice as wide to tell sets of this size apart."""
    return np.maximum(np.ceil(np.log2(np.maximum(n, 1) * 0.6 / BITMAP_BITS)), 0).astype(np.int64)


def bitmaps(sizes: np.ndarray, values: np.ndarray, bands: np.ndarray) -> list[bytes]:
    """One bitmap a row, as wide as its band asks for: each shingle flips one bit.

    Bits in which two bitmaps differ are at most the shingles that only one of
    the sets has, so their count bounds the overlap from above.
    """
    hashes, out = mix(values), np.full(len(sizes), None, object)
    for band in np.unique(bands):
        rows, bits = np.flatnonzero(bands == band), BITMAP_BITS << int(band)
        row = np.repeat(np.arange(len(rows)), sizes[rows])
        bit = (hashes[np.repeat(bands == band, sizes)] & np.uint64(bits - 1)).astype(np.int64)
        odd = np.bincount(row * bits + bit, minlength=len(rows) * bits) & 1
        out[rows] = [x.tobytes() for x in np.packbits(odd.astype(bool)).reshape(len(rows), bits // 8)]
    return list(out)


def narrowed(bitmap: bytes, band: int) -> np.ndarray:
    """A bitmap as 64-bit words, folded to the width of a lower band."""
    words = np.frombuffer(bitmap, np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, (BITMAP_BITS << band) // 64))


def fingerprints(sizes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each row's set, equal for equal sets."""
    ends = np.cumsum(sizes)
    out = []
    for salt in (0x51ED270B35A1C3E7, 0x7A3C95D1E86B4F29):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)))])
        out.append((total[ends] - total[ends - sizes]).view(np.int64))
    return out[0], out[1]


def band_keys(sizes: np.ndarray, values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Keys of each nonempty set, a column a band; similar sets are likely to share one.

    A key joins the least values of the set under as many hash functions as rows.
    """
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    keys = np.zeros((len(starts), bands), np.uint64)
    for i in range(bands * rows if len(starts) else 0):
        least = np.minimum.reduceat(mix(values + np.uint64((i + 1) << HASH_BITS)), starts)
        keys[:, i // rows] = mix(keys[:, i // rows] + least)
    return keys
