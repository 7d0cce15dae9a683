"""Word shingle hashing for document similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staylens.llm.arrays import byte_lengths, lengths_to_offsets, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    forms a single shingle, and a text with no words has none.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = byte_lengths(split_texts.flatten()) > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()])
    words = split_texts.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles never cross documents and short texts fill a whole shingle.
    pad_positions = np.repeat(np.cumsum(word_counts), width - 1)
    padded = np.insert(word_hashes[words.indices.to_numpy()[is_word]], pad_positions, 0)
    shingle_hashes = padded
    for step in range(1, width):
        shingle_hashes = shingle_hashes[:-1] * _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
        shingle_hashes += padded[step:]

    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = lengths_to_offsets(word_counts + width - 1)
    sorted_hashes = (
        np.sort(shingle_hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]
