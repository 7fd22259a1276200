"""Word shingle sets, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strataloom.llm.batches import lengths_to_offsets, ranges

# The multiplier of the MurmurHash3 finalizer.
_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hashes, offsets)`` for each text's distinct ``width``-word shingles, in ascending hash order.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

    # Zero-pad each text so that windows never cross into the next one and short texts still fill one window.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        window_hashes += padded[step : step + len(window_hashes)]
        window_hashes *= _MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(33)

    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = window_hashes[ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
