"""Sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yieldframe.llm.batches import mix64, split_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_size`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    digests = (xxhash.xxh3_64_intdigest(word.encode()) for word in words.vocabulary)
    word_hashes = np.fromiter(digests, np.uint64, len(words.vocabulary))[words.codes]
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_size:
            doc_shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(
                doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            )
        else:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
    return sets


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingle_hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingle_hashes = (
            mix64(shingle_hashes) + word_hashes[offset : offset + num_shingles]
        )
    return shingle_hashes.view(np.int64)
