"""Words and word shingles of whole texts as numpy arrays, a batch of documents at a time.

A word is a maximal run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; bounds its memory whatever the batch holds.
SLICE_BYTES = 5 << 20
# Distinct words whose hash a Python worker remembers.
REMEMBERED_WORDS = 300_000

_word_hashes: dict[str, int] = {}


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``SLICE_BYTES`` of text each."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of an Arrow array of strings.

    Returns each text's number of words, all words end to end as places in a dictionary,
    and that dictionary. Null texts have no words.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    # White space at the ends of a text leaves empty words.
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:
        full = codes != empty
        codes, text = codes[full], text[full]
    return np.bincount(text, minlength=len(texts)), codes, flat.dictionary


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    known = _word_hashes
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    hashes = list(map(known.get, words))
    for i, h in enumerate(hashes):
        if h is None:
            digest = blake2b(words[i].encode(), digest_size=8).digest()
            hashes[i] = known[words[i]] = int.from_bytes(digest, "little")
    return np.array(hashes, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and the hashes of all words end to end."""
    n, codes, dictionary = words_of(texts)
    return n, hash_words(dictionary.to_pylist())[codes]


def shingles(n: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts of ``n`` hashed words, the text and hash of each run of ``width`` words.

    A text with fewer words gives its whole word sequence as one run.
    """
    text = np.repeat(np.arange(len(n)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(words))
    rolling = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        more = mix(rolling + padded[k:k + len(words)] + np.uint64(k + 1))
        rolling = np.where(left > k, more, rolling)
    kept = left >= width
    kept[(np.cumsum(n) - n)[n > 0]] = True
    return text[kept], rolling[kept]


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of distinct shingles, and their hashes, text by text and ascending."""
    n, words = word_hashes(texts)
    text, hashes = shingles(n, words, width)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(text[new], minlength=len(texts)), hashes[new]
