"""Words, word windows and their 64-bit hashes for whole Arrow batches of texts.

Rabin-Karp hashing done on NumPy arrays: a word's hash is a polynomial of its bytes, a
window's hash a polynomial of its words' hashes, both modulo 2**64.  Differences of running
sums give every word and every window at a constant cost, with no Python step per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes hashed at a time; working memory is about 40 times this.
BLOCK_BYTES = 1 << 20
MASK = (1 << 64) - 1
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the SplitMix64 generator)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits UTF-8 texts into words at the separator bytes and hashes each word.

    ``separators``: byte values that end a word.  ``fold_case``: treat A-Z as a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool) -> None:
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.values = mix(codes + np.uint64(1)) | np.uint64(1)
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False
        self.values[~self.in_word] = 0
        self.powers = powers(BYTE_BASE, BLOCK_BYTES + 1)
        self.inverses = powers(pow(BYTE_BASE, -1, 1 << 64), BLOCK_BYTES + 1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more at the end).

        A null text has no words.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = self.in_word[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        starts[cuts] = inside[cuts]
        ends = inside  # reused: the last byte of each word
        follows = np.ones(len(data), dtype=bool)
        follows[:-1] = starts[1:] | ~inside[1:]
        ends = inside & follows
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes = np.empty(len(first), dtype=np.uint64)
        word, begin = 0, 0
        while word < len(first):
            begin = first[word]
            upto = max(int(np.searchsorted(last, begin + BLOCK_BYTES, side="right")), word)
            if upto == word:  # a word longer than a block
                hashes[word] = self._long_word(data[begin : last[word]])
                word += 1
                continue
            block = data[begin : last[upto - 1]]
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(self.values[block] * self.powers[: len(block)], out=sums[1:])
            a, b = first[word:upto] - begin, last[word:upto] - begin
            hashes[word:upto] = (sums[b] - sums[a]) * self.inverses[a]
            word = upto
        return mix(hashes), np.searchsorted(first, offsets).astype(np.int64)

    def _long_word(self, data: np.ndarray) -> int:
        total, shift = 0, 1
        for at in range(0, len(data), BLOCK_BYTES):
            piece = data[at : at + BLOCK_BYTES]
            part = int(np.sum(self.values[piece] * self.powers[: len(piece)], dtype=np.uint64))
            total = (total + part * shift) & MASK
            shift = shift * int(self.powers[BLOCK_BYTES]) & MASK
        return total


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` words that lies in one text, and where each text's windows begin.

    ``whole_short``: a text of 1 to ``width`` - 1 words has one window, all its words.
    """
    count = np.diff(offsets)
    per_text = np.maximum(count - width + 1, 0)
    if whole_short:
        per_text[(count > 0) & (count < width)] = 1
    begins = np.concatenate(([0], np.cumsum(per_text)))
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - offsets[:-1], per_text)
    full = np.zeros(len(words) + width, dtype=np.uint64)
    full[: len(words)] = words
    # Horner's rule keeps the cost at one multiplication for each word of a window.
    hashes = np.zeros(len(at), dtype=np.uint64)
    base = np.uint64(WORD_BASE)
    limit = np.repeat(offsets[1:], per_text) if whole_short else None
    for k in range(width):
        value = full[at + k]
        if limit is not None:
            value[at + k >= limit] = 0
        hashes *= base
        hashes += value
    return mix(hashes), begins


#: Runs of ASCII letters, digits and all other characters beyond ASCII, in lower case.
def plain_words() -> WordHasher:
    return WordHasher(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


#: Anything between white space, unchanged.
def spaced_words() -> WordHasher:
    return WordHasher(b" \t\n\v\f\r", fold_case=False)


#: A character of a script that is written without spaces between words, or wide punctuation
#: (typographic, ideographic and full-width).  All take three bytes or more.
UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
            r"|[\x{2010}-\x{2027}\x{2030}-\x{205E}\x{3001}-\x{3003}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")


def spread_unspaced(texts: pa.Array) -> pa.Array:
    """Texts in which each character of an unspaced script is a word of its own and wide punctuation is a space.

    All else stays as it is, and so does a null text.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    if not (data >= 0xE0).any():  # nothing of three bytes or more
        return texts
    return pa.compute.replace_substring_regex(texts, UNSPACED, r" \1 ")


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20, rows: int = 1 << 15):
    """Slices of a batch with about ``limit`` bytes of text and at most ``rows`` rows each.

    Bounds the working memory of array code; a single longer text is a slice of its own.
    """
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    upto = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        done = upto[at - 1] if at else 0
        end = min(max(int(np.searchsorted(upto, done + limit, side="right")), at + 1), at + rows)
        yield batch.slice(at, end - at)
        at = end


def distinct_per_text(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes, cut to 48 bits and sorted: (text number, hash, count)."""
    text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    keys = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list for each count, filled with consecutive values."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
