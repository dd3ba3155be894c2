"""Fingerprints of documents from the phrases of a Lempel-Ziv parse."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .shingles import mix, spaced_words, spread_unspaced, text_blocks

REGISTERS = 128
MASK = (1 << 60) - 1
#: A word too long to be one; it is parsed by character.
LONG_WORD = r"[^ \t\n\v\f\r]{41,}"


def phrases(symbols: list[int]) -> set[int]:
    """Hashes of the phrases of a text: each is the shortest run of symbols that is new since the last one."""
    known: set[int] = set()
    phrase = 0
    for symbol in symbols:
        phrase = (phrase << 1 ^ phrase >> 7 ^ symbol) & MASK
        if phrase not in known:
            known.add(phrase)
            phrase = 0
    return known


def signature(phrase_hashes: set[int]) -> bytes:
    """One byte for each register: of the phrases that fall to it, the least hash; 0 if none does."""
    hashes = mix(np.fromiter(phrase_hashes, dtype=np.uint64, count=len(phrase_hashes)))
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes // np.uint64(REGISTERS))
    filled = least != np.iinfo(np.uint64).max
    return np.where(filled, mix(least) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def symbols_apart(texts: pa.Array) -> pa.Array:
    """Texts with spaces around each symbol of the parse: a word, or a character of an unspaced script or of an overlong word."""
    texts = spread_unspaced(texts)
    overlong = pa.compute.match_substring_regex(texts, LONG_WORD)
    if not pa.compute.any(overlong).as_py():
        return texts
    return pa.array([re.sub(LONG_WORD, lambda word: " ".join(word[0]), text) if long else text
                     for text, long in zip(texts.to_pylist(), overlong.to_pylist())], pa.large_string())


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    words, out = spaced_words(), []
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    for part in text_blocks(batch):
        hashes, offsets = words(symbols_apart(part.column("text")))
        symbols = (hashes & np.uint64(MASK)).tolist()
        out += [signature(phrases(symbols[a:b])).hex() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pd.Series(out, dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, REGISTERS) for x in (one, other))
    used = ((a > 0) | (b > 0)).sum(axis=1)
    share = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1)
    # Different phrases leave the same byte once in 255 times.
    return pd.Series(np.where(used == 0, 1.0, np.clip((share - 1 / 255) / (1 - 1 / 255), 0, 1)))


def phrase_fingerprint(text: Column | str) -> Column:
    """A text's fingerprint, 256 hexadecimal digits.

    The text is parsed as a dictionary compressor does, into phrases that each extend a
    phrase seen before by one word, and the set of phrases is reduced to 128 hash minima.
    In scripts without spaces and in words of over 40 characters, each character counts as a
    word; the rest of such a text is still read by words.
    Texts that would compress each other well share phrases.  Equal texts have equal
    fingerprints.  A null text counts as an empty one, whose fingerprint is all zeros.
    """
    return _fingerprints(F.coalesce(text, F.lit("")))


def fingerprint_likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of common phrases, 0 to 1; null if a fingerprint is null."""
    zeros = F.lit("00" * REGISTERS)
    return F.when(F.isnull(one) | F.isnull(other), None).otherwise(_likeness(F.coalesce(one, zeros), F.coalesce(other, zeros)))
