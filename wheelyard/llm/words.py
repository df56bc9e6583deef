"""Word hashes and word shingles of whole text columns, computed on the UTF-8 bytes of an Arrow batch.

A word is a run of letters and digits; every non-ASCII character counts as a
letter, and A-Z equal a-z.  Each word becomes a 64-bit rolling hash, so a
batch of texts is hashed with a few passes over its bytes.  Texts of any
length are handled: the bytes are taken in blocks of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_OF_BYTE = np.random.default_rng(7).integers(1, _MASK, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

# punctuation, symbols and spaces beyond ASCII
_BETWEEN = r"[\x{80}-\x{10FFFF}&&[\p{P}\p{S}\p{Z}\p{C}]]+"
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts that put no spaces between words
_UNSPACED = (r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}"
             r"\x{20000}-\x{3FFFF}])")


def comparable(text: Column) -> Column:
    """Text whose words :func:`word_hashes` finds in any script.

    Punctuation and spaces beyond ASCII become blanks, and each character of a
    script without spaces is a word.  A text without any word stays as it is.
    """
    spaced = F.regexp_replace(F.regexp_replace(text, _BETWEEN, " "), _UNSPACED, " $1 ")
    worded = F.when(spaced.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), spaced).otherwise(text)
    # texts of ASCII and Latin letters only stay as they are; the branch keeps Spark from spacing them all the same
    return F.when(text.rlike(r"[\x80-\xBF\xD7\xF7\x{250}-\x{10FFFF}]"), worded).otherwise(text)


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, _BLOCK), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column (A-Z lower-cased unless ``fold`` is false), and the offsets of its rows; null is empty."""
    none = pa.array([], pa.large_string())  # joining copies the rows of a slice to the start of new buffers
    low = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), ""), none])
    low = pc.ascii_lower(low) if fold else low
    offsets = np.frombuffer(low.buffers()[1], np.int64)[low.offset:low.offset + len(low) + 1]
    data = low.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(batch: pa.RecordBatch, text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``most`` bytes of text (or one row), to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def _cut(data: np.ndarray, a: int, end: int, letters: np.ndarray) -> int:
    """End of a block from ``a`` that divides no word."""
    size = _BLOCK
    while a + size < end:
        gaps = np.flatnonzero(~letters[data[a:a + size]])
        if len(gaps):
            return a + int(gaps[-1]) + 1
        size *= 2
    return end


def word_hashes(texts: pa.Array, letters: np.ndarray = _IS_WORD, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column in order, and the row that holds it.

    ``letters`` tells of each of the 256 bytes whether words hold it.
    """
    data, offsets = text_bytes(texts, fold)
    hashes, rows = [], []
    inverse = pow(_BASE, -1, 1 << 64)
    a, end = int(offsets[0]), int(offsets[-1])
    while a < end:
        b = _cut(data, a, end, letters)
        block = data[a:b]
        inside = letters[block]
        before, after = np.zeros(b - a, bool), np.zeros(b - a, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > a) & (offsets < b)] - a
        before[edges] = False
        after[edges - 1] = False
        first = np.flatnonzero(inside & ~before)
        last = np.flatnonzero(inside & ~after) + 1
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_OF_BYTE[block] * _power_table(_BASE, b - a), out=total[1:])
        hashes.append(mix((total[last] - total[first]) * _power_table(inverse, b - a)[first]))
        rows.append(np.searchsorted(offsets, first + a, "right") - 1)
        a = b
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(rows)


def window_hashes(words: np.ndarray, rows: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words inside a row, and the index of its first word.

    Different seeds give independent hashes.
    """
    n = max(len(words) - k + 1, 0)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(_power_table(_BASE + 2 * seed, k)):
        total += words[j:n + j] * factor
    at = np.flatnonzero(rows[:n] == rows[len(rows) - n:])
    return mix(total[at]), at


def sequence_hash(words: np.ndarray, rows: np.ndarray, n_rows: int, seed: int) -> np.ndarray:
    """One hash per row over its words in order; 0 for rows without words."""
    counts = np.bincount(rows, minlength=n_rows)
    start = np.cumsum(counts) - counts
    out = np.zeros(n_rows, np.uint64)
    if len(words):
        at = np.arange(len(words)) - start[rows]
        parts = mix(words ^ np.uint64(seed)) * _power_table(_BASE, int(counts.max()))[at]
        some = counts > 0
        out[some] = mix(np.add.reduceat(parts, start[some]))
    return out


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside a row, and their rows.

    A row with fewer words, but at least one, gives one shingle of all its words.
    """
    counts = np.bincount(rows, minlength=n_rows)
    found, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words) >= k:
        n = len(words) - k + 1
        total = np.zeros(n, np.uint64)
        for j, factor in enumerate(_power_table(_BASE, k)):
            total += words[j:n + j] * factor
        whole = rows[:n] == rows[k - 1:]
        found, of = mix(total[whole]), rows[:n][whole]
    short = (counts > 0) & (counts < k)
    if short.any():
        some = short[rows]
        extra = sequence_hash(words[some], rows[some], n_rows, k)[short]
        found, of = np.concatenate([found, extra]), np.concatenate([of, np.flatnonzero(short)])
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
    return found, of


def lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Values ordered by row as an Arrow column of 64-bit lists."""
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
