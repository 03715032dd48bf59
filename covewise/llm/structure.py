"""Counts that describe how a text is built, for whole batches at a time."""

from __future__ import annotations

import numpy as np

from covewise.llm.words import Words, hash_ranges, mix, whole_windows, window_hashes

SYMBOLS = b"#*$%&|<>"
#: Code points of scripts that put no space between words: Thai to Burmese, Khmer, Tai and Balinese, Chinese and Japanese, Javanese and Cham, wide forms.
UNSPACED = [(0x0E00, 0x1080), (0x1780, 0x1800), (0x1940, 0x1AC0), (0x1B00, 0x1B80), (0x2E80, 0xA4C0), (0xA980, 0xAB00), (0xF900, 0xFB00), (0xFF00, 0xFFC0)]


def _is(data: np.ndarray, chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table[data]


def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_lines(w: Words) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(w.data == 0x0A)
    # a text starts a line, and so does the byte after a line break
    start = np.sort(np.concatenate([w.bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, w.bounds[1:]]), kind="stable")
    filled = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(w.bounds, start, side="right") - 1
    key = mix(hash_ranges(w.data, start, end) + text.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    return np.bincount(text, minlength=w.texts) - np.bincount(text[first], minlength=w.texts)


def repeated_words(w: Words, width: int = 3) -> np.ndarray:
    """Per text: words in windows of ``width`` words that the text holds twice or more."""
    ok = whole_windows(w.text, width)
    at = np.flatnonzero(ok)
    key = mix(window_hashes(w.hashes(), width)[ok] + w.text[at].astype(np.uint64))
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    hit = at[count[which] > 1]
    edge = np.bincount(hit, minlength=len(w.start) + width + 1) - np.bincount(hit + width, minlength=len(w.start) + width + 1)
    return np.bincount(w.text[np.cumsum(edge)[: len(w.start)] > 0], minlength=w.texts)


def unspaced_characters(w: Words) -> Words:
    """The characters of scripts without spaces between words, each as a word of its own."""
    blocks = np.zeros(1 << 10, dtype=bool)  # of 64 code points, which share all bytes but the last
    for first, end in UNSPACED:
        blocks[first >> 6 : end >> 6] = True
    at = np.flatnonzero(w.data >= 0xE0)
    lead, second = w.data[at].astype(np.int64), w.data[np.minimum(at + 1, len(w.data) - 1)].astype(np.int64) & 63
    # of the characters of four bytes, those from U+20000 on are Chinese
    start = at[np.where(lead >= 0xF0, (lead == 0xF0) & (second >= 32), blocks[(lead & 15) << 6 | second])]
    end = np.minimum(start + 3 + (w.data[start] >= 0xF0), len(w.data))
    return Words(w.data, w.bounds, np.searchsorted(w.bounds, start, side="right") - 1, start, end)


def describe(w: Words) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, capitals, marks, digits and repeats."""
    data = w.data
    space = _is(data, b"\x20\x09\x0a\x0b\x0c\x0d")
    return {
        "n_words": w.per_text(),
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~space, w.bounds),
        "n_symbols": per_text(_is(data, SYMBOLS), w.bounds),
        "n_dup_lines": repeated_lines(w),
        "n_repeat_words": repeated_words(w),
        "n_capitals": per_text((data >= 0x41) & (data <= 0x5A), w.bounds),
        "n_marks": per_text(_is(data, b"!?.,;:"), w.bounds),
        "n_digits": per_text((data >= 0x30) & (data <= 0x39), w.bounds),
    }
