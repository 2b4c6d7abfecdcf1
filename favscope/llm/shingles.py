"""Shingle sets of texts: their distinct runs of so many words, as 64-bit fingerprints."""

from __future__ import annotations

import numpy as np

from favscope.llm.words import LOWER, NOT_BLANK, span_hashes, windows, word_spans


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int):
    """The distinct shingle fingerprints of each text, ascending within a text, and the bounds of each text's part."""
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, NOT_BLANK)
    words, n = span_hashes(data, starts, ends), len(offsets) - 1
    count = np.bincount(text, minlength=n)
    shingles = windows(words, size)
    within = text[:len(shingles)] == text[size - 1:] if len(shingles) else np.empty(0, bool)
    parts, owners = [shingles[within]], [text[:len(shingles)][within]]
    first = np.cumsum(count) - count
    for short in range(1, size):  # a text of fewer words is one shingle
        which = np.flatnonzero(count == short)
        if len(which):
            parts.append(windows(words, short)[first[which]])
            owners.append(which)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    values = np.concatenate(parts)[order]
    bounds = np.searchsorted(owner[order], np.arange(n + 1))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    owner = np.repeat(np.arange(n), np.diff(bounds))
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(n + 1))
