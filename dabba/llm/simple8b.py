"""Simple-8b word-aligned coding of token ids, in numpy.

A 64-bit word holds a 4-bit selector and 60 bits of ids: 240 or 120 zeros, or as
many ids of equal width as fit. An id of over 30 bits escapes to a word of its
own. Ids are coded in blocks of ``BLOCK``; a block begins on a word, so with the
word offsets of the blocks any run of them decodes at once.
"""

from __future__ import annotations

import numpy as np

#: By selector: ids in a word, and bits of each.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 4096
PADDED = BLOCK + int(COUNTS[0])
#: Bits of each number of up to 16 bits.
BIT_LENGTHS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``ids``, and the number of words of each block (the last may be short)."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    padded = np.zeros((blocks, PADDED), dtype=np.uint64)
    whole = np.zeros(blocks * BLOCK, dtype=np.uint64)
    whole[: len(ids)] = ids
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat = padded.ravel()
    bits = np.where(flat >> np.uint64(16), 0, BIT_LENGTHS[flat & np.uint64(0xFFFF)])
    wide = np.flatnonzero(flat >> np.uint64(16))
    bits[wide] = np.frexp(flat[wide].astype(np.float64))[1]

    # The densest selector that fits at each position: widest[i] is the widest of the next `reach` ids.
    selector = np.full(len(flat), ESCAPE, dtype=np.uint8)
    widest, reach = bits, 1
    for s in range(ESCAPE - 1, -1, -1):
        while reach < COUNTS[s]:
            step = min(reach, int(COUNTS[s]) - reach)
            ahead = np.zeros_like(widest)
            ahead[:-step] = widest[step:]
            widest, reach = np.maximum(widest, ahead), reach + step
        np.copyto(selector, s, where=widest <= WIDTHS[s])

    # Walk all blocks side by side from word to word.
    lengths = np.full(blocks, BLOCK)
    lengths[-1] = len(ids) - (blocks - 1) * BLOCK
    begins = np.zeros(len(flat), dtype=bool)
    at = np.arange(blocks) * PADDED
    ends = at + lengths
    while len(at):
        begins[at] = True
        at = at + COUNTS[selector[at]]
        if (inside := at < ends).sum() < len(at):
            at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(2, len(COUNTS)):
        own = np.flatnonzero(chosen == s)
        if len(own):
            first, packed = starts[own], words[own]
            for k in range(COUNTS[s]):
                packed |= flat[first + k] << np.uint64(k * WIDTHS[s])
            words[own] = packed
    return words, np.bincount(starts // PADDED, minlength=blocks)


def decode(words: np.ndarray, block_words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of whole blocks, of which the last may be short."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    block = np.repeat(np.arange(len(block_words)), block_words)
    first = np.cumsum(block_words) - block_words
    begins = ends - COUNTS[chosen]
    starts = begins - begins[first][block] + block * PADDED
    flat = np.zeros(len(block_words) * PADDED, dtype=np.uint64)
    for s in np.unique(chosen[chosen > 1]):
        own = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            flat[starts[own] + k] = (words[own] >> np.uint64(k * WIDTHS[s])) & mask
    return flat.reshape(-1, PADDED)[:, :BLOCK].ravel()[:n_ids]
