"""Lines of texts as sorted sets of word numbers, computed for many lines at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

#: Bytes handled at once; a longer line is taken whole.
PIECE_BYTES = 1 << 19
#: Words share this many counters by their hash.
COUNTERS = 1 << 18
NUMBER_BITS = 46

_HASH_BITS = NUMBER_BITS - 8
_LONG_WORD = 64
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits."""
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(29)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The place and the hash of every word; white space is that of ASCII."""
    padded = data + b" " * 8
    gap = _SPACE[np.frombuffer(padded, np.uint8)]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mixed((eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)]) * _ODD + sizes.astype(np.uint64))
    longer, done = np.flatnonzero(sizes > 8), 8
    while len(longer) and done < _LONG_WORD:
        more = eights[starts[longer] + done] & _LOW_BYTES[np.minimum(sizes[longer] - done, 8)]
        hashes[longer] = mixed(hashes[longer] * _ODD + more)
        done += 8
        longer = longer[sizes[longer] > done]
    for i in longer:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    return starts, hashes


def pieces(ids: list, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """The texts' lines, A-Z lower-cased, in pieces of bounded size: the id and
    the number of each line, and the lines themselves."""
    parts, total = [], 0

    def joined():
        counts = [part.count(b"\n") + 1 for _, _, part in parts]
        numbers = np.concatenate([np.arange(first, first + n) for (_, first, _), n in zip(parts, counts)])
        return np.repeat([row_id for row_id, _, _ in parts], counts), numbers, b"\n".join(p for _, _, p in parts).lower()

    for row_id, text in zip(ids, texts):
        start = number = 0
        while text and start < len(text):
            end = len(text)
            if end - start > PIECE_BYTES:
                end = text.rfind(b"\n", start, start + PIECE_BYTES)
                if end < 0:
                    end = text.find(b"\n", start)
                if end < 0:
                    end = len(text)
            part = text[start:end]
            if parts and total + len(part) > PIECE_BYTES:
                yield joined()
                parts, total = [], 0
            parts.append((row_id, number, part))
            total += len(part) + 1
            number += part.count(b"\n") + 1
            start = end + 1
    if parts:
        yield joined()


def line_sets(data: bytes, rarity: np.ndarray,
              least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of at least ``least_words`` distinct words: their places among the
    lines of ``data``, their sizes, and all their words as numbers, line after
    line, each from rare to common by ``rarity`` (a level for each counter).  The
    numbers keep only a part of a word's hash; the last result has it whole."""
    starts, hashes = word_hashes(data)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts, breaks), [len(starts)]]))
    enough = counts >= least_words
    lines, hashes = np.flatnonzero(enough), hashes[np.repeat(enough, counts)]
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), counts[enough])
    words = owner << np.uint64(NUMBER_BITS) | rarity[hashes >> np.uint64(NUMBER_BITS)].astype(np.uint64) \
        << np.uint64(_HASH_BITS) | hashes & np.uint64((1 << _HASH_BITS) - 1)
    order = np.argsort(words)
    words = words[order]
    distinct = np.diff(words, prepend=~words[:1]) != 0
    words, hashes = words[distinct], hashes[order[distinct]]
    owner = (words >> np.uint64(NUMBER_BITS)).astype(np.int64)
    sizes = np.bincount(owner, minlength=len(lines))
    enough = sizes >= least_words
    chosen = enough[owner]
    return lines[enough], sizes[enough], words[chosen] & np.uint64((1 << NUMBER_BITS) - 1), hashes[chosen]


def count_words(data: bytes) -> np.ndarray:
    """How many words of ``data`` fall to each counter."""
    return np.bincount((word_hashes(data)[1] >> np.uint64(NUMBER_BITS)).astype(np.int64), minlength=COUNTERS)


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """Counts as levels from 0 (rare) to 255, eight for each doubling."""
    return np.minimum(8 * np.log2(1.0 + counts), 255).astype(np.uint8)
