"""Words of many texts as numbers, for finding what repeats within a text."""

from __future__ import annotations

from itertools import chain

import numpy as np


def number_words(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, a number for every word of the texts in turn, and each text's word count.

    Words are parted by ASCII white space. Equal words of one text have equal
    numbers; those of different texts never do.
    """
    words = [text.split() for text in texts]
    numbers, known = [], 0
    for some in words:
        own: dict[bytes, int] = {}
        numbers.append([own.setdefault(word, known + len(own)) for word in some])
        known += len(own)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return words, np.fromiter(chain.from_iterable(numbers), np.int64, int(counts.sum())), counts


def number_alike(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the codes are, and how far back each code was last seen (0: never)."""
    order = np.argsort(codes, kind="stable")
    again = np.zeros(len(codes), bool)
    again[1:] = codes[order[1:]] == codes[order[:-1]]
    numbers, back = np.empty(len(codes), np.int64), np.zeros(len(codes), np.int64)
    numbers[order] = np.cumsum(~again)
    back[order[1:]] = np.where(again[1:], np.diff(order), 0)
    return numbers, back


def number_twice_as_long(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """From the numbers of all sequences of ``size`` words, those of twice as many, as :func:`number_alike`."""
    first, second = numbers[: max(len(numbers) - size, 0)], numbers[size:]
    return number_alike(first * (len(numbers) + 1) + second)
