"""Words of texts that are read in pieces. The texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from marketlens.llm import words

TEXTS = ["Ab  é1$ long" + "x" * 50, "", "joined", "to the next. ", " \t", "É" * 9]


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_borders_of_pieces_change_nothing(piece):
    data = np.frombuffer("".join(TEXTS).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(text.encode()) for text in TEXTS)])
    whole, cut = (words.split(data, offsets, words.BETWEEN_SPACES, piece=n) for n in (1 << 20, piece))
    for one, other in zip(whole[:4], cut[:4]):
        assert one.tolist() == other.tolist()
    found = [data[first:last].tobytes() for first, last in zip(cut.starts, cut.ends)]
    assert found == [word for text in TEXTS for word in re.findall(rb"[^\x20\x09-\x0D]+", text.encode())]
    assert words.prefixes(cut, 3).tolist() == words.prefixes(whole, 3).tolist()


def test_prefixes_join_words_that_begin_alike():
    data = np.frombuffer(b"walking Walked wal wa", np.uint8)
    found = words.prefixes(words.split(data, np.array([0, len(data)]), words.BETWEEN_SPACES), 3)
    assert found[0] == found[1] == found[2] != found[3]
