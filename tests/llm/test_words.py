"""Compare vectorised word splitting and hashing with a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillbook.llm.arrays import lengths_to_offsets, pack, unpack
from tillbook.llm.words import Words, sequence_hashes

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "\0", "é", "12345678", " ", "\n", "\xa0"])).map(
        "".join
    )
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    words = Words(pa.array(texts, pa.utf8()))
    token_lists = list(map(words_of, texts))
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in token_lists
        for i in range(len(tokens) - width + 1)
    ]
    hashes = sequence_hashes(words.hashes(), width)[
        np.flatnonzero(words.fits(width))
    ].tolist()
    assert words.counts.tolist() == list(map(len, token_lists))
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_hashes_differ_for_words_that_collide_under_polynomial_hashing():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(1 << 14))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    assert len(set(Words(pa.array([thue_morse, complement])).hashes())) == 2


def test_normalised_words_ignore_case_and_punctuation():
    hashes = Words.bare(pa.array(["«Éclair», ÉCLAIR… éclair!"])).hashes()
    assert len(hashes) == 3 and len(set(hashes)) == 1


def test_unpack_handles_sliced_array():
    values, offsets = unpack(
        pack(np.arange(6, dtype=np.uint32), lengths_to_offsets([2, 0, 4]))[1:],
        np.uint32,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
