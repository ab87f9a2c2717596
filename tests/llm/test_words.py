"""Tests that the vectorised helpers match their pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower
from tillroll.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints
from tillroll.llm.words import ALPHANUMERIC_RUN, NON_SPACE_RUN, split_words


@pytest.mark.parametrize("pattern", [NON_SPACE_RUN, ALPHANUMERIC_RUN])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text("aaaaaaAB \n\x00é_", max_size=60), max_size=6
    )
)
def test_split_words_matches_regex_and_hashes_consistently(pattern, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], pattern)
    expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
    tokens = words.spelled(np.arange(len(words.hashes))).to_pylist()
    assert tokens == [token for doc_tokens in expected for token in doc_tokens]
    assert words.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )


def test_shingles_respect_document_boundaries_and_word_order():
    positions, hashes = split_words(
        pa.array(["a b a", "b", "A B"]), NON_SPACE_RUN
    ).shingles(2)
    assert positions.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


@settings(deadline=None, database=None)
@given(rows=st.lists(st.lists(st.integers(0, 2**62) | st.integers(120, 130))))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    unpacked_values, unpacked_offsets = unpack_varints(pack_varints(values, offsets))
    assert (unpacked_values.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
