"""Test that byte-level BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, text_of
from tests.support.compare import to_sorted_rows
from tillroll.llm import byte_bpe, queries
from tillroll.llm.perfect_hash import PerfectHash

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([b"key %d" % i for i in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert table.find(pa.array([b"", b"key", b"key 0\x00"])).tolist() == [-1, -1, -1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text(st.characters(max_codepoint=0x87F))
    | st.text("aab 's\n\t\x1c\x85\u00a0\u30001é漢😀", max_size=80)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, text):
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


def test_rank_ties_merge_leftmost_first_and_exact_matches_skip_merging():
    small_vocabulary = byte_bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {b"aa": 300, b"xyz": 301}
    )
    assert small_vocabulary.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [300, 97],
        [301],
        [120, 121, 122, 120],
    ]
    id_lists = pa.array([[301], None, [], [299], [None], [-1], [999]])
    assert (
        small_vocabulary.decode(id_lists).to_pylist()
        == [b"xyz", None, b""] + [None] * 4
    )
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 20_000, text_of(1, 300_000)]
        ),
        (None, "x"),
        (4, "x"),
    ]
    actual = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, expected_ids(text or "")) for doc_id, text in rows
    ]
    assert all(
        row.decoded == (row.text or "").encode() and row.result == "extra"
        for row in actual
    )
    assert byte_bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_round_trip_report_matches_tiktoken_on_sample_corpus(
    spark, small_shop, expected_ids
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = to_sorted_rows(
        queries.read_table(spark, small_shop, "documents"), "doc_id", "text"
    )
    encoded = [(doc_id, expected_ids(text), text) for doc_id, text in rows]
    expected = {
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    }
    assert set(to_sorted_rows(queries.token_round_trip(spark, small_shop))) == expected


def test_round_trip_matches_encode_then_decode_with_single_arrow_eval(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, text_of(1, 500)]))
    vocab = queries.load_multilingual_vocabulary()
    round_trip_df = byte_bpe.round_trip(docs, vocab)
    assert collect_by_id(round_trip_df) == collect_by_id(
        byte_bpe.decode(byte_bpe.encode(docs, vocab), vocab)
    )
    assert (
        round_trip_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
