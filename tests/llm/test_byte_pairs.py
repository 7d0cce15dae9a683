import hashlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    load_ranks,
    merge_bytes,
)
from staylens.llm.jobs import BYTE_RANKS, byte_pair_round_trip
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(BYTE_RANKS)


def reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_merge_bytes_matches_tiktoken(ranks):
    encode_unsplit = reference_encoder(ranks, r"(?s).+")

    @settings(deadline=None, max_examples=300)
    @given(
        st.text(st.characters(codec="utf-8"), min_size=1)
        | st.text("aeinrst ", min_size=1)
    )
    def check(word):
        assert merge_bytes(word.encode(), ranks) == encode_unsplit(word)

    check()


@pytest.mark.parametrize("block_bytes", [1, 20_000])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, block_bytes):
    unicode_text = " ".join(f"a{chr(code)}1 {chr(code)} " for code in range(0x500))
    rows = [
        *((n, generate_text(n, 9 * n)) for n in range(40)),
        (50, unicode_text),
        *edge_case_rows(),
    ]
    encode = reference_encoder(ranks, SPLIT_PATTERN)
    expected = Counter(
        (doc_id, np.array(encode(text or ""), "<u4").tobytes(), (text or "").encode())
        for doc_id, text in rows
    )
    encoded_df = encode_texts(
        make_documents(spark, rows), ranks, block_bytes=block_bytes
    )
    assert row_multiset(decode_ids(encoded_df, ranks)) == expected


def test_invalid_token_ids_decode_to_null(spark, ranks):
    valid_ids = np.array([ranks[b"a"]], "<u4").tobytes()
    rows = [
        (1, None),
        (2, b"\1"),
        (3, b""),
        (4, valid_ids + b"\xff" * 4),
        (5, valid_ids),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids binary").coalesce(1)
    decoded_df = decode_ids(encoded_df, ranks)
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        None,
        b"",
        None,
        b"a",
    ]


@pytest.mark.parametrize("ids", [[], [4]])
def test_job_treats_null_text_as_empty(spark, tmp_path, ids):
    make_documents(spark, [(n, None) for n in ids]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest = hashlib.sha256().hexdigest()
    expected = [(n, 0, empty_digest, empty_digest) for n in ids]
    assert byte_pair_round_trip(spark, str(tmp_path)).collect() == expected
