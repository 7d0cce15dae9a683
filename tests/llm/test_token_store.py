import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.errors import OutputExistsError
from staylens.llm.direct_codes import DirectCodes
from staylens.llm.jobs import WORD_TOKENIZER, stored_tokens
from staylens.llm.token_store import (
    Shard,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from staylens.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


@settings(deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=700))
def test_direct_codes_round_trip(ids):
    codes = DirectCodes.encode(np.array(ids, np.uint32))
    assert codes.between(0, len(ids)).tolist() == ids
    assert codes.at(np.arange(len(ids))[::-1]).tolist() == ids[::-1]


def test_direct_codes_compress_skewed_ids_with_multiple_levels():
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.2, 500_000) % 50_000).astype(np.uint32)
    codes = DirectCodes.encode(ids)
    positions = rng.integers(0, len(ids), 20_000)
    assert len(codes.levels) > 1
    assert sum(section.nbytes for section in codes.sections()) < 1.5 * len(ids)
    assert (codes.at(positions) == ids[positions]).all()
    assert (codes.between(123_457, 130_001) == ids[123_457:130_001]).all()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_text_encoder_matches_tokenizers_library(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=40)
    @given(
        st.lists(
            st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sΣ\u0301"))
        )
    )
    def assert_encodings_match(texts):
        texts += EDGE_CASE_TEXTS[1:-1]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(texts)).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected

    assert_encodings_match()


def test_token_store_writes_all_documents_in_order_and_supports_random_access(
    spark, tmp_path, encode
):
    rows = [(n * 7 % 60, generate_text(n, 5 * n)) for n in range(60)] + edge_case_rows()
    path = str(tmp_path / "a store")
    write_token_store(
        make_documents(spark, rows), path, WORD_TOKENIZER, 1, shard_text_bytes=5000
    )

    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    doc_ids = [row.doc_id for row in stored_rows]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_ids), initial=0)
    )[:-1]

    tokens = dict(enumerate(token for document in token_ids for token in document))
    positions = [None, -1, len(tokens), len(tokens) - 1, *range(0, len(tokens), 97), 0]
    positions_df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    )
    assert row_multiset(lookup_tokens(positions_df, path)) == Counter(
        (pos, tokens.get(pos)) for pos in positions
    )

    with pytest.raises(OutputExistsError):
        write_token_store(make_documents(spark, rows), path, WORD_TOKENIZER, 1)


def test_truncated_shard_is_rejected(tmp_path):
    path = tmp_path / "shard.dac"
    codes = DirectCodes.encode(np.arange(9, dtype=np.uint32))
    Shard(pa.array([4]), np.array([0, 9]), codes).write(str(path))
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="bytes instead of"):
        Shard.open(str(path))


@pytest.mark.parametrize("rows", [[], [(2, "Second text."), (1, None), (3, "Third")]])
def test_stored_tokens_reports_offsets_and_checksums(spark, tmp_path, encode, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, offset = Counter(), 0
    for doc_id, text in sorted(rows):
        ids = np.array(encode(text), "<u4")
        expected[doc_id, offset, len(ids), zlib.crc32(ids)] += 1
        offset += len(ids)
    assert row_multiset(stored_tokens(spark, str(tmp_path))) == expected
