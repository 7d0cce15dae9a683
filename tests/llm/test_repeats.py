import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.anchors import find_anchor_runs
from staylens.llm.jobs import repeated_passages
from staylens.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from staylens.llm.run_index import RunIndex
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    table,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abcdefghij"]), max_size=9
)


@settings(deadline=None, max_examples=150)
@given(st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1, max_size=5))
def test_matching_statistics_equal_brute_force(strings):
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in [b"", *suffixes[:n], *suffixes[n + 1 :]]
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert RunIndex.of(strings).matching_statistics().tolist() == expected


def test_duplicates_do_not_increase_run_count():
    text = generate_text("copied", 300).encode()
    assert len(RunIndex.of([text] * 50).heads) == len(RunIndex.of([text]).heads)


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=3, max_size=6),
    st.integers(1, 50),
)
def test_anchor_filter_has_no_false_negatives(parts, window):
    content = b"".join(parts * 2) + bytes(window)
    anchors, starts, has_repeat = find_anchor_runs(content, window)
    seen: dict[bytes, int] = {}
    for offset in range(len(content) - window + 1):
        run = np.searchsorted(starts, offset, "right") - 1
        if (previous_run := seen.get(content[offset : offset + window])) is not None:
            assert anchors[previous_run] == anchors[run] and (
                previous_run != run or has_repeat[run]
            )
        seen[content[offset : offset + window]] = run


def brute_force(rows: list[tuple], window: int) -> Counter:
    contents = [(text or "").encode() for _, text in rows]
    windows = [
        [content[i : i + window] for i in range(len(content) - window + 1)]
        for content in contents
    ]
    counts = Counter(substring for substrings in windows for substring in substrings)
    results = Counter()
    for (doc_id, _), content, substrings in zip(rows, contents, windows):
        removal_mask = bytearray(len(content))
        for offset in (
            i for i, substring in enumerate(substrings) if counts[substring] > 1
        ):
            removal_mask[offset : offset + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id, len(content), spans, retained_bytes] += 1
    return results


@pytest.mark.parametrize(
    "window, index_bytes", [(200, 1 << 19), (200, 3000), (20, 20_000)]
)
def test_span_removal_matches_brute_force(spark, window, index_bytes):
    passage = generate_text("passage", 70)
    base = generate_text("base", 250)
    long_text = generate_text("book", 3000)
    exact_span, short_span, cross_doc_span = (
        hashlib.shake_128(bytes([n])).hexdigest(100) for n in range(3)
    )
    texts = [
        f"{generate_text(n % 25, 12)} {passage} {generate_text(-n, 30)}"
        for n in range(40)
    ]
    texts += [mutate_text(base, n, n % 6) for n in range(25)]
    texts += [
        long_text,
        "Preface. " + mutate_text(long_text, 0, 3),
        f"{generate_text('inner', 50)}|" * 2,
    ]
    texts += [
        f"<{exact_span}>",
        f"[{exact_span}]",
        f"<{short_span[1:]}>",
        f"[{short_span[1:]}]",
        "y" * 200,
        "z" * 201,
    ]
    texts += [
        cross_doc_span[:100],
        cross_doc_span[100:],
        cross_doc_span,
        f"é{passage[::-1]}é",
        f"ĩ{passage[::-1]}è",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_rows = remove_duplicate_spans(
        make_documents(spark, rows), window, index_bytes
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in result_rows
    )
    assert actual == brute_force(rows, window)


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text("passage", 70)
    schema = "doc_id bigint, text string, n_chars bigint"
    unchanged_rows = [(None, "left alone", 99), (5, None, None), (6, " ", 1)]
    rows = [
        (1, f"a é{passage}é b", 0),
        (2, f"c ĩ{passage}è", None),
        (3, f" {passage}\n", 0),
    ]
    result_df = deduplicate_substrings(table(spark, rows + unchanged_rows, schema))
    expected_df = table(spark, [(1, "a  b", 4), (2, "c ", 2), *unchanged_rows], schema)
    assert (result_df.dtypes, row_multiset(result_df)) == (
        expected_df.dtypes,
        row_multiset(expected_df),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert result_df.count() == 0
