from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm import queries, queries_sql, text_tries
from holdfast.llm.filter_audit import audit_filters, standard_filters
from holdfast.llm.text_tries import PrefixRanges, RadixTrie, flag_exact_duplicates
from holdfast.runtime import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def is_copy(row, rows):
    lower_id_rows = (
        other for other in rows if None not in (other[0], row[0]) and other[0] < row[0]
    )
    return any((other[1] or "") == (row[1] or "") for other in lower_id_rows)


def reference_audit(rows, labels):
    """Compute the expected audit by applying the filters sequentially in every permutation."""

    def get_failed_filters(row):
        text, words = row[1] or "", split_words(row[1])
        excess_uppercase = 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
        flags = (
            len(words) < 200,
            2 * len(set(words)) < len(words),
            excess_uppercase,
            set(text) & set("#$%&*|"),
        )
        return {
            filter_id
            for filter_id, failed in zip(
                "ABCDE", [*flags, is_copy(row, rows)], strict=True
            )
            if failed
        }

    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    result, shapley = [], Counter()
    for lang in {row[2] or "" for row in rows}:
        docs = [
            (row[0], get_failed_filters(row)) for row in rows if (row[2] or "") == lang
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(filter_id in failures for _, failures in docs) - len(
                    removed
                )
                n_unique = sum(failures == {filter_id} for _, failures in docs)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (high_quality_ids, toxic_ids)
                )
                result.append(
                    (
                        lang,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[lang, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in result]


@given(
    rows=st.lists(
        st.tuples(st.integers(0, 5), st.text("ab\x00", max_size=6)), max_size=40
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_trie_has_one_terminal_per_text_and_tracks_min_id(rows):
    trie = RadixTrie()
    for row_idx, (doc_id, text) in enumerate(rows):
        trie.insert(text.encode(), doc_id, row_idx)
    terminals = list(trie.terminals())
    flags = {
        row_idx: row_idx in duplicates
        for originals, duplicates in terminals
        for row_idx in originals + duplicates
    }
    assert len(terminals) == len({text for _, text in rows})
    assert flags == {row_idx: is_copy(row, rows) for row_idx, row in enumerate(rows)}


def test_prefix_ranges_extend_bounds_for_shared_prefixes_and_split_templated_texts():
    shared_prefix = [b"m" * 300 + b"%03d" % i for i in range(100)]
    distinct_prefix = [bytes([i, 1, 2]) for i in range(100)]
    ranges = PrefixRanges.fitted(
        [*distinct_prefix, *shared_prefix, *[b"z" * 1024] * 100], per_trie=10
    )
    assert {len(bound) for bound in ranges.bounds} == {1, 302}
    assert set(Counter(map(ranges.trie_of, shared_prefix)).values()) == {10}
    assert len({ranges.trie_of(b"z" * 2000 + b"%d" % i) for i in range(200)}) == 10


def test_pre_aggregation_emits_each_text_once_per_block():
    ids = [5] * 100 + list(range(6, 106))
    block = pa.record_batch(
        {
            "doc_id": ids,
            "text": [b"the same"] * 200,
            "row": [{"doc_id": doc_id} for doc_id in ids],
        }
    )
    groups = text_tries._pre_aggregate_block(
        block, PrefixRanges.fitted([], 1)
    ).to_pylist()
    actual = [(group["text"], group["is_copy"], len(group["rows"])) for group in groups]
    assert actual == [(b"the same", False, 100), (None, True, 100)]


@pytest.mark.parametrize("trie_bytes", [3000, 16 << 20])
def test_detects_duplicates_across_blocks_and_ranges(spark, many_slices, trie_bytes):
    template = generate_text(0, 400)
    texts = [
        text
        for i in range(100)
        for text in (template, f"{template} {i % 40}", generate_text(i % 70, i % 7))
    ]
    rows = [((i * 37) % 301, text) for i, text in enumerate(texts)]
    actual = flag_exact_duplicates(
        make_documents_df(spark, rows, 5), trie_bytes
    ).select("doc_id", "is_copy")
    assert_same_rows(actual.collect(), [(row[0], is_copy(row, rows)) for row in rows])


def test_duplicate_flagging_preserves_edge_case_rows_and_extra_columns(odd_docs):
    actual = flag_exact_duplicates(odd_docs)
    rows = make_edge_case_rows()
    assert_same_rows(
        actual.drop("is_copy").collect(), odd_docs.drop("text", "is_copy").collect()
    )
    assert_same_rows(
        actual.select("doc_id", "is_copy").collect(),
        [(row[0], is_copy(row, rows)) for row in rows],
    )


def test_audit_matches_reference_for_all_filter_permutations(spark):
    words = [f"w{i}" for i in range(200)]
    word_lists = [
        words,
        words[:199],
        words[:100] * 2,
        [*words[:100] * 2, "w0"],
        ["a"] * 3,
    ]
    bodies = [*map(" ".join, word_lists), "ABC" + "é" * 97, "ABC" + "é" * 96, "ÉÉÉ"]
    texts = [
        variant
        for body in bodies
        for variant in (body, body.upper(), f"{body}|", f"{body.upper()}#")
    ]
    rows = [
        (i, text, ["aa", "bb", None, ""][i % 7 % 4]) for i, text in enumerate(texts * 3)
    ]
    labels = [
        *((i, i % 2, i % 3 // 2) for i in range(120)),
        (0, 1, None),
        (2, None, None),
    ]
    actual = audit_filters(
        make_documents_df(spark, rows),
        create_literal_df(spark, labels, LABEL_SCHEMA),
        standard_filters(),
    )
    assert_same_rows(actual.collect(), reference_audit(rows, labels))


def test_audit_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = [(None, 1, 1), (100, 1, 0), (100, 1, 0), (101, 0, 1)]
    for docs, rows, label_rows in (
        (odd_docs, make_edge_case_rows(), labels),
        (odd_docs, make_edge_case_rows(), []),
        (no_docs, [], labels),
    ):
        actual = audit_filters(
            docs, create_literal_df(spark, label_rows, LABEL_SCHEMA), standard_filters()
        )
        assert_same_rows(actual.collect(), reference_audit(rows, label_rows))


def test_audit_supports_custom_filters_and_grouping_column(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "a"), (3, "long"), (4, None)])
    labels = create_literal_df(spark, [], LABEL_SCHEMA)
    actual = audit_filters(
        docs, labels, {"S": F.col("n_chars") < 2}, copy_filter="X", part="source"
    )
    assert sorted(
        actual.select(
            "part", "filter_order", "step", "kept", "removed", "shapley"
        ).collect()
    ) == [
        ("web", "SX", 1, 2, 2, 3),
        ("web", "SX", 2, 2, 0, 1),
        ("web", "XS", 1, 3, 1, 1),
        ("web", "XS", 2, 2, 1, 3),
    ]
    with pytest.raises(SettingsError, match="letter of its own"):
        audit_filters(docs, labels, {"E": F.lit(True)})


def test_audit_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir),
        queries_sql.FILTER_INTERACTIONS,
        sample_dir,
    )
