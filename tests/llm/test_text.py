"""Test byte-level tokenization against regular expressions, and row key generation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tillgate.llm import frames
from tillgate.llm.text import TextBatch, find, slices

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x00abé\u00a0—’字😀.,", max_size=40), max_size=6
)


def decode_spans(batch, spans):
    decoded = [[] for _ in range(len(batch))]
    for text_index, start, end in zip(
        spans.owners, spans.starts, spans.ends, strict=True
    ):
        decoded[text_index].append(batch.raw[start:end].decode())
    return decoded


@given(TEXTS)
def test_words_and_terms_match_regex_tokenization(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    filled_texts = [text or "" for text in texts]

    assert decode_spans(batch, batch.words()) == [
        re.findall(r"[^ \t-\r]+", t) for t in filled_texts
    ]
    assert decode_spans(batch, batch.terms()) == [
        re.findall("[abé字😀]+", t) for t in filled_texts
    ]


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = TextBatch(
        pa.array([*texts, "a" * 30 + " " + "a" * 29 + "b", *texts], pa.string())
    )
    words = [
        word for text_words in decode_spans(batch, batch.words()) for word in text_words
    ]
    hashes = batch.hashes(batch.words()).tolist()

    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    column = pa.array(texts, pa.string())

    assert [
        text for batch_slice in slices(column, 30) for text in texts[batch_slice]
    ] == texts


@given(st.sets(st.integers(0, 300)), st.lists(st.integers(0, 300)))
def test_find_returns_indices_of_matching_hashes(lookup, hashes):
    sorted_lookup = np.array(sorted(lookup), np.uint64)

    match_indices, lookup_indices = find(sorted_lookup, np.array(hashes, np.uint64))

    assert match_indices.tolist() == [
        index for index, value in enumerate(hashes) if value in lookup
    ]
    assert sorted_lookup[lookup_indices].tolist() == [
        value for value in hashes if value in lookup
    ]


def test_unique_integer_ids_are_used_as_row_keys(spark):
    keyed_df = frames.with_row_key(
        documents(spark, {-5: "a", 2**62: "b"}), "doc_id", ["text"]
    )

    assert sorted(row.key for row in keyed_df.collect()) == [-5, 2**62]


def test_duplicate_null_and_string_ids_get_unique_keys_in_id_order(spark):
    docs_df = documents(spark, [(None, "a"), (7, "b"), (3, "c"), (7, "b"), (7, "d")])

    for df in (docs_df, docs_df.withColumn("doc_id", docs_df.doc_id.cast("string"))):
        rows = sorted(frames.with_row_key(df, "doc_id", ["text"]).collect())

        assert len({row.key for row in rows}) == 5
        assert [str(row.row.doc_id) for row in rows] == ["3", "7", "7", "7", "None"]
