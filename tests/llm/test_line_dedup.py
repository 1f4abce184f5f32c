"""Tests for line chunking and deduplication against a sequential reference implementation."""

import re
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashing_columns,
)
from tillgate.llm import jobs, line_dedup


def lines(count, seed):
    return [generate_text(6, f"{seed} {i}") for i in range(count)]


def chunks_by_id(docs_df):
    return dict(docs_df.select("doc_id", line_dedup.chunks(docs_df.text)).collect())


def reference_chunk_starts(doc_lines):
    """Return chunk start offsets, splitting after each local maximum of the rolling hash.

    The rolling hash is Spark's xxhash64 of the hashes of two consecutive lines.
    """
    line_hashes = [xxh64_intdigest(line.encode(), 42) for line in doc_lines]
    rolling_hashes = []
    for i, line_hash in enumerate(line_hashes):
        window_hash = xxh64_intdigest(line_hash.to_bytes(8, "little"), 42)
        if i:
            window_hash = xxh64_intdigest(
                line_hashes[i - 1].to_bytes(8, "little"), window_hash
            )
        rolling_hashes.append(window_hash ^ 2**63)
    boundaries = [
        n + 1
        for n in range(1, len(doc_lines) - 2)
        if rolling_hashes[n - 1] < rolling_hashes[n] >= rolling_hashes[n + 1]
    ]
    spans = pairwise([0, *boundaries, len(doc_lines)])
    return [
        start
        for first, end in spans
        for start in range(first, max(first + 1, end - 1), 16)
    ]


def reference_deduplicate(texts):
    seen_chunks, seen_pairs = set(), set()
    for doc_id, text in sorted(texts):
        doc_lines, removed_indices, duplicate_pair_starts = (
            text.split("\n"),
            set(),
            set(),
        )
        for start, end in pairwise(
            [*reference_chunk_starts(doc_lines), len(doc_lines)]
        ):
            chunk = tuple(doc_lines[start:end])
            if chunk in seen_chunks and sum(bool(line.strip()) for line in chunk) > 1:
                removed_indices.update(range(start, end))
            seen_chunks.add(chunk)
        for i, pair in enumerate(pairwise(doc_lines)):
            if pair in seen_pairs:
                duplicate_pair_starts.add(i)
            seen_pairs.add(pair)
        for i in [
            *sorted(duplicate_pair_starts),
            *sorted(duplicate_pair_starts, reverse=True),
        ]:
            if removed_indices & {i, i + 1}:
                removed_indices |= {i, i + 1}
        yield doc_id, "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )


def test_chunks_are_multiline_and_stable_under_insertions(spark):
    original = lines(300, 0)
    texts = {-1: original, -2: ["new", *original[:150], "new", *original[150:]]}
    texts |= {count: ["same"] * count for count in range(2, 70)}

    chunks = chunks_by_id(
        documents(
            spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in texts.items()}
        )
    )

    for doc_id, doc_lines in texts.items():
        assert sum(chunks[doc_id], []) == doc_lines
        assert all(
            2 <= len(chunk) <= line_dedup.MAX_CHUNK_LINES + 1
            for chunk in chunks[doc_id]
        )
    assert len(chunks[-1]) > 75
    assert len([chunk for chunk in chunks[-2] if chunk not in chunks[-1]]) <= 5


def test_keeps_shared_block_in_first_document_and_shared_line_in_all(spark):
    block = lines(30, "block")
    texts = {
        doc_id: [*lines(doc_id + 3, doc_id), *block, *lines(4, -doc_id - 1)]
        for doc_id in range(20)
    }
    texts |= {
        doc_id: [*lines(3, doc_id), "Home", "", "", "", *lines(3, -doc_id)]
        for doc_id in range(20, 40)
    }
    docs_df = documents(
        spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in texts.items()}
    )

    actual = collect_by_id(line_dedup.deduplicate_lines(docs_df.repartition(4)))

    for doc_id, doc_lines in texts.items():
        remaining_lines = actual[doc_id].text.split("\n")
        assert [line for line in remaining_lines if line not in block] == [
            x for x in doc_lines if x not in block
        ]
        assert (actual[doc_id].n_lines, actual[doc_id].removed_lines) == (
            len(doc_lines),
            len(doc_lines) - len(remaining_lines),
        )
        assert (
            actual[doc_id].removed_lines >= 20
            if 0 < doc_id < 20
            else remaining_lines == doc_lines
        )


@pytest.mark.parametrize(
    ("length", "least"), [(3, 0.1), (6, 0.5), (10, 0.9), (20, 0.99)]
)
def test_removes_whole_duplicate_blocks_with_recall_increasing_by_length(
    spark, length, least
):
    texts = {
        doc_id: [
            *lines(5, f"before {doc_id}"),
            *lines(length, doc_id // 2),
            *lines(5, f"after {doc_id}"),
        ]
        for doc_id in range(800)
    }
    docs_df = documents(
        spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in texts.items()}
    )

    actual = collect_by_id(line_dedup.deduplicate_lines(docs_df))

    assert all(
        row.removed_lines in (0, length * (doc_id % 2))
        for doc_id, row in actual.items()
    )
    assert sum(row.removed_lines for row in actual.values()) / (400 * length) >= least


def test_job_matches_reference_without_python_udfs(spark, sample_dir):
    texts = jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = dict(reference_deduplicate(texts))

    deduped_df = jobs.dedup_lines(spark, sample_dir)

    assert dict(deduped_df.select("doc_id", "text").collect()) == expected
    assert not re.search(
        "Python|Arrow|Pandas", deduped_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_rows(spark):
    text = "\n".join(lines(5, 0))
    long_text = "\n".join(map(str, range(100_000)))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, text),
        (4, long_text),
        (5, "one"),
        (6, "one"),
        (7, "\n\n\n"),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (3, text), (None, text), (8, long_text)]
    )

    actual = line_dedup.deduplicate_lines(with_clashing_columns(docs_df)).collect()

    assert {(row.doc_id, row.text) for row in actual} == {
        *unchanged_rows,
        (3, ""),
        (None, ""),
        (8, ""),
    }
    assert [row.n_lines for row in actual if row.doc_id in (1, 2)] == [0, 0]
    assert preserves_conflicting_columns(actual)
    assert line_dedup.deduplicate_lines(docs_df.limit(0)).collect() == []
