"""Test content-defined chunking, and substring deduplication against a sequential reference."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashing_columns,
)
from tillgate.llm import jobs, substring_dedup


def chunk_texts(*texts):
    batch, spans = substring_dedup.chunks(pa.array(texts, pa.string()))
    chunks_per_text = [[] for _ in texts]
    for text_index, start, end in zip(
        spans.owners, spans.starts, spans.ends, strict=True
    ):
        chunks_per_text[text_index].append(batch.raw[start:end].decode())
    return chunks_per_text


def reference_chunks(text):
    """Chunk a text byte by byte at local rank maxima, forcing boundaries in long gaps."""
    raw = text.encode()
    radius = substring_dedup.CHUNK_WINDOW_RADIUS
    padded = b"\n" * radius + raw
    hashes, ranks = (
        substring_dedup.compute_gear_hashes(np.frombuffer(padded, np.uint8)),
        [0] * radius,
    )
    for pos, value in enumerate(hashes[radius:].tolist(), radius):
        starts_word = (
            padded[pos - 1 : pos].isspace() and not padded[pos : pos + 1].isspace()
        )
        ranks.append(0 if padded[pos] >> 6 == 2 else value + 1 + starts_word * 2**17)
    ranks += [0] * radius
    peaks = [
        pos - radius
        for pos in range(radius + 1, len(padded))
        if max(ranks[pos - radius : pos])
        < ranks[pos]
        >= max(ranks[pos + 1 : pos + radius + 1])
    ]
    forced_boundaries = [
        max(range(limit, limit - 32, -1), key=lambda pos: ranks[pos + radius])
        for start, end in pairwise([0, *peaks, len(raw)])
        for limit in range(start + 224, end, 224)
    ]
    return [
        raw[a:b].decode()
        for a, b in pairwise(sorted({0, *peaks, *forced_boundaries, len(raw)}))
    ]


def reference_deduplicate(texts):
    """Deduplicate with a set of all chunks seen so far."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        flagged_chunks = []
        for chunk in reference_chunks(text):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, "".join(c for _, c in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        min_span_bytes = substring_dedup.MIN_SPAN_BYTES
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < min_span_bytes
        ]
        deduplicated[doc_id] = "".join(retained_runs)
    return deduplicated


def test_gear_hashes_match_rolling_recurrence():
    data = np.frombuffer(generate_text(30, 0).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash
            + int(substring_dedup.compute_gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)

    assert substring_dedup.compute_gear_hashes(data).tolist() == expected


@given(
    st.lists(
        st.text("ab 字\n", max_size=200) | st.sampled_from(["字" * 500, "a " * 900])
    )
)
def test_chunking_is_lossless_and_independent_of_batching(texts):
    chunks_per_text = chunk_texts(*texts)

    assert ["".join(chunks) for chunks in chunks_per_text] == texts
    assert chunks_per_text == [chunk_texts(text)[0] for text in texts]
    sizes = [len(chunk.encode()) for chunks in chunks_per_text for chunk in chunks]
    assert max(sizes, default=0) <= substring_dedup.MAX_CHUNK_BYTES + 3


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, 1)
    before, after = chunk_texts(text, "x" + text[:5000] + "something new" + text[5000:])

    assert len(set(after) - set(before)) <= 6 < 200 < len(before)


def test_removes_duplicate_fifty_word_passages_from_all_but_first_document(spark):
    texts = {}
    for passage_id in range(200):
        passage = generate_text(51, f"passage {passage_id}")
        for copy in range(2):
            doc_id = 2 * passage_id + copy
            texts[doc_id] = (
                f"{generate_text(doc_id % 90, doc_id)} {passage} {generate_text(40, -doc_id - 1)}"
            )

    rows_by_id = collect_by_id(
        substring_dedup.remove_duplicate_substrings(
            documents(spark, texts).repartition(5)
        )
    )

    for doc_id, text in texts.items():
        row = rows_by_id[doc_id]
        if doc_id % 2 == 0:
            assert (row.text, row.removed_chars, row.removed_spans) == (text, 0, [])
        else:
            [(start, end)] = row.removed_spans
            assert text[start:end] in texts[doc_id - 1]
            assert (row.text, row.removed_chars) == (
                text[:start] + text[end:],
                end - start,
            )


def test_dedup_substrings_matches_reference_on_sample(spark, sample_dir):
    texts = dict(
        jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )

    result = jobs.dedup_substrings(spark, sample_dir).select("doc_id", "text").collect()

    assert dict(result) == reference_deduplicate(texts)


def test_deduplicates_repeated_short_phrases(spark):
    # Synthetic spam whose periods do not divide the maximum chunk size.
    phrases = ["buy it now ", "click here today ", "très très bon "]
    texts = {
        doc_id: f"{generate_text(5, doc_id)} {phrase * 200}"
        for doc_id, phrase in enumerate(phrases)
    }

    rows_by_id = collect_by_id(
        substring_dedup.remove_duplicate_substrings(documents(spark, texts))
    )

    for doc_id, phrase in enumerate(phrases):
        assert rows_by_id[doc_id].text.startswith(
            f"{generate_text(5, doc_id)} {phrase}"
        )
        assert len(rows_by_id[doc_id].text) < 4 * substring_dedup.MAX_CHUNK_BYTES


def test_handles_edge_case_rows(spark):
    text = generate_text(100, 0)
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, f"{long_text} {long_text}"),
    ]

    result = substring_dedup.remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows))
    ).collect()

    texts = {(row.doc_id, row.text) for row in result if row.doc_id != 4}
    assert texts == {(1, None), (2, ""), (3, text), (3, ""), (None, "")}
    [deduplicated] = [row.text for row in result if row.doc_id == 4]
    assert (
        deduplicated.startswith(long_text) and len(deduplicated) < len(long_text) + 300
    )
    assert preserves_conflicting_columns(result)
    assert (
        substring_dedup.remove_duplicate_substrings(documents(spark, [])).collect()
        == []
    )
