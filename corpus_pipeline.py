"""Build a training mix from raw documents: clean, deduplicate, decontaminate and reweight.

Every stage takes the Spark session, the previous stage's output, and the input directory.
All but the last return the ``documents`` columns; other input columns are dropped. Empty input
produces empty output, and nulls outside ``text`` never cause a row to be dropped. Very long texts
are loaded in full, so memory scales with text length. Among duplicates, the lowest ID is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.llm import (
    decontamination,
    jaccard_join,
    jobs,
    line_dedup,
    mixing,
    toxicity,
)

COLUMNS = jobs.TABLE_SCHEMAS["documents"].names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    scored_df = toxicity.score(
        docs.select(COLUMNS), jobs.fit_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 0).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, recompute ``n_chars``, and drop documents left empty.

    Texts that were already null or empty are kept. A repeated row counts as duplicate content.
    """
    deduped_df = line_dedup.deduplicate_lines(docs.select(COLUMNS))
    is_modified = F.col("removed_lines") > 0
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group, and one copy of duplicate rows.

    Texts without words never match other documents and are kept.
    """
    return (
        jaccard_join.find_components(docs.select(COLUMNS))
        .filter("is_first")
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = decontamination.find_leaks(
        docs.select(COLUMNS), jobs.read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with temperature-scaled source weights, targeting the input's word count.

    Returns one row per sampled occurrence. Texts without words are excluded, a null source is
    treated as a separate source, and duplicate rows are sampled as separate documents.
    """
    return mixing.mix(docs.select(COLUMNS))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage. It is deleted once the next stage's output has been written.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in PIPELINE_STAGES:
        stage_table = storage.ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
