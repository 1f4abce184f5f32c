"""DataFrame helpers shared by the text operators.

Operators pack each input row into a single struct column, ``row``, so that their intermediate
columns never collide with the caller's.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate import storage
from tillgate.llm.text import slices
from tillgate.session import ship_package

TextFunction = Callable[[pa.Array], Mapping[str, Sequence]]

# Default limit on the number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 200_000


def field(name: str) -> Column:
    """Return an input column from the packed row."""
    return F.col("row")[name]


def packed(df: DataFrame) -> DataFrame:
    """Pack all columns into the ``row`` struct."""
    return df.select(F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``new_columns``, overwriting any with the same name."""
    columns = {
        name.lower(): field(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in new_columns.items()
    }
    return df.select(*columns.values())


def with_row_key(
    docs: DataFrame, id_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Pack the rows and add a unique ``key`` that follows id order.

    Unique, non-null integer ids are used directly; checking this takes one scan of the id column.
    Otherwise surrogate keys are generated and materialized, so every row is a separate document.
    Null ids sort last, and duplicate ids are ordered by a hash of ``tie_break_cols``.
    """
    packed_df, doc_id = packed(docs), field(id_col)
    if docs.schema[id_col].dataType.simpleString() in ("int", "bigint"):
        id_counts_df = packed_df.groupBy(doc_id.alias("id")).count()
        if id_counts_df.where((F.col("count") > 1) | F.col("id").isNull()).count() == 0:
            return packed_df.select(doc_id.cast("long").alias("key"), "row")
    sort_keys = [doc_id.asc_nulls_last(), F.xxhash64(*map(field, tie_break_cols))]
    return storage.materialize(
        packed_df.orderBy(*sort_keys).select(
            F.monotonically_increasing_id().alias("key"), "row"
        )
    )


def make_text_udf(
    spark: SparkSession, batch_fn: TextFunction, output_schema: StructType
) -> Callable[[Column], Column]:
    """Wrap a function that maps a batch of texts to named columns as a struct-valued Arrow UDF.

    Only the text column is sent to Python. Nulls are passed as empty strings, and invalid UTF-8
    bytes as replacement characters.
    """
    ship_package(spark)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(batch_fn(texts[batch_slice])), arrow_schema)
            for batch_slice in slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    text_udf = F.arrow_udf(process_batch, output_schema).asNondeterministic()
    return lambda text: text_udf(sanitize_utf8(text))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_text_columns(
    df: DataFrame, text_col: str, batch_fn: TextFunction, output_schema: StructType
) -> DataFrame:
    """Add the columns that ``batch_fn`` derives from each row's text, without a shuffle."""
    result = make_text_udf(df.sparkSession, batch_fn, output_schema)(field(text_col))
    return unpack_rows(
        packed(df).withColumn("result", result),
        {name: F.col("result")[name] for name in output_schema.names},
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled ids, sampled by hash.

    The limit keeps the labels small enough to broadcast, so no text is shuffled. Null ids and null
    labels are dropped, and an id with multiple labels gets the highest.
    """
    sampled_labels_df = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts_df.join(
        F.broadcast(storage.materialize(sampled_labels_df)), "id"
    ).select("text", "label")
