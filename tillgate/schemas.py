"""Input table schemas and DataFrame schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillgate.errors import SchemaError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def table(**columns: DataType) -> StructType:
    """Return a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLASS_SCORES = ArrayType(table(class_name=STRING, probability=DOUBLE))

PURCHASE = table(
    customer_id_legacy=LONG,
    transaction_id=LONG,
    purchase_amount=LONG,
    purchase_date=STRING,
    product_category=STRING,
    customer_rating=DOUBLE,
)

PROFILE = table(
    customer_id_new=STRING,
    social_media_platform=STRING,
    engagement_score=LONG,
    purchase_interest_score=DOUBLE,
    review_sentiment=STRING,
)

INPUT_TABLES = {
    "customer_transactions": StructType(
        [*PURCHASE, StructField("ingested_at", TIMESTAMP)]
    ),
    "social_profiles": PROFILE,
    "workbook_files": table(
        workbook_id=LONG, file_path=STRING, uploaded_at=TIMESTAMP, file_bytes=BINARY
    ),
    "members": table(member_id=STRING, member_name=STRING, customer_id=LONG),
    "capture_sessions": table(
        session_id=LONG, member_id=STRING, started_at=TIMESTAMP, booth=STRING
    ),
    "face_images": table(
        image_id=LONG,
        session_id=LONG,
        file_path=STRING,
        uploaded_at=TIMESTAMP,
        file_bytes=BINARY,
    ),
    "phone_photos": table(
        photo_id=LONG, file_path=STRING, uploaded_at=TIMESTAMP, file_bytes=BINARY
    ),
    "voice_clips": table(
        clip_id=LONG,
        session_id=LONG,
        file_path=STRING,
        uploaded_at=TIMESTAMP,
        file_bytes=BINARY,
    ),
    "login_probes": table(
        probe_id=LONG,
        claimed_member=STRING,
        attempted_at=TIMESTAMP,
        face_bytes=BINARY,
        voice_bytes=BINARY,
    ),
    "access_attempts": table(
        attempt_id=LONG,
        claimed_member=STRING,
        terminal=STRING,
        attempted_at=TIMESTAMP,
        received_at=TIMESTAMP,
        face_scores=CLASS_SCORES,
        voice_scores=CLASS_SCORES,
    ),
    "model_scores": table(
        score_id=LONG,
        run_name=STRING,
        model_name=STRING,
        candidate=STRING,
        fold=INT,
        true_class=STRING,
        scores=CLASS_SCORES,
    ),
}

# For each declared type, the compatible types that other writers commonly store instead.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def enforce_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns from ``df`` in order, casting compatible types.

    Raises ``SchemaError`` listing every missing or incompatible column.
    """
    actual_types = dict(df.dtypes)
    mismatches, columns = [], []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual == expected:
            columns.append(field.name)
        elif actual in _COMPATIBLE_TYPES.get(expected, ()):
            columns.append(df[field.name].cast(field.dataType))
        else:
            mismatches.append(
                f"{field.name} should be {expected} but is {actual or 'absent'}"
            )
    if mismatches:
        raise SchemaError(f"{name} does not match its schema: {'; '.join(mismatches)}")
    return df.select(*columns)
