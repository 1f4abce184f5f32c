"""Access control: grant a known member access if the face check and then the voice check pass.

An identified attempt has ``claimed_member`` and, per modality, the predicted member and its
confidence: ``face_member``, ``face_confidence``, ``voice_member``, ``voice_confidence``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.functions.scores import with_top_class
from tillgate.schemas import BOOLEAN, INT, LONG, STRING
from tillgate.sources.tables import literal_table

MODALITIES = ("face", "voice")
DEFAULT_THRESHOLD = 0.55


@dataclass(frozen=True)
class AccessPolicy:
    """The minimum confidence for each check, and whether to skip the voice check."""

    face_threshold: float = DEFAULT_THRESHOLD
    voice_threshold: float = DEFAULT_THRESHOLD
    bypass_voice: bool = False


DEFAULT_POLICY = AccessPolicy()


def identify_attempts(attempts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Reduce each attempt's score arrays to the top member and confidence per modality.

    Redelivered rows are exact duplicates. Deduplicating after this step shuffles only narrow rows.
    """
    columns = ["attempt_id", "claimed_member", *passthrough_columns]
    for modality in MODALITIES:
        prediction_columns = f"{modality}_member", f"{modality}_confidence"
        attempts = with_top_class(attempts, f"{modality}_scores", *prediction_columns)
        columns.extend(prediction_columns)
    return attempts.select(*columns)


def with_known_claim(attempts: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``known_claim``, true if ``claimed_member`` exactly matches a member id."""
    known_members = members.select(
        F.col("member_id").alias("claimed_member"), F.lit(True).alias("_known")
    )
    return attempts.join(
        storage.prepare_lookup_table(known_members), "claimed_member", "left"
    ).select(*attempts.columns, F.col("_known").isNotNull().alias("known_claim"))


def failure_reason(modality: str, threshold: float) -> Column:
    """Return the reason an identified attempt fails a modality's check, or null if it passes."""
    predicted_member = F.col(f"{modality}_member")
    return (
        F.when(predicted_member.isNull(), f"{modality}_missing")
        .when(
            ~predicted_member.eqNullSafe(F.col("claimed_member")),
            f"{modality}_mismatch",
        )
        .when(F.nanvl(f"{modality}_confidence", F.lit(None)) >= threshold, None)
        .otherwise(f"{modality}_low_confidence")
    )


def with_decision(
    identified_attempts: DataFrame, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``granted`` and the first denial ``reason``. Requires the ``known_claim`` column.

    ``voice_bypassed`` flags attempts that were granted without the voice check.
    """
    checks = [
        F.when(~F.col("known_claim"), "unknown_member"),
        failure_reason("face", policy.face_threshold),
    ]
    if not policy.bypass_voice:
        checks.append(failure_reason("voice", policy.voice_threshold))
    granted = F.col("reason") == "granted"
    return identified_attempts.withColumn(
        "reason", F.coalesce(*checks, F.lit("granted"))
    ).withColumns(
        {"granted": granted, "voice_bypassed": granted & F.lit(policy.bypass_voice)}
    )


def decide_access(
    attempts: DataFrame, members: DataFrame, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return an access decision per batch or streaming row, based on the terminals' scores."""
    claims = with_known_claim(identify_attempts(attempts, "attempted_at"), members)
    return with_decision(claims, policy).select(
        "attempt_id",
        "claimed_member",
        "attempted_at",
        "granted",
        "reason",
        "voice_bypassed",
    )


def verify_claims(
    identified_attempts: DataFrame, modalities: Sequence[str] = MODALITIES
) -> DataFrame:
    """Return one row per attempt and modality, flagging predictions that ``matched`` the claim."""
    captures = [
        F.struct(
            F.lit(modality).alias("modality"),
            F.col(f"{modality}_member").alias("predicted_member"),
            F.col(f"{modality}_confidence").alias("confidence"),
        )
        for modality in modalities
    ]
    matched = F.coalesce(
        F.col("predicted_member") == F.col("claimed_member"), F.lit(False)
    )
    return identified_attempts.select(
        "attempt_id", "claimed_member", F.inline(F.array(*captures))
    ).withColumn("matched", matched)


def sweep_thresholds(verified_claims: DataFrame, step_percent: int = 5) -> DataFrame:
    """Count the missing, rejected and passed captures from ``verify_claims`` at each threshold.

    Captures are pre-aggregated by the highest threshold they meet, so only that small aggregate
    is exploded across all thresholds.
    """
    threshold_percents = list(range(0, 101, step_percent))
    confidence = F.col("confidence")
    highest_threshold_met = F.coalesce(
        *(
            F.when(confidence >= percent / 100, percent)
            for percent in reversed(threshold_percents)
        ),
        F.when(confidence.isNotNull(), -1),
    )
    capture_counts = verified_claims.groupBy(
        "modality", highest_threshold_met.alias("reached"), "matched"
    ).count()
    zero_counts = literal_table(
        verified_claims.sparkSession,
        [(modality, None, False, 0) for modality in MODALITIES],
        schemas.table(modality=STRING, reached=INT, matched=BOOLEAN, count=LONG),
    )
    meets_threshold = F.col("reached") >= F.col("threshold_percent")
    outcome_conditions = {
        "missing": F.col("reached").isNull(),
        "rejected": ~meets_threshold,
        "passed_matched": meets_threshold & F.col("matched"),
        "passed_mismatched": meets_threshold & ~F.col("matched"),
    }
    aggregations = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in outcome_conditions.items()
    ]
    return (
        capture_counts.unionByName(zero_counts)
        .withColumn("threshold_percent", F.explode(F.lit(threshold_percents)))
        .groupBy("modality", "threshold_percent")
        .agg(*aggregations)
    )
