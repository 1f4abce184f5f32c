"""Incremental refresh that keeps the stored customer feature table in sync with its inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgate import schemas, storage
from tillgate.operators import cleaning, features, merging
from tillgate.plans.customers import FEATURE_TABLE_NAME
from tillgate.plans.profile_store import StoredProfiles, load_or_rebuild_profiles
from tillgate.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP
from tillgate.session import run_concurrently
from tillgate.sources import ledger, tables
from tillgate.sources.versions import VersionedFolder
from tillgate.workspace import Workspace

__all__ = ["refresh_customer_features"]

_BEGINNING = datetime.min.isoformat()
_END = datetime.max.isoformat()

_MERGED_COLUMNS = (*schemas.PURCHASE.names, "customer_id", *schemas.PROFILE.names)
# Tables persisted for each load. Every row carries the file_id of its source file for lineage.
_TABLE_SCHEMAS = {
    "files": schemas.table(
        file_id=LONG,
        path=STRING,
        bytes=LONG,
        modified=LONG,
        since=TIMESTAMP,
        before=TIMESTAMP,
    ).add("load", STRING),
    "merged": StructType(
        [features.FEATURE_TABLE_SCHEMA[name] for name in _MERGED_COLUMNS]
    ).add("file_id", LONG),
    "ratings": schemas.table(file_id=LONG, value=DOUBLE, row_count=LONG),
    "labels": schemas.table(
        file_id=LONG, **dict.fromkeys(features.CODE_COLUMNS, STRING), purchase_date=DATE
    ),
}


class CustomerFeatureStore:
    """An incremental feature table that always matches a full rebuild from all applied loads.

    A new load can change the median, the latest date and the label encodings, which affects every
    row. Each load is therefore stored joined but not imputed, with two small aggregates and a file
    ledger. A refresh cleans and joins only data missing from the ledger, removes rows whose source
    files no longer exist, and then rewrites the table from the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def applied_loads(self) -> list[str]:
        """Return the IDs of the loads in the table, in the order they were applied."""
        return [load["id"] for load in self._loads]

    def ledger(self) -> DataFrame:
        """Return each load's files and the ingestion window (``since``, ``before``) it covers."""
        return self._of(self._loads, "files")

    def read(self) -> DataFrame:
        """Return the table as of the last committed refresh."""
        return self._folder.read(
            self._folder.current.get("table", []), features.FEATURE_TABLE_SCHEMA
        )

    def apply(self, load_id: str, transactions: DataFrame, profiles: DataFrame) -> None:
        """Append raw transactions that have no source files. Idempotent per ``load_id``."""
        if load_id not in self.applied_loads():
            batch = transactions.withColumn("file_id", F.lit(0).cast("long"))
            pairs = merging.clean_and_join(batch, profiles, keep=["file_id"])
            no_files = tables.literal_table(self._spark, [], _TABLE_SCHEMAS["files"])
            self._commit(
                [*self._loads, {"id": load_id, **self._keep(no_files, batch, pairs)}]
            )

    def follow(
        self, data_dir: str, profiles: StoredProfiles, cutoffs: Sequence[str] = ()
    ) -> None:
        """Sync the rows loaded from ``data_dir`` with that directory's current contents.

        New rows are applied as one load per ingestion window, split at the ``cutoffs``. If any rows
        must be removed, all changes go into a single commit so readers never see a partial update.
        """
        source = tables.location(self._spark, data_dir, "customer_transactions")
        # List files before reading them, so the next run detects any that change in between.
        files = storage.snapshot(ledger.table_files(self._spark, source))
        transactions = tables.read_table(self._spark, data_dir, "customer_transactions")
        lineage = {"source": source, "profiles": profiles.stamp}
        loads = self._still_valid(lineage, files)
        window_ends = sorted(
            datetime.fromisoformat(cutoff).isoformat() for cutoff in cutoffs
        )
        for before in [*window_ends, _END] if loads == self._loads else [_END]:
            pending = storage.snapshot(self._due(loads, files, before))
            if not pending.isEmpty():
                loads = [*loads, lineage | self._load(pending, transactions, profiles)]
            if loads != self._loads:
                self._commit(loads)

    @property
    def _loads(self) -> list[dict]:
        return self._folder.current.get("loads", [])

    def _of(self, loads: Sequence[dict], table_name: str) -> DataFrame:
        return self._folder.read(
            [load[table_name] for load in loads], _TABLE_SCHEMAS[table_name]
        )

    def _still_valid(self, lineage: dict, files: DataFrame) -> list[dict]:
        """Return the loads, dropping this source's rows from removed files or stale profiles."""
        matching_loads = [
            load for load in self._loads if lineage.items() <= load.items()
        ]
        present = storage.prepare_lookup_table(
            files.select("file_id", F.lit(True).alias("present"))
        )
        ratios = (
            self._of(matching_loads, "files")
            .join(present, "file_id", "left")
            .groupBy("load")
            .agg(F.count("present") / F.count("*"))
        )
        present_ratio = dict(ratios.collect() if matching_loads else [])
        valid_loads = []
        for load in self._loads:
            if (
                load.get("source") != lineage["source"]
                or present_ratio.get(load["id"]) == 1
            ):
                valid_loads.append(load)
            elif present_ratio.get(load["id"]):
                retained = {
                    name: self._of([load], name).join(present, "file_id", "semi")
                    for name in _TABLE_SCHEMAS
                }
                valid_loads.append(load | self._write(retained))
        return valid_loads

    def _due(self, loads: Sequence[dict], files: DataFrame, before: str) -> DataFrame:
        """Return files not yet loaded up to ``before``, with their high-water mark as ``since``."""
        watermarks = (
            self._of(loads, "files")
            .groupBy("file_id")
            .agg(F.max("before").alias("since"))
        )
        lower_bound = {"since": F.coalesce("since", F.lit(_BEGINNING).cast(TIMESTAMP))}
        return (
            files.join(watermarks, "file_id", "left")
            .withColumns(lower_bound | {"before": F.lit(before).cast(TIMESTAMP)})
            .filter(F.col("since") < F.col("before"))
        )

    def _load(
        self, pending: DataFrame, transactions: DataFrame, profiles: StoredProfiles
    ) -> dict:
        """Join and store the pending rows, pruning files older than the oldest pending file."""
        load_id, oldest = run_concurrently(
            self._spark,
            [
                partial(ledger.fingerprint, pending),
                pending.agg(F.min("modified")).first,
            ],
        )
        recent = transactions.filter(ledger.modified() >= oldest[0]).select(
            "*", ledger.file_id()
        )
        ingested_at = F.coalesce("ingested_at", F.lit(_BEGINNING).cast(TIMESTAMP))
        before_cutoff = (ingested_at < F.col("before")) | (
            F.col("before") == F.lit(_END).cast(TIMESTAMP)
        )
        batch = (
            tables.spread(recent)
            .join(storage.prepare_lookup_table(pending), "file_id")
            .filter((F.col("since") <= ingested_at) & before_cutoff)
        )
        purchases = cleaning.parse_transactions(batch, keep=["file_id"])
        pairs = merging.pair(
            purchases, profiles.table.rows, merging.find_hot_customers(recent)
        )
        return {
            "id": load_id,
            **self._keep(pending.withColumn("load", F.lit(load_id)), batch, pairs),
        }

    def _keep(
        self, files: DataFrame, transactions: DataFrame, pairs: DataFrame
    ) -> dict[str, str]:
        ratings = cleaning.count_ratings(transactions, by=["file_id"])
        merged = merging.filter_labelled_pairs(pairs)
        parts = self._write({"files": files, "merged": merged, "ratings": ratings})
        labels = features.summarise_labels(self._of([parts], "merged"), by=["file_id"])
        return parts | self._write({"labels": labels})

    def _write(self, parts: dict[str, DataFrame]) -> dict[str, str]:
        writes = [partial(self._folder.write, *entry) for entry in parts.items()]
        return dict(zip(parts, run_concurrently(self._spark, writes), strict=True))

    def _commit(self, loads: list[dict]) -> None:
        by_rating = self._of(loads, "ratings").groupBy("value")
        median = cleaning.median_from_counts(
            by_rating.agg(F.sum("row_count").alias("row_count"))
        )
        params = features.FittedFeatureParams.from_summary(
            self._of(loads, "labels"), median
        )
        table = self._folder.write(
            "table", features.apply_features(self._of(loads, "merged"), params)
        )
        load_parts = [
            load[table_name] for load in loads for table_name in _TABLE_SCHEMAS
        ]
        self._folder.commit(
            {"loads": loads, "table": [table], "parts": [table, *load_parts]}
        )


def refresh_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2025-10-01",),
) -> DataFrame:
    """Incrementally refresh the stored customer feature table from transactions and profiles.

    New transaction files are appended as one load per ingestion window, split at the ``cutoffs``.
    Rows from overwritten, compacted or deleted files are removed, and all transactions are rejoined
    if the profiles have changed. Loads from other input directories are retained.
    """
    workspace = Workspace.at(spark, output_dir)
    profiles = load_or_rebuild_profiles(
        spark, data_dir, workspace.path("tables", "refresh_profiles")
    )
    store = CustomerFeatureStore(spark, workspace.path("tables", FEATURE_TABLE_NAME))
    store.follow(data_dir, profiles, cutoffs)
    return store.read()
