"""A Parquet table with atomic appends, upserts and overwrites. Interrupted jobs never expose partial writes."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accordant.dataflow.joins import skew_aware_join
from accordant.dataflow.storage import new_id
from accordant.errors import NothingStored
from accordant.sources import files

_VERSION = "_version"
_MAX_FOLDERS = 32


class StoredTable:
    """A versioned table. Each write goes to a new folder and is committed by a manifest that lists that folder.

    With ``keys``, the table is merge-on-read: newer rows supersede older rows with the same key, so the cost
    of an upsert is proportional to the rows it changes. A write can be tagged with a ``batch`` ID; adding an
    already committed batch is a no-op, which makes retries idempotent. Cleanup of superseded folders is left
    to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return self._manifest()["batches"]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the keys in ``only`` (must be distinct) before merging versions."""
        manifest = self._manifest()
        if not manifest["folders"]:
            raise NothingStored(f"No table has been written to {self.path}")
        folders = [f"{self.path}/{folder}" for folder in manifest["folders"]]
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *folders
        )
        if only is not None:
            df = skew_aware_join(df, only.select(*self.keys), self.keys).select(
                df.columns
            )
        if not self.keys or len(folders) == 1:
            return df.drop(_VERSION)
        columns = [name for name in df.columns if name != _VERSION]
        latest_df = df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*columns), _VERSION).alias("_newest")
        )
        return latest_df.select("_newest.*")

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append ``rows``, or upsert them if the table has keys. Upserted rows must be unique by key."""
        manifest = self._manifest()
        if batch_id in manifest["batches"]:
            return
        self._commit(manifest, manifest["folders"], rows, batch_id)
        if self.keys and len(manifest["folders"]) >= _MAX_FOLDERS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single folder. Keyed tables compact automatically as folders accumulate."""
        self.replace(self.read())

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(self._manifest(), [], rows, batch_id)

    def _commit(
        self,
        prev_manifest: dict,
        retained_folders: list[str],
        rows: DataFrame,
        batch_id: str | None,
    ) -> None:
        version = prev_manifest["version"] + 1
        folder = f"{version:08d}-{new_id()}"
        versioned_df = rows.withColumn(_VERSION, F.lit(version))
        versioned_df.write.parquet(f"{self.path}/{folder}")
        manifest = {
            "version": version,
            "folders": [*retained_folders, folder],
            "batches": prev_manifest["batches"]
            + ([] if batch_id is None else [batch_id]),
            "schema": versioned_df.schema.jsonValue(),
        }
        files.write_text(
            self.spark,
            f"{self.path}/_manifests/{version:08d}.json",
            json.dumps(manifest),
        )

    def _manifest(self) -> dict:
        folder = f"{self.path}/_manifests"
        manifest_names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]
        if not manifest_names:
            return {"version": 0, "folders": [], "batches": []}
        return json.loads(files.read_text(self.spark, f"{folder}/{manifest_names[-1]}"))
