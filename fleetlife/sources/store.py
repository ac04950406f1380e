"""Versioned result tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
loses both. Here every write goes to a new version directory and is committed only once its
manifest has been written:

    {table}/v000002/rows/part-*.parquet
    {table}/v000002/manifest.json
    {table}/latest

`latest` is a version hint that points to a recent version, so resolving the current one takes
constant time regardless of history length. A table can be bucketed. An update then rewrites only
the affected buckets, and its manifest references the others in place. Bucket sizes are recorded on
every write, and the table is rebucketed once they reach twice the target size. The cost of an
update is therefore roughly independent of table size.

Nothing is ever deleted. `VersionedTable.superseded` lists the directories that can be expired.
Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import get_latest_rows
from fleetlife.runtime import (
    BUCKET_BYTES,
    TABLE_BUCKETS,
    run_concurrently,
    create_local_df,
)
from fleetlife.sources import files

_VERSION_PATTERN = re.compile(r"v\d+")
_MANIFEST_FILE = "manifest.json"
_VERSION_HINT_FILE = "latest"
_BUCKET_COL = "bucket"
# Number of similarly sized upserts that triggers their compaction into one version.
_MERGE_FAN_IN = 8


class VersionedTable:
    """A Parquet table whose JSON metadata (`facts`, e.g. fitted state) is committed with its rows.

    `bucket_by` lists the SQL expressions that are hashed to assign each row a bucket. They are set
    on a full overwrite; updates and reads take them, and the bucket count, from the manifest.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.bucket_by = list(bucket_by)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def version(self) -> str | None:
        """Return the directory name of the latest committed version, if any."""
        return _get_latest_committed_version(self.spark, self.path)

    def overwrite(self, df: DataFrame, expected_bytes: int = 0, **facts) -> None:
        """Replace the table, basing the bucket count on `expected_bytes` or the previous size."""
        previous_parts = (
            self._manifest()["parts"] if self.bucket_by and self.exists() else {}
        )
        manifest = self._new_manifest(
            df.schema, expected_bytes or sum(previous_parts.values())
        )
        version, parts = self._write(df, manifest)
        self._commit(version, manifest | {"parts": parts, "facts": facts})

    def replace_buckets(
        self,
        buckets: Collection[int],
        df: DataFrame,
        column_overrides: Mapping[str, object],
    ) -> None:
        """Overwrite the given buckets with `df` without rewriting any other bucket's files.

        `column_overrides` maps columns to the constant values they take on read in the untouched
        buckets, e.g. to reset a flag marking rows changed by this update. The columns may be new.
        """
        manifest = self._manifest()
        retained = {
            p: size
            for p, size in manifest["parts"].items()
            if _parse_part_bucket(p) not in buckets
        }
        version, parts = self._write(df, manifest)
        manifest |= {
            "schema": df.schema.jsonValue(),
            "elsewhere": dict(column_overrides),
        }
        self._commit(version, manifest | {"parts": retained | parts})

    def buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets these keys hash to. An unbucketed table has one bucket."""
        bucket_expr = _build_bucket_expr(self._manifest())
        return {
            bucket_id
            for (bucket_id,) in keys_df.selectExpr(bucket_expr).distinct().collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all or the given buckets. Later writes do not affect it."""
        return self._rows(self._manifest(), buckets)

    def facts(self) -> dict:
        return self._manifest()["facts"]

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        return [f"{self.path}/{part}" for part in self._manifest()["parts"]]

    def superseded(self) -> list[str]:
        """Return the directories of older or aborted versions that are no longer referenced."""
        manifest, versions = self._manifest(), _list_all_versions(self.spark, self.path)
        live_versions = set(map(_parse_part_version, manifest["parts"]))
        versions = versions[: versions.index(manifest["version"])]
        return [f"{self.path}/{name}" for name in versions if name not in live_versions]

    def _new_manifest(self, schema: StructType, n_bytes: int = 0) -> dict:
        layout = {"bucket_by": self.bucket_by, "n_buckets": self._buckets_for(n_bytes)}
        return layout | {
            "schema": schema.jsonValue(),
            "parts": {},
            "elsewhere": {},
            "facts": {},
        }

    def _buckets_for(self, n_bytes: int) -> int:
        return max(
            math.ceil(n_bytes / BUCKET_BYTES.of(self.spark)),
            TABLE_BUCKETS.of(self.spark),
        )

    def _write(self, df: DataFrame, manifest: dict) -> tuple[str, dict[str, int]]:
        """Write a new version, which readers ignore until it is committed.

        Returns the version name and the size in bytes of each data directory (0 if unbucketed).
        """
        version = _get_next_version(self.spark, self.path)
        data_dir = f"{self.path}/{version}/rows"
        if not manifest["bucket_by"]:
            self._writer(df).parquet(data_dir)
            return version, {f"{version}/rows": 0}
        bucketed_df = df.withColumn(_BUCKET_COL, expr(_build_bucket_expr(manifest)))
        self._writer(bucketed_df.hint("rebalance", _BUCKET_COL)).parquet(
            data_dir, partitionBy=_BUCKET_COL
        )
        return version, {
            f"{version}/rows/{name}": files.get_dir_size(
                self.spark, f"{data_dir}/{name}"
            )
            for name, *_ in files.entries(self.spark, data_dir)
            if name.startswith(_BUCKET_COL)
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _rows(self, manifest: dict, buckets: Collection[int] | None) -> DataFrame:
        parts = [
            p
            for p in manifest["parts"]
            if buckets is None or _parse_part_bucket(p) in buckets
        ]
        if not manifest["elsewhere"]:
            return self._read(parts, manifest)
        latest_parts = [
            part for part in parts if _parse_part_version(part) == manifest["version"]
        ]
        older_df = self._read(sorted(set(parts) - set(latest_parts)), manifest)
        overrides = {name: lit(value) for name, value in manifest["elsewhere"].items()}
        return self._read(latest_parts, manifest).union(older_df.withColumns(overrides))

    def _read(self, parts: Sequence[str], manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not parts:
            return create_local_df(self.spark, [], schema.toDDL())
        paths = (files.escape_glob(f"{self.path}/{part}") for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, version: str, manifest: dict) -> None:
        """Commit a version, then commit a rebucketed one if the buckets have grown too large."""
        _commit_version(self.spark, self.path, version, manifest | {"version": version})
        n_buckets = self._buckets_for(sum(manifest["parts"].values()))
        if manifest["bucket_by"] and n_buckets >= 2 * manifest["n_buckets"]:
            new_manifest = manifest | {"n_buckets": n_buckets, "elsewhere": {}}
            version, parts = self._write(self.read(), new_manifest)
            # Rebucketing compacts all upserts, so the new parts go above every existing level.
            level = max(manifest.get("levels", {}).values(), default=0) + 1
            new_manifest |= {
                "version": version,
                "parts": parts,
                "levels": dict.fromkeys(parts, level),
            }
            _commit_version(self.spark, self.path, version, new_manifest)

    def _manifest(self) -> dict:
        return load_state(self.spark, self.path)


class UpsertTable(VersionedTable):
    """A merge-on-read table that keeps the row with the highest `precedence` for each key.

    An upsert writes only its own rows, and readers deduplicate by key. Upserts are therefore
    idempotent and order-independent. They are merged by tiered compaction, so each row is
    rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, bucket_by)
        self.key = list(key)
        self.precedence = list(precedence)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`. Rows with lower precedence than the stored row for a key have no effect."""
        manifest = self._manifest() if self.exists() else self._new_manifest(df.schema)
        # Map each live part to its compaction level: how often its rows have been merged.
        levels = manifest.get("levels") or dict.fromkeys(manifest["parts"], 0)
        part_sizes, level = manifest["parts"], 0
        while True:
            version, parts = self._write(self._winners(df), manifest)
            part_sizes, levels = part_sizes | parts, levels | dict.fromkeys(
                parts, level
            )
            level_parts = [part for part in levels if levels[part] == level]
            if len(set(map(_parse_part_version, level_parts))) < _MERGE_FAN_IN:
                break
            levels = {
                part: part_level
                for part, part_level in levels.items()
                if part_level != level
            }
            df, level = self._read(level_parts, manifest), level + 1
        live_parts = {part: part_sizes[part] for part in levels}
        self._commit(version, manifest | {"parts": live_parts, "levels": levels})

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the latest row for each key from all or the given buckets."""
        manifest = self._manifest()
        return self._settled(self._rows(manifest, buckets), manifest)

    def matching(self, keys: Lookup) -> DataFrame:
        """Return the latest rows matching the partial keys in `keys`, reading only their buckets."""
        manifest = self._manifest()
        df = self._rows(manifest, self.buckets_of(keys.table))
        return self._settled(keys.join(df, "left_semi").select(*df.columns), manifest)

    def _settled(self, df: DataFrame, manifest: dict) -> DataFrame:
        return (
            self._winners(df)
            if len(set(map(_parse_part_version, manifest["parts"]))) > 1
            else df
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, self.precedence)


def overwrite_tables(
    spark: SparkSession, base_dir: str, dfs: Mapping[str, DataFrame]
) -> dict[str, VersionedTable]:
    """Concurrently overwrite the table at `{base_dir}/{name}` for each named DataFrame."""
    tables = {name: VersionedTable(spark, f"{base_dir}/{name}") for name in dfs}
    run_concurrently(spark, lambda name: tables[name].overwrite(dfs[name]), dfs)
    return tables


def save_state(spark: SparkSession, path: str, state: dict) -> None:
    """Save fitted state as the next version of the JSON document at `path`."""
    _commit_version(spark, path, _get_next_version(spark, path), state)


def load_state(spark: SparkSession, path: str) -> dict:
    """Load the latest committed version of the JSON document at `path`."""
    if (version := _get_latest_committed_version(spark, path)) is None:
        raise FileNotFoundError(f"Nothing has been stored at {path}")
    return files.read_json(spark, f"{path}/{version}/{_MANIFEST_FILE}")


def load_or_compute_state(
    spark: SparkSession, path: str, cache_key: str, compute: Callable[[], dict]
) -> dict:
    """Return the state cached at `path` if `cache_key` matches; otherwise compute and save it."""
    entry = (
        load_state(spark, path) if _get_latest_committed_version(spark, path) else {}
    )
    if entry.get("origin") != cache_key:
        entry = {"origin": cache_key, "state": compute()}
        save_state(spark, path, entry)
    return entry["state"]


def _commit_version(
    spark: SparkSession, path: str, version: str, manifest: dict
) -> None:
    files.write_json(spark, f"{path}/{version}/{_MANIFEST_FILE}", manifest)
    files.write_hint(spark, f"{path}/{_VERSION_HINT_FILE}", version)


def _parse_part_version(part: str) -> str:
    return part.partition("/")[0]


def _build_bucket_expr(manifest: dict) -> str:
    hash_args = ", ".join(manifest["bucket_by"])
    return f"pmod(xxhash64({hash_args}), {manifest['n_buckets']})" if hash_args else "0"


def _parse_part_bucket(part: str) -> int:
    return int(part.partition("=")[2] or 0)


def _increment_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:06d}"


def _list_all_versions(spark: SparkSession, path: str) -> list[str]:
    """List all versions, including uncommitted ones, oldest first."""
    names = (entry.name for entry in files.entries(spark, path))
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, names), key=lambda name: int(name[1:])
    )


def _list_recent_versions(spark: SparkSession, path: str) -> list[str]:
    """List versions from the version hint onward, or all of them if a crash left no valid hint."""
    hint = files.read_hint(spark, f"{path}/{_VERSION_HINT_FILE}")
    if not _VERSION_PATTERN.fullmatch(hint) or not files.exists(
        spark, f"{path}/{hint}/{_MANIFEST_FILE}"
    ):
        return _list_all_versions(spark, path)
    versions = [hint]
    while files.exists(spark, f"{path}/{_increment_version(versions[-1])}"):
        versions.append(_increment_version(versions[-1]))
    return versions


def _get_latest_committed_version(spark: SparkSession, path: str) -> str | None:
    newest_first = reversed(_list_recent_versions(spark, path))
    return next(
        (
            v
            for v in newest_first
            if files.exists(spark, f"{path}/{v}/{_MANIFEST_FILE}")
        ),
        None,
    )


def _get_next_version(spark: SparkSession, path: str) -> str:
    return _increment_version(["v0", *_list_recent_versions(spark, path)][-1])
