"""A versioned database: a directory of Parquet tables that are committed together atomically.

Overwriting a Parquet table while reading it destroys it, and a failed job leaves partial output.
Jobs therefore write only to new directories, and commit by creating a small manifest that lists
the directories of the next version::

    <folder>/employee.parquet              an unversioned table, written externally
    <folder>/employee/<unique name>/       data written by a job
    <folder>/_versions/00000001.json       manifest listing each table's directories

An unversioned table is visible until a manifest lists a table with the same name. Earlier versions
stay readable, and uncommitted data is never visible. A database supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.dedupe import first_per_key
from crewledger.operators.frames import union_all
from crewledger.operators.skew import KeySample, sample_hot_keys
from crewledger.runtime import fits_broadcast, new_scratch_folder
from crewledger.sources.files import Folder
from crewledger.sources.following import get_subscribers, subscribe, unsubscribe
from crewledger.spec import TableSpec

Table = TableSpec | str

# Metadata key that prevents a version from being opened once a newer one exists.
LATEST_ONLY = "latest_only"

_VERSIONS_DIR = "_versions"
_PLAIN_SUFFIX = ".parquet"
_PART = "_part"
_BUCKET = "_bucket"
_ASIDE = "_aside"
_DATA_PATH_PATTERN = re.compile(r"[^/]+/\d{8}-[0-9a-f]{12}")
_PARTS_PER_TIER = 8
_MAX_LISTED_BUCKETS = 10_000


class VersionConflict(RuntimeError):
    """Another writer published a version after this draft was created."""


class VersionWithdrawn(PermissionError):
    """The requested version may no longer be read."""


class _ManifestEntry(NamedTuple):
    """A table's data paths and metadata.

    With ``upsert_keys``, rows in later paths override those in earlier ones. The trailing paths
    come from appends, and ``tiers`` holds the number of times each has been compacted. ``bucket``
    is the SQL expression that partitions every path.
    """

    paths: list[str]
    schema: str | None = None
    highest_id: int | None = None
    upsert_keys: list[str] | None = None
    tiers: Sequence[int] = ()
    bucket: str | None = None
    hot_keys: KeySample | None = None


class Database:
    """A snapshot of a database at one version. ``notes`` holds metadata recorded by jobs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        version: int,
        entries: dict[str, _ManifestEntry],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.notes = dict(notes)
        self._entries = dict(entries)

    @staticmethod
    def open(spark: SparkSession, path: str, version: int | None = None) -> Database:
        """Open the given version, or the latest. Version 0 has only the unversioned tables."""
        folder = Folder(spark, path)
        if version is None:
            version = _latest_version(folder)
        return Database._load(spark, folder, version)

    @staticmethod
    def _load(spark: SparkSession, folder: Folder, version: int) -> Database:
        if version == 0:
            return Database(spark, folder, 0, {}, {})
        manifest = json.loads(folder.read_text(_version_file(version)))
        if manifest["notes"].get(LATEST_ONLY) and version < _latest_version(folder):
            raise VersionWithdrawn(
                f"Version {version} of {folder.uri} has been withdrawn"
            )
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Database(spark, folder, version, entries, manifest["notes"])

    def latest(self, spark: SparkSession | None = None) -> Database:
        """Return the latest version without listing all the earlier ones."""
        version = self.version
        while self.folder.holds(_version_file(version + 1)):
            version += 1
        return Database._load(spark or self.spark, self.folder, version)

    def follow(self, name: str, callback: Callable[[Database], None]) -> None:
        """Invoke ``callback`` with this version and each one this application publishes here.

        The subscription lasts until the session reuses ``name`` or unsubscribes. An older version
        is treated as deliberately pinned and receives no updates.
        """
        callback(self)
        if self.folder.holds(_version_file(self.version + 1)):
            unsubscribe(self.spark, name)
        else:
            subscribe(self.spark, name, self.folder.uri, callback)

    def table_names(self) -> list[str]:
        unversioned = (
            name for name in self.folder.names() if name.endswith(_PLAIN_SUFFIX)
        )
        return sorted(
            {
                *self._entries,
                *(name.removesuffix(_PLAIN_SUFFIX) for name in unversioned),
            }
        )

    def has(self, table: Table) -> bool:
        return _name(table) in self._entries or self.folder.holds(
            _name(table) + _PLAIN_SUFFIX
        )

    def paths(self, table: Table) -> list[str]:
        return [self.folder / path for path in self._entry(table).paths]

    def unlisted_paths(self) -> list[str]:
        """Return the data paths written by jobs here that this version doesn't reference."""
        paths = (path for entry in self._entries.values() for path in entry.paths)
        listed = {path.partition(f"/{_ASIDE}=")[0] for path in paths}
        found = (
            f"{top}/{name}"
            for top in self.folder.names()
            for name in self.folder.names(top)
        )
        return [
            path
            for path in found
            if _DATA_PATH_PATTERN.fullmatch(path) and path not in listed
        ]

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table with its declared schema, or by name with the schema it was written with.

        If ``keys`` is given, only rows that match it in a null-safe semi join on its columns are
        returned. For a bucketed table, only the buckets of those keys are scanned.
        """
        entry = self._entry(table)
        schema = table.schema if isinstance(table, TableSpec) else entry.schema
        return self._read(entry._replace(schema=schema), keys)

    def hot_keys(self, spec: TableSpec) -> KeySample | None:
        """Return the sample of the table's ``skewed_key`` taken at write time, if any."""
        return self._entry(spec).hot_keys

    def highest_id(self, spec: TableSpec) -> int:
        """Return the highest id the table has ever held, so that ids are never reused."""
        if not self.has(spec):
            return 0
        entry = self._entry(spec)
        if entry.highest_id is None:
            entry = entry._replace(
                highest_id=self.read(spec).agg(F.max(spec.key)).first()[0] or 0
            )
            self._entries[spec.name] = entry
        return entry.highest_id

    def draft(self, output: str | None = None) -> Draft:
        """Start the next version here or in ``output``, sharing unchanged tables by reference."""
        target = self.folder if output is None else Folder(self.spark, output)
        if target.uri == self.folder.uri:
            return Draft(
                self.spark, target, self.version + 1, self._entries, self.notes
            )
        draft = Draft(self.spark, target, _latest_version(target) + 1, {}, self.notes)
        draft.adopt(self)
        return draft

    def _read(self, entry: _ManifestEntry, keys: DataFrame | None = None) -> DataFrame:
        needs_dedup = entry.upsert_keys and len(entry.paths) > 1
        reader = self.spark.read
        if entry.schema:
            internal_fields = [
                needs_dedup and f"{_PART} int",
                entry.bucket and f"{_BUCKET} bigint",
            ]
            reader = reader.schema(
                ", ".join(filter(None, [entry.schema, *internal_fields]))
            )
        paths = [self.folder / path for path in entry.paths]
        if entry.bucket:
            df = _prune_buckets(
                union_all(map(reader.parquet, paths)), entry.bucket, keys
            )
        else:
            df = reader.parquet(*paths)
        if keys is not None:
            join_key = F.struct(*keys.columns)
            distinct_keys = keys.distinct().select(join_key.alias("_key"))
            df = df.join(distinct_keys, join_key == F.col("_key"), "left_semi")
        if needs_dedup:
            df = first_per_key(df, entry.upsert_keys, [F.desc(_PART)]).drop(_PART)
        return df

    def _entry(self, table: Table) -> _ManifestEntry:
        return self._entries.get(_name(table)) or _ManifestEntry(
            [_name(table) + _PLAIN_SUFFIX]
        )


class Draft(Database):
    """An uncommitted version. Its writes are visible only to itself until ``publish``."""

    def replace(
        self,
        table: Table,
        df: DataFrame,
        extra_columns: Sequence[str] = (),
        *,
        highest_id: int | None = None,
        bucket: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``extra_columns``, such as the action applied to each row, are written and returned with the
        rows to avoid a second pass, but are not part of the table schema. Passing ``highest_id``
        avoids the scan that computes it. ``bucket`` is an integer SQL expression over the key
        columns that partitions this and subsequent writes.
        """
        return self._write(
            table, df, _ManifestEntry([], bucket=bucket), extra_columns, highest_id
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        extra_columns: Sequence[str] = (),
        *,
        highest_id: int | None = None,
        bucket: str | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. ``bucket`` applies only to a new table.

        Tiered compaction merges eight appends into one part, eight such parts into a larger one,
        and so on. After n appends a table has O(log n) parts, with each row written O(log n) times.
        """
        return self._add_part(
            table, df, self._stored(table, bucket), extra_columns, highest_id
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        bucket: str | None = None,
    ) -> None:
        """Upsert on ``keys`` using merge-on-read. ``df`` must have at most one row per key."""
        base_entry = self._stored(table, bucket)._replace(upsert_keys=list(keys))
        self._add_part(table, df, base_entry, (), None)

    def replace_sifted(
        self,
        table: Table,
        df: DataFrame,
        reject_column: str,
        extra_columns: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite the table with valid rows and write rejected rows separately, in one pass.

        A row is valid if its ``reject_column`` struct is null. Returns the valid rows as written,
        and the fields of ``reject_column`` for the rejected rows.
        """
        df = _cast_to_schema(table, df, [*extra_columns, reject_column])
        path = self._new_path(table)
        flagged = df.withColumn(_ASIDE, F.isnotnull(reject_column))
        flagged.write.partitionBy(_ASIDE).parquet(self.folder / path)
        partitions = [f"{path}/{_ASIDE}={value}" for value in ("false", "true")]
        for partition in partitions:
            Folder(self.spark, self.folder / partition).create()
        valid, rejected = (
            self.spark.read.schema(df.schema).parquet(self.folder / p)
            for p in partitions
        )
        self._entries[_name(table)] = _ManifestEntry(
            partitions[:1], _schema_ddl(df, [*extra_columns, reject_column])
        )
        return valid.drop(reject_column), rejected.select(f"{reject_column}.*")

    def reserve_ids(self, spec: TableSpec, max_id: int) -> None:
        """Reserve ids up to ``max_id`` so that they are never generated, even if unused."""
        highest_id = max(self.highest_id(spec), max_id)
        self._entries[spec.name] = self._entry(spec)._replace(highest_id=highest_id)

    def adopt(self, source: Database) -> None:
        """Reference all tables of another database in place, without copying their data."""
        for name in source.table_names():
            paths = [
                path.removeprefix(f"{self.folder.uri}/") for path in source.paths(name)
            ]
            self._entries[name] = source._entry(name)._replace(paths=paths)

    def withdraw(self, table: Table) -> None:
        """Drop a table from this version's manifest. Earlier versions still have it."""
        del self._entries[_name(table)]

    def publish(self) -> Database:
        """Commit all writes atomically and notify this database's subscribers."""
        tables = {
            name: entry._asdict() for name, entry in sorted(self._entries.items())
        }
        manifest = json.dumps({"tables": tables, "notes": self.notes}, indent=1)
        try:
            self.folder.create_text(_version_file(self.version), manifest)
        except FileExistsError as exc:
            raise VersionConflict(f"{exc} was published by another writer") from None
        snapshot_args = (self.folder, self.version, self._entries, self.notes)
        for session, callback in get_subscribers(self.folder.uri):
            callback(Database(session, *snapshot_args))
        return Database(self.spark, *snapshot_args)

    def _stored(self, table: Table, bucket: str | None) -> _ManifestEntry:
        return (
            self._entry(table) if self.has(table) else _ManifestEntry([], bucket=bucket)
        )

    def _new_path(self, table: Table) -> str:
        return f"{_name(table)}/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _add_part(
        self,
        table: Table,
        df: DataFrame,
        base_entry: _ManifestEntry,
        extra_columns: Sequence[str],
        highest_id: int | None,
    ) -> DataFrame:
        base_entry = base_entry._replace(tiers=[*base_entry.tiers, 0])
        written = self._write(table, df, base_entry, extra_columns, highest_id)
        while (entry := self._entry(table)).tiers.count(
            entry.tiers[-1]
        ) >= _PARTS_PER_TIER:
            compacted = self._read(entry._replace(paths=entry.paths[-_PARTS_PER_TIER:]))
            remaining_entry = entry._replace(
                paths=entry.paths[:-_PARTS_PER_TIER],
                tiers=[*entry.tiers[:-_PARTS_PER_TIER], entry.tiers[-1] + 1],
            )
            self._write(table, compacted, remaining_entry, (), entry.highest_id)
        return written

    def _write(
        self,
        table: Table,
        df: DataFrame,
        base_entry: _ManifestEntry,
        extra_columns: Sequence[str],
        highest_id: int | None,
    ) -> DataFrame:
        """Write a new part and set the table's manifest entry to ``base_entry`` plus that part."""
        df = _cast_to_schema(table, df, extra_columns)
        path = self._new_path(table)
        output_df = (
            df.withColumn(_PART, F.lit(len(base_entry.paths)))
            if base_entry.upsert_keys
            else df
        )
        if base_entry.bucket:
            bucketed = output_df.withColumn(_BUCKET, _bucket_id(base_entry.bucket))
            writer = bucketed.hint("rebalance", _BUCKET).write
            writer.partitionBy(_BUCKET).parquet(self.folder / path)
        else:
            output_df.write.parquet(self.folder / path)
        written = (
            self.spark.read.schema(df.schema).parquet(self.folder / path).drop(_BUCKET)
        )

        entry = base_entry._replace(
            paths=[*base_entry.paths, path],
            schema=_schema_ddl(df, extra_columns),
            highest_id=None,
        )
        if isinstance(table, TableSpec) and table.generated:
            if highest_id is None:
                highest_id = written.agg(F.max(table.key)).first()[0] or 0
            entry = entry._replace(highest_id=max(highest_id, self.highest_id(table)))
        skewed_key = isinstance(table, TableSpec) and table.skewed_key
        if skewed_key and not fits_broadcast(written):
            entry = entry._replace(
                hot_keys=sample_hot_keys(self._read(entry), [skewed_key])
            )
        self._entries[_name(table)] = entry
        return written


def read_table(spark: SparkSession, db_path: str, table: Table) -> DataFrame:
    """Read one table from the latest version of a database."""
    return Database.open(spark, db_path).read(table)


def open_draft(spark: SparkSession, db_path: str, output: str | None) -> Draft:
    """Start the next version of the database at ``db_path``.

    The draft writes to ``output``, which may equal ``db_path``. Without ``output`` the job is a dry
    run: it writes to a new scratch directory and leaves the database unchanged.
    """
    return Database.open(spark, db_path).draft(output or new_scratch_folder(spark))


def open_output(spark: SparkSession, output: str | None) -> Draft:
    """Start the next version of the database in ``output``, or the first in a scratch directory."""
    return Database.open(spark, output or new_scratch_folder(spark)).draft()


def _name(table: Table) -> str:
    return table.name if isinstance(table, TableSpec) else table


def _cast_to_schema(
    table: Table, df: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    has_spec = isinstance(table, TableSpec)
    return df.select(*table.typed_columns(), *extra_columns) if has_spec else df


def _schema_ddl(df: DataFrame, exclude: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.dtypes if name not in exclude
    )


def _bucket_id(bucket_expr: str) -> Column:
    return F.coalesce(F.expr(bucket_expr).cast("long"), F.lit(0))


def _prune_buckets(
    df: DataFrame, bucket_expr: str, keys: DataFrame | None
) -> DataFrame:
    """Filter to the buckets of ``keys``, unless there are too many for an IN list."""
    if keys is not None:
        bucket_ids = (
            keys.select(_bucket_id(bucket_expr))
            .distinct()
            .take(_MAX_LISTED_BUCKETS + 1)
        )
        if len(bucket_ids) <= _MAX_LISTED_BUCKETS:
            df = df.filter(F.col(_BUCKET).isin([bucket for (bucket,) in bucket_ids]))
    return df.drop(_BUCKET)


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"


def _latest_version(folder: Folder) -> int:
    manifests = (name for name in folder.names(_VERSIONS_DIR) if name.endswith(".json"))
    return max((int(name.removesuffix(".json")) for name in manifests), default=0)
