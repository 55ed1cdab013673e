"""A table store with atomic multi-table commits under a single root directory.

Spark's file writers cannot atomically replace one table, let alone several. Each write therefore
goes to a new directory, and a job commits by publishing a small JSON manifest that lists each
table's directories. A failed job leaves the tables unchanged, and files are never overwritten or
deleted. A store supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cupel.operators.pruning import build_range_filter
from cupel.storage.folders import Folder
from cupel.storage.formats import PARQUET, empty_table, read_files, write_files
from cupel.storage.parallel import run_concurrently

_VERSION_COLUMN = "_table_version"


@dataclass(frozen=True)
class _TableMetadata:
    """A manifest entry. ``parts`` lists data directories; keys in ``changes`` mask older rows."""

    schema: dict
    parts: list[str]
    file_format: str = PARQUET
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


class TableStore:
    """Versioned tables under ``root``. ``marks`` holds progress markers committed with them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.marks: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._folder = Folder(spark, self.root)
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def locations(self, name: str) -> list[str]:
        """Return a table's data directories, or an empty list if it was registered as empty."""
        return self._absolute(self._table(name).parts)

    def is_plain_parquet(self, name: str) -> bool:
        """Return whether a table is Parquet with no upserts or deletes to merge on read."""
        return (
            self._table(name).file_format == PARQUET and not self._table(name).changes
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the DataFrame."""
        return self._rows(self._table(name))

    def read_span(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Read a table, pruned by a range filter on the first column of ``lookup_df``."""
        return self.read(name).filter(build_range_filter(lookup_df))

    def lookup(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Read a table, semi-joined to ``lookup_df`` on all the lookup columns."""
        return self._rows(self._table(name), lookup_df)

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits made through other store instances."""
        latest_version, step = self.version, 1
        while step:
            if self._folder.has(_get_commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self.version:
            manifest = json.loads(
                self._folder.read_text(_get_commit_path(latest_version))
            )
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }
            self.version, self.marks = latest_version, manifest["marks"]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        self.refresh()
        commit = Commit(self)
        yield commit
        tables = {name: asdict(table) for name, table in commit._tables.items()}
        manifest = json.dumps({"tables": tables, "marks": commit.marks})
        self._folder.publish_text(_get_commit_path(commit.version), manifest)
        self.version, self.marks, self._tables = (
            commit.version,
            commit.marks,
            commit._tables,
        )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise KeyError(f"no table {name!r} in {self.root}; it has {self.names}")
        return self._tables[name]

    def _absolute(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _rows(
        self, table: _TableMetadata, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a table and merge its changes. The lookup runs first so both joins can share a shuffle."""
        schema = StructType.fromJson(table.schema)
        if not table.parts:
            return empty_table(self.spark, schema)
        if table.changes:
            schema.add(_VERSION_COLUMN, LongType())
        df = read_files(
            self.spark, self._absolute(table.parts), schema, table.file_format
        )
        lookup_keys = [] if lookup_df is None else lookup_df.columns
        if lookup_keys:
            range_filter = build_range_filter(lookup_df)
            df = df.filter(range_filter).join(
                lookup_df.distinct(), lookup_keys, "left_semi"
            )
        if not table.changes:
            return df
        changes_df = read_files(self.spark, self._absolute(table.changes), schema)
        if lookup_keys and lookup_keys[0] in table.keys:
            changes_df = changes_df.filter(range_filter)
        key_conditions = [
            (
                df[key] == changes_df[key]
                if key in lookup_keys
                else df[key].eqNullSafe(changes_df[key])
            )
            for key in table.keys
        ]
        is_older = (
            F.coalesce(df[_VERSION_COLUMN], F.lit(0)) < changes_df[_VERSION_COLUMN]
        )
        return df.join(changes_df, [*key_conditions, is_older], "left_anti").drop(
            _VERSION_COLUMN
        )


class Commit:
    """Staged writes that become visible atomically. Until then, ``store`` shows the prior snapshot.

    ``replace`` and ``append`` return a DataFrame backed by the new files, so downstream tables can
    be derived from it without recomputation.
    """

    # Compact a table once it has this many change sets, to keep reads fast.
    MAX_CHANGES = 32

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.version = store.version + 1
        self.marks = dict(store.marks)
        self._tables = dict(store._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables after this commit."""
        return sorted(self._tables)

    def forget(self, *names: str) -> None:
        """Drop these tables from the manifest if they exist, without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def read(self, name: str) -> DataFrame:
        """Read a table, including the writes staged in this commit."""
        return self.store._rows(self._tables[name])

    def locations(self, name: str) -> list[str]:
        """Return a table's data directories as of this commit."""
        return self.store._absolute(self._tables[name].parts)

    def replace(
        self, name: str, df: DataFrame, file_format: str = PARQUET
    ) -> DataFrame:
        """Create or replace a table with the contents of ``df``."""
        folder = self._write(name, df, file_format)
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), [folder], file_format
        )
        return self.read(name)

    def write_split(
        self, name: str, df: DataFrame, partition_by: Mapping[str, Column]
    ) -> str:
        """Write ``df`` to ``column=value`` partition directories and return their base path.

        No table is registered. Use :meth:`attach` to populate several tables from a single write.
        """
        folder = self._write(
            name, df.withColumns(dict(partition_by)), PARQUET, list(partition_by)
        )
        return f"{self.store.root}/{folder}"

    def attach(
        self, name: str, path: str, schema: StructType, append: bool = False
    ) -> None:
        """Register a store directory as a table, or append it to one. A missing path adds no rows."""
        if not append:
            self.leave_empty(name, schema)
        self._add_parts(name, schema, self._existing(path))

    def read_folder(self, path: str, schema: StructType) -> DataFrame:
        """Read a directory written by :meth:`write_split`. A missing path is treated as empty."""
        return self.store._rows(
            _TableMetadata(schema.jsonValue(), self._existing(path))
        )

    def leave_empty(self, name: str, schema: StructType) -> None:
        """Register a table as empty without writing any files."""
        self._tables[name] = _TableMetadata(schema.jsonValue(), [])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows with schema evolution. New columns are null in existing rows."""
        folder = self._write(name, df)
        self._add_parts(name, df.schema, [folder])
        return self.store._rows(_TableMetadata(df.schema.jsonValue(), [folder]))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Only the changes are written.

        Existing rows whose keys are in ``deletes_df`` are also removed, even without a replacement.
        """
        if name in self._tables:
            self._change(name, list(keys), df, deletes_df)
        else:
            self.replace(name, df)

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows whose keys are in ``keys_df``."""
        self._change(name, keys_df.columns, None, keys_df)

    def compact(self, name: str) -> None:
        """Compact a table into a single directory that external tools can read directly."""
        self.replace(
            name, self.read(name).hint("rebalance"), self._tables[name].file_format
        )

    def _existing(self, path: str) -> list[str]:
        folder = path.removeprefix(f"{self.store.root}/")
        return [folder] if self.store._folder.has(folder) else []

    def _add_parts(self, name: str, schema: StructType, folders: list[str]) -> None:
        table = self._tables.get(name, _TableMetadata(schema.jsonValue(), []))
        if table.changes or table.file_format != PARQUET:
            raise ValueError(
                f"table {name!r} is changed by key or not Parquet; cannot append"
            )
        self._tables[name] = _TableMetadata(
            _merge_schema(table, schema), table.parts + folders
        )

    def _change(
        self,
        name: str,
        keys: list[str],
        upserts_df: DataFrame | None,
        deletes_df: DataFrame | None,
    ) -> None:
        table = self._tables[name]
        if table.file_format != PARQUET:
            raise ValueError(
                f"table {name!r} is {table.file_format}; only Parquet changes by key"
            )
        if table is not self.store._tables.get(name):
            raise ValueError(f"table {name!r} was already written in this commit")
        if table.keys not in ([], keys) or len(table.changes) >= self.MAX_CHANGES:
            self.compact(name)
            table = self._tables[name]
        schema = (
            table.schema
            if upserts_df is None
            else _merge_schema(table, upserts_df.schema)
        )

        def write_changes(df: DataFrame | None) -> list[str]:
            if df is None:
                return []
            return [
                self._write(
                    name, df.selectExpr("*", f"{self.version}L AS {_VERSION_COLUMN}")
                )
            ]

        upsert_folders, delete_folders = run_concurrently(
            self.store.spark,
            lambda: write_changes(upserts_df),
            lambda: write_changes(deletes_df),
        )
        parts = table.parts + upsert_folders
        changes = table.changes + upsert_folders + delete_folders
        self._tables[name] = _TableMetadata(schema, parts, PARQUET, keys, changes)

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> str:
        validate_table_name(name)
        folder = f"{name}/v{self.version}-{uuid4().hex[:8]}"
        write_files(df, f"{self.store.root}/{folder}", file_format, partition_by)
        return folder


def validate_table_name(name: str) -> None:
    """Raise ``ValueError`` if a table name is not safe to use as a directory name."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"{name!r} cannot name a table; use letters, digits, '_', '-', '.'"
        )


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _merge_schema(table: _TableMetadata, new_schema: StructType) -> dict:
    """Return the table's schema with any new columns from ``new_schema`` appended."""
    fields = {f.name.lower(): f for f in StructType.fromJson(table.schema)}
    for new_field in new_schema:
        existing_type = fields.setdefault(
            new_field.name.lower(), new_field
        ).dataType.simpleString()
        if existing_type != new_field.dataType.simpleString():
            raise TypeError(
                f"column {new_field.name!r} is {existing_type}, not {new_field.dataType.simpleString()}"
            )
    return StructType(list(fields.values())).jsonValue()
