"""A database of named tables used to pass results between pipeline layers.

A table consists of data files and a small metadata record, written once the files are complete.
Tables missing from a process's catalog are registered from this metadata. Tables therefore persist
across runs without a metastore, and files with no metadata are never read.

A table with generated columns is registered as a view that computes them over a backing table.
"""

from __future__ import annotations

import datetime
import logging
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from slotflow.errors import MissingTableError, SchemaChangeError
from slotflow.functions.text import quoted_name
from slotflow.schema import DATE
from slotflow.session import in_own_session
from slotflow.sources.notes import MetadataStore
from slotflow.sources.partitions import (
    Partition,
    in_partitions,
    collect_partitions,
    sql_literal,
)
from slotflow.sources.scratch import materialize, new_scratch_path
from slotflow.tables import LAYOUT_DEFAULTS, Table

log = logging.getLogger(__name__)

# ``insertInto`` ignores writer options, so dynamic partition overwrite is set on the table.
_DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}

# Formats known to support dynamic partition overwrite, with their write options.
# Fact ids dominate the size of tables that store them. They are unique, so dictionary encoding
# does not help, and fast zstd halves their hex strings while snappy saves nothing.
FORMAT_OPTIONS = {
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary#fact_id": "false",
    },
    "orc": {"compression": "zstd"},
}

# Spark loses track of sort order after an unpivot and re-sorts each task's rows unless it can keep
# one file open per partition. Each open file buffers up to one row group or stripe in memory.
_MAX_OPEN_FILES = {"parquet": "64", "orc": "16"}
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 1024**2)}

# Only DataSource V2 readers can get counts from file footers, and catalog tables never use them.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
}

# Table property recording which version is registered in the catalog.
_VERSION_PROPERTY = "slotflow.version"
_VERSION_PATTERN = re.compile(rf"'{_VERSION_PROPERTY}' = '([0-9a-f]+)'")

# Property listing uncommitted or superseded partitions, which are on disk but hidden from reads.
_HIDDEN_PARTITIONS_KEY = "hidden_partitions"

# Name suffix for the backing table of a table with generated columns.
_FILES_SUFFIX = "__files"

_VALUE_PARSERS = {"date": datetime.date.fromisoformat, "string": unquote}

_scratch_databases: list[str] = []


def _typed_columns(df: DataFrame) -> set[str]:
    return {f"{name.lower()} {dtype}" for name, dtype in df.dtypes}


def _format_options(options: dict[str, str]) -> str:
    return ", ".join(f"'{key}' = '{value}'" for key, value in options.items())


def _layout(table: Table) -> str:
    return (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )


def _apply_table_layout(table: Table, df: DataFrame) -> DataFrame:
    missing = set(table.partition_by) - set(df.columns)
    defaults = {
        name: lit(value) for name, value in LAYOUT_DEFAULTS.items() if name in missing
    }
    return df.withColumns(defaults) if defaults else df


def _build_select_expressions(
    columns: Iterable[str], generated: dict[str, str]
) -> list[str]:
    return [
        (
            f"{generated[name]} AS {quoted_name(name)}"
            if name in generated
            else quoted_name(name)
        )
        for name in columns
    ]


def _create_scratch_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, f"slotflow_{uuid.uuid4().hex}", location)
    _scratch_databases.append(warehouse.database)
    return warehouse


class Warehouse:
    """A directory of tables, exposed as a database in the session's catalog.

    Each table supports one writer at a time.

    Args:
        spark: the session whose catalog holds the tables.
        database: the database name. The database is created if it does not exist.
        location: the directory for a newly created database; by default the catalog chooses.
        table_format: the file format for new tables.

    Attributes:
        notes: the store for warehouse-level job metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> None:
        if table_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"tables can be stored as {' or '.join(FORMAT_OPTIONS)} only"
            )
        self.spark = spark
        self.database = database
        self.table_format = table_format
        location_clause = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)}{location_clause}"
        )
        self.location = spark.catalog.getDatabase(database).locationUri
        self.notes = MetadataStore(spark, f"{self.location}/_notes")
        self._descriptions = MetadataStore(spark, f"{self.location}/_tables")
        self._registered: set[tuple[str, str | None]] = set()
        self._locks = defaultdict(threading.RLock)

    @staticmethod
    def scratch(spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory. See also `scratch_scope`."""
        return _create_scratch_warehouse(spark, new_scratch_path(spark, "warehouse"))

    def reopened(self) -> Warehouse:
        """Reopen this scratch warehouse with no tables registered, as a new process would."""
        if self.database not in _scratch_databases:
            raise ValueError(f"{self.database} is no scratch warehouse")
        return _create_scratch_warehouse(self.spark, self.location)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted_name(self.database)}.{quoted_name(name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the warehouse metadata or the catalog."""
        has_metadata = self._describe(table.name) is not None
        return has_metadata or self.spark.catalog.tableExists(
            self.qualified(table.name)
        )

    def require(self, table: Table) -> None:
        """Raise `MissingTableError` unless the table exists."""
        if not self.exists(table):
            raise MissingTableError(
                f"there is no table {table.name} in {self.database}"
            )

    def table(self, name: str) -> Table:
        """Look up an existing table by name, including its partition columns."""
        self.require(Table(name))
        columns = self.spark.catalog.listColumns(self._files(name))
        return Table(
            name, partition_by=tuple(col.name for col in columns if col.isPartition)
        )

    def read(
        self,
        table: Table,
        partitions: Collection[Partition] | None = None,
        layout: bool = False,
    ) -> DataFrame:
        """Read the current table, optionally filtered by values of its leading partition columns.

        Columns used only for storage layout are omitted unless `layout` is true.
        """
        self.require(table)
        backing_table = self._files(table.name)
        self.spark.catalog.refreshTable(backing_table)
        df = self._visible(table, self.spark.table(backing_table), partitions)
        generated = (self._describe(table.name) or {}).get("generated", {})
        columns = [name for name in df.columns if layout or name not in LAYOUT_DEFAULTS]
        columns.extend(generated)
        if set(table.columns) <= set(columns):
            columns = [
                *table.columns,
                *(name for name in columns if name not in table.columns),
            ]
        return df.selectExpr(*_build_select_expressions(columns, generated))

    def read_if_present(self, table: Table) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self.read(table) if self.exists(table) else None

    def read_for_counting(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a date-partitioned table with aggregate pushdown, for per-partition row counts.

        Spark gets these counts from file footers without scanning rows. Views and tables with
        other layouts fall back to `read`.
        """
        df = self.read(table, partitions)
        metadata = self._describe(table.name) or {}
        if table.partition_by[:1] != (DATE,) or metadata.get("layout") != _layout(
            table
        ):
            return df
        table_dir = self._folder(table.name, metadata)
        paths = [table_dir]
        if partitions is not None:
            existing = self.partitions(
                table, {partition[:1] for partition in partitions}
            )
            paths = sorted(
                {f"{table_dir}/{DATE}={partition[0]}" for partition in existing}
            )
        file_format = metadata["storage"].split()[1]
        with in_own_session(df, _AGGREGATE_PUSHDOWN_SETTINGS) as isolated_df:
            reader = isolated_df.sparkSession.read.schema(metadata["columns"])
        return self._visible(
            table, reader.load(paths, file_format, basePath=table_dir), partitions
        )

    def partitions(
        self, table: Table, prefixes: Collection[Partition] | None = None
    ) -> set[Partition]:
        """List visible partitions, optionally filtering the first column by `prefixes`."""
        if not self.exists(table):
            return set()
        backing_table = self._files(table.name)
        dtypes = dict(self.spark.table(backing_table).dtypes)
        hidden = set(map(tuple, self.properties(table).get(_HIDDEN_PARTITIONS_KEY, ())))
        visible = set()
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect():
            spec = dict(segment.split("=") for segment in path.split("/"))
            if tuple(spec.values()) not in hidden:
                visible.add(
                    tuple(
                        _VALUE_PARSERS.get(dtypes[key], int)(spec[key]) for key in spec
                    )
                )
        return {
            partition
            for partition in visible
            if prefixes is None or partition[:1] in prefixes
        }

    def partition_values(self, table: Table) -> DataFrame:
        """Return the distinct values of the first partition column, using only catalog metadata."""
        column = table.partition_by[0]
        dtype = self.read(table).schema[column].dataType
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._files(table.name)}")
        value = regexp_extract("partition", "^[^=]+=([^/]+)", 1)
        return partitions_df.select(value.cast(dtype).alias(column)).distinct()

    def folder(self, table: Table) -> str:
        """Return the data directory of the current version of a warehouse-managed table."""
        self.require(table)
        return self._folder(table.name, self._describe(table.name))

    def properties(self, table: Table) -> dict[str, Any]:
        """Return the table's custom properties, which survive an overwrite but not a drop."""
        return (self._describe(table.name) or {}).get("properties", {})

    def set_properties(self, table: Table, **properties: Any) -> None:
        """Set JSON-serializable properties on a warehouse-managed table."""
        metadata = self._describe(table.name)
        if metadata is None:
            raise SchemaChangeError(f"{table.name} was not made by this library")
        metadata["properties"] |= properties
        self._descriptions.put(table.name, metadata)

    def overwrite(
        self, table: Table, df: DataFrame, *extra_dfs: DataFrame, **properties: Any
    ) -> None:
        """Overwrite the whole table, including its schema unless the schema is fixed.

        The new version is written to a separate directory, then committed atomically along with
        `properties`. A failed write therefore loses no data, and `df` may be derived from the
        table itself. `extra_dfs` must have the same columns and are written sequentially to the
        same version.
        """
        df = _apply_table_layout(table, df)
        if table.fixed_schema and self.exists(table):
            self._require_same_columns(table, df)
        columns = df.columns
        generated = dict(table.generated) if set(table.columns) <= set(columns) else {}
        df = df.drop(*generated)
        options = _DYNAMIC_OVERWRITE | FORMAT_OPTIONS[self.table_format]
        if table.rows_per_file:
            options["maxRecordsPerFile"] = str(table.rows_per_file)
        if table.presorted and self.table_format == "parquet":
            options |= _SMALL_ROW_GROUPS
        metadata = {
            "version": uuid.uuid4().hex,
            "columns": ", ".join(
                f"{quoted_name(name)} {dtype}" for name, dtype in df.dtypes
            ),
            "generated": generated,
            "order": sorted(columns, key=lambda name: name in table.partition_by),
            "storage": f"USING {self.table_format} OPTIONS ({_format_options(options)})",
            "layout": _layout(table),
            "properties": self.properties(table)
            | properties
            | {_HIDDEN_PARTITIONS_KEY: []},
        }

        def write_files(df: DataFrame) -> None:
            writer = (
                df.write.mode("append").format(self.table_format).options(**options)
            )
            writer.partitionBy(*table.partition_by).save(
                self._folder(table.name, metadata)
            )

        self._store(table, df, write_files)
        for extra_df in extra_dfs:
            self._store(
                table,
                _apply_table_layout(table, extra_df).drop(*generated),
                write_files,
            )
        with self._locks[table.name]:
            self._descriptions.put(table.name, metadata)
            self._drop(table.name)
            self._register(table.name, metadata)

    @contextmanager
    def staged(
        self, table: Table, df: DataFrame, *extra_dfs: DataFrame
    ) -> Iterator[DataFrame]:
        """Materialize the DataFrames as a staging table that is dropped after the ``with`` block.

        For count data, this uses about a third of the storage of a checkpoint.
        """
        self.overwrite(table, df, *extra_dfs)
        try:
            yield self.read(table)
        finally:
            self.drop(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        self._write(table, df, overwrite=False)

    def prepare(self, table: Table, df: DataFrame) -> None:
        """Ensure the table exists and matches the schema of `df`, without writing any rows."""
        if self.exists(table):
            self._require_same_columns(table, _apply_table_layout(table, df))
        else:
            self.overwrite(table, df.limit(0))

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all other files untouched.

        Any listed in `partitions` are also replaced, so they are dropped if `df` has no rows for
        them. This operation is idempotent.
        """
        if partitions and self.exists(table):
            df = materialize(df)
            self.drop_partitions(
                table, set(partitions) - collect_partitions(df, *table.partition_by)
            )
        self._write(table, df, overwrite=True)

    def exchange_partitions(
        self,
        table: Table,
        old: Collection[Partition],
        new: Collection[Partition],
        df: DataFrame,
    ) -> None:
        """Write `df` to the `new` partitions and atomically swap them in for the `old` ones.

        After a failure, `read` returns either the old or the new data. The next write cleans up.
        """
        self.drop_hidden(table)
        self.set_properties(
            table,
            **{_HIDDEN_PARTITIONS_KEY: [list(map(str, values)) for values in new]},
        )
        self._insert(table, df, overwrite=False)
        self.set_properties(
            table,
            **{_HIDDEN_PARTITIONS_KEY: [list(map(str, values)) for values in old]},
        )
        self.drop_hidden(table)

    def drop_hidden(self, table: Table) -> None:
        """Drop hidden partitions, such as those left by an interrupted `exchange_partitions`."""
        if hidden := self.properties(table).get(_HIDDEN_PARTITIONS_KEY):
            self.spark.catalog.recoverPartitions(self._files(table.name))
            self.drop_partitions(table, hidden)
            self.set_properties(table, **{_HIDDEN_PARTITIONS_KEY: []})

    def drop_partitions(self, table: Table, partitions: Collection[Partition]) -> None:
        """Drop the given partitions if they exist."""

        def format_partition_spec(partition: Partition) -> str:
            values = zip(table.partition_by, map(sql_literal, partition), strict=True)
            return f"PARTITION ({', '.join(map(' = '.join, values))})"

        if partitions and self.exists(table):
            specs = ", ".join(map(format_partition_spec, partitions))
            self.spark.sql(
                f"ALTER TABLE {self._files(table.name)} DROP IF EXISTS {specs}"
            )

    def drop(self, *tables: Table) -> None:
        """Drop the given tables if they exist."""
        for table in filter(self.exists, tables):
            self._descriptions.put(table.name, None)
            self._drop(table.name)

    def link(self, name: str, path: str) -> None:
        """Register external Parquet files as a view for this process, without copying them."""
        self._create_view(name, f"parquet.{quoted_name(path)}")

    def create_view(
        self, name: str, table: Table, condition: str, temporary: bool = False
    ) -> None:
        """Create a filtered view of a table. Temporary views are session-scoped and unqualified."""
        self._create_view(
            name, f"{self.qualified(table.name)} WHERE {condition}", temporary
        )
        if not temporary:
            self._descriptions.put(
                name, {"view_of": table.name, "condition": condition}
            )

    def expose(self, *tables: Table) -> None:
        """Create a temp view for each given table that exists, so SQL can omit the database."""
        for table in filter(self.exists, tables):
            self._create_view(table.name, self.qualified(table.name), temporary=True)

    def _visible(
        self, table: Table, df: DataFrame, partitions: Collection[Partition] | None
    ) -> DataFrame:
        if partitions is not None:
            df = df.filter(in_partitions(table.partition_by, partitions))
        if hidden := self.properties(table).get(_HIDDEN_PARTITIONS_KEY):
            df = df.filter(~in_partitions(table.partition_by, hidden))
        return df

    def _describe(self, name: str) -> dict | None:
        """Return the metadata of a table or view, after syncing the catalog with it."""
        with self._locks[name]:
            metadata = self._descriptions.get(name)
            if metadata and (name, metadata.get("version")) not in self._registered:
                self._restore(name, metadata)
                self._registered.add((name, metadata.get("version")))
            return metadata

    def _restore(self, name: str, metadata: dict) -> None:
        if source := metadata.get("view_of"):
            self.require(Table(source))
            self._create_view(
                name, f"{self.qualified(source)} WHERE {metadata['condition']}"
            )
        elif not self.spark.catalog.tableExists(self._files(name)):
            self._register(name, metadata)
        elif not (version_match := _VERSION_PATTERN.search(self._statement(name))):
            raise SchemaChangeError(f"another table has taken the name {name}")
        elif version_match[1] != metadata["version"]:
            self._drop(name)
            self._register(name, metadata)
        elif not self.spark.catalog.tableExists(self.qualified(name)):
            self._add_generated(name, metadata)

    def _files(self, name: str) -> str:
        """Return the qualified name of the backing table that holds the files and partitions."""
        backing_table = self.qualified(name + _FILES_SUFFIX)
        return (
            backing_table
            if self.spark.catalog.tableExists(backing_table)
            else self.qualified(name)
        )

    def _folder(self, name: str, metadata: dict) -> str:
        return f"{self.location}/{name}-{uuid.UUID(metadata['version']).hex}"

    def _register(self, name: str, metadata: dict) -> None:
        """Create a managed table, then set its location. Doing both at once makes it external."""
        suffix = _FILES_SUFFIX if metadata.get("generated") else ""
        backing_table = self.qualified(name + suffix)
        version = metadata["version"]
        self.spark.sql(
            f"CREATE TABLE {backing_table} ({metadata['columns']}) {metadata['storage']} "
            f"{metadata['layout']} TBLPROPERTIES ({_format_options({_VERSION_PROPERTY: version})})"
        )
        path = sql_literal(self._folder(name, metadata))
        self.spark.sql(f"ALTER TABLE {backing_table} SET LOCATION {path}")
        if metadata["layout"]:
            self.spark.catalog.recoverPartitions(backing_table)
        if suffix:
            self._add_generated(name, metadata)
        self._registered.add((name, version))

    def _add_generated(self, name: str, metadata: dict) -> None:
        select_list = ", ".join(
            _build_select_expressions(metadata["order"], metadata["generated"])
        )
        self._create_view(name, f"(SELECT {select_list} FROM {self._files(name)})")

    def _create_view(self, name: str, source: str, temporary: bool = False) -> None:
        view = (
            f"TEMP VIEW {quoted_name(name)}"
            if temporary
            else f"VIEW {self.qualified(name)}"
        )
        self.spark.sql(f"CREATE OR REPLACE {view} AS SELECT * FROM {source}")

    def _write(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        if not self.exists(table):
            self.overwrite(table, df)
            return
        df = _apply_table_layout(table, df)
        self._require_same_columns(table, df)
        if overwrite:
            self._require_replaceable(table)
        self.drop_hidden(table)
        self._insert(table, df, overwrite)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        name = self._files(table.name)
        df.sparkSession.catalog.refreshTable(name)
        aligned_df = df.selectExpr(*map(quoted_name, self.spark.table(name).columns))
        self._store(
            table, aligned_df, lambda df: df.write.insertInto(name, overwrite=overwrite)
        )
        if table.presorted or table.large:
            self.spark.catalog.refreshTable(name)

    def _store(
        self, table: Table, df: DataFrame, write_fn: Callable[[DataFrame], None]
    ) -> None:
        if table.presorted or table.large:
            writer_conf = {
                "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES[
                    self.table_format
                ]
            }
            with in_own_session(
                df, writer_conf if table.presorted else {}
            ) as isolated_df:
                write_fn(isolated_df)
        else:
            write_fn(df)
        log.info("wrote %s.%s", self.database, table.name)

    def _drop(self, name: str) -> None:
        backing_table = self._files(name)
        if backing_table != self.qualified(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {backing_table}")

    def _statement(self, name: str) -> str:
        return self.spark.sql(f"SHOW CREATE TABLE {self._files(name)}").first()[0]

    def _require_same_columns(self, table: Table, df: DataFrame) -> None:
        existing = _typed_columns(self.spark.table(self.qualified(table.name)))
        incoming = _typed_columns(df)
        if existing != incoming:
            raise SchemaChangeError(
                f"the write to {table.name} would add {sorted(incoming - existing)} "
                f"and remove {sorted(existing - incoming)}"
            )

    def _require_replaceable(self, table: Table) -> None:
        """Reject an externally created table if an overwrite would delete all other partitions."""
        ddl = self._statement(table.name).lower()
        for clause in (_layout(table), _format_options(_DYNAMIC_OVERWRITE)):
            if clause.lower() not in ddl:
                raise SchemaChangeError(
                    f"{table.name} needs {clause} to have partitions replaced"
                )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, drop every `Warehouse.scratch` database created inside the ``with`` block."""
    initial_count = len(_scratch_databases)
    try:
        yield
    finally:
        while len(_scratch_databases) > initial_count:
            spark.sql(
                f"DROP DATABASE IF EXISTS {quoted_name(_scratch_databases.pop())} CASCADE"
            )
