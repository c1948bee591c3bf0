"""Stored tables that readers see change together, and that are readable by name from any session.

A publication writes tables into a version folder of its own. Only when all
of them are written, one small record is added that names every table of the
version and the folders that hold it. Readers follow the latest record, so a
run stopped partway changes nothing for them and can be run again; earlier
versions stay in place until an operator removes them.

A table may be kept in parts, one per month. The next version can then replace
the parts that changed and name the folders of the others as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnwise.functions.columns import col_

RECORD = "version string, tables map<string, map<string, string>>"
WHOLE = "all"  # the part of a table that isn't kept by month
UNDATED = "none"  # the part of rows without a month
SCHEMA = "schema"  # an empty part that holds the columns of a table without rows
PART = "part_month"

# Hash buckets within one partition value when laying out a partitioned table.
PARTITION_BUCKETS = 1024


class PublishError(RuntimeError):
    """Writing one table of a publish failed; nothing of that publish was committed."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"table {table!r} could not be written: {cause}")
        self.table = table


def month_part(c: str | Column) -> Column:
    """The name of the part that a row with this date belongs to, such as ``2025-10``."""
    return F.coalesce(F.date_format(col_(c), "yyyy-MM"), F.lit(UNDATED))


class Publication:
    """The next version of a store: its tables can be read back here, and by others after :meth:`commit`."""

    def __init__(self, store: TableStore, tables: dict[str, dict[str, str]]):
        self.spark, self.root = store.spark, store.root
        self.version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.tables = {name: dict(parts) for name, parts in tables.items()}
        self.writes = 0

    def _new_folder(self, name: str) -> str:
        self.writes += 1  # a table can be written more than once before the commit
        return f"versions/{self.version}/{self.writes}-{name}"

    def _save(self, name: str, df: DataFrame, folder: str, by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        try:
            (writer.partitionBy(*by) if by else writer).parquet(f"{self.root}/{folder}")
        except Exception as exc:
            raise PublishError(name, exc) from exc

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the whole table ``name`` and read it back."""
        if partition_by:
            # Range-partition on the partition columns plus a hash bucket: each task
            # writes few partition folders, and a large partition value is still
            # split across many tasks.
            bucket = F.pmod(F.xxhash64(*df.columns), F.lit(PARTITION_BUCKETS)).alias("_bucket")
            df = df.repartitionByRange(*partition_by, bucket).sortWithinPartitions(*partition_by)
        folder = self._new_folder(name)
        self._save(name, df, folder, partition_by)
        self.tables[name] = {WHOLE: folder}
        return self.read(name)

    def write_months(self, name: str, df: DataFrame, month: str | Column, parts: Iterable[str] | None = None) -> None:
        """Replace the named month parts of a table with ``df``, or all of them; ``df`` has no rows of other months."""
        old = self.tables.get(name, {})
        kept = {} if parts is None else {part: folder for part, folder in old.items() if part not in set(parts)}
        folder = self._new_folder(name)
        if SCHEMA not in kept:
            self._save(name, df.limit(0), f"{folder}/{SCHEMA}")
            kept[SCHEMA] = f"{folder}/{SCHEMA}"
        self._save(name, df.withColumn(PART, month_part(month)), f"{folder}/months", [PART])
        try:
            written = self.spark.read.parquet(f"{self.root}/{folder}/months").select(F.col(PART).cast("string")).distinct().collect()
        except AnalysisException:  # no rows, so no folders
            written = []
        self.tables[name] = kept | {part: f"{folder}/months/{PART}={part}" for (part,) in written}

    def parts(self, name: str) -> set[str]:
        """The parts of a table that hold rows."""
        return set(self.tables.get(name, {})) - {SCHEMA}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or the given parts of it; parts that it lacks have no rows."""
        if name not in self.tables:
            raise LookupError(f"no table {name!r} under {self.root}")
        folders = self.tables[name]
        wanted = sorted(folders if parts is None else (set(parts) & set(folders)) | ({SCHEMA} & set(folders)))
        return self.spark.read.parquet(*[f"{self.root}/{folders[part]}" for part in wanted])

    def commit(self) -> str:
        """Make this version the current one; returns its id."""
        record = self.spark.createDataFrame([(self.version, self.tables)], RECORD)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{self.version}")
        return self.version


class TableStore:
    """The tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def next(self, extend: bool = False) -> Publication:
        """Begin the next version: without tables or, to ``extend`` the current one, with all of its tables."""
        return Publication(self, self._record()[1] if extend else {})

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> str:
        """Write all ``tables`` as one new version and commit it; returns the version id."""
        publication = self.next()
        for name, df in tables.items():
            publication.write(name, df, (partition_by or {}).get(name))
        return publication.commit()

    def _record(self, version: str | None = None) -> tuple[str | None, dict[str, dict[str, str]]]:
        try:
            records = self.spark.read.schema(RECORD).json(f"{self.root}/commits/{version or '*'}")
            last = records.orderBy(F.desc("version")).first()
        except AnalysisException:
            last = None
        return (last["version"], last["tables"]) if last else (None, {})

    def current_version(self) -> str | None:
        """The latest committed version, or None before the first publish."""
        return self._record()[0]

    def tables(self, version: str | None = None) -> list[str]:
        return sorted(self._record(version)[1])

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """A published table of the given (default: latest committed) version."""
        found, tables = self._record(version)
        if found is None:
            raise LookupError(f"no committed version under {self.root}")
        return Publication(self, tables).read(name)

    def register(self, names: Iterable[str] | None = None) -> list[str]:
        """Make the current version's tables (default: all) readable by name in this session's SQL; returns the names.

        The names stand for this one version until they are registered again, so a query never mixes two versions.
        """
        current = self.next(extend=True)
        names = sorted(current.tables if names is None else names)
        for name in names:
            current.read(name).createOrReplaceTempView(name)
        return names

    def row_counts(self, names: list[str], version: str | None = None) -> DataFrame:
        """(table_name, row_count) of published tables, counted in one job."""
        current = Publication(self, self._record(version)[1])
        out = None
        for name in names:
            # A global aggregate always yields one row, 0 for an empty table.
            c = current.read(name).agg(F.count(F.lit(1)).alias("row_count"))
            c = c.select(F.lit(name).alias("table_name"), "row_count")
            out = c if out is None else out.unionByName(c)
        return out
