"""Tables of Spark's catalog whose content is replaced as a whole, or part by part.

A replacement writes its rows to a new folder and then points the table, or its
partitions, at it.  Until that statement, every session reads the earlier rows,
and the folder of a write that failed is never read.  Nothing is deleted.

A table has one writer at a time.  Partitions are switched one after the other.
Whether later applications find the tables depends on the catalog of the
session: a metastore keeps them, Spark's built-in catalog ends with the
application.
"""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


WRITERS_KEY, MOST_WRITERS = "spark.sql.maxConcurrentOutputFileWriters", 12


@contextmanager
def open_files(spark: SparkSession, parts: int) -> Iterator[None]:
    """Within the ``with`` block, a task writes up to ``parts`` parts side by side.

    By default Spark sorts all rows of a task by their part first, which holds or spills them whole.  It also sorts
    the rest of a task's rows once the open files reach the limit, so the limit is one more than the parts.  Beyond
    ``MOST_WRITERS`` parts it still does, as each open file buffers rows too.
    """
    before = spark.conf.get(WRITERS_KEY)
    spark.conf.set(WRITERS_KEY, str(max(int(before), min(parts, MOST_WRITERS) + 1)))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_KEY, before)


class CatalogTable:
    """The table ``name`` (``database.table``), whose rows lie in folders below ``base``."""

    def __init__(self, spark: SparkSession, name: str, base: str):
        self.spark = spark
        self.name = name
        self.base = base.rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _new_folder(self) -> str:
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return os.path.join(self.base, "rows", f"{now}-{uuid.uuid4().hex[:8]}")

    def _create(self, schema: StructType, place: str, part_column: str | None) -> None:
        columns = ", ".join(f"`{name}` {kind}" for name, kind in _columns(schema))
        by = f"PARTITIONED BY (`{part_column}`)" if part_column else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet {by} LOCATION {_quoted(place)}")

    def _has(self, schema: StructType) -> bool:
        return self.exists() and _columns(self.spark.table(self.name).schema) == _columns(schema)

    def replace(self, rows: DataFrame, options: dict | None = None) -> None:
        """Replace the table by ``rows``; ``options`` are the writer's.

        If the columns change, the table is created anew, and is missing for a moment.
        """
        place = self._new_folder()
        rows.write.options(**(options or {})).parquet(place)
        if self._has(rows.schema):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {_quoted(place)}")
        else:
            self._create(rows.schema, place, None)
        self.spark.catalog.refreshTable(self.name)

    def replace_parts(self, rows: DataFrame, part_column: str, parts) -> None:
        """Replace the ``parts`` of the table, which are values of its last column ``part_column``.

        Every row belongs to one of the parts; a part without rows becomes empty.  Parts are plain names, such
        as months.
        """
        place, parts = self._new_folder(), list(parts)
        with open_files(rows.sparkSession, len(parts)):
            rows.write.partitionBy(part_column).parquet(place)
        if not self._has(rows.schema):
            self._create(rows.schema, os.path.join(self.base, "rows"), part_column)
        for part in parts:
            at, here = os.path.join(place, f"{part_column}={part}"), f"PARTITION (`{part_column}` = {_quoted(part)})"
            if path_exists(self.spark, at):
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {here} LOCATION {_quoted(at)}")
                self.spark.sql(f"ALTER TABLE {self.name} {here} SET LOCATION {_quoted(at)}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {here}")
        self.spark.catalog.refreshTable(self.name)

    def parts(self) -> list[str]:
        """The values of the partition column that the table holds."""
        return [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]

    def _place(self) -> str:
        lines = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").where("col_name = 'Location'").collect()
        return lines[-1].data_type

    def append(self, rows: DataFrame, options: dict | None = None) -> None:
        """Add ``rows`` to a table without parts, in one commit."""
        if not self.exists():
            return self.replace(rows, options)
        columns = self.spark.table(self.name).schema
        rows.select(*columns.names).write.mode("append").options(**(options or {})).parquet(self._place())
        self.spark.catalog.refreshTable(self.name)

    def read(self, parts=None) -> DataFrame:
        """The current rows, or those of ``parts``."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        return rows if parts is None else rows.where(F.col(rows.columns[-1]).isin(list(parts)))
