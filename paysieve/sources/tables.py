"""Versioned Parquet tables with atomic overwrite and append."""

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from paysieve.functions.columns import aliased_columns
from paysieve.sources import files, names


class RowCountError(ValueError):
    """Raised when the number of rows written differs from the expected count."""


def check_row_count(name: str, row_count: int, expected: int | None) -> None:
    """Raise ``RowCountError`` if ``expected`` is set and differs from ``row_count``."""
    if expected not in (None, row_count):
        raise RowCountError(
            f"Expected {expected} rows in {name}, but found {row_count}"
        )


class _Folder(NamedTuple):
    version: int
    partition: str | None
    path: str


class StoredTable:
    """A versioned Parquet table in which every write goes to a new folder.

    A write is committed by adding a manifest under ``_versions`` that lists the table's current data folders. Nothing
    is deleted, so a job can safely stop at any point or read the table it is overwriting. Concurrent writers are not
    supported.

    ``partition_by`` is a date, integer or boolean expression. Partitions can be read and overwritten individually.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_name = (
            partition_by and f"coalesce(CAST({partition_by} AS STRING), 'none')"
        )

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first commit."""
        return int(
            files.find_max_name(self.spark, f"{self.path}/_versions", ".json") or 0
        )

    @property
    def tag(self) -> str | None:
        """The caller-supplied tag identifying the input of the latest commit."""
        return self._entry().get("tag")

    @property
    def rows_written(self) -> int:
        """The number of rows in the latest write."""
        return self._entry().get("rows", 0)

    def read(
        self,
        partitions: Collection[str] | None = None,
        after: int = 0,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the latest or ``as_of`` version, optionally only some partitions or rows written ``after`` a version."""
        manifest = self._entry(as_of)
        if not manifest:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = [
            f"{self.path}/{folder.path}"
            for folder in self._folders(manifest)
            if folder.version > after
            and (partitions is None or folder.partition in partitions)
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def partitions(self, after: int = 0) -> set[str]:
        """Return the partitions written to after the given version."""
        return {
            folder.partition
            for folder in self._folders(self._entry())
            if folder.version > after
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            row[0] for row in df.selectExpr(self.partition_name).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        version: int | None = None,
        tag: str | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the whole table, or overwrite only the given partitions and append to any others.

        If the row count does not match ``expected_rows``, the table is left unchanged.
        """
        retained_folders = []
        if partitions is not None:
            retained_folders = [
                folder
                for folder in self._folders(self._entry())
                if folder.partition not in partitions
            ]
        self._write(df, retained_folders, version, tag, expected_rows)

    def append(
        self, df: DataFrame, *, version: int | None = None, tag: str | None = None
    ) -> None:
        """Append rows. As with ``replace``, this is a no-op if the table has already reached ``version``."""
        self._write(df, self._folders(self._entry()), version, tag)

    def new_folder(self) -> str:
        """Return a unique data folder path for the next write."""
        return f"{self.path}/data/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def replace_with_folder(
        self, folder: str, schema: StructType, row_count: int, tag: str | None = None
    ) -> None:
        """Replace the table with Parquet files that the caller has written in or below a :meth:`new_folder`."""
        version = self.version + 1
        self._commit(
            version,
            schema,
            tag,
            row_count,
            [_Folder(version, None, folder.removeprefix(f"{self.path}/"))],
        )

    def publish(self, name: str) -> None:
        """Register the table under a SQL name that is refreshed on every later commit.

        An unqualified name creates a temporary view. ``database.name`` creates an external Parquet table in the
        catalog, visible to other sessions and tools; this requires a table that is only ever fully overwritten.
        """
        if "." not in name:
            self.read().createOrReplaceTempView(name)
            names.get_tracked_tables(self.spark)[name] = files.qualify_path(
                self.spark, self.path
            )
            return
        manifest = self._entry()
        if len(folders := self._folders(manifest)) != 1:
            raise ValueError(
                f"{self.path} does not lie in a single folder, so it cannot be entered in the catalog"
            )
        location = files.qualify_path(self.spark, f"{self.path}/{folders[0].path}")
        names.register_external_table(
            self.spark, name, location, StructType.fromJson(manifest["schema"])
        )
        files.make_folder(self.spark, f"{self.path}/_names/{name}")

    def _commit(
        self,
        version: int,
        schema: StructType,
        tag: str | None,
        row_count: int,
        folders: list[_Folder],
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "tag": tag,
            "rows": row_count,
            "folders": folders,
        }
        files.create_text(self.spark, self._entry_path(version), json.dumps(manifest))
        table_path = files.qualify_path(self.spark, self.path)
        for name, path in list(names.get_tracked_tables(self.spark).items()):
            if path == table_path:
                self.publish(name)
        for name in files.list_names(self.spark, f"{self.path}/_names"):
            if (names.get_catalog_location(self.spark, name) or "").startswith(
                f"{table_path}/"
            ):
                self.publish(name)

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes. They are safe to delete while no job is running."""
        active_folders = {
            folder.path.split("/")[1] for folder in self._folders(self._entry())
        }
        folder_names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in folder_names
            if name not in active_folders
        ]

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _entry(self, version: int | None = None) -> dict:
        version = version or self.version
        return (
            json.loads(files.read_text(self.spark, self._entry_path(version)))
            if version
            else {}
        )

    @staticmethod
    def _folders(manifest: dict) -> list[_Folder]:
        return [_Folder(*fields) for fields in manifest.get("folders", [])]

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[_Folder],
        version: int | None,
        tag: str | None = None,
        expected_rows: int | None = None,
    ) -> None:
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        row_count, new_folders = self._write_files(df, version)
        check_row_count(self.path, row_count, expected_rows)
        self._commit(version, df.schema, tag, row_count, retained_folders + new_folders)

    def _write_files(self, df: DataFrame, version: int) -> tuple[int, list[_Folder]]:
        output_path = self.new_folder()
        rel_path = output_path.removeprefix(f"{self.path}/")
        observation = Observation()
        metrics = aliased_columns(row_count="count(*)")
        if self.partition_name:
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            rebalanced = df.selectExpr("*", f"{self.partition_name} AS part").hint(
                "rebalance", "part"
            )
            rebalanced.observe(observation, *metrics).write.partitionBy("part").parquet(
                output_path
            )
            folder_names = [
                name
                for name in files.list_names(self.spark, output_path)
                if name.startswith("part=")
            ]
            new_folders = [
                _Folder(version, name.removeprefix("part="), f"{rel_path}/{name}")
                for name in folder_names
            ]
        else:
            df.observe(observation, *metrics).write.parquet(output_path)
            new_folders = [_Folder(version, None, rel_path)]
        return observation.get["row_count"], new_folders


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the stored data."""
    table = StoredTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()


def _find_parquet_path(spark: SparkSession, folder: str, name: str) -> str | None:
    parquet_path = f"{folder}/{name}.parquet"
    if not files.exists(spark, parquet_path):
        return None
    if StoredTable(spark, f"{folder}/{name}").version:
        raise ValueError(
            f"{folder} holds {name} twice: as {name}.parquet and as a stored table"
        )
    return parquet_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data folder: either plain Parquet at ``<name>.parquet`` or the stored table ``<name>``."""
    parquet_path = _find_parquet_path(spark, folder, name)
    return (
        spark.read.parquet(parquet_path)
        if parquet_path
        else StoredTable(spark, f"{folder}/{name}").read()
    )


def publish_table(
    spark: SparkSession, folder: str, name: str, database: str | None = None
) -> str:
    """Register a table from a data folder under a SQL name that reflects later writes, and return that name."""
    sql_name = f"{database}.{name}" if database else name
    path = _find_parquet_path(spark, folder, name)
    if database:
        names.create_database(spark, database, files.qualify_path(spark, folder))
    if not path:
        StoredTable(spark, f"{folder}/{name}").publish(sql_name)
    elif database:
        names.register_external_table(
            spark,
            sql_name,
            files.qualify_path(spark, path),
            spark.read.parquet(path).schema,
        )
    else:
        names.get_tracked_tables(spark).pop(name, None)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`"
        )
    return sql_name
