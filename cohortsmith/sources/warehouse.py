"""Map logical table names to catalog tables, files, JDBC tables or DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.errors import InvalidJobError
from cohortsmith.scope import DateWindow
from cohortsmith.sources.schemas import TABLE_SCHEMAS, check_schema


class TableBinding(Protocol):
    """The data source for a logical table."""

    def load(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session catalog."""

    name: str

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class Files:
    """A file or folder in any format that Spark reads."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(self.path)


@dataclass(frozen=True)
class RemoteTable:
    """A SQL warehouse table, read in parallel over JDBC.

    `split_window` sets the partition bounds but does not filter: rows outside it go to the first
    and last partitions. Spark pushes a job's date and client filters and its column projection
    down to the warehouse. `options` holds Spark's JDBC options, including credentials, and is
    excluded from the repr.
    """

    url: str = field(repr=False)
    table: str
    split_column: str
    split_window: DateWindow
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        options = {
            "url": self.url,
            "dbtable": self.table,
            "partitionColumn": self.split_column,
            "lowerBound": self.split_window.start.isoformat(),
            "upperBound": (self.split_window.end + timedelta(days=1)).isoformat(),
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            **self.options,
        }
        return spark.read.format("jdbc").options(**options).load()


class Warehouse:
    """A registry of input tables, accessed by name as in `tables["metric_facts"]`.

    Each table is loaded on first access and validated if the library declares a schema for it.
    """

    def __init__(
        self, spark: SparkSession, bindings: Mapping[str, TableBinding | DataFrame]
    ):
        self.spark = spark
        self._bindings = dict(bindings)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Bind every declared table to `<folder>/<name>.parquet`."""
        return cls(
            spark, {name: Files(f"{folder}/{name}.parquet") for name in TABLE_SCHEMAS}
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Warehouse:
        """Bind every declared table to the catalog table `<database>.<name>`."""
        return cls(
            spark, {name: CatalogTable(f"{database}.{name}") for name in TABLE_SCHEMAS}
        )

    @property
    def names(self) -> list[str]:
        return sorted(self._bindings)

    def bind(self, **bindings: TableBinding | DataFrame) -> Warehouse:
        """Return a copy with the given bindings added or replaced."""
        warehouse = Warehouse(self.spark, {**self._bindings, **bindings})
        warehouse._opened = {
            name: df for name, df in dict(self._opened).items() if name not in bindings
        }
        return warehouse

    def check(self, names: Iterable[str]) -> list[DataFrame]:
        """Load the named tables now to fail fast on a missing table or an invalid schema."""
        return [self[name] for name in names]

    def binding(self, name: str) -> TableBinding | DataFrame:
        if name not in self._bindings:
            raise InvalidJobError(
                f"no table is bound to {name!r}; bound names: {self.names}"
            )
        return self._bindings[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            binding = self.binding(name)
            df = binding if isinstance(binding, DataFrame) else binding.load(self.spark)
            self._opened[name] = check_schema(df, name) if name in TABLE_SCHEMAS else df
        return self._opened[name]
