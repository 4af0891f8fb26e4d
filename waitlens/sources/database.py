"""A lasting set of named tables that change together.

``<root>/tables/<id>/<name>/`` holds the rows of one table of one publication,
``<root>/published/v=<id>/`` a small list of the publication's tables.  The list
is written last, and Spark marks it complete in one step.  Readers take the
newest complete list and everything from it, so they see all tables of one
publication, also while the next is being written or after it has failed.

Whoever knows the location can open the tables by name; neither a catalog
service nor the session that wrote them is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .store import committed_versions, new_id

_LISTED = "name string, path string, columns string, release string"


class ReportingDatabase:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, tuple[str, str, str]] | None = None

    def draft(self) -> Draft:
        """A new publication, which nobody sees before it is published."""
        return Draft(self)

    def tables(self) -> dict[str, tuple[str, str, str]]:
        """Path, columns and release of each table, as of the first call; empty if nothing is published."""
        if self._tables is None:
            versions = committed_versions(self.spark, f"{self.root}/published")
            listed = self.spark.read.schema(_LISTED).json(f"{self.root}/published/v={versions[-1]}").collect() if versions else []
            # Paths are relative, so that the whole database can be moved or mounted elsewhere.
            self._tables = {r["name"]: (f"{self.root}/{r['path']}", r["columns"], r["release"]) for r in listed}
        return self._tables

    def names(self) -> list[str]:
        return sorted(self.tables())

    def release(self) -> str | None:
        """The release that the tables show."""
        return next((release for _, _, release in self.tables().values()), None)

    def read(self, name: str) -> DataFrame:
        path, columns, _ = self.tables()[name]
        return self.spark.read.schema(columns).parquet(path)

    def open(self) -> list[str]:
        """Make all tables available to SQL in this session, under their names."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
        return self.names()

    def refresh(self) -> None:
        """Look for a newer publication the next time the tables are used."""
        self._tables = None


class Draft:
    """Tables written for a publication that is not complete yet."""

    def __init__(self, database: ReportingDatabase):
        self.database = database
        self.version = new_id()
        self.written: dict[str, tuple[str, str]] = {}

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return its rows as stored."""
        path, columns = f"tables/{self.version}/{name}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        rows.write.parquet(f"{self.database.root}/{path}")
        self.written[name] = path, columns
        return rows.sparkSession.read.schema(columns).parquet(f"{self.database.root}/{path}")

    def publish(self, release: str) -> str:
        """Show these tables, and only these, to all who open the database from now on."""
        listed = [(name, path, columns, release) for name, (path, columns) in self.written.items()]
        version = new_id()
        self.database.spark.createDataFrame(listed, _LISTED).coalesce(1).write.json(f"{self.database.root}/published/v={version}")
        self.database.refresh()
        return version
