"""Stored graphs: Parquet folders per table and an append-only commit log.

Every commit row carries a manifest: for each table, the folders that together hold
its rows at that version. A write puts new, uniquely named folders under ``v=<n>`` and
only then appends the commit row, so readers see either the old or the new complete
graph; a write that fails half-way leaves folders that no manifest names, and a retry
writes fresh ones instead of replacing them. A merge can therefore
add a delta folder to a table instead of rewriting it, and ``compact`` folds a table's
folders back into one. A delta holds what one batch says, whether or not older folders say
it too: readers get each edge and person once, and the latest row of each DOI. So a merge
need not look for its rows in the stored tables. Nothing is overwritten in place while
being read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubgraph.operators.graph import Graph, empty_graph, latest_publications
from pubgraph.schemas import GRAPH_TABLES

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("last_batches", T.MapType(T.StringType(), T.LongType())),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)
_COMMIT_ARROW = pa.schema(
    {
        "version": pa.int64(),
        "batch_id": pa.int64(),
        "last_batches": pa.map_(pa.string(), pa.int64()),
        "committed_at": pa.timestamp("us", "UTC"),
        "tables": pa.map_(pa.string(), pa.list_(pa.string())),
    }
)


class GraphStore:
    """A stored graph with a single writer.

    The batches of one source (a stream, a chunked load) are applied in increasing
    ``batch_id`` order. Every commit row carries the last batch of each source, so only
    the latest row is ever read. A commit that replaces the whole graph forgets them: its
    batches may be applied again. Later commits by this object keep that state up to date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loaded = False
        self._version: int | None = None
        self._last_batches: dict[str, int] = {}
        self._manifests: dict[int, dict[str, list[str]]] = {}
        self._pending: dict[int, dict[str, list[str]]] = {}

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _load_log(self) -> None:
        if not self._loaded:
            latest = self.commits().orderBy(F.desc("version")).limit(1).collect()
            if latest:
                row = latest[0]
                self._version = row["version"]
                self._last_batches = dict(row["last_batches"] or {})
                self._manifests[row["version"]] = dict(row["tables"] or {})
            self._loaded = True

    def _manifest_of(self, version: int) -> dict[str, list[str]]:
        if version not in self._manifests:
            rows = self.commits().filter(F.col("version") == F.lit(version)).limit(1).collect()
            self._manifests[version] = dict(rows[0]["tables"] or {}) if rows else {}
        return self._manifests[version]

    def current_version(self) -> int | None:
        self._load_log()
        return self._version

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def has_batch(self, batch_id: int, source: str = "") -> bool:
        """Whether batch ``batch_id`` of ``source`` (or a later one) was already committed."""
        self._load_log()
        return batch_id <= self._last_batches.get(source, batch_id - 1)

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        version = self.current_version() if version is None else version
        return {} if version is None else dict(self._manifest_of(version))

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        paths = [f"{self.root}/{f}" for f in folders]
        if table not in GRAPH_TABLES:
            return self.spark.read.parquet(*paths)
        rows = self.spark.read.schema(GRAPH_TABLES[table]).parquet(*paths)
        if len(paths) == 1:
            return rows
        return latest_publications(rows) if table == "publications" else rows.distinct()

    def read_table(self, table: str, version: int | None = None) -> DataFrame:
        folders = self.manifest(version).get(table)
        if not folders:
            if table in GRAPH_TABLES:
                return self.spark.createDataFrame([], GRAPH_TABLES[table])
            raise KeyError(f"no table {table} in the stored graph")
        return self._read_folders(table, folders)

    def read(self, version: int | None = None) -> Graph:
        if self.current_version() is None and version is None:
            return empty_graph(self.spark)
        return Graph(**{t: self.read_table(t, version) for t in GRAPH_TABLES})

    def stored_rows(self, table: str) -> DataFrame:
        """All rows in the folders of a graph table, also those that several batches repeat."""
        paths = [f"{self.root}/{folder}" for folder in self.manifest().get(table, [])]
        schema = GRAPH_TABLES[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publication_changes(self) -> DataFrame:
        """All stored changes to publications, several rows for a DOI that was merged again."""
        return self.stored_rows("publications")

    def _write_folder(self, version: int, table: str, df: DataFrame, suffix: str) -> str:
        """Write into a new folder of its own; a failed attempt's folder is simply never named."""
        if table in GRAPH_TABLES:
            df = df.select(*[f.name for f in GRAPH_TABLES[table].fields])
        folder = f"v={version}/{table}{suffix}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def write_table(self, version: int, table: str, df: DataFrame) -> DataFrame:
        """Write the whole of one table for uncommitted ``version``; return it read back."""
        folder = self._write_folder(version, table, df, "")
        self._pending.setdefault(version, {})[table] = [folder]
        return self._read_folders(table, [folder])

    def append_table(self, version: int, table: str, delta: DataFrame) -> DataFrame:
        """Add ``delta`` rows to the table as of the current version; return them read back."""
        folder = self._write_folder(version, table, delta, ".delta")
        self._pending.setdefault(version, {})[table] = self.manifest().get(table, []) + [folder]
        return self._read_folders(table, [folder])

    def keep_table(self, version: int, table: str) -> DataFrame:
        """Carry the table unchanged into ``version``."""
        folders = self.manifest().get(table, [])
        self._pending.setdefault(version, {})[table] = folders
        return self.read_table(table)

    def commit(self, version: int, batch_id: int | None = None, source: str = "", replaces: bool = False) -> None:
        """Make ``version`` the one readers see. Call only after all its tables are written."""
        self._load_log()
        tables = self._pending.pop(version, {})
        last = {} if replaces else dict(self._last_batches)
        if batch_id is not None:
            last[source] = max(batch_id, last.get(source, batch_id))
        row = dict(zip(COMMIT_SCHEMA.names, (version, batch_id, last, datetime.now(timezone.utc), tables)))
        # An Arrow table needs no Python task to become rows.
        commit = self.spark.createDataFrame(pa.Table.from_pylist([row], _COMMIT_ARROW), COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        self._version = version if self._version is None else max(self._version, version)
        self._last_batches = last
        self._manifests[version] = tables

    def write(self, graph: Graph, batch_id: int | None = None) -> int:
        """Store all six tables as a new version, then commit it. Returns the version."""
        version = self.next_version()
        for table, df in graph.tables().items():
            self.write_table(version, table, df)
        self.commit(version, batch_id, replaces=True)
        return version

    def compact(self) -> int | None:
        """Rewrite every table held in several folders into one, as a new version."""
        current = self.manifest()
        if all(len(folders) <= 1 for folders in current.values()):
            return self.current_version()
        version = self.next_version()
        for table, folders in current.items():
            if len(folders) > 1:
                self.write_table(version, table, self._read_folders(table, folders))
            else:
                self._pending.setdefault(version, {})[table] = folders
        self.commit(version)
        return version

    def row_counts(self, version: int | None = None) -> DataFrame:
        """(table_name, row_count) of every stored graph table."""
        graph = self.read(version)
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in graph.tables().items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
