"""Snapshots: a run's tables published together, so readers see one whole state.

Layout under a store folder::

    <store>/snapshots/<seq>-<run_id>/<table>.parquet
    <store>/snapshots/<seq>.json      (run id, folder, counts, extra facts)

A table may be written whole or as its new and changed rows only. The marker then lists the parts that
make it up: the input table that the store started from or a whole copy, and the snapshots that added
rows since. So a run writes as much as it changes, and an input table must stay while a store refers to it.

A snapshot counts only once its marker exists; the marker is written after every table. There is one
marker for each number, and creating it fails if another run has it already. So of two runs that started
from the same state one publishes, and the other gets ``StaleTables`` and can repeat on the new state.

An input folder is never overwritten. Publishing the same ``run_id`` again returns the existing snapshot
instead of writing a second one. Folders are reached through the Hadoop FileSystem API, so the store can
live on any file system whose renames are atomic and refuse an existing file.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.sources import schemas
from merchflow.sources.tables import conform

UPDATED_TABLES = {"order_entry"}  # a changed row replaces the earlier one with its id; other tables only grow
_MARKER = re.compile(r"^(\d{8})\.json$")


class StaleTables(RuntimeError):
    """Another run has published since this one read its tables."""


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # Listing ------------------------------------------------------------------------------

    def _snapshot_dir(self) -> str:
        return f"{self.root}/snapshots"

    def _listed(self) -> list:
        base = self._Path(self._snapshot_dir())
        return list(self._fs.listStatus(base)) if self._fs.exists(base) else []

    def complete_snapshots(self) -> list[dict]:
        """Complete snapshots, oldest first, with the facts recorded in their markers."""
        names = sorted(status.getPath().getName() for status in self._listed())
        markers = [self._read_marker(name) for name in names if _MARKER.match(name)]
        return [m | {"path": f"{self._snapshot_dir()}/{m['folder']}"} for m in markers]

    def version(self) -> int:
        """The number of the newest complete snapshot; 0 in a new store."""
        found = [int(m.group(1)) for status in self._listed() if (m := _MARKER.match(status.getPath().getName()))]
        return max(found, default=0)

    def latest(self) -> str | None:
        """Path of the newest complete snapshot; incomplete ones are ignored."""
        done = self.complete_snapshots()
        return done[-1]["path"] if done else None

    def find(self, run_id: str) -> str | None:
        return next((s["path"] for s in self.complete_snapshots() if s["run_id"] == run_id), None)

    def unreferenced(self) -> list[str]:
        """Snapshot folders without a marker, left by runs that stopped. They can go while no run is writing."""
        needed = {s["folder"] for s in self.complete_snapshots()}
        folders = [status.getPath() for status in self._listed() if status.isDirectory()]
        return [path.toString() for path in folders if path.getName() not in needed]

    def _read_marker(self, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{self._snapshot_dir()}/{name}"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def _marker_of(self, path: str) -> dict:
        return self._read_marker(f"{path.rsplit('/', 1)[-1][:8]}.json") | {"path": path}

    def _claim(self, sequence: int, marker: dict) -> bool:
        """Create the marker of ``sequence`` in one step; False if another run has."""
        text = json.dumps(marker, sort_keys=True).encode("utf-8")
        draft = self._Path(f"{self._snapshot_dir()}/_{uuid.uuid4().hex}")
        final = self._Path(f"{self._snapshot_dir()}/{sequence:08d}.json")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(text))
        finally:
            stream.close()
        if self._fs.getScheme() != "file":
            won = not self._fs.exists(final) and self._fs.rename(draft, final)
        else:  # a local rename would replace the file, a link never does
            java = self.spark._jvm.java
            old, new = (java.io.File(p.toUri().getPath()).toPath() for p in (draft, final))
            try:
                java.nio.file.Files.createLink(new, old)
                won = True
            except Py4JJavaError as error:
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                won = False
        self._fs.delete(draft, False)
        return won

    # Reading and writing -----------------------------------------------------------------

    def read(self, path: str, name: str) -> DataFrame:
        """The whole table as of the snapshot at ``path``."""
        parts = self.parts(self._marker_of(path), name)
        files = [f"{self._snapshot_dir()}/{s}/{name}.parquet" for s in parts["snapshots"]]
        first, *later = [parts["input"], *files] if parts["input"] else files
        df = self.spark.read.parquet(first)
        schema = schemas.ALL_SCHEMAS.get(name)
        if schema is None:
            return df
        df = conform(df, name, schema)
        if not later:
            return df
        if name not in UPDATED_TABLES:
            return df.unionByName(conform(self.spark.read.parquet(*later), name, schema))
        changed = self.read_numbered(later)
        newest = changed.groupBy(F.col("id").alias("_id")).agg(F.max("_sequence").alias("_newest"))
        same_id = F.col("id").eqNullSafe(F.col("_id"))
        changed = changed.join(newest, same_id & (F.col("_sequence") == F.col("_newest"))).select(*df.columns)
        return df.join(newest, same_id, "left_anti").unionByName(changed)

    def read_numbered(self, paths: list[str]) -> DataFrame:
        """Tables of several snapshots in one scan, each row with its snapshot's number as ``_sequence``."""
        number = F.regexp_extract("_metadata.file_path", r".*/snapshots/(\d{8})-", 1).cast("int")
        return self.spark.read.parquet(*paths).select("*", number.alias("_sequence"))

    def parts(self, snapshot: dict, name: str) -> dict:
        """Where the rows of a table in ``snapshot`` lie: ``input`` (a path or None), then ``snapshots``."""
        whole = {"input": None, "snapshots": [snapshot["path"].rsplit("/", 1)[-1]]}
        return snapshot.get("parts", {}).get(name, whole)

    def _qualified(self, path: str | None) -> str | None:
        if path is None:
            return None
        p = self._Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).makeQualified(p).toString()

    def publish(
        self,
        tables: dict[str, DataFrame],
        run_id: str,
        facts: dict | None = None,
        changes: dict[str, tuple[dict, DataFrame]] | None = None,
        version: int | None = None,
    ) -> str:
        """Write ``tables`` as a new snapshot, then its marker; return the snapshot path.

        ``version`` is the number of the snapshot that the tables derive from, by default the newest one.
        If there is a newer one by the end, this run's files are removed and ``StaleTables`` is raised.

        ``changes`` holds, for tables not written whole, the parts so far and the new or changed rows.
        The marker's row counts are those of the rows written.
        """
        existing = self.find(run_id)
        if existing is not None:
            return existing
        seq = (self.version() if version is None else version) + 1
        folder = f"{seq:08d}-{run_id}-{uuid.uuid4().hex[:8]}"
        path = f"{self._snapshot_dir()}/{folder}"
        parts = {}
        for name, (so_far, rows) in (changes or {}).items():
            tables = tables | {name: conform(rows, name, schemas.ALL_SCHEMAS[name])}
            parts[name] = {"input": self._qualified(so_far["input"]), "snapshots": [*so_far["snapshots"], folder]}

        def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
            name, df = item
            df.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
            return name, self.spark.read.parquet(f"{path}/{name}.parquet").count()

        # The tables are independent jobs; submitting them together lets small ones share the
        # cluster instead of queueing. Any failure raises before the marker is written.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            counts = dict(pool.map(write, tables.items()))
        marker = {"run_id": run_id, "folder": folder, "sequence": seq, "row_counts": counts, "parts": parts, **(facts or {})}
        if not self._claim(seq, marker):
            self._fs.delete(self._Path(path), True)
            raise StaleTables(f"{run_id}: another run has published snapshot {seq}")
        return path

    def read_all(self, name: str) -> DataFrame | None:
        """The rows of table ``name`` in all complete snapshots that wrote it, in one scan; None if none did."""
        paths = [f"{s['path']}/{name}.parquet" for s in self.complete_snapshots() if name in s["row_counts"]]
        return self.read_numbered(paths) if paths else None


def table_counts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Row counts read back from the written files of a snapshot."""
    parts = [
        spark.read.parquet(f"{path}/{name}.parquet").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
