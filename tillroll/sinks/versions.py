"""Tables whose earlier versions stay readable, and which several loads may change at once.

A load first writes its rows into a folder of its own, divided by a partition value such as the
month.  Its commit then adds one small file to the table's log, which says for the new version
which partitions of which folders belong to it.  Readers follow the log, so they see a
finished version or the one before, never part of a load.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sinks.tables import parallel_write, rebalanced, table_exists_at

_LOG = "version int, schema string, pieces array<struct<load:string,part:string>>"
_NO_PART = "__none__"


class ConflictError(RuntimeError):
    """Another load has changed the same partitions since this one started."""


@dataclass(frozen=True)
class Load:
    """Rows that are written, but in no version yet."""
    base: int
    name: str
    parts: frozenset[str]
    schema: str
    replaces: frozenset[str] = field(default_factory=frozenset)


class VersionedTable:
    """A table under ``path``, partitioned by the text value ``part`` of its rows.

    The ``keep`` newest versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column, keep: int = 3):
        self.spark, self.path, self.part, self.keep = spark, path.rstrip("/"), part, keep
        self._made: set[str] = set()

    def versions(self) -> dict[int, tuple[str, set[tuple[str, str]]]]:
        """Schema and (load, partition) pairs of every readable version."""
        if not table_exists_at(self.spark, f"{self.path}/log", "json"):
            return {}
        log = self.spark.read.schema(_LOG).json(f"{self.path}/log").orderBy(F.desc("version")).limit(self.keep).collect()
        return {r.version: (r.schema, {(p.load, p.part) for p in r.pieces}) for r in log}

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it stood after ``version``; the newest one by default."""
        found = self.versions()
        if (version := max(found, default=None) if version is None else version) not in found:
            raise ValueError(f"{self.path} has no version {version}; readable: {sorted(found)}")
        schema, pieces = found[version]
        columns = StructType.fromJson(json.loads(schema))
        by_load: dict[str, list[str]] = {}
        for load, part in pieces:
            by_load.setdefault(load, []).append(part)
        if not by_load:
            return self.spark.createDataFrame([], columns)
        belongs = F.lit(False)
        for load, parts in sorted(by_load.items()):
            belongs |= (F.col("_load") == load) & F.col("_part").isin(sorted(parts))
        return (self.spark.read.schema(StructType([*columns.fields]).add("_load", "string").add("_part", "string"))
                .option("basePath", f"{self.path}/data").parquet(*[f"{self.path}/data/_load={load}" for load in sorted(by_load)])
                .where(belongs).select(*columns.names))

    def stage(self, rows: DataFrame, replace: bool = False) -> Load:
        """Write the rows of a load.  With ``replace`` they take the place of all rows in their partitions.

        The load starts from the version that is the newest now.
        """
        base = max(self.versions(), default=0)
        name = uuid.uuid4().hex
        folder = f"{self.path}/data/_load={name}"
        shaped = rows.withColumn("_part", F.coalesce(self.part.cast("string"), F.lit(_NO_PART)))
        self._made.add(folder)
        with parallel_write(self.spark, ["_part"]):
            rebalanced(shaped, ["_part"]).write.partitionBy("_part").parquet(folder)
        parts = frozenset()
        if table_exists_at(self.spark, folder):
            # as text: a month such as 2024-02 isn't a date
            written = self.spark.read.schema(StructType([*rows.schema.fields]).add("_part", "string")).parquet(folder)
            parts = frozenset(r[0] for r in written.select("_part").distinct().collect())
        return Load(base, name, parts, rows.schema.json(), parts if replace else frozenset())

    def commit(self, load: Load) -> int:
        """Make a load the next version and return its number.

        If other loads were committed since this one started, it extends the newest of them.  It is refused
        if it replaces partitions that they changed.
        """
        while True:
            found = self.versions()
            newest = max(found, default=0)
            schema, pieces = found.get(newest, (load.schema, set()))
            if [(f["name"], f["type"]) for f in json.loads(schema)["fields"]] != [(f["name"], f["type"]) for f in json.loads(load.schema)["fields"]]:
                raise ValueError("the load's columns differ from the table's")
            if load.replaces and newest != load.base:
                if load.base and load.base not in found:
                    raise ConflictError(f"version {load.base}, which the load started from, is outdated")
                started = found[load.base][1] if load.base else set()
                if changed := {part for _, part in pieces ^ started} & load.replaces:
                    raise ConflictError(f"partitions changed since version {load.base}: {sorted(changed)}")
            kept = {p for p in pieces if p[1] not in load.replaces} | {(load.name, part) for part in load.parts}
            entry = {"version": newest + 1, "schema": schema, "pieces": [{"load": a, "part": b} for a, b in sorted(kept)]}
            if self._log(newest + 1, json.dumps(entry)):
                self._remove_outdated()
                return newest + 1

    def append(self, rows: DataFrame) -> int:
        """Add rows as a new version."""
        return self.commit(self.stage(rows))

    def replace(self, rows: DataFrame) -> int:
        """Replace the partitions that ``rows`` has as a new version."""
        return self.commit(self.stage(rows, replace=True))

    def _log(self, version: int, entry: str) -> bool:
        """Write a log entry under its final name; False if another load was first.

        A rename that doesn't overwrite decides, which shared file systems do in one step.
        """
        jvm = self.spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop.fs
        draft, final = (hadoop.Path(f"{self.path}/log/{name}") for name in (f"_{uuid.uuid4().hex}", f"{version:010d}.json"))
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        files = draft.getFileSystem(conf)
        out = files.create(draft, False)
        out.write(bytearray(entry.encode()))
        out.close()
        never_overwrite = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(files.getUri(), conf).rename(draft, final, never_overwrite)
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                return False
            raise
        return True

    def outdated_folders(self) -> list[str]:
        """Folders of committed loads that no readable version uses."""
        if not table_exists_at(self.spark, f"{self.path}/log", "json"):
            return []
        used = {load for _, pieces in self.versions().values() for load, _ in pieces}
        every = self.spark.read.schema(_LOG).json(f"{self.path}/log").select(F.explode("pieces.load").alias("load")).distinct().collect()
        return sorted(f"{self.path}/data/_load={r.load}" for r in every if r.load not in used)

    def _remove_outdated(self) -> None:
        """Delete outdated folders that this object wrote; those of earlier runs are left to :meth:`outdated_folders`' caller."""
        hadoop, conf = self.spark.sparkContext._jvm.org.apache.hadoop.fs, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self._made.intersection(self.outdated_folders()):
            path = hadoop.Path(folder)
            path.getFileSystem(conf).delete(path, True)
            self._made.discard(folder)
