"""A stored table with one row per key, brought up to date by merges.

A merge writes only the rows that it adds or replaces, into a folder of their own
above the older ones; of a key's rows the newest counts. To find what it replaces
it reads the stored keys and the few columns that decide, so its work follows the
changes and not the width of the table. Once many such folders lie upon each
other, a merge writes the table whole again.

Rows can be dealt to parts by a hash of their key. A merge then reads and changes
only the parts that hold its keys, which pays off where they are few.

What makes up a version is told by a commit record: for each part the folders that
hold it, the columns, the rows, the greatest load stamp and what the merge did. The
record is written last, as one file, so a merge that fails leaves the version
before it in force, and readers of an older version keep their files. One writer at
a time.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders of changes that may lie upon a part before the table is written whole again.
MOST_CHANGES = 100

COMMIT_SCHEMA = """version bigint, batch bigint, columns string, folders array<array<string>>, table_rows bigint,
    cursor_before timestamp_ntz, cursor_after timestamp_ntz, inserted bigint, replaced bigint, outdated bigint"""


@dataclass
class Commit:
    """One version of the table; ``folders`` holds for each part the place of its rows (None without any), then those of later changes."""

    version: int
    batch: int | None
    columns: str
    folders: list[list[str | None]]
    table_rows: int
    cursor_before: dt.datetime | None
    cursor_after: dt.datetime | None
    inserted: int
    replaced: int
    outdated: int

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.columns))


class KeyedTable:
    """The table under ``root``; ``stamp`` is its load stamp column, None if it has none."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id", stamp: str | None = "data_loaded_at"):
        self.spark, self.root, self.key = spark, root, key
        self._stamp = F.col(stamp) if stamp else F.lit(None).cast("timestamp_ntz")
        self._commits = os.path.join(root, "commits")

    def log(self) -> DataFrame:
        """The commit records, one row per version."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Without Python rows, which would start a worker for each core.
            return self.spark.range(0).select(F.from_json(F.lit("{}"), COMMIT_SCHEMA).alias("_c")).select("_c.*")

    def latest(self, batch: int | None = None) -> Commit | None:
        """The newest version as stored, or the newest that ``batch`` made; None where there is none."""
        log = self.log() if batch is None else self.log().where(F.col("batch") == batch)
        found = log.orderBy(F.desc("version")).limit(1).collect()
        return Commit(**found[0].asDict()) if found else None

    def read(self, commit: Commit | None = None, since: dt.datetime | None = None) -> DataFrame:
        """The rows of a version (default: the newest); columns that old files lack are NULL.

        ``since`` leaves only rows stamped at or after it, tested while files are
        read. It is for tables where no merge lowers the stamp of a key.
        """
        commit = commit or self.latest()
        return self._newest(commit.folders, commit.schema, since=since)

    def _files(self, folders: set[str | None], schema: T.StructType) -> DataFrame:
        paths = sorted(os.path.join(self.root, x) for x in folders if x is not None)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _newest(self, folders: list[list[str | None]], schema: T.StructType, keys: DataFrame | None = None,
                since: dt.datetime | None = None) -> DataFrame:
        """The newest row of each key in the given parts, or only of ``keys``, or only of those stamped at or after ``since``."""
        def chosen(rows: DataFrame) -> DataFrame:
            return rows if since is None else rows.where(self._stamp >= F.lit(since).cast("timestamp_ntz"))

        rows = chosen(self._files({x[0] for x in folders}, schema))
        later = {x for part in folders for x in part[1:]}
        if not later:
            return rows if keys is None else rows.join(keys, self.key, "left_semi")
        changes = chosen(self._files(later, T.StructType([*schema, T.StructField("_version", T.LongType())])))
        if keys is not None:
            # Few rows are left of either, so one comparison finds the newest among both.
            changes, rows = rows.withColumn("_version", F.lit(-1).cast("long")).unionByName(changes).join(keys, self.key, "left_semi"), None
        place = F.row_number().over(Window.partitionBy(self.key).orderBy(F.desc("_version")))
        newest = changes.withColumn("_place", place).where("_place = 1").drop("_place", "_version")
        return newest if rows is None else rows.join(changes.select(self.key), self.key, "left_anti").unionByName(newest)

    def _part(self, parts: int) -> str:
        return f"pmod(hash({self.key}), {parts})"

    def _new_folder(self) -> str:
        return os.path.join("data", uuid.uuid4().hex)

    def _store(self, rows: DataFrame, parts: int) -> tuple[list[list[str | None]], int, dt.datetime | None]:
        """Write a whole table: (folders, rows, greatest stamp)."""
        folder = self._new_folder()
        path = os.path.join(self.root, folder)
        if parts == 1:
            rows.write.parquet(path)
        else:
            # Dealt by the same hash as the parts, each task writes one part.
            rows.repartition(parts, self.key).selectExpr("*", f"{self._part(parts)} AS _part").write.partitionBy("_part").parquet(path)
        # With a single part only the stamps need to be read again.
        part = F.expr(self._part(parts)) if parts > 1 else F.lit(0)
        found = self.spark.read.schema(rows.schema).parquet(path).groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.max(self._stamp).alias("mark")).collect()
        folders: list[list[str | None]] = [[None] for _ in range(parts)]
        for row in found:
            folders[row.part] = [folder if parts == 1 else os.path.join(folder, f"_part={row.part}")]
        return folders, sum(r.n for r in found), max((r.mark for r in found if r.mark is not None), default=None)

    def _commit(self, commit: Commit) -> Commit:
        # Written from text, so that a record needs no Python worker, whose start takes longer than the write.
        record = F.from_json(F.lit(json.dumps(vars(commit), default=dt.datetime.isoformat)), COMMIT_SCHEMA)
        self.spark.range(1, numPartitions=1).select(record.alias("_c")).select("_c.*").write.mode("append").parquet(self._commits)
        return commit

    def create(self, rows: DataFrame, parts: int | None = None, batch: int | None = None) -> Commit:
        """Store ``rows`` as a new version that replaces all earlier ones, in as many parts as before (at first: one)."""
        before = self.latest()
        folders, total, mark = self._store(rows, parts or (len(before.folders) if before else 1))
        return self._commit(Commit(
            before.version + 1 if before else 0, batch, rows.schema.json(), folders, total,
            before.cursor_after if before else None, mark, total, 0, 0))

    def skip(self, batch: int, newest: Commit | None = None) -> Commit:
        """Record a batch that changes nothing; ``newest`` as for a merge."""
        now = newest or self.latest()
        return self._commit(replace(now, version=now.version + 1, batch=batch, cursor_before=now.cursor_after, inserted=0, replaced=0, outdated=0))

    def merge(self, changes: DataFrame, batch: int | None = None, replaces: str = "true", columns: list[str] | None = None,
              base: Commit | None = None, newest: Commit | None = None) -> Commit:
        """Merge stored ``changes``, one row per key, and commit the new version.

        A change is added where its key is new. It replaces the stored row where
        the SQL condition ``replaces`` holds, which names stored values by their
        columns and new ones as fields of ``_new``, and sets only ``columns``
        (default: all that it has). New columns are appended to the table.
        ``changes`` is read several times, so it should be a stored table. They
        are merged into the newest version or, as newest, into the older ``base``.
        A writer that has just made the newest version gives it as ``newest``,
        so that it is not looked up among all commit records.
        """
        newest = newest or self.latest()
        now = base or newest
        parts, key, version = len(now.folders), self.key, newest.version + 1
        touched = {0} if parts == 1 else {r.part for r in changes.selectExpr(f"{self._part(parts)} AS part").distinct().collect()}
        given = set(changes.columns)
        sets = given if columns is None else given & set(columns)
        schema = T.StructType([*now.schema, *[f for f in changes.schema if f.name not in now.schema.names]])
        # Only what ``replaces`` names and what the changes leave as it is gets read of the stored rows.
        stored = self._newest([now.folders[i] for i in touched], schema, changes.select(key)).withColumn("_stored", F.lit(True))

        def value(name: str) -> str:
            if name == key or name not in given:
                return f"`{name}`"
            new = f"_new.`{name}`"
            return f"{new} AS `{name}`" if name in sets else f"CASE WHEN _stored THEN `{name}` ELSE {new} END AS `{name}`"

        seen = Observation()
        rows = (
            changes.selectExpr(f"`{key}`", "struct(*) AS _new").join(stored, key, "left")
            .selectExpr("*", f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {replaces} THEN 'replaced' ELSE 'outdated' END AS _outcome")
            .selectExpr(*[value(x) for x in schema.names], f"{version}L AS _version", "_outcome")
            .observe(seen, F.max(F.when(F.col("_outcome") != "outdated", self._stamp)).alias("mark"),
                     *[F.count_if(F.col("_outcome") == x).alias(x) for x in ("inserted", "replaced", "outdated")])
            .where("_outcome != 'outdated'").drop("_outcome")
        )
        folder = self._new_folder()
        rows.write.parquet(os.path.join(self.root, folder))
        found, folders = seen.get, now.folders
        if found["inserted"] + found["replaced"]:
            folders = [[*x, folder] if i in touched else x for i, x in enumerate(folders)]
        if max(map(len, folders)) > MOST_CHANGES:
            folders, _, _ = self._store(self._newest(folders, schema), parts)
        marks = [x for x in (now.cursor_after, found["mark"]) if x is not None]
        return self._commit(Commit(
            version, batch, schema.json(), folders, now.table_rows + found["inserted"], now.cursor_after, max(marks, default=None),
            found["inserted"], found["replaced"], found["outdated"]))
