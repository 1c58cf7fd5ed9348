"""A versioned comments table on plain parquet, partitioned by publish month.

Each commit is a small JSON manifest naming, for every publish month, the
version folders that hold its current files. A merge rewrites only the
months whose stored rows it changes into a new version folder and commits a
manifest that points those months at it. New rows of other months lie in the
same folder and are added to their months, whose files stay; `compact` joins
the files of months that have collected many. Nothing is overwritten or deleted, so a
failed or interrupted run never changes what readers see, and a job that
reads the current version while writing the next one never reads files that
are being replaced.

Manifests are numbered and created with create-if-absent, and a merge commits
right after the version it read or not at all, so no writer loses another's rows. Paths go through Hadoop's FileSystem API, so the
store works on HDFS and object stores as well as local disks. A manifest may
instead name one unpartitioned folder (`path`), which is how small result
tables are kept, or a `base` of existing files that holds every partition not yet replaced.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from murmur.functions.text import utc_wall
from murmur.schemas import COMMENTS

_COMMITS = "_commits"
_MARKER_DIGITS = 12
MONTH = "publish_period"
# Partition granularities: publish month (default) or publish day, in UTC.
PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


class StaleVersion(RuntimeError):
    """Another writer committed since the version that a merge was made from; run the merge again."""


def publish_period(granularity: str, c: str = "published_at") -> Column:
    """Partition value of a row at the given granularity ('month' or 'day'), in UTC."""
    return F.date_format(utc_wall(c), PERIOD_FORMATS[granularity])


class TableStore:
    """Versioned parquet table rooted at `root`, partitioned by publish month
    or day (`granularity`). Day partitions keep the rewrite of a busy stream's
    micro-batch to the current day, at the cost of more files."""

    def __init__(self, spark: SparkSession, root: str, schema=COMMENTS,
                 granularity: str = "month"):
        if granularity not in PERIOD_FORMATS:
            raise ValueError(f"granularity must be one of {sorted(PERIOD_FORMATS)}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.granularity = granularity
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # Manifests.

    def _markers(self) -> list[int]:
        path = self._Path(f"{self.root}/{_COMMITS}")
        if not self._fs.exists(path):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(path)
                      if s.getPath().getName().isdigit())

    def _marker_path(self, n: int):
        return self._Path(f"{self.root}/{_COMMITS}/{n:0{_MARKER_DIGITS}d}")

    def _manifest(self, n: int) -> dict:
        stream = self._fs.open(self._marker_path(n))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return json.loads("\n".join(lines))
        finally:
            stream.close()

    def _commit(self, manifest: dict, after: int | None = None) -> int:
        newest = self.version()
        newest = -1 if newest is None else newest
        if after is not None and after != newest:
            raise StaleVersion(f"{self.root}: version {newest} is newer than {after}")
        v = newest + 1
        stream = self._fs.create(self._marker_path(v), False)
        try:
            stream.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            stream.close()
        return v

    def version(self) -> int | None:
        """Number of the current version, None for an empty store."""
        markers = self._markers()
        return markers[-1] if markers else None

    def manifest(self) -> dict | None:
        v = self.version()
        return None if v is None else self._manifest(v)

    def last_tag(self) -> str | None:
        """Tag of the current version's commit (e.g. the stream batch that wrote it)."""
        m = self.manifest()
        return None if m is None else m.get("tag")

    def current_path(self) -> str | None:
        """The folder of an unpartitioned current version."""
        m = self.manifest()
        return None if m is None else m.get("path")

    # Reading.

    def read(self, periods: list[str] | None = None) -> DataFrame:
        """The current version (an empty table if nothing was committed), or only some partitions of it."""
        m = self.manifest()
        if m is None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        if "path" in m:
            rows = reader.parquet(m["path"])
            return rows if periods is None else rows.where(self.period().isin(periods))
        parts = m["parts"] if periods is None else {p: m["parts"].get(p, []) for p in periods}
        frames = []
        if "base" in m:
            held = ~F.coalesce(self.period().isin(m["replaced"]), F.lit(False))
            frames.append(reader.parquet(m["base"]).where(held if periods is None else held & self.period().isin(periods)))
        # Folders of partitions are read as they are: the partition value follows from the rows.
        paths = [f"{root}/{MONTH}={period}" for period, roots in sorted(parts.items()) for root in roots]
        if paths:
            frames.append(reader.parquet(*paths))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def period(self, c: str = "published_at") -> Column:
        """This store's partition value of a row."""
        return publish_period(self.granularity, c)

    def months(self) -> list[str]:
        m = self.manifest()
        return sorted(m["parts"]) if m and "parts" in m else []

    # Writing.

    def commit_path(self, data_path: str, tag: str | None = None) -> int:
        """Make existing unpartitioned parquet at `data_path` the next version."""
        return self._commit({"path": data_path, **({"tag": tag} if tag else {})})

    def write(self, df: DataFrame, tag: str | None = None) -> int:
        """Write `df` whole as a new unpartitioned version."""
        data_path = f"{self.root}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(data_path)
        return self.commit_path(data_path, tag)

    def _written_months(self, root: str) -> list[str]:
        path = self._Path(root)
        if not self._fs.exists(path):
            return []
        prefix = f"{MONTH}="
        return sorted(s.getPath().getName()[len(prefix):] for s in self._fs.listStatus(path)
                      if s.getPath().getName().startswith(prefix))

    def write_months(self, df: DataFrame, months: list[str], tag: str | None = None,
                     after: int | None = None) -> int:
        """Replace the listed partitions (publish months or days) with the rows
        of `df`, which must hold every current row of those partitions, and commit.
        Partitions not listed keep their files; rows of `df` that fall into them are added.

        `after` is the version that `df` was made from (-1: an empty store); if it is no longer the
        newest, StaleVersion is raised and nothing changes."""
        root = f"{self.root}/v-{uuid.uuid4().hex}"
        # No shuffle: each task writes one file per month it holds, so a hot
        # month is written by many tasks in parallel.
        (df.withColumn(MONTH, self.period()).sortWithinPartitions(MONTH)
         .write.mode("errorifexists").partitionBy(MONTH).parquet(root))
        m = self.manifest() or {}
        parts = dict(m.get("parts", {}))
        for month in months:
            parts.pop(month, None)
        for month in self._written_months(root):
            parts[month] = [*parts.get(month, []), root]
        base = {"base": m["base"], "replaced": sorted({*m["replaced"], *months})} if "base" in m else {}
        return self._commit({"parts": parts, **base, **({"tag": tag} if tag else {})}, after)

    def start_from(self, path: str) -> int:
        """Start the store from the parquet files at `path`, which are read in place and must stay
        as they are."""
        return self._commit({"parts": {}, "base": path, "replaced": []}, -1)

    def import_table(self, df: DataFrame, tag: str | None = None) -> int:
        """Start (or restart) the store from a whole table, partitioned by month."""
        root = f"{self.root}/v-{uuid.uuid4().hex}"
        # Range partitioning keeps each task to one or two months (few files)
        # while spreading a hot month over many tasks.
        (df.withColumn(MONTH, self.period()).repartitionByRange(MONTH, "comment_id")
         .write.mode("errorifexists").partitionBy(MONTH).parquet(root))
        parts = {month: [root] for month in self._written_months(root)}
        return self._commit({"parts": parts, **({"tag": tag} if tag else {})})

    def compact(self, most: int = 8) -> int | None:
        """Rewrite the partitions whose rows lie in more than `most` folders; the committed version, if any."""
        version, m = self.version(), self.manifest() or {}
        many = sorted(month for month, roots in m.get("parts", {}).items() if len(roots) > most)
        if not many:
            return None
        return self.write_months(self.read(many), many, after=version)
