"""A keyed table kept as numbered generations, for exactly-once micro-batch sinks.

Each micro-batch writes generation ``batch_id + 1`` into its own folder and
then creates an empty marker file ``_committed-<n>``.  Readers take the
highest committed generation, so a batch that fails half-way is invisible.
A replayed batch whose marker already exists is skipped: together with the
stream checkpoint this gives exactly-once effect across stops and restarts.
A table object removes generations that it wrote itself once ``keep`` newer
ones are committed; generations left by earlier runs are never touched and
are left to table maintenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class GenerationTable:
    """A Parquet table under ``root`` whose current version is the highest committed generation."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = max(1, keep)
        self._written: list[int] = []
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, gen: int):
        return self._path(f"{self.root}/_committed-{gen:010d}")

    def committed(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("_committed-"):
                out.append(int(name.split("-", 1)[1]))
        return sorted(out)

    def is_committed(self, gen: int) -> bool:
        return self._fs.exists(self._marker(gen))

    def gen_path(self, gen: int) -> str:
        return f"{self.root}/gen-{gen:010d}"

    def read(self) -> DataFrame | None:
        gens = self.committed()
        return self.spark.read.parquet(self.gen_path(gens[-1])) if gens else None

    def mark(self, gen: int) -> None:
        """Mark generation ``gen`` committed once everything in its folder is written.

        Generations written earlier by this object beyond the newest ``keep``
        are then removed, marker first, so no reader picks a half-removed one.
        """
        self._fs.create(self._marker(gen), True).close()
        if gen not in self._written:
            self._written.append(gen)
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            if old == max(self.committed()):
                continue
            self._fs.delete(self._marker(old), False)
            self._fs.delete(self._path(self.gen_path(old)), True)

    def commit(self, df: DataFrame, gen: int) -> None:
        """Write ``df`` as generation ``gen`` and mark it committed."""
        df.write.mode("overwrite").parquet(self.gen_path(gen))
        self.mark(gen)

    def upsert(self, rows: DataFrame, keys: list[str], gen: int) -> None:
        """Generation ``gen`` = the current rows whose keys are not in ``rows``, plus ``rows``."""
        cur = self.read()
        new = rows if cur is None else (
            cur.join(rows.select(*keys), keys, "left_anti").unionByName(rows))
        self.commit(new, gen)
