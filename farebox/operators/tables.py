"""Stored trip tables that are loaded, reloaded and resumed one batch at a time.

A :class:`BatchTable` is a Parquet dataset partitioned by batch and by load, plus a small commit
log (one row per committed batch load)::

    {path}/data/source_file=<batch>/load=<load id>/part-*.parquet
    {path}/_log/part-*.parquet      (source_file, load, num_rows, committed_at, number, made_from)

Every load of a batch writes a new ``load=<id>`` directory and, only once Spark has committed
that write, appends its log row. Loads are numbered in the log, so no clock decides which one is the
newest. Readers take, per batch, the newest logged load, by a filter on the partition columns, so Spark
reads no other directory. Hence:

* a reader never sees a partly written batch, since an unlogged load is invisible;
* reloading a batch replaces exactly that batch, leaving the others untouched;
* what a reload changed can be told, since the replaced load stays readable by name;
* a load stopped anywhere is completed by running it again: batches already logged are
  skipped when resuming, and anything half-written stays unreferenced.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from farebox.specs import BATCH

LOAD = "load"

LOG_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.StringType()),
        T.StructField(LOAD, T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("made_from", T.StringType()),
    ]
)


class BatchTable:
    """A batch-partitioned Parquet table with a commit log (see the module notes)."""

    def __init__(self, spark: SparkSession, path: str, columns: list[tuple[str, str]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def _read(self, schema, path: str, **options) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).options(**options).parquet(path)
        except AnalysisException:
            return None

    def log(self) -> DataFrame:
        """Every committed batch load so far."""
        found = self._read(LOG_SCHEMA, self.log_path)
        return found if found is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def committed(self, back: int = 0) -> DataFrame:
        """The current load of each batch: the newest committed one. ``back=1`` gives the one it replaced."""
        newest_first = F.sort_array(F.collect_list(F.struct("number", LOAD, "num_rows", "made_from")), asc=False)
        loads = self.log().groupBy(BATCH).agg(F.get(newest_first, F.lit(back)).alias("c")).where("c IS NOT NULL")
        return loads.select(BATCH, "c.load", "c.num_rows", "c.made_from")

    def committed_batches(self) -> set[str]:
        """Names of committed batches (one per batch, so bounded by the number of exports)."""
        return {r[0] for r in self.committed().select(BATCH).collect()}

    def read(self, loads: dict[str, str] | None = None) -> DataFrame:
        """The stored columns of each batch's current load, or of the given load of each given batch."""
        schema = ", ".join(f"`{c}` {t}" for c, t in self.columns) + f", `{BATCH}` string, `{LOAD}` string"
        data = self._read(schema, self.data_path, basePath=self.data_path)
        if data is None:
            return self.spark.createDataFrame([], schema).drop(LOAD)
        if loads is None:
            loads = dict(self.committed().select(BATCH, LOAD).collect())  # one per batch
        return data.where(F.concat_ws("/", BATCH, LOAD).isin([f"{b}/{load}" for b, load in loads.items()])).drop(LOAD)

    def register(self, name: str) -> DataFrame:
        """Enter the table in Spark's catalog as ``name``, a view that always shows the current loads.

        The view looks the current loads up in the log whenever it is queried, so it needs no refresh after a
        reload. Only a table that had no rows yet has to be entered again once it has some.
        """
        columns = ", ".join(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in [*self.columns, (BATCH, "string")])
        if self.log().where("num_rows > 0").isEmpty():
            nothing = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in [*self.columns, (BATCH, "string")])
            query = f"SELECT {nothing} WHERE false"
        else:
            query = f"""SELECT {columns} FROM parquet.`{self.data_path}` AS stored LEFT SEMI JOIN (
                SELECT {BATCH} AS batch, max_by({LOAD}, number) AS newest FROM parquet.`{self.log_path}`
                GROUP BY {BATCH} HAVING max_by(num_rows, number) > 0
            ) ON {BATCH} = batch AND {LOAD} = newest"""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
        return self.spark.table(name)

    def write_batches(
        self, rows: DataFrame, batches: list[str] | None = None, made_from: dict[str, str] | None = None
    ) -> list[str]:
        """Write ``rows`` (batch column plus the stored columns) as a new load of their batches.

        ``batches`` names every batch this load covers, so a batch whose rows were all cleaned
        away is still committed, with 0 rows. Returns the batches committed. The data write is
        one Spark job; the log rows are appended only after that job has committed. ``made_from`` notes, for
        each batch, what the rows were derived from, such as a load of another table.
        """
        load_id = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        stored = [F.col(c).cast(t).alias(c) for c, t in self.columns]
        (
            rows.select(*stored, F.col(BATCH), F.lit(load_id).alias(LOAD))
            .hint("rebalance", BATCH)  # few files for each batch, several for a large one
            .write.mode("append")
            .partitionBy(BATCH, LOAD)
            .parquet(self.data_path)
        )
        written = (
            self.spark.read.schema(f"`{BATCH}` string, `{LOAD}` string")
            .option("basePath", self.data_path)
            .parquet(self.data_path)
            .where(F.col(LOAD) == load_id)
            .groupBy(BATCH)
            .agg(F.count(F.lit(1)).alias("num_rows"))
        )
        counts = dict.fromkeys(batches or [], 0) | dict(written.collect())  # one row per batch of this load
        if counts:
            last = self.log().agg(F.max("number"), F.max("committed_at")).first()
            number, now = (last[0] or 0) + 1, max(int(time.time() * 1000), last[1] or 0)  # the clock may have been set back
            sources = made_from or {}
            entries = [(batch, load_id, n, now, number, sources.get(batch)) for batch, n in sorted(counts.items())]
            self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return sorted(counts)

    def stats(self) -> DataFrame:
        """Rows per current batch."""
        return self.committed().select(BATCH, "num_rows")
