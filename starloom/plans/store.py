"""Where a warehouse keeps its tables, and the log that says which ones count.

Every run writes its tables into a new folder and then adds one line to the log.
Only logged runs exist for readers, so a failed or killed run changes nothing.
Each logged run names the run it was built on; the warehouse is the newest run
and the chain below it.

The fact and the dimensions are bucketed by their natural key, each into as many
buckets as its own size asks for.  A table that outgrows its buckets is written
with twice as many by its next run: rows of old bucket ``b`` of ``n`` belong to
``b`` or ``b + n`` of ``2n``, so each old bucket feeds two new ones and no row
moves between tasks.  The aggregate is append-only: a run stores the rows it adds,
and the table is what all runs of the chain added.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.session import made_below, note_made, path_exists, remove_made
from starloom.sources.layers import bucketed_table_name, read_bucketed, write_bucketed
from starloom.specs import RETAIL, Star

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("export_ts", T.TimestampNTZType()),
        T.StructField("folder", T.StringType()),
        T.StructField("base", T.LongType()),
        T.StructField("stored", T.MapType(T.StringType(), T.LongType())),
        T.StructField("staged_in", T.MapType(T.StringType(), T.LongType())),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("removed", T.BooleanType()),
        T.StructField("rewritten", T.MapType(T.StringType(), T.StringType())),
    ]
)

BUCKET_KEY = "source_id"
#: Rows that one bucket of a large table holds at most.
ROWS_PER_BUCKET = 1_000_000
#: Smaller tables get a bucket for every so many rows, up to `SMALL_BUCKETS`.
SMALL_ROWS, SMALL_BUCKETS = 10_000, 8


def bucket_count(rows: int, per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of ``rows`` rows."""
    return max(1, min(SMALL_BUCKETS, rows // SMALL_ROWS), -(-rows // per_bucket))


def grown(buckets: int, rows: int, per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The bucket count after doubling it until ``rows`` rows fit."""
    while buckets * per_bucket < rows:
        buckets *= 2
    return buckets


class LazyTables(dict):
    """Tables that are opened on first use."""

    def __init__(self, openers: dict[str, Callable[[], DataFrame]]):
        super().__init__()
        self._openers = openers

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._openers[name]()
        return self[name]

    def __contains__(self, name) -> bool:
        return name in self._openers

    def __iter__(self):
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)

    def keys(self):
        return self._openers.keys()

    def items(self):
        return [(n, self[n]) for n in self._openers]

    def values(self):
        return [self[n] for n in self._openers]


@dataclass
class Run:
    """One run: what it loaded, what it was built on, and its tables.

    ``stored`` and ``staged_in`` give the bucket counts of its tables and of its
    staged exports.  ``parts`` names the parts of a stream that it loaded.  A run whose
    tables were cleaned up is ``removed``; the rows it appended to the aggregate stay.
    ``rewritten`` names the folders of tables that were written again after the run.
    """

    seq: int
    export_ts: dt.datetime
    folder: str
    base: int
    stored: dict[str, int] = field(default_factory=dict)
    staged_in: dict[str, int] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    removed: bool = False
    rewritten: dict[str, str] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    staged: dict[str, DataFrame] = field(default_factory=dict)
    appended: DataFrame | None = None


class WarehouseStore:
    """The tables of a star's warehouse below one root folder."""

    def __init__(self, spark: SparkSession, root: str, star: Star = RETAIL, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.star = star
        self.schemas = star.tables()
        self.aggregate = star.fact.aggregate_table if star.fact else None
        self.rows_per_bucket = rows_per_bucket

    def new_run_folder(self, seq: int) -> str:
        return note_made(f"{self.root}/runs/{seq:05d}-{uuid.uuid4().hex[:8]}")

    def write(self, df: DataFrame, folder: str, name: str, buckets: int) -> DataFrame:
        """Write one table into a run folder and return it read back."""
        write_bucketed(df, f"{folder}/{name}", BUCKET_KEY, buckets)
        return self.read(folder, name, buckets)

    def read(self, folder: str, name: str, buckets: int, below: str | None = None) -> DataFrame:
        return read_bucketed(self.spark, f"{folder}/{below or name}", self.schemas[name], BUCKET_KEY, buckets)

    def rewrite(self, run: Run, name: str, df: DataFrame) -> None:
        """Replace one table of the newest run by ``df`` and remove its old copy.

        The other tables stay as they are.  The run is logged again under the next
        number; until then readers see the old table.
        """
        below = f"{name}-{uuid.uuid4().hex[:8]}"
        write_bucketed(df, f"{run.folder}/{below}", BUCKET_KEY, run.stored[name])
        self.log([replace(run, seq=run.seq + 1, rewritten=run.rewritten | {name: below})])
        self._remove_table(f"{run.folder}/{run.rewritten.get(name, name)}")

    def old_copies(self, name: str) -> list[str]:
        """Stored copies of a dimension or its exports that the newest run doesn't use."""
        runs = self.recorded_runs()[-1:]
        used = {f"{r.folder}/{below}" for r in runs for below in (r.rewritten.get(name, name), f"stg_{name}")}
        stored = {f"{r.folder}/{below}" for r in self.logged().values() for below in (name, r.rewritten.get(name, name), f"stg_{name}")}
        return sorted(path for path in stored - used if path_exists(self.spark, path))

    def _remove_table(self, path: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {bucketed_table_name(path)}")
        remove_made(self.spark, path)

    def append(self, df: DataFrame, folder: str) -> None:
        """Write the rows that a run adds to the aggregate."""
        df.write.mode("errorifexists").parquet(f"{folder}/{self.aggregate}")

    def appended_by(self, folders: Sequence[str]) -> DataFrame:
        """The aggregate's rows that the runs with these folders added."""
        schema = self.schemas[self.aggregate]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{f}/{self.aggregate}" for f in folders])

    def log(self, runs: Sequence[Run]) -> None:
        """Add runs to the log together; only now do they become the warehouse.

        They are one line each of one file, so a kill leaves all or none of
        them.  Each attempt has a folder of its own, so one cut short, which
        holds no rows, is in nobody's way.
        """
        rows = [(r.seq, r.export_ts, r.folder, r.base, r.stored, r.staged_in, r.parts, r.removed, r.rewritten) for r in runs]
        (
            self.spark.createDataFrame(rows, LOG_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/manifest/{runs[-1].seq:05d}-{uuid.uuid4().hex[:8]}")
        )

    def logged(self) -> dict[int, Run]:
        """Every logged run by its number, those that later ones replaced included."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/manifest/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        out: dict[int, Run] = {}
        for r in sorted(rows, key=lambda r: (r.seq, r.removed)):
            out[r.seq] = Run(r.seq, r.export_ts, r.folder, r.base, r.stored, r.staged_in, list(r.parts), r.removed, r.rewritten or {})
        return out

    def recorded_runs(self) -> list[Run]:
        """The runs that led to the newest state, in the order they build on each other.

        Their tables are opened only when a caller uses them.
        """
        by_seq = self.logged()
        runs: list[Run] = []
        seq = max(by_seq, default=0)
        while seq:
            runs.append(by_seq[seq])
            seq = by_seq[seq].base
        runs.reverse()
        for n, run in enumerate(runs):
            self.open(run, runs[:n])
        return runs

    def open(self, run: Run, before: Sequence[Run]) -> None:
        """Give a run its tables; ``before`` are the runs it was built on."""
        tables, staged = {}, {}
        if not run.removed:
            for name, buckets in run.stored.items():
                tables[name] = lambda n=name, b=buckets: self.read(run.folder, n, b, run.rewritten.get(n))
            for name, buckets in run.staged_in.items():
                schema = self.star.spec(name).snapshot_schema
                staged[name] = lambda n=name, s=schema, b=buckets: read_bucketed(self.spark, f"{run.folder}/stg_{n}", s, "id", b)
            if self.aggregate:
                folders = [r.folder for r in [*before, run]]
                tables[self.aggregate] = lambda: self.appended_by(folders)
        run.tables, run.staged = LazyTables(tables), LazyTables(staged)
        if self.aggregate:
            run.appended = self.appended_by([run.folder])

    def discard(self, folder: str, keep_appended: bool = False, rewritten: Sequence[str] = ()) -> bool:
        """Remove what a run stored and its catalog tables; False if another process made it."""
        if folder not in made_below(self.root):
            return False
        names = [*self.schemas, *[f"stg_{spec.name}" for spec in self.star.entities()], *rewritten]
        for name in names:
            if name != self.aggregate:
                self.spark.sql(f"DROP TABLE IF EXISTS {bucketed_table_name(f'{folder}/{name}')}")
                if keep_appended:
                    remove_made(self.spark, f"{folder}/{name}")
        return keep_appended or remove_made(self.spark, folder)

    def discard_unlogged(self) -> None:
        """Remove the remains of this process's runs that never got into the log."""
        logged = {r.folder for r in self.logged().values()}
        for folder in made_below(f"{self.root}/runs"):
            if folder not in logged:
                self.discard(folder)

    def clean_up(self) -> list[int]:
        """Free the storage of all runs but the newest, and return their numbers.

        What they appended to the aggregate stays, as the newest state needs it.
        Runs that later ones replaced and remains of failed ones go as a whole.
        Only folders that this process made are removed, so the work of others is
        safe.  The log is written first: a kill in between leaves files that nobody
        reads, never a run without files.
        """
        logged, chain = self.logged(), self.recorded_runs()
        mine = set(made_below(f"{self.root}/runs")) - {r.folder for r in chain[-1:]}
        superseded = [r for r in logged.values() if r.folder in mine and not r.removed]
        for run in superseded:
            run.removed = True
        if superseded:
            self.log(superseded)
        appended = {r.folder for r in chain if self.aggregate}
        for folder in mine:
            rewritten = [below for r in logged.values() if r.folder == folder for below in r.rewritten.values()]
            self.discard(folder, folder in appended, rewritten)
        return sorted(r.seq for r in superseded)
