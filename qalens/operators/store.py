"""Writing report tables: versioned replaces, dated snapshots, CSV and JDBC.

Overwriting a Parquet path while reading it fails and can leave it empty, so
a replaced table is written to a fresh version folder first and committed
afterwards by an atomically renamed marker; readers take the newest
committed version. One writer per table is assumed; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from qalens.functions.text import strip_four_byte

COMMITTED = "_committed"


class EmptyBatchError(RuntimeError):
    """A guarded replace received no rows; the stored table was left as it was."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def rename(fs, source, target) -> None:
    """Rename a file; a refusal, which the file system only returns, is an error."""
    if not fs.rename(source, target):
        raise OSError(f"{source} could not be renamed to {target}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared work folder.

    For small intermediate results that several branches of a plan reuse;
    a lost executor re-reads the checkpoint instead of recomputing the chain.
    """
    from qalens.session import work_dir

    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A Parquet table replaced by writing a new version folder, then committing it.

    A version ``v`` is current once its marker ``_committed/v<v>`` exists;
    the marker is written to a temporary name and renamed, so the switch is
    atomic. Version numbers are never reused and nothing is deleted: a
    version folder without a marker (a failed write) is simply skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        fs, _, jvm = _fs(self.spark, self.path)
        target = jvm.org.apache.hadoop.fs.Path(folder)
        if not fs.exists(target):
            return []
        out = []
        for status in fs.listStatus(target):
            name = status.getPath().getName()
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                out.append(int(name[len(prefix):]))
        return out

    def committed_versions(self) -> list[int]:
        return sorted(self._numbers(f"{self.path}/{COMMITTED}", "v"))

    def current_version(self) -> int | None:
        committed = self.committed_versions()
        return committed[-1] if committed else None

    def next_version(self) -> int:
        used = self._numbers(self.path, "v") + self._numbers(f"{self.path}/{COMMITTED}", "v")
        return max(used) + 1 if used else 0

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def read_or_empty(self, schema) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, require_rows: bool = False, version: int | None = None) -> int:
        """Write ``df`` as a new version and commit it; return the version.

        With ``require_rows`` an empty ``df`` raises :class:`EmptyBatchError`
        before anything is written.
        """
        if require_rows and df.isEmpty():
            raise EmptyBatchError(f"no rows for {self.path}; stored table kept")
        version = self.next_version() if version is None else version
        df.write.mode("errorifexists").parquet(self.version_path(version))
        self._commit(version)
        return version

    def _commit(self, version: int) -> None:
        fs, _, jvm = _fs(self.spark, self.path)
        Path = jvm.org.apache.hadoop.fs.Path
        folder = Path(f"{self.path}/{COMMITTED}")
        fs.mkdirs(folder)
        tmp = Path(f"{self.path}/{COMMITTED}/.v{version}.tmp")
        out = fs.create(tmp, False)
        out.close()
        rename(fs, tmp, Path(f"{self.path}/{COMMITTED}/v{version}"))


def replace_table(spark: SparkSession, df: DataFrame, path: str, require_rows: bool = False) -> int:
    """Full refresh of a report table (guarded against empty batches on request)."""
    return VersionedTable(spark, path).write(df, require_rows=require_rows)


def append_snapshot(df: DataFrame, path: str, date: str | None = None, date_col: str = "snapshot_date") -> None:
    """Append dated rows; writing a date again replaces its rows.

    Dynamic partition overwrite only touches the dates present in ``df``.
    With ``date``, the day that the snapshot stands for, an empty ``df``
    leaves no rows of that day either.
    """
    if date is not None and df.isEmpty():
        empty = df.drop(date_col).limit(0).coalesce(1)
        empty.write.mode("overwrite").parquet(f"{path}/{date_col}={date}")
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str, by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a report as CSV with a header, one folder per value of ``by``.

    Quotes are escaped by doubling them. An empty report still gets a
    header-only file. ``path`` must be new unless ``mode`` says otherwise.
    """
    empty = df.isEmpty()
    out = df.coalesce(1) if empty else df
    writer = out.write.mode(mode).option("header", True).option("escape", '"')
    if by and not empty:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def sql_safe(df: DataFrame) -> DataFrame:
    """NaN becomes NULL and four-byte characters are stripped from strings."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(field.dataType, StringType):
            c = strip_four_byte(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Load a report into a SQL database after :func:`sql_safe`."""
    sql_safe(df).write.jdbc(url, table, mode=mode, properties=properties or {})
