"""Where jobs put their outputs, checkpoints and intermediate tables.

Every job that writes takes its paths as arguments. The ready-made plans in
``quarry.plans`` need somewhere to put them, and use a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a lost
executor or a restarted driver still finds the data. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break on
    a cluster, so the caller must set it (tests set it to a scratch folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (AttributeError, NotImplementedError):
            root = None  # a Spark Connect session exposes no SparkContext
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/quarry/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Cuts the lineage: later steps read the files, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables.

    With ``spread``, a table that arrives in fewer partitions than the cluster
    has cores is dealt out round-robin first (see ``spread_rows``).
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal a small input over all cores before CPU-heavy per-row work.

    A small table stored as one file with one row group is read by a single
    task, which would then run all regex deletion or JSON decoding alone. When
    the scan yields fewer partitions than ``min_partitions`` (default: the
    cluster's default parallelism) the rows are repartitioned round-robin.
    Large inputs already have many more partitions and pass unchanged, so the
    extra exchange only ever moves small data.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        return df  # a Spark Connect session exposes no partitions; leave the plan as it is
    return df.repartition(want) if have < want else df
