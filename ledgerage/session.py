"""Session settings the jobs rely on, and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are designed for: adaptive execution re-plans joins by
# their measured size and splits skewed partitions (one partner may hold a
# large share of all lines, one entry may hold millions of lines).  Repeated
# lines are removed by grouping right after a join on the join's own key, so
# splitting a skewed join partition would cost one extra shuffle; it is
# forced anyway, since only partitions measured as skewed are split.  The
# session time zone is pinned so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs checkpoint there and writers without an explicit target
    put their tables under it.  On a cluster it must be set by whoever starts
    the session; only a local-mode session without one gets a fresh folder.
    """
    sc = spark.sparkContext
    sc_dir = sc._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get().rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerage/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared one and read it back.

    The copy outlives lost executors, cuts the lineage, and gives later plans
    the true size of the data instead of an estimate that grows with each
    step of an iteration.  Column names may repeat or hold any characters.
    """
    path = run_folder(df.sparkSession, job)
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    plain.write.parquet(path)
    return df.sparkSession.read.schema(plain.schema).parquet(path).toDF(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """One round of an iterative job, materialised in the shared folder."""
    return materialize(df, "rounds")
