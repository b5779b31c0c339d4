"""Session helpers: a configured SparkSession, the checkpoint folder and the warehouse root."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tillroll.warehouse.dir"


def build_session(app_name: str = "tillroll", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time,
    and its skew handling splits oversized join partitions.  The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables.

    ``spark.tillroll.warehouse.dir`` wins; otherwise a ``tillroll`` folder under
    ``spark.sql.warehouse.dir``, which a cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillroll"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is used as
    is.  Only when none is set does the library set one, under the warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used inside iterative jobs (boosting rounds, merges that overwrite their own
    input) so that a lost executor recomputes from the checkpoint, not from scratch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows per partition of :func:`packed` tables.
ROWS_PER_PARTITION = 50_000


def packed(df, *keys: str):
    """``df`` cached in few partitions, sized for one task each and sorted by ``keys``.

    For training sets: tree models run several jobs over them for every tree.
    """
    computed = df.persist()
    partitions = max(1, -(-computed.count() // ROWS_PER_PARTITION))
    few = computed.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    few.count()
    computed.unpersist()
    return few


def unique_suffix() -> str:
    """A short random token for run-scoped folder names."""
    return uuid.uuid4().hex[:12]


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path with its scheme and host, as Hadoop objects."""
    plain = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = plain.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(plain)


def data_tag(spark: SparkSession, path: str) -> str:
    """A folder-safe tag of an input folder: its name and a digest of its full path, so equal names do not collide."""
    full = hadoop_path(spark, path)[1].toString().rstrip("/")
    base = os.path.basename(full) or "data"
    return "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base) + "-" + hashlib.md5(full.encode()).hexdigest()[:12]


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local-mode Python workers, once per application.

    Pandas functions (``mapInPandas``, ``applyInPandas``) are pickled by
    reference to their module, so Python workers must be able to import
    ``tillroll``.  In local mode the workers run on this machine but may start
    in another folder, so the package is zipped and added with ``addPyFile``.
    On a cluster the package is installed on the executors or passed to
    ``spark-submit --py-files``; nothing is written here then.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    app = sc.applicationId
    with _SHIP_LOCK:
        if app in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="tillroll-py-"), "tillroll.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        arc = os.path.join("tillroll", os.path.relpath(full, package_dir))
                        zf.write(full, arc)
        sc.addPyFile(archive)
        _SHIPPED.add(app)
