"""Session helpers: building a session for local runs and finding shared storage.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
from pathlib import Path
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "examlake") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for a local session that lacks it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for checkpoints and tables"
            )
        configured = tempfile.mkdtemp(prefix="examlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """Folder under the shared checkpoint location where jobs may place their own tables."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/examlake"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never reused, so never cleared)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_database_name(prefix: str = "exam") -> str:
    """A catalog database name unique to one run, so runs never see each other's tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_path(folder: str, table: str) -> str:
    """Path of one stored input table in a folder of Parquet tables."""
    return os.path.join(folder, f"{table}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{table}.parquet"


_SHIPPED: set[str] = set()


def ensure_library_on_workers(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (for Pandas UDFs), once per application.

    On a cluster the package is installed on every node or passed with
    ``--py-files``; nothing is done there. A local session whose workers start
    elsewhere gets a zip of the package, written under the shared folder.
    """
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        # Spark Connect sessions ship Python code with their own artifact mechanism.
        return
    if app in _SHIPPED or not _is_local(spark):
        return
    _SHIPPED.add(app)
    import importlib.util
    import shutil

    here = Path(__file__).resolve().parent
    if importlib.util.find_spec("examlake") is not None and _workers_see(here):
        return
    target = fresh_location(spark, "pylib")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        return
    os.makedirs(local, exist_ok=True)
    archive = shutil.make_archive(os.path.join(local, "examlake"), "zip", here.parent, "examlake")
    sc.addPyFile(archive)


def _workers_see(package_dir: Path) -> bool:
    """True when the package sits on the path every worker starts with (PYTHONPATH or cwd)."""
    parent = str(package_dir.parent)
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    return any(os.path.abspath(p) == parent for p in paths) or os.path.abspath(os.getcwd()) == parent
