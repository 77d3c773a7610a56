"""Make this package importable in the tasks of a session."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

MARK = "ratewise.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application.

    Operators with Python functions need it there; on a cluster where it is installed on every
    machine the call does no harm.
    """
    sc = spark.sparkContext
    if spark.conf.get(MARK, None) == sc.applicationId:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="ratewise-")) / "ratewise-modules.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(archive))
    spark.conf.set(MARK, sc.applicationId)
