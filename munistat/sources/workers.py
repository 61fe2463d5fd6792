"""Makes this package importable in the Python workers of a Spark application.

Python data sources and pandas UDFs are pickled by reference to their module,
so every executor's Python worker must be able to import ``munistat``. When the
package is installed on the cluster nothing is needed; otherwise the package's
own source files are zipped once per Spark application into the driver's
``SparkFiles`` folder (which Spark removes when the application ends) and
shipped with ``SparkContext.addPyFile``, which distributes it to every executor.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Adds a zip of the ``munistat`` sources to the application once."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    root = _package_root()
    staging = os.path.join(SparkFiles.getRootDirectory(), f"munistat-pyfiles-{uuid.uuid4().hex}")
    os.makedirs(staging)
    target = os.path.join(staging, "munistat.zip")
    parent = os.path.dirname(root)
    with zipfile.ZipFile(target, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _shipped.add(app)
