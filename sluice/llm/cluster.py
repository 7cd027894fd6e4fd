"""Running this package's Python code on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import sluice
from sluice.session import use_utc

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once per application.

    Python workers then import it as a module, so what a task loads (a tokenizer, a hash table)
    serves the later tasks of the same worker.
    """
    use_utc(spark)
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(sluice.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="sluice-"), "sluice_package.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("sluice", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(path)
    _shipped.add(app)
