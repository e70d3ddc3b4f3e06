"""Make this package importable in the Python workers of a cluster."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import risklake


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once for each Spark application.

    Operators that run Python in tasks import their own modules there.  Executors need not have the
    package installed.
    """
    context = spark.sparkContext
    name = f"risklake-{context.applicationId}.zip"
    if name in context._python_includes:
        return
    root = os.path.dirname(os.path.abspath(risklake.__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="risklake-source-"), name.removesuffix(".zip"))
    context.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(root), os.path.basename(root)))
