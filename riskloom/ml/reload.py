"""Scores rows with a saved model in a process of its own.

Nothing but the model's folder reaches the new process, which shows that the folder alone is
enough. Run as a module it is that process."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import SparkSession

CARRIED = ("spark.hadoop.", "spark.sql.", "spark.executor.", "spark.driver.host", "spark.kubernetes.", "spark.yarn.")


def own_environment(environment: dict[str, str]) -> dict[str, str]:
    """What a new Spark process takes over: all but the link to this process's JVM. Where Spark
    is installed (``SPARK_HOME``) and how it is set up must go with it, or it cannot start."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    kept = {k: v for k, v in environment.items() if not k.startswith("PYSPARK_GATEWAY")}
    return kept | {"PYTHONPATH": os.pathsep.join([root, *filter(None, [environment.get("PYTHONPATH")])])}


def score_in_new_process(spark: SparkSession, bundle_dir: str, rows_dir: str, output_dir: str, keep: list[str]) -> None:
    """Starts a Spark application that loads the model of ``bundle_dir``, scores the rows
    stored in ``rows_dir`` and writes ``keep`` and the probability to ``output_dir``.

    It runs on the cluster of this session, or on two local cores if this session is local."""
    settings = {k: v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(CARRIED)}
    settings["spark.master"] = "local[2]" if spark.sparkContext.master.startswith("local") else spark.sparkContext.master
    settings["spark.ui.enabled"] = "false"
    command = [sys.executable, "-m", "riskloom.ml.reload", json.dumps(settings), bundle_dir, rows_dir, output_dir, *keep]
    subprocess.run(command, check=True, env=own_environment(dict(os.environ)))
