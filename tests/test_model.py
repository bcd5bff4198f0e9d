"""Training, early stopping, importance, reload and scoring on a planted signal.

The rows are invented: the label depends on ``signal`` (and a category), the other
columns are noise, and some values are missing or unseen at scoring time.
"""

from __future__ import annotations

import numpy as np
import pytest
from riskloom.ml.reload import own_environment
from riskloom.sources import fs

PARAMS = {
    "learning_rate": 0.3,
    "max_depth": 3,
    "feature_fraction": 0.8,
    "row_fraction": 0.8,
    "max_rounds": 24,
    "patience": 4,
    "max_bins": 32,
    "min_rows_per_leaf": 5,
    "seed": 42,
}


def test_a_new_process_knows_where_spark_is_installed():
    found = own_environment({"SPARK_HOME": "/opt/spark", "PYSPARK_GATEWAY_PORT": "1", "PYTHONPATH": "/lib"})
    assert found["SPARK_HOME"] == "/opt/spark" and "PYSPARK_GATEWAY_PORT" not in found
    assert found["PYTHONPATH"].endswith(":/lib")
