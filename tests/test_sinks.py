import os
import zipfile

import pytest
from tests.fixtures import  norm


def test_logical_names_round_trip(spark):
    from normcraft.operators.schema import to_export_names, to_logical_names

    df = spark.createDataFrame([("A1", "EQ1", 1.0, "x")], "task_id string, rsrc_id string, target_qty double, other string")
    logical = to_logical_names(df)
    assert logical.columns == ["Activity ID", "Resource ID", "Budgeted Units", "other"]
    assert to_export_names(logical).columns == df.columns
