"""Where jobs keep their stored steps and derived tables."""

from __future__ import annotations

import warnings

import pytest
from helpers import shared_working_folder

from subsight.llm.links import connected_components
from subsight.sources.warehouse import Warehouse


def test_stored_steps_need_no_warehouse(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    with shared_working_folder(spark, str(tmp_path)), warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert not list(tmp_path.iterdir())


def test_tables_are_kept_in_a_shared_working_folder(spark, tmp_path):
    with shared_working_folder(spark, str(tmp_path)):
        with pytest.warns(UserWarning, match="all executors must share"):
            warehouse = Warehouse.for_source(spark, "/some/tables")
        warehouse.replace(spark.range(3), "numbers")
        assert sorted(r[0] for r in warehouse.read(spark, "numbers").collect()) == [0, 1, 2]
    assert list(tmp_path.glob("spark-warehouse/subsight_*/numbers"))
