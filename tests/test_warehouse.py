"""Loading the warehouse. The database is an embedded one; users and passwords are made up for the tests."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from keepline.learning.learners import BoostedTrees
from keepline.plans.medallion import run_bronze_to_gold
from keepline.plans.modelling.production import train_and_publish_predictions
from keepline.runtime import create_local_dataframe
from keepline.sources import warehouse as warehouses
from keepline.sources.tables import RowCountError
from keepline.sources.warehouse import LakeWarehouse, open_warehouse
from tests.support import assert_same_rows

SCHEMA = "name string, amount double"


@pytest.fixture
def doubling(monkeypatch):
    """Make the next ``loads`` JDBC writes insert their rows twice, as a task does that is lost after its commit."""
    state = SimpleNamespace(loads=0)
    write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        write(writer, url, table, mode, properties)
        if state.loads:
            state.loads -= 1
            write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    return state


@pytest.mark.parametrize("in_lake", [False, True])
def test_a_load_replaces_the_one_before(spark, workspace, in_lake):
    warehouse = (
        LakeWarehouse(spark, workspace.path("warehouse"))
        if in_lake
        else workspace.warehouse
    )
    warehouse.replace("facts", create_local_dataframe(spark, [("old", 1.0)], SCHEMA))
    rows = [("", float("nan")), (None, -2.0), (" é " * 20_000, 0.5), ("z", 7.0)]
    assert warehouse.replace("facts", create_local_dataframe(spark, rows, SCHEMA)) == 4
    assert dict(warehouse.read("facts", "amount", (0.5, 0.5, 3.0)).collect()) == dict(
        rows
    ) | {"": None}


def test_a_reload_keeps_the_column_types(spark, workspace):
    warehouse = workspace.warehouse
    rows = create_local_dataframe(spark, [("a", 1.0)], SCHEMA)
    rows.write.option("createTableColumnTypes", "amount DECIMAL(9,2)").jdbc(
        warehouse.url, "facts"
    )
    warehouse.replace("facts", rows)
    assert dict(warehouse.read("facts").dtypes)["amount"] == "decimal(9,2)"


def test_doubled_rows_are_noticed_and_the_load_is_redone(spark, workspace, doubling):
    rows = create_local_dataframe(spark, [("a", 1.0)], SCHEMA)
    doubling.loads = 1
    workspace.warehouse.replace("facts", rows)
    assert workspace.warehouse.read("facts").collect() == [("a", 1.0)]
    doubling.loads = 99
    with pytest.raises(RowCountError):
        workspace.warehouse.replace(
            "facts", create_local_dataframe(spark, [("b", 2.0)], SCHEMA)
        )
    assert workspace.warehouse.read("facts").collect() == [("a", 1.0)]


def test_a_swap_that_fails_halfway_leaves_the_earlier_load(spark, workspace):
    warehouse = workspace.warehouse
    rows = create_local_dataframe(spark, [("a", 1.0)], SCHEMA)
    rows.write.option("createTableColumnTypes", "amount DECIMAL(3,1)").jdbc(
        warehouse.url, "facts"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        warehouse.replace(
            "facts", create_local_dataframe(spark, [("b", 2.0), ("c", 1e9)], SCHEMA)
        )
    assert warehouse.read("facts").collect() == [("a", 1)]
    warehouse.replace("facts", create_local_dataframe(spark, [("d", 3.0)], SCHEMA))
    assert warehouse.read("facts").collect() == [("d", 3)]


def test_connection_and_table_names_come_from_the_settings(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setenv("KEEPLINE_WAREHOUSE_PASSWORD", "made-up")
    configure(
        "spark.keepline.warehouse.url", "jdbc:derby:memory:configured;create=true"
    )
    configure("spark.keepline.warehouse.user", "loader")
    configure("spark.keepline.warehouse.table.facts", "reporting.customer_facts")
    warehouse = open_warehouse(spark, str(tmp_path))
    assert warehouse.properties == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(warehouse)
    warehouse.replace("facts", create_local_dataframe(spark, [("a", 1.0)], SCHEMA))
    assert spark.read.jdbc(warehouse.url, "reporting.customer_facts").count() == 1


@pytest.fixture
def lake(spark, workspace, monkeypatch):
    """The warehouse of a cluster for which no database is configured."""
    monkeypatch.setattr(warehouses, "runs_in_one_process", lambda _: False)
    return LakeWarehouse(spark, workspace.path("warehouse"))


def test_a_cluster_can_insist_on_a_database(workspace, lake, configure):
    configure("spark.keepline.warehouse.format", "jdbc")
    with pytest.raises(ValueError, match="warehouse.url"):
        workspace.warehouse.read("facts")


def test_training_without_a_database_publishes_its_predictions_in_the_lake(
    spark, awkward_dir, lake
):
    predictions = train_and_publish_predictions(
        spark, awkward_dir, BoostedTrees(n_trees=2)
    ).drop("churn_probability")
    assert_same_rows(
        lake.read(warehouses.PREDICTION_TABLE).toArrow(), predictions.toArrow()
    )


def test_the_whole_chain_runs_without_a_database(spark, awkward_dir, lake, monkeypatch):
    estimator = BoostedTrees.estimator
    monkeypatch.setattr(
        BoostedTrees, "estimator", lambda learner: estimator(learner).setMaxIter(2)
    )
    gold = run_bronze_to_gold(spark, awkward_dir)
    assert lake.read(warehouses.FACT_TABLE).count() == gold.count()
    assert (
        lake.read(warehouses.PREDICTION_TABLE).count()
        == gold.filter("held_out").count()
        > 0
    )
