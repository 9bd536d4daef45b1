"""Tests for registering models in the Spark session catalog."""

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import assert_same_rows, make_raw_df, ticket, values
from ticketmart.marts.models import read_published_models
from ticketmart.plans import queries
from ticketmart.plans.build import build_marts
from ticketmart.plans.publish import register_models
from ticketmart.storage.names import register_table
from ticketmart.storage.warehouse import Warehouse


def test_models_registered_in_new_session_return_same_rows_without_rebuild(
    spark, warehouse
):
    warehouse.raw.import_rows(
        make_raw_df(
            spark,
            [*generate_edge_case_tables()["parking_tickets_raw"], ticket(time="123\n")],
        )
    )
    fact_files = build_marts(warehouse)["fact_tickets"].inputFiles()

    new_session = spark.newSession()
    table_names = register_models(Warehouse(new_session, warehouse.root, "restored"))

    assert table_names["enrich_tickets"] == "restored_intermediate.enrich_tickets"
    assert sorted(warehouse.fact.read().inputFiles()) == sorted(fact_files)
    for model, df in read_published_models(warehouse).items():
        assert dict(new_session.table(table_names[model]).dtypes) == dict(df.dtypes)
        assert_same_rows(new_session.table(table_names[model]), df)


def test_register_table_does_not_replace_managed_table(spark, warehouse):
    spark.sql("CREATE SCHEMA precious")
    spark.range(3).write.saveAsTable("precious.rows")
    with pytest.raises(FileExistsError):
        register_table(warehouse.codes, "precious.rows")
    assert spark.table("precious.rows").count() == 3
