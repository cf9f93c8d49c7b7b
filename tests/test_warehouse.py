"""Tests for constraints, idempotent loads and JDBC access, using Spark's embedded Derby database."""

import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from meterhouse.schemas import ASSETS, SITE_UPDATES
from meterhouse.sources.database import SETTINGS_PREFIX, Database
from meterhouse.warehouse import model, queries, relational
from tests.support import (
    assert_rows_equal,
    data_files,
    make_df,
    settings,
    collect_tuples,
    utc,
)

LOAD_TIME = utc("2024-03-18")


def test_publish_applies_changes_atomically(spark, tmp_path):
    warehouse = model.Warehouse(spark, str(tmp_path))
    database = Database.embedded(spark, str(tmp_path))

    def publish_sites(*sites):
        rows = [
            {"site_id": site_id, "site_name": name, "created_at": LOAD_TIME}
            for site_id, name in sites
        ]
        warehouse.table(model.DIM_SITE).overwrite(
            make_df(spark, model.DIM_SITE.schema, rows)
        )
        return relational.publish(warehouse, database, [model.DIM_SITE])["dim_site"]

    assert publish_sites(("stays", "a"), ("changes", "b"), ("goes", "c")) == (3, 0, 0)
    assert publish_sites(("stays", "a"), ("changes", None), ("comes", "d")) == (1, 1, 1)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        publish_sites(("twice", "e"), ("twice", "e"))
    published_rows = collect_tuples(database.read("dim_site"), "site_id", "site_name")
    assert_rows_equal(
        published_rows, [("stays", "a"), ("changes", None), ("comes", "d")]
    )
    assert database.read("sys.systables").filter(col("tabletype") == "T").count() == 1


def test_database_uses_session_config_and_omits_password_from_repr(spark, tmp_path):
    # The URL and credentials are dummy values for this test.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/plant",
        "user": "loader",
        "password": "not-a-secret",
    }
    with settings(
        spark,
        {f"{SETTINGS_PREFIX}.{name}": value for name, value in jdbc_options.items()},
    ):
        database = Database.configured(spark, str(tmp_path))
    assert {"url": database.url, **database.properties} == jdbc_options
    assert "not-a-secret" not in repr(database)


def test_reads_partitioned_by_date_or_timestamp_return_every_row_once(spark, tmp_path):
    database = Database.embedded(spark, str(tmp_path), connections=3)
    df = spark.range(900).selectExpr(
        "id", "if(id % 9 = 0, NULL, timestamp_seconds(1710000000 + id * id)) AS seen"
    )
    database.write(df.selectExpr("*", "date(seen) AS day"), "stamps", "errorifexists")
    for partition_column in ("seen", "day"):
        result_df = database.read("stamps", partition_column)
        assert result_df.rdd.getNumPartitions() == 3 and sorted(
            collect_tuples(result_df, "id")
        ) == [(key,) for key in range(900)]
