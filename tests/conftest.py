from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tripmart.schemas import RAW_TRIP_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def tmp(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in glob.glob(f"{tables_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def base_trip(**changes) -> dict:
    """A valid 2024 trip, made up for the tests; they override single fields to probe one rule at a time."""
    row = {
        "vendorid": 1,
        "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 8, 0, 0),
        "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 8, 10, 30),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 132,
        "dolocationid": 236,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
    }
    row.update(changes)
    return row


def raw_frame(spark, rows: list[dict]):
    names = [f.name for f in RAW_TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_TRIP_SCHEMA)
