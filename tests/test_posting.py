import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

import models
from tally.operators.ledger import ledger_rows
from tally.schemas import  POSTINGS
from tally.sources.tables import read_table


def table(folder, name):
    return pd.DataFrame(pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist(), dtype=object)


def model_inputs(folder):
    tx = table(folder, "account_transactions")
    accounts = table(folder, "accounts")
    known = set(accounts["id"].dropna())
    return known, models.opening(models.ledger_rows(tx))


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_postings_read_with_declared_schema(spark, small_dir):
    assert read_table(spark, small_dir, "postings").schema == POSTINGS
