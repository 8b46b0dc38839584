"""Compare jobs with independent DuckDB statements over the same tables."""

import datetime as dt
import os

from decimal import Decimal

import duckdb
import pytest

from quibble import jobs
from quibble.plans.reference_sql import DUPLICATE_CALL_KEYS_SQL
from quibble.sources.tables import LANDED_TABLES, CONTROL_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*LANDED_TABLES, *CONTROL_TABLES]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normalise(rows) -> list[tuple]:
    def cell(v):
        if isinstance(v, dt.datetime):
            return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
        if isinstance(v, dt.date):
            return v.isoformat()
        if isinstance(v, Decimal):
            return int(v) if v == v.to_integral_value() else float(v)
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    out = [tuple(cell(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_duplicate_call_keys_match_reference_sql(spark, tables_dir):
    got = jobs.duplicate_landing_keys(spark, tables_dir).where("source = 'call_center_logs'").collect()
    expected = duck(tables_dir).execute(DUPLICATE_CALL_KEYS_SQL).fetchall()
    assert normalise(got) == normalise(expected)
