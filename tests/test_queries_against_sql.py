"""Test that every query with a reference SQL statement matches the result of that statement in DuckDB."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ontoloom.queries import catalogs, deployments, instances, ontologies, sql, streams
from tests.helpers import assert_same_rows, collect_tuples, write_tables
from tests.made_up_definitions import generate_tables

_NULLABLE_KEYS = {
    "orders": "o_custkey",
    "lineitem": "l_partkey",
    "customer": "c_nationkey",
    "events": "user_id",
}


def _make_edge_case_bound_tables() -> dict[str, list[dict]]:
    """Generate subscribers and premises with nulls, duplicates, ties, cycles, a long chain and special characters."""
    choice = random.Random(1).choice
    texts = [
        None,
        "",
        "a b",
        "A B",
        " a b",
        "x/y#z",
        "50%+*~",
        'q"\\n\n\r\t',
        "é𠮷 ",
        "\ufeff",
        "N",
        "1:a",
    ]
    # This timestamp falls in a DST gap: the test time zone skips the first hour of this day.
    base_time = datetime(2024, 9, 8, 0, 30)
    subscribers = [
        dict(
            change_id=change_id,
            subscriber_key=choice([None, *range(-5, 60)]),
            nickname=choice(texts),
            plan_code=choice([None, "", "PRO", " pro ", "pro\t", "BASİC", "PLUS"]),
            home_premise_key=choice(texts),
            billing_premise_key=choice(texts),
            parent_key=choice([None] * 10 + list(range(-5, 70))),
            joined_on=choice([None, base_time.date(), date(1999, 12, 31)]),
            credit_limit=choice(
                [None, Decimal("-0.50"), Decimal("0.00"), Decimal("9999999999.99")]
            ),
            line_count=choice([None, -3, 32767]),
            paperless=choice([None, True, False]),
            updated_at=base_time
            - timedelta(days=choice([0, 1, 69, 70, 200]), minutes=choice([0, 30])),
        )
        for change_id in range(300)
    ]
    chain = [
        dict(
            change_id=key, subscriber_key=key, parent_key=key + 1, updated_at=base_time
        )
        for key in range(1000, 1140)
    ]
    cycle = [
        dict(
            change_id=key,
            subscriber_key=key,
            parent_key=2000 + (key + 1) % 8,
            updated_at=base_time,
        )
        for key in range(2000, 2012)
    ]
    premises = [
        dict(
            record_id=record_id,
            premise_key=choice(texts[:-3]),
            district_code=choice([None, "1", "11", "1 "]),
            plot_no=choice([None, 1, 11]),
            premise_kind=choice([None, "", "flat", "Farm ", "hôuse"]),
        )
        for record_id in range(40)
    ]
    return dict(
        subscribers=subscribers + subscribers[::5] + chain + cycle, premises=premises
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> Path:
    if request.param == "sample":
        return data_root / "sf0.01"
    output_dir = tmp_path_factory.mktemp(request.param)
    for path in (data_root / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        if key_col := _NULLABLE_KEYS.get(path.stem):
            values = [
                (None, -1, *[value] * 5)[index % 7]
                for index, value in enumerate(table[key_col].to_pylist())
            ]
            table = table.set_column(
                table.schema.get_field_index(key_col),
                key_col,
                pa.array(values, table[key_col].type),
            )
        pq.write_table(
            table if request.param == "odd" else table.slice(0, 0),
            output_dir / path.name,
        )
    if request.param == "odd":
        write_tables(
            output_dir, **_make_edge_case_bound_tables(), **generate_tables(120)
        )
    return output_dir


def _normalize_rows(rows: list[tuple]) -> list[tuple]:
    """Format floats to 12 significant digits, since the last digits of a sum depend on summation order."""
    return [
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", sql.list_query_names())
def test_query_matches_reference_sql(spark, data_dir, name):
    query = next(
        getattr(module, name)
        for module in (catalogs, deployments, instances, ontologies, streams)
        if hasattr(module, name)
    )
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.execute(f"create view {path.stem} as select * from '{path}'")
        expected = conn.sql(sql.build_query_sql(name))
        result = query(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_same_rows(
            _normalize_rows(collect_tuples(result)),
            _normalize_rows(expected.fetchall()),
        )
