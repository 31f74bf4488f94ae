"""Test catalog export and Delta log parsing against a brute-force reference."""

import io
import json
import random
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ontoloom.catalog import changes
from ontoloom.queries import catalogs, files, streams
from ontoloom.sources.folders import read_catalog_files
from ontoloom.sources.tables import Tables
from tests.brute_force import catalogs as brute_force
from tests.helpers import (
    assert_same_rows,
    read_rows,
    table,
    collect_tuples,
    write_tables,
)

# Synthetic exports, many of them deliberately malformed.
_JSON_SNAPSHOTS = [
    '\ufeff{"lakehouse": {"lakehouseName": "L"},'
    ' "tables": [{"name": "t0", "columns": [{"name": " a "}, {"name": "b", "type": null}]}]}',
    '{"tables": [{"name": "t1", "columns": [{"name": "a", "type": "int"}, {"name": "a", "type": "map"}]},'
    ' {"name": "t1"}]}',
    '{"lakehouse": null, "tables": [{"schema": "s", "name": "t2", "columns": []},'
    ' {"schema": "s", "name": "t3", "columns": [{"name": "b"}]}]}',
    *[
        "{}",
        '{"tables": []}',
        "",
        "null",
        "[]",
        '{"tables": {}}',
        '{"tables": [null]}',
        '{"tables": [{"schema": "s"}]}',
    ],
    *[
        '{"tables": [{"name": "t", "columns": [{"type": "int"}]}]}',
        '{"tables": [{"name": "t"}]',
        '{"tables": [{"name": "t"}]} x',
    ],
    *['{"lakehouse": 3, "tables": [{"name": "t"}]}', "{'tables': []}"],
    *[
        '{"tables":[{"name":"t"}]},"x":1',
        '{"tables":[{"name":"t"}]},"complete":true} junk',
        '{"tables":[]},0] junk',
    ],
    *[
        '{"tables":[{"name":{"a":1},"columns":[{"name":["c"]}]}]}',
        '{"tables":[{"name":7}]}',
    ],
    *[
        '{"tables":[{"name":"t","schema":1}]}',
        '{"tables":[{"name":"t","columns":[{"name":"c","type":{}}]}]}',
    ],
    '{"lakehouse":{"lakehouseName":5},"tables":[{"schema":null,"name":"7"}]}',
]
_CSV_EXPORTS = [
    '\ufeff"Column_Name",extra,TABLE_NAME,data_type\r\n"a,""b""\r\nc",,t0, VarChar(9) \r\n\r\n'
    'a,,t1\r\na,,t1,bit,more\r\n""\r\n,',
    'table_schema,table_name,column_name,data_type\n,t0,a"b,decimal (9\ns,t0,"a"b, \rs,t0,"never closed\n,',
    "table_name,column_name,TABLE_NAME\nx,a,t1\n",
    *[
        "table_name,column_name",
        "table_name,name\nt,a",
        " table_name,column_name\nt,a",
        "",
        "\n\n",
    ],
]


def _generate_schema_string(rng: random.Random) -> str:
    types = ["string", "long", {"type": "array", "elementType": "long"}, "decimal(9,2)"]
    fields = [
        dict(
            name=name,
            type=rng.choice(types),
            metadata={"delta.columnMapping.physicalName": "col-1"},
        )
        for name in rng.choices(["a", "b", "c d", "É"], k=rng.randrange(4))
    ]
    return rng.choice(
        [json.dumps(dict(type="struct", fields=fields))] * 8 + ["", "{not json"]
    )


def _generate_delta_log(rng: random.Random) -> bytes | None:
    """Generate a Delta log file that mixes valid, truncated and undecodable lines."""
    metadata = [
        json.dumps(
            dict(metaData=dict(schemaString=_generate_schema_string(rng)))
        ).encode()
        for _ in range(3)
    ]
    noise_lines = [
        metadata[0][:-1],
        b'{"metaData":{}}',
        b'{"commitInfo":{"metaData":{}}}',
        b"\xff\xfe",
        b'"metaData"',
        b"",
    ]
    return rng.choice(
        [b"\r\n".join(rng.choices(metadata + noise_lines, k=3))] * 9 + [None]
    )


def _generate_parquet_bytes(rng: random.Random) -> bytes | None:
    sink = io.BytesIO()
    rows = [
        None,
        dict(schemaString=""),
        dict(schemaString=_generate_schema_string(rng)),
        dict(schemaString=_generate_schema_string(rng)),
    ]
    pq.write_table(pa.table({rng.choice(["metaData"] * 5 + ["add"]): rows}), sink)
    return rng.choice([sink.getvalue()] * 4 + [sink.getvalue()[:-20], b"", None])


def _generate_tables() -> dict[str, list[dict]]:
    rng, file_bodies = random.Random(3), {}
    for lakehouse_id in range(40):
        file_bodies[lakehouse_id, "Tables/readme.txt"] = file_bodies[
            lakehouse_id, "Files/s/t/_delta_log/x"
        ] = None
        for table_index in range(lakehouse_id % 7):
            table_path = f"Tables/{'s/' * (lakehouse_id % 2)}t{table_index}"
            log_files = {
                f"{version:020d}.json": _generate_delta_log(rng) for version in range(6)
            }
            log_files |= {
                f"{version:020d}.checkpoint{part}.parquet": _generate_parquet_bytes(rng)
                for version in (2, 4)
                for part in ("", ".1.2")
            }
            log_files |= {
                f"{4:020d}.checkpoint.abc.json": _generate_delta_log(rng),
                f"{9:020d}.json.tmp": _generate_delta_log(rng),
            }
            log_files |= {
                f"_staged/{9:020d}.json": _generate_delta_log(rng),
                "9.json": _generate_delta_log(rng),
            }
            log_files["_last_checkpoint"] = rng.choice(
                [
                    b'{"version":2}',
                    b'{"version":2}',
                    b'{"version":3}',
                    b'{"version":2',
                    None,
                ]
            )
            file_bodies[lakehouse_id, f"{table_path}/data.parquet"] = None
            for name in rng.sample(sorted(log_files), rng.randrange(len(log_files))):
                file_bodies[lakehouse_id, f"{table_path}/_delta_log/{name}"] = (
                    log_files[name]
                )
    lake_files = [
        dict(
            lakehouse_id=key[0],
            file_path=key[1],
            body=body,
            modified_at=datetime(2024, 1, 1),
        )
        for key, body in file_bodies.items()
    ]
    exports = [("a.Json", body) for body in _JSON_SNAPSHOTS] + [
        ("a.CSV", body) for body in _CSV_EXPORTS
    ]
    return dict(
        lakehouses=[
            dict(
                lakehouse_id=key,
                workspace_id=1,
                lakehouse_name="L",
                schema_enabled=key % 2 == 1,
            )
            for key in range(2, 42)
        ],
        lake_files=lake_files + lake_files[::4],
        catalog_files=[
            dict(
                export_id=export_id,
                lakehouse_id=rng.randrange(40),
                file_path=path,
                body=body,
                exported_at=datetime(2024, 1, rng.randint(1, 2)),
            )
            for export_id, (path, body) in enumerate(exports * 6)
        ],
    )


@pytest.fixture(scope="module", params=["made up", "sf0.01"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "made up":
        return write_tables(tmp_path_factory.mktemp("catalogs"), **_generate_tables())
    return str(data_root / request.param)


def _read_storage_tables(data_dir: str) -> list[list[dict]]:
    return [read_rows(data_dir, "lakehouses"), read_rows(data_dir, "lake_files")]


def test_json_snapshots(spark, data_dir):
    exports = [
        row
        for row in read_rows(data_dir, "catalog_files")
        if not brute_force.is_csv(row)
    ]
    expected = [
        (export["export_id"], *row)
        for export in exports
        for row in brute_force.json_rows(export)
    ]
    assert_same_rows(files.catalog_json_scan(spark, data_dir), expected)


def test_csv_exports(spark, data_dir):
    exports = filter(brute_force.is_csv, read_rows(data_dir, "catalog_files"))
    expected = [
        (export["export_id"], *row)
        for export in exports
        for row in brute_force.csv_rows(export)
    ]
    assert_same_rows(files.catalog_csv_scan(spark, data_dir), expected)


def test_catalog_harvest(spark, data_dir):
    expected = []
    for key, (fields, error) in brute_force.harvest_table_schemas(
        *_read_storage_tables(data_dir)
    ).items():
        expected += [
            (*key, ordinal, *field, None) for ordinal, field in enumerate(fields, 1)
        ] or [(*key, 0, None, None, error)]
    assert_same_rows(catalogs.catalog_harvest(spark, data_dir), expected)


def test_stream_catalog_refresh(spark, data_dir):
    expected = [
        (*key, len(fields), "|".join(map(":".join, fields)) or None, error)
        for key, (fields, error) in brute_force.harvest_table_schemas(
            *_read_storage_tables(data_dir)
        ).items()
    ]
    assert_same_rows(streams.stream_catalog_refresh(spark, data_dir), expected)


def test_catalog_drift(spark, data_dir):
    exports = sorted(
        read_rows(data_dir, "catalog_files"),
        key=lambda row: (row["exported_at"], row["export_id"]),
    )
    old = {
        row["lakehouse_id"]: catalog
        for row in exports
        if (catalog := brute_force.parse_catalog_export(row))
    }
    new = brute_force.build_storage_catalogs(*_read_storage_tables(data_dir))
    expected = [
        (key, *row)
        for key in old.keys() & new.keys()
        for row in brute_force.diff_catalogs(old[key], new[key])
    ]
    assert_same_rows(catalogs.catalog_drift(spark, data_dir), expected)


def test_schema_history_is_independent_of_block_size(spark, data_dir, monkeypatch):
    expected = collect_tuples(catalogs.schema_history(spark, data_dir))
    monkeypatch.setattr(changes, "VERSIONS_PER_BLOCK", 2)
    assert_same_rows(catalogs.schema_history(spark, data_dir), expected)
