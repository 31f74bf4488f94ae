"""Catalog exports and Delta logs, read with Python's own parsers."""

import csv
import io
import json
from collections import Counter, defaultdict
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.text import logical, trim
from tests.brute_force.values import DELTA_TYPE_OF

# A catalog here is {(schema, table): {column: type}}, with the columns in order.


def _try_parse_json(text):
    with suppress(ValueError, TypeError):
        return json.loads(text)


def _get_typed_member(value, name: str, kind: type):
    """The member of a JSON object if it has the expected type, else None."""
    return (
        value[name]
        if isinstance(value, dict) and isinstance(value.get(name), kind)
        else None
    )


def is_csv(export: dict) -> bool:
    return export["file_path"].lower().endswith(".csv")


def json_rows(export: dict) -> list[tuple]:
    def optional(value, name: str, kind: type):
        assert isinstance(value, dict) and isinstance(value.get(name), kind | None)
        return value.get(name)

    snapshot = _try_parse_json(export["body"].removeprefix("\ufeff"))
    rows = []
    try:
        lakehouse = _get_typed_member(
            optional(snapshot, "lakehouse", dict), "lakehouseName", str
        )
        for table_pos, table in enumerate(optional(snapshot, "tables", list) or [], 1):
            columns = optional(table, "columns", list) or []
            assert all(
                optional(each, "name", str) is not None for each in [table, *columns]
            )
            listed = [
                (
                    at,
                    each["name"],
                    "string" if optional(each, "type", str) is None else each["type"],
                )
                for at, each in enumerate(columns, 1)
            ]
            rows += [
                (
                    table_pos,
                    at,
                    lakehouse,
                    optional(table, "schema", str),
                    table["name"],
                    *rest,
                    False,
                )
                for at, *rest in listed or [(0, None, None)]
            ]
    except AssertionError:
        return [(0, 0, *[None] * 5, True)]
    return rows


def csv_rows(export: dict) -> list[tuple]:
    header, *records = list(
        filter(
            None,
            csv.reader(io.StringIO(export["body"].removeprefix("\ufeff"), newline="")),
        )
    ) or [[]]
    names = [name.lower() for name in header]
    if not {"table_name", "column_name"} <= set(names):
        return [(0, *[None] * 5, True)]
    rows, seen = [], Counter()
    for row_no, record in enumerate(records, 1):
        field = defaultdict(str, zip(names, record + [""] * len(names)))
        table = (field["table_schema"] or None, field["table_name"])
        data_type = trim(field["data_type"] or "string").lower()
        seen[table] += 1
        rows.append(
            (
                row_no,
                *table,
                seen[table],
                field["column_name"],
                DELTA_TYPE_OF.get(data_type.partition("(")[0], data_type),
                False,
            )
        )
    return rows


def parse_catalog_export(export: dict) -> dict | None:
    """None if the export is rejected."""
    catalog = defaultdict(dict)
    for row in csv_rows(export) if is_csv(export) else json_rows(export):
        *_, column, data_type, rejected = row
        if rejected:
            return None
        columns = catalog[row[1:3] if is_csv(export) else row[3:5]]
        if column is not None:
            columns.setdefault(column, data_type)
    return dict(catalog)


def _extract_schema_string(name: str, body: bytes | None) -> str | None:
    if name.endswith(".json"):
        actions = [
            _get_typed_member(
                _try_parse_json(line.decode(errors="replace")), "metaData", dict
            )
            for line in (body or b"").splitlines()
        ]
        return _get_typed_member(
            [None, *(each for each in actions if each is not None)][-1],
            "schemaString",
            str,
        )
    with suppress(pa.ArrowException, OSError):
        rows = pq.read_table(io.BytesIO(body or b"")).to_pylist()
        return next(
            filter(
                None,
                (
                    _get_typed_member(row.get("metaData"), "schemaString", str)
                    for row in rows
                ),
            ),
            None,
        )


def _fields(log: dict[str, bytes]) -> list[tuple]:
    versioned = sorted(name for name in log if name[:20].isdigit())
    commits = [name for name in reversed(versioned) if name[20:] == ".json"]
    parts = [
        name
        for name in versioned
        if name[20:].startswith(".checkpoint.") and name.endswith((".json", ".parquet"))
    ]
    pointer = _get_typed_member(
        _try_parse_json(log.get("_last_checkpoint")), "version", int
    )
    version = max(
        (int(name[:20]) for name in parts),
        key=lambda each: (each == pointer, each),
        default=-1,
    )
    order = (
        [name for name in commits if int(name[:20]) > version]
        + [name for name in parts if int(name[:20]) == version]
        + commits
    )
    schema = next(
        filter(None, (_extract_schema_string(name, log[name]) for name in order)), None
    )
    fields = _get_typed_member(_try_parse_json(schema), "fields", list) or []
    return [
        (field["name"], _get_typed_member(field, "type", str) or field["type"]["type"])
        for field in fields
    ]


def harvest_table_schemas(
    lakehouses: list[dict], lake_files: list[dict]
) -> dict[tuple, tuple[list, str | None]]:
    """(lakehouse, schema, table) -> its fields and its error."""
    levels = {
        row["lakehouse_id"]: 3 if row["schema_enabled"] else 2 for row in lakehouses
    }
    logs = defaultdict(dict)
    for row in lake_files:
        parts = row["file_path"].split("/")
        depth = levels.get(row["lakehouse_id"], 99)
        if parts[0] == "Tables" and len(parts) > depth:
            log = logs[
                row["lakehouse_id"], parts[1] if depth == 3 else None, parts[depth - 1]
            ]
            if parts[depth:-1] == ["_delta_log"]:
                log[parts[-1]] = row["body"]
    return {
        table: (
            fields := _fields(log),
            None if fields else "no_schema" if log else "no_log",
        )
        for table, log in logs.items()
    }


def build_storage_catalogs(
    lakehouses: list[dict], lake_files: list[dict]
) -> dict[int, dict]:
    catalogs = defaultdict(dict)
    for (lakehouse_id, *table), (fields, _) in harvest_table_schemas(
        lakehouses, lake_files
    ).items():
        catalogs[lakehouse_id][tuple(table)] = {
            name: dict(reversed(fields))[name] for name, _ in fields
        }
    return dict(catalogs)


def diff_catalogs(old: dict, new: dict):
    for table in old.keys() ^ new.keys():
        yield *table, None, (
            "table_added" if table in new else "table_removed"
        ), None, None
    for table in old.keys() & new.keys():
        for column in (
            old[table].keys() | new[table].keys() if old[table] and new[table] else []
        ):
            before, after = (
                logical(side[column]) or "unsupported" if column in side else None
                for side in (old[table], new[table])
            )
            if before != after:
                change = (
                    "type_changed"
                    if before and after
                    else "column_added" if after else "column_removed"
                )
                yield *table, column, change, before, after


def catalog_rows(catalog: dict) -> list[dict]:
    return [
        dict(
            table_schema=schema,
            table_name=name,
            ordinal=ordinal,
            column_name=column,
            data_type=columns.get(column),
        )
        for (schema, name), columns in catalog.items()
        for ordinal, column in enumerate(columns or [None])
    ]
