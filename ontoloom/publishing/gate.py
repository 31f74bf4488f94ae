"""Validation checks that a build must pass before it is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.json import json_string, parsed_json
from ontoloom.functions.text import empty_to_null
from ontoloom.operators.digests import EMPTY_SHA256, compute_ordered_digest
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.sources.definition_text import path_sort_key

# The fingerprint of a definition without files.
EMPTY_FINGERPRINT = {"sha256": EMPTY_SHA256, "file_count": 0, "byte_count": 0}


def _frame_file_contents(files: DataFrame) -> DataFrame:
    """Frame each file for hashing as path, NUL, body, NUL, with ``place`` as the sort key within the file."""
    file_key = ["definition_id", "file_path"]
    if "piece" not in files.columns:
        content_sql = "file_path || chr(0) || body || chr(0) as content"
        return files.selectExpr(
            *file_key, "0 as place", content_sql, "1 as opens", "body"
        )
    frames = (
        files.select(file_key)
        .distinct()
        .selectExpr(
            *file_key,
            "stack(2, 0, file_path || chr(0), 2, chr(0)) as (phase, content)",
            "'' as piece",
            "'' as body",
        )
    )
    return union_all(
        frames,
        files.selectExpr(*file_key, "1 as phase", "body as content", "piece", "body"),
    ).selectExpr(
        *file_key,
        "struct(phase, piece) as place",
        "content",
        "int(phase = 0) as opens",
        "body",
    )


def filter_files_by_definition(files: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the ``files`` that belong to one of the ``definitions``."""
    return skew_join(files, definitions, "definition_id", "left_semi")


def compute_fingerprints(files: DataFrame) -> DataFrame:
    """Compute each definition's ``sha256`` (of paths and bodies in path order), ``file_count`` and ``byte_count``."""
    totals = {
        "file_count": F.col("opens"),
        "byte_count": F.zeroifnull(F.octet_length("body")),
    }
    return compute_ordered_digest(
        _frame_file_contents(files),
        ["definition_id"],
        [path_sort_key(), "place"],
        F.col("content"),
        totals,
    )


def with_fingerprint(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """Add the fingerprint of each definition's ``files``. See :func:`compute_fingerprints`."""
    return definitions.join(
        compute_fingerprints(filter_files_by_definition(files, definitions)),
        "definition_id",
        "left",
    ).fillna(EMPTY_FINGERPRINT)


def extract_definition_metadata(files: DataFrame) -> DataFrame:
    """Return each definition's ``has_model`` flag and its ``.platform`` display name, if any, as ``own_name``."""
    platform = parsed_json("body", "struct<metadata: struct<displayName: variant>>")
    display_name = F.when(
        F.col("file_path") == ".platform",
        json_string(platform["metadata"]["displayName"]),
    )
    return (
        files.filter("file_path in ('model.tmdl', '.platform')")
        .groupBy("definition_id")
        .agg(
            F.expr("bool_or(file_path = 'model.tmdl') as has_model"),
            empty_to_null(F.min(display_name)).alias("own_name"),
        )
    )


def with_gate_verdict(builds: DataFrame, files: DataFrame) -> DataFrame:
    """Add the validation ``verdict`` and ``matches_report``, which is true if the files match the report's hash.

    Forcing a build bypasses the report checks. It still fails on a missing model or name, conflicting options, or an
    unreadable file (null body). ``unreadable_file`` holds the path of the first unreadable file.
    """
    file_checks = (
        files.filter("file_path = 'model.tmdl' or body is null")
        .groupBy("definition_id")
        .agg(
            F.expr("bool_or(file_path = 'model.tmdl') as has_model"),
            F.expr("min(file_path) filter (where body is null) as unreadable_file"),
        )
    )
    reported_files = filter_files_by_definition(
        files.filter("body is not null"), builds.filter("report_unresolved is not null")
    )
    fingerprinted = builds.join(
        compute_fingerprints(reported_files), "definition_id", "left"
    ).fillna(EMPTY_FINGERPRINT)
    checked = fingerprinted.join(file_checks, "definition_id", "left")
    matches_report = F.expr(
        "if(report_unresolved is null, null, report_sha256 <=> sha256)"
    )
    return checked.withColumn("matches_report", matches_report).selectExpr(
        *builds.columns,
        "matches_report",
        "unreadable_file",
        """case when has_model is not true then 'no_definition'
                when display_name is null then 'no_name'
                when unreadable_file is not null then 'unreadable'
                when create_folder and folder_spec is null then 'bad_options'
                when report_unresolved != 0 and not forced then 'unresolved'
                when not matches_report and not forced then 'changed'
                else 'ok' end as verdict""",
    )
