"""Create publish requests containing a build's name and its base64-encoded files."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ontoloom.functions.text import empty_to_null, replaced
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import with_defaults
from ontoloom.sinks.json_documents import write_documents
from ontoloom.sources.definition_text import concat_file_chunks, path_sort_key


def _set_display_name(platform: str | None, display_name: str) -> str | None:
    try:
        settings = json.loads(platform)
        settings["metadata"] = {
            **settings.get("metadata", {}),
            "displayName": display_name,
        }
    except (ValueError, TypeError, AttributeError, RecursionError):
        return None
    return json.dumps(settings, indent=2)


@F.arrow_udf(StringType())
def _set_display_names(platforms: pa.Array, display_names: pa.Array) -> pa.Array:
    return pa.array(
        map(_set_display_name, platforms.to_pylist(), display_names.to_pylist()),
        pa.string(),
    )


def with_display_name(files: DataFrame) -> DataFrame:
    """Write the row's ``display_name`` into each ``.platform`` file that is a JSON object of the expected shape."""
    platform = F.when(F.col("file_path") == ".platform", F.col("body"))
    return files.withColumn(
        "body", F.coalesce(_set_display_names(platform, "display_name"), "body")
    )


def build_request_parts(builds: DataFrame, files: DataFrame) -> DataFrame:
    """Encode each file of ``builds`` as a base64 request ``payload``, along with the build's ``description``."""
    build_metadata = with_defaults(builds, description="string").select(
        "definition_id", "display_name", "description"
    )
    build_files = skew_join(files, build_metadata, "definition_id")
    named_files = with_display_name(
        concat_file_chunks(build_files) if "piece" in files.columns else build_files
    )
    return named_files.select(
        F.col("definition_id").alias("build_id"),
        "file_path",
        "display_name",
        replaced(F.base64(F.col("body").cast("binary")), {"\r\n": ""}).alias("payload"),
        F.lit("InlineBase64").alias("payload_type"),
        empty_to_null("description").alias("description"),
    )


def write_envelopes(parts: DataFrame, path: str) -> None:
    """Write each build's request as one JSON file in the folder ``build_id=ID``, with its parts in path order."""
    header_sql = "to_json(struct(display_name as displayName, 'Ontology' as type, description)) as json"
    part_json = F.expr(
        "to_json(struct(file_path as path, payload, payload_type as payloadType)) as json"
    )
    headers = (
        parts.select("build_id", "display_name", "description")
        .distinct()
        .selectExpr("build_id", header_sql)
    )
    serialized_parts = parts.select(
        "build_id", part_json, path_sort_key().alias("place")
    )
    write_documents(
        headers, serialized_parts, "build_id", ["definition", "parts"], path
    )
