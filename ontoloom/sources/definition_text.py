"""Parse objects, lineage tags and column bindings from tab-indented item definition (TMDL) files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.functions.text import WHITE_SPACE, replaced

# Each row holds a whole file or a chunk (``piece``) of complete lines. An object's header and tag share a chunk.
CHUNK_KEY_COLUMNS = ["definition_id", "file_path", "piece"]

# Object kinds that a header line can declare.
OBJECT_KINDS = "table column entity property entityRelationship expression namespace relationship partition".split()

_HEADER_LINE_PATTERN = (
    rf"(?U)\A\t*+({'|'.join(OBJECT_KINDS)})\s++(?:'([^']*+(?:''[^']*+)*)'|([^\s=]++))"
)
_TAG_LINE_PATTERN = r"(?U)\A\t++lineageTag:\s*+(\S++)\s*+\z"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def ensure_chunk_column(files: DataFrame) -> DataFrame:
    """Add the ``piece`` column that orders a file's chunks if it is missing, treating each file as a single chunk."""
    return files if "piece" in files.columns else files.withColumn("piece", F.lit(""))


def concat_file_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate each file's chunks, in order, into a single ``body``."""
    file_columns = [name for name in chunks.columns if name not in ("piece", "body")]
    return chunks.groupBy(file_columns).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(piece, body))).body, '') as body"
        )
    )


def path_sort_key() -> Column:
    """Return a key that sorts file paths by segment, so that ``tables/x`` comes before ``tables.txt``."""
    return F.split("file_path", "/")


def extract_tmdl_name(folder: str) -> Column:
    """Extract ``NAME`` from a ``FOLDER/NAME.tmdl`` path, or return null if the path doesn't match."""
    pattern = rf"(?s)\A{folder}/(.*)\.tmdl\z"
    return F.when(
        F.col("file_path").rlike(pattern), F.regexp_extract("file_path", pattern, 1)
    )


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode each chunk into ``line_no`` and ``line`` rows, stripping carriage returns.

    Chunks of a table or entity file get that object's header as line 0, so they can be parsed independently.
    """
    headers = (
        F.concat(
            F.lit(f"{kind} '"),
            replaced(extract_tmdl_name(folder), {"'": "''"}),
            F.lit("'"),
        )
        for kind, folder in (("table", "tables"), ("entity", "entities"))
    )
    header = F.when(F.col("piece") != "", F.concat_ws("", *headers)).otherwise("")
    lines = F.split(F.concat(header, F.lit("\n"), replaced("body", {"\r": ""})), "\n")
    return ensure_chunk_column(files).select(
        *CHUNK_KEY_COLUMNS, F.posexplode(lines).alias("line_no", "line")
    )


def _parse_outline(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` and ``tag`` lines, with the nesting ``depth`` of the object they belong to."""
    line = F.col("line")
    is_tag = line.contains("lineageTag:") & line.rlike(_TAG_LINE_PATTERN)
    outline_lines = split_numbered_lines(files).filter(
        is_tag | line.rlike(_HEADER_LINE_PATTERN)
    )
    tagged_lines = outline_lines.withColumn(
        "tag", F.when(is_tag, F.regexp_extract(line, _TAG_LINE_PATTERN, 1))
    )

    is_header = F.col("tag").isNull()
    kind, quoted, unquoted = (
        F.regexp_extract(line, _HEADER_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    tab_count = F.expr(
        r"octet_length(line) - octet_length(trim(leading '\t' from line))"
    )
    return tagged_lines.select(
        *CHUNK_KEY_COLUMNS,
        "line_no",
        F.when(is_header, tab_count).otherwise(tab_count - 1).alias("depth"),
        F.when(
            is_header,
            F.concat(kind, F.lit(" "), replaced(quoted, {"''": "'"}), unquoted),
        ).alias("header"),
        "tag",
    )


def extract_tagged_objects(files: DataFrame) -> DataFrame:
    """Return the ``object_path``, last ``tag`` and first ``line_no`` of each object with a lineage tag, per file.

    A line's enclosing object at each level is the most recent header at that level or shallower. Each line is
    therefore exploded to its relevant levels, and a cumulative window per level finds those headers.
    """
    depth = F.col("depth")
    is_header = F.col("header").isNotNull()
    chunk_window = Window.partitionBy(*CHUNK_KEY_COLUMNS).orderBy("line_no")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outline = _parse_outline(files).withColumns(
        {
            "levels": F.collect_set(F.when(is_header, depth)).over(full_chunk_window),
            "open_depth": F.last(F.when(is_header, depth), ignorenulls=True).over(
                chunk_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        }
    )
    relevant_levels = F.filter(
        "levels",
        lambda level: F.when(is_header, level >= depth).otherwise(level <= depth),
    )
    lines_by_level = outline.filter("depth = open_depth").withColumn(
        "level", F.explode(relevant_levels)
    )

    level_window = (
        Window.partitionBy(*CHUNK_KEY_COLUMNS, "level")
        .orderBy("line_no")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    enclosing_header = F.last(
        F.when(is_header, F.struct(depth, "header")), ignorenulls=True
    ).over(level_window)
    tag_lines = (
        lines_by_level.withColumn("enclosing", enclosing_header)
        .filter(~is_header)
        .groupBy(*CHUNK_KEY_COLUMNS, "line_no", "tag")
        .agg(
            F.array_join(F.sort_array(F.collect_set("enclosing"))["header"], "/").alias(
                "object_path"
            )
        )
    )
    return tag_lines.groupBy(*CHUNK_KEY_COLUMNS, "object_path").agg(
        F.max_by("tag", "line_no").alias("tag"), F.min("line_no").alias("line_no")
    )


def extract_column_bindings(files: DataFrame) -> DataFrame:
    """Extract each source column, with its table and bound data type, from the ``tables/ENTITY.tmdl`` files."""
    setting_lines = (
        split_numbered_lines(files.filter(extract_tmdl_name("tables").isNotNull()))
        .withColumn("line", F.ltrim("line", F.lit(WHITE_SPACE)))
        .filter(
            F.col("line").rlike(r"\A(entityName|schemaName|dataType|sourceColumn): ")
        )
        .withColumns(
            {
                "entity": extract_tmdl_name("tables"),
                "line_no": F.struct("piece", "line_no"),
            }
        )
    )

    def extract_setting(name: str) -> Column:
        return F.when(
            F.col("line").startswith(f"{name}: "),
            F.substr("line", F.lit(len(name) + 3)),
        )

    data_type = F.rtrim(extract_setting("dataType"), F.lit(WHITE_SPACE))
    file_window = Window.partitionBy("definition_id", "entity").orderBy("line_no")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bindings = setting_lines.withColumns(
        {
            "column_name": extract_setting("sourceColumn"),
            "table_schema": F.first(
                extract_setting("schemaName"), ignorenulls=True
            ).over(full_file_window),
            "table_name": F.first(extract_setting("entityName"), ignorenulls=True).over(
                full_file_window
            ),
            "bound_type": F.last(data_type, ignorenulls=True).over(
                file_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        }
    )
    return (
        bindings.filter("column_name is not null")
        .groupBy("definition_id", "entity", "column_name", "table_schema", "table_name")
        .agg(F.min_by("bound_type", "line_no").alias("bound_type"))
    )
