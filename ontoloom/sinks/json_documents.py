"""JSON documents that end in one large array, with one item per line so that reads and writes can be streamed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontoloom.operators.tables import union_all
from ontoloom.sinks.text_files import write_sorted_files
from ontoloom.sources.tables import read_lines
from ontoloom.storage import filesystem

# The value in a partition directory name that Spark reads as null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_documents(
    headers: DataFrame,
    items: DataFrame,
    partition_col: str,
    field_path: list[str],
    path: str,
) -> None:
    """Write one JSON file per ``partition_col`` value to the directory ``PARTITION_COL=ID``.

    Each document starts with its ``json`` in ``headers``, which must be a non-empty object. The matching ``json``
    values in ``items`` are added as an array nested under ``field_path``, sorted by ``place``.

    On a mounted file system, Hadoop may spawn several processes per file, and the driver then moves the directories
    into place sequentially. To avoid that overhead, tasks write the files there directly, using the same layout.
    """
    array_prefix = "," + "{".join(f'"{name}":' for name in field_path) + "["
    unclosed_header = F.expr("left(json, length(json) - 1)")
    document_window = Window.partitionBy(partition_col).orderBy("is_item", "place")
    is_last = F.lead(partition_col).over(document_window).isNull()
    line = F.concat(
        F.when(F.col("is_item"), F.col("json")).otherwise(
            F.concat(unclosed_header, F.lit(array_prefix))
        ),
        F.when(is_last, "\n]" + "}" * len(field_path))
        .when(F.col("is_item"), ",")
        .otherwise(""),
    )
    fragments = union_all(
        headers.selectExpr(partition_col, "json", "false as is_item"),
        items.selectExpr(partition_col, "json", "true as is_item", "place"),
    )
    lines = (
        fragments.withColumn("line", line)
        .sortWithinPartitions(partition_col, "is_item", "place")
        .select(partition_col, "line")
    )
    spark = headers.sparkSession
    if filesystem.to_uri(spark, path).startswith("file:") and not filesystem.exists(
        spark, path
    ):
        files = lines.selectExpr(
            partition_col,
            "'part-00000.txt' as file_path",
            r"concat_ws('', line, '\n') as body",
        )
        write_sorted_files(
            files,
            partition_col,
            path,
            lambda key: f"{partition_col}={_NULL_PARTITION if key is None else key}",
        )
    else:
        lines.write.partitionBy(partition_col).option("maxRecordsPerFile", 0).text(path)


def read_documents(
    spark: SparkSession, partition_col: str, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the headers (with empty arrays) and the items as ``json``. The array must be a top-level field."""
    lines = read_lines(spark, path, partition_col)
    line = F.col("line")
    headers = lines.filter(line.endswith("[")).select(
        partition_col, F.concat(line, F.lit("]}")).alias("json")
    )
    items = lines.filter(~line.endswith("[") & (line != "]}")).select(
        partition_col, F.rtrim(line, F.lit(",")).alias("json")
    )
    return headers, items
