"""Check referential integrity across a definition's files, which manual edits can easily break."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.functions.rules import first_match
from ontoloom.functions.text import replaced
from ontoloom.operators.joins import skew_join
from ontoloom.sources.definition_text import CHUNK_KEY_COLUMNS, split_numbered_lines
from ontoloom.storage.scratch import materialize

# Object kind -> keywords that start a line referencing an object of that kind.
REFERENCE_KEYWORDS = {
    "table": ["ref table", "backingTable:"],
    "column": ["valueColumn:", "fromColumn:", "toColumn:"],
    "entity": ["ref entity", "fromEntity:", "toEntity:"],
    "property": ["keyProperty:"],
    "relationship": ["relationship:"],
    "expression": ["expressionSource:"],
    "namespace": ["ref namespace"],
}

_LINE_KEYWORDS = [
    *REFERENCE_KEYWORDS,
    *(keyword for keywords in REFERENCE_KEYWORDS.values() for keyword in keywords),
]
_NAME_PATTERN = r"'(?:[^']|'')*+'|[^\s=.]++"
_LINE_PATTERN = (
    rf"\A\t*+({'|'.join(_LINE_KEYWORDS)})\s++({_NAME_PATTERN})(?:\.({_NAME_PATTERN}))?"
)


def _unquote(name: Column) -> Column:
    unquoted = replaced(F.substr(name, F.lit(2), F.length(name) - 2), {"''": "'"})
    return F.when(name.startswith("'"), unquoted).otherwise(name)


def find_dangling_references(files: DataFrame) -> DataFrame:
    """Return each line that references an object not declared in its definition.

    ``kind`` and ``name`` describe the missing object; ``owner`` is the table of a column or the entity of a property.
    """
    keyword, first_identifier, second_identifier = (
        F.regexp_extract("line", _LINE_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_lines = (
        split_numbered_lines(files)
        .filter(F.col("line").rlike(_LINE_PATTERN))
        .select(
            *CHUNK_KEY_COLUMNS,
            "line_no",
            keyword.alias("opener"),
            _unquote(first_identifier).alias("first"),
            _unquote(second_identifier).alias("second"),
        )
    )
    running_window = (
        Window.partitionBy(CHUNK_KEY_COLUMNS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    context_columns = {
        "kind": first_match(
            {
                kind: F.col("opener").isin(kind, *keywords)
                for kind, keywords in REFERENCE_KEYWORDS.items()
            }
        ),
        "enclosing": F.last(
            F.expr("if(opener in ('table', 'entity'), first, null)"), ignorenulls=True
        ).over(running_window),
    }
    objects = parsed_lines.withColumns(context_columns).selectExpr(
        "definition_id",
        "file_path",
        "line_no",
        "kind",
        "case when second != '' then first when kind in ('column', 'property') then enclosing else '' end as owner",
        "if(second != '', second, first) as name",
        "opener = kind as declares",
    )
    objects = materialize(objects, "mentions")
    object_key = ["definition_id", "kind", "owner", "name"]
    declarations = objects.filter("declares").select(object_key).distinct()
    return skew_join(
        objects.filter("not declares").drop("declares"),
        declarations,
        object_key,
        "left_anti",
    )
