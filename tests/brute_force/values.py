"""Type mappings, annotation names and keywords used by the reference implementations.

These are duplicated rather than imported, so that a wrong entry in the library cannot leak into the expected results.
"""

import uuid

WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
ID_NAMESPACE = uuid.UUID("6f1d7c62-6a3e-4e8e-9a43-0b1c5b7e2f10")
VALIDATION_SWITCHES = [
    "skip_missing_tables",
    "skip_missing_columns",
    "case_sensitive",
    "fuzzy_columns",
]
OBJECT_KINDS = "table column entity property entityRelationship expression namespace relationship partition".split()

LOGICAL_TYPE_OF = {
    **dict.fromkeys(
        "string char varchar nchar nvarchar text ntext uniqueidentifier".split(),
        "string",
    ),
    **dict.fromkeys(
        "integer int long bigint short smallint byte tinyint".split(), "int64"
    ),
    **dict.fromkeys(
        "double float real decimal numeric number money smallmoney".split(), "double"
    ),
    **dict.fromkeys(
        "date timestamp timestamp_ntz datetime datetime2 smalldatetime datetimeoffset".split(),
        "dateTime",
    ),
    **dict.fromkeys("boolean bool bit".split(), "boolean"),
}
DECLARED_TYPE_OF = {
    **dict.fromkeys(
        "integer int long short byte unsignedInt unsignedLong".split(), "int64"
    ),
    **dict.fromkeys(
        "nonNegativeInteger positiveInteger negativeInteger nonPositiveInteger".split(),
        "int64",
    ),
    **dict.fromkeys("decimal double float".split(), "double"),
    **dict.fromkeys("date dateTime dateTimeStamp".split(), "dateTime"),
    "boolean": "boolean",
}
DELTA_TYPE_OF = {
    **dict.fromkeys("varchar nvarchar char nchar uniqueidentifier".split(), "string"),
    **dict(
        int="integer",
        bigint="long",
        smallint="short",
        tinyint="byte",
        float="double",
        real="float",
    ),
    **dict(
        bit="boolean",
        datetime2="timestamp",
        datetime="timestamp",
        date="date",
        varbinary="binary",
    ),
}
LEADING_ANNOTATIONS = {
    "class": """label classId subjectArea classRootDomain classParentDomain sidClass classBusinessGrain
        classNaturalGrain primaryKey classHierarchyName classHierarchyLevel classType physicalClassName""".split(),
    "property": """dataPropertyId physicalDataPropertyName subjectArea sqlDataType classification
        aggregationAllowedFlag measureClassification timeRole mandatoryOptionalInd synonyms glossaryTerm
        businessRule enumerationValues""".split(),
    "fk": "physicalDataPropertyName classification references objectProperty joinCondition cardinality".split(),
}
