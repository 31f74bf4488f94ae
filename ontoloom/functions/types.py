"""The five logical types of a bound model, and how physical and declared types map to them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ontoloom.functions.rules import first_match
from ontoloom.functions.text import Text, trimmed

# Logical type -> the Delta, Spark and SQL type names that bind to it.
PHYSICAL_TYPES = {
    "string": "string char varchar nchar nvarchar text ntext uniqueidentifier",
    "int64": "integer int long bigint short smallint byte tinyint",
    "double": "double float real decimal numeric number money smallmoney",
    "dateTime": "date timestamp timestamp_ntz datetime datetime2 smalldatetime datetimeoffset",
    "boolean": "boolean bool bit",
}

# Logical type -> the XML Schema datatypes that map to it. Any other range maps to string.
XSD_RANGES = {
    "int64": "integer int long short byte nonNegativeInteger positiveInteger negativeInteger "
    "nonPositiveInteger unsignedInt unsignedLong",
    "double": "decimal double float",
    "dateTime": "date dateTime dateTimeStamp",
    "boolean": "boolean",
}

# Delta type -> the names that a SQL endpoint reports for it.
SQL_TYPES = {
    "string": "varchar nvarchar char nchar uniqueidentifier",
    "integer": "int",
    "long": "bigint",
    "short": "smallint",
    "byte": "tinyint",
    "double": "float",
    "float": "real",
    "boolean": "bit",
    "timestamp": "datetime2 datetime",
    "date": "date",
    "binary": "varbinary",
}

# Logical type -> its Spark storage type, and its RDF literal datatype.
SPARK_TYPES = {
    "string": "string",
    "int64": "bigint",
    "double": "double",
    "dateTime": "timestamp_ntz",
    "boolean": "boolean",
}
LITERAL_TYPES = {
    "string": "xsd:string",
    "int64": "xsd:integer",
    "double": "xsd:double",
    "dateTime": "xsd:dateTime",
    "boolean": "xsd:boolean",
}

KEY_TYPES = ("string", "int64")


def _look_up_type(name: Column, type_mapping: Mapping[str, str]) -> Column:
    return first_match(
        {
            target_type: name.isin(aliases.split())
            for target_type, aliases in type_mapping.items()
        }
    )


def base_type(data_type: Text) -> Column:
    """Lowercase a physical type and strip its parameters. A null type defaults to ``string``."""
    return F.substring_index(
        F.lower(trimmed(F.coalesce(data_type, F.lit("string")))), "(", 1
    )


def logical_type(data_type: Text) -> Column:
    """Map a physical type to its logical type, or to null if it can't be bound, such as ``binary``."""
    return _look_up_type(base_type(data_type), PHYSICAL_TYPES)


def declared_type(xsd_range: Column) -> Column:
    """Map an unprefixed XML Schema datatype to its logical type, defaulting to ``string``."""
    return _look_up_type(xsd_range, XSD_RANGES).otherwise("string")


def delta_type(sql_type: Column) -> Column:
    """Map a SQL type to its Delta type name. Unmapped types are only trimmed and lowercased."""
    return _look_up_type(base_type(sql_type), SQL_TYPES).otherwise(
        F.lower(trimmed(sql_type))
    )


def literal_type(logical_type_name: Column) -> Column:
    """Map a logical type to its RDF literal datatype."""
    return first_match(
        {
            datatype: logical_type_name == name
            for name, datatype in LITERAL_TYPES.items()
        }
    )


def logical_type_of(data_type: DataType) -> str | None:
    """Return the logical type of a Spark ``DataType``, or ``None`` if it has none."""
    return next(
        (
            key
            for key, aliases in PHYSICAL_TYPES.items()
            if data_type.typeName() in aliases.split()
        ),
        None,
    )
