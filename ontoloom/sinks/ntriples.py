"""N-Triples serialization."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.text import replaced
from ontoloom.sinks.tables import rebalance_by_key, union_for_write
from ontoloom.sources.rdf_terms import IRI_FORBIDDEN_CHARS

_LITERAL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"}


def bracketed(iri: Column) -> Column:
    """Wrap an IRI in angle brackets, escaping forbidden characters."""
    forbidden = f"[{IRI_FORBIDDEN_CHARS}]"
    tokens = F.transform(
        F.regexp_extract_all(iri, F.lit(f"[^{IRI_FORBIDDEN_CHARS}]+|{forbidden}"), 0),
        lambda token: F.when(
            token.rlike(forbidden), F.format_string(r"\u%04X", F.ascii(token))
        ).otherwise(token),
    )
    return F.concat(
        F.lit("<"),
        F.when(iri.rlike(forbidden), F.array_join(tokens, "")).otherwise(iri),
        F.lit(">"),
    )


def format_ntriples_line(
    columns: Collection[str], format_iri: Callable[[Column], Column] = bracketed
) -> Column:
    """Serialize a triple from ``s``, ``p``, ``o`` and ``o_kind``, plus ``lang`` and ``datatype`` if in ``columns``."""

    def format_node(term: Column) -> Column:
        return F.when(term.startswith("_:"), term).otherwise(format_iri(term))

    suffixes = {
        "lang": F.concat(F.lit("@"), "lang"),
        "datatype": F.concat(F.lit("^^"), format_iri(F.col("datatype"))),
    }
    suffix = F.coalesce(
        *(expr for name, expr in suffixes.items() if name in columns), F.lit("")
    )
    literal = F.concat(F.lit('"'), replaced("o", _LITERAL_ESCAPES), F.lit('"'), suffix)
    object_term = F.when(F.col("o_kind") == "literal", literal).otherwise(
        format_node(F.col("o"))
    )
    return F.concat_ws(
        " ", format_node(F.col("s")), format_iri(F.col("p")), object_term, F.lit(".")
    )


def write_partitioned_ntriples(dfs: Sequence[DataFrame], path: str, key: str) -> None:
    """Write the triples of all ``dfs`` as N-Triples, partitioned by ``key``."""
    lines = [
        rebalance_by_key(triples, key).select(
            key, format_ntriples_line(triples.columns).alias("line")
        )
        for triples in dfs
    ]
    union_for_write(lines).write.partitionBy(key).text(path)


def write_ntriples(
    triples: DataFrame, path: str, partition_col: str | None = None
) -> None:
    """Write one line per triple, serialized with :func:`format_ntriples_line`.

    With ``partition_col``, each value of that column gets a directory, which has multiple files only if it is large.
    """
    if partition_col:
        write_partitioned_ntriples([triples], path, partition_col)
    else:
        triples.select(format_ntriples_line(triples.columns).alias("line")).write.text(
            path
        )
