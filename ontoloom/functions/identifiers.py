"""Deterministic IDs and IRI encoding."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontoloom.functions.text import Text, replaced

# UUID namespace and separator for lineage IDs. Do not change either: published items depend on them.
ID_NAMESPACE = uuid.UUID("6f1d7c62-6a3e-4e8e-9a43-0b1c5b7e2f10")
ID_SEPARATOR = "\x1f"


def stable_id(*parts: Text, namespace: uuid.UUID = ID_NAMESPACE) -> Column:
    """Return the version 5 UUID (RFC 9562) of ``parts`` joined with ``ID_SEPARATOR``."""
    digest = F.sha1(
        F.concat(
            F.lit(namespace.bytes), F.concat_ws(ID_SEPARATOR, *parts).cast("binary")
        )
    )
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digest, variant, 17, 1),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "$1-$2-5$3-$4-$5",
    )


def percent_encoded(text: Text) -> Column:
    """Percent-encode every UTF-8 byte of ``text`` except ASCII letters, digits and ``-._~`` (RFC 3986)."""
    return replaced(F.url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~"})


def percent_decode(text: Text) -> Column:
    """Decode the output of :func:`percent_encoded`. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(replaced(text, {"+": "%2B"}))
