"""RDF terms and the grammar patterns shared by the RDF file formats."""

import re
from itertools import count
from typing import NamedTuple
from urllib.parse import urljoin

TRIPLE_COLUMNS = ["s", "s_kind", "p", "o", "o_kind", "datatype", "lang"]

# Standard vocabulary namespaces, keyed by the prefix used in the triple tables.
STANDARD_NAMESPACES = {
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs:": "http://www.w3.org/2000/01/rdf-schema#",
    "owl:": "http://www.w3.org/2002/07/owl#",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
    "skos:": "http://www.w3.org/2004/02/skos/core#",
}

# Terminals of the W3C Turtle and N-Triples grammars, as regexes compatible with both Java and Python.
NAME_START_CHARS = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c\u200d\u2070-\u218f"
    "\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
NAME_CHARS = NAME_START_CHARS + "_\\-0-9\u00b7\u0300-\u036f\u203f\u2040"
# Match only escapes for valid characters: surrogates must be paired, and U+10FFFF is the maximum code point.
UNICODE_ESCAPE_PATTERN = (
    r"\\u(?i:(?!d[89a-f])[0-9a-f]{4})"
    r"|\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})"
    r"|\\U(?i:(?!0000d[89a-f])00(?:0[0-9a-f]|10)[0-9a-f]{4})"
)
STRING_ESCAPE_PATTERN = rf"""\\[tbnrf"'\\]|{UNICODE_ESCAPE_PATTERN}"""
IRI_FORBIDDEN_CHARS = r'\x00-\x20<>"{}|^`\\'
IRI_PATTERN = rf"<(?:[^{IRI_FORBIDDEN_CHARS}]++|{UNICODE_ESCAPE_PATTERN})*+>"
LANGUAGE_TAG_PATTERN = "@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
CONTROL_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}

_SCHEME_PATTERN = re.compile("[A-Za-z][A-Za-z0-9+.-]*:")


class Term(NamedTuple):
    """An IRI, a blank node or a literal."""

    value: str
    kind: str = "iri"
    datatype: str | None = None
    lang: str | None = None


class Document:
    """The distinct triples of one file, as tuples in the order of ``TRIPLE_COLUMNS``."""

    def __init__(self):
        self.triples: dict[tuple, None] = {}
        self.default_namespace: str | None = None
        self._numbers = count(1)
        self._labelled: dict[str, Term] = {}

    def add(self, subject: Term, predicate: str, obj: Term) -> None:
        self.triples[(subject.value, subject.kind, predicate, *obj)] = None

    def blank(self, label: str | None = None) -> Term:
        """Get or create a blank node. All nodes are renumbered, so labeled and anonymous ones never collide."""
        if label in self._labelled:
            return self._labelled[label]
        node = Term(f"_:b{next(self._numbers)}", "bnode")
        if label is not None:
            self._labelled[label] = node
        return node

    def collection(self, members: list[Term]) -> Term:
        """Add ``members`` as an RDF collection (a linked list) and return its head."""
        head = Term("rdf:nil")
        for member in reversed(members):
            node = self.blank()
            self.add(node, "rdf:first", member)
            self.add(node, "rdf:rest", head)
            head = node
        return head


def resolve_iri(base: str | None, iri: str) -> str:
    """Resolve ``iri`` against ``base``. Return it unchanged if it is already absolute or there is no base."""
    if not base or _SCHEME_PATTERN.match(iri):
        return iri
    # urljoin drops empty fragments and only resolves known schemes, so handle the fragment and scheme separately.
    path, fragment_sep, fragment = iri.partition("#")
    scheme, scheme_sep, rest = base.partition("#")[0].partition("://")
    resolved = (
        scheme + urljoin(f"http://{rest}", path).removeprefix("http")
        if scheme_sep
        else urljoin(scheme, path)
    )
    return resolved + fragment_sep + fragment
