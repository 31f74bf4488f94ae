"""Test the RDF readers and writer. All documents are synthetic, and some are deliberately malformed."""

import json
import re
from xml.sax.saxutils import escape, quoteattr

import pytest

from ontoloom.plans.ingest import ingest_documents, ingest_ntriples
from ontoloom.queries import files
from ontoloom.sources.rdf_terms import resolve_iri
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    read_rows,
    table,
    collect_tuples,
    write_tables,
)

_TURTLE = """
@prefix : <urn:x#> . @base <http://example.org/a/b> .
<c#d> a :Depot ; :name "Dépôt"@fr, "plain" ; :size 12 ; :open true ;
    :owner [ :name "anon" ] ; :stops ( :one :two ) ; :twin <../e> .
<../e> :twin <c#d> .
"""
_RDFXML = """<?xml version="1.0" encoding="utf-8"?>
<!DOCTYPE r:RDF [<!ENTITY x "urn:x#">]>
<r:RDF xmlns:r="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:x="urn:x#" xml:base="http://example.org/a/c">
  <x:Depot r:ID="d" x:name="plain">
    <x:name xml:lang="fr">D&#233;pôt</x:name>
    <x:size r:datatype="xsd:integer">12</x:size>
    <x:open r:datatype="xsd:boolean">true</x:open>
    <x:owner r:parseType="Resource"><x:name>anon</x:name></x:owner>
    <x:stops r:parseType="Collection"><r:Description r:about="&x;one"/><r:Description r:about="&x;two"/></x:stops>
    <x:twin><r:Description r:about="/e"><x:twin r:resource="#d"/></r:Description></x:twin>
  </x:Depot>
</r:RDF>"""
_JSONLD = {
    "@context": {
        "@vocab": "urn:x#",
        "@base": "http://example.org/a/b",
        "x": "urn:x#",
        "id": "@id",
        "ignored": None,
        "stops": {"@id": "x:stops", "@container": "@list", "@type": "@id"},
        "twinOf": {"@reverse": "twin"},
    },
    "id": "c#d",
    "@type": "Depot",
    "name": [{"@value": "Dépôt", "@language": "fr"}, "plain", None],
    "x:size": 12,
    "open": True,
    "ignored": 1,
    "owner": {"name": "anon"},
    "stops": ["x:one", "x:two"],
    "twin": {"@id": "../e"},
    "twinOf": {"@id": "/e"},
}


def _make_ontology_files_df(spark, **bodies_by_extension: str):
    rows = [
        dict(file_id=file_id, lakehouse_id=1, file_path=f"a.{extension}", body=body)
        for file_id, (extension, body) in enumerate(bodies_by_extension.items())
    ]
    return table(spark, "ontology_files", rows)


def test_resolves_relative_iris():
    assert resolve_iri(None, "a#b") == "a#b"
    assert resolve_iri("http://h/a/b#old", "#") == "http://h/a/b#"
    assert resolve_iri("lake://h/a/b", "../c") == "lake://h/c"
    assert resolve_iri("urn:model", "#c") == "urn:model#c"


def test_malformed_documents_are_quarantined_without_failing_ingestion(spark, tmp_path):
    bodies = dict(
        txt="\ufeff" + _TURTLE,
        OWL=_RDFXML[:-9],
        jsonld='{"@context": "urn:remote"}',
        json='{"@id": "\\ud800"}',
    )
    result = ingest_documents(
        _make_ontology_files_df(spark, **bodies, ttl="<s> <p> " + "(" * 9999),
        str(tmp_path),
    )
    assert_same_rows(
        result.groupBy("file_id", "rejected").count(),
        [(0, False, 14), *((file_id, True, 1) for file_id in range(1, 5))],
    )
    assert all(
        error
        for (error,) in collect_tuples(
            spark.read.parquet(f"{tmp_path}/v000001/triples/rejected=true"), "error"
        )
    )


def test_ingest_ntriples_parses_valid_lines_and_rejects_invalid_lines(spark, tmp_path):
    long_text = 'ab\\"' * 30_000
    valid_lines = {
        "<s><p><o>.": ("s", "iri", "p", "o", "iri", None, None),
        "\t_:a.b <p> _:c. # <x> .": ("_:a.b", "bnode", "p", "_:c", "bnode", None, None),
        r'<s\u0020> <p> " \\u0041\t\uD842\uDFB7\U0000FEFF\'"@de-CH .': (
            "s ",
            "iri",
            "p",
            " \\u0041\t𠮷\ufeff'",
            "literal",
            None,
            "de-CH",
        ),
        '<> <p> ""^^<t> .': ("", "iri", "p", "", "literal", "t", None),
        '<s> <p> "_:# " .': ("s", "iri", "p", "_:# ", "literal", None, None),
        f'<s> <p> "{long_text}" .': (
            "s",
            "iri",
            "p",
            'ab"' * 30_000,
            "literal",
            None,
            None,
        ),
    }
    invalid_lines = [
        "<s> <p> <o>",
        '"s" <p> <o> .',
        "<s> _:p <o> .",
        "<s t> <p> <o> .",
        "<s> <p> <o> . x",
        "<s> <p> 1 .",
    ]
    invalid_lines += [
        r'<s> <p> "\x" .',
        r'<s> <p> "\udc00" .',
        r'<s> <p> "\U00110000" .',
        '<s> <p> "o"@en^^<t> .',
    ]
    lines = [*valid_lines, *invalid_lines]
    result = ingest_ntriples(
        _make_ontology_files_df(
            spark, NT="# header\r\n \t\r" + "\n".join(lines) + "\n"
        ),
        str(tmp_path),
    )
    expected = [
        (
            (0, line_no, None, *valid_lines[line], False)
            if line in valid_lines
            else (0, line_no, line, *[None] * 7, True)
        )
        for line_no, line in enumerate(lines, 3)
    ]
    assert_same_rows(result, expected)


def test_scan_queries_cover_all_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_file = group_rows(
        collect_dicts(
            files.turtle_scan(spark, data_dir).union(
                files.rdfxml_jsonld_scan(spark, data_dir)
            )
        ),
        "file_id",
    )
    documents = [
        row
        for row in read_rows(data_dir, "ontology_files")
        if not row["file_path"].lower().endswith(".nt")
    ]
    assert rows_by_file.keys() == {row["file_id"] for row in documents}
    for document in documents:
        rows = rows_by_file[document["file_id"]]
        if not rows[0]["rejected"]:
            assert (
                0
                < sum(row["o"] == "owl:DatatypeProperty" for row in rows)
                <= document["body"].count("owl:DatatypeProperty")
            )
            assert all((row["s"] is None) == (row["s_kind"] == "bnode") for row in rows)
    assert (
        sum(rows[0]["rejected"] for rows in rows_by_file.values()) < len(documents) / 5
    )


def test_edge_case_literals_are_preserved_in_all_document_formats(spark, tmp_path):
    texts = [
        "",
        "  ",
        'a "b" \\n\\',
        "line\r\nbreak\ttab",
        "é𠮷 <&> ]]> # ; .",
        "'''",
        "007",
        "x" * 20_000,
    ]
    literals = [
        (text, *tags)
        for text in texts
        for tags in ((None, None), ("urn:type", None), (None, "de-CH"))
    ]
    turtle_lines = []
    xml_elements = []
    jsonld_nodes = []
    for text, datatype, lang in literals * 2:
        suffix = f"^^<{datatype}>" if datatype else f"@{lang}" if lang else ""
        turtle_lines.append(f"<urn:x#é> <urn:x#p> {json.dumps(text)}{suffix} .")
        attribute = (
            f"r:datatype={quoteattr(datatype)}"
            if datatype
            else f"xml:lang={quoteattr(lang or '')}"
        )
        xml_elements.append(
            f"<x:p {attribute}>{escape(text, {chr(13): '&#13;'})}</x:p>"
        )
        jsonld_nodes.append(
            {
                "@id": "urn:x#é",
                "urn:x#p": {"@value": text, "@type": datatype, "@language": lang},
            }
        )
    bodies = {
        "a.ttl": "\n".join(turtle_lines),
        "a.XML": f'<r:Description xmlns:r="rdf:" xmlns:x="urn:x#" r:about="urn:x#é">{"".join(xml_elements)}</r:Description>',
        "a.json": json.dumps(jsonld_nodes),
    }
    rows = [
        dict(file_id=file_id, file_path=path, body=body)
        for file_id, (path, body) in enumerate(bodies.items())
    ]
    data_dir = write_tables(tmp_path, ontology_files=rows)
    triples = [
        ("urn:x#é", "iri", "urn:x#p", text, "literal", *tags, False)
        for text, *tags in literals
    ]
    assert_same_rows(
        files.turtle_scan(spark, data_dir), [(0, *triple) for triple in triples]
    )
    assert_same_rows(
        files.rdfxml_jsonld_scan(spark, data_dir),
        [(file_id, *triple) for file_id in (1, 2) for triple in triples],
    )
