"""A small synthetic ontology with its catalog, and brute-force reference models built from a data directory."""

from functools import cache
from ontoloom.sources.rdf_terms import TRIPLE_COLUMNS, Document
from tests.brute_force.binding import ReferenceBinding
from tests.brute_force.text import to_identifier
from tests.helpers import group_rows, read_rows, table
from tests.made_up_ontologies import NAMESPACE, request

# A synthetic ontology and its lakehouse catalog.
FLEET_STATEMENTS = """
<urn:fleet> a owl:Ontology ; rdfs:label "Fleet" .
<urn:m#Depot> a owl:Class ; :physicalClassName "depots" ; :primaryKey "Depot Id" ; :synonyms "Hub; Van's Home" ;
    rdfs:comment "Where vans sleep.\\n\\n  Mostly." .
<urn:m#Van> a owl:Class ; :physicalClassName "vans" ; :primaryKey "Plate" .
<urn:m#id> a owl:DatatypeProperty ; rdfs:domain <urn:m#Depot> ; rdfs:label "Depot Id" ;
    :unit "none" ; :sqlDataType "INT" .
<urn:m#Plate> a owl:DatatypeProperty ; rdfs:domain <urn:m#Van> .
<urn:m#paint> a owl:DatatypeProperty ; rdfs:domain <urn:m#Van> ; rdfs:label "Paint, \\"RAL\\"" .
<urn:m#Van_ParksAt_Depot> a owl:ObjectProperty ; rdfs:domain <urn:m#Van> ; rdfs:range <urn:m#Depot> ;
    :joinCondition "vans.homeId = depots.depotId" .
"""
FLEET_TURTLE = (
    f"PREFIX : <{NAMESPACE}> PREFIX owl: <owl:> PREFIX rdfs: <rdfs:>{FLEET_STATEMENTS}"
)
FLEET_COLUMNS = [
    ("depots", "Depot Id", "int"),
    ("vans", "Plate", "varchar(8)"),
    ("vans", "Home Id", "bigint"),
]
LAKEHOUSE = dict(
    lakehouse_id=1, workspace_id=9, lakehouse_name="Yard", schema_enabled=False
)


def _to_triple_rows(document: Document) -> list[dict]:
    return [
        dict(zip(TRIPLE_COLUMNS, triple), ontology_id=1) for triple in document.triples
    ]


@cache
def sample_models(data_dir: str) -> list[ReferenceBinding]:
    triples = group_rows(read_rows(data_dir, "triples"), "ontology_id")
    columns = group_rows(read_rows(data_dir, "catalog_columns"), "lakehouse_id")
    return [
        ReferenceBinding(row, triples[row["ontology_id"]], columns[row["lakehouse_id"]])
        for row in read_rows(data_dir, "ontologies")
    ]
