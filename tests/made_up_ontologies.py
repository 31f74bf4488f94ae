"""Random synthetic ontologies and catalogs. A small pool of similar names exercises every rule and tie-breaker."""

import random
from dataclasses import asdict

from ontoloom.ontology.options import BindOptions

NAMESPACE = "urn:terms/"

_CLASSES = [
    "Depot",
    "depot",
    "Parcel",
    "Route",
    "Van",
    "9Lives",
    "Склад",
    "倉庫",
    "Has_Depot",
    "HasDepot",
    "",
]
_TABLES = ["depot", "DEPOT", "parcel", "route", "straße", "STRASSE", "van"]
_SCHEMAS = ["gold", "Gold", "raw", None]
_LABELS = [
    "Owner Id",
    "owner id",
    "Owner Id 2",
    "SLA Tier",
    "Straße",
    "Depot",
    "Größe",
    "区分",
    "Rate's",
    "ΟΔΟΣ",
]
_COLUMNS = [
    *_LABELS,
    *[
        "ownerId",
        "OWNER_ID",
        "Owner_Id",
        "owner.id",
        "owner.id.2",
        "slaTier",
        "sla tier",
        "STRASSE",
        "Strae",
    ],
    *["備考", "ownrId", "SLA/Tier", "x%y*~+", "Size", "ID", "οδος", "_2", "摘要"],
]
_FOREIGN_KEYS = [
    "ownerId",
    "OWNERID",
    "owner_id",
    "ownerId2",
    "slaTier",
    "straße",
    "区分",
    "Id",
    "size",
]
_TYPES = ["string"] * 6 + [
    "long",
    " BigInt ",
    None,
    "decimal(9,2)",
    "decimal (9,2)",
    "binary",
    "date",
    "BOOL",
]
_TEXTS = [
    "plain",
    "  padded ",
    "two\r\n  lines",
    "",
    " ",
    'say "hi" \\ 𠮷',
    "tab\there",
]
_RELATIONSHIP_NAMES = [
    "Has",
    "has",
    "Has-2",
    "Has_2",
    "Has-2-2",
    "Has-3",
    "Has_Depot",
    "_Depot",
    "связь",
    "7up",
    "Depot",
    "",
    "2",
]


def request(ontology_id: int, **overrides) -> dict:
    """Build an ontology request row from the default options, with ``overrides`` applied."""
    options = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(BindOptions()).items()
    }
    metadata = dict(
        ontology_id=ontology_id,
        display_name=None,
        lakehouse_id=None,
        replaces_id=None,
        vocab_ns=NAMESPACE,
    )
    return options | metadata | overrides


def make_triple(
    ontology_id: int, s: str, p: str, o: str, o_kind: str | None = None
) -> dict:
    """Build a triple row, inferring term kinds from prefixes. A predicate's leading colon expands to ``NAMESPACE``."""

    def infer_kind(term: str) -> str:
        return (
            "bnode"
            if term.startswith("_:")
            else "iri" if term.startswith(("urn:", "owl:", "xsd:")) else "literal"
        )

    predicate = NAMESPACE + p[1:] if p.startswith(":") else p
    return dict(
        ontology_id=ontology_id,
        s=s,
        s_kind=infer_kind(s),
        p=predicate,
        o=o,
        o_kind=o_kind or infer_kind(o),
    )


class _OntologyGenerator:
    def __init__(self, ontology_id: int):
        self.id = ontology_id
        self.random = random.Random(ontology_id)
        self.triples = []
        self.tables = {}

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, probability: float, items: list) -> list:
        return (
            self.random.sample(items, self.random.randint(1, len(items)))
            if self.maybe(probability)
            else []
        )

    def state(
        self, s: str, p: str, choices: list[str], probability: float = 1.0
    ) -> None:
        while self.maybe(probability):
            self.triples.append(make_triple(self.id, s, p, self.random.choice(choices)))
            probability = 0.1

    def describe(self, s: str) -> None:
        self.state(s, "rdfs:comment", _TEXTS, 0.4)
        for name in (
            "label",
            "classId",
            "Odd name>",
            "classification",
            "enumerationValues",
            "references",
        ):
            self.state(s, f":{name}", [*_TEXTS, "urn:a#Link"], 0.1)

    def request(self, count: int) -> dict:
        flags = {
            name: self.maybe(0.7 if default else 0.35)
            for name, default in asdict(BindOptions()).items()
            if isinstance(default, bool)
        }
        return request(
            self.id,
            **flags,
            display_name=self.random.choice(
                [None, "", "Shared", "Shared", f"Model {self.id}"]
            ),
            lakehouse_id=self.random.choice([None, 999, *[self.id // 2] * 10]),
            replaces_id=self.random.choice(
                [None, self.id, self.random.randrange(count + 5)]
            ),
            vocab_ns=self.random.choice([NAMESPACE] * 4 + ["", None]),
            search_schemas=self.some(0.4, ["GOLD", "raw", "Raw", "gold", "nowhere"]),
            include_entities=self.some(
                0.1, ["DEPOT", "parcel", "strasse", "van", None, ""]
            ),
            exclude_entities=self.some(0.2, ["route", " van", None]),
            subject_areas=self.some(0.1, ["sales", "", None]),
            annotation_exclude=self.some(
                0.3, ["CLASSID", "label", "cardinality", None]
            ),
            entity_naming=self.random.choice(["local", "label"]),
            column_naming=self.random.choice(["label", "physical"]),
        )

    def add_class(self) -> None:
        iri = self.random.choice(["urn:a#", "urn:b/"]) + self.random.choice(_CLASSES)
        self.state(iri, "rdf:type", ["owl:Class"])
        self.state(
            iri, "rdfs:label", ["Main Depot", " Van ", "Склад", "", "Parcel"], 0.4
        )
        self.state(
            iri,
            ":physicalClassName",
            [self.tables.setdefault(iri, self.random.choice(_TABLES))],
            0.95,
        )
        self.state(
            iri,
            ":primaryKey",
            ["Id"] * 25 + ["id + ID,", "Id, Depot", "Owner Id", " "],
            0.97,
        )
        self.state(iri, ":subjectArea", ["Sales", "Fleet"], 0.6)
        self.state(
            iri,
            ":synonyms",
            ["Van; van ;Hub", ";", "parcel;Main  Depot", "ΟΔΟΣ;It's"],
            0.4,
        )
        self.state(
            self.random.choice(["_:instance", "urn:a#instance"]),
            "rdf:type",
            [iri],
            0.05,
        )
        self.describe(iri)
        self.add_property(f"{iri}_key", iri, ["Id"], ["id", "key"])
        for index in range(self.random.randrange(7)):
            self.add_property(f"{iri}_{index}", iri, _LABELS, _COLUMNS)

    def add_property(
        self, iri: str, domain: str, labels: list[str], physical_names: list[str]
    ) -> None:
        self.state(iri, "rdf:type", ["owl:DatatypeProperty"])
        self.state(iri, "rdfs:domain", [domain], 0.97)
        self.state(iri, "rdfs:domain", [*self.tables, "urn:a#Unknown"], 0.1)
        self.state(iri, "rdfs:label", labels, 0.97)
        self.state(iri, ":physicalDataPropertyName", physical_names, 0.7)
        self.state(
            iri,
            "rdfs:range",
            ["xsd:string"] * 5 + ["xsd:long", "urn:x#date", "xsd:Boolean", "_:range"],
            0.8,
        )
        self.state(
            iri,
            ":hasEnumerationValue",
            ["a", "A", " b", "", "_:named", "_:labelled", "urn:a#nothing"],
            0.2,
        )
        self.state(iri, ":hasEnumerationValue", ["ß", "st", "_:named"], 0.1)
        self.describe(iri)

    def add_link(self) -> None:
        iri = (
            f"urn:{self.random.randrange(12)}#{self.random.choice(_RELATIONSHIP_NAMES)}"
        )
        source, target = self.random.choices(list(self.tables), k=2)
        source_key = f"{self.tables[source]}.{self.random.choice(_FOREIGN_KEYS)}"
        target_table = self.random.choice([self.tables[target]] * 9 + ["other"])
        target_column = self.random.choice(["Id", "i_d", "key", "ID", "size"])
        join_keys = [source_key, f"{target_table}.{target_column}"]
        self.random.shuffle(join_keys)
        join_templates = ["{} = {}"] * 8 + [
            " gold.{}\n={} ",
            "{} == {}",
            "{} = {} and a.b = c.d",
        ]
        self.state(iri, "rdf:type", ["owl:ObjectProperty"])
        self.state(iri, "rdfs:domain", [source], 0.97)
        self.state(iri, "rdfs:range", [target] * 20 + ["_:union", "urn:a#Unknown"])
        self.state(
            iri,
            ":joinCondition",
            [self.random.choice(join_templates).format(*join_keys)],
            0.95,
        )
        self.state(iri, ":cardinality", ["N:1", " "], 0.5)
        self.describe(iri)

    def ontology(self) -> list[dict]:
        self.state("urn:model/#", "rdf:type", ["owl:Ontology"], 0.7)
        self.state(
            "urn:model/#", "rdfs:label", ["2024 Fleet (draft)", " ", "Модель"], 0.8
        )
        self.state(
            f"{NAMESPACE}physicalClassName", "rdf:type", ["owl:AnnotationProperty"], 0.6
        )
        self.state("_:named", ":enumerationValue", ["Named"])
        self.state("_:labelled", "rdfs:label", ["labelled"])
        self.triples.append(
            make_triple(self.id, "urn:a#OnlyAsText", "rdf:type", "owl:Class", "literal")
        )
        for _ in range(self.random.randint(1, 7)):
            self.add_class()
        for _ in range(self.random.randrange(35)):
            self.add_link()
        return self.triples

    def lakehouse(self) -> list[dict]:
        rows = []
        for schema, name in dict.fromkeys(
            (self.random.choice(_SCHEMAS), name)
            for name in _TABLES + _TABLES[:2]
            if self.maybe(0.85)
        ):
            table = dict(lakehouse_id=self.id, table_schema=schema, table_name=name)
            column_names = (
                ["Id", *self.random.sample(_COLUMNS, self.random.randrange(14))]
                if self.maybe(0.93)
                else []
            )
            types = {
                col: (
                    "string"
                    if col == "Id" and self.maybe(0.7)
                    else self.random.choice(_TYPES)
                )
                for col in column_names
            }
            columns = [
                dict(
                    ordinal=self.random.randint(1, 9),
                    column_name=col,
                    data_type=types[col],
                )
                for col in column_names
            ]
            rows += [
                table | column
                for column in columns
                or [dict(ordinal=0, column_name=None, data_type=None)]
            ]
        return rows + rows[::7]


def generate_tables(count: int) -> dict[str, list[dict]]:
    """Deterministically generate ``count`` ontologies with their triples and catalogs."""
    generators = [_OntologyGenerator(ontology_id) for ontology_id in range(count)]
    return dict(
        ontologies=[generator.request(count) for generator in generators]
        + [request(count, lakehouse_id=0)],
        triples=[row for generator in generators for row in generator.ontology()]
        + _OntologyGenerator(-1).ontology(),
        catalog_columns=[
            row
            for generator in generators[: count // 2]
            for row in generator.lakehouse()
        ],
    )
