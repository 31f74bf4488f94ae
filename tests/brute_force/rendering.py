"""Reference implementation of TMDL rendering and the full conversion report for a bound ontology."""

import json
import uuid
from collections import Counter

from tests.brute_force.binding import ReferenceBinding
from tests.brute_force.text import to_identifier, trim
from tests.brute_force.values import ID_NAMESPACE, LEADING_ANNOTATIONS


def _quote_name(text: str) -> str:
    return (
        text
        if text.isascii() and text.isidentifier()
        else "'" + text.replace("'", "''") + "'"
    )


def _render_description(text: str | None, indent: str = "") -> list[str]:
    return [
        f"{indent}/// {line}" for line in map(trim, (text or "").splitlines()) if line
    ]


def _render_annotations(annotations: dict, kind: str, indent: str) -> list[str]:
    ordered_names = [
        name
        for name in dict.fromkeys(LEADING_ANNOTATIONS[kind] + sorted(annotations))
        if name in annotations
    ]
    return [
        line
        for name in ordered_names
        for line in (
            f"{indent}annotation {to_identifier(name, 'A')} = {annotations[name]}",
            "",
        )
    ]


class ReferenceRenderer:
    """Renders a bound ontology as TMDL files.

    ``place`` holds the lakehouse and workspace IDs and names, the SQL endpoint and the storage URL.
    """

    def __init__(self, model: ReferenceBinding, place: dict):
        self.model, self.place = model, place
        self.source = _quote_name(f"DirectLake - {place['lakehouse_name'] or ''}")

    def _tag(self, depth: int, *parts: str) -> str:
        return (
            "\t" * depth
            + "lineageTag: "
            + str(uuid.uuid5(ID_NAMESPACE, "\x1f".join([self.model.name, *parts])))
        )

    def _table(self, class_):
        yield from (
            f"table {_quote_name(class_.entity)}",
            self._tag(1, "table", class_.entity),
            "",
        )
        for column in sorted(class_.columns):
            yield from (
                f"\tcolumn {_quote_name(column)}",
                f"\t\tdataType: {class_.columns[column].type}",
            )
            yield from (
                self._tag(2, "column", class_.entity, column),
                f"\t\tsourceColumn: {column}",
                "",
            )
        schema, table = self.model.table_of(class_)
        yield from (
            f"\tpartition {_quote_name(class_.entity)} = entity",
            "\t\tmode: directLake",
            "\t\tsource",
        )
        yield from (f"\t\t\tentityName: {table}", f"\t\t\tschemaName: {schema}")
        yield from (f"\t\t\texpressionSource: {self.source}", "")
        metadata = self.place | {
            "kind": "Lakehouse",
            "time": "2025-01-01T00:00:00.000Z",
        }
        keys = "WorkspaceId ItemId ItemKind ItemName WorkspaceName SqlEndpoint SqlDatabase PinnedAtUtc"
        fields = "workspace_id lakehouse_id kind lakehouse_name workspace_name sql_endpoint lakehouse_name time"
        for key, value in zip(keys.split(), map(metadata.get, fields.split())):
            yield from (
                ()
                if value in (None, "")
                else (f"\t\tannotation ONT_{key} = {value}", "")
            )

    def _entity(self, class_):
        yield from (
            *_render_description(class_.comment),
            f"entity {_quote_name(class_.entity)}",
            self._tag(1, "entity", class_.entity),
        )
        yield from (
            f"\tbackingTable: {_quote_name(class_.entity)}",
            f"\tkeyProperty: {_quote_name(class_.id.label)}",
            "",
        )
        for prop in sorted(
            (prop for prop in class_.columns.values() if prop.exposed),
            key=lambda prop: prop.name,
        ):
            description, annotations = self.model.metadata(prop)
            yield from (
                *_render_description(description, "\t"),
                f"\tproperty {_quote_name(prop.name)}",
                f"\t\tdataType: {prop.type}",
            )
            yield from (
                self._tag(2, "column", class_.entity, prop.column),
                "",
                "\t\tbackingConfiguration",
            )
            yield from (
                f"\t\t\tvalueColumn: {_quote_name(class_.entity)}.{_quote_name(prop.column)}",
                "",
            )
            yield from _render_annotations(
                annotations, "fk" if prop.origin == "fk" else "property", "\t\t"
            )
        yield from (
            line
            for synonym in class_.synonyms
            for line in (f"\tsynonym {_quote_name(synonym)}", "")
        )
        yield from _render_annotations(
            self.model.annotations("class", class_.iri), "class", "\t"
        )

    def _expression(self):
        url = (
            "https://lake.example"
            if self.place.get("storage_url") is None
            else self.place["storage_url"]
        )
        url += f"/{self.place['workspace_id']}/{self.place['lakehouse_id']}"
        yield from (f"expression {self.source} =", "\t\tlet")
        yield f'\t\t    Source = AzureStorage.DataLake("{url}", [HierarchicalNavigation=true])'
        yield from (
            "\t\tin",
            "\t\t    Source",
            self._tag(1, "expression", str(self.place["lakehouse_id"])),
            "",
        )

    def lines(self) -> dict[str, list[str]]:
        entities = self.model.entities
        refs = {
            kind: [f"ref {kind} {_quote_name(class_.entity)}" for class_ in entities]
            for kind in ("table", "entity")
        }
        files = {
            "database.tmdl": ["database", "\tcompatibilityLevel: 1000000", ""],
            "namespaces/default.tmdl": [
                "namespace default",
                "\tlineageTag: default",
                "",
            ],
            "model.tmdl": [
                "model Model",
                "",
                *refs["table"],
                "",
                *refs["entity"],
                "",
                "ref namespace default",
                "",
            ],
            "expressions.tmdl": list(self._expression()),
            **{
                f"tables/{class_.entity}.tmdl": list(self._table(class_))
                for class_ in entities
            },
            **{
                f"entities/{class_.entity}.tmdl": list(self._entity(class_))
                for class_ in entities
            },
        }
        for link, name, backing_name in self.model.named_relationships():
            source = _quote_name(link.source.entity)
            target = _quote_name(link.target.entity)
            files.setdefault("relationships.tmdl", []).extend(
                [
                    f"relationship {_quote_name(backing_name)}",
                    f"\tfromColumn: {source}.{_quote_name(link.bound.column)}",
                ]
                + [f"\ttoColumn: {target}.{_quote_name(link.target.id.column)}", ""]
            )
            files.setdefault("entityRelationships.tmdl", []).extend(
                [
                    *_render_description(link.comment),
                    f"entityRelationship {_quote_name(name)}",
                    f"\tlabel: {name}",
                ]
                + [
                    self._tag(1, "relationship", name),
                    f"\tfromEntity: {source}",
                    f"\ttoEntity: {target}",
                    "",
                ]
                + [
                    "\tbackingConfiguration",
                    f"\t\trelationship: {_quote_name(backing_name)}",
                    "",
                ]
            )
        return files

    def files(self) -> dict[str, str]:
        settings = {
            "metadata": {"type": "Ontology", "displayName": self.model.name},
            "config": {"version": "2.0", "logicalId": str(uuid.UUID(int=0))},
        }
        contents = {
            path: "".join(f"{line}\r\n" for line in lines)
            for path, lines in self.lines().items()
        }
        return contents | {".platform": json.dumps(settings, indent=2)}


def get_report_values(model: ReferenceBinding) -> dict[str, str]:
    """Return the full report's values, keyed by path, for a conversion that was not refused."""
    counts, (not_converted,) = model.report(), model.not_converted_rows()
    values = Counter(
        {"ontologyName": model.name, "verified": str(counts.pop("verified")).lower()}
    )
    paths = """source/classes source/classesWithPhysicalTable source/dataProperties source/objectProperties
        output/entities output/properties output/foreignKeyProperties output/unmappedColumnProperties
        output/relationships skipped/total findings/total unresolved"""
    values.update(dict(zip(paths.split(), list(counts.values())[1:], strict=True)))
    for kind, *_, reason in model.skip_log_rows():
        values.update(
            [f"skipped/byKind/{kind}", f"skipped/byKindAndReason/{kind}:{reason}"]
        )
    values.update(f"findings/byCode/{code}" for code, *_ in model.finding_log_rows())
    names = "meta_classes meta_class_names individuals properties_without_class enumerated_properties".split()
    values = {
        **values,
        **{
            f"source/notConverted/{name}": value
            for name, value in zip(names, not_converted)
            if value
        },
    }
    for entity_no, class_ in enumerate(model.entities, 1):
        exposed_count = sum(prop.exposed for prop in class_.columns.values())
        fields = dict(
            name=class_.entity,
            table=".".join(model.table_of(class_)),
            key=class_.id.label,
            properties=exposed_count,
        )
        values |= {
            f"entities/{entity_no}/{name}": value for name, value in fields.items()
        }
    return {path: str(value) for path, value in values.items()}
