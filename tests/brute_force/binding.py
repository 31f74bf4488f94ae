"""Reference implementation for binding an ontology to its lakehouse.

Each ``*_rows`` method returns the expected rows for the query of the same name.
"""

import uuid
from collections import Counter, defaultdict
from types import SimpleNamespace
from urllib.parse import quote

from tests.brute_force.ontology import Ontology
from tests.brute_force.text import (
    strip_non_alphanumeric,
    allocate_unique_name,
    collapse_whitespace,
    edit_distance,
    first_true_condition,
    to_identifier,
    is_plain_name,
    logical,
    normal,
    humanize_name,
)
from tests.brute_force.values import ID_NAMESPACE, VALIDATION_SWITCHES

_UNMATCHED_STATUSES = ("case_mismatch", "not_found")
_NO_MATCH = SimpleNamespace(status=None, column=None, type=None, closest=None)


def _get_true_conditions(**conditions) -> list[str]:
    return [name for name, is_true in conditions.items() if is_true]


class ReferenceBinding(Ontology):
    def __init__(self, request: dict, triples: list[dict], catalog: list[dict]):
        super().__init__(request, triples)
        self.tables = {}
        for row in sorted(
            catalog, key=lambda row: (row["ordinal"], row["column_name"] or "")
        ):
            columns = self.tables.setdefault(
                (row["table_schema"], row["table_name"]), {}
            )
            if row["column_name"] is not None:
                columns.setdefault(row["column_name"], row)

        self.in_turn = sorted(self.classes.values(), key=lambda c: (c.local, c.iri))
        self.entities = []
        for c in self.in_turn:
            self._find_table(c)
            self._place_properties(c)
            self._judge_class(c)
        self.relationships = []
        for link in self.links:
            self._check_link(link)
            link.bound = None if link.fault else self._bind_link(link)
        self.spares = [
            orphan_fk for link in self.links if (orphan_fk := self._recover(link))
        ]
        for c in self.entities:
            self._complete(c)

    def _find_table(self, c) -> None:
        schemas = [name and name.lower() for name in self.options.search_schemas]
        candidates = [
            key
            for key in self.tables
            if not schemas or key[0] is None or key[0].lower() in schemas
        ]
        name_matches = [
            key
            for key in candidates
            if c.table and key[1].casefold() == c.table.casefold()
        ]
        c.hits = [key for key in name_matches if key[1] == c.table] or name_matches
        if schemas and c.hits:
            best = min(
                c.hits,
                key=lambda key: (
                    (-1, "")
                    if key[0] is None
                    else (schemas.index(key[0].lower()), key[0])
                ),
            )
            c.hits = [key for key in c.hits if key[0] == best[0]]
        c.hit = c.hits[0] if len(c.hits) == 1 else (None, None)
        status = first_true_condition(
            not_found=not c.hits,
            ambiguous=len(c.hits) > 1,
            found=c.hit[1] == c.table,
            case=True,
        )
        c.status = status if c.table and self.options.lakehouse_id is not None else None
        c.accepted = c.status == "found" or (
            c.status == "case" and not self.options.case_sensitive
        )
        c.physical = self.tables[c.hit] if c.accepted else {}

    def _match(self, c, candidates: list[str]) -> SimpleNamespace:
        if not c.physical:
            return _NO_MATCH
        attempts = (
            (
                tier,
                candidate,
                [
                    name
                    for name in c.physical
                    if key_fn(name) and key_fn(name) == key_fn(candidate)
                ],
            )
            for tier, key_fn in (
                ("exact", str),
                ("case", str.casefold),
                ("fuzzy", normal),
            )
            for candidate in candidates
        )
        tier, candidate, matches = next(
            (attempt for attempt in attempts if attempt[2]), (None, None, [])
        )
        case_sensitive = self.options.case_sensitive
        filtered = [
            name
            for name in matches
            if not (case_sensitive and tier == "fuzzy")
            or strip_non_alphanumeric(name) == strip_non_alphanumeric(candidate)
        ]
        failure = first_true_condition(
            not_found=not matches
            or (tier == "fuzzy" and not self.options.fuzzy_columns),
            ambiguous=len(filtered) > 1,
            case_mismatch=not filtered or (case_sensitive and tier == "case"),
        )
        if failure:
            return SimpleNamespace(
                status=failure,
                column=None,
                type=None,
                closest=(
                    matches[0] if matches and failure in _UNMATCHED_STATUSES else None
                ),
            )
        return SimpleNamespace(
            status=tier,
            column=filtered[0],
            type=logical(c.physical[filtered[0]]["data_type"]),
            closest=None,
        )

    @staticmethod
    def _add_column(
        c,
        column: str,
        data_type: str,
        origin: str,
        preferred_name: str,
        source=None,
        fk=None,
    ) -> None:
        c.columns.setdefault(
            column,
            SimpleNamespace(
                column=column,
                type=data_type,
                origin=origin,
                wanted=preferred_name,
                source=source,
                fk=fk,
            ),
        )

    def _place_properties(self, c) -> None:
        c.columns = {}
        for p in c.properties:
            candidates = [name for name in (p.label, p.physical) if name][
                :: -1 if self.options.column_naming == "physical" else 1
            ]
            p.match = match = self._match(c, candidates)
            p.column, p.type = (
                (match.column, match.type)
                if match.column
                else (candidates[0], p.declared)
            )
            p.reason = first_true_condition(
                DUPLICATE_PROPERTY_NAME=p.label.casefold()
                in [col.wanted.casefold() for col in c.columns.values()],
                COLUMN_AMBIGUOUS=match.status == "ambiguous",
                COLUMN_CASE_MISMATCH=self.options.skip_missing_columns
                and match.status == "case_mismatch",
                COLUMN_NOT_FOUND=self.options.skip_missing_columns
                and match.status == "not_found",
                UNSUPPORTED_COLUMN_TYPE=p.type is None,
                DUPLICATE_COLUMN=p.column in c.columns,
            )
            findings = _get_true_conditions(
                UNRESOLVED_COLUMN=match.status in _UNMATCHED_STATUSES,
                COLUMN_CASE_RESOLVED=match.status == "case",
                COLUMN_FUZZY_RESOLVED=match.status == "fuzzy",
                TYPE_FROM_TABLE=match.type not in (None, p.declared),
            )
            p.notes = (
                findings
                if p.reason in (None, "UNSUPPORTED_COLUMN_TYPE", "DUPLICATE_COLUMN")
                else []
            )
            if p.reason:
                p.column = p.type = None
            else:
                self._add_column(c, p.column, p.type, "data", p.label, p)

    def _judge_class(self, c) -> None:
        key_properties = [
            p
            for p in c.properties
            if [p.label.casefold()] == [part.casefold() for part in c.key]
        ]
        c.id = next((p for p in key_properties if not p.reason), None)
        skip_missing = self.options.skip_missing_tables and c.status
        c.reason = first_true_condition(
            FILTERED_OUT=c.verdict != "selected",
            NO_PHYSICAL_TABLE=not c.table,
            KEY_NOT_DEFINED=not c.key,
            COMPOSITE_KEY_UNSUPPORTED=len(c.key) > 1,
            DUPLICATE_ENTITY_NAME=any(
                other.entity.casefold() == c.entity.casefold()
                for other in self.entities
            ),
            TABLE_AMBIGUOUS=c.status == "ambiguous",
            TABLE_NOT_FOUND=skip_missing and not c.hits,
            TABLE_CASE_MISMATCH=skip_missing and not c.accepted,
            TABLE_SCHEMA_UNREADABLE=skip_missing and not c.physical,
            KEY_PROPERTY_NOT_FOUND=not key_properties,
            KEY_COLUMN_UNRESOLVED=not c.id,
            KEY_TYPE_UNSUPPORTED=c.id
            and c.id.type not in ("string", "int64")
            and not self.options.allow_any_key_type,
        )
        c.key_names = (
            [normal(name) for name in (c.id.label, c.id.column, c.id.physical) if name]
            if c.id
            else []
        )
        if not c.reason:
            self.entities.append(c)

    def _check_link(self, link) -> None:
        link.source, link.target = source, target = self.classes.get(
            link.domain
        ), self.classes.get(link.range)
        endpoint_tables = [
            c.table.casefold() for c in (source, target) if c and c.table
        ]
        orderings = [link.sides, link.sides[::-1]] if link.sides else []
        matching_sides = [
            sides
            for sides in orderings
            if [table.casefold() for table, _ in sides] == endpoint_tables
        ]
        fk_columns = [
            src[1] for src, dst in matching_sides if normal(dst[1]) in target.key_names
        ]
        link.fault = first_true_condition(
            MISSING_DOMAIN_OR_RANGE=not (source and target),
            SOURCE_ENTITY_SKIPPED=source and source.reason,
            TARGET_ENTITY_SKIPPED=target and target.reason,
            SELF_RELATIONSHIP=source is target
            and not self.options.allow_self_relationships,
            JOIN_CONDITION_MISSING=not link.condition,
            JOIN_CONDITION_UNPARSEABLE=not link.sides,
            JOIN_TABLE_MISMATCH=not matching_sides,
            TARGET_COLUMN_NOT_KEY=not fk_columns,
        )
        link.fk = None if link.fault else fk_columns[0]

    def _bind_link(self, link) -> SimpleNamespace:
        source = link.source
        key_type = link.target.id.type
        candidates, name = self.names_for(link.fk)
        exposed_columns = [
            col
            for col in source.columns.values()
            if col.origin == "data" or self.options.fk_properties
        ]
        existing = [
            col
            for col in exposed_columns
            if col.origin == "data"
            and (col.source.physical or "").casefold() == link.fk.casefold()
        ]
        existing += [col for col in exposed_columns if col.column in candidates]
        match = _NO_MATCH if existing else self._match(source, candidates)
        resolved = (
            existing[0]
            if existing
            else (
                match
                if match.column
                else SimpleNamespace(column=candidates[0], type=key_type)
            )
        )
        reason = first_true_condition(
            FK_COLUMN_UNRESOLVED=match.status == "ambiguous"
            or (
                self.options.skip_missing_columns
                and match.status in _UNMATCHED_STATUSES
            ),
            UNSUPPORTED_COLUMN_TYPE=resolved.type is None,
            FK_TYPE_MISMATCH=resolved.type != key_type,
            DUPLICATE_RELATIONSHIP_PAIR=self.options.one_relationship_per_pair
            and any(
                (other.domain, other.range) == (link.domain, link.range)
                for other in self.relationships
            ),
        )
        if reason:
            return SimpleNamespace(
                column=None, type=None, status=match.status, reason=reason
            )
        self._add_column(
            source, resolved.column, resolved.type, "fk", name, link, link.fk
        )
        self.relationships.append(link)
        return SimpleNamespace(
            column=resolved.column, type=resolved.type, status=match.status, reason=None
        )

    def _recover(self, link) -> tuple | None:
        c = link.source
        if not (
            self.options.fk_properties
            and link.sides
            and c
            and not c.reason
            and c.physical
        ):
            return None
        source_columns = [
            column
            for table, column in link.sides
            if table.casefold() == c.table.casefold()
        ]
        if not source_columns:
            return None
        fk = (
            source_columns[0]
            if normal(source_columns[-1]) in c.key_names
            else source_columns[-1]
        )
        candidates, name = self.names_for(fk)
        match = self._match(c, candidates)
        if not match.type or c.columns.keys() & {match.column, *candidates}:
            return None
        self._add_column(c, match.column, match.type, "fk", name, link, fk)
        return link.iri, c.iri, fk, match.column, match.type

    def _complete(self, c) -> None:
        c.unmapped = []
        for column in [name for name in c.physical if name not in c.columns]:
            data_type = logical(c.physical[column]["data_type"])
            preferred_name = (
                column
                if is_plain_name(column)
                else humanize_name(column, self.acronyms)
            )
            is_added = self.options.include_unmapped_columns and data_type is not None
            c.unmapped.append(
                (
                    column,
                    c.physical[column]["ordinal"],
                    data_type,
                    preferred_name,
                    is_added,
                )
            )
            if is_added:
                self._add_column(c, column, data_type, "unmapped", preferred_name)
        used_names = set()
        for col in c.columns.values():
            col.exposed = col.origin != "fk" or self.options.fk_properties
            col.name = (
                allocate_unique_name(col.wanted, " ", used_names)
                if col.exposed
                else None
            )

    def exposed(self) -> list[tuple]:
        return [
            (c, col) for c in self.entities for col in c.columns.values() if col.exposed
        ]

    def named_relationships(self) -> list[tuple]:
        names, table_names = set(), set()
        return [
            (
                link,
                allocate_unique_name(link.base, "_", names),
                allocate_unique_name(
                    to_identifier(link.local, "Rel"), "_", table_names
                ),
            )
            for link in self.relationships
        ]

    def metadata(self, column) -> tuple[str | None, dict]:
        """Return the description and annotations for an exposed column."""
        source = column.source
        include_description = self.options.property_descriptions
        if column.origin == "unmapped":
            return None, {}
        if column.origin == "data":
            return (
                collapse_whitespace(source.comment)
                if include_description and source.comment
                else None
            ), self.annotations("property", source.iri)
        target = source.target
        entity, key = (
            ("?", "?")
            if not target
            else (
                (target.local, [*target.key, "?"][0])
                if target.reason
                else (target.entity, target.id.label)
            )
        )
        annotations = dict(
            physicalDataPropertyName=column.fk,
            classification="Foreign Key",
            references=f"{entity}.{key}",
        )
        annotations |= dict(objectProperty=source.label) | self.stated(source.iri)
        annotations |= dict(
            joinCondition=source.condition, cardinality=source.cardinality
        )
        description = " ".join(
            filter(None, [f"Foreign key to {entity} ({key}).", source.comment])
        )
        return description if include_description else None, (
            self.wanted(annotations) if self.options.property_annotations else {}
        )

    def export_names(self) -> list[str]:
        name_counts = Counter(col.name for _, col in self.exposed())
        return [
            col.name if name_counts[col.name] == 1 else f"{c.entity}__{col.name}"
            for c, col in self.exposed()
        ]

    def humanize_columns_rows(self):
        return {
            (name, humanize_name(name, self.acronyms))
            for columns in self.tables.values()
            for name in columns
        }

    def table_lookup_rows(self):
        for c in self.in_turn:
            if c.status:
                matches = sorted(
                    name if schema is None else f"{schema}.{name}"
                    for schema, name in c.hits
                )
                yield c.iri, c.status, ",".join(matches), *c.hit, c.accepted, bool(
                    c.physical
                )

    def column_match_rows(self):
        return [
            (p.class_iri, p.iri, p.match.status, p.match.column, p.match.closest)
            for p in self.properties
            if p.match.status
        ]

    def property_binding_rows(self):
        return [
            (p.class_iri, p.iri, p.column, p.type, p.reason, ",".join(p.notes))
            for p in self.properties
        ]

    def table_of(self, c) -> tuple[str, str]:
        schema, name = (
            c.hit if c.accepted else ([*self.options.search_schemas, None][0], c.table)
        )
        return "dbo" if schema is None else schema, name

    def entity_binding_rows(self):
        for c in self.in_turn:
            yield c.iri, c.entity, c.reason, *(
                [None] * 5
                if c.reason
                else [c.id.label, c.id.column, c.id.type, *self.table_of(c)]
            )

    def relationship_checks_rows(self):
        return [(link.iri, link.fault, link.fk) for link in self.links]

    def foreign_key_binding_rows(self):
        return [
            (link.iri, *vars(link.bound).values()) for link in self.links if link.bound
        ]

    def bound_relationships_rows(self):
        for link, *names in self.named_relationships():
            yield link.iri, *names, link.source.entity, link.target.entity, link.bound.column, link.target.id.column

    def orphan_fk_columns_rows(self):
        return self.spares

    def unmapped_columns_rows(self):
        return [(c.iri, *row) for c in self.entities for row in c.unmapped]

    def bound_properties_rows(self):
        for c in self.entities:
            for p in c.columns.values():
                source_iri = p.source and p.source.iri
                yield c.entity, p.column, p.name, p.wanted, p.type, p.origin, p.exposed, p.source is c.id, source_iri

    def convert_unverified_rows(self):
        for c in self.entities:
            yield from (
                (
                    c.entity,
                    p.column,
                    *self.table_of(c),
                    p.name,
                    p.type,
                    p.origin,
                    p.source is c.id,
                )
                for p in c.columns.values()
            )

    def fk_metadata_rows(self):
        for c, col in self.exposed():
            if col.origin == "fk":
                description, annotations = self.metadata(col)
                if description:
                    yield c.entity, col.column, "description", "", description
                yield from (
                    (c.entity, col.column, "annotation", *pair)
                    for pair in annotations.items()
                )

    def lineage_ids_rows(self):
        def build_row(kind: str, entity: str, name: str, *parts: str) -> tuple:
            return (
                kind,
                entity,
                name,
                str(uuid.uuid5(ID_NAMESPACE, "\x1f".join([self.name, *parts]))),
            )

        for c in self.entities:
            yield from (
                build_row(kind, c.entity, "", kind, c.entity)
                for kind in ("table", "entity")
            )
            yield from (
                build_row("column", c.entity, column, "column", c.entity, column)
                for column in c.columns
            )
        yield from (
            build_row("property", c.entity, col.name, "column", c.entity, col.column)
            for c, col in self.exposed()
        )
        yield from (
            build_row("relationship", "", name, "relationship", name)
            for _, name, _ in self.named_relationships()
        )

    def schema_triples_rows(self):
        base_iri = f"urn:ontology:{self.id}"
        triples = set()

        def to_iri(name: str) -> str:
            return f"{base_iri}#{quote(name, safe='')}"

        def add_triples(
            s: str,
            iri_objects: dict,
            label: str,
            comment=None,
            annotations=None,
            extra_literals=(),
        ) -> None:
            custom_literals = [
                (f"urn:custom:{name}", value)
                for name, value in (annotations or {}).items()
            ]
            literals = [
                ("rdfs:label", label),
                ("rdfs:comment", comment),
                *custom_literals,
                *extra_literals,
            ]
            triples.update((s, p, o, "iri") for p, o in iri_objects.items())
            triples.update((s, p, o, "literal") for p, o in literals if o is not None)

        for c in self.entities:
            add_triples(base_iri, {"rdf:type": "owl:Ontology"}, self.name)
            synonyms = [("skos:altLabel", synonym) for synonym in c.synonyms]
            add_triples(
                to_iri(c.entity),
                {"rdf:type": "owl:Class"},
                c.entity,
                c.comment,
                self.annotations("class", c.iri),
                synonyms,
            )
        for (c, p), name in zip(self.exposed(), self.export_names()):
            datatype = "xsd:" + p.type.replace("int64", "integer")
            iri_objects = {
                "rdf:type": "owl:DatatypeProperty",
                "rdfs:domain": to_iri(c.entity),
                "rdfs:range": datatype,
            }
            add_triples(
                to_iri(name),
                iri_objects,
                p.name,
                *self.metadata(p),
                [("urn:internal:qualifiedPropertyName", "true")] * (name != p.name),
            )
        for link, name, _ in self.named_relationships():
            endpoints = {
                "rdfs:domain": to_iri(link.source.entity),
                "rdfs:range": to_iri(link.target.entity),
            }
            add_triples(
                to_iri(name),
                {"rdf:type": "owl:ObjectProperty", **endpoints},
                name,
                link.comment,
            )
        return triples

    def schema_iri_collisions_rows(self):
        counts_by_kind = [
            Counter(c.entity for c in self.entities),
            Counter(self.export_names()),
            Counter(name for _, name, _ in self.named_relationships()),
        ]
        return [
            (name, *(counts[name] for counts in counts_by_kind))
            for name, total in sum(counts_by_kind, Counter()).items()
            if total > 1
        ]

    def skip_log_rows(self):
        logged = defaultdict(set)
        for c in self.in_turn:
            skipped = [
                p
                for p in c.properties
                if p.reason and (c.reason or "KEY_").startswith("KEY_") and c.key
            ]
            logged[c.entity] |= {p.label.casefold() for p in skipped}
            yield from (
                ("property", c.iri, p.iri, c.entity, p.label, p.reason) for p in skipped
            )
            if c.reason:
                yield "entity", c.iri, c.iri, c.entity, c.entity, c.reason
                remaining = [
                    p
                    for p in c.properties
                    if c.verdict == "selected"
                    and p.label.casefold() not in logged[c.entity]
                ]
                logged[c.entity] |= {p.label.casefold() for p in remaining}
                yield from (
                    ("property", c.iri, p.iri, c.entity, p.label, "ENTITY_SKIPPED")
                    for p in remaining
                )
        for link in self.links:
            if reason := link.fault or link.bound.reason:
                yield "relationship", "", link.iri, "", link.base, reason

    def finding_log_rows(self):
        def build_findings(
            kind: str, entity: str, name: str, **conditions
        ) -> list[tuple]:
            return [
                (code, kind, entity, name)
                for code in _get_true_conditions(**conditions)
            ]

        for c in self.entities:
            yield from build_findings(
                "entity",
                c.entity,
                c.entity,
                UNRESOLVED_TABLE=c.status and not c.accepted,
                TABLE_CASE_RESOLVED=c.accepted and c.status == "case",
                UNRESOLVED_TABLE_SCHEMA=c.accepted and not c.physical,
            )
            yield from (
                (code, "property", c.entity, p.label)
                for p in c.properties
                for code in p.notes
            )
            for column, *_, is_added in c.unmapped:
                yield from build_findings(
                    "property",
                    c.entity,
                    column,
                    UNMAPPED_COLUMN_UNSUPPORTED=self.options.include_unmapped_columns
                    and not is_added,
                )
        for c, p in self.exposed():
            yield from build_findings(
                "property",
                c.entity,
                p.name,
                FK_PROPERTY_ADDED=p.fk,
                UNMAPPED_COLUMN_ADDED=not p.source,
            )
            yield from build_findings(
                "property",
                c.entity,
                p.wanted,
                FK_PROPERTY_RENAMED=p.fk and p.name != p.wanted,
            )
        for link in self.links:
            if link.bound and link.bound.reason in (None, "UNSUPPORTED_COLUMN_TYPE"):
                yield from build_findings(
                    "relationship",
                    link.source.entity,
                    link.base,
                    COLUMN_CASE_RESOLVED=link.bound.status == "case",
                    COLUMN_FUZZY_RESOLVED=link.bound.status == "fuzzy",
                    UNRESOLVED_FK_COLUMN=link.bound.status in _UNMATCHED_STATUSES,
                )
        for link, name, _ in self.named_relationships():
            yield from build_findings(
                "relationship", "", link.base, RELATIONSHIP_RENAMED=name != link.base
            )

    def skip_summary_rows(self):
        skips = [(row[0], row[-1]) for row in self.skip_log_rows()]
        ranked = sorted(Counter(skips).items(), key=lambda entry: (-entry[1], entry[0]))
        yield from (
            (*key, "reason", count, rank) for rank, (key, count) in enumerate(ranked, 1)
        )
        yield from (
            (kind, "ALL", "kind", count, None)
            for kind, count in Counter(kind for kind, _ in skips).items()
        )
        if skips:
            yield "ALL", "ALL", "total", len(skips), None

    def column_suggestions_rows(self):
        for c in self.in_turn:
            unmatched = [
                name
                for name in c.physical
                if normal(name) and name not in {p.match.column for p in c.properties}
            ]
            for p in c.properties:
                if p.match.status == "not_found" and p.match.closest is None:
                    match_keys = list(
                        filter(None, [normal(p.label), normal(p.physical or "")])
                    )
                    distances = [
                        (name, edit_distance(normal(name), key))
                        for name in unmatched
                        for key in match_keys
                    ]
                    close_matches = [
                        pair
                        for pair in distances
                        if 2 * pair[1] <= len(normal(p.label))
                    ]
                    yield c.iri, p.iri, *min(
                        close_matches, key=lambda pair: pair[1], default=(None, None)
                    )

    def join_paths_rows(self):
        adjacency = defaultdict(list)
        for link, name, _ in self.named_relationships():
            adjacency[link.source.entity].append((name, link.target.entity))
        for source in list(adjacency):
            visited = {source}
            queue = [(target, 1, name) for name, target in sorted(adjacency[source])]
            for target, num_joins, first_hop in queue:
                if target not in visited:
                    visited.add(target)
                    queue.extend(
                        (neighbor, num_joins + 1, first_hop)
                        for _, neighbor in adjacency[target]
                    )
                    yield source, target, num_joins, first_hop

    def entity_summary_rows(self):
        for c in self.entities:
            origin_counts = Counter(
                col.origin for col in c.columns.values() if col.exposed
            )
            num_skipped = sum(bool(p.reason) for p in c.properties)
            degrees = sum(link.source is c for link in self.relationships), sum(
                link.target is c for link in self.relationships
            )
            yield c.entity, *self.table_of(
                c
            ), c.id.label, origin_counts.total(), origin_counts["fk"], origin_counts[
                "unmapped"
            ], num_skipped, *degrees

    def report(self) -> dict:
        """Return the exit code and summary counts for the conversion."""
        options = self.options
        origin_counts = Counter(col.origin for _, col in self.exposed())
        finding_codes = [row[0] for row in self.finding_log_rows()]
        counts = dict(
            verified=options.lakehouse_id is not None,
            classes=len(self.classes),
            classes_with_table=sum(bool(c.table) for c in self.in_turn),
            data_properties=len(self.properties),
            object_properties=len(self.links),
            entities=len(self.entities),
            properties=origin_counts.total(),
            foreign_key_properties=origin_counts["fk"],
            unmapped_properties=origin_counts["unmapped"],
            relationships=len(self.relationships),
            skipped=len(list(self.skip_log_rows())),
            findings=len(finding_codes),
            unresolved=sum(code.startswith("UNRESOLVED") for code in finding_codes),
        )
        validation_enabled = any(getattr(options, flag) for flag in VALIDATION_SWITCHES)
        if self.namespace is None or (validation_enabled and not counts["verified"]):
            return dict(exit_code=1) | dict.fromkeys(counts)
        return dict(exit_code=2 if counts["unresolved"] else 0) | counts

    def convert_ontologies_rows(self):
        yield tuple(self.report().values())

    def convert_schema_only_rows(self):
        exit_code = self.report()["exit_code"] if self.entities else 1
        triples = set() if exit_code == 1 else self.schema_triples_rows()
        type_counts = Counter(o for _, p, o, _ in triples if p == "rdf:type")
        num_literal_chars = sum(
            len(o) for _, _, o, kind in triples if kind == "literal"
        )
        yield exit_code, len(triples), type_counts["owl:Class"], type_counts[
            "owl:DatatypeProperty"
        ], type_counts["owl:ObjectProperty"], num_literal_chars
