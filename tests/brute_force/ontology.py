"""Reference implementation for extracting an ontology's declarations from its triples.

Each ``*_rows`` method returns the expected rows for the query of the same name, without the ontology ID.
"""

from collections import Counter, defaultdict
from types import SimpleNamespace

from tests.brute_force.text import (
    collapse_whitespace,
    first_true_condition,
    to_identifier,
    is_plain_name,
    humanize_name,
    tail,
    trim,
)
from tests.brute_force.values import DECLARED_TYPE_OF, LEADING_ANNOTATIONS


def _split_distinct(text: str | None, separator: str) -> list[str]:
    distinct_items = {}
    for item in filter(None, map(trim, (text or "").split(separator))):
        distinct_items.setdefault(item.lower(), item)
    return list(distinct_items.values())


def _parse_join_condition(condition: str | None) -> list[list[str]] | None:
    sides = [trim(side).split(".") for side in (condition or "").split("=")]
    names = [name for side in sides for name in side]
    has_valid_names = all(
        name and all(char.isalnum() or char in "_$#" for char in name) for name in names
    )
    return (
        [side[-2:] for side in sides]
        if len(sides) == 2 and min(map(len, sides)) > 1 and has_valid_names
        else None
    )


class Ontology:
    def __init__(self, request: dict, triples: list[dict]):
        self.id = request["ontology_id"]
        self.options = SimpleNamespace(**request)
        self.about = defaultdict(lambda: defaultdict(set))
        self.members = defaultdict(set)
        for triple in triples:
            self.about[triple["s"]][triple["p"]].add((triple["o"], triple["o_kind"]))
            if (triple["p"], triple["o_kind"]) == ("rdf:type", "iri"):
                self.members[triple["o"]].add((triple["s"], triple["s_kind"]))

        self.iri = min(self.typed("owl:Ontology"), default=None)
        self.label = self.value(self.iri, "rdfs:label")
        self.name = request["display_name"] or to_identifier(
            self.label or "", "Ontology"
        )
        namespaces = [
            *filter(None, [request["vocab_ns"]]),
            *(
                s[: -len(tail(s))]
                for s in self.typed("owl:AnnotationProperty")
                if tail(s) == "physicalClassName"
            ),
            None if self.iri is None else self.iri.rstrip("#/") + "#",
        ]
        self.namespace = namespaces[0]
        if self.namespace is None:
            self.members.clear()

        self.classes = {
            s: self._class(s) for s in self.typed("owl:Class") if not self.members[s]
        }
        self.properties = sorted(
            (
                self._property(s, domain)
                for s in self.typed("owl:DatatypeProperty")
                for domain in {o for o, _ in self.about[s]["rdfs:domain"]}
                & self.classes.keys()
            ),
            key=lambda p: (p.class_iri, p.label, p.iri),
        )
        for p in self.properties:
            self.classes[p.class_iri].properties.append(p)
        self.links = sorted(
            map(self._link, self.typed("owl:ObjectProperty")),
            key=lambda link: (link.local, link.iri),
        )
        self.acronyms = Counter(
            token
            for element in [*self.classes.values(), *self.properties]
            for token in set(
                collapse_whitespace(
                    element.label.translate(str.maketrans("/_-", "   "))
                ).split(" ")
            )
            if len(token) > 1 and token.isalpha() and token.isupper()
        )
        self.labels_of = defaultdict(list)
        for p in self.properties:
            if p.physical:
                self.labels_of[p.physical.casefold()].append(p.label)

    def typed(self, rdf_type: str) -> list[str]:
        return sorted(s for s, kind in self.members[rdf_type] if kind == "iri")

    def value(
        self, s: str, predicate: str, kinds=("iri", "bnode", "literal")
    ) -> str | None:
        predicate = (
            self.namespace + predicate[1:] if predicate.startswith(":") else predicate
        )
        return min(
            filter(
                None, (trim(o) for o, kind in self.about[s][predicate] if kind in kinds)
            ),
            default=None,
        )

    def stated(self, s: str) -> dict:
        return {
            predicate.removeprefix(self.namespace): self.value(
                s, predicate, ["literal"]
            )
            for predicate, objects in self.about[s].items()
            if predicate.startswith(self.namespace)
            and any(kind == "literal" for _, kind in objects)
        }

    def _element(self, s: str, **attrs) -> SimpleNamespace:
        label = self.value(s, "rdfs:label") or tail(s)
        comment = self.value(s, "rdfs:comment")
        return SimpleNamespace(
            iri=s, local=tail(s), label=label, comment=comment, **attrs
        )

    def _class(self, s: str) -> SimpleNamespace:
        owl_class = self._element(
            s,
            table=self.value(s, ":physicalClassName"),
            area=self.value(s, ":subjectArea"),
            key=_split_distinct(
                (self.value(s, ":primaryKey") or "").replace("+", ","), ","
            ),
            synonyms=_split_distinct(self.value(s, ":synonyms"), ";"),
            properties=[],
        )
        use_label = self.options.entity_naming == "label" and is_plain_name(
            owl_class.label
        )
        owl_class.entity = (
            owl_class.label if use_label else to_identifier(owl_class.local, "Entity")
        )

        def contains_any(items: list, *names: str | None) -> bool:
            return any(
                item is not None and item.casefold() == (name or "").casefold()
                for item in items
                for name in names
            )

        names = (owl_class.local, owl_class.label, owl_class.entity, owl_class.table)
        owl_class.verdict = first_true_condition(
            not_included=self.options.include_entities
            and not contains_any(self.options.include_entities, *names),
            excluded=contains_any(self.options.exclude_entities, *names),
            other_area=self.options.subject_areas
            and not contains_any(self.options.subject_areas, owl_class.area),
            selected=True,
        )
        return owl_class

    def _property(self, s: str, class_iri: str) -> SimpleNamespace:
        range_iri = self.value(s, "rdfs:range")
        xsd_type = range_iri and tail(range_iri).removeprefix("xsd:")
        declared_type = DECLARED_TYPE_OF.get(xsd_type, "string")
        physical_name = self.value(s, ":physicalDataPropertyName")
        sql_type = self.value(s, ":sqlDataType")
        return self._element(
            s,
            class_iri=class_iri,
            physical=physical_name,
            sql=sql_type,
            xsd=xsd_type,
            declared=declared_type,
        )

    def _link(self, s: str) -> SimpleNamespace:
        domain, target = (
            min(
                (o for o, kind in self.about[s][predicate] if kind == "iri"),
                default=None,
            )
            for predicate in ("rdfs:domain", "rdfs:range")
        )
        stem = (
            tail(s).removesuffix(f"_{tail(target)}") if target in self.classes else ""
        )
        condition = self.value(s, ":joinCondition")
        return self._element(
            s,
            domain=domain,
            range=target,
            condition=condition,
            sides=_parse_join_condition(condition),
            cardinality=self.value(s, ":cardinality"),
            base=to_identifier((stem or tail(s)).replace("_", ""), "Rel"),
        )

    def usual_label(self, physical_name: str) -> str | None:
        labels = self.labels_of.get(physical_name.casefold(), [])
        return max(labels, key=labels.count, default=None)

    def names_for(self, fk: str) -> tuple[list[str], str]:
        """Return the candidate column names and the property name for a foreign key."""
        modal_label = self.usual_label(fk)
        humanized_name = humanize_name(fk, self.acronyms)
        candidates = [fk] * (self.options.column_naming == "physical") + [
            modal_label,
            humanized_name,
            fk,
        ]
        return (
            sorted(set(filter(None, candidates)), key=candidates.index),
            modal_label or humanized_name,
        )

    def permitted(self, s: str) -> list[str] | None:
        members = self.about[s][self.namespace + "hasEnumerationValue"]
        values = {
            (
                trim(o)
                if kind == "literal"
                else self.value(o, ":enumerationValue") or self.value(o, "rdfs:label")
            )
            for o, kind in members
        }
        return (
            sorted(filter(None, values), key=lambda value: (value.casefold(), value))
            if members
            else None
        )

    def wanted(self, annotations: dict) -> dict:
        excluded = [
            name.casefold()
            for name in self.options.annotation_exclude
            if name is not None
        ]
        return {
            name: collapse_whitespace(value)
            for name, value in annotations.items()
            if value and name.casefold() not in excluded
        }

    def annotations(self, kind: str, s: str) -> dict:
        annotations = self.stated(s)
        if kind == "class":
            annotations.pop("synonyms", None)
            annotations.setdefault("label", self.classes[s].label)
        elif self.permitted(s):
            annotations["enumerationValues"] = "; ".join(self.permitted(s))
        return (
            self.wanted(annotations)
            if kind == "class" or self.options.property_annotations
            else {}
        )

    def ontology_headers_rows(self):
        yield self.iri, self.label, self.namespace, self.name

    def rdf_classes_rows(self):
        for c in self.classes.values():
            yield c.iri, c.local, c.label, c.comment, c.table, c.area, ",".join(
                c.key
            ), ";".join(c.synonyms)

    def rdf_data_properties_rows(self):
        for c in self.classes.values():
            for pos, p in enumerate(c.properties, 1):
                yield c.iri, p.iri, p.label, p.physical, p.sql, p.comment, p.xsd, p.declared, pos

    def rdf_object_properties_rows(self):
        for p in self.links:
            yield p.iri, p.local, p.label, p.domain, p.range, p.condition, p.cardinality, p.comment, p.base

    def join_conditions_rows(self):
        for link in self.links:
            status = first_true_condition(
                parsed=link.sides, unparseable=link.condition, missing=True
            )
            yield link.iri, status, *sum(link.sides or [[None] * 4], [])

    def enumeration_values_rows(self):
        for iri in {p.iri for p in self.properties}:
            if (values := self.permitted(iri)) is not None:
                yield iri, len(values), "; ".join(values)

    def element_annotations_rows(self):
        for kind, iris in (
            ("class", self.classes),
            ("property", {p.iri for p in self.properties}),
        ):
            for iri in iris:
                annotations = self.annotations(kind, iri)
                ordered_names = [
                    name
                    for name in dict.fromkeys(
                        LEADING_ANNOTATIONS[kind] + sorted(annotations)
                    )
                    if name in annotations
                ]
                yield from (
                    (kind, iri, name, annotations[name], pos)
                    for pos, name in enumerate(ordered_names, 1)
                )

    def not_converted_rows(self):
        meta_classes = [s for s in self.typed("owl:Class") if s not in self.classes]
        property_iris = {p.iri for p in self.properties}
        if self.namespace is not None:
            yield (
                len(meta_classes),
                ", ".join(sorted(map(tail, meta_classes))),
                sum(len(self.typed(s)) for s in meta_classes),
                len(self.typed("owl:DatatypeProperty")) - len(property_iris),
                sum(self.permitted(iri) is not None for iri in property_iris),
            )

    def label_acronyms_rows(self):
        return self.acronyms.items()

    def modal_labels_rows(self):
        for key, labels in self.labels_of.items():
            yield key, self.usual_label(key), len(labels), labels.count(
                self.usual_label(key)
            ), len(set(labels))

    def fk_candidates_rows(self):
        for fk in {column for link in self.links for _, column in link.sides or []}:
            candidates, name = self.names_for(fk)
            yield fk, *(candidates + [None, None])[:3], name

    def synonym_index_rows(self):
        entries = [
            (synonym, c.iri) for c in self.classes.values() for synonym in c.synonyms
        ]
        for term in {synonym.lower() for synonym, _ in entries}:
            variants, iris = zip(
                *(entry for entry in entries if entry[0].lower() == term)
            )
            has_label_conflict = any(
                c.label.lower() == term and c.iri not in iris
                for c in self.classes.values()
            )
            yield term, min(variants), len(iris), min(iris), has_label_conflict

    def entity_selection_rows(self):
        return [(c.iri, c.entity, c.verdict) for c in self.classes.values()]

    def class_components_rows(self):
        components = {iri: {iri} for iri in self.classes}
        for link in self.links:
            if link.domain in components and link.range in components:
                merged = components[link.domain] | components[link.range]
                components.update(dict.fromkeys(merged, merged))
        return [
            (iri, min(component), len(component))
            for iri, component in components.items()
        ]
