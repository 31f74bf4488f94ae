"""Lazily computed DataFrames for everything declared in a batch of ontologies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.ontology import annotations, elements, facts, headers, vocabulary
from ontoloom.ontology.parts import stage_by_part
from ontoloom.operators.tables import union_all
from ontoloom.storage.buckets import BucketSpec, repartition_by_buckets
from ontoloom.storage.scratch import materialize, materialize_in_slices
from ontoloom.storage.stages import stage, stored_stage

# Maximum ontology count for broadcasting a name or namespace lookup table (tens of megabytes at this limit).
BROADCAST_ONTOLOGIES = 500_000
# Minimum ontology count needed to fill buckets evenly. Batches of at least this size are split into parts.
MANY_ONTOLOGIES = 1_000
# Maximum fact count of a regular-sized ontology, and the target fact count per bucket of such ontologies.
ORDINARY_FACTS = 100_000
FACTS_PER_BUCKET = 250_000
# Maximum facts per task when shuffling into buckets, chosen to avoid spilling.
FACTS_PER_SLICE = 1_000_000


class SourceModel:
    """The classes, properties and annotations of ``ontologies``, extracted from ``triples``."""

    def __init__(self, ontologies: DataFrame, triples: DataFrame):
        self.spark = triples.sparkSession
        self.ontologies = ontologies
        self.triples = triples

    @stored_stage
    def requests(self) -> DataFrame:
        """The ontologies with their options and ``namespace``."""
        return headers.with_namespace(self.ontologies, self.triples)

    @stage
    def request_count(self) -> int:
        """The number of requests, read from the file footers in a single task."""
        return self.requests.coalesce(1).count()

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow table with one row per ontology, unless the batch is too large."""
        return (
            F.broadcast(lookup_df)
            if self.request_count <= BROADCAST_ONTOLOGIES
            else lookup_df
        )

    @stage
    def headers(self) -> DataFrame:
        """The requests with their ``label`` and item ``name``."""
        return headers.with_item_name(
            self.requests, self.resources.filter("is_ontology")
        )

    @stage
    def facts(self) -> DataFrame:
        """The facts that downstream stages need from the triples, materialized without a shuffle or sort."""
        facts_df = facts.extract_facts(
            self.triples, self.lookup(self.requests.select("ontology_id", "namespace"))
        )
        if self.request_count < MANY_ONTOLOGIES:
            return materialize(facts_df, "facts")
        return materialize_in_slices(facts_df, "facts", FACTS_PER_SLICE)

    @stage
    def parts(self) -> list["SourceModel"]:
        """Submodels for the regular-sized ontologies and for the large ones, if any. Empty for a small batch."""
        if self.request_count < MANY_ONTOLOGIES:
            return []
        sizes = materialize(self.facts.groupBy("ontology_id").count(), "ontology-sizes")
        is_large = F.col("count") > ORDINARY_FACTS
        regular_fact_count, has_large = sizes.agg(
            F.sum(F.when(~is_large, F.col("count"))), F.bool_or(is_large)
        ).first()
        target_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            (regular_fact_count or 0) // FACTS_PER_BUCKET,
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = BucketSpec(min(target_buckets, max_buckets), "ontology_id")
        bucket_specs = [buckets, None] if has_large else [buckets]
        return [
            _BatchSubset(self, sizes.filter(is_large), spec) for spec in bucket_specs
        ]

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter the batch's ``rows`` to this model's ontologies and match the model's partitioning."""
        return rows

    @stage_by_part
    def resources(self) -> DataFrame:
        """One wide row per resource described by the triples."""
        return facts.resources(self.facts)

    @stage
    def classes(self) -> DataFrame:
        """The domain classes."""
        return elements.extract_classes(self.resources)

    @stage
    def described_data_properties(self) -> DataFrame:
        """One row per data property and class, including comments and declared types."""
        return elements.extract_data_properties(
            self.resources, self.classes, facts.get_property_domains(self.facts)
        )

    @stage_by_part
    def data_properties(self) -> DataFrame:
        """One row per data property and class, with only the columns needed for binding."""
        return self.described_data_properties.drop("comment", "sql_type", "xsd_range")

    @stage
    def object_properties(self) -> DataFrame:
        """The object properties with their endpoints and join conditions."""
        return elements.extract_object_properties(self.resources, self.classes)

    @stage_by_part
    def acronyms(self) -> DataFrame:
        """The acronyms in each ontology's labels."""
        return vocabulary.extract_label_acronyms(self.classes, self.data_properties)

    @stage
    def foreign_key_names(self) -> DataFrame:
        """Human-readable names for the columns referenced in join conditions."""
        links = elements.with_join_parts(self.resources)
        labels = vocabulary.get_most_frequent_labels(self.data_properties)
        return vocabulary.foreign_key_names(links, labels, self.acronyms)

    @stage
    def value_lists(self) -> DataFrame:
        """The allowed values of each enumeration."""
        return annotations.value_lists(
            facts.get_enumeration_members(self.facts), self.resources
        )

    @stage
    def stated_annotations(self) -> DataFrame:
        """The raw annotations of all resources, before cleaning and filtering."""
        return facts.stated_annotations(self.facts)

    @stage
    def class_annotations(self) -> DataFrame:
        return annotations.build_class_annotations(
            self.stated_annotations, elements.extract_class_labels(self.resources)
        )

    @stage
    def property_annotations(self) -> DataFrame:
        members = facts.get_enumeration_members(self.facts)
        return annotations.build_data_property_annotations(
            self.stated_annotations, members, self.resources
        )

    @stage
    def annotations(self) -> DataFrame:
        """The cleaned annotations of classes and data properties."""
        classes = self.classes.withColumnRenamed("class_iri", "iri")
        return union_all(
            annotations.get_element_annotations(
                self.class_annotations, classes, self.requests, "class"
            ),
            annotations.get_element_annotations(
                self.property_annotations,
                self.data_properties,
                self.requests,
                "property",
            ),
        )


class _BatchSubset(SourceModel):
    """A subset of a batch: the ``large`` ontologies if ``buckets`` is None, otherwise the rest, bucketed."""

    parts = ()

    def __init__(
        self, whole: SourceModel, large: DataFrame, buckets: BucketSpec | None
    ):
        self.whole = whole
        self.large = large
        self.buckets = buckets
        super().__init__(self.own(whole.ontologies), self.own(whole.triples))

    def own(self, rows: DataFrame) -> DataFrame:
        if self.buckets is None:
            return rows.join(F.broadcast(self.large), "ontology_id", "left_semi")
        return repartition_by_buckets(
            rows.join(F.broadcast(self.large), "ontology_id", "left_anti"), self.buckets
        )

    @stage
    def requests(self) -> DataFrame:
        return self.own(self.whole.requests)

    @stage
    def request_count(self) -> int:
        """The full batch's request count, used as an upper bound for this subset."""
        return self.whole.request_count

    @stage
    def facts(self) -> DataFrame:
        return self.own(self.whole.facts)
