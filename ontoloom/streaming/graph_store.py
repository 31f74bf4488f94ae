"""A deduplicated triple store populated from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontoloom.sources.rdf_terms import TRIPLE_COLUMNS
from ontoloom.streaming.merged_table import MergedTable, start_foreach_batch


def _deduplicate_triples(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ontology_id", *TRIPLE_COLUMNS).agg(
        F.min("stated_at").alias("stated_at"), F.sum("received").alias("received")
    )


class GraphStore:
    """Stores each distinct triple once, with its earliest ``stated_at`` and its ``received`` count.

    There is no watermark, because late triples must never be dropped. The stored table replaces streaming state,
    which would otherwise have to hold a second copy of the whole graph.
    """

    def __init__(self, triples: DataFrame, folder: str):
        self.folder = folder
        self.stream = triples.selectExpr(
            "ontology_id", *TRIPLE_COLUMNS, "stated_at", "1L as received"
        )
        self.triples = MergedTable(
            triples.sparkSession, f"{folder}/triples", _deduplicate_triples, self.stream
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing available data."""
        return start_foreach_batch(
            self.stream, self.folder, self.triples.merge, trigger_interval
        )

    def sizes(self) -> DataFrame:
        """Count received rows, stored triples and subjects per ontology, with the min and max ``stated_at``."""
        return (
            self.triples.read()
            .groupBy("ontology_id")
            .agg(
                F.sum("received").alias("received"),
                F.count("*").alias("stored"),
                F.count_distinct("s").alias("subjects"),
                F.min("stated_at").alias("first_stated"),
                F.max("stated_at").alias("last_new"),
            )
        )
