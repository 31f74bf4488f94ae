"""A catalog that updates incrementally as Delta log files arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontoloom.operators.tables import last_per_key, union_all
from ontoloom.sources.delta_log import combine_evidence, current_schemas, log_evidence
from ontoloom.storage.key_ranges import KeyRangeLayout
from ontoloom.streaming.merged_table import MergedTable, cached, start_foreach_batch

# Each evidence row holds a full schema, so this limit produces files of a few megabytes.
EVIDENCE_PER_FILE = 5_000


def _table_key() -> Column:
    """Hash ``table`` into a sort key that clusters tables by lakehouse."""
    return F.expr(
        "shiftleft(xxhash64(table.lakehouse_id), 32) | shiftrightunsigned(xxhash64(table), 32)"
    )


def _get_schemas_as_of_batch(evidence: DataFrame, batch_id: int) -> DataFrame:
    return current_schemas(evidence).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )


class LiveCatalog:
    """Accumulates each table's Delta log metadata (``evidence``) and derives its current schema from it.

    Schemas are resolved by log version rather than arrival order, so late and duplicate files are safe. Each batch
    recomputes schemas only for the tables it affects, and reads only the evidence files whose key ranges cover them.
    """

    def __init__(self, lake_files: DataFrame, lakehouses: DataFrame, folder: str):
        spark = lake_files.sparkSession
        self.stream = lake_files
        self.lakehouses = lakehouses
        self.folder = folder
        evidence = log_evidence(lake_files, lakehouses)
        keep_latest = partial(last_per_key, keys=["table"], order=["batch_id"])
        layout = KeyRangeLayout(_table_key(), EVIDENCE_PER_FILE)
        self.evidence = MergedTable(
            spark, f"{folder}/evidence", combine_evidence, evidence, layout
        )
        self.schemas = MergedTable(
            spark,
            f"{folder}/schemas",
            keep_latest,
            _get_schemas_as_of_batch(evidence, 0),
        )

    def _refresh(self, files: DataFrame, batch_id: int) -> None:
        with cached(
            combine_evidence(log_evidence(files, self.lakehouses))
        ) as new_evidence:
            self.evidence.merge(new_evidence, batch_id)
            prior_evidence = self.evidence.earlier_rows(new_evidence, batch_id).join(
                new_evidence, "table", "left_semi"
            )
            self.schemas.merge(
                _get_schemas_as_of_batch(
                    union_all(new_evidence, prior_evidence), batch_id
                ),
                batch_id,
            )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing available data."""
        return start_foreach_batch(
            self.stream, self.folder, self._refresh, trigger_interval
        )

    def tables(self) -> DataFrame:
        """Return each table with its columns as a delimited string, or with its ``error``."""
        return self.schemas.read().selectExpr(
            "table.*",
            "bigint(zeroifnull(array_size(fields))) as column_count",
            "array_join(transform(fields, field -> field.name || ':' || field.type), '|') as column_list",
            "error",
        )
