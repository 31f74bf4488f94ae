"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage takes a Spark session, the output of the previous stage, and the input table directory, which also contains
``labels`` and ``benchmark``. All stages but the last preserve the input columns. Edge cases are handled as documented
by each operator; the first stage drops null and empty texts, and the second deduplicates repeated rows.
Every stage processes texts without truncation, passes through or ignores extra columns, and returns no rows for an
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.llm import (
    credentials,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from ontoloom.llm.tokenization import resolve_tokenizer_path
from ontoloom.sinks.tables import write_table
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path, scratch_scope

TOKENIZER = "word_bpe_49k.json"
END_ID = 0


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the classifier, including null and empty texts.

    Each row is evaluated independently on its full text. An empty input returns no rows.
    """
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, Tables(spark, sf_dir)["labels"])
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group.

    Null text is treated as empty, and texts are aligned without truncation. An empty input returns no rows.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their full text.

    Null and empty texts are kept, and rows that share an id are kept or dropped together. An empty input returns
    no rows.
    """
    return decontamination.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and common secret patterns with placeholders, and update ``n_chars`` if present.

    No rows are dropped, nulls are preserved, and texts are scanned without truncation. An empty input returns no rows.
    """
    masked_df = personal_data.mask_personal_data(docs, also=credentials.pattern_spans)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    Long texts are split into as many chunks as needed, and a null or empty text yields only the end token id.
    An empty input returns no rows.
    """
    return packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    )


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``OUTPUT/STAGE``, and return the final result.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
