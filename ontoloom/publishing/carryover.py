"""Preserve a live item's lineage tags when a build replaces it, so that links to its elements stay valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.joins import broadcast_if_small, skew_join
from ontoloom.operators.screens import KeyBloomFilter
from ontoloom.operators.sequential import greedy_match_pairs
from ontoloom.sources.definition_text import (
    ensure_chunk_column,
    path_sort_key,
    extract_tagged_objects,
)
from ontoloom.storage.scratch import materialize

PAIR_KEY = ["build_id", "live_id"]

_PAIR_CHUNK_KEY = [*PAIR_KEY, "file_path", "piece"]


def pair_builds_by_name(definitions: DataFrame) -> DataFrame:
    """Pair each build with every live item that has the same workspace and display name."""
    builds, live = (
        definitions.filter(F.col("stage") == stage).select(
            "workspace_id", "display_name", F.col("definition_id").alias(f"{stage}_id")
        )
        for stage in ("build", "live")
    )
    return skew_join(builds, live, ["workspace_id", "display_name"]).select(PAIR_KEY)


def join_to_pairs(df: DataFrame, pairs: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to ``pairs``, matching ``definition_id`` to ``join_key`` (``build_id`` or ``live_id``)."""
    return skew_join(df.withColumnRenamed("definition_id", join_key), pairs, join_key)


def build_tag_mapping(
    pairs: DataFrame, build_files: DataFrame, live_files: DataFrame
) -> DataFrame:
    """For each pair, build a one-to-one mapping from ``new_tag`` to the ``old_tag`` of the object at the same path.

    Tables are matched first: a property shares its column's tag, so it follows the column even if it was renamed.
    """
    pairs = broadcast_if_small(pairs)

    def get_tagged_objects(files: DataFrame, join_key: str) -> DataFrame:
        matched_files = skew_join(
            files,
            pairs.select(F.col(join_key).alias("definition_id")),
            "definition_id",
            "left_semi",
        )
        return join_to_pairs(extract_tagged_objects(matched_files), pairs, join_key)

    object_key = [*PAIR_KEY, "file_path", "object_path"]
    sort_key = F.struct(
        ~F.col("file_path").startswith("tables/"), path_sort_key(), "piece", "line_no"
    )
    new_tags = get_tagged_objects(build_files, "build_id").select(
        *object_key, F.col("tag").alias("new_tag"), sort_key.alias("turn")
    )
    old_tags = get_tagged_objects(live_files, "live_id").select(
        *object_key, F.col("tag").alias("old_tag")
    )
    candidates = new_tags.join(old_tags, object_key).filter("new_tag != old_tag")
    return greedy_match_pairs(candidates, PAIR_KEY, "new_tag", "old_tag", "turn").drop(
        "turn"
    )


def _hash_bit_sql(column: str, seed: int) -> str:
    """Return SQL that hashes ``column`` to a 64-bit mask with a single bit set."""
    return f"shiftleft(1L, hash({column}, {seed}) & 63)"


def _get_replacements_by_line(files: DataFrame, tag_mapping: DataFrame) -> DataFrame:
    """Return ``swaps`` for each file chunk: a tag replacement map per line, up to the last line with a mapped tag.

    A large item has too many tags to attach to each of its files. Instead, each file gets the min tag, the max tag
    and a small Bloom filter per tag length. Only the distinct substrings of a word that pass these filters are exploded
    and looked up by a join. This keeps a few short handwritten tags from making every text position a candidate.
    """
    seeds = range(2)
    bloom_masks_sql = ", ".join(
        f"bit_or({_hash_bit_sql('new_tag', seed)})" for seed in seeds
    )
    tag_filters = (
        tag_mapping.groupBy(*PAIR_KEY, F.length("new_tag").alias("size"))
        .agg(
            F.min("new_tag").alias("low"),
            F.max("new_tag").alias("high"),
            F.expr(f"array({bloom_masks_sql}) as marks"),
        )
        .withColumn("shape", F.struct("size", "low", "high", "marks"))
        .groupBy(PAIR_KEY)
        .agg(F.collect_list("shape").alias("shapes"), F.min("size").alias("shortest"))
    )
    might_contain_sql = " and ".join(
        f"shape.marks[{seed}] & {_hash_bit_sql('stretch', seed)} != 0" for seed in seeds
    )
    candidates_sql = f"""array_distinct(flatten(transform(
        filter(shapes, shape -> shape.size <= length(word)),
        shape -> filter(
            transform(sequence(1, length(word) - shape.size + 1), start -> substr(word, start, shape.size)),
            stretch -> stretch >= shape.low and stretch <= shape.high and {might_contain_sql}))))"""
    candidate_tags = (
        skew_join(files, broadcast_if_small(tag_filters), PAIR_KEY)
        .select(
            *_PAIR_CHUNK_KEY,
            "shapes",
            "shortest",
            F.posexplode(F.split("body", "\n")).alias("line_index", "line"),
        )
        .filter("octet_length(line) >= shortest")
        .withColumn("word", F.explode(F.split("line", r"\s")))
        .filter("octet_length(word) >= shortest")
        .withColumn("new_tag", F.explode(F.expr(candidates_sql)))
    )
    line_replacements = (
        skew_join(
            candidate_tags,
            tag_mapping.select(*PAIR_KEY, "new_tag", "old_tag"),
            [*PAIR_KEY, "new_tag"],
        )
        .repartition(*_PAIR_CHUNK_KEY)
        .groupBy(*_PAIR_CHUNK_KEY, "line_index")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_set(struct(new_tag, old_tag)), false)) as tags"
            )
        )
    )
    edits = line_replacements.groupBy(_PAIR_CHUNK_KEY).agg(
        F.expr(
            "array_sort(collect_list(struct(line_index, tags)), (a, b) -> a.line_index - b.line_index) as edits"
        )
    )
    return edits.selectExpr(
        *_PAIR_CHUNK_KEY,
        """flatten(transform(edits, (edit, i) -> concat(
            array_repeat(null, edit.line_index - coalesce(get(edits, i - 1).line_index + 1, 0)),
            array(edit.tags)))) as swaps""",
    )


def _replace_tags(line: Column, tags: Column) -> Column:
    """Replace all ``tags`` in ``line`` in one pass. They are sorted descending, so a tag matches before its prefix."""
    tag_pattern = F.array_join(
        F.transform(
            F.map_keys(tags), lambda tag: F.regexp_replace(tag, r"\p{Punct}", r"\\$0")
        ),
        "|",
    )
    segments = F.zip_with(
        F.split(line, tag_pattern),
        F.regexp_extract_all(line, tag_pattern, 0),
        lambda text, tag: F.concat_ws("", text, F.try_element_at(tags, tag)),
    )
    return F.when(tags.isNull(), line).otherwise(F.array_join(segments, ""))


def apply_tag_mapping(files: DataFrame, tag_mapping: DataFrame) -> DataFrame:
    """Replace every ``new_tag`` with its ``old_tag`` in the ``body`` of each pair's build ``files``.

    Few chunks contain a mapped tag, so a Bloom filter lets the rest skip the join and avoid a shuffle.
    """
    rewritten_body = F.array_join(
        F.zip_with(F.split("body", "\n"), "swaps", _replace_tags), "\n"
    )
    chunks = ensure_chunk_column(files)
    replacements = materialize(_get_replacements_by_line(chunks, tag_mapping), "swaps")
    bloom_filter = KeyBloomFilter(replacements, *_PAIR_CHUNK_KEY)
    with_replacements = bloom_filter.passing(chunks, *_PAIR_CHUNK_KEY).join(
        replacements, _PAIR_CHUNK_KEY, "left"
    )
    retagged = with_replacements.withColumn(
        "body", F.coalesce(rewritten_body, "body")
    ).drop("swaps")
    return retagged.unionByName(bloom_filter.stopped(chunks, *_PAIR_CHUNK_KEY))
