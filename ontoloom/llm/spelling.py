"""Group spelling variants using a permuterm index (Garfield, 1976).

Each word gets a terminator and is rotated so that each of its characters comes last once: ``house`` gives
``ouse$h``, ``use$ho``, ``se$hou`` and so on. Dropping that last character leaves a prefix. The sorted window partition
for a prefix starts with the word that lacks the dropped character, whose full rotation is the prefix (``se$ho``),
followed by the words that differ only in that character (``se$hou``, ``se$hor``).

A single scan of the partitions therefore finds all words at edit distance 1. Partition size is bounded by the alphabet
size, and only each word's neighbour count and most frequent neighbour are aggregated, so pairs are never materialized.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.llm.batches import lower_ascii, sanitize_text
from ontoloom.operators.graphs import resolve_parent_chains
from ontoloom.operators.joins import skew_join
from ontoloom.operators.ranking import with_row_number
from ontoloom.operators.tables import expand_rows
from ontoloom.storage.scratch import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2

# Rotations are UTF-8 encoded, and these sentinel bytes never occur in UTF-8.
_TERMINATOR, _ELLIPSIS = b"\xff", b"\xfe"
_MAX_LITERAL_LENGTH = 64

# DuckDB query that finds the variants in ``words(word, n)`` by self-joining on single-character deletions.
SPELLING_VARIANTS_SQL = """
with recursive shortened as (
    select distinct word, n, word[:place] || word[place + 2:] as rest
    from (select *, unnest(range(length(word) + 1)) as place from words)
), near as (
    select distinct a.word, b.word as other, b.n as other_n
    from shortened a join shortened b using (rest)
    where length(a.word) != length(b.word)
       or len(list_filter(range(1, length(a.word) + 1), lambda place: a.word[place] != b.word[place])) = 1
), forms as (
    select word, n, count(other) as n_near,
           if(max(other_n) >= 2 * n, first(other order by other_n desc, other), null) as form,
           if(max(other_n) >= 2 * n, max(other_n), null) as form_n
    from words left join near using (word) group by word, n
), roots as (
    select word, word as root from forms where form is null
    union all
    select forms.word, root from forms join roots on forms.form = roots.word
)
select word, form, root, n, n_near, form_n from forms join roots using (word)
"""


def count_words(
    documents: DataFrame,
    letters: str = LETTERS,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its corpus frequency ``n``.

    Words are maximal runs of ``letters``, the body of a regex character class. Only A to Z are lowercased.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    raw_counts = (
        documents.select(F.explode(matches).alias("run")).groupBy("run").count()
    )
    words = raw_counts.groupBy(lower_ascii(F.col("run")).alias("word")).agg(
        F.sum("count").alias("n")
    )
    return words.filter(F.col("n") >= min_count)


def _encode_prefixes(characters: Iterable[bytes], prepend: bool) -> list[bytes]:
    """Encode every prefix of ``characters``, from the empty prefix to the full sequence.

    Storing all rotations literally takes quadratic space, so text far from the rotation point is replaced by a
    digest. The digest depends only on that text, so equal prefixes have equal encodings.
    """
    prefixes = [b""]
    for length, character in enumerate(characters, 1):
        prefix = character + prefixes[-1] if prepend else prefixes[-1] + character
        prefixes.append(
            prefix
            if length % _MAX_LITERAL_LENGTH
            else _ELLIPSIS + sha256(prefix).hexdigest().encode()
        )
    return prefixes


def generate_rotations(word: str) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield each rotation of ``word`` as ``(prefix, skipped, doubled)``, both with and without its last letter.

    A skipped letter is ``doubled`` if the same letter precedes it, so that deleting either gives the same word.
    """
    characters = [character.encode() for character in word]
    prefixes = _encode_prefixes(characters, False)
    suffixes = _encode_prefixes(reversed(characters), True)[::-1]
    for prefix, suffix in zip(prefixes, suffixes):
        yield suffix + _TERMINATOR + prefix, b"", False
    for prefix, previous, skipped, suffix in zip(
        prefixes, [None, *characters], characters, suffixes[1:]
    ):
        yield suffix + _TERMINATOR + prefix, skipped, skipped == previous


def _aggregate_neighbours(ranked: DataFrame) -> DataFrame:
    """Per word (``rank``), compute the neighbour count ``n_near`` and the ``best`` rank of it and its neighbours."""

    def expand_rotations(rows):
        return (
            (rank, *rotation)
            for rank, word in rows
            for rotation in generate_rotations(word)
        )

    schema = "rank long, prefix binary, skipped binary, doubled boolean"
    index = expand_rows(
        ranked.select("rank", "word"), expand_rotations, schema
    ).withColumn("whole", F.length("skipped") == 0)
    prefix_window = Window.partitionBy("prefix").orderBy("skipped")
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "shorter": "count_if(whole)",
        "longer": "count_if(not whole)",
        "insertions": "count_if(not whole and not doubled)",
        "best": "min(rank)",
    }
    prefix_stats = index.withColumns(
        {name: F.expr(expr).over(full_window) for name, expr in aggregates.items()}
    )
    neighbour_count = F.expr(
        "if(whole, insertions, longer - 1 + if(doubled, 0, shorter))"
    )
    return (
        prefix_stats.filter(neighbour_count > 0)
        .groupBy("rank")
        .agg(F.sum(neighbour_count).alias("n_near"), F.min("best").alias("best"))
    )


def group_variants(words: DataFrame, form_ratio: float = FORM_RATIO) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``, given its count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour (ties broken by code point order) if that is at least ``form_ratio`` times as frequent,
    and null otherwise. The root is found by following forms transitively. Counts of duplicate words are summed, and
    rows with a null word or without a positive count are ignored.
    """
    if form_ratio <= 1:
        raise ValueError(
            "form_ratio must be above 1, or words could be each other's form"
        )
    word_counts = (
        words.filter("word is not null and n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    rank_input = word_counts.selectExpr("word", "n", "-n as rarity", "0 as vocabulary")
    ranked = with_row_number(
        rank_input, ["vocabulary"], ["rarity", "word"], "rank"
    ).select("rank", "word", "n")
    ranked = materialize(ranked, "words")

    candidate_forms = skew_join(
        _aggregate_neighbours(ranked), ranked.toDF("best", "form", "form_n"), "best"
    )
    is_form = F.col("form_n") >= F.col("n") * form_ratio
    forms = ranked.join(candidate_forms, "rank", "left").withColumns(
        {name: F.when(is_form, F.col(name)) for name in ("best", "form", "form_n")}
    )
    forms = materialize(forms, "forms")
    variants = forms.filter("form is not null")
    resolved_chains = resolve_parent_chains(
        variants.selectExpr("rank as node", "best as parent")
    )
    roots = skew_join(
        resolved_chains, variants.selectExpr("rank as last", "form as root"), "last"
    )
    return forms.join(
        roots.selectExpr("node as rank", "root"), "rank", "left"
    ).selectExpr(
        "word",
        "form",
        "coalesce(root, word) as root",
        "n",
        "zeroifnull(n_near) as n_near",
        "form_n",
    )


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Find spelling variants in the ``text`` column using :func:`count_words` and :func:`group_variants`.

    Null and empty texts have no words, empty input returns no rows, and duplicate rows are all counted. Texts are not
    truncated, and the cost per word is linear in its length, however long it is. Other columns are ignored.
    """
    return group_variants(count_words(documents))
