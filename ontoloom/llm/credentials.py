"""Finding passwords, keys and tokens in texts, in one pass and without a shuffle.

Three patterns catch the usual shapes. Beyond those, a text that mentions a sensitive name is lexed into assignments,
constants are followed from name to name, and each literal is scored by the most sensitive name that it reaches.
So ``a = "tr0ub4dor"; db_pass = a`` is found although the secret and its name never stand together.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ontoloom.llm.assignments import propagate_weights, parse_assignments
from ontoloom.llm.batches import with_evaluation_barrier
from ontoloom.llm.spans import SPANS_TYPE, find_spans, redact_spans, search

MIN_SCORE = 0.6
MIN_SECRET_CHARS = 6

_SECRET_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
SECRET_PATTERNS = {
    "assign": _SECRET_ASSIGNMENT_PREFIX + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "[0-9a-f]{24,}+",
}
LITERAL_KIND = "literal"

# How surely a name holds a secret, by the words that it ends with, and how much less if others follow those.
QUALIFIER_PENALTY = 0.2
NAME_WEIGHTS = {
    "[a-z]*(?:password|passwd|passphrase|secret)|(?:access|api|auth|private|secret|signing)_?key": 0.8,
    "pass|pwd|[a-z]*token|credentials?|authorization": 0.7,
    "auth|key": 0.45,
}
# Every name above contains one of these, so other texts needn't be lexed.
_NAME_STEMS = "pass|pwd|secret|key|token|credential|auth"
# The endings of names that hold another kind of key, or only say something about a secret.
_NON_SECRET_NAME = re.compile(
    "(?:^|_)(?:(?:cache|foreign|partition|primary|public|sort)_key|arn|count|dir|endpoint|env|error|expiry|field|file"
    "|format|header|hint|id|label|length|message|name|path|pattern|policy|prompt|regex|ttl|type|uri|url|version)s?$"
)
# A text for people that is about a secret: a sentence, or several words of which one names it.
_MESSAGE_PATTERN = re.compile(
    rf"(?i)(?=\w++(?:\S*+ ){{2}})(?:.*[.:?]$|.*?(?:{_NAME_STEMS}))"
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)(.)\1*+|none|null|true|false|string|required|optional|changeme|redacted|your[_ -].*|<.*>|\$?\{.*\}|\$\w+"
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "(?<=.)[A-Z]", "[0-9]", r"[^\w\s.-]"))
)


def get_name_weight(name: str) -> float:
    """From 0 to 1, how surely a variable or setting of this name holds a secret."""
    words = "_".join(re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)).lower()
    if _NON_SECRET_NAME.search(words):
        return 0.0
    weights = (
        weight - penalty
        for penalty, follower in ((0, "$"), (QUALIFIER_PENALTY, "_"))
        for sensitive, weight in NAME_WEIGHTS.items()
        if re.search(f"(?:^|_)(?:{sensitive}){follower}", words)
    )
    return max(weights, default=0.0)


def _score_literal(value: str, quoted: bool, weight: float) -> float:
    """Mixed characters speak for a secret. A message doesn't, nor does an unquoted plain word."""
    if not value or _PLACEHOLDER_PATTERN.fullmatch(value):
        return 0.0
    mixed = sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES) > 1
    wordy = bool(_MESSAGE_PATTERN.match(value)) or not (quoted or mixed)
    return round(weight + 0.2 * mixed - 0.45 * wordy, 2)


def _find_secret_literals(text: str, min_score: float) -> Iterator[tuple]:
    assignments = parse_assignments(text)
    weights = [
        get_name_weight(each.name) if each.length >= MIN_SECRET_CHARS else 0.0
        for each in assignments
    ]
    for (start, end, quoted), weight in propagate_weights(assignments, weights):
        if (
            weight
            and (score := _score_literal(text[start:end], quoted, weight)) >= min_score
        ):
            yield start, len(SECRET_PATTERNS), end, LITERAL_KIND, score


def _length_if_secret(match: Column) -> Column:
    return F.when(
        F.length(F.regexp_replace(match, f"^{_SECRET_ASSIGNMENT_PREFIX}", ""))
        >= MIN_SECRET_CHARS,
        F.length(match),
    )


def pattern_spans(text: Column) -> Column:
    """The sorted spans of the ``PATTERNS`` in ``text``, found with built-in functions only."""
    return find_spans(
        *(
            search(text, pattern, kind, _length_if_secret)
            for kind, pattern in SECRET_PATTERNS.items()
        )
    )


def _find_secret_spans(text: Column, min_score: float) -> Column:
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    @F.arrow_udf(SPANS_TYPE)
    def literals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_find_secret_literals(text or "", min_score))
                for text in texts.to_pylist()
            ],
            spans_type,
        )

    lexed = literals(F.when(text.rlike(f"(?i){_NAME_STEMS}"), F.make_valid_utf8(text)))
    return F.sort_array(F.concat(pattern_spans(text), lexed))


def find_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Each row's ``doc_id`` with its sorted ``spans`` (see :mod:`ontoloom.llm.spans`).

    A match of one of the ``PATTERNS`` is always reported, whole and with score 1. A ``literal`` span covers only the
    value, and may lie inside such a match. A null or empty text has no spans, and one of any length is searched whole.
    Rows are independent, so repeated rows and null ids come out as they went in, and an empty table gives no rows.
    Other columns are ignored.
    """
    texts = with_evaluation_barrier(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id", _find_secret_spans(F.col("text"), min_score).alias("spans")
    )


def mask_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by a mark such as ``[HEX]``; null stays null."""
    return with_evaluation_barrier(documents).withColumn(
        "text",
        redact_spans(F.col("text"), _find_secret_spans(F.col("text"), min_score)),
    )
