"""Finding and masking personal data with built-in functions only, in one pass and without a shuffle.

A regular expression proposes a span, a validator such as a checksum confirms it, and the words around it move its
score. Repetitions in the patterns are possessive and start only where a run starts, so that a text of any length
takes linear time and no stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.spans import (
    bind_once,
    find_spans,
    redact_spans,
    rescore_spans,
    search,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
# Words which suggest that a number names a thing and not a person.
NON_PII_CONTEXT_WORDS = "build|invoice|isbn|model|order|part|release|serial|sku|version"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def passes_luhn(digits: Column) -> Column:
    """Whether the digits add up to a multiple of ten once every second from the right is doubled and cross-summed."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(_split_characters(F.reverse(digits)), weighted),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """The ISO 7064 check of an IBAN: with its first four characters moved last and A to Z as 10 to 35, it leaves 1."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(_split_characters(rotated), F.lit(0), append) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: part.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.when(F.length(account).between(15, 34), passes_mod_97(account))


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Texts without the ``needle`` character (a digit, if None) aren't searched. A match that is ``valid`` starts at
    ``score`` and gains if one of the ``cues`` is near. A ``certain`` kind is reported whatever its score. The pattern
    of an ``open_ended`` kind can't tell where it ends: it looks ahead with its first group, whose longest valid run of
    words counts.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    needle: str | None = None
    certain: bool = False
    open_ended: bool = False

    def _accepted(self, proposal: Column) -> Column:
        def length_if_valid(match: Column) -> Column:
            return F.when(self.valid(match), F.length(match))

        def first_words(count: Column) -> Column:
            return F.call_function("substring_index", proposal, F.lit(" "), count)

        if not self.open_ended:
            return length_if_valid(proposal)
        beginnings = F.transform(
            F.sequence(F.lit(1), F.size(F.split(proposal, " "))), first_words
        )
        return F.array_max(F.transform(beginnings, length_if_valid))

    def matches(self, text: Column, has_digit: Column) -> Column:
        found = search(
            text, self.pattern, self.kind, self._accepted, group=int(self.open_ended)
        )
        return F.when(text.contains(self.needle) if self.needle else has_digit, found)

    def scored(self, nearby: Column, min_score: float) -> Column:
        """The score of a valid match with this text ``nearby``, or null if it isn't to be reported."""

        def mentions(words: str) -> Column:
            return nearby.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

        moved = (
            self.score
            + CONTEXT_BONUS * mentions(self.cues)
            - CONTEXT_PENALTY * mentions(NON_PII_CONTEXT_WORDS)
        )
        rounded = F.round(F.least(moved, F.lit(1.0)), 2)
        return (
            rounded
            if self.certain
            else bind_once(rounded, lambda score: F.when(score >= min_score, score))
        )


_PHONE_CONTEXT_WORDS = (
    "call|cell|fax|handy|mobile|móvil|phone|tel|telefon|teléfono|telephone|téléphone"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact|correo|courriel|email|mail|write",
        needle="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        "address|client|host|ip|login|server",
        _is_ip,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        _is_card,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        needle="+",
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b(?=([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))\b)[A-Z]",
        0.8,
        "account|bank|compte|cuenta|iban|konto|transfer",
        _is_iban,
        open_ended=True,
    ),
    Recognizer(
        "social_security",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        "social security|ssn|taxpayer",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "social_insurance",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![\w-])",
        0.2,
        "assurance sociale|social insurance",
        lambda match: passes_luhn(_extract_digits(match)),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<!\d )(?:\(\d{3}\) ?\d{3}|\d{3}[.-]\d{3}|0\d{2,4} \d{3,4})[ .-]?\d{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
        0.2,
        "birth|birthday|born|dob|geboren|geburtsdatum|nacimiento|naissance|né|née",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
)


def find_pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """The sorted spans of personal data in ``text``; none if it is null. Spans of different kinds may overlap."""

    def score(span: Column, nearby: Column) -> Column:
        return F.coalesce(
            *(
                F.when(span["kind"] == each.kind, each.scored(nearby, min_score))
                for each in RECOGNIZERS
            )
        )

    valid = bind_once(
        text.rlike("[0-9]"),
        lambda digit: find_spans(*(each.matches(text, digit) for each in RECOGNIZERS)),
    )
    return rescore_spans(text, valid, CONTEXT_CHARS, score)


def find_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Each row's ``doc_id`` with its ``spans`` (see :mod:`ontoloom.llm.spans`).

    A null or empty text has none, and one of any length is searched whole. Rows are independent, so repeated rows and
    null ids come out as they went in, and an empty table gives no rows. Other columns are ignored.
    """
    return documents.select(
        "doc_id", find_pii_spans(F.col("text"), min_score).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    also: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by a mark such as ``[EMAIL]``; null stays null.

    ``also`` gives further spans of a text. They are masked in the same step, so no mark can hide one from its search.
    """
    text = F.col("text")
    spans = find_pii_spans(text, min_score)
    return documents.withColumn(
        "text",
        redact_spans(
            text, F.sort_array(F.concat(spans, also(text))) if also else spans
        ),
    )
