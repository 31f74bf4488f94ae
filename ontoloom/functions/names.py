"""Name normalisation and tokenisation for the matching and naming rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontoloom.functions.text import Text

# Java's POSIX character classes are ASCII only. They are also ten times faster than explicit ranges on a busy executor.
_WORD_BOUNDARY = r"(?<=\p{Alpha})(?=\d)|(?<=\d)(?=\p{Alpha})|(?<=\p{Lower})(?=\p{Upper})|(?<=\p{Upper})(?=\p{Upper}\p{Lower})"


def local_name(iri: Text) -> Column:
    """Extract the part of an IRI after its last ``#`` or ``/``."""
    return F.substring_index(F.substring_index(iri, "#", -1), "/", -1)


def keep_alphanumerics(name: Text) -> Column:
    """Remove everything except ASCII letters and digits from ``name``."""
    return F.regexp_replace(name, r"\P{Alnum}+", "")


def normal_form(name: Text) -> Column:
    """Lowercase ``name`` and strip punctuation: ``Net_Rate`` and ``netRate`` both become ``netrate``."""
    return F.lower(keep_alphanumerics(name))


def safe_identifier(name: Text, fallback_prefix: str) -> Column:
    """Sanitise ``name`` to ASCII letters, digits and underscores.

    ``fallback_prefix`` is prepended if the result would not start with a letter.
    """
    sanitised = F.btrim(F.regexp_replace(name, r"\P{Alnum}+", "_"), F.lit("_"))
    return F.btrim(
        F.regexp_replace(sanitised, r"\A(?!\p{Alpha})", f"{fallback_prefix}_"),
        F.lit("_"),
    )


def is_plain_label(name: Column) -> Column:
    """Check whether ``name`` is a valid entity or property name without modification."""
    return name.rlike(r"\A\p{Alpha}[\w -]*\z")


def capitalised(word: Column) -> Column:
    """Uppercase the first character of ``word`` and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))


def split_words(name: Text) -> Column:
    """Split a camel-case or punctuated name into ASCII words: ``vATRate_2`` gives ``VAT``, ``Rate`` and ``2``."""
    tokens = F.transform(
        F.regexp_extract_all(name, F.lit(r"\p{Alnum}+"), 0), capitalised
    )
    space_delimited = F.regexp_replace(F.array_join(tokens, " "), _WORD_BOUNDARY, " ")
    return F.array_remove(F.split(space_delimited, " "), "")
