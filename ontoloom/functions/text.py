"""Unicode-aware text handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))
_NONCHARACTER = "\ufdd0"


def trimmed(text: Text) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Text) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Text) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def replaced(text: Text, replacements: dict[str, str]) -> Column:
    """Apply the literal ``replacements`` to ``text`` in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def collapsed(text: Text) -> Column:
    """Collapse each run of whitespace, including line breaks, into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def split_trimmed_lines(text: Text) -> Column:
    """Split ``text`` on Unicode line breaks, trim each line and drop blank ones. Runs in linear time."""
    return F.array_remove(F.transform(F.split(text, r"\R"), trimmed), "")


def strip_byte_order_mark(text: Text) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def folded(text: Text) -> Column:
    """Apply Unicode full case folding, so that ``Straße`` and ``STRASSE`` compare equal.

    Lowercasing, uppercasing and lowercasing again folds every character, with three exceptions: the dotless i
    must be excluded from uppercasing, a final sigma folds to a regular sigma, and Cherokee folds to uppercase.
    """
    lowercased = F.lower(text)
    uppercased = F.upper(replaced(lowercased, {"ı": _NONCHARACTER}))
    expanded = F.lower(replaced(uppercased, {"Σ": "σ"}))
    corrected = F.translate(
        expanded, _NONCHARACTER + _CHEROKEE_CAPITALS.lower(), "ı" + _CHEROKEE_CAPITALS
    )
    return F.when(F.octet_length(text) == F.length(text), lowercased).otherwise(
        corrected
    )


def parse_delimited_list(text: Text, separator_pattern: str) -> Column:
    """Split ``text`` into trimmed, non-empty items and deduplicate them case-insensitively, keeping the first."""
    items = F.array_remove(
        F.transform(F.split(null_to_empty(text), separator_pattern), trimmed), ""
    )
    lowercased = F.transform(items, lambda item: F.lower(item))
    return F.filter(
        items,
        lambda item, index: F.array_position(lowercased, F.lower(item)) == index + 1,
    )


def format_message(template: str, *values: Text) -> Column:
    """Fill the ``{}`` placeholders in ``template`` with ``values``, in order."""
    return F.format_string(template.replace("%", "%%").replace("{}", "%s"), *values)
