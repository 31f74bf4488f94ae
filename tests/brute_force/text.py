"""Character-by-character reference implementations of the text normalization and type mapping rules."""

import string
from itertools import count, groupby

from tests.brute_force.values import LOGICAL_TYPE_OF, WHITE_SPACE

ALPHANUMERIC = set(string.ascii_letters + string.digits)


def trim(text: str) -> str:
    return text.strip(WHITE_SPACE)


def collapse_whitespace(text: str) -> str:
    return " ".join(
        "".join(run)
        for is_space, run in groupby(text, WHITE_SPACE.__contains__)
        if not is_space
    )


def tail(iri: str) -> str:
    return iri[max(iri.rfind("#"), iri.rfind("/")) + 1 :]


def runs(text: str) -> list[str]:
    return [
        "".join(run)
        for is_alnum, run in groupby(text, ALPHANUMERIC.__contains__)
        if is_alnum
    ]


def strip_non_alphanumeric(text: str) -> str:
    return "".join(runs(text))


def normal(text: str) -> str:
    return strip_non_alphanumeric(text).lower()


def to_identifier(text: str, fallback_prefix: str) -> str:
    tokens = runs(text)
    return "_".join(
        tokens if tokens and tokens[0][0].isalpha() else [fallback_prefix, *tokens]
    )


def is_plain_name(text: str) -> bool:
    return (
        bool(text)
        and text[0] in string.ascii_letters
        and set(text) <= ALPHANUMERIC | set(" _-")
    )


def humanize_name(name: str, acronyms) -> str:
    words = []
    for run in runs(name):
        token = run[0].upper() + run[1:]
        words.append(token[0])
        for prev_char, char, next_char in zip(token, token[1:], token[2:] + " "):
            if prev_char.isdigit() != char.isdigit() or (
                char.isupper() and (prev_char.islower() or next_char.islower())
            ):
                words.append("")
            words[-1] += char
    return " ".join(
        word.upper() if word.upper() in acronyms else word[0].upper() + word[1:]
        for word in words
    )


def allocate_unique_name(base_name: str, separator: str, used_names: set[str]) -> str:
    """Return ``base_name``, with a numeric suffix if it is taken, and add the lowercased result to ``used_names``."""
    candidates = (
        base_name if suffix == 1 else f"{base_name}{separator}{suffix}"
        for suffix in count(1)
    )
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


def logical(data_type: str | None) -> str | None:
    base_type = (
        trim("string" if data_type is None else data_type).lower().partition("(")[0]
    )
    return LOGICAL_TYPE_OF.get(base_type)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (left_char != right_char),
                )
            )
    return costs[-1]


def first_true_condition(**conditions) -> str | None:
    return next((name for name, condition in conditions.items() if condition), None)
