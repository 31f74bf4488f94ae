"""Conversion options, stored as request table columns so they can be set per ontology."""

from dataclasses import dataclass, field, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flags that only apply when a catalog is provided, and the policies that combine them.
VALIDATION_FLAGS = (
    "skip_missing_tables",
    "skip_missing_columns",
    "case_sensitive",
    "fuzzy_columns",
)
POLICIES = {
    "default": (),
    "skip": ("skip_missing_tables", "skip_missing_columns"),
    "strict": ("skip_missing_tables", "skip_missing_columns", "case_sensitive"),
    "tolerant": ("skip_missing_tables", "skip_missing_columns", "fuzzy_columns"),
}


def get_policy_flags(policy: str) -> dict[str, bool]:
    """Return the value of each validation flag for one of the ``POLICIES``."""
    return {flag: flag in POLICIES[policy] for flag in VALIDATION_FLAGS}


@dataclass(frozen=True, kw_only=True)
class BindOptions:
    """Options applied to every ontology in a job. See the README for details on each."""

    display_name: str | None = None
    vocab_ns: str | None = None
    search_schemas: tuple[str, ...] = ()
    include_entities: tuple[str, ...] = ()
    exclude_entities: tuple[str, ...] = ()
    subject_areas: tuple[str, ...] = ()
    annotation_exclude: tuple[str, ...] = ()
    skip_missing_tables: bool = False
    skip_missing_columns: bool = False
    case_sensitive: bool = False
    fuzzy_columns: bool = False
    fk_properties: bool = True
    include_unmapped_columns: bool = False
    allow_self_relationships: bool = False
    one_relationship_per_pair: bool = False
    allow_any_key_type: bool = False
    property_descriptions: bool = True
    property_annotations: bool = True
    entity_naming: str = field(
        default="local", metadata={"choices": ("local", "label")}
    )
    column_naming: str = field(
        default="label", metadata={"choices": ("label", "physical")}
    )

    def __post_init__(self):
        for option in fields(self):
            value = getattr(self, option.name)
            choices = option.metadata.get("choices")
            if choices and value not in choices:
                raise ValueError(
                    f"{option.name} must be {' or '.join(choices)}, not {value!r}"
                )

    def as_columns(self) -> dict[str, Column]:
        """Return the options in ``OPTION_NAMES`` as literal columns for a request table."""
        values = {name: getattr(self, name) for name in OPTION_NAMES}
        return {
            name: (
                F.lit(value)
                if isinstance(value, bool | str)
                else F.lit(list(value)).cast("array<string>")
            )
            for name, value in values.items()
        }


# Options that control binding, excluding those that override an ontology's own metadata.
OPTION_NAMES = [
    option.name for option in fields(BindOptions) if option.default is not None
]
STRICT_OPTIONS = BindOptions(**get_policy_flags("strict"))
