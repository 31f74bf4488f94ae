"""Taking a step for each of the ``parts`` of a model. Ontologies never affect each other, so the results add up.

A batch of many ontologies has two parts. The ordinary ones are shuffled once, into buckets by ontology, and all later
steps find their rows there. Those too large for a task stay spread over the cluster, and are shuffled by every step.
A batch of few ontologies has no parts and is spread as a whole.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame

from ontoloom.operators.tables import union_all
from ontoloom.session import run_concurrently
from ontoloom.storage.buckets import buckets_of, unbucketed
from ontoloom.storage.scratch import materialize
from ontoloom.storage.stages import stage


def map_model_parts(model, step: Callable) -> list:
    """The result of ``step`` for each part of the ``model``, or for the model itself if it has none."""
    parts = model.parts
    return (
        run_concurrently(model.spark, *(partial(step, part) for part in parts))
        if parts
        else [step(model)]
    )


def _union_model_parts(model, step: Callable) -> DataFrame:
    return union_all(*map(unbucketed, map_model_parts(model, step)))


def materialize_by_part(
    model, step: Callable, label: str, *partitioned_by: str
) -> DataFrame:
    """The rows of ``step(model)``, computed and materialised part by part."""
    return _union_model_parts(
        model, lambda part: materialize(step(part), label, *partitioned_by)
    )


def by_part(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function of a model compute its rows part by part."""

    @wraps(step)
    def of_model(model, *args, **options) -> DataFrame:
        def of_part(part) -> DataFrame:
            rows = step(part, *args, **options)
            return materialize(rows, step.__name__) if buckets_of(rows) else rows

        return (
            _union_model_parts(model, of_part)
            if model.parts
            else step(model, *args, **options)
        )

    return of_model


def stage_by_part(plan: Callable) -> property:
    """A stored stage which, in a model that has parts, consists of the same stage of each."""

    @wraps(plan)
    def stored(model) -> DataFrame:
        if model.parts:
            return _union_model_parts(model, lambda part: getattr(part, plan.__name__))
        return materialize(plan(model), plan.__name__)

    return stage(stored)
