"""Properties for the steps of a job, each computed on first use and only once."""

from collections.abc import Callable
from functools import wraps
from threading import Lock

from ontoloom.storage.scratch import materialize


def stage(compute: Callable) -> property:
    """Like ``functools.cached_property``, but a thread that asks while another computes waits for that result."""

    def value(owner):
        slot = vars(owner).setdefault(f"_{compute.__name__}", {"lock": Lock()})
        with slot["lock"]:
            if "value" not in slot:
                slot["value"] = compute(owner)
        return slot["value"]

    return property(value, doc=compute.__doc__)


def stored_stage(plan: Callable) -> property:
    """A :func:`stage` for a DataFrame that several later steps read, so that it is written to shared storage."""

    @wraps(plan)
    def stored(owner):
        return materialize(plan(owner), plan.__name__)

    return stage(stored)
