"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from codeweft.plans import (
    catalog,
    concepts,
    crosswalks,
    deliveries,
    dictionaries,
    drug_classes,
    expansion,
    icd,
    insights,
    learning,
    library,
    quality,
    releases,
    sheets,
    studies,
    translation,
)
from codeweft.streaming import dictionary, lists

Job = Callable[..., DataFrame]

MODULES = (
    translation,
    library,
    quality,
    crosswalks,
    icd,
    expansion,
    concepts,
    sheets,
    drug_classes,
    studies,
    deliveries,
    releases,
    catalog,
    dictionaries,
    insights,
    learning,
    lists,
    dictionary,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in the module whose first parameters are ``spark, source``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
