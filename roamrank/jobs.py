"""Discovery of the jobs defined in :mod:`roamrank.plans`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roamrank import plans


@dataclass(frozen=True)
class Job:
    """A job function taking ``(spark, data_dir)``, with its equivalent SQL query if defined."""

    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        """The job's docstring, covering its purpose, rules and output columns."""
        return inspect.getdoc(self.run)

    @property
    def summary(self) -> str:
        """The first line of the job's description."""
        return self.description.splitlines()[0]

    @property
    def options(self) -> list[str]:
        """The names of the job's optional parameters."""
        return list(inspect.signature(self.run).parameters)[2:]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by module name and then by definition order."""
    jobs = {}
    for topic in sorted(module.name for module in pkgutil.iter_modules(plans.__path__)):
        members = vars(importlib.import_module(f"{plans.__name__}.{topic}"))
        for name, member in members.items():
            if not name.startswith("_") and _is_job(member):
                jobs[name] = Job(topic, member, members.get(f"{name.upper()}_SQL"))
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
