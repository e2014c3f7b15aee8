"""Job discovery and lookup by name.

A job is any public function whose first two parameters are `spark` and `source`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "maintenance",
    "audits",
    "analytics",
    "estimates",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]


def iter_job_modules() -> Iterator[ModuleType]:
    """Import and yield every module in `JOB_PACKAGES`."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"tillbook.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in package order."""
    members = (
        member for module in iter_job_modules() for member in vars(module).values()
    )
    return {job.__name__: job for job in members if _is_job(job)}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
