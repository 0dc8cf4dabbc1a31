"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airside.plans import (
    aircraft,
    airports,
    exports,
    flights,
    learning,
    maintenance,
    monthly_files,
    punctuality,
    quality,
    streams,
)

_JOB_MODULES = [
    monthly_files,
    flights,
    exports,
    quality,
    maintenance,
    punctuality,
    airports,
    aircraft,
    learning,
    streams,
]


def _is_job(name: str, member, module) -> bool:
    return (
        inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module)
}


def requires_out_dir(job: Callable[..., DataFrame]) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, str | int]:
    """Return the job's configurable parameters and their defaults, excluding directories."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default not in (None, p.empty)}
