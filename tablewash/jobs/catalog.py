"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewash.jobs import (
    analysis,
    basics,
    cleaning,
    duplicates,
    files,
    imputation,
    models,
    profiles,
    quality,
    streams,
    versions,
)

_JOB_MODULES = (
    cleaning,
    basics,
    profiles,
    quality,
    imputation,
    duplicates,
    analysis,
    files,
    versions,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
