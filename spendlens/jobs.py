"""Job registry for running jobs by name from the command line or a scheduler."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "plans.ledger",
    "plans.ingestion",
    "plans.exploration",
    "plans.spending",
    "plans.outliers",
    "plans.months",
    "plans.cards",
    "plans.labelling",
    "plans.upkeep",
    "plans.forecasting",
    "plans.reports",
    "plans.exports",
    "streaming.intake",
    "streaming.metrics",
    "streaming.alerts",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in _JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
