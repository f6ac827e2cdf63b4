"""Registry of jobs that run on a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayscore.plans import (
    backtest,
    churn_reports,
    cleaning,
    encoding,
    evaluation,
    explanation,
    exploration,
    intake,
    modelling,
    sampling,
    scoring,
    selection,
)
from stayscore.streaming import customer_feed, export_intake, score_feed

Job = Callable[..., DataFrame]

# Listed in pipeline order.
MODULES = (
    intake,
    exploration,
    cleaning,
    encoding,
    sampling,
    modelling,
    selection,
    backtest,
    scoring,
    explanation,
    evaluation,
    churn_reports,
    export_intake,
    customer_feed,
    score_feed,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions in ``MODULES`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> list[str]:
    """Return the names of a job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]
