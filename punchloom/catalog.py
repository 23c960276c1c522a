"""Job registry. A job takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function defined in these modules is a job.
JOB_MODULES = {
    "reports": "punchloom.plans.jobs",
    "example reports": "punchloom.plans.examples",
    "analytics": "punchloom.analytics.jobs",
    "audits": "punchloom.audits.jobs",
    "warehouse": "punchloom.warehouse.jobs",
    "streaming": "punchloom.streaming.jobs",
    "models": "punchloom.models.jobs",
    "sources": "punchloom.sources.jobs",
    "report steps": "punchloom.plans.steps",
}


def get_group_jobs(group: str) -> dict[str, Job]:
    module = import_module(JOB_MODULES[group])
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for group in JOB_MODULES
        for name, job in get_group_jobs(group).items()
    }
