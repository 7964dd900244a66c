"""Registry of jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelkit.plans import (
    activity,
    base_table,
    cleaning,
    cohorts,
    corrections,
    deployment,
    drift,
    end_to_end,
    exports,
    identity,
    models,
    money,
    preparation,
    profiles,
    profiling,
    scores,
)
from panelkit.streaming import ingest, summaries

JOB_MODULES = (
    exports,
    profiling,
    cleaning,
    cohorts,
    identity,
    activity,
    money,
    base_table,
    corrections,
    preparation,
    models,
    deployment,
    scores,
    drift,
    profiles,
    end_to_end,
    ingest,
    summaries,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
