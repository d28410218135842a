"""Registry of jobs by name, with their equivalent SQL queries where available."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from keepline.plans import medallion
from keepline.plans.evaluation import jobs as evaluation
from keepline.plans.exploration import jobs as exploration
from keepline.plans.feed import jobs as feed
from keepline.plans.gold import jobs as gold
from keepline.plans.insights import jobs as insights
from keepline.plans.intake import jobs as intake
from keepline.plans.lifecycle import jobs as lifecycle
from keepline.plans.modelling import experiments, production
from keepline.plans.preparation import jobs as preparation
from keepline.plans.quality import jobs as quality
from keepline.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    medallion,
    intake,
    quality,
    exploration,
    preparation,
    production,
    experiments,
    evaluation,
    insights,
    gold,
    feed,
    lifecycle,
    streaming,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the equivalent DuckDB query from the job's package, or None if there is none."""
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
