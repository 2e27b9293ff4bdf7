"""Run a month's jobs in dependency order and resume interrupted runs.

The store is the only record of progress. A job is finished when all its outputs are committed and none is older
than its inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from ballast.batch import Batch
from ballast.execution import run_concurrently
from ballast.plans.catalogue import JOBS, MONTH_END_JOBS, Job

log = logging.getLogger(__name__)


def resolve_dependencies(
    names: Iterable[str], jobs: Mapping[str, Job] = JOBS
) -> list[str]:
    """Return the named jobs and their transitive dependencies in topological order."""
    ordered: dict[str, None] = {}
    for name in names:
        ordered |= dict.fromkeys([*resolve_dependencies(jobs[name].needs, jobs), name])
    return list(ordered)


def is_finished(batch: Batch, name: str, jobs: Mapping[str, Job] = JOBS) -> bool:
    """Return whether all the job's outputs exist and are up to date with its upstream and watched tables."""
    output_times = [
        batch.store.stored_at(table, batch.month) for table in jobs[name].outputs
    ]
    input_times = [
        batch.store.stored_at(table, batch.month)
        for dep in jobs[name].needs
        for table in jobs[dep].outputs
    ]
    watched_times = [
        batch.store.stored_at(table, batch.month) or 0 for table in jobs[name].watches
    ]
    return None not in output_times + input_times and min(output_times) >= max(
        input_times + watched_times, default=0
    )


def run_month(
    batch: Batch, names: Iterable[str] = MONTH_END_JOBS, jobs: Mapping[str, Job] = JOBS
) -> list[str]:
    """Run the named jobs and their dependencies, skipping finished jobs unless ``batch.replace`` is set.

    Independent jobs run concurrently. Returns the names of the jobs that ran.
    """
    scheduled = []
    for name in resolve_dependencies(names, jobs):
        if (
            batch.replace
            or set(jobs[name].needs) & set(scheduled)
            or not is_finished(batch, name, jobs)
        ):
            scheduled.append(name)
        else:
            log.info("%s is finished for %s; skipped", name, batch.month)

    pending = list(scheduled)
    while pending:
        ready = [name for name in pending if not set(jobs[name].needs) & set(pending)]
        log.info("Running %s for %s", ", ".join(ready), batch.month)
        run_concurrently(
            batch.spark, *(partial(jobs[name].run, batch) for name in ready)
        )
        pending = [name for name in pending if name not in ready]
    return scheduled
