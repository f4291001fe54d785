"""Catalogue of the jobs by name, for the command line.

A job is a public function of the modules below that takes a session and the folder of the feed tables;
further parameters have defaults.  Where a view exists in batch and as a stream, the stream is the job.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from urbanflow.plans import (
    backfill, history, ingest, intensity, maps, models, racks_lanes, rebalancing, road_links, stations, steps, traffic,
)
from urbanflow.streaming import feed_jobs, replay, state_jobs, taps


def jobs_of(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The functions that the module defines and that are jobs."""
    found = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            parameters = list(inspect.signature(function).parameters.values())
            required = [p.name for p in parameters if p.default is p.empty and p.kind is p.POSITIONAL_OR_KEYWORD]
            if required == ["spark", "source_dir"] and inspect.signature(function).return_annotation in ("DataFrame", DataFrame):
                found[name] = function
    return found


_MODULES = [backfill, history, ingest, intensity, maps, models, racks_lanes, rebalancing, road_links, stations, steps, traffic,
            feed_jobs, replay, state_jobs, taps]

JOBS = {name: job for module in _MODULES for name, job in jobs_of(module).items()}
