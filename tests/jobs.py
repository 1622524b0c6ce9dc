"""Find a job function by name in the plan modules."""

import importlib

MODULES = [
    "shardline.plans.examples_jobs",
    "shardline.plans.batching_jobs",
    "shardline.plans.scoring_jobs",
    "shardline.plans.metrics_jobs",
    "shardline.plans.application_jobs",
    "shardline.plans.sketch_jobs",
    "shardline.plans.prepare",
    "shardline.plans.training_jobs",
    "shardline.plans.streaming_jobs",
]


def job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
