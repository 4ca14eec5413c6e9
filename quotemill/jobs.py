"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import (
    accuracy,
    analytics,
    chains,
    dashboards,
    evaluation,
    features,
    forecasts,
    housekeeping,
    landing,
    loading,
    marts,
    quality,
    registry,
    training,
)
from quotemill.streaming import feed, models, quotes

Job = Callable[..., DataFrame]

_MODULES = [
    chains,
    landing,
    loading,
    marts,
    quality,
    features,
    evaluation,
    training,
    registry,
    forecasts,
    accuracy,
    analytics,
    dashboards,
    housekeeping,
    feed,
    quotes,
    models,
]

# A job is any public function in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
