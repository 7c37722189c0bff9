"""Job registry used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridburn.plans import (
    analysis,
    drawing,
    entities,
    extracts,
    folders,
    history,
    index,
    publishing,
    raster_files,
    rasters,
    requests,
    snapshots,
    stages,
    text,
    yearly,
)
from gridburn.streaming import jobs as streams

_MODULES = (
    yearly,
    stages,
    folders,
    index,
    snapshots,
    entities,
    text,
    drawing,
    rasters,
    raster_files,
    requests,
    extracts,
    publishing,
    history,
    analysis,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
