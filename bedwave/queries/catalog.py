"""Registry that maps query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bedwave.queries import (
    acquisition,
    batches,
    channels,
    models,
    pressure,
    quality,
    reports,
    scan,
    streams,
    study,
    traces,
)

QUERY_MODULES = (
    scan,
    batches,
    study,
    reports,
    channels,
    acquisition,
    quality,
    traces,
    pressure,
    models,
    streams,
)

# Register every public function defined in these modules that is annotated to return a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__.get("return") is DataFrame
}
