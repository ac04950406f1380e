"""Look up analyses by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlife.queries import (
    accuracy,
    features,
    intake,
    layers,
    lives,
    sensors,
    streams,
    training,
)

_ANALYSIS_MODULES = (
    intake,
    sensors,
    lives,
    features,
    layers,
    training,
    accuracy,
    streams,
)


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the analysis modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _ANALYSIS_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
