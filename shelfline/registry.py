"""Registry of entry points by name, built from the public functions of each `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfline.plans.changes import queries as changes
from shelfline.plans.cleaning import queries as cleaning
from shelfline.plans.dashboard import queries as dashboard
from shelfline.plans.exploration import queries as exploration
from shelfline.plans.learning import queries as learning
from shelfline.plans.loading import queries as loading
from shelfline.plans.marts import queries as marts
from shelfline.plans.merchandising import queries as merchandising
from shelfline.plans.quality import queries as quality
from shelfline.streaming import queries as streaming

_QUERY_MODULES = (
    loading,
    cleaning,
    marts,
    quality,
    dashboard,
    exploration,
    merchandising,
    changes,
    learning,
    streaming,
)

# Each query takes a SparkSession and a data directory; some accept additional keyword arguments.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
