"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelflow.plans.analysis import queries as analysis
from panelflow.plans.archive import queries as archive
from panelflow.plans.lookups import queries as lookups
from panelflow.plans.modelling import queries as modelling
from panelflow.plans.reports import queries as reports
from panelflow.plans.responses import queries as responses
from panelflow.plans.series import queries as series
from panelflow.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        lookups,
        responses,
        archive,
        series,
        analysis,
        modelling,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
