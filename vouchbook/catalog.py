"""Registry of predefined queries by name, used by the CLI and by tools that run all queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.analytics import queries as analytics
from vouchbook.plans.audit import queries as audit
from vouchbook.plans.models import queries as models
from vouchbook.plans.network import queries as network
from vouchbook.plans.report import queries as report
from vouchbook.plans.store import queries as store
from vouchbook.plans.uploads import queries as uploads
from vouchbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (report, uploads, store, analytics, audit, network, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
