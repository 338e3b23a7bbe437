"""Registry of built-in queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.audits import queries as audits
from candlemill.models import queries as models
from candlemill.operators import queries as operators
from candlemill.plans import queries as plans
from candlemill.research import queries as research
from candlemill.sources import queries as sources
from candlemill.streaming import queries as streaming
from candlemill.streaming.job import StreamJob

# Each query takes a SparkSession and the path to a folder of source tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, plans, operators, audits, research, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS: dict[str, type[StreamJob]] = {
    cls.name: cls for cls in StreamJob.__subclasses__()
}
