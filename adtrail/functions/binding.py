"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    Spark evaluates ``func`` in interpreted mode, without codegen. This is useful for large, rarely taken branches: it
    keeps the generated code for the common path small enough for the JVM to compile.
    """
    return F.transform(F.array(value), func)[0]
