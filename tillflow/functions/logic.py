"""Null-safe conditions and let bindings for Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def null_as_false(condition: Column) -> Column:
    """Treat a null ``condition`` as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), body), 0)
