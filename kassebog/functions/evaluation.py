"""Helpers that control where, and how often, Spark evaluates an expensive expression."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters read instead of recomputing.

    Catalyst inlines a column's expression into each filter that it pushes down. It does not do so
    for generator output, and a single-element generator still supports code generation.
    """
    return F.explode(F.array(value))


def codegen_barrier(value: Column) -> Column:
    """Wrap ``value`` so that its projection is compiled separately, in methods of bounded size.

    Whole-stage codegen puts a long expression into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A lambda excludes the enclosing projection from whole-stage codegen.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Intended for array lambdas, where Spark does not eliminate common subexpressions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: list, array_type: str) -> Column:
    """Build one array literal that is folded at planning time, instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
