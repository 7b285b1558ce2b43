"""Dense vector arithmetic on array columns, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(vec: Column) -> Column:
    return vec.cast("array<double>")


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    """Sum of element products; null when the widths differ."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), total)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity in double precision; 0 when either vector has norm 0."""
    a, b = as_doubles(a), as_doubles(b)
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def centred_dot(vec: Column, mean: Sequence[float], axis: Sequence[float]) -> Column:
    """(vec - mean) . axis, with mean and axis given as literals."""
    centred = F.zip_with(as_doubles(vec), literal_vector(mean), lambda x, m: x - m)
    return dot(centred, literal_vector(axis))
