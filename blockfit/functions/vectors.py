"""Column expressions over ``array<double>`` vectors.

Fixed-width helpers unroll into plain arithmetic so that they stay inside
whole-stage code generation; the generic ones use higher-order functions.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Dot product of two array columns of any (equal) width."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda p, q: p * q), F.lit(0.0), lambda s, t: s + t)


def dot_const(a, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a constant vector, unrolled."""
    a = _col(a)
    terms = [a[j] * F.lit(float(w)) for j, w in enumerate(weights)]
    return reduce(add, terms) if terms else F.lit(0.0)


def add_arrays(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda p, q: p + q)


def sub_arrays(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda p, q: p - q)


def scale_array(a, s) -> Column:
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(_col(a), lambda v: v * s)


def sum_squares(a) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda s, v: s + v * v)


def sum_abs(a) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda s, v: s + F.abs(v))


def is_finite(v: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF))


def all_finite(a) -> Column:
    """True when every element of the array is non-null and finite (null array: null)."""
    return F.forall(_col(a), is_finite)


def valid_vector(a, width: int) -> Column:
    """Exactly ``width`` elements, all non-null and finite; never null."""
    a = _col(a)
    return F.coalesce(a.isNotNull() & (F.size(a) == width) & all_finite(a), F.lit(False))


def elementwise_sums(a, width: int) -> list[Column]:
    """One ``sum(a[j])`` aggregate per position, for a fixed width."""
    a = _col(a)
    return [F.sum(a[j]) for j in range(width)]


def as_double_array(a) -> Column:
    return _col(a).cast("array<double>")
