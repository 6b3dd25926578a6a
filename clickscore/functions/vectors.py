"""Arithmetic on feature columns, kept in built-in expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(terms: Iterable[Column]) -> Column:
    """The terms added from left to right."""
    return reduce(operator.add, terms)


def dot(features: Sequence[str], weights: Sequence[float | Column]) -> Column:
    return total(
        F.col(name) * weight for name, weight in zip(features, weights, strict=True)
    )


def squared_distance(
    features: Sequence[str], centre: Sequence[float | Column]
) -> Column:
    gaps = [F.col(name) - value for name, value in zip(features, centre, strict=True)]
    return total(gap * gap for gap in gaps)


def nearest_centre(
    features: Sequence[str], centres: Sequence[Sequence[float | Column]]
) -> Column:
    """The position of the nearest centre: the lowest on ties, and null if a feature is null."""
    distances = F.array(*(squared_distance(features, centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def to_bitmask(numbers: Column) -> Column:
    """An array of distinct whole numbers from 0 to 62, as a bigint with those bits set."""
    no_bits = F.lit(0).cast("bigint")
    return F.aggregate(
        numbers, no_bits, lambda bits, no: bits + F.pow(2, no).cast("bigint")
    )


def hard_label(margin: Column) -> Column:
    """1 for a positive margin; 0 for any other, a tied vote included."""
    return (margin > 0).cast("int")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def label_sign(label: Column) -> Column:
    """The labels 0 and 1 as -1.0 and 1.0."""
    return label * 2.0 - 1.0


def log_loss(margin: Column, label: Column) -> Column:
    """The natural-log loss of one example, in a form that stays finite for large margins."""
    error = -label_sign(label) * margin
    return F.greatest(error, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def safe_divide(part: Column | str, whole: Column | str) -> Column:
    """``part / whole``, or null if the whole is 0."""
    return F.try_divide(part, whole)
