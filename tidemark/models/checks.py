"""SQL predicates for validating stored model parameters."""

from __future__ import annotations

FINITE = "abs({0}) < double('inf')"
POSITIVE = "{0} > 0 and {0} < double('inf')"

_SUM_TOLERANCE = 1e-6


def array_check(size: int, predicate: str, variable: str) -> str:
    """Build a predicate for an array of exactly `size` elements that all satisfy `predicate`.

    Both `predicate` and the result are templates with a `{0}` placeholder for the checked value.
    """
    return f"size({{0}}) = {size} and forall({{0}}, {variable} -> {predicate.format(variable)})"


def distribution_check(size: int) -> str:
    """Build a predicate for an array of `size` probabilities that sum to 1."""
    total = "aggregate({0}, 0D, (total, p) -> total + p)"
    return (
        f"{array_check(size, '{0} >= 0', 'p')} and abs({total} - 1) <= {_SUM_TOLERANCE}"
    )


def positive_definite_check(size: int) -> str:
    """Build a predicate for a finite, symmetric, positive definite `size` x `size` matrix.

    Gaussian elimination removes one row and column at a time; every pivot must be positive.
    """
    is_finite_square = array_check(size, array_check(size, FINITE, "cell"), "line")
    indices = f"sequence(0, {size - 1})"
    entry = "get(get({0}, i), j)"
    transposed_entry = "get(get({0}, j), i)"
    entries_match = f"abs({entry} - {transposed_entry}) <= 1e-12 * (1 + abs({entry}))"
    is_symmetric = f"forall({indices}, i -> forall({indices}, j -> {entries_match}))"
    schur_complement = (
        f"transform(slice(m, 2, {size}), line -> "
        f"zip_with(slice(line, 2, {size}), slice(m[0], 2, {size}), "
        "(cell, above) -> cell - line[0] * above / m[0][0]))"
    )
    elimination = f"aggregate({indices}, {{0}}, (m, step) -> if(m[0][0] > 0, {schur_complement}, null))"
    return (
        f"if({is_finite_square}, {is_symmetric} and {elimination} is not null, false)"
    )


def combine_checks(predicates: dict[str, str]) -> str:
    """Combine per-column predicates with AND. A null anywhere fails the check."""
    return " and ".join(
        f"({predicate.format(column)})" for column, predicate in predicates.items()
    )
