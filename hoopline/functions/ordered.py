"""Aggregates that pick a value by row order. They combine before the shuffle, unlike a window."""

from __future__ import annotations

from collections.abc import Sequence


def struct_of(expressions: Sequence[str]) -> str:
    """A struct, which compares by its fields from left to right."""
    return f"struct({', '.join(expressions)})"


def first_by(value: str, order: Sequence[str], where: str = "true") -> str:
    """``value`` at the first row that satisfies ``where``; null if no row does."""
    return f"min_by({value}, IF({where}, {struct_of(order)}, NULL))"


def last_by(value: str, order: Sequence[str], where: str = "true") -> str:
    """``value`` at the last row that satisfies ``where``; null if no row does."""
    return f"max_by({value}, IF({where}, {struct_of(order)}, NULL))"
