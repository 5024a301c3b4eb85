"""Bag unions of per-office results, with an up-front schema check.

A positional union lines columns up by position and takes the names of the
first input, like SQL ``UNION ALL``. Before any job runs, every input is
checked: the column count must match, and each position must hold types of
one family (numbers may widen, text never meets a number). Differing names
at a position are allowed but reported, since that is how two swapped
string columns would silently mix; ``by_name=True`` aligns them instead.
"""

from __future__ import annotations

import functools
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from branchmart.functions.types import spark_family


class UnionSchemaError(ValueError):
    """Inputs that cannot be combined in one union."""


def check_union(inputs: Sequence[tuple[str, DataFrame]], by_name: bool = False) -> list[str]:
    """Validate union inputs given as ``(label, DataFrame)``; return warnings.

    Raises :class:`UnionSchemaError` naming the first offending input.
    """
    if not inputs:
        raise UnionSchemaError("nothing to union")
    first_label, first = inputs[0]
    base = first.schema.fields
    notes: list[str] = []
    for label, df in inputs[1:]:
        fields = df.schema.fields
        if by_name:
            mine = {f.name: f for f in fields}
            theirs = {f.name for f in base}
            if set(mine) != theirs:
                missing = sorted(theirs - set(mine))
                extra = sorted(set(mine) - theirs)
                raise UnionSchemaError(f"{label}: columns differ from {first_label} (missing {missing}, extra {extra})")
            pairs = [(b, mine[b.name]) for b in base]
        else:
            if len(fields) != len(base):
                raise UnionSchemaError(
                    f"{label}: {len(fields)} columns, but {first_label} has {len(base)}"
                )
            pairs = list(zip(base, fields))
        for position, (want, got) in enumerate(pairs, start=1):
            if spark_family(want.dataType) != spark_family(got.dataType):
                raise UnionSchemaError(
                    f"{label}: column {got.name!r} at position {position} is "
                    f"{got.dataType.simpleString()}, incompatible with {want.dataType.simpleString()} "
                    f"of {want.name!r} in {first_label}"
                )
            if not by_name and want.name != got.name:
                notes.append(f"{label}: position {position} is {got.name!r}, {first_label} has {want.name!r}")
            lossy = _lossy_decimal_widening(want.dataType, got.dataType)
            if lossy:
                notes.append(f"{label}: column {got.name!r} at position {position}: {lossy}")
    return notes


def _lossy_decimal_widening(a: T.DataType, b: T.DataType) -> str | None:
    """Why widening two decimals to one type loses digits, or ``None`` if it does not.

    The common type needs the larger integer part and the larger scale; past
    38 digits Spark has to cut the scale.
    """
    if not (isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType)):
        return None
    digits = max(a.precision - a.scale, b.precision - b.scale) + max(a.scale, b.scale)
    if digits <= 38:
        return None
    return f"{a.simpleString()} and {b.simpleString()} need {digits} digits; widening to 38 cuts the scale"


def union_all(inputs: Sequence[tuple[str, DataFrame]], by_name: bool = False) -> DataFrame:
    """Union every input, keeping duplicates; names and order from the first input."""
    for note in check_union(inputs, by_name):
        warnings.warn(f"union: {note}", stacklevel=2)
    frames = [df for _, df in inputs]
    if by_name:
        return functools.reduce(lambda a, b: a.unionByName(b), frames)
    return functools.reduce(lambda a, b: a.union(b), frames)
