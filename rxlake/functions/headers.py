"""Header normalization and column lookup by alias.

Headers are treated as data, one array per file, so thousands of files with different headers share one query plan.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    transform,
    upper,
)

from rxlake.functions.text import ColumnOrName


def upper_snake(name: ColumnOrName) -> Column:
    """Convert to upper snake case, e.g. `VMP / AMP code` to `VMP_AMP_CODE`.

    Any character other than an ASCII letter or digit is a separator.
    """
    return upper(btrim(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit("_")))


def lower_snake(name: ColumnOrName) -> Column:
    """`Cost (GBP): net-net` becomes `cost_gbp_net-net`: white space, slashes, colons and brackets separate words."""
    return btrim(regexp_replace(lower(name), r"(?U)[\s_/\\:()\[\]]+", "_"), lit("_"))


def compact(name: ColumnOrName) -> Column:
    """`BNF Chapter-Code` becomes `bnfchaptercode`: only lower-case ASCII letters and digits remain."""
    return regexp_replace(lower(name), "[^a-z0-9]+", "")


def _positions(header: ColumnOrName, names: Iterable[str]) -> Column:
    return array_remove(array(*(array_position(header, name) for name in names)), 0)


def find_position_by_priority(
    header: ColumnOrName, candidates: Iterable[str]
) -> Column:
    """Return the leftmost 1-based position of the first candidate present in the header, or null if none is."""
    return get(_positions(header, candidates), 0).cast("int")


def find_leftmost_position(header: ColumnOrName, aliases: Iterable[str]) -> Column:
    """Return the 1-based position of the leftmost header matching any alias, or null if none matches."""
    return array_min(_positions(header, aliases)).cast("int")


def find_position_by_substring(
    header: ColumnOrName, substrings: Iterable[str]
) -> Column:
    """Try each substring in order and return the 1-based position of the leftmost header containing it, or null."""

    def find_first_containing(substr: str) -> Column:
        return nullif(
            array_position(transform(header, lambda name: name.contains(substr)), True),
            lit(0),
        )

    return coalesce(*map(find_first_containing, substrings)).cast("int")
