"""Normalisation of ids, logins and dimension names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.functions.temporal import iso_date


def canonical_id(raw_id: ColumnOrName) -> Column:
    """Strip leading zeros from a numeric id; return null unless `raw_id` is all ASCII digits.

    The id is never cast to a number, so long ids cannot overflow.
    """
    return F.get(F.regexp_extract_all(column(raw_id), F.lit(r"\A0*([0-9]++)\z"), 1), 0)


def normalize_key(key: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered key, such as a login."""
    return F.lower(F.trim(column(key)))


def dimension_code(name: ColumnOrName, length: int = 1) -> Column:
    """Return the code for a client, unit or language: its first `length` characters, unpadded."""
    return F.substring(column(name), 1, length)


def entity_day_key(entity: ColumnOrName, date: ColumnOrName) -> Column:
    """Build the composite key `<entity>-<yyyy-MM-dd>`; return null if either part is null."""
    return F.concat(column(entity), F.lit("-"), iso_date(date))


def contains_ignoring_case(text: ColumnOrName, substring: Column) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case."""
    return F.lower(column(text)).contains(F.lower(substring))


def matches_ignoring_case(text: ColumnOrName, pattern: str) -> Column:
    """Check whether `text` contains a match for the regex `pattern`, ignoring Unicode case."""
    return column(text).rlike(f"(?iu){pattern}")
