"""Keys that link feed ids to the stop register and to each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stop_number(stop_id) -> Column:
    """A stop id read as a register stop number.

    Only ASCII digits qualify (leading zeros allowed, so ``009000001`` is stop
    9000001); ids such as ``12D``, ``7.0`` or `` 7`` and numbers beyond 64 bits
    give null.
    """
    c = _col(stop_id)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))


def stop_key(stop_id) -> Column:
    """A stop's identity across feeds: its number as text when it has one
    (no leading zeros), otherwise the id text itself."""
    c = _col(stop_id)
    return F.coalesce(stop_number(c).cast("string"), c)


def stop_shape_key(stop_id, shape_id) -> Column:
    """``stop-shape`` with the text ``NA`` standing in for a null part."""
    return F.concat_ws("-", F.coalesce(_col(stop_id), F.lit("NA")),
                       F.coalesce(_col(shape_id), F.lit("NA")))


def normalised_agency(agency_code) -> Column:
    """Operator code with surrounding spaces removed, lower-cased."""
    return F.lower(F.trim(_col(agency_code)))
