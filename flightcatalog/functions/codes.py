"""Aircraft and payload code tables.

A code is ``"<type>_<subtype>"`` built from the two typed enum values of a
template.  The tables are constant and tiny, so lookups are literal maps that
Catalyst folds into the plan: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aircraft names by drone enum and sub-enum code.
PLATFORM_NAMES = {
    "60_0": "Matrice 300 RTK",
    "67_0": "Matrice 30",
    "67_1": "Matrice 30T",
    "77_0": "M3M/M3E",
    "77_1": "M3T",
    "77_3": "M3TA",
    "89_0": "Matrice 350 RTK",
    "91_0": "Matrice 3D",
    "91_1": "Matrice 3TD",
    "99_0": "M4E",
    "99_1": "M4T",
    "100_0": "Matrice 4D",
    "100_1": "Matrice 4TD",
    "103_0": "Matrice 400",
}

# Payload names by payload enum and sub-enum code (68_0 is assumed to be the
# same camera as 68_3).
SENSOR_NAMES = {
    "50_1": "p1",
    "68_0": "m3m",
    "68_3": "m3m",
    "84_1": "l2",
}


def _literal_map(table: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])


def lookup(code: Column, table: dict[str, str]) -> Column:
    """The name for ``code``, or null when the code is not in ``table``."""
    return F.try_element_at(_literal_map(table), code)


def platform_name(code: Column) -> Column:
    return F.coalesce(lookup(code, PLATFORM_NAMES), F.concat(F.lit("unknown platform (code: "), code, F.lit(")")))


def sensor_name(code: Column) -> Column:
    return F.coalesce(lookup(code, SENSOR_NAMES), F.concat(F.lit("unknown sensor (code: "), code, F.lit(")")))
