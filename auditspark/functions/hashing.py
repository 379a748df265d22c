"""Case fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_fingerprint(tablename: str | Column, key: str | Column, name: str | Column) -> Column:
    """Lower-case hex SHA-1 of ``tablename:key:name`` over UTF-8 bytes.

    Raw values are hashed, so spellings that differ in case or blanks give
    different fingerprints, and the rule code is not part of it: two cases
    that differ only by code share one fingerprint. NULL if any part is NULL.
    """
    parts = [F.col(p) if isinstance(p, str) else p for p in (tablename, key, name)]
    return F.sha1(F.concat(parts[0], F.lit(":"), parts[1], F.lit(":"), parts[2]))
