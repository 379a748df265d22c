"""Text expressions: comparison keys, qualified names and literal rewrites.

Identifiers in control data vary in case and trailing blanks, so text is
compared on ``lower(rtrim(x))`` while the original value is what gets
printed. The key is a plain expression: it keeps the comparison inside
whole-stage code generation and is easy to repeat in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Comparison key of a text value: lower-cased, trailing blanks removed.

    NULL stays NULL, so NULLs still group together and never equi-join.
    """
    return F.lower(F.rtrim(col(c)))


def upper_key(c: str | Column) -> Column:
    """Upper-cased, trailing blanks removed (module names, log levels, systems)."""
    return F.upper(F.rtrim(col(c)))


def is_blank(c: str | Column) -> Column:
    """True for '' or all blanks, NULL for NULL (SQL three-valued logic)."""
    return F.rtrim(col(c)) == F.lit("")


def qualified_name(database: str | Column, schema: str | Column, table: str | Column) -> Column:
    """``[database].[schema].[table]``; NULL if any part is NULL."""
    return F.concat(
        F.lit("["), col(database), F.lit("].["), col(schema), F.lit("].["), col(table), F.lit("]")
    )


def dashed_name(*parts: str | Column) -> Column:
    """``database-schema-table``, the name of a table's dump folder."""
    return F.concat_ws("-", *[col(p) for p in parts])


def _java_literal_pattern(text: str) -> str:
    # \Q...\E quotes a literal in a Java regex; a literal "\E" must be split out.
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _java_literal_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_all_ci(c: str | Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, case-insensitively.

    Each search text is a literal (not a pattern); matching ignores case but
    not accents, so ``Kestrélia`` and ``Kestrelia`` are different texts.
    """
    out = col(c)
    for search, replacement in pairs:
        out = F.regexp_replace(
            out,
            "(?iu)" + _java_literal_pattern(search),
            _java_literal_replacement(replacement),
        )
    return out


# Spellings of the group's name and the abbreviation that replaces them, in
# the order they are applied to company labels.
GROUP_NAME_PAIRS: Sequence[tuple[str, str]] = (
    ("kSt", "KST"),
    ("Kestrelia", "KST"),
    ("Kestrélia", "KST"),
)
