"""Drop lines that a site repeats on many of its pages.

For each site, the share of its pages that hold a line tells navigation,
notices and other boilerplate from content. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.storage import stored

MAX_SHARE = 0.1
MIN_HELD = 3
MAX_BROADCAST_LINES = 1_000_000

_BLOCKS = "p|div|li|br|h[1-6]|tr|td|th|ul|ol|nav|article|section|header|footer|aside|main|table|title|blockquote|pre|form|option"
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The visible text of a page, one block element a line."""
    text = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCKS})\b[^>]*+>", "\n")
    text = F.regexp_replace(text, r"<[^>]*+>", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(F.regexp_replace(text, r"[ \t\x0B\f\r]*+\n\s*+", "\n"), F.lit(" \n"))


def page_host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port."""
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_held: int = MIN_HELD) -> DataFrame:
    """Return ``pages`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    A line goes if more than ``max_share`` of the site's pages hold it, and at
    least ``min_held`` of them, whatever the site's size. Lines are compared by hash without outer
    blanks; blank lines stay. Pages without a site form a site of their own,
    null texts stay null and have no lines. A column ``lines_removed`` of the
    input is replaced; other columns pass through.
    """
    hashed = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))
    key = F.coalesce(F.col(site).cast("string"), F.lit(""))
    lines = pages.select(key.alias("site"), F.explode(F.array_except(F.array_distinct(hashed), F.array(F.xxhash64(F.lit(""))))).alias("line"))
    totals = pages.groupBy(key.alias("site")).agg(F.count("*").alias("pages"))
    # Rare lines leave before the join, so a large site sends few rows there.
    frequent = lines.groupBy("site", "line").agg(F.count("*").alias("held")).where(F.col("held") >= min_held)
    common = frequent.join(totals, "site").where(F.col("held") > max_share * F.col("pages"))
    known = stored(common.groupBy("site").agg(F.collect_list("line").alias("common")), "boilerplate")
    size = known.agg(F.sum(F.size("common") + 1)).first()[0] or 0
    known = known.select(F.col("site").alias("__site"), F.col("common").alias("__common"))
    joined = pages.join(F.broadcast(known) if size <= MAX_BROADCAST_LINES else known, key == F.col("__site"), "left")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("__common", F.xxhash64(F.trim(line))))
    cut = joined.withColumn("__kept", F.when(F.col("__common").isNotNull(), kept))
    removed = F.when(F.col("__kept").isNotNull(), F.size(F.split(text, "\n")) - F.size("__kept")).otherwise(0)
    return cut.withColumns({"lines_removed": removed.cast("long"), text: F.coalesce(F.array_join("__kept", "\n"), text)}).drop("__site", "__common", "__kept")
