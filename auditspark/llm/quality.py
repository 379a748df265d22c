"""Judge documents by their own text and by the sites they come from.

Labelled documents show how the shape of good and poor texts differs. That
evidence is combined with the share of good documents on the same site and in
the same section of it. A section's share is drawn towards its site's and a
site's towards the global share, the more the fewer documents it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.storage import stored
from auditspark.operators.broadcast import bounded_broadcast

MIN_SCORE = 0.5
BINS = 16
MEASURES = 3


def text_bins(text: Column) -> list[Column]:
    """Measures of a text, each cut into ``BINS`` steps; null counts as empty.

    They are the shares of unusual symbols, of capitals and of repeated words;
    a few symbols say little in a short text.
    """
    text = F.coalesce(text, F.lit(""))
    length, words = F.greatest(F.length(text), F.lit(1)), F.split(text, r"\s+")
    shares = (
        F.length(F.regexp_replace(text, r"""[\p{L}\p{N}\s.,;:()+'"=@/-]+""", "")) / (length + 40),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / length,
        # Long texts repeat words anyway; the lower power evens that out.
        1 - F.least(F.lit(1.0), F.size(F.array_distinct(words)) / F.pow(F.size(words), 0.75)),
    )
    return [F.least(F.lit(BINS - 1), F.ceil(F.sqrt(s) * BINS)).cast("int") for s in shares]


def learn_evidence(binned: DataFrame, labels: DataFrame) -> list[list[float]]:
    """Log likelihood ratios of good to poor texts for each measure and bin."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = binned.join(known, "doc_id").select("quality", F.posexplode("bins").alias("measure", "bin")).groupBy("quality", "measure", "bin").count().collect()
    found = {(r["quality"] > 0, r["measure"], r["bin"]): r["count"] for r in counts}
    table = []
    for measure in range(MEASURES):
        good, poor = ([found.get((side, measure, k), 0) + 0.5 for k in range(BINS)] for side in (True, False))
        table.append([math.log(g / sum(good)) - math.log(p / sum(poor)) for g, p in zip(good, poor, strict=True)])
    return table


def _logit(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth, from how far groups differ beyond chance."""
    chance = prior * (1 - prior)
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2) - chance).alias("excess"), F.sum("n").alias("n"), F.avg(chance).alias("chance")
    ).first()
    if not spread["n"] or spread["excess"] <= 0:
        return 1000.0
    return min(1000.0, max(1.0, spread["chance"] * spread["n"] / spread["excess"]))


def score_quality(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``documents`` with ``quality_score`` (0 to 1) and ``good`` (score >= ``min_score``).

    ``labels`` has doc_id and quality (1 good, 0 poor); without labels every
    text counts as good. Empty and null texts, and texts from unknown sites,
    are judged by what is known. Existing columns of those two names are
    replaced; other columns pass through.
    """
    keys = {"__site": F.coalesce(F.col(site).cast("string"), F.lit("")), "__section": F.coalesce(F.col(section).cast("string"), F.lit(""))}
    binned = stored(documents.select("doc_id", *(c.alias(k) for k, c in keys.items()), F.array(*text_bins(F.col("text"))).alias("bins")), "text-measures")
    table = learn_evidence(binned, labels)

    def evidence(bins: list[Column]) -> Column:
        return sum(F.get(F.array(*map(F.lit, row)), k) for row, k in zip(table, bins, strict=True))

    shares = labels.agg(F.avg(F.when(F.col("quality") > 0, 1.0).otherwise(F.when(F.col("quality").isNotNull(), 0.0)))).first()[0]
    base = min(max(0.999 if shares is None else shares, 0.001), 0.999)
    own = 1 / (1 + F.exp(-(evidence([F.get("bins", F.lit(k)) for k in range(MEASURES)]) + math.log(base / (1 - base)))))
    sections = stored(binned.groupBy("__site", "__section").agg(F.count("*").alias("n"), F.sum(own).alias("good")), "sections")
    sites = sections.groupBy("__site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(base if total is None else total)
    strength = _strength(sites, overall)
    sites = sites.select("__site", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("site_share"))
    drawn = sections.join(sites, "__site")
    strength = _strength(drawn, F.col("site_share"))
    prior = drawn.select(F.col("__site").alias("__a"), F.col("__section").alias("__b"), ((F.col("good") + strength * F.col("site_share")) / (F.col("n") + strength)).alias("__share"))
    scored = documents.withColumns(keys | {"__evidence": evidence(text_bins(F.col("text")))})
    scored = scored.join(bounded_broadcast(prior), (F.col("__site") == F.col("__a")) & (F.col("__section") == F.col("__b")), "left")
    score = 1 / (1 + F.exp(-(F.col("__evidence") + _logit(F.coalesce("__share", overall)))))
    return scored.withColumn("quality_score", score).withColumn("good", F.col("quality_score") >= min_score).drop("__site", "__section", "__evidence", "__a", "__b", "__share")
