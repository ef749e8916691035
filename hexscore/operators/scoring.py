"""Feature table, min-max normalisation, weighted score and tiers.

Scores are relative to a target set: every feature is scaled by its range
over the set's cells.  The ranges are one global aggregate (one row per
score set), so normalising needs no shuffle of the feature table: for a
single set the row is read into literals, for many sets (``by``) it is a
broadcast join on the set key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexscore.operators.buildings import BUILDING_FEATURES
from hexscore.operators.light import LIGHT_FEATURES
from hexscore.session import broadcast_if_small
from hexscore.settings import DEFAULT_MODEL, STANDARD_CATEGORY_KEYS, ScoreModel



def zero_filled(c: str, dtype: str) -> F.Column:
    """NULL and NaN become 0 of the column's type."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)).alias(c)
    return F.coalesce(col, F.lit(0).cast(dtype)).alias(c)


def feature_table(
    targets: DataFrame,
    places: DataFrame,
    light: DataFrame,
    buildings: DataFrame,
    model: ScoreModel = DEFAULT_MODEL,
) -> DataFrame:
    """One row per target joining the feature branches; score features zero-filled.

    Columns: cell, category counts, avg_hotel_price, the four light columns,
    the four building columns.  Only the model's features are filled; other
    columns keep their NULLs.
    """
    place_cols = [c for c in places.columns if c != "cell"]
    joined = (
        targets.select("cell")
        .join(places, "cell", "left")
        .join(light.select("cell", *LIGHT_FEATURES), "cell", "left")
        .join(buildings.select("cell", *BUILDING_FEATURES), "cell", "left")
    )
    order = ["cell", *[c for c in place_cols if c != "avg_hotel_price"], "avg_hotel_price", *LIGHT_FEATURES,
             *BUILDING_FEATURES]
    types = dict(joined.dtypes)
    filled = set(model.features)
    return joined.select(*[zero_filled(c, types[c]) if c in filled else F.col(c) for c in order])


def feature_ranges(features: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """Smallest and largest value of each feature: one row (per ``by`` group), ``lo_<f>``/``hi_<f>``."""
    aggs = []
    for f in names:
        x = F.col(f).cast("double") if f in features.columns else F.lit(0.0)
        aggs += [F.min(x).alias(f"lo_{f}"), F.max(x).alias(f"hi_{f}")]
    return features.groupBy(*(by or [])).agg(*aggs)


def ranges_long(ranges: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature: ``feature, lo, hi``."""
    return ranges.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"lo_{f}").alias("lo"), F.col(f"hi_{f}").alias("hi"))
            for f in names
        ])).alias("r")
    ).select("r.feature", "r.lo", "r.hi")


def _norm(x: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    return F.when(hi == lo, F.when(x > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise((x - lo) / (hi - lo))


def normalise(features: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """Add ``<feature>_norm`` for each name: (x - lo) / (hi - lo), or 1.0/0.0 for a constant column.

    A feature absent from the table counts as 0.0 everywhere.
    """
    by = by or []
    base = features.withColumns({f: F.lit(0.0) for f in names if f not in features.columns})
    ranges = feature_ranges(base, names, by)
    if by:
        ranges = ranges.select(*by, F.struct(*(c for c in ranges.columns if c not in by)).alias("__ranges"))
        joined = base.join(broadcast_if_small(ranges), by)
        lo = {f: F.col("__ranges")[f"lo_{f}"] for f in names}
        hi = {f: F.col("__ranges")[f"hi_{f}"] for f in names}
    else:
        row = ranges.first()
        joined = base
        lo = {f: F.lit(row[f"lo_{f}"]).cast("double") for f in names}
        hi = {f: F.lit(row[f"hi_{f}"]).cast("double") for f in names}
    out = joined.withColumns({f"{f}_norm": _norm(F.col(f).cast("double"), lo[f], hi[f]) for f in names})
    return out.drop("__ranges")


def tier(score: F.Column, model: ScoreModel = DEFAULT_MODEL) -> F.Column:
    """Tier label of an unrounded score; NULL and NaN give the unknown label."""
    expr = F.when(score.isNull() | F.isnan(score), F.lit(model.unknown))
    for label, bound in model.tiers:
        expr = expr.when(score >= F.lit(float(bound)), F.lit(label))
    return expr.otherwise(F.lit(model.lowest))


def weighted(normed: DataFrame, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Add ``score_raw`` (norm x weight summed from 0.0 in model order), ``score`` and ``tier``."""
    raw = reduce(
        lambda acc, fw: acc + F.col(f"{fw[0]}_norm") * F.lit(float(fw[1])),
        model.weights,
        F.lit(0.0),
    )
    out = normed.withColumn("score_raw", raw).withColumn("score", F.col("score_raw") * F.lit(100.0))
    return out.withColumn("tier", tier(F.col("score"), model))


def score(features: DataFrame, model: ScoreModel = DEFAULT_MODEL, by: list[str] | None = None) -> DataFrame:
    """Normalise the model's features and score every row (relative to its ``by`` group)."""
    names = list(dict.fromkeys(model.features))
    filled = features.select(*[zero_filled(c, t) if c in names else F.col(c) for c, t in features.dtypes])
    return weighted(normalise(filled, names, by), model)


def ranked(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Order by score descending, ties by cell; with ``k``, keep the first k with a 1-based rank.

    The limit runs as a distributed top-k (each task keeps its best k).
    """
    ordered = scores.orderBy(F.col("score").desc(), F.col("cell").asc())
    if k is None:
        return ordered
    top = ordered.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("cell").asc())))


def contributions(scored: DataFrame, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """One row per (cell, feature): value, norm, weight and points = norm x weight x 100."""
    parts = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            F.col(f"{f}_norm").alias("norm"),
            F.lit(float(w)).alias("weight"),
        )
        for f, w in model.weights
    ])
    return scored.select("cell", F.explode(parts).alias("p")).select(
        "cell", "p.feature", "p.value", "p.norm", "p.weight",
        (F.col("p.norm") * F.col("p.weight") * F.lit(100.0)).alias("points"),
    )


def report(scored: DataFrame, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Scored rows with ``rank`` (ties by cell), ``interpretation`` of the tier and ``top_feature``.

    The top feature adds the most points, ties by name; null if none adds any. Rows are ranked in one
    task, of which each holds a cell and its score.
    """
    points = F.array(*(F.struct((-F.col(f"{f}_norm") * F.lit(float(w))).alias("less"), F.lit(f).alias("feature")) for f, w in model.weights))
    top = F.array_min(F.filter(points, lambda p: p["less"] < 0))["feature"]
    notes = F.create_map(*(F.lit(x) for pair in model.notes.items() for x in pair))
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "cell"))
    return scored.select("cell", "score", "tier", rank.alias("rank"), notes[F.col("tier")].alias("interpretation"), top.alias("top_feature"))


def tier_counts(scores: DataFrame) -> DataFrame:
    return scores.groupBy("tier").agg(F.count(F.lit(1)).alias("cells"), F.avg("score").alias("mean_score"))


def competition_rank(df: DataFrame, score_col: str, by: list[str], out: str) -> DataFrame:
    """Rank 1 for the highest score within ``by``; equal scores share the smallest rank.

    The window holds one row per target of one score set (bounded by the
    target file, not by the data volume).
    """
    w = Window.partitionBy(*by).orderBy(F.col(score_col).desc()) if by else Window.orderBy(F.col(score_col).desc())
    return df.withColumn(out, F.rank().over(w).cast("int"))


def sensitivity(features: DataFrame, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Score and rank of every cell with each feature left out in turn.

    The feature table is expanded once per feature (``explode``) and all nine
    rescorings run as one grouped job keyed by the left-out feature.
    """
    base = competition_rank(score(features, model).select("cell", "score"), "score", [], "rank_base")
    names = list(dict.fromkeys(model.features))
    expanded = features.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in names])))
    scored = normalise(
        expanded.select("cell", "feature", *[zero_filled(c, t) for c, t in expanded.dtypes if c in names]),
        names, ["feature"],
    )
    raw = reduce(
        lambda acc, fw: acc + F.col(f"{fw[0]}_norm") * F.when(F.col("feature") == fw[0], F.lit(0.0)).otherwise(
            F.lit(float(fw[1]))),
        model.weights,
        F.lit(0.0),
    )
    without = scored.select("cell", "feature", (raw * F.lit(100.0)).alias("score_without"))
    without = competition_rank(without, "score_without", ["feature"], "rank_without")
    return without.join(base.select("cell", "rank_base"), "cell").select(
        "cell", "feature", "score_without", "rank_base", "rank_without"
    )
