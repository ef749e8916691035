"""One job per named query: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see :mod:`hexscore.sources.tables`).
Jobs that write files write below the session's shared checkpoint folder
(``spark.checkpoint.dir``) into a fresh folder of their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexscore.operators import buildings as bld
from hexscore.operators import corridors as crd
from hexscore.operators import listings as ls
from hexscore.operators import monitoring as mon
from hexscore.operators import neighbourhood as nb
from hexscore.operators import population as pop
from hexscore.operators import rasters as ras
from hexscore.operators import registry as reg
from hexscore.operators import scoring as sc
from hexscore.operators import weights as wts
from hexscore.operators import places as pl
from hexscore.operators import targets as tgt
from hexscore.operators.spatial import assign_cells
from hexscore.session import broadcast_if_small, materialized, scratch_dir
from hexscore.settings import DEFAULT_MODEL, DEFAULT_RESOLUTION, DEFAULT_RUN, SEARCH_CATEGORIES, ScoreModel
from hexscore.sources import files
from hexscore.sources.building_store import read_building_store, write_building_store
from hexscore.plans import stages as st
from hexscore.plans.stages import Inputs, Layout
from hexscore.sources.tables import Tables
from hexscore.streaming import buildings as sb
from hexscore.streaming import listings as sl
from hexscore.streaming.sources import stream_table


def _inputs(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> Inputs:
    return Inputs(Tables(spark, data_dir), run)


# ---------------------------------------------------------------- targets

def targets_read(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _inputs(spark, data_dir, run).targets


def targets_validate(spark: SparkSession, data_dir: str, run: str = "r00_retry",
                     resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    t = Tables(spark, data_dir)
    return tgt.targets_validate(t.target_list(), t.zones(), run, resolution)


def targets_ingest(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN,
                   resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    t = Tables(spark, data_dir)
    return tgt.targets_ingest(t.target_list(), t.zones(), run, resolution)


def cell_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return tgt.cell_resolutions(Tables(spark, data_dir).target_list())


def cell_centres(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return tgt.cell_centres(r.targets, r.zones)


def cell_boundaries(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return tgt.cell_boundaries(r.targets, r.zones)


def target_bounds(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return tgt.target_bounds(r.targets, r.zones)


# ---------------------------------------------------------------- buildings

def building_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bld.building_cells(t.buildings(), t.zones())


def _kept_buildings(r: Inputs) -> DataFrame:
    return st.kept_buildings(r)


def buildings_in_targets(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _kept_buildings(_inputs(spark, data_dir, run))


def building_features(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return bld.building_features(_kept_buildings(r), r.targets)


def building_store_features(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, store: str | None = None) -> DataFrame:
    """Building features read from a store laid out by place, of which only the parts near the targets are opened.

    ``store`` names one that ``write_building_store`` has written; by default all buildings go to a new one first.
    """
    r = _inputs(spark, data_dir, run)
    if store is None:
        store = scratch_dir(spark, "building-store")
        write_building_store(r.tables.buildings(), store)
    boxes = tgt.pruning_boxes(r.target_zones)
    kept = bld.buildings_in_targets(read_building_store(spark, store), r.target_zones, boxes=boxes, step=r.step)
    return bld.building_features(kept, r.targets)


# ---------------------------------------------------------------- places

def _read_places(r: Inputs) -> DataFrame:
    return st.read_places(r)


def _located_places(r: Inputs) -> DataFrame:
    return st.located_places(r)


def places_read(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _read_places(_inputs(spark, data_dir, run))


def plus_code_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.plus_code_parse(Tables(spark, data_dir).places())


def plus_code_decode(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return pl.geocode(_read_places(r), r.zones).select("search_cell", "category_key", "row_no", "kind", "lat", "lng")


def places_locate(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return _located_places(r).select("search_cell", "category_key", "row_no", "lat", "lng", "cell", "status")


def place_features(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return st.place_features(r)


def place_quality(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return pl.quality_report(_located_places(_inputs(spark, data_dir, run)))


def place_landing_cells(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return pl.landing_cells(_located_places(_inputs(spark, data_dir, run)))


def place_top_landing_cells(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, k: int = 5) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return pl.top_landing_cells(pl.landing_cells(_located_places(r)), r.zones, k)


def category_coverage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return pl.category_coverage(_read_places(_inputs(spark, data_dir, run)))


# ---------------------------------------------------------------- listings

def listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listing_names(Tables(spark, data_dir).listings()).select(
        "search_cell", "category", "seq", "name", "category_key")


def listing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listing_codes(Tables(spark, data_dir).listings())


def listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listing_prices(Tables(spark, data_dir).listings())


def listings_dedup_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listings_dedup_name(Tables(spark, data_dir).listings())


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listings_clean(Tables(spark, data_dir).listings())


def duplicate_listings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.duplicate_report(Tables(spark, data_dir).listings())


def pending_searches(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return ls.pending_searches(r.targets, r.tables.listings(), SEARCH_CATEGORIES)


def _located_listings(r: Inputs, targets_only: bool) -> DataFrame:
    clean = ls.listings_clean(r.tables.listings())
    if targets_only:
        clean = clean.join(broadcast_if_small(r.targets.select(F.col("cell").alias("search_cell"))),
                           "search_cell", "left_semi")
    return pl.locate(clean, r.zones, step=r.step)


def listing_place_features(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _listing_features(_inputs(spark, data_dir, run))


def _listing_features(r: Inputs) -> DataFrame:
    located = _located_listings(r, targets_only=True)
    return pl.place_counts(located, r.targets, _listing_categories(r), F.col("hotel_price").cast("double"))


def _listing_categories(r: Inputs) -> list[str]:
    """Category columns for listing-based place features: the standard four, pharmacies, and any other."""
    # Read from the listings of the targets (two columns scanned), not from the located rows.
    searched = r.tables.listings().select(F.col("search_cell").alias("cell"), "category").distinct()
    keys = searched.join(r.targets.select("cell"), "cell", "left_semi").select(
        F.regexp_replace("category", " ", "_")).distinct().collect()
    return pl.category_columns(["pharmacies"] + [x[0] for x in keys])


def listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _inputs(spark, data_dir)
    return pl.quality_report(_located_listings(r, targets_only=False))


def run_totals(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    parts = [
        r.targets.select(F.lit("targets").alias("k")),
        _kept_buildings(r).select(F.lit("buildings_kept").alias("k")),
        ls.pending_searches(r.targets, r.tables.listings(), SEARCH_CATEGORIES).select(F.lit("pending_tasks").alias("k")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(*[F.count_if(F.col("k") == k).alias(k) for k in ("targets", "buildings_kept", "pending_tasks")])


# ---------------------------------------------------------------- rasters

def light_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ras.light_pixels(Tables(spark, data_dir).light_tiles())


def light_features(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return st.light_features(_inputs(spark, data_dir, run))


def light_features_approx(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return st.light_features(_inputs(spark, data_dir, run), approximate=True)


def population_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ras.population_pixels(Tables(spark, data_dir).population_tiles())


def population_windows(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return pop.population_windows(r.tables.population_tiles(), r.target_zones)


def population_in_zones(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return pop.population_in_zones(r.tables.population_tiles(), r.target_zones)


def population_by_cell(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return st.population_features(_inputs(spark, data_dir, run))


def population_preview(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, n: int = 5) -> DataFrame:
    return st.population_features(_inputs(spark, data_dir, run)).orderBy("cell").limit(n)


def raster_tile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ras.raster_tile_check(t.light_tiles(), t.population_tiles())


# ---------------------------------------------------------------- features and scores

def _features(r: Inputs, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """The feature table of the run, computed once: one row per target, read by every scoring step."""
    buildings = bld.building_features(st.kept_buildings(r), r.targets)
    table = sc.feature_table(r.targets, st.place_features(r), st.light_features(r), buildings, model)
    return materialized(table)


def _scores(r: Inputs, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    return sc.score(_features(r, model), model).join(r.zones.select("cell", "h3"), "cell", "left")


def feature_table(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _features(_inputs(spark, data_dir, run))


def feature_ranges(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    names = list(dict.fromkeys(DEFAULT_MODEL.features))
    ranges = sc.feature_ranges(_features(_inputs(spark, data_dir, run)), names)
    return sc.ranges_long(ranges, names)


def features_normalised(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    names = DEFAULT_MODEL.features
    normed = sc.normalise(_features(_inputs(spark, data_dir, run)), names)
    return normed.select("cell", *[f"{f}_norm" for f in names])


def cell_scores(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _scores(_inputs(spark, data_dir, run)).select("cell", "h3", "score_raw", "score", "tier")


def tier_counts(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return sc.tier_counts(_scores(_inputs(spark, data_dir, run)))


def scores_top(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, k: int = 10) -> DataFrame:
    top = sc.ranked(_scores(_inputs(spark, data_dir, run)), k)
    return top.select(F.col("rank").cast("int"), "cell", "h3", "score", "tier")


def score_contributions(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return sc.contributions(_scores(_inputs(spark, data_dir, run)))


def score_with_weights(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN,
                       weights=(("pharmacies", 0.5), ("mean_ntl", 0.5)),
                       bounds=(80.0, 60.0, 40.0, 20.0)) -> DataFrame:
    model = ScoreModel.with_bounds(weights, bounds)
    r = _inputs(spark, data_dir, run)
    return sc.score(_features(r, model), model).select("cell", "score_raw", "score", "tier")


def score_sensitivity(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return sc.sensitivity(_features(_inputs(spark, data_dir, run)))


# ---------------------------------------------------------------- stages, exports, run

def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(scratch_dir(spark, name))


def place_feature_stage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return st.place_feature_stage(_inputs(spark, data_dir, run), _layout(spark, "place-stage"))


def building_feature_stage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    out, _ = st.building_feature_stage(_inputs(spark, data_dir, run), _layout(spark, "building-stage"))
    return out


def light_feature_stage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    layout = _layout(spark, "light-stage")
    st.place_feature_stage(r, layout)
    return st.light_feature_stage(r, layout)


def population_stage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return st.population_stage(_inputs(spark, data_dir, run), _layout(spark, "population-stage"))


def rescore_stage(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    layout = _layout(spark, "rescore-stage")
    st.place_feature_stage(r, layout)
    st.light_feature_stage(r, layout)
    st.building_feature_stage(r, layout)
    return st.rescore_stage(spark, layout, r.zones).select("cell", "score_raw", "score", "tier")


def economic_export(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    layout = _layout(spark, "economic-export")
    path = files.export_economic(_scores(r), layout.exports, r.resolution)
    return files.read_export(spark, path, "cell_id STRING, score DOUBLE")


def population_export(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    layout = _layout(spark, "population-export")
    pop_h3 = st.population_features(r).join(r.zones.select("cell", "h3"), "cell")
    path = files.export_population(pop_h3, layout.exports, r.resolution)
    return files.read_export(spark, path, "cell_id STRING, population DOUBLE")


def activity_score_run(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return _whole_run(_inputs(spark, data_dir, run))


def score_run_from_files(spark: SparkSession, data_dir: str, target_file: str, place_folder: str, building_folder: str,
                         run: str = "targets") -> DataFrame:
    """The whole run over the user's own CSV files; only zones and rasters come from the tables of ``data_dir``.

    ``target_file`` has a column ``h3``. ``place_folder`` holds a file ``<category>_<cell>.csv`` for each search,
    and ``building_folder`` building points in any number of files. Columns are found by their names.
    """
    return _whole_run(Inputs(files.RunFiles(spark, data_dir, run, target_file, place_folder, building_folder), run))


def _whole_run(r: Inputs) -> DataFrame:
    """Write all tables and exports of a run below a new folder; return its scores with the population."""
    result = st.activity_score_run(r, _layout(r.spark, "run"))
    cols = ["cell", *[c for c in result.scores.columns if c not in ("cell", "h3", "tier", "score_raw", "score")],
            "score_raw", "score", "tier"]
    return result.scores.select(*cols).join(result.population, "cell", "left").select(*cols, "population")


def map_layers_publish(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, folder: str | None = None) -> DataFrame:
    """Write both map layers of a run into ``folder`` (by default a new one), over those of an earlier run.

    Returns the lines of both files as read back: ``layer``, ``h3_index``, ``value``.
    """
    r, folder = _inputs(spark, data_dir, run), folder or scratch_dir(spark, "map-layers")
    population = st.population_features(r).join(r.zones.select("cell", "h3"), "cell")
    layers = {
        "economic": files.export_economic(_scores(r), folder, r.resolution, "h3_index"),
        "population": files.export_population(population, folder, r.resolution, "h3_index"),
    }
    economic, people = (files.read_export(spark, path, "h3_index STRING, value DOUBLE").select(F.lit(layer).alias("layer"), "h3_index", "value") for layer, path in layers.items())
    return economic.union(people)


def area_report(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Every target by rank, with what its tier means and the feature that adds most to its score."""
    r = _inputs(spark, data_dir, run)
    return sc.report(_scores(r), model).join(r.targets.select("cell", "h3"), "cell").select(
        "rank", "cell", "h3", "score", "tier", "interpretation", "top_feature")


def source_gaps(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """How much each source has for every target, and where people live but no building is on file."""
    r = _inputs(spark, data_dir, run)
    places = st.read_places(r).groupBy(F.col("search_cell").alias("cell")).agg(F.count("*").alias("place_rows"))
    boxes = tgt.pruning_boxes(r.target_zones)
    buildings = bld.all_in_targets(r.tables.buildings(), r.target_zones, boxes=boxes, step=r.step).groupBy("cell").agg(F.count("*").alias("building_rows"))
    light = st.light_features(r).select("cell", F.col("pixel_count").alias("light_pixels"))
    people = st.population_features(r).select("cell", "population")
    out = r.targets.select("cell")
    for part in (places, light, buildings, people):
        out = out.join(part, "cell", "left")
    out = out.select("cell", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("place_rows", "light_pixels", "building_rows")), F.coalesce("population", F.lit(0.0)).alias("population"))
    return out.withColumn("building_gap", (F.col("building_rows") == 0) & (F.col("population") > 0))


def underserved_areas(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Each target's rank by score next to its rank by rides: a large ``gap`` is activity that few rides serve.

    A ride counts once in each target where it begins or ends. Ranks are over one row per target.
    """
    r = _inputs(spark, data_dir, run)
    ends = r.tables.read("rides").select("ride_id", F.explode(F.array(*(
        F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng")) for end in ("board", "alight")))).alias("end"))
    located = assign_cells(ends.select("ride_id", "end.*"), r.target_zones, how="inner", step=r.step)
    rides = located.groupBy("cell").agg(F.count_distinct("ride_id").alias("rides"))
    out = _scores(r).select("cell", "score", "tier").join(rides, "cell", "left").withColumn("rides", F.coalesce("rides", F.lit(0).cast("bigint")))
    out = out.withColumns({f"{name}_rank": F.rank().over(Window.orderBy(F.desc(c))) for name, c in (("score", "score"), ("ride", "rides"))})
    return out.withColumn("gap", F.col("ride_rank") - F.col("score_rank"))


def growth_corridors(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, day: date = date(2026, 4, 2), days: int = 60) -> DataFrame:
    """Pairs of targets with rides between them before and after a day, and the scores of both."""
    r = _inputs(spark, data_dir, run)
    out = crd.growth_corridors(r.tables.read("rides"), r.target_zones, day, days, r.step)
    scores = materialized(_scores(r).select("cell", "score"))
    for side in ("a", "b"):
        out = out.join(broadcast_if_small(scores.toDF(f"cell_{side}", f"score_{side}")), f"cell_{side}")
    return out.select("cell_a", "cell_b", "rides_before", "rides_after", "change", "score_a", "score_b")


def place_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place of all collections once, in the cell where it lies."""
    t = Tables(spark, data_dir)
    return reg.place_registry(t.places(), t.listings(), materialized(t.zones()))


# ---------------------------------------------------------------- monitoring, neighbourhoods, several runs

def scrape_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.scrape_activity_daily(Tables(spark, data_dir).listings())


def cell_neighbourhood_scores(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return nb.neighbour_scores(_scores(r), r.target_zones)


def activity_clusters(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    r = _inputs(spark, data_dir, run)
    return nb.activity_clusters(_scores(r), r.target_zones)


def scores_by_run(spark: SparkSession, data_dir: str, run_suffix: str = "_full",
                  model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Scores of every valid run named ``*<run_suffix>``, each normalised over its own targets.

    Features are computed once for the union of all runs' cells; the
    (run, cell) pairs then share them and the ranges are taken per run.
    """
    t = Tables(spark, data_dir)
    run_cells = tgt.targets_of_runs(t.target_list(), t.zones(), run_suffix)
    r = Inputs(t, DEFAULT_RUN)
    r.use_targets(run_cells.select("cell", "h3").distinct())
    features = _features(r, model)
    per_run = run_cells.select("run_name", "cell").join(features, "cell")
    return sc.score(per_run, model, by=["run_name"]).select("run_name", "cell", "score", "tier")


def city_comparison(spark: SparkSession, data_dir: str, run_suffix: str = "_full") -> DataFrame:
    """Whole cities on one scale: the cells of all valid runs are scored together, then summed up by run.

    Active cells are those with a tier of Moderate or better.
    """
    t = Tables(spark, data_dir)
    run_cells = materialized(tgt.targets_of_runs(t.target_list(), t.zones(), run_suffix))
    r = Inputs(t, DEFAULT_RUN)
    r.use_targets(run_cells.select("cell", "h3").distinct())
    cells = _scores(r).select("cell", "score", F.col("tier").isin(*nb.CLUSTER_TIERS).alias("active")).join(st.population_features(r), "cell")
    return run_cells.select("run_name", "cell").join(cells, "cell").groupBy("run_name").agg(
        F.count("*").alias("cells"), F.avg("score").alias("mean_score"), F.count_if("active").alias("active_cells"),
        F.coalesce(F.sum(F.when(F.col("active"), F.col("population"))), F.lit(0.0)).alias("active_population"))


def city_targets(spark: SparkSession, data_dir: str, run: str = "r00_pilot", least_population: float | None = None,
                 file: str | None = None) -> DataFrame:
    """Grow a run's targets over adjacent zones of enough people, and write them as a new target file.

    ``least_population`` is by default that of the run's least populated target. The file goes to ``file``, or to a new
    folder. Returns ``cell, h3, population, given``.
    """
    r, whole = _inputs(spark, data_dir, run), _inputs(spark, data_dir, run)
    whole.use_targets(r.zones.select("cell", "h3"))
    people = whole.zones.select("cell", "h3").join(st.population_features(whole), "cell")
    people = materialized(people.join(r.targets.select("cell", F.lit(True).alias("given")), "cell", "left").withColumn("given", F.coalesce("given", F.lit(False))))
    if least_population is None:
        least_population = people.where("given").agg(F.min("population")).first()[0] or 0.0
    city = materialized(nb.grown(people, r.zones, F.col("population") >= float(least_population)))
    files.write_single_csv(city.select("h3"), file or f"{scratch_dir(spark, 'city-targets')}/targets.csv", ["h3"])
    return city.select("cell", "h3", "population", "given")


def score_changes(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, folder: str | None = None,
                  model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """How each target's score and tier moved from the earlier collection (places) to the new one (listings).

    Light and building features are shared; each score is relative to its own collection. Both score
    tables stay below ``folder`` (a new one by default), where every call adds a version.
    """
    r = _inputs(spark, data_dir, run)
    earlier, listed = _features(r, model), _listing_features(r)
    renewed = [f for f in dict.fromkeys(model.features) if f in listed.columns]
    later = earlier.drop(*renewed).join(listed.select("cell", *renewed), "cell", "left")
    root = folder or scratch_dir(spark, "score-history")
    kept = []
    for collection, side, features in (("places", "before", earlier), ("listings", "after", later)):
        written = files.write_stage(sc.score(features, model), f"{root}/{collection}")
        kept.append(spark.read.parquet(written).select(
            "cell", F.col("score").alias(f"score_{side}"), F.col("tier").alias(f"tier_{side}")))
    change = (F.col("score_after") - F.col("score_before")).alias("change")
    return kept[0].join(kept[1], "cell").select(
        "cell", "score_before", "score_after", change, "tier_before", "tier_after")


def listings_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all listings and append them to a new place store; return the store's rows."""
    store = scratch_dir(spark, "place-store")
    clean = ls.listings_clean(Tables(spark, data_dir).listings())
    files.append_places(clean, store)
    return files.read_place_store(spark, store)


# ---------------------------------------------------------------- streaming

def building_features_stream(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Stream the building rows into per-target sums, then read the final features."""
    r = _inputs(spark, data_dir, run)
    root = scratch_dir(spark, "building-stream")
    query = sb.start_building_sums(
        stream_table(spark, data_dir, "buildings"), r.target_zones, f"{root}/sums", f"{root}/checkpoint",
        boxes=tgt.pruning_boxes(r.target_zones), step=r.step,
    )
    query.awaitTermination()
    return sb.building_features_now(spark, f"{root}/sums", r.targets)


def listings_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings through the cleaner into a place store and return the store's rows."""
    root = scratch_dir(spark, "listing-stream")
    query = sl.start_listing_cleaner(stream_table(spark, data_dir, "listings"), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return sl.cleaned_places(spark, f"{root}/store")


def listing_features_stream(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Stream the listings through the cleaner with place counts, then read per-target features."""
    r = _inputs(spark, data_dir, run)
    root = scratch_dir(spark, "listing-feature-stream")
    query = sl.start_listing_cleaner(
        stream_table(spark, data_dir, "listings"), f"{root}/store", f"{root}/checkpoint", zones=r.zones, step=r.step,
    )
    query.awaitTermination()
    return sl.place_features_now(spark, f"{root}/store", r.targets, _listing_categories(r))


def score_weights_learned(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Weights of the nine score features learned to predict each target's population.

    Population comes from the population raster, which the score does not
    use, so it serves as an observed outcome of activity.
    """
    r = _inputs(spark, data_dir, run)
    outcome = st.population_features(r).select("cell", F.col("population").alias("outcome"))
    return wts.learn_weights(_features(r), outcome)
