"""Pipeline stages that write their tables, and the whole scoring run.

Each stage computes one branch lazily and writes it once.  Stages read the
tables written by earlier stages, so any stage can be rerun alone; a stage
never writes to a path it reads from.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.operators import buildings as bld
from hexscore.operators import light as lgt
from hexscore.operators import places as pl
from hexscore.operators import population as pop
from hexscore.operators import rasters as ras
from hexscore.operators import scoring as sc
from hexscore.operators import targets as tgt
from hexscore.settings import DEFAULT_MODEL, DEFAULT_RESOLUTION, ScoreModel
from hexscore.sources import files
from hexscore.operators.spatial import bucket_step
from hexscore.session import materialized
from hexscore.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Where a run writes its tables and exports."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def place_features(self) -> str:
        return self.path("place_features")

    @property
    def place_quality(self) -> str:
        return self.path("place_quality")

    @property
    def place_light_features(self) -> str:
        return self.path("place_light_features")

    @property
    def building_features(self) -> str:
        return self.path("building_features")

    @property
    def population(self) -> str:
        return self.path("population")

    @property
    def scores(self) -> str:
        return self.path("scores")

    @property
    def exports(self) -> str:
        return self.path("exports")


class Inputs:
    """Input tables and the clean targets of one run (targets computed once)."""

    def __init__(self, tables: Tables, run: str, resolution: int = DEFAULT_RESOLUTION):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.run = run
        self.resolution = resolution
        self._targets = None
        self._zones = None
        self._target_zones = None
        self._step = None

    @property
    def zones(self) -> DataFrame:
        """The cell grid, computed once per run (it is read by several branches)."""
        if self._zones is None:
            self._zones = materialized(self.tables.zones())
        return self._zones

    @property
    def targets(self) -> DataFrame:
        """Distinct targets of the run (one row per target cell), computed once."""
        if self._targets is None:
            self._targets = materialized(tgt.targets_read(self.tables.target_list(), self.zones, self.run))
        return self._targets

    def use_targets(self, targets: DataFrame) -> None:
        """Run the branches for a given target set (``cell, h3``) instead of the run's file."""
        self._targets = materialized(targets)
        self._target_zones = None
        self._step = None

    @property
    def target_zones(self) -> DataFrame:
        if self._target_zones is None:
            self._target_zones = materialized(tgt.target_zones(self.targets, self.zones))
        return self._target_zones

    @property
    def step(self) -> float:
        """Bucket edge of the spatial joins: the largest target cell extent."""
        if self._step is None:
            self._step = bucket_step(self.target_zones)
        return self._step

    def validate(self) -> None:
        problems = tgt.targets_validate(self.tables.target_list(), self.zones, self.run, self.resolution)
        tgt.require_valid(problems, self.run)


# ------------------------------------------------------------------ branch builders (lazy)

def read_places(inputs: Inputs) -> DataFrame:
    return pl.places_read(inputs.tables.places(), inputs.targets)


def located_places(inputs: Inputs) -> DataFrame:
    return pl.locate(read_places(inputs), inputs.zones, step=inputs.step)


def place_categories(inputs: Inputs) -> list[str]:
    """Category columns of the place table: the standard four and any other file category."""
    return pl.file_categories(inputs.tables.places(), inputs.targets)


def place_features(inputs: Inputs) -> DataFrame:
    return pl.place_features(located_places(inputs), inputs.targets, place_categories(inputs))


def kept_buildings(inputs: Inputs) -> DataFrame:
    boxes = tgt.pruning_boxes(inputs.target_zones)
    return bld.buildings_in_targets(inputs.tables.buildings(), inputs.target_zones, boxes=boxes, step=inputs.step)


def light_features(inputs: Inputs, approximate: bool = False) -> DataFrame:
    px = lgt.target_light_pixels(inputs.tables.light_tiles(), inputs.target_zones, step=inputs.step)
    return lgt.light_features(px, inputs.targets, approximate=approximate)


def population_features(inputs: Inputs) -> DataFrame:
    joined = pop.population_in_zones(inputs.tables.population_tiles(), inputs.target_zones, step=inputs.step)
    return pop.population_by_cell(joined, inputs.targets)


def tile_problems(inputs: Inputs) -> DataFrame:
    return ras.raster_tile_check(inputs.tables.light_tiles(), inputs.tables.population_tiles())


# ------------------------------------------------------------------ stages

def place_feature_stage(inputs: Inputs, layout: Layout) -> DataFrame:
    """Write the place feature table (replacing any earlier one) and the geocoding report."""
    located = located_places(inputs)
    files.write_stage(pl.place_features(located, inputs.targets, place_categories(inputs)), layout.place_features)
    files.write_stage(pl.quality_report(located), layout.place_quality)
    return files.read_stage(inputs.spark, layout.place_features)


def building_feature_stage(inputs: Inputs, layout: Layout) -> tuple[DataFrame, int]:
    """Write the building feature table; return it and the number of buildings kept."""
    feats = bld.building_features(kept_buildings(inputs), inputs.targets)
    files.write_stage(feats, layout.building_features)
    out = files.read_stage(inputs.spark, layout.building_features)
    kept = out.agg(F.sum("building_count")).first()[0] or 0
    log.info("buildings kept for run %s: %d", inputs.run, kept)
    return out, int(kept)


def light_feature_stage(inputs: Inputs, layout: Layout, place_table: str | None = None, check_tiles: bool = True) -> DataFrame:
    """Check the tiles, then write the place table with the four light columns added or replaced."""
    if check_tiles:
        ras.require_clean_tiles(tile_problems(inputs))
    source = place_table or layout.place_features
    if source.rstrip("/") == layout.place_light_features.rstrip("/"):
        raise ValueError("the light stage must not overwrite the table it reads")
    places = files.read_stage(inputs.spark, source)
    files.write_stage(lgt.with_light(places, light_features(inputs)), layout.place_light_features)
    return files.read_stage(inputs.spark, layout.place_light_features)


def population_stage(inputs: Inputs, layout: Layout, check_tiles: bool = True) -> DataFrame:
    """Write the population table; after a failure no earlier table is left to export."""
    files.withdraw_stage(inputs.spark, layout.population)
    if check_tiles:
        ras.require_clean_tiles(tile_problems(inputs))
    files.write_stage(population_features(inputs), layout.population)
    return files.read_stage(inputs.spark, layout.population)


def rescore_stage(spark: SparkSession, layout: Layout, zones: DataFrame,
                  model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Score from the stored place-and-light and building tables alone.

    The place-and-light table decides the rows; absent score features count
    as 0.0.  The score table (all features, h3, score columns) is written in
    score order.
    """
    places = files.read_stage(spark, layout.place_light_features)
    buildings = files.read_stage(spark, layout.building_features)
    features = places.join(buildings, "cell", "left")
    scored = sc.score(features, model).join(zones.select("cell", "h3"), "cell", "left")
    keep = [c for c in scored.columns if not c.endswith("_norm")]
    files.write_stage(sc.ranked(scored.select(*keep)), layout.scores)
    return files.read_stage(spark, layout.scores)


@dataclass
class RunResult:
    scores: DataFrame
    population: DataFrame
    economic_export: str | None
    population_export: str | None
    buildings_kept: int


def activity_score_run(inputs: Inputs, layout: Layout, model: ScoreModel = DEFAULT_MODEL,
                       with_population: bool = True) -> RunResult:
    """Validate the target file, build the four branches, score, and write both exports."""
    inputs.validate()
    place_feature_stage(inputs, layout)
    _, kept = building_feature_stage(inputs, layout)
    light_feature_stage(inputs, layout)
    # The light stage has just checked the tiles of both rasters.
    population = population_stage(inputs, layout, check_tiles=False) if with_population else None
    scores = rescore_stage(inputs.spark, layout, inputs.zones, model)
    economic = files.export_economic(scores, layout.exports, inputs.resolution)
    pop_path = None
    if population is not None:
        pop_h3 = population.join(inputs.zones.select("cell", "h3"), "cell")
        pop_path = files.export_population(pop_h3, layout.exports, inputs.resolution)
    return RunResult(scores, population, economic, pop_path, kept)
