"""Target files: cleaning, validation, and the target cells every stage uses.

A target file is a list of lines, one cell id per line.  Cleaning strips
white space and lower-cases each line; NULL and blank lines drop out.  The
distinct cleaned ids that name a zone are the targets of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.functions.cells import cell_resolution, cell_text_problem, clean_cell_text
from hexscore.functions.geometry import ring_bounds
from hexscore.session import broadcast_if_small
from hexscore.settings import BOUNDS_PAD, DEFAULT_RESOLUTION


# Most boxes that a scan is filtered by.
MOST_BOXES = 32

Box = tuple[float, float, float, float]


class TargetFileError(ValueError):
    """A target file is empty or has bad lines; the run must not start."""


def clean_lines(target_list: DataFrame, run: str) -> DataFrame:
    """Non-blank lines of one target file: ``line_no, value``."""
    return (
        target_list.filter(F.col("run_name") == run)
        .select("line_no", clean_cell_text(F.col("h3")).alias("value"))
        .filter(F.col("value").isNotNull())
    )


def targets_read(target_list: DataFrame, zones: DataFrame, run: str) -> DataFrame:
    """Distinct targets of a run that name a zone: ``cell, h3, first_line, lines``."""
    ids = (
        clean_lines(target_list, run)
        .groupBy("value")
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))
    )
    return (
        zones.select("cell", "h3")
        .join(broadcast_if_small(ids), F.col("h3") == F.col("value"), "inner")
        .select("cell", "h3", "first_line", "lines")
    )


def cell_resolutions(target_list: DataFrame) -> DataFrame:
    """Resolution encoded in every target line (NULL when the line is no cell id)."""
    return target_list.select("line_no", cell_resolution(F.col("h3")).alias("resolution"))


def targets_validate(
    target_list: DataFrame, zones: DataFrame, run: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Bad lines of a target file: ``line_no, value, problem``.

    ``problem`` is 'invalid', 'resolution' or 'unknown' (no zone has the id);
    a file without any non-blank line gives a single 'empty' row.
    """
    lines = clean_lines(target_list, run)
    known = zones.select(F.col("h3").alias("known"))
    checked = lines.join(broadcast_if_small(known), F.col("value") == F.col("known"), "left")
    problem = F.coalesce(
        cell_text_problem(F.col("value"), resolution),
        F.when(F.col("known").isNull(), F.lit("unknown")),
    )
    bad = checked.select("line_no", "value", problem.alias("problem")).filter(F.col("problem").isNotNull())
    empty = (
        lines.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("string").alias("value"),
            F.lit("empty").alias("problem"),
        )
    )
    return bad.unionByName(empty)


def require_valid(problems: DataFrame, run: str) -> None:
    """Raise :class:`TargetFileError` listing all bad lines of the file, if there are any."""
    rows = problems.orderBy(F.col("line_no").asc_nulls_first()).collect()
    if rows:
        listed = "; ".join(f"line {r.line_no}: {r.value!r} ({r.problem})" for r in rows)
        raise TargetFileError(f"target file {run!r} is not valid: {listed}")


def targets_ingest(target_list: DataFrame, zones: DataFrame, run: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Validate a target file and return its clean target set; raise on any bad line."""
    require_valid(targets_validate(target_list, zones, run, resolution), run)
    return targets_read(target_list, zones, run)


def target_zones(targets: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone rows (centre and boundary) of the targets."""
    return zones.join(broadcast_if_small(targets.select("cell")), "cell", "left_semi")


def cell_centres(targets: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        targets.select("cell", "h3")
        .join(zones.select("cell", "center_lat", "center_lng"), "cell")
        .select("cell", "h3", F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"))
    )


def cell_boundaries(targets: DataFrame, zones: DataFrame) -> DataFrame:
    b = ring_bounds(F.col("boundary"))
    return (
        targets.select("cell")
        .join(zones.select("cell", "boundary"), "cell")
        .select("cell", "boundary", b["min_lng"].alias("min_lng"), b["max_lng"].alias("max_lng"),
                b["min_lat"].alias("min_lat"), b["max_lat"].alias("max_lat"))
    )


def target_bounds(targets: DataFrame, zones: DataFrame, pad: float = BOUNDS_PAD) -> DataFrame:
    """Padded box of the target centres; no row when there is no target."""
    c = cell_centres(targets, zones)
    return (
        c.agg(
            F.count(F.lit(1)).alias("n"),
            (F.min("lat") - pad).alias("min_lat"),
            (F.max("lat") + pad).alias("max_lat"),
            (F.min("lng") - pad).alias("min_lng"),
            (F.max("lng") + pad).alias("max_lng"),
        )
        .filter(F.col("n") > 0)
        .drop("n")
    )


def pruning_boxes(tz: DataFrame, pad: float = BOUNDS_PAD, most: int = MOST_BOXES) -> list[Box] | None:
    """Disjoint boxes (min_lat, max_lat, min_lng, max_lng) that cover the target zones ``tz``; None without targets.

    They are literal filters for scans, so cities far apart get boxes of their own and the land between is
    skipped. Zones are first gathered in squares of one degree, of which the earth has 64,800; squares grow until at most
    ``most`` are left, and boxes that meet are joined. The pad is widened to the largest cell extent, so every
    target hexagon lies inside a box whatever the cell size.
    """
    b = ring_bounds(F.col("boundary"))
    rows = tz.groupBy(F.floor("center_lat").alias("y"), F.floor("center_lng").alias("x")).agg(
        F.min("center_lat").alias("lo_lat"), F.max("center_lat").alias("hi_lat"),
        F.min("center_lng").alias("lo_lng"), F.max("center_lng").alias("hi_lng"),
        F.max(F.greatest(b["max_lat"] - b["min_lat"], b["max_lng"] - b["min_lng"])).alias("extent"),
    ).collect()
    if not rows:
        return None
    p = max(pad, *(r.extent for r in rows))
    squares = {(r.y, r.x): (r.lo_lat - p, r.hi_lat + p, r.lo_lng - p, r.hi_lng + p) for r in rows}
    while len(squares) > most:
        larger: dict[tuple[int, int], Box] = {}
        for (y, x), box in squares.items():
            key = (y // 2, x // 2)
            larger[key] = _around(larger.get(key, box), box)
        squares = larger
    boxes: list[Box] = []
    for box in squares.values():
        while met := next((other for other in boxes if _meet(box, other)), None):
            boxes.remove(met)
            box = _around(box, met)
        boxes.append(box)
    return sorted(boxes)


def _meet(a: Box, b: Box) -> bool:
    return a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3]


def _around(a: Box, b: Box) -> Box:
    return min(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3])


def targets_of_runs(target_list: DataFrame, zones: DataFrame, run_suffix: str,
                    resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Targets of every valid run whose name ends with ``run_suffix``: ``run_name, cell, h3``.

    All runs are cleaned, validated and resolved in one pass, keyed by
    ``run_name``; a run with any bad line (or no line at all) contributes no
    row.
    """
    runs = target_list.filter(F.col("run_name").endswith(run_suffix))
    lines = runs.select("run_name", "line_no", clean_cell_text(F.col("h3")).alias("value"))
    present = lines.filter(F.col("value").isNotNull())
    known = zones.select(F.col("h3").alias("known"), "cell")
    checked = present.join(broadcast_if_small(known), F.col("value") == F.col("known"), "left")
    problem = F.coalesce(
        cell_text_problem(F.col("value"), resolution),
        F.when(F.col("known").isNull(), F.lit("unknown")),
    )
    flagged = checked.withColumn("__bad", problem.isNotNull())
    bad_runs = flagged.filter("__bad").select("run_name").distinct()
    good = flagged.filter(~F.col("__bad")).join(bad_runs, "run_name", "left_anti")
    # Runs with only blank lines have no row in ``good`` and so no targets.
    return good.select("run_name", "cell", F.col("value").alias("h3")).distinct()
