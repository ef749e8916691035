"""Open Location Code (Plus Code) parsing and decoding as Column expressions.

Everything is plain string and integer arithmetic, so geocoding a place table
is one projection that runs inside whole-stage code generation.

Format facts used here (from the public Open Location Code specification):

* digits come from the 20-character alphabet below, case-insensitive;
* a code has one ``+``, after an even number of characters and at most 8;
  fewer than 8 characters before it make a *short* code;
* ``0`` pads an even-length run just before a final ``+`` of a full code;
* the first 10 digits are 5 (latitude, longitude) pairs with place values
  20, 1, 1/20, 1/400 and 1/8000 degrees from (-90, -180); each further digit
  splits the area into 5 rows by 4 columns;
* a short code is completed from a reference point and moved by one area
  size when that puts it nearer to the reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The code digits, in value order.
ALPHABET = "23456789CFGHJMPQRVWX"
# Values that mean "no code" in place files written by table tools.
MISSING_MARKERS = ("nan", "NaN", "NA", "N/A", "null", "NULL", "None", "")

SEPARATOR_POSITION = 8
PAIR_DIGITS = 10
MAX_DIGITS = 15
# Integer units per degree of the pair part and of the finest grid digit.
PAIR_UNITS = 8000            # 20**3
LAT_GRID_UNITS = 25_000_000  # 8000 * 5**5
LNG_GRID_UNITS = 8_192_000   # 8000 * 4**5


def _digit(s: Column, pos: int) -> Column:
    """Value of the character at 0-based ``pos`` (-1 if not a digit)."""
    return F.instr(F.lit(ALPHABET), F.substring(s, pos + 1, 1)) - 1


def code_token(plus_code: Column) -> Column:
    """First run of characters that are neither commas nor white space."""
    tok = F.regexp_extract(plus_code, r"(?U)[^,\s]+", 0)
    return F.when(tok != "", tok)


def _valid(u: Column) -> Column:
    """Validity of an upper-cased token by the format rules."""
    n = F.length(u)
    sep = F.instr(u, "+") - 1
    seps = n - F.length(F.regexp_replace(u, r"\+", ""))
    first_pad = F.instr(u, "0") - 1
    padding_ok = (
        (first_pad < 0)
        | (
            (sep == SEPARATOR_POSITION)
            & (first_pad > 0)
            & u.rlike(r"^[^0]*(00)+[^0]*$")
            & u.endswith("+")
        )
    )
    return (
        (seps == 1)
        & (n > 1)
        & (sep <= SEPARATOR_POSITION)
        & (sep % 2 == 0)
        & padding_ok
        & (n - sep - 1 != 1)
        & u.rlike(r"^[23456789CFGHJMPQRVWX+0]+$")
    )


def with_code_kind(df: DataFrame, code: str, token: str = "token", kind: str = "kind") -> DataFrame:
    """Add the code token and its kind: 'missing', 'invalid', 'short' or 'full'."""
    t = "__olc_tok"
    u = "__olc_up"
    out = df.withColumn(t, code_token(F.col(code))).withColumn(u, F.upper(F.col(t)))
    uc = F.col(u)
    valid = _valid(uc)
    short = valid & ((F.instr(uc, "+") - 1) < SEPARATOR_POSITION)
    full = valid & (_digit(uc, 0) * 20 < 180) & (_digit(uc, 1) * 20 < 360)
    missing = F.col(code).isNull() | F.col(code).isin(*MISSING_MARKERS) | F.col(t).isNull()
    kind_col = (
        F.when(missing, F.lit("missing"))
        .when(short, F.lit("short"))
        .when(full, F.lit("full"))
        .otherwise(F.lit("invalid"))
    )
    return (
        out.withColumn(kind, kind_col)
        .withColumn(token, F.when(F.col(kind) != "missing", F.col(t)))
        .drop(t, u)
    )


def _pair_text(lat: str, lng: str) -> str:
    """SQL for the ten pair digits of a corner given in pair units."""
    digit = "substring('{}', CAST(floor({} / {}) % 20 + 1 AS INT), 1)"
    return "concat(" + ", ".join(digit.format(ALPHABET, axis, 20 ** (4 - i)) for i in range(PAIR_DIGITS // 2) for axis in (lat, lng)) + ")"


def _centre(lo: str, size: str, units: int, offset: int) -> str:
    """SQL for the centre in degrees of [lo, lo + size) given in integer units."""
    base = offset * units
    low, high = f"round(({lo} - {base}) / {units}D, 14)", f"round(({lo} + {size} - {base}) / {units}D, 14)"
    return f"least({low} + ({high} - {low}) / 2, {offset}D)"


def _finished(staged: DataFrame, result: dict[str, str]) -> DataFrame:
    """Add the resulting columns, given as SQL, and drop the helper columns.

    The staged columns reference each other many times. Where the optimizer pushes a filter below them or traces a
    join key through them, putting in their definitions would expand it exponentially. It doesn't look behind a
    generator, so the results come out of one that makes one row of each.
    """
    fields = ", ".join(f"'{name}', {text}" for name, text in result.items())
    out = staged.drop(*result).select("*", F.expr(f"inline(array(named_struct({fields})))"))
    return out.drop(*[c for c in out.columns if c.startswith("__olc_")])


def with_decoded(
    df: DataFrame,
    token: str,
    kind: str,
    ref_lat: str,
    ref_lng: str,
    lat: str = "lat",
    lng: str = "lng",
    code: str | None = None,
) -> DataFrame:
    """Add the centre of each code's area; if ``code`` names a column, add the full code of at most ten digits instead.

    Full codes are decoded directly; short codes are first completed from the
    code of the reference point and moved by one padded-area size when that
    puts them nearer to it.  Other kinds get NULL.  Work is staged in helper
    columns so no sub-expression is repeated. The expressions are SQL text, since
    building them from columns takes thousands of calls.
    """
    lat_step, lng_step = LAT_GRID_UNITS // PAIR_UNITS, LNG_GRID_UNITS // PAIR_UNITS
    stage = lambda rows, columns: rows.withColumns({f"__olc_{name}": F.expr(text) for name, text in columns.items()})
    out = stage(df, {"u": f"upper(`{token}`)", "short": f"`{kind}` = 'short'", "ref_lat": f"`{ref_lat}`", "ref_lng": f"`{ref_lng}`"})
    out = stage(out, {
        "pad": f"{SEPARATOR_POSITION} - (instr(__olc_u, '+') - 1)",
        # Reference point in pair units (1/8000 degree) from (-90, -180).
        "rlat": f"floor(round((greatest(least(__olc_ref_lat, 90D), -90D) + 90D) * {LAT_GRID_UNITS}, 6) / {lat_step})",
        "rlng": f"floor(round((pmod(__olc_ref_lng + 180D, 360D) - 180D + 180D) * {LNG_GRID_UNITS}, 6) / {lng_step})",
    })
    out = stage(out, {"ref": _pair_text("__olc_rlat", "__olc_rlng")})
    out = stage(out, {"code": "IF(__olc_short, concat(substring(__olc_ref, 1, __olc_pad), __olc_u), __olc_u)"})
    out = stage(out, {"s": f"substring(regexp_replace(__olc_code, '[+0]', ''), 1, {MAX_DIGITS})"})
    out = stage(out, {"n": "length(__olc_s)", **{f"d{i}": f"instr('{ALPHABET}', substring(__olc_s, {i + 1}, 1)) - 1" for i in range(MAX_DIGITS)}})
    pairs = f"least(__olc_n, {PAIR_DIGITS})"
    pair_sum = lambda axis: " + ".join(f"IF({2 * i} < {pairs}, __olc_d{2 * i + axis} * {20 ** (4 - i)}, 0)" for i in range(PAIR_DIGITS // 2))
    grid_sum = lambda digit, rows: " + ".join(
        f"IF({PAIR_DIGITS + j} < __olc_n, {digit.format(f'__olc_d{PAIR_DIGITS + j}')} * {rows ** (4 - j)}, 0)" for j in range(MAX_DIGITS - PAIR_DIGITS))
    # Size of the last pair digit's cell, in pair units.
    pair_size = f"CAST(pow(20, 5 - {pairs} / 2) AS BIGINT)"
    grid = f"__olc_n - {PAIR_DIGITS}"
    out = stage(out, {
        "lat_lo": f"CAST({pair_sum(0)} AS BIGINT) * {lat_step} + {grid_sum('floor({} / 4)', 5)}",
        "lng_lo": f"CAST({pair_sum(1)} AS BIGINT) * {lng_step} + {grid_sum('({} % 4)', 4)}",
        "lat_size": f"IF({grid} > 0, CAST(pow(5, 5 - ({grid})) AS BIGINT), {pair_size} * {lat_step})",
        "lng_size": f"IF({grid} > 0, CAST(pow(4, 5 - ({grid})) AS BIGINT), {pair_size} * {lng_step})",
        "res": "pow(20D, 2D - __olc_pad / 2)",
    })
    out = stage(out, {
        "lat_c": _centre("__olc_lat_lo", "__olc_lat_size", LAT_GRID_UNITS, 90),
        "lng_c": _centre("__olc_lng_lo", "__olc_lng_size", LNG_GRID_UNITS, 180),
    })
    lat_shift = """CASE WHEN __olc_ref_lat + __olc_res / 2 < __olc_lat_c AND __olc_lat_c - __olc_res >= -90D THEN -1
        WHEN __olc_ref_lat - __olc_res / 2 > __olc_lat_c AND __olc_lat_c + __olc_res <= 90D THEN 1 ELSE 0 END"""
    lng_shift = """CASE WHEN __olc_ref_lng + __olc_res / 2 < __olc_lng_c THEN -1
        WHEN __olc_ref_lng - __olc_res / 2 > __olc_lng_c THEN 1 ELSE 0 END"""
    out = stage(out, {
        "lat_r": f"__olc_lat_lo + ({lat_shift}) * CAST(__olc_res * {LAT_GRID_UNITS} AS BIGINT)",
        "lng_r": f"pmod(__olc_lng_lo + ({lng_shift}) * CAST(__olc_res * {LNG_GRID_UNITS} AS BIGINT), {360 * LNG_GRID_UNITS})",
    })
    known = f"`{kind}` IN ('full', 'short')"
    result = {
        lat: f"IF(__olc_short, {_centre('__olc_lat_r', '__olc_lat_size', LAT_GRID_UNITS, 90)}, __olc_lat_c)",
        lng: f"IF(__olc_short, {_centre('__olc_lng_r', '__olc_lng_size', LNG_GRID_UNITS, 180)}, __olc_lng_c)",
    }
    if code:
        out = stage(out, {"text": _pair_text(f"floor(__olc_lat_r / {lat_step})", f"floor(__olc_lng_r / {lng_step})")})
        moved = f"concat(substring(__olc_text, 1, {SEPARATOR_POSITION}), '+', IF(__olc_n < {PAIR_DIGITS}, '', substring(__olc_text, {SEPARATOR_POSITION + 1})))"
        result = {code: f"IF(__olc_short, {moved}, substring(__olc_u, 1, {PAIR_DIGITS + 1}))"}
    return _finished(out, {name: f"IF({known}, {text}, NULL)" for name, text in result.items()})


def with_code_centre(df: DataFrame, code: str, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Add the centre of the area of a full code of at most ten digits, as ``with_decoded`` writes it."""
    digits = df.withColumn("__olc_s", F.expr(f"regexp_replace(`{code}`, '[+0]', '')"))
    corner = lambda axis: " + ".join(
        f"IF({2 * i} < length(__olc_s), (instr('{ALPHABET}', substring(__olc_s, {2 * i + axis + 1}, 1)) - 1) * {20 ** (4 - i)}, 0)" for i in range(PAIR_DIGITS // 2))
    size = f"CAST(pow(20, {PAIR_DIGITS // 2} - length(__olc_s) / 2) AS BIGINT)"
    corners = digits.withColumns({"__olc_y": F.expr(f"CAST({corner(0)} AS BIGINT)"), "__olc_x": F.expr(f"CAST({corner(1)} AS BIGINT)"), "__olc_size": F.expr(size)})
    return _finished(corners, {lat: _centre("__olc_y", "__olc_size", PAIR_UNITS, 90), lng: _centre("__olc_x", "__olc_size", PAIR_UNITS, 180)})
