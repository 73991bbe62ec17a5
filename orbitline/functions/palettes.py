"""Chart palettes: ordered colour rules over timeline cells.

A rule either compares the cell's text code or its numeric longitude (only
geostationary cells have one); the first matching rule gives the colour, an
unmatched cell is white and an empty cell has no colour.  Rules are data, and
``palette_color`` folds all palettes into one ``CASE`` expression evaluated
in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col

# Colours of the chart palettes.
LIGHT = "#9ECAE1"
MID = "#4292C6"
DARK = "#084594"
NAVY = "#08306B"
ORANGE = "#FDAE61"
WINE = "#980043"
PURPLE = "#49006A"
LILAC = "#C994C7"
CORAL = "#D6604D"
ORCHID = "#ff83fa"
YELLOW = "#E8E419FF"
LIGHTPINK = "#FFB6C1"
MEDIUMBLUE = "#0000CD"
UNMATCHED = "white"

# Rules shared by several palettes: sun-synchronous buckets, L1 and drifting.
BASE = [("code", "SS Early AM", LIGHT), ("code", "SS Mid AM", MID), ("code", "SS PM", DARK),
        ("code", "L1", ORANGE), ("code", "SS Drifting", NAVY)]
# The same rules written without the "SS " prefix (only L1 can match a cell code).
BARE = [("code", "Early AM", LIGHT), ("code", "Mid AM", MID), ("code", "PM", DARK),
        ("code", "L1", ORANGE), ("code", "Drifting", NAVY)]

# Palette name -> rules in order.  ("lt", a) means longitude < a, ("gt_lt", a, b)
# a < longitude < b, ("ge_lt", a, b) a <= longitude < b, ("in", [..]) one of
# the listed longitudes, ("any",) every remaining non-empty cell.
PALETTES: dict[str, list[tuple]] = {
    "colormatrix": BASE + [("ne", 0, WINE), ("eq", 0, PURPLE), ("code", "TBD", YELLOW)],
    "colormatrix_energetic_particle_LEO": BASE + [("code", "TBD", YELLOW)],
    "colormatrix_energetic_particle_GEO_high": [
        ("code", "TBD", CORAL), ("lt", 0, WINE), ("eq", 128.2, PURPLE), ("gt", 0, LILAC),
        ("eq", 0, PURPLE)],
    "colormatrix_energetic_particle_GEO_low": [
        ("lt", 0, WINE), ("gt", 0, LILAC), ("code", "TBD", YELLOW)],
    "colormatrix2": BASE + [
        ("code", "SS Drift Low Incl", MEDIUMBLUE), ("gt_lt", 0, 86.5, CORAL), ("lt", 0, WINE),
        ("eq", 0, PURPLE), ("ge", 86.5, LILAC), ("code", "TBD", YELLOW)],
    "colormatrix3": BARE + [
        ("le", -100, WINE), ("in", [-137, -137.2], WINE), ("gt_lt", -100, -20, LIGHTPINK),
        ("ge_lt", -20, 0, CORAL), ("gt_lt", 0, 86.5, CORAL), ("ge", 86.5, LILAC),
        ("eq", 0, PURPLE), ("code", "TBD", YELLOW)],
    "colormatrix4": BARE + [
        ("lt", -100, WINE), ("in", [105, 123.5, 128.2, 140, 86.5], LILAC),
        ("gt_lt", -100, -20, LIGHTPINK), ("gt_lt", -20, 0, CORAL), ("in", [82, 74], ORCHID),
        ("eq", 76, CORAL), ("gt", 160, CORAL), ("any", PURPLE)],
    "colormatrix_xray": [
        ("code", "L1", ORANGE), ("in", [-137, -137.2, -75, -75.2], WINE),
        ("in", [-14.5, 76], CORAL), ("eq", 86.5, WINE), ("code", "TBD", YELLOW)],
    "colormatrix_mag": BARE + [
        ("le", -100, WINE), ("in", [-137, -137.2], WINE), ("in", [-75, -75.2], LIGHTPINK),
        ("gt", 0, LILAC), ("eq", 0, PURPLE), ("code", "TBD", YELLOW)],
    "colormatrix_ro": [
        ("code", "Sun-synchronous", LIGHT), ("code", "SS Drifting", NAVY),
        ("code", "SS Drift Low Incl", MEDIUMBLUE), ("code", "TBD", YELLOW)],
    "country": [("code", "SS", LIGHT), ("code", "Drift", NAVY), ("code", "Geo", WINE)],
}


def _test(rule: tuple, code: Column, x: Column) -> Column:
    kind = rule[0]
    if kind == "code":
        return code == F.lit(rule[1])
    if kind == "any":
        return F.lit(True)
    if kind == "in":
        return x.isin(*[float(v) for v in rule[1]])
    if kind in ("gt_lt", "ge_lt"):
        lo, hi = float(rule[1]), float(rule[2])
        low = x > lo if kind == "gt_lt" else x >= lo
        return low & (x < hi)
    v = float(rule[1])
    return {"lt": x < v, "le": x <= v, "gt": x > v, "ge": x >= v, "eq": x == v, "ne": x != v}[kind]


def rules_color(rules: list[tuple], code, longitude) -> Column:
    """Colour of a cell under one palette's ordered rules."""
    code, x = as_col(code), as_col(longitude)
    expr = None
    for rule in rules:
        test = F.coalesce(_test(rule, code, x), F.lit(False))
        color = F.lit(rule[-1])
        expr = F.when(test, color) if expr is None else expr.when(test, color)
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(UNMATCHED)))


def palette_color(palette, code, longitude, palettes: dict[str, list[tuple]] = PALETTES) -> Column:
    """Colour of a cell under the palette named in column ``palette``."""
    p = as_col(palette)
    expr = None
    for name, rules in palettes.items():
        c = rules_color(rules, code, longitude)
        expr = F.when(p == name, c) if expr is None else expr.when(p == name, c)
    return F.when(as_col(code).isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(UNMATCHED)))
