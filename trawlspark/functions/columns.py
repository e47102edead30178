"""Scalar survey formulas as JVM-side Column expressions.

All of them stay inside whole-stage code generation: no Python runs per row.
Divisions are guarded explicitly, so ANSI mode never raises and no result is
infinite or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawlspark import defaults


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def depth_layers(depth, codes: dict[int, int] | None = None,
                 code_start: int = defaults.DEPTH_CODE_START,
                 thickness: float = defaults.LAYER_THICKNESS_M) -> Column:
    """Number of fishing layers from a maximum depth in metres or a layer code.

    Below ``code_start`` the depth is metres: ``floor(depth / thickness)``.
    From ``code_start`` on it is a code looked up in ``codes``; an unlisted
    code, like a null depth, gives null.
    """
    codes = defaults.DEPTH_LAYER_CODES if codes is None else codes
    d = _col(depth)
    lookup = F.create_map(*[x for k, v in sorted(codes.items())
                            for x in (F.lit(float(k)), F.lit(int(v)))])
    return (F.when(d.isNull(), F.lit(None).cast("int"))
             .when(d < code_start, F.floor(d / F.lit(thickness)).cast("int"))
             .otherwise(F.try_element_at(lookup, d.cast("double"))))


def swept_area_density(measure, distance, layers,
                       metres_per_nmi: float = defaults.METRES_PER_NMI,
                       net_width: float = defaults.NET_WIDTH_M) -> Column:
    """Catch per square nautical mile swept: ``m * 1852 / (20 * (distance / layers))``.

    Null when an operand is null or the distance is 0; 0 when ``layers`` is 0
    (a tow shallower than one layer) and the measure is known.
    """
    m, dist, lay = _col(measure), _col(distance), _col(layers)
    return (F.when(m.isNull() | dist.isNull() | lay.isNull() | (dist == 0),
                   F.lit(None).cast("double"))
             .when(lay == 0, F.lit(0.0))
             .otherwise((m.cast("double") * F.lit(metres_per_nmi))
                        / (F.lit(net_width) * (dist / lay.cast("double")))))


def length_class(length) -> Column:
    """Half-centimetre length class midpoint ``lgr`` in cm for a length in metres.

    Computed as ``trunc((length * 100) / 0.5) * 0.5 + 0.25`` in double
    arithmetic and in this order, so 0.145 m lands in class 14.25.
    """
    x = _col(length)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
             .otherwise(((x * F.lit(100.0)) / F.lit(0.5)).cast("long").cast("double")
                        * F.lit(0.5) + F.lit(0.25)))


def length_label(lgr) -> Column:
    """Label ``'B - C mm'`` of a length class, with B its lower bound in mm."""
    g = _col(lgr)
    b = ((g - F.lit(0.25)) * F.lit(10.0)).cast("int")
    return F.when(g.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(b.cast("string"), F.lit(" - "), (b + F.lit(4)).cast("string"), F.lit(" mm")))


def capture_efficiency(aphia, lgr, curves: dict | None = None) -> Column:
    """Net capture-efficiency factor ``keff`` of a fish of class ``lgr``.

    Species with a curve get its plateau below the first break, the
    exponential curve below the second and 1 above; comparisons are strict.
    Any other species, a null code or a null class gives 1.
    """
    curves = defaults.KEFF_CURVES if curves is None else curves
    a, g = _col(aphia), _col(lgr)
    expr = F.when(g.isNull() | a.isNull(), F.lit(1.0))
    for code, (plateau_below, plateau, curve_below, ca, cb) in curves.items():
        is_species = a == F.lit(code)
        if plateau_below is not None:
            expr = expr.when(is_species & (g < plateau_below), F.lit(float(plateau)))
        expr = expr.when(is_species & (g < curve_below),
                         F.lit(float(ca)) * F.exp(F.lit(float(cb)) * g))
    return expr.otherwise(F.lit(1.0))


def raise_length_distribution(catchcount, n, sum_keff, proportion):
    """Raised numbers of one length class: plain and efficiency-corrected.

    Returns ``(catchcount * proportion, catchcount / n * sum_keff * proportion)``.
    """
    c = _col(catchcount).cast("double")
    nn = _col(n).cast("double")
    p = _col(proportion)
    plain = c * p
    corrected = F.when(nn == 0, F.lit(None).cast("double")).otherwise(
        ((c / nn) * _col(sum_keff)) * p)
    return plain, corrected


def decade_class(value, breaks: list[float] | None = None) -> Column:
    """Index of the decade class of a density: 0 below the first break."""
    breaks = defaults.DENSITY_DECADE_BREAKS if breaks is None else breaks
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for k in range(len(breaks), 0, -1):
        expr = expr.when(v >= breaks[k - 1], F.lit(k))
    return expr.otherwise(F.lit(0))


def normalize_ship_name(ship, fixes: dict[str, str] | None = None) -> Column:
    """Ship name as the catalogue spells it.

    Removes every run of white space followed by a parenthesised number, such
    as ``' (4174)'``, then applies the spelling fixes.
    """
    fixes = defaults.SHIP_NAME_FIXES if fixes is None else fixes
    cleaned = F.regexp_replace(_col(ship), r"\s+\([0-9]+\)", "")
    expr = None
    for wrong, right in fixes.items():
        expr = (F.when(cleaned == wrong, F.lit(right)) if expr is None
                else expr.when(cleaned == wrong, F.lit(right)))
    return cleaned if expr is None else expr.otherwise(cleaned)


def snapshot_filename(cruise, ship_name, snapshot, found) -> Column:
    """Cruise file name: with the snapshot when the cruise was found, else without."""
    base = F.concat(F.lit("biotic_cruiseNumber_"), _col(cruise), F.lit("_"), _col(ship_name))
    return F.when(_col(found), F.concat(base, F.lit("_"), _col(snapshot), F.lit(".xml"))) \
            .otherwise(F.concat(base, F.lit(".xml")))
