"""Local quadratic (LOESS) standard curves, evaluated at grid points with array functions.

For a group with ``n`` standards and a grid point ``x0``: ``h`` is the distance from ``x0`` to
the ``floor(span * n)``-th nearest standard, ``u = (x - x0) / h``, the tricube weight is
``(1 - |u|^3)^3`` for ``|u| < 1`` and the fit is the intercept of the weighted least squares of
``y`` on ``1, u, u^2`` (Cleveland 1979), solved by Cramer's rule. The standards of one plate
and read are gathered into one array (a plate has at most 96 wells), so each grid point is a
few array expressions inside the JVM, and no standard is paired with another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.operators.tdist import t_quantile_column

N_CURVE_POINTS = 80
SPAN = 0.75


_MOMENTS = ("s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2")


def _det3(m):
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _weighted(h: Column, x0: Column):
    def weigh(p):
        u = F.try_divide(p["x"] - x0, h)  # no spread: no weights and no fit
        au = F.abs(u)
        w = F.when(au < 1, F.pow(1 - au * au * au, 3)).otherwise(F.lit(0.0))
        return F.struct(p["x"].alias("x"), p["y"].alias("y"), u.alias("u"), w.alias("w"))
    return weigh


def _accumulate(acc, p):
    w, u, y = p["w"], p["u"], p["y"]
    u2 = u * u
    return F.struct((acc["s0"] + w).alias("s0"), (acc["s1"] + w * u).alias("s1"),
                    (acc["s2"] + w * u2).alias("s2"), (acc["s3"] + w * u2 * u).alias("s3"),
                    (acc["s4"] + w * u2 * u2).alias("s4"), (acc["t0"] + w * y).alias("t0"),
                    (acc["t1"] + w * u * y).alias("t1"), (acc["t2"] + w * u2 * y).alias("t2"))


def local_fit(df: DataFrame, x0: str, span: float = SPAN, prefix: str = "") -> DataFrame:
    """Add the local quadratic fit at column ``x0`` for rows holding ``pts`` and ``n``.

    Adds ``fit``, ``ok``, the weighted points ``wp`` and ``c0, c1, c2``, the first row of the
    inverse normal matrix (for the smoother's weights). Each stage is its own column, so no
    array expression is evaluated twice.
    """
    c = lambda name: F.col(prefix + name)
    q = F.floor(F.col("n") * F.lit(span)).cast("int")
    dists = F.array_sort(F.transform("pts", lambda p: F.abs(p["x"] - F.col(x0))))
    df = df.withColumn(prefix + "h", F.when(q >= 1, F.try_element_at(dists, q)))
    df = df.withColumn(prefix + "wp", F.transform("pts", _weighted(c("h"), F.col(x0))))
    zero = F.struct(*[F.lit(0.0).alias(m) for m in _MOMENTS])
    df = df.withColumn(prefix + "m", F.aggregate(c("wp"), zero, _accumulate))
    df = df.withColumn(prefix + "distinct_x", F.size(F.array_distinct(F.transform(
        F.filter(c("wp"), lambda p: p["w"] > 0), lambda p: p["x"]))))
    s = [c("m")[f"s{k}"] for k in range(5)]
    t = [c("m")[f"t{k}"] for k in range(3)]
    det = _det3([[s[0], s[1], s[2]], [s[1], s[2], s[3]], [s[2], s[3], s[4]]])
    num = _det3([[t[0], s[1], s[2]], [t[1], s[2], s[3]], [t[2], s[3], s[4]]])
    df = df.withColumn(prefix + "det", det).withColumn(prefix + "num", num)
    ok = (c("h").isNotNull() & (c("h") > 0) & (c("distinct_x") >= 3) & (c("det") != 0))
    df = df.withColumn(prefix + "ok", ok)
    df = df.withColumn(prefix + "fit", F.when(c("ok"), F.try_divide(c("num"), c("det"))))
    # First row of the inverse normal matrix: cofactors of the first column over det.
    df = (df.withColumn(prefix + "c0", F.try_divide(s[2] * s[4] - s[3] * s[3], c("det")))
          .withColumn(prefix + "c1", F.try_divide(s[2] * s[3] - s[1] * s[4], c("det")))
          .withColumn(prefix + "c2", F.try_divide(s[1] * s[3] - s[2] * s[2], c("det"))))
    return df


def _points(standards: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    return (standards.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(*keys)
            .agg(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).alias("pts"),
                 F.min(x).alias("x_min"), F.max(x).alias("x_max"))
            .withColumn("n", F.size("pts")))


def _grid(df: DataFrame) -> DataFrame:
    g = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(N_CURVE_POINTS - 1))).alias("i"))
    step = (F.col("x_max") - F.col("x_min")) / (N_CURVE_POINTS - 1)
    return g.withColumn("x", F.col("x_min") + F.col("i") * step)


def loess_curve(standards: DataFrame, keys: Sequence[str] = ("plate_id", "read"),
                x: str = "concentration", y: str = "od", span: float = SPAN) -> DataFrame:
    """The smooth of ``y`` on ``x`` at 80 evenly spaced ``x`` across each group's range.

    ``fit`` is NULL when fewer than three distinct ``x`` have positive weight or ``h`` is 0.
    """
    g = local_fit(_grid(_points(standards, keys, x, y)), "x", span)
    return g.select(*keys, "i", "x", "fit")


def _kernel_row(prefix: str = "") -> Column:
    """The smoother's weights ``l_j`` at one point: ``w_j (c0 + c1 u_j + c2 u_j^2)``."""
    c0, c1, c2 = (F.col(prefix + n) for n in ("c0", "c1", "c2"))
    return F.transform(prefix + "wp",
                       lambda p: p["w"] * (c0 + c1 * p["u"] + c2 * p["u"] * p["u"]))


def loess_band(standards: DataFrame, keys: Sequence[str] = ("plate_id", "read"),
               x: str = "concentration", y: str = "od", span: float = SPAN,
               level: float = 0.95) -> DataFrame:
    """The LOESS curve with a pointwise confidence band.

    The fit at ``x0`` is linear in the readings, ``sum_j l_j(x0) y_j``. The residual scale
    ``s`` comes from the fits at the standards themselves, ``s^2 = RSS / (n - tr L)``, and
    ``half = t * s * sqrt(sum_j l_j(x0)^2)`` with ``t`` the Student quantile on ``n - tr L``
    degrees of freedom (fractional).
    """
    pts = _points(standards, keys, x, y)
    # Fits at the standards' own x give the residuals and the trace of the smoother matrix.
    own = pts.select(*keys, "pts", "n", F.posexplode("pts").alias("j", "p"))
    own = local_fit(own.withColumn("x0", F.col("p.x")), "x0", span)
    own = own.withColumn("self_weight",
                         F.when(F.col("ok"), F.element_at(_kernel_row(), F.col("j") + 1)))
    scale = (own.groupBy(*keys)
             .agg(F.sum((F.col("p.y") - F.col("fit")) ** 2).alias("rss"),
                  F.sum("self_weight").alias("trace"), F.count(F.lit(1)).alias("n_fit"),
                  F.count("fit").alias("n_ok"))
             .where(F.col("n_ok") == F.col("n_fit"))
             .withColumn("dof", F.col("n_fit") - F.col("trace"))
             .withColumn("s", F.when(F.col("dof") > 0, F.sqrt(F.try_divide("rss", "dof")))))
    tq = t_quantile_column(0.5 + level / 2.0)
    scale = scale.withColumn("t", tq(F.col("dof")))
    g = local_fit(_grid(pts), "x", span).join(scale.select(*keys, "s", "t"), list(keys), "left")
    spread = F.sqrt(F.aggregate(_kernel_row(), F.lit(0.0), lambda acc, v: acc + v * v))
    half = F.when(F.col("ok"), F.col("t") * F.col("s") * spread)
    out = g.select(*keys, "i", "x", "fit", half.alias("half"))
    return out.select(*keys, "i", "x", "fit", (F.col("fit") - F.col("half")).alias("lower"),
                      (F.col("fit") + F.col("half")).alias("upper"))
