"""NumPy kernels that fit one series at a time inside grouped Spark tasks.

Each forecaster takes the training values ``y`` (date order), the training and
future day numbers and, when present, the orders driver on those days, and returns
one prediction per future day. They raise on input they cannot fit; the caller
records the error. Work per series is bounded by the series length (one value a day),
so a task's cost grows with the number of series it holds, never with raw volume.

Methods follow their published descriptions: STL (Cleveland et al. 1990), damped
additive Holt-Winters (Gardner and McKenzie 1985), seasonal ARIMA fitted by
conditional sum of squares (Box and Jenkins 1970), the Theta method (Assimakopoulos
and Nikolopoulos 2000; Hyndman and Billah 2003), gradient boosting (Friedman 2001)
and a piecewise-linear trend with weekly Fourier terms (Taylor and Letham 2018).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEASON = 7


class FitError(ValueError):
    """A model could not be fitted to the series."""


# ---- features ------------------------------------------------------------------------
def calendar_matrix(days: np.ndarray, t0: int, orders: np.ndarray | None) -> np.ndarray:
    """A row per day: seven weekday indicators from Monday, 30-day months since ``t0``, orders if given.

    ``days`` are integer day numbers (days since 1970-01-01, a Thursday).
    """
    features = np.zeros((len(days), SEASON + 1 + (orders is not None)))
    features[np.arange(len(days)), (days + 3) % SEASON] = 1.0
    features[:, SEASON] = (days - t0) / 30.0
    if orders is not None:
        features[:, SEASON + 1] = orders
    return features


def least_squares(y: np.ndarray, x_train: np.ndarray, x_future: np.ndarray) -> np.ndarray:
    """Ordinary least squares with an intercept; minimum-norm solution of the centred problem."""
    mx = x_train.mean(axis=0)
    my = y.mean()
    coef, *_ = np.linalg.lstsq(x_train - mx, y - my, rcond=None)
    return my + (x_future - mx) @ coef


# ---- LOESS and STL --------------------------------------------------------------------
@lru_cache(maxsize=64)
def _windows(n: int, first: int, stop: int, span: int) -> tuple[np.ndarray, ...]:
    """The ``span`` nearest of n points for each position in ``first..stop-1``: indices, positions, tricube weights.

    They depend on lengths alone, so all passes over a series, and all series of one length, share them.
    """
    x = np.arange(n, dtype=float)
    x_eval = np.arange(first, stop, dtype=float)
    q = min(span, n)
    centre = np.clip(np.rint(x_eval).astype(int) - (q - 1) // 2, 0, n - q)
    idx = centre[:, None] + np.arange(q)[None, :]
    xs = x[idx]
    d = np.abs(xs - x_eval[:, None])
    h = np.maximum(x_eval - xs[:, 0], xs[:, -1] - x_eval)
    if span > n:
        h = h + (span - n) // 2
    h = np.maximum(h, 1e-12)
    r = d / h[:, None]
    return idx, xs, x_eval, np.where(r < 1.0, (1.0 - r**3) ** 3, 0.0)


def loess(y: np.ndarray, first: int, stop: int, span: int, rho: np.ndarray | None = None) -> np.ndarray:
    """Local linear fit with tricube weights over the ``span`` nearest of equally spaced points.

    ``y`` sits at positions 0..n-1; the fit is read at ``first..stop-1``, which may lie outside
    (extrapolation at the ends of cycle sub-series). ``rho`` are robustness weights.
    """
    n = len(y)
    idx, xs, x_eval, tricube = _windows(n, first, stop, span)
    w = tricube if rho is None else tricube * rho[idx]
    sw = w.sum(axis=1)
    ok = sw > 0
    w = np.where(ok[:, None], w / np.where(ok, sw, 1.0)[:, None], 1.0 / idx.shape[1])
    a = (w * xs).sum(axis=1)
    off = xs - a[:, None]
    c = (w * off**2).sum(axis=1)
    rng = n - 1.0
    slope_ok = np.sqrt(c) > 0.001 * rng
    b = np.where(slope_ok, (x_eval - a) / np.where(slope_ok, c, 1.0), 0.0)
    w = w * (b[:, None] * off + 1.0)
    return (w * y[idx]).sum(axis=1)


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[k:] - c[:-k]) / k


def stl(
    y: np.ndarray,
    period: int = SEASON,
    seasonal: int = 7,
    trend: int | None = None,
    low_pass: int | None = None,
    robust: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal-trend decomposition by LOESS: returns ``(trend, seasonal)``.

    Defaults follow the usual choices: trend span the smallest odd integer at least
    ``1.5 period / (1 - 1.5 / seasonal)``, low-pass span the smallest odd integer above
    the period; robust fitting runs 15 outer passes of 2 inner passes each.
    """
    y = np.asarray(y, float)
    n = len(y)
    if n < 2 * period:
        raise FitError(f"needs at least {2 * period} days for a seasonal decomposition, has {n}")
    if trend is None:
        trend = int(np.ceil(1.5 * period / (1 - 1.5 / seasonal)))
        trend += trend % 2 == 0
    if low_pass is None:
        low_pass = period + 1 + (period % 2)
    inner, outer = (2, 15) if robust else (5, 0)
    rho = np.ones(n)
    t = np.zeros(n)
    s = np.zeros(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - t
            cycle = np.zeros(n + 2 * period)
            for j in range(period):
                sub = detr[j::period]
                m = len(sub)
                fit = loess(sub, -1, m + 1, seasonal, rho[j::period])
                cycle[j::period][: m + 2] = fit
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = loess(low, 0, n, low_pass)
            s = cycle[period:period + n] - low
            t = loess(y - s, 0, n, trend, rho)
        if it == outer or not robust:
            break
        resid = np.abs(y - t - s)
        h = 6.0 * np.median(resid)
        u = resid / h if h > 0 else np.zeros(n)
        rho = np.where(u < 1.0, (1.0 - u**2) ** 2, 0.0)
    return t, s


def stl_expectation(y: np.ndarray) -> np.ndarray:
    """Trend plus seasonal part of a robust weekly STL."""
    t, s = stl(y)
    return t + s


# ---- Holt-Winters ---------------------------------------------------------------------
def _hw_sse(y: np.ndarray, params: np.ndarray, m: int) -> tuple[np.ndarray, tuple]:
    """SSE of one-step errors for each row of ``params`` (alpha, beta, gamma, phi), vectorized."""
    a, b, g, phi = np.ascontiguousarray(params.T)
    k = len(params)
    lvl = np.full(k, y[:m].mean())
    tr = np.full(k, (y[m:2 * m].mean() - y[:m].mean()) / m)
    seas = np.repeat((y[:m] - y[:m].mean())[:, None], k, axis=1)  # a row per weekday
    sse = np.zeros(k)
    keep_l, keep_t, keep_s = 1 - a, (1 - b) * phi, 1 - g
    base, e, new_l = np.empty(k), np.empty(k), np.empty(k)
    # All arrays are reused: at this size creating them costs more than the sums.
    for i, value in enumerate(y.tolist()):
        si = seas[i % m]
        np.multiply(phi, tr, out=base)
        base += lvl
        np.add(base, si, out=e)
        np.subtract(value, e, out=e)
        e *= e
        sse += e
        np.subtract(value, si, out=new_l)
        new_l *= a
        base *= keep_l
        new_l += base
        np.subtract(new_l, lvl, out=e)
        e *= b
        tr *= keep_t
        tr += e
        np.subtract(value, new_l, out=e)
        e *= g
        si *= keep_s
        si += e
        lvl, new_l = new_l, lvl
    return sse, (lvl, tr, seas)


def holt_winters(y: np.ndarray, steps: int, m: int = SEASON, refine: bool = True) -> np.ndarray:
    """Damped additive trend, additive season; smoothing parameters by least squares on a grid.

    With ``refine`` the best grid point is refined locally (three halving rounds).
    """
    y = np.asarray(y, float)
    if len(y) < 2 * m + 2:
        raise FitError(f"needs at least {2 * m + 2} days, has {len(y)}")
    grid = np.array(np.meshgrid(
        [0.05, 0.15, 0.3, 0.5, 0.7, 0.9], [0.01, 0.05, 0.15, 0.3], [0.01, 0.05, 0.15, 0.3, 0.5],
        [0.8, 0.9, 0.95, 0.98], indexing="ij",
    )).reshape(4, -1).T
    grid = grid[grid[:, 1] <= grid[:, 0]]
    sse, (lvl, tr, seas) = _hw_sse(y, grid, m)
    j = np.argmin(sse)
    best = grid[j]
    # Local refinement around the best grid point.
    steps_ = np.array([0.05, 0.02, 0.05, 0.02])
    offsets = np.array(np.meshgrid(*[[-1, 0, 1]] * 4, indexing="ij")).reshape(4, -1).T
    lo, hi = np.array([0.01, 0.0, 0.0, 0.8]), np.array([0.99, 0.99, 0.99, 0.995])
    for _ in range(3 if refine else 0):
        cand = np.clip(best + offsets * steps_, lo, hi)
        cand[:, 1] = np.minimum(cand[:, 1], cand[:, 0])
        sse, (lvl, tr, seas) = _hw_sse(y, cand, m)
        j = np.argmin(sse)
        best = cand[j]
        steps_ = steps_ / 2
    phi = best[3]
    h = np.arange(1, steps + 1)
    damp = np.cumsum(phi ** h)
    n = len(y)
    season = seas[(n + h - 1) % m, j]
    return lvl[j] + damp * tr[j] + season


# ---- seasonal ARIMA (0,1,1)(0,1,1)_m ---------------------------------------------------
def _diff(x: np.ndarray, m: int) -> np.ndarray:
    d = x[1:] - x[:-1]
    return d[m:] - d[:-m]


def _ma_residuals(w: np.ndarray, th: np.ndarray, sth: np.ndarray, m: int) -> np.ndarray:
    """Residuals of w = e + th e(-1) + sth e(-m) + th sth e(-m-1) for each candidate (rows)."""
    k = len(th)
    size = w.shape[-1]
    values = np.ascontiguousarray(w.T)
    e = np.empty((size, k))  # a row per day, so each step reads and writes whole rows
    both, part = th * sth, np.empty(k)
    for t in range(size):
        v = e[t]
        v[:] = values[t]
        if t >= 1:
            v -= np.multiply(th, e[t - 1], out=part)
        if t >= m:
            v -= np.multiply(sth, e[t - m], out=part)
        if t >= m + 1:
            v -= np.multiply(both, e[t - m - 1], out=part)
    return np.ascontiguousarray(e.T)


def sarima(y: np.ndarray, steps: int, x: np.ndarray | None = None, x_future: np.ndarray | None = None,
           m: int = SEASON, refine: bool = True) -> np.ndarray:
    """ARIMA (0,1,1)(0,1,1)_m with an optional regressor, by conditional sum of squares.

    The regressor coefficient is solved in closed form for each MA pair; the MA pair is
    searched on a grid kept inside the invertible region, then (with ``refine``) refined.
    """
    y = np.asarray(y, float)
    n = len(y)
    if n < 2 * m + 4:
        raise FitError(f"needs at least {2 * m + 4} days, has {n}")
    w = _diff(y, m)
    use_x = x is not None and x_future is not None and np.ptp(x) > 0
    xd = _diff(np.asarray(x, float), m) if use_x else None

    def score(th, sth):
        if not use_x:
            ew = _ma_residuals(w, th, sth, m)
            return (ew**2).sum(axis=1), np.zeros(len(th)), ew
        # Series and regressor go through the same MA filter: one stacked pass.
        k = len(th)
        both = _ma_residuals(
            np.vstack([np.tile(w, (k, 1)), np.tile(xd, (k, 1))]), np.tile(th, 2), np.tile(sth, 2), m
        )
        ew, ex = both[:k], both[k:]
        beta = (ew * ex).sum(axis=1) / np.maximum((ex * ex).sum(axis=1), 1e-12)
        e = ew - beta[:, None] * ex
        return (e**2).sum(axis=1), beta, e

    g = np.linspace(-0.95, 0.95, 20)
    th, sth = (a.ravel() for a in np.meshgrid(g, g, indexing="ij"))
    sse, beta, e = score(th, sth)
    j = np.argmin(sse)
    bt, bs, step = th[j], sth[j], 0.1
    for _ in range(4 if refine else 0):
        off = np.array([-step, 0.0, step])
        ct, cs = (a.ravel() for a in np.meshgrid(bt + off, bs + off, indexing="ij"))
        ct, cs = np.clip(ct, -0.99, 0.99), np.clip(cs, -0.99, 0.99)
        sse, beta, e = score(ct, cs)
        j = np.argmin(sse)
        bt, bs, step = ct[j], cs[j], step / 2
    beta, e = beta[j], list(e[j])
    hist = list(y)
    if use_x:
        xall = np.concatenate([np.asarray(x, float), np.asarray(x_future, float)])
    out = []
    for h in range(steps):
        t = len(e)
        mean_w = bt * e[t - 1] + bs * e[t - m] + bt * bs * e[t - m - 1]
        if use_x:
            k = n + h
            mean_w += beta * ((xall[k] - xall[k - 1]) - (xall[k - m] - xall[k - m - 1]))
        e.append(0.0)
        nxt = mean_w + hist[-1] + hist[-m] - hist[-m - 1]
        hist.append(nxt)
        out.append(nxt)
    return np.asarray(out)


# ---- Theta ----------------------------------------------------------------------------
def _acf(y: np.ndarray, nlags: int) -> np.ndarray:
    d = y - y.mean()
    den = (d * d).sum()
    return np.array([(d[k:] * d[:len(d) - k]).sum() / den if den > 0 else 0.0 for k in range(nlags + 1)])


def _ses(y: np.ndarray, alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple exponential smoothing for each alpha: (SSE, final level)."""
    lvl = np.full(len(alpha), y[0])
    sse = np.zeros(len(alpha))
    for v in y[1:]:
        e = v - lvl
        sse += e * e
        lvl = lvl + alpha * e
    return sse, lvl


def theta(y: np.ndarray, steps: int, m: int = SEASON) -> np.ndarray:
    """Theta method (theta = 2) with a 90% seasonality test and classical decomposition.

    Seasonal adjustment is multiplicative when every value is positive, else additive.
    """
    y = np.asarray(y, float)
    n = len(y)
    if n < 2 * m:
        raise FitError(f"needs at least {2 * m} days, has {n}")
    r = _acf(y, m)
    limit = 1.645 * np.sqrt((1 + 2 * (r[1:m] ** 2).sum()) / n)
    seasonal = abs(r[m]) > limit
    mult = bool((y > 0).all())
    idx = np.zeros(m) if not mult else np.ones(m)
    if seasonal:
        trend = np.convolve(y, np.r_[0.5, np.ones(m - 1), 0.5] / m, mode="valid") if m % 2 == 0 else \
            np.convolve(y, np.ones(m) / m, mode="valid")
        off = (n - len(trend)) // 2
        ratio = y[off:off + len(trend)] / trend if mult else y[off:off + len(trend)] - trend
        pos = (np.arange(len(trend)) + off) % m
        idx = np.array([ratio[pos == j].mean() for j in range(m)])
        idx = idx / idx.mean() if mult else idx - idx.mean()
        adj = y / idx[np.arange(n) % m] if mult else y - idx[np.arange(n) % m]
    else:
        adj = y
    t = np.arange(n, dtype=float)
    b0 = np.polyfit(t, adj, 1)[0]
    alphas = np.linspace(0.01, 0.99, 99)
    sse, lvl = _ses(adj, alphas)
    k = int(np.argmin(sse))
    a, level = alphas[k], lvl[k]
    h = np.arange(1, steps + 1)
    fc = level + 0.5 * b0 * (h - 1 + (1 - (1 - a) ** n) / a)
    season = idx[(n + h - 1) % m]
    return fc * season if mult else fc + season


# ---- gradient-boosted trees -----------------------------------------------------------
def _best_split(o: np.ndarray, v: np.ndarray, r: np.ndarray):
    """Best exact split of a node's rows over all features at once, by squared-error reduction.

    ``o`` holds the node's rows in each feature's order by value (features x rows) and ``v`` those
    values. Only places where a value changes can split, few for a weekday indicator.
    """
    k = o.shape[1]
    places = np.flatnonzero(v[:, 1:] > v[:, :-1])
    if not len(places):
        return None, None
    f, j = np.divmod(places, k - 1)
    cs = np.cumsum(r.take(o), axis=1)
    left, tot, nl = cs.take(places + f), cs[:, -1].take(f), j + 1
    gain = left**2 / nl + (tot - left) ** 2 / (k - nl) - tot**2 / k
    best = int(np.argmax(gain))
    if not np.isfinite(gain[best]) or gain[best] <= 1e-12:
        return None, None
    f, j = f[best], j[best]
    return f, (v[f, j] + v[f, j + 1]) / 2.0


def _grow(xt: np.ndarray, o: np.ndarray, v: np.ndarray, r: np.ndarray, rows: np.ndarray, depth: int,
          fit: np.ndarray) -> tuple:
    """The tree over ``rows``; writes the value of each row's leaf to ``fit``."""
    f, thr = _best_split(o, v, r) if depth > 0 and len(rows) >= 2 else (None, None)
    if f is None:
        fit[rows] = mean = r[rows].mean()
        return ("leaf", mean)
    below = xt[f] <= thr
    placed = below.take(o) if depth > 1 else None
    parts = []
    for side in (True, False):
        part = rows[below[rows] == side]
        if depth > 1:  # leaves need no order
            at = np.flatnonzero(placed == side).reshape(len(o), len(part))
            parts.append(_grow(xt, o.take(at), v.take(at), r, part, depth - 1, fit))
        else:
            parts.append(_grow(xt, o, v, r, part, 0, fit))
    return ("node", f, thr, *parts)


def _predict_tree(tree: tuple, x: np.ndarray) -> np.ndarray:
    if tree[0] == "leaf":
        return np.full(len(x), tree[1])
    _, f, thr, lt, rt = tree
    out = np.empty(len(x))
    go_left = x[:, f] <= thr
    out[go_left] = _predict_tree(lt, x[go_left])
    out[~go_left] = _predict_tree(rt, x[~go_left])
    return out


def gradient_boosting(y: np.ndarray, x: np.ndarray, x_future: np.ndarray, trees: int = 200, depth: int = 3,
                      rate: float = 0.05) -> np.ndarray:
    """Least-squares boosting of depth-limited regression trees with exact splits, mean start."""
    y = np.asarray(y, float)
    if len(y) < 2:
        raise FitError("needs at least 2 days")
    xt = np.ascontiguousarray(x.T)
    order = np.argsort(xt, axis=1, kind="stable")
    f0 = y.mean()
    pred = np.full(len(y), f0)
    fut = np.full(len(x_future), f0)
    values = np.take_along_axis(xt, order, axis=1)
    rows = np.arange(len(y))
    fit = np.empty(len(y))
    for _ in range(trees):
        tree = _grow(xt, order, values, y - pred, rows, depth, fit)
        pred += rate * fit
        fut += rate * _predict_tree(tree, x_future)
    return fut


# ---- piecewise-linear trend with weekly Fourier terms --------------------------------
def prophet_style(y: np.ndarray, days: np.ndarray, fdays: np.ndarray, x: np.ndarray | None = None,
                  x_future: np.ndarray | None = None, changepoints: int = 25, cp_range: float = 0.8,
                  cp_scale: float = 0.05, order: int = 3, season_scale: float = 10.0) -> np.ndarray:
    """Trend with slope changes at evenly spaced changepoints, weekly Fourier season, regressor.

    Fitted as a maximum a-posteriori problem on scaled data: Laplace priors on slope
    changes (solved by iteratively reweighted ridge) and normal priors on the season
    and regressor coefficients.
    """
    y = np.asarray(y, float)
    n = len(y)
    if n < 2 * SEASON:
        raise FitError(f"needs at least {2 * SEASON} days, has {n}")
    scale = np.abs(y).max() or 1.0
    ys = y / scale
    t0, t1 = days[0], days[-1]
    span = max(t1 - t0, 1)
    t = (days - t0) / span
    tf = (fdays - t0) / span
    k = min(changepoints, max(n - 1, 1))
    cps = np.linspace(0, cp_range, k + 1)[1:] if k > 0 else np.zeros(0)

    def design(tt, dd, xx):
        cols = [np.ones_like(tt), tt]
        cols += [np.maximum(tt - c, 0.0) for c in cps]
        ang = 2 * np.pi * (dd % 7) / 7.0
        for j in range(1, order + 1):
            cols += [np.sin(j * ang), np.cos(j * ang)]
        if xx is not None:
            cols.append(xx)
        return np.column_stack(cols)

    use_x = x is not None and x_future is not None and np.std(x) > 0
    if use_x:
        mu, sd = np.mean(x), np.std(x)
        xn, xfn = (np.asarray(x, float) - mu) / sd, (np.asarray(x_future, float) - mu) / sd
    else:
        xn = xfn = None
    a = design(t, days.astype(float), xn)
    af = design(tf, fdays.astype(float), xfn)
    ncp = len(cps)
    sigma = max(np.std(ys), 1e-3) * 0.5
    coef = np.zeros(a.shape[1])
    for _ in range(20):
        pen = np.zeros(a.shape[1])
        pen[2:2 + ncp] = sigma**2 / (cp_scale * (np.abs(coef[2:2 + ncp]) + 1e-4))
        pen[2 + ncp:] = sigma**2 / season_scale**2
        new = np.linalg.solve(a.T @ a + np.diag(pen), a.T @ ys)
        resid = ys - a @ new
        sigma = max(np.sqrt(np.mean(resid**2)), 1e-4)
        if np.allclose(new, coef, atol=1e-8):
            coef = new
            break
        coef = new
    return (af @ coef) * scale


# ---- raw-or-log choice ----------------------------------------------------------------
#: Scales a model may be fitted on: how values get there and how predictions come back.
SCALES = {
    "raw": (lambda y: y, lambda p: p),
    "log": (lambda y: np.log1p(np.maximum(y, 0.0)), np.expm1),
}


def _on_scale(scale: str, fit, y: np.ndarray, steps: int, **options) -> np.ndarray:
    there, back = SCALES[scale]
    return back(np.asarray(fit(there(y), steps, slice(0, len(y)), **options), float))


def _held_out_error(scale: str, fit, y: np.ndarray, held: int, **options) -> float:
    """Mean relative error over the last ``held`` days with at least one contact; infinite if undefined."""
    busy = np.flatnonzero(y[-held:] >= 1)
    try:
        predicted = np.maximum(_on_scale(scale, fit, y[:-held], held, **options), 0.0)[busy]
    except Exception:  # a fit that fails on the shorter series only loses this comparison
        return np.inf
    error = np.abs(predicted / y[-held:][busy] - 1.0).mean() if len(busy) else np.inf
    return float(error) if np.isfinite(error) else np.inf


def auto_log(fit, y: np.ndarray, steps: int, inner_max: int = 2 * SEASON, **options) -> np.ndarray:
    """Forecast ``steps`` days on the scale that predicts the series' own last days better.

    Those are as many days as are forecast, from one week to ``inner_max`` days. A series with
    no more than three weeks before them, and a draw, stay on the raw scale.
    """
    y = np.asarray(y, float)
    held = int(np.clip(steps, SEASON, inner_max))
    scale = "raw"
    if len(y) - held > 3 * SEASON:
        scale = min(SCALES, key=lambda s: _held_out_error(s, fit, y, held, **options))
    return _on_scale(scale, fit, y, steps, **options)
