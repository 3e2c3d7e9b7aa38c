"""Forward and backward passes of the attention sequence network, in NumPy.

The network reads a (batch, steps, 4) array: a linear layer 4 -> E with
ReLU, a two-layer bidirectional LSTM with hidden size H (dropout between
the layers), softmax attention over time from a linear 2H -> 1 score, the
attention-weighted sum (the embedding), then 2H -> E, ReLU, dropout and
E -> 2 logits. These functions run inside Spark tasks on one partition's
batch; training and scoring are distributed by the callers.
"""

from __future__ import annotations

import numpy as np


def init_params(rng: np.random.Generator, embed: int = 64, hidden: int = 64) -> dict:
    def u(shape, fan_in):
        k = 1.0 / np.sqrt(fan_in)
        return rng.uniform(-k, k, size=shape)

    p = {"W_in": u((4, embed), 4), "b_in": u((embed,), 4)}
    for layer, d_in in ((0, embed), (1, 2 * hidden)):
        for d in ("f", "b"):
            p[f"Wx{layer}{d}"] = u((d_in, 4 * hidden), hidden)
            p[f"Wh{layer}{d}"] = u((hidden, 4 * hidden), hidden)
            p[f"b{layer}{d}"] = u((4 * hidden,), hidden)
    p["W_att"] = u((2 * hidden, 1), 2 * hidden)
    p["b_att"] = u((1,), 2 * hidden)
    p["W1"] = u((2 * hidden, embed), 2 * hidden)
    p["b1"] = u((embed,), 2 * hidden)
    p["W2"] = u((embed, 2), embed)
    p["b2"] = u((2,), embed)
    return p


def _gates(w: np.ndarray, order: tuple = (2, 0, 1, 3)) -> np.ndarray:
    """The four gates' columns as rows, in another order; by default (i, f, g, o) becomes (g, i, f, o)."""
    parts = np.split(w, 4, axis=-1)
    return np.ascontiguousarray(np.concatenate([parts[k] for k in order], axis=-1).T)


def _lstm(p: dict, layer: int, x: np.ndarray):
    """Both directions of a layer over ``x`` (steps, in, batch), side by side in every step.

    The scan of the backward direction starts at the last step. Returns (steps, 2H, batch).
    """
    T, _, B = x.shape
    wh = np.stack([_gates(p[f"Wh{layer}{d}"]) for d in "fb"])
    H = wh.shape[2]
    half = np.repeat(np.array([1.0, 0.5], wh.dtype), [H, 3 * H])[:, None]  # sigmoid(z) = (1 + tanh(z / 2)) / 2
    act = np.empty((T, 2, 4 * H, B), wh.dtype)
    for k, d in enumerate("fb"):
        np.matmul(_gates(p[f"Wx{layer}{d}"]) * half, x[::-1 if k else 1], out=act[:, k])
        act[:, k] += _gates(p[f"b{layer}{d}"])[:, None] * half
    scaled = wh * half
    h, c = np.zeros((2, T + 1, 2, H, B), wh.dtype)
    tc, z, ig = np.empty((T, 2, H, B), wh.dtype), np.empty((2, 4 * H, B), wh.dtype), np.empty((2, H, B), wh.dtype)
    for t in range(T):
        a = act[t]
        a += np.matmul(scaled, h[t], out=z)
        np.tanh(a, out=a)
        gates = a[:, H:]
        gates *= 0.5
        gates += 0.5
        np.multiply(a[:, 2 * H:3 * H], c[t], out=c[t + 1])
        c[t + 1] += np.multiply(a[:, H:2 * H], a[:, :H], out=ig)
        np.multiply(a[:, 3 * H:], np.tanh(c[t + 1], out=tc[t]), out=h[t + 1])
    return np.concatenate([h[1:, 0], h[:0:-1, 1]], axis=1), (act, h, c, tc, wh)


def _lstm_back(p: dict, layer: int, x: np.ndarray, dout: np.ndarray, cache: tuple, grads: dict) -> np.ndarray:
    """Gradient with respect to ``x``; those of the layer's weights are put into ``grads``."""
    act, h, c, tc, wh = cache
    T, _, H, B = tc.shape
    back = np.ascontiguousarray(wh.transpose(0, 2, 1))
    dz, dc, dh, tmp = np.empty_like(act), *np.zeros((3, 2, H, B), act.dtype)
    for t in range(T - 1, -1, -1):
        g, i, f, o = (act[t, :, k * H:(k + 1) * H] for k in range(4))
        dg, di, df, do = (dz[t, :, k * H:(k + 1) * H] for k in range(4))
        dh[0] += dout[t, :H]
        dh[1] += dout[T - 1 - t, H:]
        np.multiply(dh, o, out=tmp)          # dc += dh * o * (1 - tc ** 2)
        dc += tmp
        np.multiply(tmp, tc[t], out=tmp)
        np.subtract(1, o, out=do)            # do = dh * tc * o * (1 - o)
        do *= tmp
        tmp *= tc[t]
        dc -= tmp
        np.multiply(dc, i, out=tmp)          # dg = dc * i * (1 - g ** 2), di = dc * i * g * (1 - i)
        np.multiply(tmp, g, out=di)
        np.multiply(di, g, out=dg)
        np.subtract(tmp, dg, out=dg)
        np.multiply(di, i, out=tmp)
        di -= tmp
        dc *= f                              # df = dc * c * f * (1 - f)
        np.multiply(dc, c[t], out=df)
        np.multiply(df, f, out=tmp)
        df -= tmp
        np.matmul(back, dz[t], out=dh)
    dx = 0
    for k, d in enumerate("fb"):
        way = -1 if k else 1
        for name, seen in (("Wx", x[::way]), ("Wh", h[:-1, k])):
            grads[f"{name}{layer}{d}"] = _gates(np.matmul(seen, dz[:, k].transpose(0, 2, 1)).sum(0), (1, 2, 0, 3)).T
        grads[f"b{layer}{d}"] = _gates(dz[:, k].sum((0, 2)), (1, 2, 0, 3))
        dx = dx + np.matmul(_gates(p[f"Wx{layer}{d}"]).T, dz[::way, k])
    return dx


def _kept(draws: np.ndarray, dropout: float, dtype: np.dtype) -> np.ndarray:
    """A dropout mask that keeps the expected sum."""
    return np.ascontiguousarray(draws >= dropout) * dtype.type(1 / (1 - dropout))


def forward(p: dict, x: np.ndarray, train: bool = False, rng=None, dropout: float = 0.3):
    """Logits (B, 2), embedding (B, 2H) and a cache for ``backward``, in the precision of ``p``.

    Inside, arrays have the batch last, so every gate is one block of memory.
    """
    x = np.ascontiguousarray(x.transpose(1, 2, 0), dtype=p["W_in"].dtype)
    a0 = p["W_in"].T @ x + p["b_in"][:, None]
    cache = {"x": x, "a0": a0}
    seq = np.maximum(a0, 0)
    for layer in (0, 1):
        cache[f"in{layer}"] = seq
        seq, cache[f"lstm{layer}"] = _lstm(p, layer, seq)
        if layer == 0 and train and dropout > 0:
            draws = rng.random((seq.shape[2], *seq.shape[:2]))  # by row, whatever the layout
            cache["mask_l"] = _kept(draws.transpose(1, 2, 0), dropout, seq.dtype)
            seq = seq * cache["mask_l"]
    scores = p["W_att"].T @ seq + p["b_att"]
    alpha = np.exp(scores - scores.max(0))
    alpha /= alpha.sum(0)
    ctx = (alpha * seq).sum(0).T
    z1 = ctx @ p["W1"] + p["b1"]
    r1 = np.maximum(z1, 0)
    if train and dropout > 0:
        cache["mask_h"] = _kept(rng.random(r1.shape), dropout, r1.dtype)
        r1 = r1 * cache["mask_h"]
    logits = r1 @ p["W2"] + p["b2"]
    cache.update(seq=seq, alpha=alpha, ctx=ctx, z1=z1, r1=r1)
    return logits, ctx, cache


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def weighted_loss(logits, y, class_weight):
    """Class-weighted mean cross-entropy and its gradient with respect to the logits."""
    prob = softmax(logits)
    w = class_weight[y]
    nll = -np.log(prob[np.arange(len(y)), y] + 1e-12)
    loss = float((w * nll).sum() / w.sum())
    d = prob.copy()
    d[np.arange(len(y)), y] -= 1.0
    d *= (w / w.sum())[:, None]
    return loss, d


def backward(p: dict, cache: dict, dlogits: np.ndarray) -> dict:
    g = {}
    r1, ctx, seq, alpha = cache["r1"], cache["ctx"], cache["seq"], cache["alpha"]
    dlogits = dlogits.astype(seq.dtype)
    g["W2"] = r1.T @ dlogits
    g["b2"] = dlogits.sum(0)
    dr1 = dlogits @ p["W2"].T
    if "mask_h" in cache:
        dr1 = dr1 * cache["mask_h"]
    dz1 = dr1 * (cache["z1"] > 0)
    g["W1"] = ctx.T @ dz1
    g["b1"] = dz1.sum(0)
    dctx = dz1 @ p["W1"].T
    dalpha = np.matmul(dctx[:, None, :], seq.transpose(2, 1, 0))[:, 0].T[:, None]
    dscores = alpha * (dalpha - (alpha * dalpha).sum(0))
    g["W_att"] = np.matmul(seq, dscores.transpose(0, 2, 1)).sum(0)
    g["b_att"] = dscores.sum(keepdims=True)[0, 0]
    dout = alpha * dctx.T + p["W_att"] * dscores
    for layer in (1, 0):
        if layer == 0 and "mask_l" in cache:
            dout = dout * cache["mask_l"]
        dout = _lstm_back(p, layer, cache[f"in{layer}"], dout, cache[f"lstm{layer}"], g)
    da0 = dout * (cache["a0"] > 0)
    g["W_in"] = np.matmul(cache["x"], da0.transpose(0, 2, 1)).sum(0)
    g["b_in"] = da0.sum((0, 2))
    return g


def clip_gradients(g: dict, max_norm: float = 1.0) -> dict:
    norm = float(np.sqrt(sum(float((v * v).sum()) for v in g.values())))
    if norm > max_norm:
        scale = max_norm / (norm + 1e-6)
        return {k: v * scale for k, v in g.items()}
    return g


def adam_step(p: dict, g: dict, state: dict, lr: float, weight_decay: float = 1e-4,
              b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8) -> None:
    """One Adam update in place; weight decay is added to the gradient (L2)."""
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    for k in p:
        grad = g[k] + weight_decay * p[k]
        m = state.setdefault(f"m_{k}", np.zeros_like(p[k]))
        v = state.setdefault(f"v_{k}", np.zeros_like(p[k]))
        m *= b1
        m += (1 - b1) * grad
        v *= b2
        v += (1 - b2) * grad * grad
        mhat = m / (1 - b1 ** t)
        vhat = v / (1 - b2 ** t)
        p[k] -= lr * mhat / (np.sqrt(vhat) + eps)
