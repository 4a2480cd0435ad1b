"""A bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

from agrolake.llm.labelled import sigmoid


class BlockLabeller:
    """Reads a sequence forwards and backwards; each item's label sees the whole sequence.

    Sequences lie side by side as (time, sequence, feature); ``mask`` is 1 at real items.
    """

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed)
        scale = 1 / np.sqrt(inputs + hidden)
        self.hidden = hidden
        self.weights = {
            **{f"{d}{k}": draw.normal(0, scale, (n, 4 * hidden)).astype(np.float32)
               for d in ("forward", "backward") for k, n in (("_x", inputs), ("_h", hidden), ("_b", 1))},
            "out": draw.normal(0, 0.3, (2 * hidden, 1)).astype(np.float32), "out_b": np.zeros((1, 1), np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        w, n = self.weights, self.hidden
        given = x @ w[way + "_x"] + w[way + "_b"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            z = given[t] + h @ w[way + "_h"]
            gates, new = sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            keep, take, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            m = mask[t][:, None]
            c_new = m * (keep * c + take * new) + (1 - m) * c
            shown = np.tanh(c_new)
            h_new = m * show * shown + (1 - m) * h
            if trace is not None:
                trace.append((t, h, c, keep, take, show, new, shown, m))
            h, c = h_new, c_new
            out[t] = h
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each item."""
        both = np.concatenate([self._read(x, mask, way, None) for way in ("forward", "backward")], axis=2)
        return (both @ self.weights["out"] + self.weights["out_b"])[..., 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Weighted mean log loss over all items, and its gradients."""
        w, n, traces = self.weights, self.hidden, ([], [])
        both = np.concatenate([self._read(x, mask, way, trace) for way, trace in zip(("forward", "backward"), traces)], axis=2)
        p = sigmoid((both @ w["out"] + w["out_b"])[..., 0])
        total = max(weight.sum(), 1e-9)
        loss = -(weight * (y * np.log(p + 1e-9) + (1 - y) * np.log(1 - p + 1e-9))).sum() / total
        off = (weight * (p - y) / total)[..., None].astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["out_b"] = np.einsum("tbh,tbo->ho", both, off), off.sum((0, 1))[None]
        back = off @ w["out"].T
        for k, (way, trace) in enumerate(zip(("forward", "backward"), traces)):
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, h, c, keep, take, show, new, shown, m in reversed(trace):
                dh = dh + back[t][:, k * n:(k + 1) * n]
                live = m * dh
                dcell = dc + live * show * (1 - shown ** 2)
                dz = m * np.concatenate([dcell * c * keep * (1 - keep), dcell * new * take * (1 - take),
                                         live * shown * show * (1 - show), dcell * take * (1 - new ** 2)], axis=1)
                grads[way + "_x"] += x[t].T @ dz
                grads[way + "_h"] += h.T @ dz
                grads[way + "_b"] += dz.sum(0)
                dh = dz @ w[way + "_h"].T + (1 - m) * dh
                dc = m * dcell * keep + (1 - m) * dcell
        return float(loss), grads

    def learn(self, batches: list[tuple[np.ndarray, ...]], passes: int, rate: float = 0.02) -> None:
        """Adam over the batches (x, mask, y, weight)."""
        mean, square, step = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2)), None, 0
        mean, square = mean
        for _ in range(passes):
            for batch in batches:
                step += 1
                for k, g in self.gradients(*batch)[1].items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
