"""A small convolutional text classifier in numpy.

Tokens (bytes or hashed words) get embeddings; a token may have several ids,
such as a word and its stem, whose embeddings add up.  Segments are arrays
with a row for each of these ids.  Filters of several widths slide over them; the largest response of each filter over a segment feeds
one or more softmax heads.  Training uses Adam with hand-written gradients,
which flow only through the positions that gave the largest responses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BLOCK = 2048  # places that meet the filters at once; their responses stay in a core's cache


def joined(segments: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All segments in one array, each followed by gap padding tokens (0).

    Also returns where each segment starts and ends by turns; the end takes in one padding token.
    """
    lengths = np.array([segment.shape[1] + gap for segment in segments])
    starts = np.cumsum(lengths) - lengths
    tokens = np.zeros((len(segments[0]), lengths.sum()), segments[0].dtype)
    for start, segment in zip(starts, segments):
        tokens[:, start:start + segment.shape[1]] = segment
    return tokens, np.column_stack([starts, starts + lengths - gap + 1]).ravel()


def softmax(scores: np.ndarray) -> np.ndarray:
    """Scores as shares that add up to one in each row."""
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


@dataclass
class TextCnn:
    vocabulary: int
    heads: list[int]                # classes of each softmax head
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16               # of each width
    size: int = 8                   # of an embedding
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        draw = np.random.Generator(np.random.PCG64(3))
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.weights = self.weights or {
            "embedding": normal(self.vocabulary, self.size, scale=0.3),
            **{f"filter{w}": normal(w, self.size, self.filters, scale=(w * self.size) ** -0.5) for w in self.widths},
            "bias": np.zeros(len(self.widths) * self.filters, np.float32),
            "output": normal(len(self.widths) * self.filters, sum(self.heads), scale=0.1),
            "base": np.zeros(sum(self.heads), np.float32)}

    @property
    def gap(self) -> int:
        return max(self.widths) + 1

    def fit(self, segments: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32,
            rate: float = 0.01, decay: float = 1e-4) -> TextCnn:
        """Train on segments; labels has a column for each head, -1 where unknown."""
        draw = np.random.Generator(np.random.PCG64(4))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(segments))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                step += 1
                gradients = self._gradients([segments[k] for k in chosen], labels[chosen])
                for name, gradient in gradients.items():
                    gradient += decay * self.weights[name]
                    first[name] += 0.1 * (gradient - first[name])
                    second[name] += 0.001 * (gradient * gradient - second[name])
                    self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (
                        np.sqrt(second[name] / (1 - 0.999**step)) + 1e-7)
        return self

    def _gradients(self, segments: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(segments)
        tokens, bounds = joined(segments, self.gap)
        embedded = w["embedding"][tokens].sum(0)
        pooled, places = [], []
        for width in self.widths:
            length = tokens.shape[1] - width + 1
            response = sum(embedded[k:k + length] @ w[f"filter{width}"][k] for k in range(width))
            place = np.array([start + response[start:end].argmax(0) for start, end in zip(bounds[::2], bounds[1::2])])
            pooled.append(np.take_along_axis(response, place, 0))
            places.append(place)
        active = np.concatenate(pooled, 1) + w["bias"]
        features = np.maximum(active, 0)
        scores = features @ w["output"] + w["base"]
        error = np.zeros_like(scores)
        at = 0
        for head, classes in enumerate(self.heads):
            known = np.flatnonzero(labels[:, head] >= 0)
            share = softmax(scores[known, at:at + classes])
            share[np.arange(len(known)), labels[known, head]] -= 1
            error[known, at:at + classes] = share / n
            at += classes
        back = (error @ w["output"].T) * (active > 0)
        found = {"output": features.T @ error, "base": error.sum(0), "bias": back.sum(0),
                 "embedding": np.zeros_like(w["embedding"])}
        for number, width in enumerate(self.widths):
            part = back[:, number * self.filters:(number + 1) * self.filters]
            kernel = w[f"filter{width}"]
            found[f"filter{width}"] = np.empty_like(kernel)
            for k in range(width):
                ids = tokens[:, places[number] + k]
                found[f"filter{width}"][k] = np.einsum("bf,bfd->df", part, w["embedding"][ids].sum(0))
                for row in ids:
                    np.add.at(found["embedding"], row, part[:, :, None] * kernel[k].T)
        return found

    def scores(self, segments: list[np.ndarray]) -> list[np.ndarray]:
        """Unnormalised scores of each head for the segments.

        Every place of a segment meets all filters in one matrix product; narrow
        filters are filled up with zeros.  Long segments go through in blocks.
        """
        span, embedding = max(self.widths), self.weights["embedding"]
        filters = np.concatenate([np.pad(self.weights[f"filter{width}"], ((0, span - width), (0, 0), (0, 0)))
                                  for width in self.widths], axis=2).reshape(span * self.size, -1)
        tokens, bounds = joined(segments, self.gap)
        embedded = embedding.take(tokens[0], 0)
        for others in tokens[1:]:
            embedded += embedding.take(others, 0)
        step, item = embedded.strides
        places = np.lib.stride_tricks.as_strided(
            embedded, (len(embedded) - span + 1, span * self.size), (step, item), writeable=False)
        pooled = np.full((len(segments), filters.shape[1]), -np.inf, np.float32)
        for best, start, end in zip(pooled, bounds[::2], bounds[1::2]):
            for at in range(start, end, BLOCK):
                responses = np.ascontiguousarray(places[at:min(at + BLOCK, end)]) @ filters
                np.maximum(best, responses.max(0), out=best)
        features = np.maximum(pooled + self.weights["bias"], 0)
        return np.split(features @ self.weights["output"] + self.weights["base"], np.cumsum(self.heads)[:-1], axis=1)
