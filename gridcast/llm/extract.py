"""Main-text extraction with a linear-chain conditional random field over a page's blocks.

Each leaf block is article text or not. Its ancestor tags, their names and its text give
evidence, neighbouring blocks support each other, and Viterbi decoding picks the best
labelling of the whole page.
"""

from __future__ import annotations

import json
from collections import defaultdict
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.html_blocks import Block, blocks
from gridcast.llm.html_samples import labelled_pages

Model = dict[str, float]


def _sum(a: float, b: float) -> float:
    return max(a, b) + log(1 + exp(-abs(a - b)))


def _scores(model: Model, page: list[list[str]]) -> tuple[list[float], list[list[float]]]:
    """Score of each block as article text (0 for the other label), and of each pair of neighbouring labels."""
    emit = [sum(model.get(f, 0.0) for f in features) for features in page]
    return emit, [[model.get(f"pair {a}{b}", 0.0) for b in (0, 1)] for a in (0, 1)]


def fit(pages: list[str], epochs: int = 40, rate: float = 0.3, decay: float = 0.002) -> Model:
    """Feature weights that maximise the likelihood of the labels in ``pages``, by adaptive gradient steps."""
    found = [blocks(html) for html in pages]
    examples = [([["bias", *b.features] for b in page], [int(b.main) for b in page]) for page in found]
    model: Model = defaultdict(float)
    past: dict[str, float] = defaultdict(lambda: 1e-8)
    for _ in range(epochs):
        for page, labels in examples:
            emit, pair = _scores(model, page)
            n = len(page)
            ahead, back = [[0.0, emit[0]]], [[0.0, 0.0]]
            for i in range(1, n):
                ahead.append([_sum(ahead[-1][0] + pair[0][b], ahead[-1][1] + pair[1][b]) + b * emit[i] for b in (0, 1)])
            for i in range(n - 1, 0, -1):
                back.append([_sum(pair[a][0] + back[-1][0], pair[a][1] + emit[i] + back[-1][1]) for a in (0, 1)])
            back.reverse()
            total = _sum(*ahead[-1])
            step: dict[str, float] = defaultdict(float)
            for i in range(n):
                error = labels[i] - exp(ahead[i][1] + back[i][1] - total)
                for f in page[i]:
                    step[f] += error
                if i:
                    step[f"pair {labels[i - 1]}{labels[i]}"] += 1
                    for a in (0, 1):
                        for b in (0, 1):
                            step[f"pair {a}{b}"] -= exp(ahead[i - 1][a] + pair[a][b] + b * emit[i] + back[i][b] - total)
            for f, g in step.items():
                g -= decay * model[f]
                past[f] += g * g
                model[f] += rate * g / past[f] ** 0.5
    return dict(model)


def decode(model: Model, found: list[Block]) -> list[bool]:
    """The most likely labelling of a page's blocks."""
    if not found:
        return []
    emit, pair = _scores(model, [["bias", *b.features] for b in found])
    best, came = [0.0, emit[0]], []
    for e in emit[1:]:
        from_ = [int(best[1] + pair[1][b] > best[0] + pair[0][b]) for b in (0, 1)]
        best = [best[from_[b]] + pair[from_[b]][b] + b * e for b in (0, 1)]
        came.append(from_)
    label = int(best[1] > best[0])
    labels = [label]
    for from_ in reversed(came):
        label = from_[label]
        labels.append(label)
    return [bool(x) for x in reversed(labels)]


def main_text(model: Model, html: str | None) -> str:
    found = blocks(html)
    return "\n".join(b.text for b, keep in zip(found, decode(model, found), strict=True) if keep)


def extract_pages(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """(page_id, url, text) with the main text of each row of ``pages`` (page_id, url, html).

    Without a model, one is fitted to the labelled layouts that come with the library; their
    number bounds the fit. A null or empty page, or one without article text, gives an empty
    text. Repeated rows stay repeated and other columns are left out.
    """
    weights = json.dumps(model or fit(labelled_pages()))

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        own = json.loads(weights)
        return pd.Series([main_text(own, h) for h in html], index=html.index, dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text"))
