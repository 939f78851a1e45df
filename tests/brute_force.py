"""Brute-force reference implementations of the library's Spark computations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd


def components(groups: Iterable[Sequence[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component.

    Nodes that share a group are connected.
    """
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier.extend(neighbours[node])
    return component_ids


def csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character, returning None on an unclosed quote."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records, cells, pos, line_start = [], [], 0, 0
    while pos <= len(text):
        cell = ""
        if text.startswith('"', pos):
            while text.startswith('"', pos):
                closing_quote = text.find('"', pos + 1)
                if closing_quote < 0:
                    return None
                cell = cell + text[pos:closing_quote]
                pos = closing_quote + 1
            cell = cell[1:]
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            cell, pos = cell + text[pos], pos + 1
        cells.append(cell)
        if text.startswith(",", pos):
            pos += 1
            continue
        if pos > line_start:
            records.append(cells)
        pos += 2 if text.startswith("\r\n", pos) else 1
        cells, line_start = [], pos
    return records


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    is_positive = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )
