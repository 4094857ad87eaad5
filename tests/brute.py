"""Slow, obviously-correct pandas versions of the triage rules, used as test oracles.

They loop over photos in plain Python, so they only suit the small test tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def iou(a, b) -> float:
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    area_a = max(0.0, a[2] - a[0]) * max(0.0, a[3] - a[1])
    area_b = max(0.0, b[2] - b[0]) * max(0.0, b[3] - b[1])
    union = area_a + area_b - inter
    return inter / union if union > 0 else 0.0


def greedy_nms(rows: pd.DataFrame, cut: float, max_boxes: int) -> list[int]:
    """Indices (labels) of rows kept by greedy suppression, in kept order."""
    order = rows.sort_values(["conf", "det_id"], ascending=[False, True])
    kept: list[int] = []
    boxes: list[tuple] = []
    for idx, r in order.iterrows():
        if len(kept) >= max_boxes:
            break
        box = (r.fx1, r.fy1, r.fx2, r.fy2)
        if all(iou(k, box) <= cut for k in boxes):
            kept.append(idx)
            boxes.append(box)
    return kept


def kept_boxes(det: pd.DataFrame, photo_ids, cut: float = 0.7, min_conf: float = 0.25,
               max_boxes: int = 300) -> dict[int, pd.DataFrame]:
    det = det[det.photo_id.isin(set(photo_ids))]
    out = {}
    for pid, g in det.groupby("photo_id"):
        g = g[g.detected_at == g.detected_at.max()]
        g = g[g.conf >= min_conf]
        out[pid] = g.loc[greedy_nms(g, cut, max_boxes)] if len(g) else g
    return out


def latest_per_name(photos: pd.DataFrame, keys=("name",)) -> pd.DataFrame:
    ordered = photos.sort_values(["received_at", "photo_id"], ascending=[False, False])
    return ordered.drop_duplicates(list(keys), keep="first")


def positive(logit) -> int:
    return 1 if (logit is not None and not (isinstance(logit, float) and math.isnan(logit)) and logit > 0) else 0


def review_uploads(photos: pd.DataFrame, det: pd.DataFrame, min_size: int = 128) -> pd.DataFrame:
    up = photos[photos.folder.str.startswith("uploads/")]
    up = latest_per_name(up)
    up = up[up.width.notna() & up.height.notna()]
    boxes = kept_boxes(det, up.photo_id)
    rows = []
    for p in up.itertuples():
        g = boxes.get(p.photo_id)
        bb, cf, cl = [], [], []
        if g is not None:
            for r in g.itertuples():
                x1, y1, x2, y2 = (int(r.fx1), int(r.fy1), int(r.fx2), int(r.fy2))
                c = positive(r.logit_a)
                if x2 - x1 < min_size or y2 - y1 < min_size:
                    c = 0
                bb.append([x1, y1, x2, y2])
                cf.append(float(r.conf))
                cl.append(c)
        rows.append((p.name, p.photo_id, bb, cf, cl))
    return pd.DataFrame(rows, columns=["name", "photo_id", "bboxes", "confs", "classes"])


def summary(results: pd.DataFrame) -> dict[str, int]:
    pos = sum(sum(c) for c in results.classes)
    neg = sum(len(c) - sum(c) for c in results.classes)
    empty = sum(1 for c in results.classes if len(c) == 0)
    return {"positive": pos, "negative": neg, "empty": empty, "all": pos + neg + empty}


def union_find_components(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {i: find(i) for i in n_ids}


def pair_distances(ids: np.ndarray, vecs: np.ndarray):
    """All-pairs Euclidean distances (dense): fine for a few thousand vectors."""
    sq = (vecs * vecs).sum(1)
    d2 = np.maximum(sq[:, None] + sq[None, :] - 2 * vecs @ vecs.T, 0.0)
    return np.sqrt(d2)
