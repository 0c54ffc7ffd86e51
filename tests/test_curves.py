"""Curves, areas and comparisons of stored scores against direct counts."""

import os

import numpy as np
import pandas as pd
from trafficlens.plans import dashboards


def _area(group):
    """Share of (positive, negative) pairs in the right order."""
    positive, negative = (group.score[group.label.eq(1) == side].to_numpy() for side in (True, False))
    if not len(positive) or not len(negative):
        return 0.0
    gaps = positive[:, None] - negative[None, :]
    return ((gaps > 0) + 0.5 * (gaps == 0)).mean()


def _groups(tables_dir):
    scores = pd.read_parquet(os.path.join(tables_dir, "model_scores.parquet"))
    return dict(list(scores[scores.score.notna() & scores.label.notna()].groupby(["model", "scenario"], dropna=False)))


def test_roc_pr_curves(spark, tables_dir):
    curves = dict(list(dashboards.roc_pr_curves(spark, tables_dir).toPandas().groupby(["model", "scenario"], dropna=False)))
    groups = _groups(tables_dir)
    assert len(curves) == len(groups)
    for key, group in groups.items():
        curve = curves[key].sort_values("threshold")
        assert list(curve.threshold) == sorted(set(group.score))
        assert np.allclose(curve.roc_auc, _area(group), atol=1e-9)
        for point in curve.iloc[:: max(1, len(curve) // 40)].itertuples():
            above = group[group.score >= point.threshold]
            tp, fp = int((above.label == 1).sum()), int((above.label != 1).sum())
            assert (point.tp, point.fp) == (tp, fp)
            assert abs(point.precision - tp / (tp + fp)) < 1e-12
            assert abs(point.tpr - tp / max((group.label == 1).sum(), 1)) < 1e-12


def test_scenarios_are_compared_with_the_clean_one(spark, tables_dir):
    rows = dashboards.scenario_model_comparison(spark, tables_dir).toPandas()
    areas = {key: _area(group) for key, group in _groups(tables_dir).items()}
    clean = rows[rows.scenario == "clean"].set_index("model")
    for row in rows.itertuples():
        assert abs(row.roc_auc - areas.get((row.model, row.scenario), 0.0)) < 1e-9
        if row.model in clean.index:
            assert abs(row.f1_drop - (clean.f1[row.model] - row.f1)) < 1e-12
            assert abs(row.auc_drop - (clean.roc_auc[row.model] - row.roc_auc)) < 1e-12
