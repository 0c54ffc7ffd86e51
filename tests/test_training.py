"""Model jobs read stored windows and features, not the log again for each step."""

from trafficlens.plans import training


def _tables_read(df):
    return {path.split("/")[-2].rsplit("-", 1)[0] for path in df.inputFiles()}


def test_next_failure_model_reads_stored_windows(spark, small):
    assert _tables_read(training.next_failure_model(spark, small)) == {"labelled-windows"}


def test_window_models_read_stored_windows(spark, small, monkeypatch):
    monkeypatch.setattr(training, "FOREST_TREES", 2)
    assert _tables_read(training.train_window_models(spark, small)) == {"hopping-windows"}


def test_hybrid_risk_reads_stored_features(spark, small):
    assert "last-ten-features" in _tables_read(training.hybrid_risk(spark, small))


def test_threat_scoring_reads_stored_scores(spark, small):
    assert "scored-requests" in _tables_read(training.request_threat_scoring(spark, small))
