"""Model jobs: training on traffic windows, behaviour windows and
telemetry, scoring, voting, explanations and risk combinations.

Fitted models are saved with their metadata (feature profile, thresholds,
sizes) under the session's checkpoint folder unless a path is given; the
returned DataFrame is the scored input.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassifier as GBT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.columns import tumble_start
from trafficlens.operators import behaviour as bh
from trafficlens.operators import evaluation as ev
from trafficlens.operators import features as feat
from trafficlens.operators import models as md
from trafficlens.operators import scoring as sc
from trafficlens.operators import telemetry as tm
from trafficlens.operators.clients import ip_risk_flags
from trafficlens.operators.rules import behaviour_rules, detect_attacks, heuristic_score
from trafficlens.plans.corpus import corpus_windows_frame
from trafficlens.session import checkpoint_dir
from trafficlens.sources import store, tables

WINDOW_FEATURES = list(feat.FEATURE_COLUMNS)
# Behaviour features measured on corpus windows (the corpus has no latency
# or status, so those are left out rather than invented).
CORPUS_FEATURES = ["request_rate", "unique_endpoint_count", "method_ratio", "avg_payload_size",
                   "repeated_parameter_ratio", "user_agent_entropy"]
CLIENT_FEATURES = ["request_rate", "unique_endpoint_count", "method_ratio", "avg_payload_size", "error_rate",
                   "repeated_parameter_ratio", "user_agent_entropy", "avg_response_time", "max_response_time"]

# Sizes of the fitted models.
FOREST_TREES, FOREST_DEPTH = 200, 15
BOOSTING_ROUNDS = 200
AUTOENCODER_ROUNDS = 10  # of two passes over the data each


def _model_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "models", f"{name}-{uuid.uuid4().hex}")


def _live_minute_windows(spark: SparkSession, base: str) -> DataFrame:
    """Stored, since models read their windows many times and the log is much larger."""
    live = tables.requests(spark, base, "live").withColumn("window_start", tumble_start("ts", 60))
    return store.written(feat.window_profile(live, ["window_start"]), "minute-windows")


def train_window_models(spark: SparkSession, base: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Hopping windows with failure labels; an isolation forest, usage
    clusters (k by the elbow rule) and a class-balanced failure forest;
    models saved with metadata; windows returned with every score and the
    combined usage risk."""
    path = out or _model_dir(spark, "window-models")
    windows = feat.hopping_features(tables.requests(spark, base, "live"))
    windows = store.written(md.fill_features(windows.withColumn("failure", feat.failure_label()), WINDOW_FEATURES), "hopping-windows")
    iso = md.fit_isolation_forest(windows, WINDOW_FEATURES, n_trees=100, contamination=0.05, seed=seed, key="k")
    k, costs = md.elbow_k(windows, WINDOW_FEATURES, max_k=10, seed=seed)
    clusters, bot = md.fit_usage_clusters(windows, WINDOW_FEATURES, k=k, seed=seed)
    labelled = md.balanced_weights(windows, "failure")
    forest = md.fit_trees(md.forest_pipeline(WINDOW_FEATURES, "failure", trees=FOREST_TREES, depth=FOREST_DEPTH, seed=seed), labelled)
    md.save_with_metadata(clusters, os.path.join(path, "usage_clusters"), {"k": k, "costs": costs, "bot_cluster": bot,
                                                                           "features": WINDOW_FEATURES})
    md.save_with_metadata(forest, os.path.join(path, "failure_forest"), {"features": WINDOW_FEATURES,
                                                                         "label": "error_rate > 0.3 or latency > 800"})
    spark.createDataFrame([(iso.to_json(),)], "model string").write.mode("overwrite").json(
        os.path.join(path, "isolation_forest"))
    scored = iso.transform(windows)
    scored = clusters.transform(scored).drop("features")
    scored = md.positive_probability(forest.transform(scored.drop("weight")), "failure_probability")
    scored = scored.withColumn("anomaly_score", F.col("iso_decision"))
    scored = sc.usage_risk(scored, cluster="usage_cluster", bot_cluster=bot)
    return scored.select("k", "window_start", *WINDOW_FEATURES, "failure", "iso_decision", "iso_outlier",
                         "usage_cluster", "is_bot", "failure_probability", "usage_risk", "priority")


def misuse_classifier(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Class-balanced logistic regression on scaled corpus behaviour
    windows; misuse probability per window, with a stratified test split."""
    windows = md.fill_features(corpus_windows_frame(spark, base), CORPUS_FEATURES)
    split = md.stratified_split(windows, "is_anomalous", "window_index", 0.2, seed).cache()
    train = md.balanced_weights(split.filter(F.col("split") == "train"), "is_anomalous").cache()
    n = max(train.count(), 1)
    model = md.logistic_pipeline(CORPUS_FEATURES, "is_anomalous", reg=1.0 / n).fit(train)
    scored = md.positive_probability(model.transform(split), "misuse_probability")
    return scored.select("window_index", "split", "is_anomalous", "misuse_probability",
                         F.col("prediction").cast("int").alias("predicted"))


def _fit_next_failure(labelled: DataFrame):
    train = md.balanced_weights(labelled, "next_failure")
    return md.logistic_pipeline(WINDOW_FEATURES, "next_failure", reg=1.0 / max(train.count(), 1)).fit(train)


def next_failure_model(spark: SparkSession, base: str, test_share: float = 0.2) -> DataFrame:
    """Logistic regression predicting the next window's failure from the
    current window's features; the latest windows are held out."""
    windows = _live_minute_windows(spark, base).select("window_start", *WINDOW_FEATURES)
    labelled = md.fill_features(feat.next_window_labels(windows), WINDOW_FEATURES)
    cut = labelled.agg(F.percentile(F.unix_micros("window_start"), 1 - test_share).alias("_cut"))
    labelled = store.written(labelled.crossJoin(F.broadcast(cut)).withColumn(
        "split", F.when(F.unix_micros("window_start") <= F.col("_cut"), "train").otherwise("test")).drop("_cut"), "labelled-windows")
    model = _fit_next_failure(labelled.filter(F.col("split") == "train"))
    scored = md.positive_probability(model.transform(labelled), "next_failure_probability")
    return scored.select("window_start", "split", "failure", "next_failure", "next_failure_probability",
                         F.col("prediction").cast("int").alias("predicted"))


def _attack_labelled_windows(spark: SparkSession, base: str) -> DataFrame:
    prof = _live_minute_windows(spark, base)
    hit = detect_attacks(prof, flagged_only=False)
    return md.fill_features(hit.withColumn("is_attack", F.col("anomaly_type").isNotNull().cast("int")), WINDOW_FEATURES)


def voting_ensemble(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Gini and entropy forests and boosted trees fitted on the live
    windows (labelled by the attack rules), each row scored by all three,
    and their majority vote."""
    windows = md.balanced_weights(_attack_labelled_windows(spark, base), "is_attack").cache()
    members = {
        "forest_gini": md.forest_pipeline(WINDOW_FEATURES, "is_attack", trees=FOREST_TREES, depth=FOREST_DEPTH, seed=seed, impurity="gini"),
        "forest_entropy": md.forest_pipeline(WINDOW_FEATURES, "is_attack", trees=FOREST_TREES, depth=FOREST_DEPTH, seed=seed,
                                             impurity="entropy"),
        "boosted": md.gbt_pipeline(WINDOW_FEATURES, "is_attack", rounds=20, depth=4, seed=seed),
    }
    scored = windows
    for name, pipe in members.items():
        out = md.fit_trees(pipe, windows).transform(scored)
        scored = out.withColumn(f"vote_{name}", F.col("prediction").cast("int")).drop(
            "features", "rawPrediction", "probability", "prediction")
    votes = F.array(*[F.col(f"vote_{n}") for n in members])
    positives = F.aggregate(votes, F.lit(0), lambda a, v: a + v)
    n = len(members)
    verdict = F.when(positives * 2 > n, 1).when(positives * 2 < n, 0).otherwise(F.col(f"vote_{next(iter(members))}"))
    return scored.select("window_start", "is_attack", *[f"vote_{m}" for m in members],
                         positives.alias("positives"), verdict.alias("verdict"),
                         (F.when(verdict == 1, positives).otherwise(n - positives) / n).alias("confidence"),
                         (positives / n).alias("failure_probability"))


def _failure_forest_and_trees(spark: SparkSession, windows: DataFrame, label: str, trees: int, depth: int, seed: int):
    model = md.fit_trees(md.forest_pipeline(WINDOW_FEATURES, label, trees=trees, depth=depth, seed=seed),
                         md.balanced_weights(windows, label))
    arrays = md.forest_arrays(model.stages[-1], os.path.join(_model_dir(spark, "forest-nodes")))
    return model, arrays


def global_importance(spark: SparkSession, base: str, background_rows: int = 100, seed: int = 42) -> DataFrame:
    """Mean absolute Shapley value per model and feature over all live
    windows, for the failure forest and the attack forest."""
    windows = _attack_labelled_windows(spark, base).withColumn("failure", feat.failure_label()).cache()
    results = []
    for name, label in (("failure_forest", "failure"), ("attack_forest", "is_attack")):
        _, arrays = _failure_forest_and_trees(spark, windows, label, FOREST_TREES, FOREST_DEPTH, seed)
        bg = np.asarray(windows.select(*WINDOW_FEATURES).orderBy(F.xxhash64(F.lit(seed), "window_start"))
                        .limit(background_rows).collect(), dtype=float)
        shap = md.explain(windows, arrays, WINDOW_FEATURES, bg, key="window_start", top_k=len(WINDOW_FEATURES))
        long = shap.select(F.posexplode("shap").alias("_i", "v"))
        agg = long.groupBy("_i").agg(F.avg(F.abs("v")).alias("mean_abs_shap"))
        names = F.element_at(F.array(*[F.lit(f) for f in WINDOW_FEATURES]), F.col("_i") + 1)
        results.append(agg.select(F.lit(name).alias("model"), names.alias("feature"), "mean_abs_shap"))
    return results[0].unionByName(results[1])


def train_robust_detectors(spark: SparkSession, base: str, folds: int = 5, seed: int = 42,
                           out: str | None = None) -> DataFrame:
    """Stratified 80/20 split and 5-fold cross-validation of a forest and an
    isolation forest on labelled corpus behaviour windows, with scaling
    fitted inside each fold; per-fold metrics, their mean and population
    deviation, and the final forest saved with metadata."""
    path = out or _model_dir(spark, "robust")
    windows = store.written(md.fill_features(corpus_windows_frame(spark, base), CORPUS_FEATURES), "corpus-windows")
    split = store.written(md.stratified_split(windows, "is_anomalous", "window_index", 0.2, seed), "split-windows")
    learning = split.filter(F.col("split") == "train")
    train = store.written(md.stratified_folds(learning, "is_anomalous", "window_index", folds, seed), "dealt-windows")

    def fit_forest(rows: DataFrame):
        return md.fit_trees(md.forest_pipeline(CORPUS_FEATURES, "is_anomalous", trees=FOREST_TREES, depth=FOREST_DEPTH, seed=seed,
                                               scale=True), rows)

    def forest_scores(forest, rows: DataFrame, fold: int) -> DataFrame:
        return md.positive_probability(forest.transform(rows), "score").select(
            F.lit("forest").alias("model"), F.lit(fold).alias("fold"), F.col("is_anomalous").alias("label"), "score",
            F.col("prediction").cast("int").alias("predicted"))

    def fold_scores(k: int) -> DataFrame:
        fit_on = md.balanced_weights(train.filter(F.col("fold") != k), "is_anomalous").persist()
        held = train.filter(F.col("fold") == k).drop("fold")
        forest = forest_scores(fit_forest(fit_on), held, k)
        iso = md.fit_isolation_forest(fit_on, CORPUS_FEATURES, n_trees=50, seed=seed, key="window_index",
                                      contamination=float(fit_on.agg(F.avg("is_anomalous")).first()[0] or 0.05))
        fit_on.unpersist()
        return store.written(forest.unionByName(iso.transform(held.select("is_anomalous", *CORPUS_FEATURES)).select(
            F.lit("isolation").alias("model"), F.lit(k).alias("fold"), F.col("is_anomalous").alias("label"),
            (-F.col("iso_score")).alias("score"), F.col("iso_outlier").cast("int").alias("predicted"))), "fold-scores")

    scores = md.side_by_side(spark, fold_scores, range(folds))
    final = fit_forest(md.balanced_weights(learning, "is_anomalous"))
    md.save_with_metadata(final, os.path.join(path, "forest"), {"features": CORPUS_FEATURES, "folds": folds,
                                                                "scaler": "fitted on training folds only"})
    scores.append(forest_scores(final, split.filter(F.col("split") == "test"), -1))
    every = store.written(reduce(DataFrame.unionByName, scores), "scores")
    keys = ["model", "fold"]
    found = store.written(ev.classification_metrics(every, keys).join(ev.rank_auc(every, keys), keys), "fold-metrics")
    stats = found.filter(F.col("fold") >= 0).groupBy("model").agg(
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"),
        F.avg("roc_auc").alias("auc_mean"), F.stddev_pop("roc_auc").alias("auc_std"))
    return found.select("model", *[c for c in found.columns if c not in keys], "fold").join(stats, "model")


def telemetry_failure_detection(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Clean telemetry, label samples by recorded incidents, train a forest
    and an isolation forest, and give each sample a verdict with
    confidence."""
    t = tm.clean_telemetry(tables.read_table(spark, base, "telemetry")).dropDuplicates(["service", "ts"])
    labelled = tm.label_by_incident(t, tables.read_table(spark, base, "incidents")).join(t, ["service", "ts"])
    labelled = md.fill_features(labelled.withColumn("row_key", F.concat_ws("|", "service", F.col("ts").cast("string"))),
                                list(tm.FEATURES)).cache()
    feats = list(tm.FEATURES)
    forest = md.fit_trees(md.forest_pipeline(feats, "incident_label", trees=FOREST_TREES, depth=FOREST_DEPTH, seed=seed),
                          md.balanced_weights(labelled, "incident_label"))
    share = float(labelled.agg(F.avg("incident_label")).first()[0] or 0.03)
    iso = md.fit_isolation_forest(labelled.filter(F.col("incident_label") == 0), feats, n_trees=100,
                                  contamination=min(max(share, 0.01), 0.1), seed=seed, key="row_key")
    scored = md.positive_probability(forest.transform(labelled), "forest_probability").drop(
        "features", "rawPrediction", "probability", "prediction")
    scored = sc.telemetry_verdict(iso.transform(scored), "forest_probability", "iso_score", "iso_outlier")
    return scored.select("service", "ts", "incident_label", "anomaly_type", "forest_probability", "iso_decision",
                         "isolation_score", "forest_flag", "isolation_flag", "is_anomaly", "confidence", "alert")


def _window_failure_probability(spark: SparkSession, base: str) -> DataFrame:
    """Probability that the window after each (mode, minute) fails, by the
    model fitted on live windows."""
    windows = _live_minute_windows(spark, base).select("window_start", *WINDOW_FEATURES)
    model = _fit_next_failure(md.fill_features(feat.next_window_labels(windows), WINDOW_FEATURES).cache())
    every = feat.window_profile(tables.requests(spark, base).withColumn("window_start", tumble_start("ts", 60)),
                                ["mode", "window_start"])
    scored = model.transform(md.fill_features(every.select("mode", "window_start", *WINDOW_FEATURES), WINDOW_FEATURES))
    return md.positive_probability(scored, "failure_probability").select("mode", "window_start", "failure_probability")


def hybrid_risk(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Per request from the tenth on, over its last-ten features: behaviour
    rules, an isolation forest, and a misuse model fitted on the same features
    of requests with and without an attack tag; with the probability that the
    window after the request's fails.  Combined into the hybrid score."""
    requests = tables.requests(spark, base)
    known = requests.select("id", "mode", tumble_start("ts", 60).alias("window_start"),
                            F.col("malicious_pattern").isNotNull().cast("int").alias("tagged"))
    rows = store.written(md.fill_features(bh.last_n_features(requests), CLIENT_FEATURES).join(known, "id"), "last-ten-features")
    ruled = behaviour_rules(rows).withColumnRenamed("score", "rule_score")
    scored = md.fit_isolation_forest(rows, CLIENT_FEATURES, n_trees=100, seed=seed, key="id").transform(ruled)
    misuse = md.logistic_pipeline(CLIENT_FEATURES, "tagged", reg=1.0 / max(rows.count(), 1)).fit(
        md.balanced_weights(rows, "tagged"))
    scored = md.positive_probability(misuse.transform(scored), "misuse_probability").drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction")
    scored = scored.join(_window_failure_probability(spark, base), ["mode", "window_start"], "left")
    out = sc.hybrid_risk(scored, rule="rule_score", isolation="iso_score", misuse="misuse_probability",
                         failure="failure_probability", isolation_flag="iso_outlier")
    return out.select("id", "rule_score", "alerts", "iso_score", "misuse_probability", "failure_probability",
                      "hybrid_score", "is_anomaly", "priority", "methods")


def save_behaviour_forest(spark: SparkSession, base: str, out: str | None = None, trees: int = FOREST_TREES,
                          depth: int = FOREST_DEPTH, seed: int = 42) -> str:
    """Fit a forest on each client's last-ten features of the stored log, with
    attack-tagged requests as the positive class, save it and return its path."""
    path = out or _model_dir(spark, "behaviour-forest")
    requests = tables.requests(spark, base, condition=F.col("ip_address").isNotNull())
    tags = requests.select("id", F.col("malicious_pattern").isNotNull().cast("int").alias("tagged"))
    rows = md.fill_features(bh.last_n_features(requests, partition_by=["ip_address"]), CLIENT_FEATURES).join(tags, "id")
    forest = md.fit_trees(md.forest_pipeline(CLIENT_FEATURES, "tagged", trees=trees, depth=depth, seed=seed),
                          md.balanced_weights(rows.cache(), "tagged"))
    md.save_with_metadata(forest, path, {"features": CLIENT_FEATURES, "label": "request has an attack tag"})
    rows.unpersist()
    return path


def request_threat_scoring(spark: SparkSession, base: str, seed: int = 42, background_rows: int = 100) -> DataFrame:
    """Per request: client-window features, a forest flag (trained on
    requests carrying a source attack tag), the ensemble threat with its
    level, Shapley explanations of flagged rows, and the client risk fed by
    that threat and flag."""
    req = tables.requests(spark, base).filter(F.col("ip_address").isNotNull())
    cf = bh.client_features(req).join(req.select("id", "ts", "malicious_pattern"), "id")
    cf = store.written(md.fill_features(cf.withColumn("tagged", F.col("malicious_pattern").isNotNull().cast("int")),
                                        CLIENT_FEATURES), "client-features")
    forest = md.fit_trees(md.forest_pipeline(CLIENT_FEATURES, "tagged", trees=20, depth=6, seed=seed),
                          md.balanced_weights(cf, "tagged"))
    arrays = md.forest_arrays(forest.stages[-1], _model_dir(spark, "threat-forest"))
    scored = md.positive_probability(forest.transform(cf), "forest_probability").drop(
        "features", "rawPrediction", "probability", "prediction")
    scored = scored.withColumn("flagged", F.col("forest_probability") >= 0.7)
    iso = md.fit_isolation_forest(cf, CLIENT_FEATURES, n_trees=50, seed=seed, key="id")
    scored = store.written(heuristic_score(iso.transform(scored), out="heuristic"), "scored-requests")
    threat = sc.ensemble_threat(scored, forest="forest_probability", isolation_raw="iso_score")
    bg = np.asarray(cf.select(*CLIENT_FEATURES).orderBy(F.xxhash64(F.lit(seed), "id")).limit(background_rows)
                    .collect(), dtype=float)
    why = md.explain(threat.filter(F.col("flagged")), arrays, CLIENT_FEATURES, bg, key="id")
    risk_in = threat.select("id", "ts", "ip_address", F.col("threat").alias("threat_score"),
                            F.col("flagged").alias("is_anomaly"))
    risk = ip_risk_flags(risk_in).select("id", F.col("risk_score").alias("client_risk"),
                                         F.col("flagged").alias("client_flagged"))
    return (threat.join(why.select("id", "top_features"), "id", "left").join(risk, "id", "left")
            .select("id", "ip_address", "ts", "forest_probability", "flagged", "isolation", "heuristic", "threat",
                    "level", "top_features", "client_risk", "client_flagged"))


def _text_models(spark: SparkSession, base: str, vocab: int, seed: int, rounds: int, boosting: int):
    from pyspark.ml.functions import vector_to_array

    from trafficlens.functions.http import corpus_text
    from trafficlens.operators.corpus import corpus_label
    corpus = tables.read_table(spark, base, "http_requests").select(
        "seq", "method", corpus_text().alias("text"), corpus_label().alias("label"))
    split = md.stratified_split(corpus, "label", "seq", 0.2, seed).cache()
    train = split.filter(F.col("split") == "train")
    tfidf = md.fit_tfidf(train, "text", vocab=vocab)
    vec_train = tfidf.transform(train)
    gbt = md.fit_trees(GBT(labelCol="label", featuresCol="tfidf", maxIter=boosting, maxDepth=6, stepSize=0.1, seed=seed), vec_train)
    normal = vec_train.filter(F.col("label") == 0).select("seq", vector_to_array("tfidf").alias("x"))
    ae = md.fit_autoencoder(normal, "x", "seq", rounds=rounds, seed=seed, block_rows=1024)
    errors = ae.transform(normal)
    threshold = float(errors.agg(F.percentile("reconstruction_error", 0.95)).first()[0])
    return split, tfidf, gbt, ae, threshold


def _score_text(rows: DataFrame, tfidf, gbt, ae, threshold: float) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    vec = tfidf.transform(rows)
    scored = md.positive_probability(gbt.transform(vec), "text_probability").drop("rawPrediction", "probability",
                                                                                  "prediction")
    scored = ae.transform(scored.withColumn("x", vector_to_array("tfidf")).drop("tfidf")).drop("x")
    prob = F.least(F.lit(1.0), F.col("reconstruction_error") / F.lit(threshold + 1e-8))
    return (scored.withColumn("threshold", F.lit(threshold)).withColumn("ae_probability", prob)
            .withColumn("ae_flag", F.col("reconstruction_error") > F.lit(threshold)))


def train_request_text_models(spark: SparkSession, base: str, vocab: int = 3000, seed: int = 42,
                              rounds: int = AUTOENCODER_ROUNDS, boosting: int = BOOSTING_ROUNDS) -> DataFrame:
    """TF-IDF features fitted on the training split of the labelled corpus,
    a boosted request classifier, and an autoencoder fitted on normal
    training requests with its threshold (95th percentile of their
    reconstruction errors); every corpus row scored."""
    split, tfidf, gbt, ae, threshold = _text_models(spark, base, vocab, seed, rounds, boosting)
    scored = _score_text(split, tfidf, gbt, ae, threshold)
    return scored.select("seq", "split", "label", "text_probability", "reconstruction_error", "threshold",
                         "ae_probability", "ae_flag")


def request_risk(spark: SparkSession, base: str, vocab: int = 3000, seed: int = 42,
                 rounds: int = AUTOENCODER_ROUNDS, boosting: int = BOOSTING_ROUNDS) -> DataFrame:
    """Risk of each logged request from the corpus-trained text classifier
    and autoencoder, applied to the request written like a corpus row."""
    from trafficlens.functions.http import logged_corpus_text
    _, tfidf, gbt, ae, threshold = _text_models(spark, base, vocab, seed, rounds, boosting)
    req = tables.requests(spark, base).select("id", "method", logged_corpus_text().alias("text"))
    scored = _score_text(req, tfidf, gbt, ae, threshold)
    out = sc.request_risk(scored, "text_probability", "reconstruction_error", "threshold")
    return out.select("id", "method", "text_probability", "reconstruction_error", "threshold", "risk", "is_anomaly",
                      "severity", "band")
