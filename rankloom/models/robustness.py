"""Measure robustness to noise by training and evaluating the same classifier on increasingly noisy features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from rankloom.functions.draws import check_noise_settings, hashed_random_source, perturb
from rankloom.functions.values import finite_or_null
from rankloom.models.classifier import Variants, fit_rank_classifier
from rankloom.operators.significance import rank_sum_test
from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize

_QUARTILE_ERROR = 0.001


def accuracy_under_noise(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    held_out: Column,
    settings: Sequence[tuple[float, float]],
    seed: int,
    key: Sequence[str],
) -> DataFrame:
    """Return one row of metrics per noise setting ``(p, m_iqr)``, with magnitude in units of each feature's IQR.

    For each setting, the features of all rows are perturbed, as in a data release. A rank classifier for the
    0/1 ``label`` is fitted on the training rows and evaluated on the ``held_out`` rows. Returns
    ``p, m_iqr, n_test, accuracy, auc, accuracy_lost, auc_lost``. Losses are relative to the first
    setting, which should be a noise-free baseline.
    """
    for setting in settings:
        check_noise_settings(*setting)
    p, m_iqr = (
        lookup_by_index(map(float, values), "setting", "double")
        for values in zip(*settings)
    )
    clean = df.select(
        *key,
        label,
        held_out.alias("held_out"),
        *[finite_or_null(name).alias(name) for name in features],
    )
    quartiles = clean.filter("NOT held_out").approxQuantile(
        list(features), [0.25, 0.75], _QUARTILE_ERROR
    )
    noisy_cols = {
        name: perturb(
            col(name),
            p,
            m_iqr * (q[1] - q[0] if q else 0),
            hashed_random_source(seed, *key, lit(name)),
        )
        for name, q in zip(features, quartiles)
    }
    replicated = clean.withColumn(
        "setting", expr(f"explode(sequence(0, {len(settings) - 1}))")
    )
    perturbed = materialize(replicated.withColumns(noisy_cols).drop(*key))

    model = fit_rank_classifier(
        perturbed.filter("NOT held_out"),
        label,
        features,
        Variants("setting", len(settings)),
    )
    scores = materialize(model.score(perturbed.filter("held_out"), ["setting", label]))
    is_positive = col(label) == 1
    is_correct = ((col("score") > 0.5) == is_positive).cast("int")
    accuracies = scores.groupBy("setting").agg(
        expr("count(*) AS n_test"), avg(is_correct).alias("accuracy")
    )
    aucs = rank_sum_test(scores, "score", is_positive, ["setting"]).select(
        "setting", "auc"
    )
    metrics = materialize(accuracies.join(aucs, "setting", "left"))
    baseline = metrics.filter("setting = 0").selectExpr(
        "accuracy AS best_accuracy", "auc AS best_auc"
    )
    losses = [
        expr(f"best_{name} - {name} AS {name}_lost") for name in ("accuracy", "auc")
    ]
    with_baseline = join_lookup(metrics, baseline, on=[])
    return with_baseline.select(
        p.alias("p"), m_iqr.alias("m_iqr"), "n_test", "accuracy", "auc", *losses
    )
