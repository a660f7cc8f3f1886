"""Retrain the saved per-model classifiers, with a champion/challenger check against regressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.vectors import vector
from spindlecast.operators.copies import collapse_duplicates
from spindlecast.operators.examples import SelectionConfig, training_examples
from spindlecast.operators.joins import LookupTable
from spindlecast.operators.labels import with_forward_label
from spindlecast.operators.metrics import confusion_counts, confusion_aggregates
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.scoring import score_svm
from spindlecast.operators.svm import fit_svm
from spindlecast.operators.windows import WEEK, latest_day, offset_date_literal
from spindlecast.schema import ERROR_FEATURES, Features, feature_columns
from spindlecast.workspace import materialize

_CLASSIFIER_COLUMNS = ("model", "gamma", "intercept", "support_vectors")


def promote_classifiers(
    readings: DataFrame,
    stored_classifiers: DataFrame,
    path: str,
    features: Features = ERROR_FEATURES,
    selection: SelectionConfig = SelectionConfig(),
    horizon: int = WEEK,
    validation_days: int = WEEK,
) -> DataFrame:
    """Retrain per model, write the best classifiers to ``path``, and return a comparison report.

    The stored champion and retrained challenger are evaluated on the last ``validation_days`` with
    known outcomes. The challenger trains only on earlier rows. It is ``promoted`` if there is no
    champion, or if it has more true positives or fewer false positives and regresses on neither.
    Retraining a model requires examples of both classes.
    """
    feature_names = feature_columns(features)
    latest_date = latest_day(readings)
    features_df = build_dated_feature_table(readings, feature_names).filter(
        "model IS NOT NULL"
    )
    reading_date = F.col("reading_date")
    validation_start = offset_date_literal(latest_date, 1 - horizon - validation_days)
    examples = training_examples(
        features_df.filter(reading_date < validation_start), feature_names, selection
    )
    fitted_classifiers = fit_svm(examples, ["model"])
    challengers = fitted_classifiers.filter(
        "failed_samples > 0 AND healthy_samples > 0"
    ).select(*_CLASSIFIER_COLUMNS)
    champions = materialize(stored_classifiers.select(*_CLASSIFIER_COLUMNS), bulky=True)

    validation_df = with_forward_label(
        features_df.filter(reading_date >= validation_start), horizon
    )
    validation_df = validation_df.filter(
        reading_date <= offset_date_literal(latest_date, -horizon)
    ).select("model", "label", *feature_names)
    validation_df = materialize(collapse_duplicates(validation_df)).select(
        "model", "label", "weight", vector(feature_names)
    )

    def evaluate_classifiers(prefix: str, classifiers: DataFrame) -> DataFrame:
        counts = confusion_counts(
            score_svm(validation_df, classifiers, ["model"]), ["model"]
        )
        model_counts = (
            classifiers.select("model").distinct().join(counts, "model", "left")
        )
        return model_counts.selectExpr(
            "model", f"nvl(tp, 0) {prefix}_tp", f"nvl(fp, 0) {prefix}_fp"
        )

    train_counts = fitted_classifiers.selectExpr(
        "model", "failed_samples train_failed", "healthy_samples train_healthy"
    )
    validation_counts = (
        validation_df.groupBy("model")
        .agg(*confusion_aggregates("weight", "weight"))
        .drop("tp", "fp")
    )
    is_improvement = (
        "new_tp >= old_tp AND new_fp <= old_fp AND new_tp - new_fp > old_tp - old_fp"
    )
    report = materialize(
        features_df.select("model")
        .union(champions.select("model").dropna())
        .distinct()
        .join(train_counts.distinct(), "model", "left")
        .join(validation_counts, "model", "left")
        .fillna(0)
        .join(evaluate_classifiers("old", champions), "model", "left")
        .join(evaluate_classifiers("new", challengers), "model", "left")
        .withColumn(
            "promoted",
            F.expr(f"new_tp IS NOT NULL AND (old_tp IS NULL OR {is_improvement})"),
        )
    )
    promoted_models = LookupTable(report.filter("promoted").select("model"), ["model"])
    best_classifiers = promoted_models.join(champions, "left_anti").unionByName(
        promoted_models.join(challengers, "left_semi")
    )
    materialize(best_classifiers, path, bulky=True)
    return report
