"""Predict which requests the catalog will reject for their content, using only features from the request queue."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.catalog.checks import find_unresolved_references
from planloom.catalog.posts import POST_ORDER, parse_requests, references
from planloom.delivery.sender import ACKNOWLEDGED
from planloom.learning.training import deduplicate_with_weights, stable
from planloom.lineage.style import CLASSIC, Style
from planloom.sources.batches import split_by_arrival_time
from planloom.storage.scratch import cached, saved
from planloom.typedefs.builtin import build_builtin_bundles

# The body is malformed, has an unknown reference, or is too large.
_REJECTED_SQL = "status IN (400, 404, 413)"

_FEATURE_COLUMNS = ["phase", "fault", "own_type", "size_class", "unresolved"]
_HASH_BUCKETS = 2**11


def verdicts(attempts: DataFrame) -> DataFrame:
    """Return ``request_id, refused`` from each request's first attempt that was acknowledged or rejected for content."""
    conclusive_attempts = attempts.filter(f"{_REJECTED_SQL} OR {ACKNOWLEDGED}")
    first_outcome = F.expr(
        f"min_by({_REJECTED_SQL}, struct(sent_at, delivery_id)) AS refused"
    )
    return conclusive_attempts.groupBy("request_id").agg(first_outcome)


def request_features(requests: DataFrame, style: Style = CLASSIC) -> DataFrame:
    """Return one row per request with the categorical features available when it is queued."""
    builtin_types_sql = ", ".join(f"'{name}'" for name in build_builtin_bundles(style))
    parsed = parse_requests(requests).withColumn("references", references())
    parsed = parsed.selectExpr(
        *POST_ORDER,
        "references",
        "IF(reason IS NULL, qualified_name, NULL) AS posted_name",
        "string(phase) AS phase",
        "nvl(reason, 'none') AS fault",
        f"IF(type_name IN ({builtin_types_sql}), type_name, nvl2(type_name, 'foreign', 'none')) AS own_type",
        "string(int(log2(nvl(octet_length(body), 0) + 1))) AS size_class",
    )
    parsed = saved(parsed, "request-features")
    unresolved = (
        find_unresolved_references(parsed)
        .selectExpr("request_id", "true AS unresolved")
        .distinct()
    )
    features = parsed.drop("references", "posted_name").distinct()
    return features.join(unresolved, "request_id", "left").fillna(False)


def predict_rejection_risk(
    requests: DataFrame, attempts: DataFrame, train_before: datetime
) -> DataFrame:
    """Return ``request_id, refused, risk`` for requests queued at or after ``train_before``.

    A logistic regression is trained on the outcomes of earlier requests. If the training data lacks either class,
    every request gets the smoothed overall rejection rate.
    """
    labelled = saved(
        request_features(requests).join(verdicts(attempts), "request_id", "left"),
        "labelled",
    )
    train_df, scoring_df = split_by_arrival_time(labelled, "queued_at", train_before)
    train_df = train_df.filter("refused IS NOT NULL").selectExpr(
        *_FEATURE_COLUMNS, "int(refused) AS label"
    )
    with cached(deduplicate_with_weights(train_df, train_df.columns)) as examples:
        rejected_count, total = examples.selectExpr(
            "nvl(sum(weight * label), 0)", "nvl(sum(weight), 0)"
        ).first()
        if rejected_count in (0, total):
            return scoring_df.select(
                "request_id",
                "refused",
                F.lit((rejected_count + 1) / (total + 2)).alias("risk"),
            )
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
        )
        model = estimator.fit(hasher.transform(examples))
    risk = stable(vector_to_array("probability")[1])
    return model.transform(hasher.transform(scoring_df)).select(
        "request_id", "refused", risk.alias("risk")
    )
