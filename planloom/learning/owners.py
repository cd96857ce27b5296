"""Flow owner prediction, assuming that a team's flows read related tables and columns."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.learning.training import stable
from planloom.storage.scratch import saved

_HASH_BUCKETS = 2**15

# Match alphabetic tokens only. Tokens with digits are IDs, which don't generalize to other flows.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"


def _extract_flow_words(plans: DataFrame) -> DataFrame:
    """Tokenize the table and column names that each flow scans, returning ``domain, words``."""
    scans = F.expr("filter(nodes, node -> node.kind = 'LogicalRelation')")
    tables = F.upper(F.array_join(scans["source"], " "))
    columns = F.lower(F.array_join(F.flatten(F.array_compact(scans["columns"])), " "))
    words = F.regexp_extract_all(
        F.concat_ws(" ", tables, columns), F.lit(_WORD_PATTERN), 0
    )
    return plans.select("domain", F.array_distinct(words).alias("words"))


def suggest_owners(plans: DataFrame, known_owners: DataFrame) -> DataFrame:
    """Return ``domain, predicted_team, confidence`` for each current plan without a team in ``known_owners``.

    Uses naive Bayes, which trains in a single aggregation. Both prediction columns are null if no flow has a team.
    """
    flows = saved(
        _extract_flow_words(plans).join(
            known_owners.select("domain", "team"), "domain", "left"
        ),
        "words",
    )
    owned = flows.filter("team IS NOT NULL")
    unowned = flows.filter("team IS NULL")
    if owned.isEmpty():
        return unowned.selectExpr(
            "domain", "string(NULL) AS predicted_team", "double(NULL) AS confidence"
        )
    stages = [
        StringIndexer(
            inputCol="team", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    label_indexer, hasher, model = Pipeline(stages=stages).fit(owned).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_team", labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(hasher.transform(unowned))).select(
        "domain",
        "predicted_team",
        stable(F.array_max(vector_to_array("probability"))).alias("confidence"),
    )
