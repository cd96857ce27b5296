"""Near-duplicate flow detection using the Jaccard similarity of expressions, conditions and sources.

Each flow needs only one match, so an all-pairs comparison is avoided. The same steps run at any data size:

1. Features unique to one flow can't overlap, so only their count matters. Flows with too many are filtered
   out, and flows that are otherwise identical are deduplicated into one *profile*.
2. Profiles are bucketed with MinHash LSH. A pair with similarity 0.8 has a 1 in 1,500 chance of sharing no bucket,
   and a pair at 0.3 has a 1 in 400 chance of sharing one. Every reported pair is verified exactly.
3. Each profile is compared with the anchor (one representative profile) of each of its buckets. This matches large
   groups of near-duplicates in linear time.
4. Profiles that remain unmatched are compared with all other profiles in their buckets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.operators.rows import explode_once, get_latest_by_key, skew_join
from planloom.session import register_module_by_value
from planloom.storage.scratch import Scratch

register_module_by_value(__name__)

BANDS, ROWS_PER_BAND = 40, 8

_PLAN_TEXTS_SQL = """
    flatten(array_compact(filter(nodes, node -> node.kind = 'Project').columns))
    || filter(nodes, node -> node.kind = 'Filter').condition
    || nodes.source
"""


def _ratio_at_least_sql(numerator: str, denominator: str, min_ratio: Fraction) -> str:
    return f"bigint({numerator}) * {min_ratio.denominator} >= bigint({denominator}) * {min_ratio.numerator}"


def _build_shared_feature_profiles(
    features: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``domain, size, shared, profile``, where ``shared`` lists features other flows also have, rarest first."""
    exploded = features.selectExpr(
        "domain", "size(features) AS size", "explode(features) AS feature"
    )
    shared_features = (
        exploded.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        skew_join(exploded, shared_features, ["feature"])
        .groupBy("domain", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, feature))).feature AS shared"
            )
        )
        .filter(_ratio_at_least_sql("size(shared)", "size", threshold))
        .selectExpr("*", "unhex(md5(to_json(struct(size, shared)))) AS profile")
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def buckets(profiles: DataFrame) -> DataFrame:
    """Return one ``profile, bucket`` row per MinHash band of each profile's ``shared`` features."""

    @F.arrow_udf("array<bigint>")
    def compute_band_hashes(feature_lists: pa.Array) -> pa.Array:
        features = feature_lists.flatten().to_numpy().view(np.uint64)
        sizes = feature_lists.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        bands = np.zeros((BANDS, len(feature_lists)), np.uint64)
        for i, seed in enumerate(
            _splitmix64_finalize(np.arange(BANDS * ROWS_PER_BAND, dtype=np.uint64))
        ):
            min_hashes = np.minimum.reduceat(
                _splitmix64_finalize(features ^ seed), offsets
            )
            bands[i % BANDS] = _splitmix64_finalize(bands[i % BANDS] + min_hashes)
        return pa.ListArray.from_arrays(
            np.arange(len(feature_lists) + 1) * BANDS, bands.T.ravel().view(np.int64)
        )

    banded = profiles.select("profile", compute_band_hashes("shared").alias("bands"))
    return explode_once(banded, "bands", "band", "bucket").drop("band")


def _add_other_prefix(df: DataFrame, *kept: str) -> DataFrame:
    return df.selectExpr(
        *(name if name in kept else f"{name} AS other_{name}" for name in df.columns)
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each profile's best candidate, if its exact Jaccard similarity meets ``threshold``."""
    pairs = candidates.select("profile", "other_profile").distinct()
    pairs = skew_join(
        skew_join(pairs, profiles, ["profile"]),
        _add_other_prefix(profiles),
        ["other_profile"],
    )
    matches = (
        pairs.filter("profile <> other_profile OR first <> last")
        .selectExpr("*", "size(array_intersect(shared, other_shared)) AS overlap")
        .filter(
            _ratio_at_least_sql("overlap", "size + other_size - overlap", threshold)
        )
        .selectExpr(
            "profile",
            "other_first",
            "other_last",
            "overlap / (size + other_size - overlap) AS similarity",
        )
    )
    return get_latest_by_key(matches, ["profile"], ["similarity", "other_first"])


def _find_similar_profiles(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``_verified`` row per profile that covers multiple flows or has a match in one of its buckets."""
    scratch = Scratch(profiles.sparkSession, "partners")
    index = scratch.save(buckets(profiles))
    anchor = F.expr("min_by(profile, xxhash64(bucket, profile)) AS other_profile")
    anchors = (
        index.groupBy("bucket")
        .agg(anchor, F.count("*").alias("members"))
        .filter("members > 1")
    )
    index = scratch.save(skew_join(index, anchors.drop("members"), ["bucket"]))
    self_pairs = profiles.filter("first <> last").selectExpr(
        "profile", "profile AS other_profile"
    )
    matched = scratch.save(
        _verified(index.drop("bucket").unionByName(self_pairs), profiles, threshold)
    )
    unmatched = index.select("bucket", "profile").join(matched, "profile", "left_anti")
    candidates = skew_join(
        unmatched, index.selectExpr("bucket", "profile AS other_profile"), ["bucket"]
    )
    return matched.unionByName(_verified(candidates, profiles, threshold))


def find_similar_flows(
    plans: DataFrame, min_similarity: float = 0.8, min_features: int = 5
) -> DataFrame:
    """Return ``domain, similar_domain, similarity`` for each current plan that has a near-duplicate.

    The LSH bands are tuned for a ``min_similarity`` of 0.7 or more; recall drops significantly below that.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    scratch = Scratch(plans.sparkSession, "similarity")
    features = plans.selectExpr(
        "domain",
        f"array_distinct(transform(array_compact({_PLAN_TEXTS_SQL}), text -> xxhash64(text))) AS features",
    )
    features = scratch.save(features).filter(f"size(features) >= {min_features}")
    flow_profiles = scratch.save(_build_shared_feature_profiles(features, threshold))
    domain_bounds = F.min("domain").alias("first"), F.max("domain").alias("last")
    profiles = scratch.save(
        flow_profiles.groupBy("profile", "size", "shared").agg(*domain_bounds)
    )
    return skew_join(
        flow_profiles, _find_similar_profiles(profiles, threshold), ["profile"]
    ).selectExpr(
        "domain",
        "IF(other_first = domain, other_last, other_first) AS similar_domain",
        "similarity",
    )
