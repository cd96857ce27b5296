"""Data quality checks for the request queue. Each function takes rows of ``catalog_requests``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.catalog.posts import (
    ATTRIBUTES,
    POST_ORDER,
    entity_posts,
    parse_requests,
    references,
    get_relationship_posts,
)
from planloom.functions.strict_json import get_json_keys
from planloom.lineage.style import CLASSIC, Style
from planloom.operators.rows import skew_join
from planloom.storage.scratch import saved
from planloom.typedefs.builtin import CATALOG_ATTRIBUTES
from planloom.typedefs.hierarchy import filter_declared_attributes


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests that the catalog would reject, with the first matching rejection reason."""
    rejected = parse_requests(requests).filter("reason IS NOT NULL")
    return rejected.select("request_id", "endpoint", "domain", "reason").distinct()


def find_unresolved_references(request_refs: DataFrame) -> DataFrame:
    """Run the ``find_dangling_references`` check on rows that already have ``posted_name`` and a ``references`` map."""
    order_key = F.struct(*POST_ORDER)
    first_posts = (
        request_refs.filter("posted_name IS NOT NULL")
        .groupBy(F.col("posted_name").alias("referenced_name"))
        .agg(F.min(order_key).alias("first_post"))
    )
    refs = request_refs.select(
        order_key.alias("use"), F.explode("references").alias("member", "names")
    ).selectExpr("use", "member", "explode(names) AS referenced_name")
    return (
        skew_join(refs, first_posts, ["referenced_name"], "left")
        .filter("first_post IS NULL OR first_post >= use")
        .selectExpr(
            "use.request_id",
            "member",
            "referenced_name",
            "IF(first_post IS NULL, 'never_posted', 'posted_later') AS reason",
        )
        .distinct()
    )


def find_dangling_references(requests: DataFrame) -> DataFrame:
    """Return references to entities that no earlier request posted, indicating whether they are posted later."""
    request_refs = parse_requests(
        requests.filter("endpoint IN ('entity', 'relationship')")
    ).select(
        *POST_ORDER,
        F.expr("IF(reason IS NULL, qualified_name, NULL) AS posted_name"),
        references().alias("references"),
    )
    return find_unresolved_references(saved(request_refs, "mentions"))


def find_type_violations(requests: DataFrame, types: DataFrame) -> DataFrame:
    """Find posts with an unknown type or with attributes that their type neither declares nor inherits.

    ``types`` is the output of ``typedefs.hierarchy.get_current_types``.
    """
    attribute_names = F.array_except(
        get_json_keys("json", ATTRIBUTES), F.lit(list(CATALOG_ATTRIBUTES))
    )
    posts = entity_posts(requests).select(
        "request_id", "type_name", attribute_names.alias("members")
    )
    candidates = skew_join(
        posts, types.selectExpr("type_name", "true AS known"), ["type_name"], "left"
    ).selectExpr(
        "request_id",
        "explode(IF(known, members, array(''))) AS attribute_name",
        "type_name",
        "IF(known, 'undeclared_attribute', 'unknown_type') AS violation",
    )
    candidates = saved(candidates, "suspects")
    join_keys = ["type_name", "attribute_name"]
    posted_attrs = saved(
        candidates.filter("violation = 'undeclared_attribute'")
        .select(*join_keys)
        .distinct(),
        "posted",
    )
    violations = skew_join(
        candidates,
        filter_declared_attributes(posted_attrs, types),
        join_keys,
        "left_anti",
    )
    return violations.select(*candidates.columns).distinct()


def find_duplicate_posts(requests: DataFrame) -> DataFrame:
    """Return entities posted more than once in a run, flagging whether the request bodies differ."""
    posts = entity_posts(requests).selectExpr(
        "run_id",
        "qualified_name",
        "seq",
        "request_id",
        "unhex(sha2(body, 256)) AS digest",
    )
    return (
        posts.distinct()
        .groupBy("run_id", "qualified_name")
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("count(DISTINCT digest) AS bodies"),
            F.expr("count(DISTINCT digest) > 1 AS overwritten"),
            F.expr("max(struct(seq, request_id)).request_id AS last_request_id"),
        )
        .filter("posts > 1")
    )


def find_parent_conflicts(requests: DataFrame, style: Style = CLASSIC) -> DataFrame:
    """Return processes with multiple parents, flagging whether the conflict occurs within a single run."""
    posts = get_relationship_posts(requests).filter(
        F.col("type_name") == style.relationship_type
    )
    parent_links = posts.groupBy(
        F.col("end2").alias("child"), "run_id", F.col("end1").alias("parent")
    ).agg(F.max(F.struct(*POST_ORDER)).alias("last_post"))
    return (
        parent_links.groupBy("child")
        .agg(
            F.expr("count(DISTINCT parent) AS parents"),
            F.expr("max_by(parent, last_post) AS latest_parent"),
            F.expr("count(*) > count(DISTINCT run_id) AS within_run"),
        )
        .filter("parents > 1")
    )
