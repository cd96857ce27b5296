"""Stub transports that simulate catalog responses, for dry runs without network access."""

import json

from planloom.delivery.client import CatalogClient, Request, Transport
from planloom.functions.json_text import outline
from planloom.session import register_module_by_value

register_module_by_value(__name__)

MAX_CONDITION_LENGTH = 1000


def accept_all(request: Request) -> tuple[int, str]:
    """Return 200 for every request."""
    return 200, '{"accepted":true}'


def refuse_malformed(request: Request) -> tuple[int, str]:
    """Return 400 if the body is missing or isn't strict JSON."""
    if outline(request.body or "") is None:
        return 400, '{"errorMessage":"the body is not JSON"}'
    return accept_all(request)


def refuse_long_conditions(request: Request) -> tuple[int, str]:
    """Return 413 for a filter whose condition exceeds ``MAX_CONDITION_LENGTH`` characters."""
    if len(request.body) > MAX_CONDITION_LENGTH and request.url.endswith("/entity"):
        condition = json.loads(request.body)["entity"]["attributes"].get(
            "condition", ""
        )
        if len(condition) > MAX_CONDITION_LENGTH:
            return 413, '{"errorMessage":"the condition is too long"}'
    return accept_all(request)


def stall_on_flows(request: Request) -> tuple[int, str]:
    """Return 503 on the first attempt for each flow entity; otherwise delegate to ``refuse_long_conditions``."""
    if (
        request.attempt == 1
        and request.url.endswith("/entity")
        and "_spark_flow_type" in request.body
    ):
        if json.loads(request.body)["entity"]["typeName"].endswith("_spark_flow_type"):
            return 503, '{"errorMessage":"try again"}'
    return refuse_long_conditions(request)


def refuse_lost_attributes(request: Request) -> tuple[int, str]:
    """Return 400 for a single-type update that drops an attribute from the existing definition."""

    def get_attribute_names(bundle: str) -> set[str]:
        ((definition,),) = json.loads(outline(bundle)).values()
        attribute_defs = definition.get("attributeDefs")
        names = (
            (attr.get("name") for attr in attribute_defs if isinstance(attr, dict))
            if isinstance(attribute_defs, list)
            else ()
        )
        return {name for name in names if isinstance(name, str)}

    if request.replaces is not None and get_attribute_names(
        request.replaces
    ) - get_attribute_names(request.body):
        return 400, '{"errorMessage":"attributes cannot be removed"}'
    return accept_all(request)


def make_stub_catalog(transport: Transport = accept_all) -> CatalogClient:
    """Create a catalog client backed by a stub transport that runs inside the sending tasks."""
    return CatalogClient(
        "https://catalog.invalid/api",
        "dry-run",
        "",
        transport,
        attempts=2,
        backoff_seconds=0,
    )
