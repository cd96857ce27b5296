"""Read the catalog URL, credentials and publishing options from the Spark config and the environment."""

import os
from dataclasses import replace

from pyspark.sql import SparkSession

from planloom.delivery.client import CatalogClient
from planloom.lineage.style import CLASSIC, LOSSLESS, Style

CONFIG_PREFIX = "spark.planloom.catalog"
PASSWORD_ENV_VAR = "PLANLOOM_CATALOG_PASSWORD"
STYLES = {"classic": CLASSIC, "lossless": LOSSLESS}


def configured_catalog(spark: SparkSession) -> CatalogClient | None:
    """The catalog that the session names in ``spark.planloom.catalog.url``, or None if it names none.

    ``.user`` is then required too; ``.maxSenders`` and ``.attempts`` are optional. The password comes from
    the environment, which keeps it out of command lines and event logs.
    """
    url = spark.conf.get(f"{CONFIG_PREFIX}.url", None)
    if not url:
        return None
    user = spark.conf.get(f"{CONFIG_PREFIX}.user", None)
    if not user or PASSWORD_ENV_VAR not in os.environ:
        raise ValueError(
            f"Publishing to {url} needs the setting {CONFIG_PREFIX}.user and ${PASSWORD_ENV_VAR}."
        )
    return CatalogClient(
        url,
        user,
        os.environ[PASSWORD_ENV_VAR],
        max_senders=int(spark.conf.get(f"{CONFIG_PREFIX}.maxSenders", "32")),
        attempts=int(spark.conf.get(f"{CONFIG_PREFIX}.attempts", "4")),
    )


def _get_config_choice[T](
    spark: SparkSession, name: str, choices: dict[str, T], default: T
) -> T:
    value = spark.conf.get(f"{CONFIG_PREFIX}.{name}", None)
    if value is not None and value not in choices:
        raise ValueError(
            f"{CONFIG_PREFIX}.{name} must be one of {', '.join(choices)}, not {value!r}."
        )
    return choices.get(value, default)


def get_configured_style(spark: SparkSession, default: Style) -> Style:
    """Return ``default``, overridden by the ``.style`` (classic or lossless) and ``.prefix`` settings."""
    return replace(
        _get_config_choice(spark, "style", STYLES, default),
        prefix=spark.conf.get(f"{CONFIG_PREFIX}.prefix", default.prefix),
    )


def is_masking_enabled(spark: SparkSession, default: bool) -> bool:
    """Return the ``.maskLiterals`` setting, which controls whether SQL literals are masked before publishing."""
    return _get_config_choice(
        spark, "maskLiterals", {"true": True, "false": False}, default
    )
