"""Type-1 merge of a subscriber batch into the subscriber dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.expressions import non_blank
from starmart.operators import dimensions as dims


def apply_subscriber_batch(current: DataFrame, geo: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into the stored subscriber dimension ``current``.

    The batch is checked for repeated IDs before anything changes; its new
    places are added to the geography first, then every batch row overwrites
    its subscriber (NULLs included) while known IDs keep their keys. Returns
    (new dimension, new geography).
    """
    rows = batch.filter(non_blank("subscriber_id"))
    dims.require_unique(rows, "subscriber_id", "subscriber batch")
    new_geo = dims.dim_geo_incremental(geo, rows).drop("is_new")
    resolved = dims.resolve_geo(rows, new_geo)
    attrs = [*dims.SUBSCRIBER_ATTRS, "geo_key"]
    merged = dims.upsert_type1(current, resolved, "subscriber_id", "subscriber_key", attrs)
    return merged.select("subscriber_key", "subscriber_id", *attrs), new_geo


def publish_subscriber_batch(spark, root: str, current: DataFrame, geo: DataFrame, batch: DataFrame):
    """Apply ``batch`` and publish the result as a new version under ``root``.

    The batch is validated first, the new geography and dimension are written
    to a fresh version folder, and only then is the version published,
    so readers see either the old or the new version, never a mix. Returns the
    published (dimension, geography) read back from storage.
    """
    import uuid

    from starmart.plans.warehouse import publish_version

    new_dim, new_geo = apply_subscriber_batch(current, geo, batch)
    version = f"v-{uuid.uuid4().hex}"
    new_geo.write.mode("error").parquet(f"{root}/{version}/dim_geo")
    new_dim.write.mode("error").parquet(f"{root}/{version}/dim_subscriber")
    publish_version(spark, root, version)
    return (spark.read.parquet(f"{root}/{version}/dim_subscriber"), spark.read.parquet(f"{root}/{version}/dim_geo"))
