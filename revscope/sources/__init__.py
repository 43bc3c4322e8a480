"""Readers and writers: declared-schema table scans, CSV, typed ingest, report sinks."""

from revscope.sources.tables import (
    FEATURES_SCHEMA,
    PRODUCTS_SCHEMA,
    REVIEWS_SCHEMA,
    distinct_products,
    read_features,
    read_products,
    read_reviews,
    read_table,
)

__all__ = [
    "FEATURES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "REVIEWS_SCHEMA",
    "distinct_products",
    "read_features",
    "read_products",
    "read_reviews",
    "read_table",
]
