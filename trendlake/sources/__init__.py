"""Readers: Parquet tables, unified Silver, and landed (Bronze) files."""

from trendlake.sources.silver import (
    conform_source,
    narrow_unified_silver,
    publish_view,
    silver_sources,
    unified_silver,
    unify_sources,
)
from trendlake.sources.tables import read_table, scan_parquet, table_path

__all__ = [
    "conform_source",
    "narrow_unified_silver",
    "publish_view",
    "read_table",
    "scan_parquet",
    "silver_sources",
    "table_path",
    "unified_silver",
    "unify_sources",
]
