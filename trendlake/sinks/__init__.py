"""Writers for Silver and Gold datasets and their catalog registration."""

from trendlake.sinks.parquet import (
    DATE_PARTS,
    read_gold,
    recover_partitions,
    refresh_gold,
    register_partitioned_table,
    with_date_parts,
    write_gold,
    write_partitioned,
    write_silver,
)

__all__ = [
    "DATE_PARTS",
    "read_gold",
    "recover_partitions",
    "refresh_gold",
    "register_partitioned_table",
    "with_date_parts",
    "write_gold",
    "write_partitioned",
    "write_silver",
]
