"""Compaction for tables that receive streaming or frequent batch appends."""

from collections import Counter

from parcelhouse.sources.tables import Table


def compact(table: Table, max_writes_per_day: int = 1) -> set[str]:
    """Compact date partitions that exceed `max_writes_per_day` and return their dates. Row data is unchanged."""
    base_version = table.version()
    fragmented_dates = {
        day
        for day, write_count in Counter(base_version.folder_days).items()
        if write_count > max_writes_per_day
    }
    if fragmented_dates:
        table.replace_days(
            table.read(fragmented_dates, base_version),
            fragmented_dates,
            base=base_version,
        )
    return fragmented_dates
