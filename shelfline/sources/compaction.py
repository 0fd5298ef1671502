"""Small-file compaction by rewriting a table into fewer files."""

from collections.abc import Iterable

from shelfline.sources.store import Draft


def compact_tables(draft: Draft, tables: Iterable[str]) -> None:
    """Rewrite each table to one new folder, preserving its rows and bucketing. Earlier versions keep their files."""
    for table in tables:
        df = draft.read(table)
        buckets = draft.buckets(table)
        draft.replace(table, df if buckets else df.hint("rebalance"), buckets)
