"""Streaming ingestion of CSV files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfline.plans.loading.ingest import append_lines
from shelfline.sources.delivery import (
    list_hidden_files,
    scan_delivery,
    with_line_positions,
)
from shelfline.sources.store import Draft, Store
from shelfline.streaming.runner import Pace, start_updates

log = logging.getLogger(__name__)


def start_file_ingest(
    source_dir: str, store: Store, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Append each new file under `source_dir` to the raw table exactly once, quarantining malformed lines."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        # Producers upload under hidden names and then rename, so hidden files must not fail a running stream.
        if hidden_files := list_hidden_files(store.spark, source_dir):
            log.warning(
                "Not loaded until they are renamed: %s", ", ".join(hidden_files)
            )
        append_lines(with_line_positions(batch_df), draft)

    return start_updates(
        scan_delivery(store.spark, source_dir, trigger_config.reader(store.spark)),
        store,
        process_batch,
        trigger_config,
    )
