"""Streaming ingestion of CSV files from a landing directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coopwatch.functions.parsing import TIME_FORMAT
from coopwatch.operators.ingest import (
    validate_headers,
    parse_uploads,
    find_new_readings,
)
from coopwatch.plans.load import REFUSED_FILES, bad_headers, hidden_files, log_refusals
from coopwatch.runtime import cached
from coopwatch.schema import READINGS_SCHEMA
from coopwatch.sources.csv_files import select_file_lines, with_line_numbers
from coopwatch.sources.tables import Table
from coopwatch.streaming.feed import BatchPartitionedTable, FileFeed

logger = logging.getLogger(__name__)


def start_upload_loader(
    spark: SparkSession, feed: FileFeed, target: Table, time_format: str = TIME_FORMAT
) -> StreamingQuery:
    """Append each distinct reading from incoming files to ``target`` exactly once.

    Readings are deduplicated against the target table. This detects arbitrarily late duplicates
    without keeping per-reading streaming state, and a replayed batch appends only the rows that
    are still missing. Use :func:`get_rejected_files` to list rejected files.
    """
    feed_id = feed.identity(spark)
    log_refusals(hidden_files(spark, feed.source_dir))

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        uploads = with_line_numbers(lines)
        with cached(validate_headers(uploads)) as headers:
            _get_rejected_files_table(feed).put(
                f"{feed_id}_{batch_id}", log_refusals(bad_headers(headers))
            )
            parsed_df = parse_uploads(uploads, headers, time_format)
        with cached(parsed_df.select(*READINGS_SCHEMA)) as readings:
            n_added = target.append(
                find_new_readings(
                    readings, target.read_as(lines.sparkSession, READINGS_SCHEMA)
                )
            )
        logger.info("Batch %d added %d readings", batch_id, n_added)

    return feed.start(
        select_file_lines(feed.reader(spark).text(feed.source_dir), feed.source_dir),
        load_batch,
    )


def get_rejected_files(spark: SparkSession, feed: FileFeed) -> DataFrame:
    """Return files rejected for invalid headers, plus hidden files currently skipped because of their names."""
    return (
        _get_rejected_files_table(feed)
        .read_as(spark, REFUSED_FILES)
        .union(hidden_files(spark, feed.source_dir))
    )


def _get_rejected_files_table(feed: FileFeed) -> BatchPartitionedTable:
    return BatchPartitionedTable(f"{feed.state_dir}/refused")
