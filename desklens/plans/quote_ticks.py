"""Incrementally update stored curve quotes from partial, late-arriving and duplicate ticks."""

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.frames import find_missing_rows
from desklens.operators.rates.ticks import (
    QUOTE_KEYS,
    TICK_HISTORY_FIELDS,
    apply_ticks,
    deduplicate_ticks,
    initialize_quotes,
)
from desklens.operators.scale.lookup import Lookup
from desklens.sources.filesystem import join_path
from desklens.sources.tables import SCHEMAS, Source, columns_to_ddl, open_table
from desklens.sources.versioned import (
    AppendOnlyTable,
    KeyedTable,
    partition_by_id_range,
)

CURVE_PARTITION_EXPR = partition_by_id_range("curve_id", ids=1024)


class QuoteStore:
    """A versioned quote table that applies ticks idempotently, regardless of order or batching.

    Each batch first logs its new ticks and then commits the affected quotes, as the next version
    of each table. If a run fails between the two commits, the next one replays the log. A batch
    reads only the partitions containing its tick ids and curves.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = columns_to_ddl({**SCHEMAS["curve_quotes"], **TICK_HISTORY_FIELDS})
        self.table = KeyedTable(
            spark,
            join_path(base_dir, "quotes"),
            schema,
            QUOTE_KEYS,
            CURVE_PARTITION_EXPR,
        )
        schema = columns_to_ddl(SCHEMAS["quote_ticks"])
        self.log = KeyedTable(
            spark,
            join_path(base_dir, "ticks"),
            schema,
            ["tick_id"],
            partition_by_id_range("tick_id"),
        )
        self.unknown = AppendOnlyTable(
            spark, join_path(base_dir, "unknown_ticks"), schema
        )

    def seed(self, quotes: DataFrame) -> None:
        """Initialize the table with the opening quotes. No-op if already initialized."""
        self.table.commit(0, initialize_quotes(quotes))

    def apply(self, ticks: DataFrame, version: int | None = None) -> None:
        """Apply unseen ticks and commit them as ``version``, which defaults to the next version."""
        log_version = self.log.next_version() if version is None else version - 1
        self.log.commit(
            log_version, self.log.unseen(deduplicate_ticks(ticks), before=log_version)
        )
        for pending_version in range(self.table.next_version(), log_version + 2):
            new_ticks = self.log.changes(pending_version - 1)
            affected_keys = new_ticks.select(*QUOTE_KEYS).distinct()
            quotes = self.table.matching(affected_keys)
            unmatched_keys = Lookup.store(
                find_missing_rows(quotes, affected_keys, QUOTE_KEYS)
            )
            self.unknown.append(
                pending_version,
                unmatched_keys.attach(new_ticks, QUOTE_KEYS, "tick_id", "inner"),
            )
            self.table.commit(pending_version, apply_ticks(quotes, new_ticks, "inner"))

    def quotes(self) -> DataFrame:
        """Return the current quotes, with the count and latest time of ticks that had a rate."""
        return self.table.read().select(*SCHEMAS["curve_quotes"], "ticks", "updated_at")

    def unknown_ticks(self) -> DataFrame:
        """Return the ticks quarantined because no quote matches their curve and pillar."""
        return self.unknown.read(before=self.table.next_version())


def upsert_ticks(
    spark: SparkSession, quotes: Source, ticks: Source, output_dir: str
) -> DataFrame:
    """Apply ticks to the stored quotes and return them, seeding from ``quotes`` on the first run."""
    store = QuoteStore(spark, output_dir)
    store.seed(open_table(spark, quotes, "curve_quotes"))
    store.apply(open_table(spark, ticks, "quote_ticks"))
    return store.quotes()
