"""Reconcile each day's trades as of end of day (midnight) with their final state.

A trade has one version from the tape and one per change. Rather than merging the changes once per
date, each version gets a validity interval from the day it became known to the day it was
superseded. That interval determines which views include it, so only changed trades need matching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, explode_by_horizon, unpivot_horizons
from desklens.functions.markouts import HORIZONS, pnl
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.scale.lookup import Lookup
from desklens.sources.tables import TRADE_FIELDS
from desklens.sources.workspace import materialize

_KEYS = ("trade_day", "client", "trade_id")
_VIEWS = ("first", "final")

# SQL templates for a trade's PnL components at one horizon. PnL is null in a view without the trade.
_PNL_COMPONENTS = {
    "first_pnl": "first_{0}",
    "added_pnl": "if(in_first, null, final_{0})",
    "removed_pnl": "if(in_final, null, first_{0})",
    "amended_pnl": "final_{0} - first_{0}",
    "final_pnl": "final_{0}",
}


def build_trade_views(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per date, client and trade in either view, with each view's PnL per horizon.

    ``trades`` must have ``received_at``, and all ``changes`` must have a valid ``change_kind``. A
    trade moved to another date or client is in the final view under its new key only.
    """
    versions = materialize(_get_end_of_day_versions(changes))
    first_change_dates = versions.groupBy("trade_id").agg(
        F.min("known_on").alias("replaced_on")
    )
    originals = trades.select(
        "trade_id", *TRADE_FIELDS, F.to_date("received_at").alias("known_on")
    )
    originals = Lookup.store(first_change_dates).attach(
        originals, ["trade_id"], "trade_id"
    )

    non_cancelled = versions.where("NOT cancelled").drop("cancelled")
    changed = _pivot_views(
        originals.where("replaced_on IS NOT NULL").unionByName(non_cancelled)
    )
    merge_exprs = (F.max(name).alias(name) for name in changed.drop(*_KEYS).columns)
    merged = changed.groupBy(*_KEYS).agg(
        *merge_exprs, (F.count("*") > 1).alias("is_amended")
    )
    unchanged = _pivot_views(originals.where("replaced_on IS NULL"))
    return materialize(merged).unionByName(
        unchanged.withColumn("is_amended", F.lit(False))
    )


def restated_trades(views: DataFrame) -> DataFrame:
    """Return ``added``, ``removed`` and ``amended`` trades, with first and final PnL per horizon."""
    restatement_type = F.expr(
        "CASE WHEN NOT in_first THEN 'added' WHEN NOT in_final THEN 'removed'"
        " WHEN is_amended THEN 'amended' END"
    )
    return explode_by_horizon(
        views.where(restatement_type.isNotNull()),
        [*_KEYS, restatement_type.alias("restatement")],
        lambda tau: {f"{view}_pnl": F.col(f"{view}_{tau}") for view in _VIEWS},
    )


def reconcile_pnl(views: DataFrame) -> DataFrame:
    """Aggregate first PnL, restatement adjustments and final PnL by date, client and horizon."""
    sums = [
        F.expr(f"nvl(sum({template.format(tau)}), 0) AS {name}_{tau}")
        for name, template in _PNL_COMPONENTS.items()
        for tau in HORIZONS
    ]
    counts = (F.count_if(f"in_{view}").alias(f"{view}_trades") for view in _VIEWS)
    daily_totals = views.groupBy("trade_day", "client").agg(*counts, *sums)
    return unpivot_horizons(
        daily_totals, daily_totals.columns[:4], *_PNL_COMPONENTS
    ).select(
        *("trade_day", "client", "tau", "first_trades", "first_pnl"),
        *("added_pnl", "removed_pnl", "amended_pnl", "final_trades", "final_pnl"),
    )


def _get_end_of_day_versions(changes: DataFrame) -> DataFrame:
    """Keep the latest change per trade and day, so the window has at most one row per date."""
    version = F.struct(
        *TRADE_FIELDS, (F.col("change_kind") == "cancel").alias("cancelled")
    )
    latest_version = F.max_by(version, F.struct("changed_at", "change_id")).alias(
        "version"
    )
    daily_versions = changes.groupBy(
        "trade_id", F.to_date("changed_at").alias("known_on")
    ).agg(latest_version)
    replaced_on = F.lead("known_on").over(
        Window.partitionBy("trade_id").orderBy("known_on")
    )
    return daily_versions.select(
        "trade_id", "version.*", "known_on", replaced_on.alias("replaced_on")
    )


def _pivot_views(versions: DataFrame) -> DataFrame:
    def build_pnl_columns(view: str) -> list[Column]:
        return by_horizon(
            view, lambda tau: F.when(F.col(f"in_{view}"), F.zeroifnull(pnl(tau)))
        )

    flagged = get_timestamped_trades(versions).selectExpr(
        "*",
        "nvl(known_on <= trade_day, false) AND nvl(replaced_on > trade_day, true) AS in_first",
        "replaced_on IS NULL AS in_final",
    )
    visible_versions = flagged.where("in_first OR in_final")
    return visible_versions.select(
        *_KEYS,
        "in_first",
        "in_final",
        *build_pnl_columns("first"),
        *build_pnl_columns("final"),
    )
