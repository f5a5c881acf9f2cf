"""Adverse trade rates by client, side and horizon."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from desklens.functions.frames import (
    by_horizon,
    named,
    explode_records,
    explode_by_horizon,
    with_horizons,
)
from desklens.functions.markouts import HORIZONS, horizon_column_sql, is_adverse
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.filesystem import join_path, read_json, write_json
from desklens.sources.workspace import materialize, new_scratch_path

# Pooled and per-horizon rate features, each mapped to its grouping level.
POOLED_RATES = {
    "client_adverse_rate": "client",
    "client_side_adverse_rate": "client_side",
}
HORIZON_RATES = {
    "client_tau_adverse_rate": "client",
    "client_side_tau_adverse_rate": "client_side",
    "side_tau_adverse_rate": "side",
}
RATE_FEATURES = (
    "client_adverse_rate",
    "client_tau_adverse_rate",
    "client_side_adverse_rate",
    "client_side_tau_adverse_rate",
    "side_tau_adverse_rate",
)

_COUNT_COLUMNS = ("trades", *(f"adverse_{tau}" for tau in HORIZONS))


def adverse_counts(train: DataFrame) -> DataFrame:
    """Count trades, and adverse trades per horizon, for every ``grouping`` and key combination.

    Trades with a null client or side are excluded from the groupings that use that key.
    """
    by_client = F.grouping("client") == 0
    by_side = F.grouping("side") == 0
    grouping = (
        F.when(by_client & by_side, "client_side")
        .when(by_client, "client")
        .when(by_side, "side")
        .otherwise("overall")
    )
    has_null_key = (by_client & F.col("client").isNull()) | (
        by_side & F.col("side").isNull()
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    cube = _count_adverse_trades(train, "client", "side").cube("client", "side")
    counts = cube.agg(
        grouping.alias("grouping"), has_null_key.alias("lacks_key"), *sums
    )
    return counts.where("NOT lacks_key").drop("lacks_key")


def rate_table(counts: DataFrame) -> DataFrame:
    """Unpivot :func:`adverse_counts` to one row per level and key, with observations and rate."""
    grouping = F.col("grouping")
    trade_count = F.col("trades")
    pooled_record = {
        "rate_level": grouping,
        "tau": F.lit(None).cast("int"),
        "observations": trade_count * len(HORIZONS),
        "rate": _pooled_rate(),
    }
    level = F.concat(grouping, F.lit("_tau"))
    horizon_records = [
        {
            "rate_level": level,
            "tau": tau,
            "observations": trade_count,
            "rate": _horizon_rate(tau),
        }
        for tau in HORIZONS
    ]
    return (
        counts.select(
            "client", "side", explode_records([pooled_record, *horizon_records])
        )
        .where("rate_level NOT IN ('overall_tau', 'side')")
        .select("rate_level", "client", "side", "tau", "observations", "rate")
    )


@dataclass(frozen=True)
class AdverseRates:
    """Adverse rates fitted on the training set. A training trade's rates include its own label.

    ``clients`` has one row per client, with its per-side rates in a map. ``sides`` is stored and
    sized separately. The tape is therefore shuffled at most once, regardless of client cardinality.
    """

    clients: Lookup
    sides: Lookup
    by_horizon: dict[int, float]
    overall: float | None

    @classmethod
    def fit(cls, train: DataFrame, folder: str | None = None) -> "AdverseRates":
        spark = train.sparkSession
        counts = materialize(adverse_counts(train))
        folder = folder or new_scratch_path(spark, "adverse-rates")
        rates = counts.withColumn(
            "rates", F.array(_pooled_rate(), *map(_horizon_rate, HORIZONS))
        )
        side_entries = F.collect_list(
            F.when(F.isnotnull("side"), F.struct("side", "rates"))
        )
        clients = rates.where("client IS NOT NULL").groupBy("client")
        clients = clients.agg(
            F.max(F.when(F.isnull("side"), F.col("rates"))).alias("_client"),
            F.map_from_entries(side_entries).alias("_client_sides"),
        )
        sides = rates.where("grouping = 'side'").selectExpr("side", "rates AS _side")
        clients, sides, overall_row = run_concurrently(
            spark,
            lambda: Lookup.store(clients, join_path(folder, "clients")),
            lambda: Lookup.store(sides, join_path(folder, "sides")),
            lambda: rates.where("grouping = 'overall'").first(),
        )
        overall, *horizon_rates = overall_row.rates if overall_row else [None]
        write_json(
            spark,
            join_path(folder, "overall.json"),
            {"rates": [overall, *horizon_rates]},
        )
        return cls(clients, sides, dict(zip(HORIZONS, horizon_rates)), overall)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdverseRates":
        clients, sides = (
            Lookup.open(spark, join_path(folder, name)) for name in ("clients", "sides")
        )
        overall, *horizon_rates = read_json(spark, join_path(folder, "overall.json"))[
            "rates"
        ]
        return cls(clients, sides, dict(zip(HORIZONS, horizon_rates)), overall)

    def attach(self, trades: DataFrame, id_column: str = "trade_id") -> DataFrame:
        """Add the pooled rates, and the per-horizon rates as ``<feature>_<tau>`` columns.

        The joins run once per trade, before exploding by horizon. Null keys and keys unseen in
        training fall back to the overall rate.
        """
        joined = self.clients.attach(trades, ["client"], id_column)
        joined = self.sides.attach(joined, ["side"], id_column)
        joined = joined.withColumn(
            "_client_side", F.try_element_at("_client_sides", "side")
        )

        def get_rate(grouping: str, index: int) -> Column:
            return F.coalesce(F.col(f"_{grouping}")[index], F.lit(self.overall))

        rates = {name: get_rate(grouping, 0) for name, grouping in POOLED_RATES.items()}
        for name, grouping in HORIZON_RATES.items():
            rates |= {
                f"{name}_{tau}": get_rate(grouping, i)
                for i, tau in enumerate(HORIZONS, 1)
            }
        return joined.select(*trades.columns, *named(rates))


def rate_features(trades: DataFrame, rates: AdverseRates) -> DataFrame:
    """Return one row per trade and horizon, with its five adverse rate features."""
    exploded = with_horizons(rates.attach(trades))
    return exploded.withColumns(
        {name: F.expr(horizon_column_sql(f"{name}_")) for name in HORIZON_RATES}
    )


def prior_day_rates(timestamped_trades: DataFrame) -> DataFrame:
    """Compute each client's point-in-time adverse rate as of the start of each date it traded.

    A client's first date falls back to the rate over all earlier trades. The window partitions and
    the broadcast table of tape-wide rates hold one row per date.
    """
    daily_counts = materialize(
        _count_adverse_trades(timestamped_trades, "client", "trade_day")
    )

    def sum_prior_days(counts: DataFrame, *keys: str) -> DataFrame:
        date_window = Window.partitionBy(*keys).orderBy("trade_day")
        prior_days_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        sums = [
            F.sum(name).over(prior_days_window).alias(name) for name in _COUNT_COLUMNS
        ]
        return counts.select(*keys, "trade_day", *sums)

    tape_counts = daily_counts.groupBy("trade_day").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    tape_rates = sum_prior_days(tape_counts).select(
        "trade_day", *by_horizon("tape_rate", _horizon_rate)
    )
    client_counts = sum_prior_days(daily_counts.where("client IS NOT NULL"), "client")
    return explode_by_horizon(
        client_counts.join(F.broadcast(tape_rates), "trade_day"),
        ["client", "trade_day"],
        lambda tau: {
            "prior_trades": F.coalesce("trades", F.lit(0)),
            "rate": F.coalesce(_horizon_rate(tau), F.col(f"tape_rate_{tau}")),
        },
    )


def _count_adverse_trades(trades: DataFrame, *keys: str) -> DataFrame:
    adverse_sums = by_horizon("adverse", lambda tau: F.sum(is_adverse(tau)))
    return trades.groupBy(*keys).agg(F.count("*").alias("trades"), *adverse_sums)


def _horizon_rate(tau: int) -> Column:
    return F.expr(f"adverse_{tau} / trades")


def _pooled_rate() -> Column:
    adverse_sum_sql = " + ".join(f"adverse_{tau}" for tau in HORIZONS)
    return F.expr(f"({adverse_sum_sql}) / (trades * {len(HORIZONS)})")
