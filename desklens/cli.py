"""Run the jobs from the command line: ``python -m desklens <job> --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from desklens.plans import (
    backtesting,
    book_pricing,
    boosted_models,
    case_valuation,
    client_reports,
    consolidation,
    curve_building,
    desk_close,
    file_scoring,
    loading,
    model_audits,
    modelling,
    quote_ticks,
    recovered_study,
    restatement,
    study,
    tape_changes,
)
from desklens.session import build_session
from desklens.sources.tables import Source
from desklens.sources.workspace import scratch_scope
from desklens.streaming import jobs as streams

JOBS = (
    loading.ingest_trade_files,
    loading.load_tape,
    loading.recover_trades,
    tape_changes.merge_changes,
    tape_changes.refresh_totals,
    consolidation.consolidate_tape,
    restatement.report_restatements,
    client_reports.report_adversity,
    client_reports.report_client_pnl,
    modelling.train_models,
    modelling.tune_externalization,
    modelling.tune_shared_threshold,
    modelling.score_requests,
    file_scoring.score_trade_files,
    boosted_models.trace_boosting,
    boosted_models.export_boosted_models,
    model_audits.audit_date_splits,
    backtesting.backtest_strategies,
    backtesting.backtest_with_model,
    study.run_study,
    recovered_study.study_recovered_tape,
    loading.ingest_rate_files,
    quote_ticks.upsert_ticks,
    curve_building.check_curves,
    curve_building.build_swap_curves,
    curve_building.refit_swap_curves,
    book_pricing.check_swaps,
    book_pricing.value_swaps,
    book_pricing.project_cash_flows,
    book_pricing.shock_books,
    desk_close.close_desk,
    case_valuation.value_cases,
    streams.watch_trade_files,
    streams.watch_drop_folder,
    streams.watch_adversity,
    streams.watch_flow,
    streams.watch_resends,
    streams.watch_quotes,
    streams.watch_externalization,
    streams.watch_requests,
    streams.watch_ticks,
)

_MAX_DISPLAY_CHARS = 48
# argparse options for each supported parameter type. Parameters of other types keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    Source: {},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser(jobs: Sequence[Callable], program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported parameter."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "'")
        command_name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            command_name, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    program: str = "desklens",
) -> None:
    """Run a job, show the first rows of its result, and remove its intermediate tables."""
    arguments = vars(build_parser(jobs, program).parse_args(argv))
    job, spark = arguments.pop("job"), build_session()
    with scratch_scope(spark):
        job(spark, **arguments).show(truncate=_MAX_DISPLAY_CHARS)
