"""The command line: one subcommand per job, all working in the same output folder."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from yieldframe.domain import REPORTING_YEARS, STAPLE_CROPS
from yieldframe.models.regressors import MODELS
from yieldframe.models.saved import DEFAULT_MODEL, load_saved_model, load_saved_models
from yieldframe.operators.cleaning import (
    FILL_STRATEGIES,
    OUTLIER_METHODS,
    CleaningRules,
)
from yieldframe.operators.rows import Selection
from yieldframe.operators.scaling import METHODS
from yieldframe.operators.trends import FUTURE_YEARS
from yieldframe.plans import (
    cleaning,
    dashboard,
    drops,
    end_to_end,
    exploration,
    features,
    forecasting,
    integration,
    model_versions,
    predicting,
    release,
    scaling,
    scoring,
    streams,
    training,
    tuning,
    whatif,
)
from yieldframe.plans.trial_runs import QUICK_MODELS, QUICK_SEARCHES
from yieldframe.plans.workspace import CLEANED, INTEGRATED, Workspace
from yieldframe.runtime import build_session
from yieldframe.sources.catalogue import SOURCES
from yieldframe.sources.versions import LATEST

Options = argparse.Namespace
Job = Callable[[Workspace, Options], DataFrame | None]

STREAMS = {
    "panel": streams.stream_panel_merge,
    "risk": streams.stream_risk_monitor,
    "requests": streams.stream_whatif_scoring,
    "indicators": streams.stream_indicator_cache,
    "hydrology": streams.stream_hydrology_means,
}


def integrate(workspace: Workspace, options: Options) -> DataFrame:
    """Merge the sources into the integrated table and publish it."""
    return integration.run_integration(
        workspace, options.data, options.crops, options.skip
    )


def load(workspace: Workspace, options: Options) -> DataFrame:
    """Integrate and publish the CSV exports in the raw/ and cache/ folders of --data."""
    return drops.run_folder_build(workspace, options.data)


def review(workspace: Workspace, options: Options) -> DataFrame:
    """Compare each drop's build with the one before its newest file landed, or else two stored builds."""
    if options.versions:
        return drops.compare_drop_versions(workspace, *options.versions)
    return drops.review_drop_refresh(workspace.spark, options.data, workspace.root.path)


def clean(workspace: Workspace, options: Options) -> DataFrame:
    """Clean the raw panel in --data, or else the stored integrated table."""
    bounds = {name: (float(low), float(high)) for name, low, high in options.bound}
    rules = CleaningRules(options.fill, options.outliers, options.threshold, bounds)
    if options.data:
        return cleaning.run_cleaning(
            workspace, cleaning.read_raw_reports(workspace.spark, options.data), rules
        )
    return cleaning.run_cleaning(
        workspace, end_to_end.as_panel(workspace.tables.table(INTEGRATED)), rules
    )


def scale(workspace: Workspace, options: Options) -> DataFrame:
    """Scale the cleaned table and store the scaler."""
    return scaling.run_scaling(workspace, options.method)


def explore(workspace: Workspace, options: Options) -> DataFrame:
    """Profile the raw panel."""
    return exploration.explore_raw_panel(
        workspace.spark, options.data, workspace.root.path
    )


def engineer(workspace: Workspace, _: Options) -> DataFrame:
    """Derive the features from the cleaned table."""
    return features.run_features(workspace)


def train(workspace: Workspace, options: Options) -> DataFrame:
    """Train, validate and store the three regressors."""
    return training.run_training(workspace, QUICK_MODELS if options.quick else MODELS)


def retrain(workspace: Workspace, options: Options) -> DataFrame:
    """Train a new version of one model on the raw panel in --data, unless input and settings are as before."""
    settings = (QUICK_MODELS if options.quick else MODELS)[options.model]
    moment = options.as_of or datetime.now(timezone.utc)
    outcome = model_versions.run_retraining(
        workspace, options.data, moment, options.model, settings
    )
    return model_versions.run_report(workspace, [outcome], options.model)


def blend(workspace: Workspace, options: Options) -> DataFrame:
    """Store every row's out-of-fold prediction by the three regressors and their blend."""
    models = QUICK_MODELS if options.quick else MODELS
    return training.run_out_of_fold(
        workspace, training.load_engineered_data(workspace), models
    )


def tune(workspace: Workspace, options: Options) -> DataFrame:
    """Search forest and boosting settings, resuming a search that was stopped."""
    return tuning.run_tuning(
        workspace, QUICK_SEARCHES if options.quick else tuning.Searches()
    )


def explain(workspace: Workspace, options: Options) -> DataFrame:
    """Rank a model's features by their Shapley values."""
    if options.trained:
        return training.run_trained_explanation(
            workspace, options.model, options.version
        )
    trees = load_saved_model(workspace.spark, options.data, options.model)
    return scoring.run_explanation(
        workspace, workspace.tables.table(CLEANED), trees
    ).ranking


def forecast(workspace: Workspace, options: Options) -> DataFrame:
    """Forecast yields per scenario: worldwide with a saved model, or per country with the trained ones."""
    if options.trained:
        return predicting.run_country_forecasts(
            workspace,
            options.data,
            options.model,
            options.crops,
            options.years,
            options.level,
            options.version,
        )
    trees = load_saved_model(workspace.spark, options.data, options.model)
    return forecasting.run_forecast(
        workspace, workspace.tables.table(CLEANED), trees, options.years
    )


def backtest(workspace: Workspace, options: Options) -> DataFrame:
    """Forecast from the reports up to a past year, and compare with the yields reported since."""
    models = QUICK_MODELS if options.quick else MODELS
    root = workspace.root.path
    return predicting.backtest_yield_forecast(
        workspace.spark, options.data, root, models, options.last_year
    )


def validate(workspace: Workspace, options: Options) -> None:
    """Check a stored table and the saved models before a release; fail if they may not be released."""
    models = load_saved_models(workspace.spark, options.data, missing_ok=True)
    checks = release.release_checks(workspace.tables.table(options.table), models)
    report = workspace.save_summary("release_checks", checks)
    report.show(report.count())
    if not report.first().releasable:
        raise SystemExit(
            f"The {options.table} table and the saved models may not be released."
        )


def refresh(workspace: Workspace, options: Options) -> DataFrame:
    """Write the dashboard's tables for a selection of the cleaned table."""
    return dashboard.run_dashboard(
        workspace, Selection(options.countries, options.crops, tuple(options.years))
    )


def answer(workspace: Workspace, options: Options) -> DataFrame:
    """Answer what-if requests with the models that they name."""
    if not options.trained:
        return whatif.run_whatif_requests(
            workspace, workspace.tables.table(CLEANED), options.data
        )
    history = None if workspace.model_store.tags() else workspace.tables.table(CLEANED)
    return predicting.run_trained_answers(
        workspace, options.data, options.version, history
    )


def score(workspace: Workspace, options: Options) -> DataFrame:
    """Predict the yield of what-if requests with a model trained here."""
    return training.run_request_scoring(
        workspace, options.data, options.model, options.version
    )


def replay(workspace: Workspace, options: Options) -> DataFrame:
    """Replay a stored table through one of the streams."""
    return STREAMS[options.stream](workspace.spark, options.data, workspace.root.path)


def run(workspace: Workspace, options: Options) -> DataFrame | None:
    """Go from the sources to a forecast, resuming at the first stage that is unfinished or out of date."""
    settings = (QUICK_MODELS if options.quick else MODELS)[DEFAULT_MODEL]
    unfinished = partial(
        end_to_end.unfinished_stages, workspace, options.data, settings
    )
    end_to_end.run_stages(
        workspace, options.data, options.stages or unfinished(), settings
    )
    return None if unfinished() else workspace.tables.table(end_to_end.FORECAST)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Parsed options carry the chosen ``job``."""
    parser = argparse.ArgumentParser(
        prog="yieldframe", description="Climate and crop-yield jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job, reads_data: bool = True) -> Callable[..., object]:
        """Add the subcommand that is named after ``job``, and return the function that adds its options."""
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        option = subparser.add_argument
        if reads_data:
            option(
                "--data", required=job is not clean, help="folder of the input tables"
            )
        option(
            "--output",
            required=True,
            help="folder of the stored tables, reports and models",
        )
        return option

    option = command(integrate)
    option(
        "--crops",
        nargs="*",
        default=STAPLE_CROPS,
        help="crops to keep; give none to keep all",
    )
    option(
        "--skip",
        nargs="+",
        default=(),
        choices=[*SOURCES, "fallback"],
        help="sources to leave out",
    )

    option = command(clean)
    option("--fill", choices=FILL_STRATEGIES, default=CleaningRules.fill_strategy)
    option("--outliers", choices=OUTLIER_METHODS, default=CleaningRules.outlier_method)
    option(
        "--threshold",
        type=float,
        help="fence width, number of deviations or share of rows, by outlier method",
    )
    option(
        "--bound",
        nargs=3,
        action="append",
        default=[],
        metavar=("MEASURE", "LOW", "HIGH"),
    )

    command(scale, reads_data=False)("--method", choices=METHODS, default="standard")
    command(load)
    command(explore)
    command(engineer, reads_data=False)
    for job in (train, blend, tune):
        command(job, reads_data=False)(
            "--quick", action="store_true", help="use fewer and shallower trees"
        )
    command(review)(
        "--versions",
        nargs=2,
        metavar=("OLD", "NEW"),
        help="tags of two builds that reviews stored",
    )
    command(validate)("--table", default=CLEANED, help="stored table to check")

    option = command(retrain)
    option("--model", choices=MODELS, default=DEFAULT_MODEL)
    option(
        "--as-of",
        type=datetime.fromisoformat,
        help="use the reports issued before this UTC moment, not now",
    )
    option("--quick", action="store_true", help="use fewer and shallower trees")

    for job in (score, answer, explain, forecast):
        option = command(job)
        option("--version", default=LATEST, help="tag of the trained models to use")
        if job is not score:
            option(
                "--trained",
                action="store_true",
                help="use the models trained into --output, not those in --data",
            )
        if job is not answer:
            option("--model", default=DEFAULT_MODEL)
    option("--years", nargs="+", type=int, default=FUTURE_YEARS)
    option(
        "--crops",
        nargs="+",
        default=STAPLE_CROPS,
        help="crops of the forecast per country",
    )
    option(
        "--level", type=float, default=0.9, help="coverage of the intervals per country"
    )

    option = command(backtest)
    option(
        "--last-year",
        type=int,
        default=predicting.LAST_PAST_YEAR,
        help="last year that counts as the past",
    )
    option("--quick", action="store_true", help="use fewer and shallower trees")

    option = command(refresh, reads_data=False)
    option("--countries", nargs="*", default=())
    option("--crops", nargs="*", default=STAPLE_CROPS)
    option(
        "--years", nargs=2, type=int, default=REPORTING_YEARS, metavar=("FIRST", "LAST")
    )

    command(replay)("stream", choices=STREAMS)

    option = command(run)
    option(
        "--stages",
        nargs="+",
        choices=end_to_end.STAGES,
        help="run these stages, finished or not",
    )
    option("--quick", action="store_true", help="use fewer and shallower trees")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = build_parser().parse_args(arguments)
    result = options.job(Workspace(build_session(), options.output), options)
    if result is not None:
        result.show()
