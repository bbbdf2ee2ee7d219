"""Command-line interface with one subcommand per job. See ``python -m mirqam --help``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mirqam.columns import HUMAN_TEXT, MACHINE_TEXT, METHOD
from mirqam.functions.sampling import DEFAULT_SEED, DEFAULT_SHARES, SPLITS
from mirqam.models.estimators import ESTIMATORS
from mirqam.models.examples import MAX_TRAIN_ROWS
from mirqam.models.selection import TrainingData
from mirqam.operators.cleaning import STEMMERS, Cleaner
from mirqam.operators.splits import Splitter
from mirqam.plans import corpus, detection, end_to_end, features, statistics, training
from mirqam.plans.word_table import WordCountTable
from mirqam.sources.filesystem import check_input_not_overwritten
from mirqam.sources.tables import load, store
from mirqam.sources.text_files import read_lines
from mirqam.streaming import arrivals, monitors, scoring
from mirqam.streaming.folder import BYTES_PER_BATCH, WatchedFolder

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]
# Maps each argument name to its ``add_argument`` keyword arguments.
ArgumentSpecs = dict[str, dict]

_COMMANDS: dict[str, tuple[CommandHandler, ArgumentSpecs]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mirqam").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"mirqam {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result = args.action(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(50, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mirqam", description="Arabic corpus analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_specs) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument, kwargs in arg_specs.items():
            subparser.add_argument(argument, **kwargs)
    return parser


def _register_command(
    name: str, *groups: ArgumentSpecs
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, {
            key: value for group in groups for key, value in group.items()
        }
        return handler

    return register


def _parse_named_path(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not name or not path:
        raise ArgumentTypeError(f"expected NAME=PATH, but got {argument!r}")
    return name, path


def _resolve_query(argument: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = argument.partition(".")
    try:
        return getattr(import_module(f"mirqam.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(
            f"mirqam.queries has no function {argument!r}"
        ) from None


_SOURCE_ARGS = {"source": {"help": "input table, Parquet or headered CSV"}}
_TEXT_SOURCE_ARGS = {"source": {"help": "text files, or a Parquet table of lines"}}
_EXPORT_ARGS = {"exports": {"help": "folder of headered CSV files"}}
_SCHEMA_ARGS = {
    "--infer-schema": {
        "dest": "schema",
        "action": "store_const",
        "const": None,
        "default": corpus.EXPORT_SCHEMA,
        "help": "take columns and types from the files",
    }
}
_OUTPUT_ARGS = {"output": {"help": "where to write"}}
_MODEL_ARGS = {"model": {"help": "folder of the saved model"}}
_NAMED_PATH_ARGS = {
    "paths": {"nargs": "+", "type": _parse_named_path, "metavar": "NAME=PATH"}
}
_TEXT_COLUMN_ARGS = {
    "--text": {
        "help": "text column (default: the first named like an abstract or text)"
    }
}
_TEXT_PAIR_ARGS = {
    "--human": {"default": HUMAN_TEXT, "help": "column of human texts"},
    "--machine": {"default": MACHINE_TEXT, "help": "column of machine texts"},
}
_CLEANING_ARGS = {
    "--stop-words": {
        "help": "text file or Parquet table of stop words (default: a built-in list)"
    },
    "--stemmer": {"choices": STEMMERS, "default": "light"},
}
_SPLIT_ARGS = {
    "--key": {"nargs": "+", "default": (), "help": "columns that decide a row's split"},
    "--shares": {
        "nargs": 3,
        "type": float,
        "default": DEFAULT_SHARES,
        "metavar": "SHARE",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
}
_SAMPLING_ARGS = {
    "--max-train-rows": {
        "type": int,
        "default": MAX_TRAIN_ROWS,
        "help": "fit on a fixed sample of at most so many train rows (default: %(default)s)",
    }
}
_TRAINING_ARGS = {
    "splits": {
        "nargs": "+",
        "help": "output of split, or a train, validation and test table",
    },
    **_MODEL_ARGS,
    "--vectorizer": {
        "help": "saved vectorizer of the features; lets the model score raw text"
    },
    "--target": {"default": METHOD, "help": "column to predict (default: %(default)s)"},
    **_SAMPLING_ARGS,
}
_STREAMING_ARGS = {
    "folder": {"help": "folder in which Parquet files land"},
    "checkpoint": {"help": "where the job records its progress"},
    "--drain": {"action": "store_true", "help": "stop when the waiting files are done"},
    "--files-per-batch": {"type": int},
    "--bytes-per-batch": {"type": int, "default": BYTES_PER_BATCH},
    "--interval": {"default": "0 seconds", "help": "time between batches"},
}
_SINK_ARGS = {"--output": {"help": "Parquet table to append to (default: the console)"}}


def _cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    if args.stop_words:
        return Cleaner.from_table(read_lines(spark, args.stop_words), args.stemmer)
    return Cleaner(stemmer=args.stemmer)


def _build_splitter(args: Namespace) -> Splitter:
    return Splitter(args.key, args.shares, args.seed)


def _read_training_data(spark: SparkSession, args: Namespace) -> TrainingData:
    splits = args.splits[0] if len(args.splits) == 1 else dict(zip(SPLITS, args.splits))
    return training.read_training_data(
        spark, splits, args.vectorizer, args.target, args.max_train_rows
    )


def _folder(args: Namespace) -> WatchedFolder:
    limits = {
        "files_per_batch": args.files_per_batch,
        "bytes_per_batch": args.bytes_per_batch,
    }
    return WatchedFolder(
        args.folder, args.checkpoint, args.drain, interval=args.interval, **limits
    )


@_register_command("merge", _NAMED_PATH_ARGS, _OUTPUT_ARGS)
def _merge(spark, args):
    """Merge sources, each named for its generation method, into one CSV corpus."""
    corpus.merge_sources(spark, dict(args.paths), args.output)


@_register_command(
    "ingest",
    _EXPORT_ARGS,
    _OUTPUT_ARGS,
    {"quarantine": {"help": "for invalid records"}},
    _SCHEMA_ARGS,
)
def _ingest(spark, args):
    """Load raw CSV exports into a Parquet table, setting invalid records aside."""
    check_input_not_overwritten(spark, args.exports, args.output)
    store(
        corpus.ingest_exports(spark, args.exports, args.quarantine, args.schema),
        args.output,
    )


@_register_command("describe", _SOURCE_ARGS, _TEXT_PAIR_ARGS)
def _describe(spark, args):
    """Show a corpus's schema, three rows and the balance of human and machine texts."""
    return corpus.describe_corpus(
        spark, args.source, args.human, args.machine
    ).label_counts


@_register_command(
    "prepare", _SOURCE_ARGS, _OUTPUT_ARGS, _TEXT_COLUMN_ARGS, _CLEANING_ARGS
)
def _prepare(spark, args):
    """Add the normalized and the cleaned text to a corpus."""
    corpus.prepare_corpus(
        spark, args.source, args.output, _cleaner(spark, args), args.text
    )


@_register_command("statistics", _SOURCE_ARGS, _OUTPUT_ARGS)
def _statistics(spark, args):
    """Report a cleaned table's top words, top bigrams and richness; export its top 100 words."""
    return statistics.report_statistics(spark, args.source, args.output)


@_register_command("count-words", _TEXT_SOURCE_ARGS, _OUTPUT_ARGS)
def _count_words(spark, args):
    """Count the uncleaned words of text files."""
    statistics.count_raw_words(spark, args.source, args.output)


@_register_command("merge-counts", _TEXT_SOURCE_ARGS, _OUTPUT_ARGS)
def _merge_counts(spark, args):
    """Total lines of word, tab, count."""
    statistics.merge_partial_counts(spark, args.source, args.output)


@_register_command(
    "refresh-counts",
    _SOURCE_ARGS,
    {"messages": {"help": "table of new versions"}},
    _OUTPUT_ARGS,
    _CLEANING_ARGS,
)
def _refresh_counts(spark, args):
    """Merge new and corrected records into a corpus's stored word counts."""
    table = WordCountTable(
        spark, args.output, load(spark, args.source), _cleaner(spark, args)
    )
    table.create()
    table.merge(load(spark, args.messages))


@_register_command("style", _SOURCE_ARGS, _OUTPUT_ARGS, _TEXT_COLUMN_ARGS)
def _style(spark, args):
    """Add the six style measures to a table."""
    features.add_style_features(spark, args.source, args.output, args.text)


@_register_command(
    "tfidf",
    _SOURCE_ARGS,
    _OUTPUT_ARGS,
    {
        "--vectorizer": {
            "help": "save the weights here, with the cleaning options given to prepare"
        }
    },
    {
        "--fit-on-train": {
            "action": "store_true",
            "help": "fit on the future train split alone",
        }
    },
    _CLEANING_ARGS,
    _SPLIT_ARGS,
)
def _tfidf(spark, args):
    """Add TF-IDF vectors to a cleaned table."""
    cleaner = _cleaner(spark, args)
    splitter = _build_splitter(args) if args.fit_on_train else None
    features.add_tfidf_features(
        spark, args.source, args.output, args.vectorizer, cleaner, splitter
    )


@_register_command("split", _SOURCE_ARGS, _OUTPUT_ARGS, _SPLIT_ARGS)
def _split(spark, args):
    """Split a table into train, validation and test tables."""
    features.split_table(spark, args.source, args.output, _build_splitter(args))


@_register_command("train", {"kind": {"choices": ESTIMATORS}}, _TRAINING_ARGS)
def _train(spark, args):
    """Train, validate and save one classifier."""
    training.train_model(spark, args.kind, _read_training_data(spark, args), args.model)


@_register_command("select", _TRAINING_ARGS)
def _select(spark, args):
    """Train all three classifiers and save the best."""
    return training.select_best_model(
        spark, _read_training_data(spark, args), args.model
    )


@_register_command("tune", _TRAINING_ARGS)
def _tune(spark, args):
    """Try forests of several sizes and depths and save the best."""
    return training.tune_forest(spark, _read_training_data(spark, args), args.model)


@_register_command("retrain", _SOURCE_ARGS, _MODEL_ARGS, _SPLIT_ARGS, _SAMPLING_ARGS)
def _retrain(spark, args):
    """Retrain a saved forest on the current corpus, and replace it if the new one does better."""
    training.retrain_forest(
        spark, args.source, args.model, _build_splitter(args), args.max_train_rows
    )


@_register_command(
    "train-detector",
    _SOURCE_ARGS,
    _MODEL_ARGS,
    _TEXT_PAIR_ARGS,
    _CLEANING_ARGS,
    _SPLIT_ARGS,
)
def _train_detector(spark, args):
    """Train and save a detector of machine-written text."""
    column_mapping = {args.human: HUMAN_TEXT, args.machine: MACHINE_TEXT}
    records = load(spark, args.source, args.model).withColumnsRenamed(column_mapping)
    detection.train_detector(
        spark, records, args.model, _cleaner(spark, args), _build_splitter(args)
    )


@_register_command(
    "score", _SOURCE_ARGS, _NAMED_PATH_ARGS, _OUTPUT_ARGS, _TEXT_COLUMN_ARGS
)
def _score(spark, args):
    """Classify raw texts with named, saved models."""
    training.score_with_models(
        spark, args.source, dict(args.paths), args.output, args.text
    )


@_register_command(
    "run-all",
    _EXPORT_ARGS,
    _OUTPUT_ARGS,
    _CLEANING_ARGS,
    _SCHEMA_ARGS,
    _TEXT_COLUMN_ARGS,
    _SAMPLING_ARGS,
)
def _run_all(spark, args):
    """Run or resume every stage from CSV exports to three evaluated models."""
    settings = _cleaner(spark, args), args.schema, args.text, args.max_train_rows
    return end_to_end.run_all_stages(spark, args.exports, args.output, *settings)


@_register_command(
    "query",
    {
        "analysis": {
            "type": _resolve_query,
            "help": "module and function, as in frequencies.top_words",
        }
    },
    {"data_dir": {"help": "folder of the standard tables"}},
    {"--output": {"help": "also write the whole result here, as Parquet"}},
)
def _query(spark, args):
    """Run one of the ready-made analyses."""
    result = args.analysis(spark, args.data_dir)
    return store(result, args.output) if args.output else result


@_register_command("stream-ingest", _STREAMING_ARGS, _SINK_ARGS)
def _stream_ingest(spark, args):
    """Copy arriving messages into a table exactly once."""
    return arrivals.ingest_files(spark, _folder(args), args.output)


@_register_command("stream-features", _STREAMING_ARGS, _SINK_ARGS, _CLEANING_ARGS)
def _stream_features(spark, args):
    """Clean and measure each arriving message once."""
    return arrivals.clean_and_measure(
        spark, _folder(args), args.output, _cleaner(spark, args)
    )


@_register_command(
    "stream-upsert", _STREAMING_ARGS, _SOURCE_ARGS, _OUTPUT_ARGS, _CLEANING_ARGS
)
def _stream_upsert(spark, args):
    """Keep a cleaned copy of a corpus current with arriving messages."""
    cleaner = _cleaner(spark, args)
    return arrivals.upsert_corpus(
        spark, _folder(args), args.source, args.output, cleaner
    )


@_register_command("stream-words", _STREAMING_ARGS, _OUTPUT_ARGS, _CLEANING_ARGS)
def _stream_words(spark, args):
    """Keep the word frequencies of arriving messages."""
    return monitors.track_word_counts(
        spark, _folder(args), args.output, _cleaner(spark, args)
    )


@_register_command("stream-style", _STREAMING_ARGS, _OUTPUT_ARGS)
def _stream_style(spark, args):
    """Keep the daily style figures of arriving messages."""
    return monitors.track_daily_style(spark, _folder(args), args.output)


@_register_command(
    "stream-idf", _STREAMING_ARGS, _SOURCE_ARGS, _OUTPUT_ARGS, _CLEANING_ARGS
)
def _stream_idf(spark, args):
    """Keep a corpus's IDF weights current with arriving messages."""
    return monitors.track_idf(
        spark, _folder(args), args.source, args.output, _cleaner(spark, args)
    )


@_register_command("stream-metrics", _STREAMING_ARGS, _OUTPUT_ARGS)
def _stream_metrics(spark, args):
    """Keep each classifier run's accuracy and weighted F1 current with arriving predictions."""
    return monitors.track_metrics(spark, _folder(args), args.output)


@_register_command(
    "stream-score",
    _STREAMING_ARGS,
    _MODEL_ARGS,
    {"test_split": {"help": "stored test split, whose schema the arriving files have"}},
    {
        "--keep": {
            "nargs": "+",
            "default": [METHOD],
            "help": "input columns to pass through",
        }
    },
    _SINK_ARGS,
)
def _stream_score(spark, args):
    """Score arriving feature rows with a saved model."""
    return scoring.score_feature_rows(
        spark, _folder(args), args.model, args.test_split, args.output, args.keep
    )


@_register_command("stream-detect", _STREAMING_ARGS, _MODEL_ARGS, _SINK_ARGS)
def _stream_detect(spark, args):
    """Judge both raw texts of each arriving message with a saved detector."""
    return scoring.detect_generated(spark, _folder(args), args.model, args.output)
