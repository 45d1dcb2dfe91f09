"""Command-line interface with one subcommand per job. Options are derived from each job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from helixrisk.errors import InvalidInputError, MissingInputError, VerificationError
from helixrisk.models.network import NetworkSettings
from helixrisk.operators.ensemble import MODELS
from helixrisk.operators.payload import cast_payload_types
from helixrisk.plans import (
    analysis,
    calibration,
    exports,
    features,
    fetching,
    housekeeping,
    ingest,
    literature,
    merges,
    quarantine,
    questions,
    release,
    training,
)
from helixrisk.queries.catalogue import discover_queries
from helixrisk.session import build_session
from helixrisk.sources.literature_service import LiteratureService
from helixrisk.sources.published import publish
from helixrisk.sources.retention import expiring
from helixrisk.sources.tables import TABLES, Inputs
from helixrisk.staging import scratch
from helixrisk.streaming.genomes import (
    analyse_landing_genomes,
    raise_toxic_alerts,
    track_signals,
)
from helixrisk.streaming.literature import (
    track_pair_literature,
    track_publication_metadata,
)
from helixrisk.streaming.questions import answer_continuously
from helixrisk.streaming.running import StreamTrigger, StreamingJob
from helixrisk.streaming.scores import track_best_predictions, track_daily_metrics

log = logging.getLogger(__name__)

VERIFICATION_FAILED, BAD_INPUT = 1, 2


def run_query(
    spark: SparkSession, name: str, data: str, out: str, file_format: str = "parquet"
) -> DataFrame:
    """Run a named query over a folder of tables and publish its rows."""
    return publish(discover_queries()[name](spark, data), f"{out}/{name}", file_format)


COMMANDS: dict[str, Callable] = {
    "import-genomes": ingest.import_genomes,
    "land-files": ingest.land_files,
    "audit-files": ingest.audit_landed_files,
    "ingest-evidence": ingest.ingest_evidence_files,
    "ingest-genomes": ingest.ingest_genome_files,
    "to-csv": ingest.hand_over_as_csv,
    "screen": quarantine.screen_inputs,
    "resolve": release.publish_evidence,
    "ensemble": release.publish_ensemble,
    "finalize": release.finalize,
    "add-literature": release.add_literature,
    "fill-literature": literature.fill_literature,
    "summarise": release.add_summaries,
    "verify": release.verify,
    "release": release.release_scores,
    "merge-scores": merges.merge_scores,
    "merge-evidence": merges.merge_evidence_files,
    "export": exports.export_one,
    "export-toxic": exports.export_toxic,
    "export-details": exports.export_details,
    "cards": literature.publish_cards,
    "load-metadata": literature.load_metadata,
    "load-search-hits": literature.load_search_hits,
    "fetch-backlog": literature.list_fetch_backlog,
    "search-backlog": literature.list_search_backlog,
    "fetch-literature": fetching.fetch_literature,
    "refresh-release": fetching.refresh_release,
    "build-lookup": features.build_lookup,
    "extend-lookup": features.extend_lookup,
    "infer-schema": features.save_feature_schema,
    "encode": features.encode_features,
    "sample": features.cut_sample,
    "train": training.train_models,
    "score": training.score_examples,
    "holdout": training.validate_on_unseen_pairs,
    "explain": training.explain_ensemble,
    "quick-sample": training.quick_sample,
    "train-and-release": training.release_training,
    "calibrate": calibration.calibrate,
    "apply-calibration": calibration.apply_calibration,
    "analyse": analysis.analyse_genomes,
    "analyse-carriers": analysis.analyse_carriers,
    "analyse-live": analysis.analyse_genomes_live,
    "reanalyse": analysis.reanalyse_genomes,
    "process-uploads": analysis.process_uploads,
    "answer": questions.answer_questions,
    "stream-best": track_best_predictions,
    "stream-metrics": track_daily_metrics,
    "stream-literature": track_pair_literature,
    "stream-metadata": track_publication_metadata,
    "stream-signals": track_signals,
    "stream-alerts": raise_toxic_alerts,
    "stream-genomes": analyse_landing_genomes,
    "stream-answers": answer_continuously,
    "list-superseded": housekeeping.list_superseded,
    "query": run_query,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_TABLE_FLAGS = {
    "--data": {"help": "folder that holds the input tables"},
    "--input": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "TABLE=PATH",
        "help": "one table's path",
    },
    "--rename": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "OLD=NEW",
        "help": "rename a column",
    },
}

# Maps each job function parameter to the CLI flags that set it.
_FLAGS: dict[str, dict[str, dict]] = {
    "inputs": _TABLE_FLAGS,
    "payload": {
        "--payload": {"required": True, "help": "a published payload, Parquet or CSV"},
        **_TABLE_FLAGS,
    },
    "name": {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    },
    "data": {"--data": {"required": True, **_TABLE_FLAGS["--data"]}},
    "files": {"--files": {"required": True, "help": "a file or a folder of files"}},
    "out": {"--out": {"required": True, "help": "output folder"}},
    "models": {"--models": {"required": True, "help": "model folder"}},
    "weights": {
        "--weights": {
            "type": float,
            "nargs": 3,
            "metavar": MODELS,
            "help": "ensemble weights, not normalised",
        }
    },
    "strict": {
        "--strict": {
            "action": "store_true",
            "default": None,
            "help": "fail instead of only recording faults",
        }
    },
    "limit": {"--limit": {"type": int, "help": "fill at most this many rows"}},
    "size": {"--size": {"type": int, "help": "number of sampled examples"}},
    "buckets": {
        "--buckets": {
            "type": int,
            "help": "hash buckets of a new table; aim at a few gigabytes each",
        }
    },
    "keep_versions": {
        "--keep-versions": {
            "type": int,
            "help": "complete versions of each table that stay",
        }
    },
    "key": {"--key": {"help": "column that identifies a row"}},
    "gene": {"--gene": {"required": True}},
    "drug": {"--drug": {"help": "narrow the job to this drug"}},
    "table": {"--table": {"choices": sorted(TABLES)}},
    "file_format": {"--file-format": {"choices": ("parquet", "json", "csv")}},
    "link_base": {
        "--link-base": {"help": "address that a publication's id is appended to"}
    },
    "exclude": {"--exclude": {"nargs": "+", "help": "columns that are no features"}},
    "create_schema": {
        "--create-schema": {
            "action": argparse.BooleanOptionalAction,
            "help": "infer a missing schema",
        }
    },
    "names": {
        "--names": {"nargs": "+", "choices": MODELS, "help": "the models to train"}
    },
    "options": {
        "--validation-share": {"type": float},
        "--exclude": {"nargs": "+", "help": "columns that are no features"},
        "--with-row-id": {
            "action": "store_true",
            "default": None,
            "help": "use the pair id as a feature",
        },
        "--batch-size": {"type": int, "help": "of the network"},
        "--learning-rate": {"type": float, "help": "of the network"},
    },
    "pace": {
        "--interval": {
            "help": "keep running with a batch this often, such as '1 minute'; default: catch up and stop"
        },
        "--files-per-batch": {"type": int},
        "--expire-after": {
            "type": int,
            "metavar": "BATCHES",
            "help": "remove this run's own batch folders once that many later batches do without them; default: never",
        },
    },
    "service": {
        "--base-url": {
            "help": "address of the literature service; default: its recording among the inputs"
        },
        "--pause": {"type": float, "help": "seconds between calls"},
    },
}


def _parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="helixrisk",
        description="Gene-drug toxicity risk analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        flags = {
            flag: spec
            for parameter in _parameter_names(job)
            for flag, spec in _FLAGS.get(parameter, {}).items()
        }
        for flag, spec in flags.items():
            subparser.add_argument(flag, **spec)
    return parser


def _provided_args(args: argparse.Namespace, *names: str) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }


def _build_job_arguments(
    job: Callable, args: argparse.Namespace, spark: SparkSession
) -> dict:
    def build_inputs() -> Inputs:
        return Inputs(spark, args.data, dict(args.rename), **dict(args.input))

    builders = {
        "spark": lambda: spark,
        "inputs": build_inputs,
        "payload": lambda: cast_payload_types(
            build_inputs().replacing(payload=args.payload).read("payload")
        ),
        "options": lambda: training.TrainingOptions(
            **_provided_args(args, "validation_share", "exclude", "with_row_id"),
            net=NetworkSettings(**_provided_args(args, "batch_size", "learning_rate")),
        ),
        "pace": lambda: StreamTrigger(args.interval, args.files_per_batch),
        "service": lambda: (
            LiteratureService(**_provided_args(args, "base_url", "pause"))
            if args.base_url
            else None
        ),
    }
    names = _parameter_names(job)
    return _provided_args(args, *names) | {
        name: builders[name]() for name in names if name in builders
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if verification failed and 2 if an input was missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("helixrisk").setLevel(logging.INFO)
    job = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(
        f"helixrisk {args.command}"
    )
    expire_after = getattr(args, "expire_after", None)
    try:
        with scratch(spark), (
            nullcontext() if expire_after is None else expiring(expire_after)
        ):
            result = job(**_build_job_arguments(job, args, spark))
            if isinstance(result, StreamingJob):
                result.finish()
    except VerificationError as error:
        log.error("%s", error)
        return VERIFICATION_FAILED
    except (MissingInputError, InvalidInputError) as error:
        log.error("%s", error)
        return BAD_INPUT
    return 0
