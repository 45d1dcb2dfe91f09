"""Jobs that analyse uploads: genome files against stored or live scores, other files against the stored release."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from helixrisk.models.folder import ModelStore
from helixrisk.operators.cards import build_nested_records
from helixrisk.operators.carriers import build_carrier_findings
from helixrisk.operators.ensemble import (
    DEFAULT_WEIGHTS,
    PROBABILITIES,
    Weights,
    best_predictions,
    with_ensemble,
)
from helixrisk.operators.findings import (
    FINDING_COLUMNS,
    MATCHED_COLUMNS,
    Genomes,
    TokenCatalogue,
    enrich_findings,
    finding_changes,
    get_genome_requests,
)
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import (
    EVIDENCE_DETAILS,
    PAIR_KEY,
    summarise,
    with_evidence,
)
from helixrisk.operators.ranking import first_per_key
from helixrisk.operators.signals import extract_line_tokens, signals
from helixrisk.operators.uploads import AnalysisResults, StoredSelections
from helixrisk.plans import prepared
from helixrisk.plans.quarantine import RELEASE_INPUTS, run_with_quarantine
from helixrisk.plans.training import scored_rows
from helixrisk.sources.published import publish, publish_by_key, publish_joined_by_key
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged, run_concurrently

MAX_BROADCAST_UPLOADS = 5_000_000


def _extract_requested_signals(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract signals for the requested genomes, filtering lines before parsing unless that would require a shuffle."""
    upload_ids = requests.select("upload_id")
    if upload_ids.count() <= MAX_BROADCAST_UPLOADS:
        return signals(
            lines.join(upload_ids.hint("broadcast"), "upload_id", "left_semi")
        )
    return skew_safe_join(signals(lines), upload_ids, ["upload_id"], "left_semi")


def _filter_requested_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter lines to the requested genomes, or return all lines if filtering would require a shuffle."""
    upload_ids = requests.select("upload_id")
    if upload_ids.count() > MAX_BROADCAST_UPLOADS:
        return lines
    return lines.join(upload_ids.hint("broadcast"), "upload_id", "left_semi")


def profile_genomes(
    inputs: Inputs, out: str | None = None, uploads: DataFrame | None = None
) -> Genomes:
    """Profile the genome files in ``uploads`` (default: all uploads), reading them once.

    If ``out`` is given, also publish all their genes, variants and alleles.
    """
    lines, evidence = inputs.read("vcf_lines"), prepared.evidence(inputs)
    requests = get_genome_requests(
        inputs.read("uploads") if uploads is None else uploads
    )
    if out is None:
        lines = lines if uploads is None else _filter_requested_lines(lines, requests)
        catalogue = TokenCatalogue.of(evidence)
        tokens = extract_line_tokens(lines)
    else:
        catalogue, tokens = run_concurrently(
            inputs.spark,
            partial(TokenCatalogue.of, evidence),
            lambda: publish(
                _extract_requested_signals(lines, requests), f"{out}/detected_signals"
            ),
        )
    return Genomes.profile(requests, tokens, catalogue)


def build_genome_findings(inputs: Inputs) -> DataFrame:
    """Return every genome's findings with names and decisions but no text columns, for reports that publish nothing."""
    pairs = prepared.payload(inputs).select(*MATCHED_COLUMNS)
    genomes, payload = run_concurrently(
        inputs.spark, partial(profile_genomes, inputs), partial(staged, pairs)
    )
    return enrich_findings(genomes.match(payload), payload)


def _publish_findings(
    genomes: Genomes, matches: DataFrame, findings: DataFrame, out: str
) -> DataFrame:
    return run_concurrently(
        findings.sparkSession,
        lambda: publish_by_key(findings, f"{out}/findings", ["upload_id"]),
        lambda: publish(genomes.outcomes(matches), f"{out}/outcomes"),
    )[0]


def analyse_genomes(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Analyse all uploaded genome files against precomputed scores; publish findings, signals and per-file outcomes."""

    def run_job() -> DataFrame:
        genomes, payload = run_concurrently(
            inputs.spark,
            partial(profile_genomes, inputs, out),
            lambda: staged(summarise(prepared.payload(inputs, weights))),
        )
        matches = genomes.match(payload)
        return _publish_findings(
            genomes,
            matches,
            enrich_findings(matches, payload).select(*FINDING_COLUMNS),
            out,
        )

    return run_with_quarantine(inputs, out, RELEASE_INPUTS, run_job)


def analyse_carriers(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Publish the findings carried by each sample's genotype in the genome files, with the number of copies.

    Use ``read_by_key`` to look up the results for an ``upload_id``, or for one ``sample_no`` within it.
    """

    def run_job() -> DataFrame:
        payload = staged(prepared.payload(inputs, weights).select(*MATCHED_COLUMNS))
        return publish_by_key(
            build_carrier_findings(inputs.read("vcf_lines"), payload),
            f"{out}/carriers",
            ["upload_id"],
        )

    return run_with_quarantine(inputs, out, RELEASE_INPUTS, run_job)


def analyse_genomes_live(
    inputs: Inputs, models: str, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Analyse all uploaded genome files with the saved models, scoring only the feature rows that match a genome."""
    return _analyse_live(inputs, models, out, weights, partial(profile_genomes, inputs))


def analyse_profiles_live(
    genomes: Genomes,
    inputs: Inputs,
    models: str,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Like :func:`analyse_genomes_live`, but for genomes that were already profiled, e.g. during model training."""
    return _analyse_live(inputs, models, out, weights, lambda: genomes)


def _analyse_live(
    inputs: Inputs,
    models: str,
    out: str,
    weights: Weights,
    get_genomes: Callable[[], Genomes],
) -> DataFrame:
    scorer = ModelStore(inputs.spark, models).load_scorer()
    examples = prepared.load_examples(inputs, scorer.lookup)
    pair_keys = first_per_key(examples, ["row_id"], ["example_no"]).select(*PAIR_KEY)
    pairs = with_evidence(pair_keys, prepared.evidence(inputs)).select(
        *PAIR_KEY, *EVIDENCE_DETAILS
    )

    def run_job() -> DataFrame:
        genomes, candidates = run_concurrently(
            inputs.spark, get_genomes, partial(staged, pairs)
        )
        matches = genomes.match(candidates)
        matched_examples = skew_safe_join(
            examples,
            staged(matches.select("row_id").distinct()),
            ["row_id"],
            "left_semi",
        )
        predictions = best_predictions(
            with_ensemble(scored_rows(matched_examples, scorer), weights)
        )
        payload = staged(
            summarise(
                predictions.join(
                    candidates.select("row_id", *EVIDENCE_DETAILS), "row_id"
                )
            )
        )
        findings = enrich_findings(matches, payload).select(
            *FINDING_COLUMNS, "example_no", *PROBABILITIES
        )
        return _publish_findings(genomes, matches, findings, out)

    return run_with_quarantine(
        inputs, out, ["evidence", "ml_examples"], run_job, codes=scorer.lookup
    )


def reanalyse_genomes(
    payload: DataFrame, inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Publish the findings that are added, removed or flipped when the inputs' scores replace an earlier payload.

    The genome files are read only once for both analyses.
    """
    spark = inputs.spark
    rescored = prepared.payload(inputs, weights)
    genomes, *payloads = run_concurrently(
        spark,
        partial(profile_genomes, inputs),
        *(partial(staged, df.select(*MATCHED_COLUMNS)) for df in (payload, rescored)),
    )

    def build_findings(df: DataFrame) -> DataFrame:
        return enrich_findings(genomes.match(df), df)

    old_findings, new_findings = run_concurrently(
        spark, *(partial(build_findings, df) for df in payloads)
    )
    return publish(
        finding_changes(old_findings, new_findings), f"{out}/finding_changes"
    )


def run_analyses(
    inputs: Inputs,
    payload: DataFrame,
    out: str | None = None,
    uploads: DataFrame | None = None,
) -> AnalysisResults:
    """Materialise ``payload`` and resolve the records for ``uploads`` (default: all). Both routes run concurrently."""
    requests = inputs.read("uploads") if uploads is None else uploads
    genomes, selections = run_concurrently(
        inputs.spark,
        partial(profile_genomes, inputs, out, uploads),
        lambda: StoredSelections.resolve(requests, staged(payload)),
    )
    return AnalysisResults(
        selections.payload, genomes, genomes.match(selections.payload), selections
    )


def process_uploads(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Analyse every upload according to its route and publish the register of outcomes.

    Genome findings are written in full as CSV and as nested JSON records, both gzipped and keyed by upload, and
    ``detected_signals`` lists each genome's genes, variants and alleles. For other uploads, the register references a
    ``scope``, and ``stored_selections`` maps each scope to its release rows.
    """
    results = run_analyses(inputs, summarise(prepared.payload(inputs, weights)), out)
    matches = staged(results.matches.select("upload_id", "row_id", "variant_hit"))
    payload = results.payload
    return run_concurrently(
        inputs.spark,
        lambda: publish(results.register(), f"{out}/register"),
        lambda: publish(results.stored.members(), f"{out}/stored_selections"),
        lambda: publish_joined_by_key(
            matches, payload, "row_id", f"{out}/findings_csv", ["upload_id"], "csv"
        ),
        lambda: publish_joined_by_key(
            matches,
            build_nested_records(payload),
            "row_id",
            f"{out}/records",
            ["upload_id"],
            "json",
        ),
    )[0]
