"""Language identification by Bayesian fusion of text, declared language, TLD and host.

    posterior  ∝  P(text | language) · P(declaration | language) · P(language | host)

The host prior is estimated from the other texts on the same host, with hierarchical smoothing:
each host towards the rest of its domain, each domain towards the rest of its TLD, and each TLD
towards the rest of the corpus. A text thus counts at one level only, and never in its own prior.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import evaluate_once, prevent_inlining, unique_column_name
from rosterlake.llm.markup import extract_primary_language
from rosterlake.llm.salting import salted_join
from rosterlake.llm.trigrams import UNDETERMINED, TextModel
from rosterlake.llm.workspace import Workspace, materialize_result

# Country-code TLDs associated with a single language.
LANGUAGE_TLDS = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Fraction of a TLD's prior assigned to its country's language before any text is observed.
_TLD_CONFIDENCE = 0.8


def identify_language(
    docs: DataFrame,
    model: TextModel,
    host: Column | None = None,
    declared: Column | None = None,
    *,
    min_confidence: float = 0.65,
    declaration_odds: float = 20.0,
    smoothing: float = 10.0,
) -> DataFrame:
    """Add each ``text``'s most probable ``language``, its ``confidence`` and a ``kept`` flag.

    A ``declared`` tag makes its language ``declaration_odds`` times as likely. ``smoothing`` is the
    weight of each level's parent prior, as a pseudocount of texts. ``kept`` is false if the text
    has no letters (including null or empty text), matches no known language (``und``), or has too
    low a confidence. A model with no known languages rejects only texts without letters.

    Null or unknown declarations are ignored, and rows without a host form one group. Ties are
    broken alphabetically. All rows, including duplicates, are preserved, as are all columns except
    those overwritten. To avoid materializing texts, they are scored once for the priors and again
    for the result; they are shuffled only if the priors exceed the broadcast threshold.
    """
    languages = model.languages
    host = F.coalesce(F.lower(F.lit(host).cast("string")), F.lit(""))
    host_evidence = docs.select(
        host.alias("host"), model.evidence(F.col("text")).alias("evidence")
    )
    temp_names = ("site", "prior", "evidence", "posterior")
    host_col, prior_col, evidence_col, posterior_col = (
        unique_column_name(docs, name) for name in temp_names
    )
    priors = _compute_host_priors(host_evidence, languages, smoothing).toDF(
        host_col, prior_col
    )
    docs_with_host = docs.withColumn(host_col, host)
    scored = docs_with_host.withColumn(
        evidence_col, prevent_inlining(model.evidence(F.col("text")))
    )

    leave_one_out_prior = _subtract_clamped(
        F.col(prior_col), _text_vote_shares(F.col(evidence_col))
    )
    declared_index = (
        F.array_position(
            F.lit(list(languages)), extract_primary_language(F.lit(declared))
        )
        - 1
    )
    log_posterior = evaluate_once(
        declared_index,
        lambda tag_index: F.transform(
            leave_one_out_prior,
            lambda mass, i: F.log(F.greatest(mass, F.lit(1e-12)))
            + F.col(evidence_col).log_likelihoods[i]
            + F.when(i == tag_index, math.log(declaration_odds)).otherwise(0.0),
        ),
    )
    confidence = F.array_max(posterior_col)
    best_position = F.array_position(posterior_col, confidence).cast("int")
    language = F.element_at(F.lit(list(languages)), best_position)
    is_known = (language != UNDETERMINED) | F.lit(len(languages) == 1)
    is_accepted = (
        (F.col(evidence_col).n_letters > 0) & is_known & (confidence >= min_confidence)
    )
    return (
        salted_join(scored, priors, [host_col], "left", counted=docs_with_host)
        .withColumn(posterior_col, prevent_inlining(_softmax(log_posterior)))
        .withColumns(
            {"language": language, "confidence": confidence, "kept": is_accepted}
        )
        .drop(host_col, prior_col, evidence_col, posterior_col)
    )


def _compute_host_priors(
    host_evidence: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute each language's ``mass`` per ``host``: soft votes plus the parent's pseudocounts."""
    vote_sums = F.array(
        *(F.sum(F.col("votes")[i]) for i in range(len(languages)))
    ).alias("votes")
    levels = {
        "domain": F.substring_index("host", ".", -2),
        "suffix": F.regexp_extract("host", r"\.([^.]*)$", 1),
    }

    def smooth_counts(counts: Column, parent: Column) -> Column:
        return F.zip_with(
            counts, _normalize(parent), lambda n, prob: n + smoothing * prob
        )

    with Workspace(host_evidence.sparkSession) as workspace:
        text_votes = host_evidence.select(
            "host",
            prevent_inlining(_text_vote_shares(F.col("evidence"))).alias("votes"),
        )
        hosts = workspace.store(
            text_votes.groupBy("host").agg(vote_sums).withColumns(levels)
        )
        domains = workspace.store(hosts.groupBy("suffix", "domain").agg(vote_sums))
        corpus_counts = F.lit(
            [1.0 + (total or 0.0) for total in domains.agg(vote_sums).first().votes]
        )
        background_prior = _normalize(_subtract_clamped(corpus_counts, F.col("votes")))
        mass = smooth_counts(
            F.col("votes"), _apply_tld_prior(background_prior, languages)
        )
        priors = (
            domains.groupBy("suffix")
            .agg(vote_sums)
            .select("suffix", mass.alias("mass"))
        )
        for level, parent_key, key in (
            (domains, "suffix", "domain"),
            (hosts, "domain", "host"),
        ):
            mass = smooth_counts(
                F.col("votes"), _subtract_clamped(F.col("mass"), F.col("votes"))
            )
            priors = level.join(workspace.store(priors), parent_key).select(
                key, mass.alias("mass")
            )
        return materialize_result(priors)


def _apply_tld_prior(probs: Column, languages: Sequence[str]) -> Column:
    odds = _TLD_CONFIDENCE / (1 - _TLD_CONFIDENCE)
    tld_matches = [
        F.col("suffix").isin(list(LANGUAGE_TLDS.get(language, ())))
        for language in languages
    ]
    return F.zip_with(
        probs,
        F.array(*tld_matches),
        lambda prob, is_match: prob + odds * is_match.cast("int"),
    )


def _text_vote_shares(evidence: Column) -> Column:
    """Return a text's soft vote: its text-only language probabilities, or zeros if no letters."""
    has_letters = (evidence.n_letters > 0).cast("int")
    return F.transform(
        _softmax(evidence.log_likelihoods), lambda prob: prob * has_letters
    )


def _softmax(logits: Column) -> Column:
    def shift_and_exp(values: Column) -> Column:
        return evaluate_once(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize(evaluate_once(logits, shift_and_exp))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            sum_expr, lambda total: F.transform(values, lambda x: x / total)
        )

    return evaluate_once(weights, divide_by_sum)


def _subtract_clamped(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))
