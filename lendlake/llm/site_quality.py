"""Site-aware document quality classification using hierarchical empirical Bayes.

The text-only probability from ``classifier`` uses the corpus-wide rate of a fault, such as junk, as its prior. This
module replaces that prior with the rate for the document's path, shrunk towards the host rate, which is in turn shrunk
towards the corpus rate. Shrinkage strength is estimated from the variance between hosts and between paths. A borderline
page is therefore rejected on a spam site and kept on a high-quality one, while a site with few pages has little effect.
All sums are computed with grouped aggregations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import classifier
from lendlake.llm.frames import document_key, stored, exclude_documents
from lendlake.operators.joins import lookup_join

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e12
_PROBABILITY_EPSILON = 1e-6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory, both lowercased."""
    pattern = r"\A(?:[^:/?#]+:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
    return F.regexp_extract(F.lower(F.trim(url)), pattern, 1), F.regexp_extract(
        F.lower(F.trim(url)), pattern, 2
    )


def classify(
    docs_df: DataFrame,
    detectors: Mapping[str, classifier.Detector],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of ``docs_df`` (``doc_id``, ``text``).

    ``kept`` is true if every fault probability is at or below ``threshold``. Each fault gets the columns described in
    ``with_site_posteriors``.

    Null text is treated as empty, which gives little evidence either way, and long texts are not truncated. A null host
    or path is treated as the empty string. Duplicate rows and rows with null ids are each counted and classified. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    return (
        _score_documents(docs_df, detectors, host, path, threshold)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_rejected(
    docs_df: DataFrame,
    detectors: Mapping[str, classifier.Detector],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs_df`` to the rows that ``classify`` keeps, preserving all columns."""
    return exclude_documents(
        docs_df,
        _score_documents(docs_df, detectors, host, path, threshold).filter(
            ~F.col("kept")
        ),
    )


def with_site_posteriors(evidence_df: DataFrame, faults: Sequence[str]) -> DataFrame:
    """Combine each row's text-only fault probabilities with those of other rows from its ``host`` and ``path``.

    Each fault column is replaced by ``<fault>_evidence``, the posterior rates ``<fault>_host_rate`` and
    ``<fault>_path_rate``, and ``<fault>_probability``. The rates are leave-one-out to avoid counting the row twice.
    """
    moments = {
        f"{fault}_{power}": F.pow(fault, power) for fault in faults for power in (1, 2)
    }
    path_stats_df = evidence_df.groupBy("host", "path").agg(
        F.count("*").alias("n"),
        *(F.sum(value).alias(name) for name, value in moments.items()),
    )
    path_stats_df = stored(path_stats_df)
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.struct(*(F.sum(name).alias(name) for name in ("n", *moments))).alias(
            "of_host"
        )
    )
    site_stats_df = lookup_join(
        path_stats_df.select("host", "path", F.struct("n", *moments).alias("of_path")),
        host_stats_df,
        ["host"],
    )
    scored_df = lookup_join(evidence_df, site_stats_df, ["host", "path"])
    for fault in faults:
        text_probability = F.col(fault)

        def smooth_rate(stats_col: str, prior: Column, strength: float) -> Column:
            return (
                F.col(stats_col)[f"{fault}_1"] - text_probability + strength * prior
            ) / (F.col(stats_col)["n"] - 1 + strength)

        corpus_rate, host_strength, path_strength = _estimate_priors(
            path_stats_df, fault
        )
        host_rate = smooth_rate("of_host", F.lit(corpus_rate), host_strength)
        path_rate = smooth_rate("of_path", host_rate, path_strength)
        log_odds = (
            _logit(text_probability) - _logit(F.lit(corpus_rate)) + _logit(path_rate)
        )
        metrics = {
            "evidence": text_probability,
            "host_rate": host_rate,
            "path_rate": path_rate,
            "probability": 1 / (1 + F.exp(-log_odds)),
        }
        scored_df = scored_df.withColumns(
            {f"{fault}_{name}": value for name, value in metrics.items()}
        )
    return scored_df.drop("of_host", "of_path", *faults)


def _score_documents(
    docs_df: DataFrame,
    detectors: Mapping[str, classifier.Detector],
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    input_cols = {"host": host, "path": path, "text": F.col("text")}
    texts_df = docs_df.select(
        document_key(),
        *(
            F.coalesce(value.cast("string"), F.lit("")).alias(name)
            for name, value in input_cols.items()
        ),
    )
    scored_df = with_site_posteriors(
        stored(classifier.predict(texts_df, detectors)), list(detectors)
    )
    return scored_df.withColumn(
        "kept",
        F.array_max(F.array(*(f"{fault}_probability" for fault in detectors)))
        <= threshold,
    )


def _estimate_priors(
    path_stats_df: DataFrame, fault: str
) -> tuple[float, float, float]:
    """Estimate the corpus-wide fault rate and the host and path prior strengths, as document pseudo-counts.

    Prior strength is the ratio of within-site to between-site variance. The variances are method-of-moments estimates
    from an unbalanced nested ANOVA. Sites that differ no more than expected by chance are fully pooled.
    """
    n = F.col("n").cast("double")
    total = F.col(f"{fault}_1")
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(n).alias("n"),
        F.sum(total).alias(f"{fault}_1"),
        F.count("*").alias("paths"),
        F.sum(f"{fault}_2").alias("squares"),
        F.sum(total * total / n).alias("path_squares"),
        F.sum(n * n).alias("path_sizes"),
    )
    sums = host_stats_df.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "paths", "squares", "path_squares", "path_sizes")
        ),
        F.count("*").alias("hosts"),
        F.sum(total).alias("total"),
        F.sum(total * total / n).alias("host_squares"),
        F.sum(n * n).alias("host_sizes"),
        F.sum(F.col("path_sizes") / n).alias("nested_sizes"),
    ).first()
    if not sums.hosts:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0) / weight if weight > 1e-6 else 0

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            if between_var
            else _STRONGEST_PRIOR
        )

    within_var = estimate_variance(
        sums.squares - sums.path_squares, sums.n - sums.paths
    )
    between_path_var = estimate_variance(
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.nested_sizes,
    )
    expected_squares = (sums.hosts - 1) * within_var + (
        sums.nested_sizes - sums.path_sizes / sums.n
    ) * between_path_var
    between_host_var = estimate_variance(
        sums.host_squares - sums.total**2 / sums.n - expected_squares,
        sums.n - sums.host_sizes / sums.n,
    )
    return (
        sums.total / sums.n,
        estimate_strength(between_host_var),
        estimate_strength(between_path_var),
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(clipped / (1 - clipped))
