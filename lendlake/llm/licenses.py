"""Detect the license of each file in a source tree.

License files, comment headers and other notices are converted to sparse TF-IDF vectors of unigrams and bigrams, then
joined to template vectors on term to compute cosine similarity. A file without its own license inherits one from the
nearest enclosing folder with a license file. Identical passages, such as most headers, are deduplicated before matching.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import Workspace, broadcast_if_small, stored
from lendlake.llm.license_templates import NO_LICENSE_GRANTED, TEMPLATES
from lendlake.operators.joins import lookup_join

# SPDX value for a license file that matches no template.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*+|\.(?:txt|md|rst|lesser|lib))?\z"
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|released under|warrant"
    r"|cc[ -]?(?:by|0)\b|gpl"
)
_COMMENT_HEADER_PATTERN = (
    r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))*+"
)
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^\W*+copyright\W++(?:c\W++)?\d{4}.*?(?=all rights reserved|$)"
)


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return the ``license`` and its provenance for each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``origin`` is ``own`` or ``inherited``, ``license_path`` is the file where the license was found, and ``cosine`` is the
    similarity score. All four columns are null if no license applies. ``templates`` holds (license, text) pairs.

    Notices are detected anywhere in a text, regardless of its length. If several match, any license grant takes precedence
    over "all rights reserved", then the highest match score wins, with ties broken by license name. An unmatched license
    file is reported as ``UNKNOWN_LICENSE`` and overrides licenses in parent folders. A file with null or empty text has no
    license of its own, and one with a null path inherits none. Duplicate rows and rows with null IDs are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed_files = files.select(
        F.col("doc_id").cast("long"),
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        is_license_file.alias("is_license_file"),
        _extract_passages(F.col("text"), is_license_file).alias("passages"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Workspace() as workspace:
        parsed_files = workspace.store(parsed_files)
        passages = parsed_files.select("row", F.explode("passages").alias("text"))
        passages = passages.withColumn("passage", F.unhex(F.md5("text")))
        matches = find_best_templates(
            passages.select("passage", "text").distinct(), templates, workspace
        )
        file_matches = lookup_join(
            passages.drop("text"),
            matches.filter(F.col("cosine") >= min_cosine),
            ["passage"],
            "inner",
        )
        best_matches = file_matches.groupBy("row").agg(
            F.min(
                _build_license_match(*map(F.col, ("license", "cosine", "wording")))
            ).alias("own")
        )
        unknown_match = _build_license_match(
            F.lit(UNKNOWN_LICENSE), F.lit(None).cast("double"), F.lit(0.0)
        )
        own_match = F.coalesce(
            "own", F.when(F.col("is_license_file"), unknown_match)
        ).withField("license_path", F.col("path"))
        file_licenses = stored(
            parsed_files.drop("passages")
            .join(best_matches, "row", "left")
            .withColumn("own", own_match)
        )

    origin = (
        F.when(F.col("own").isNotNull(), "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .alias("origin")
    )
    resolved = lookup_join(
        file_licenses, _resolve_inherited_licenses(file_licenses), ["folder"]
    ).withColumn("found", F.coalesce("own", "inherited"))
    return resolved.select(
        "doc_id", "path", "found.license", origin, "found.license_path", "found.cosine"
    )


def find_best_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], workspace: Workspace
) -> DataFrame:
    """Return the best template's ``license`` and ``cosine`` for each ``passage`` whose ``text`` contains a template term.

    The TF-IDF weight is ``(1 + ln(count)) * ln((1 + licenses) / licenses using the term)``, so common boilerplate has
    almost no weight. Out-of-vocabulary terms get the IDF of a term used by one license. ``wording`` is the match score: the
    dot product, heavily penalized for low similarity so that a license's title outranks a longer passage citing another.
    """
    spark = passages.sparkSession
    license_ids, texts = (
        [template[field] for template in templates] for field in (0, 1)
    )
    template_table = pa.table(
        [range(len(license_ids)), license_ids, texts],
        pa.schema(
            {"template": pa.int32(), "license": pa.string(), "text": pa.string()}
        ),
    )
    terms = _term_weights(spark.createDataFrame(template_table), "template", "license")

    def compute_idf(license_count: Column) -> Column:
        return F.log((1 + len(set(license_ids))) / license_count)

    idf_weights = workspace.store(
        terms.groupBy("term").agg(
            compute_idf(F.count_distinct("license")).alias("rarity")
        )
    )
    template_vectors = terms.join(idf_weights, "term").withColumn(
        "known", F.col("frequency") * F.col("rarity")
    )
    norms = template_vectors.groupBy("template").agg(
        F.sqrt(F.sum(F.pow("known", 2))).alias("template_norm")
    )
    postings = workspace.store(
        template_vectors.join(norms, "template").select(
            "term", "template", "license", "known", "template_norm"
        )
    )

    passage_vectors = _term_weights(passages, "passage").join(
        broadcast_if_small(idf_weights), "term", "left"
    )
    weight = F.col("frequency") * F.coalesce("rarity", compute_idf(F.lit(1)))
    passage_vectors = workspace.store(
        passage_vectors.select("passage", "term", weight.alias("weight"))
    )
    norms = passage_vectors.groupBy("passage").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    dot_products = passage_vectors.join(broadcast_if_small(postings), "term")
    dot_products = dot_products.groupBy(
        "passage", "template", "license", "template_norm"
    )
    dot_products = dot_products.agg(
        F.sum(F.col("weight") * F.col("known")).alias("product")
    ).join(norms, "passage")
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(
        F.col("product") / (F.col("norm") * F.col("template_norm")), 9
    ).alias("cosine")
    best_template = F.min(
        F.struct(
            -cosine,
            "license",
            F.round(F.col("product") * cosine**4, 6).alias("wording"),
            cosine,
        )
    )
    best_matches = dot_products.groupBy("passage").agg(best_template.alias("best"))
    return best_matches.select("passage", "best.license", "best.cosine", "best.wording")


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages containing legal keywords: license file text, comment headers, paragraphs and sentences.

    Each paragraph is trimmed to the span from its first to its last line containing a legal keyword.
    """

    def has_legal_keyword(passage: Column) -> Column:
        return passage.rlike(_LEGAL_KEYWORD_PATTERN)

    def trim_paragraph(lines: Column) -> Column:
        keyword_positions = F.transform(
            lines, lambda line, idx: F.when(has_legal_keyword(line), idx + 1)
        )
        span = F.transform(
            F.array(keyword_positions),
            lambda pos: F.slice(
                lines, F.array_min(pos), F.array_max(pos) - F.array_min(pos) + 1
            ),
        )
        return F.array_join(span[0], "\n")

    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*+\n"), has_legal_keyword)
    paragraphs = F.transform(
        F.transform(paragraphs, lambda paragraph: F.split(paragraph, "\n")),
        trim_paragraph,
    )
    sentences = F.split(text, r"\n|(?<=[.!?])\s++(?=\p{Lu})")
    file_and_header = F.array(
        F.when(is_license_file, text),
        F.regexp_extract(text, _COMMENT_HEADER_PATTERN, 0),
    )
    return F.when(
        has_legal_keyword(text),
        F.array_distinct(
            F.concat(
                paragraphs,
                F.filter(F.concat(file_and_header, sentences), has_legal_keyword),
            )
        ),
    )


def _term_weights(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of unigrams and bigrams, ignoring copyright holders and version formatting."""
    text = F.regexp_replace(
        F.regexp_replace(F.lower("text"), _COPYRIGHT_LINE_PATTERN, ""),
        "licenc",
        "licens",
    )
    text = F.regexp_replace(
        F.regexp_replace(text, r"(?:\b|(?<=gpl))(?:version|v)\.?\s*+(?=\d)", " "),
        r"(?<=\d)\.0\b",
        "",
    )
    tokens = texts.select(
        *keys,
        F.regexp_extract_all(text, F.lit(r"\d++(?:\.\d++)?|\p{L}++"), 0).alias("words")
    )
    tokens = tokens.select(*keys, "words", F.posexplode("words").alias("place", "word"))
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    terms = tokens.select(
        *keys, F.explode(F.array("word", bigram)).alias("term")
    ).filter(F.col("term").isNotNull())
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_license_match(
    license_id: Column, cosine: Column, match_score: Column
) -> Column:
    """Build a license match struct that sorts the strongest match first."""
    priority = (
        F.when(license_id == UNKNOWN_LICENSE, 2)
        .when(license_id == NO_LICENSE_GRANTED, 1)
        .otherwise(0)
    )
    return F.struct(
        priority.alias("weakness"),
        (-match_score).alias("shortness"),
        license_id.alias("license"),
        cosine.alias("cosine"),
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """For each ``folder``, return the match from the nearest license file in that folder or its ancestors."""
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min("own").alias("finding"))
    )
    folders = files.filter(F.col("folder").isNotNull()).select("folder").distinct()
    ancestors = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("folder")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    return (
        lookup_join(ancestors, folder_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(F.max_by("finding", "depth").alias("inherited"))
    )
