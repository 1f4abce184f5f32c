"""Jobs that run the text operators on an input directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import (
    chat,
    decontamination,
    frames,
    html_extraction,
    jaccard_join,
    lexical_search,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    source_divergence,
    substring_dedup,
    toxicity,
    url_filters,
)
from tillgate.llm.url_filters import ALLOW, BLOCK
from tillgate.schemas import LONG, STRING, table
from tillgate.sources import tables

__all__ = [
    "extract_main_text",
    "dedup_substrings",
    "find_benchmark_leaks",
    "judge_quality",
    "filter_urls",
    "dedup_lines",
    "group_near_duplicates",
    "format_chats",
    "mix_sources",
    "score_toxicity",
    "search_documents",
    "audit_sources",
    "scan_secrets",
]

TABLE_SCHEMAS = {
    "documents": table(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": table(doc_id=LONG, quality=LONG, toxic=LONG),
    "benchmark": table(item_id=LONG, text=STRING),
    "pages": table(page_id=LONG, url=STRING, html=STRING),
    "conversations": table(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
    "site_rules": table(host=STRING, path=STRING, verdict=STRING),
    "wildcard_rules": table(pattern=STRING, verdict=STRING),
}

# Default URL rules, overridden by a table of the same name in the input directory.
DEFAULT_RULES = {
    "site_rules": [
        ("net", "/", BLOCK),
        ("example.net", "/en/", ALLOW),
        ("example.com", "/de/", BLOCK),
        ("org", "/fr/", ALLOW),
    ],
    "wildcard_rules": [
        (pattern, BLOCK)
        for pattern in "adult porn xxx casino poker bets pills ads*track* spam".split()
    ],
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from the input directory."""
    return tables.read_table(spark, data_dir, name, TABLE_SCHEMAS[name])


def extract_main_text(
    spark: SparkSession,
    data_dir: str,
    max_training_pages: int = html_extraction.MAX_TRAINING_PAGES,
) -> DataFrame:
    """Extract each web page's main content, removing menus, ads, comments and other boilerplate.

    The extraction model is first trained on at most ``max_training_pages`` of the pages.
    """
    pages = read(spark, data_dir, "pages")
    model = html_extraction.fit(pages, max_training_pages)
    return html_extraction.extract(pages, model).drop("html")


def dedup_substrings(
    spark: SparkSession,
    data_dir: str,
    min_span_bytes: int = substring_dedup.MIN_SPAN_BYTES,
) -> DataFrame:
    """Remove duplicate substrings from all but the first document containing them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_duplicate_substrings(docs, min_span_bytes)


def find_benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    error_percent: int = decontamination.ERROR_PERCENT,
) -> DataFrame:
    """Find the benchmark items contained in each document, including approximate matches."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    annotated = decontamination.find_leaks(docs, benchmark, error_percent)
    return annotated.select("doc_id", "contaminated", "leaks")


def judge_quality(
    spark: SparkSession,
    data_dir: str,
    min_log_ratio: float = quality.MIN_LOG_RATIO,
    max_examples: int = frames.MAX_EXAMPLES,
) -> DataFrame:
    """Check whether each document passes the base quality rules and resembles the reference text.

    The reference text is a sample of at most ``max_examples`` documents labelled as high quality.
    """
    docs = read(spark, data_dir, "documents")
    positive_labels = read(spark, data_dir, "labels").filter(F.col("quality") == 1)
    model = quality.fit(
        docs,
        frames.sample_labelled_texts(docs, positive_labels, "quality", max_examples),
    )
    scored = quality.score_quality(docs, model, min_log_ratio)
    return scored.select("doc_id", *quality.QUALITY_COLUMNS.names)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked using site rules and wildcard rules.

    Rules are read from the ``site_rules`` and ``wildcard_rules`` tables, falling back to
    ``DEFAULT_RULES`` if a table is missing.
    """

    def load_rules(name: str) -> DataFrame:
        if tables.has_table(spark, data_dir, name):
            return read(spark, data_dir, name)
        return tables.literal_table(spark, DEFAULT_RULES[name], TABLE_SCHEMAS[name])

    site_rules = url_filters.site_rules(load_rules("site_rules"))
    wildcard_rules = url_filters.wildcard_rules(load_rules("wildcard_rules"))
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(pages, site_rules.union(wildcard_rules)).drop(
        "url"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines from all but the first document containing them."""
    return line_dedup.deduplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    percent: int = jaccard_join.SimilarityConfig.percent,
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    docs = read(spark, data_dir, "documents")
    components = jaccard_join.find_components(
        docs, jaccard_join.SimilarityConfig(percent)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def format_chats(
    spark: SparkSession, data_dir: str, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as context."""
    return chat.expand_conversations(
        read(spark, data_dir, "conversations"), keep_unanswered=keep_unanswered
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float = mixing.TARGET_ENTROPY,
    max_epochs: float = mixing.MAX_EPOCHS,
) -> DataFrame:
    """Resample the corpus into a training mix of the same size with more balanced sources."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix(docs, target_entropy=target_entropy, max_epochs=max_epochs)


def score_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = frames.MAX_EXAMPLES
) -> DataFrame:
    """Return each document's toxicity probability and toxic spans.

    The model is trained on at most ``max_examples`` labels, excluding ``held_out`` documents.
    """
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score(docs, fit_toxicity_model(spark, data_dir, max_examples))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), *toxicity.TOXICITY_COLUMNS.names
    )


def search_documents(
    spark: SparkSession, data_dir: str, top: int = lexical_search.TOP_K
) -> DataFrame:
    """Return the ``top`` documents for each benchmark item, ranked by BM25."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return lexical_search.search(docs, benchmark, top)


def audit_sources(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = source_divergence.MIN_DOCUMENTS,
    top_terms: int = source_divergence.TOP_TERMS,
) -> DataFrame:
    """Report the divergence between sources in each language, and their overrepresented terms."""
    return source_divergence.compute_source_divergence(
        read(spark, data_dir, "documents"), min_documents, top_terms
    )


def scan_secrets(
    spark: SparkSession,
    data_dir: str,
    false_discovery_rate: float = secret_scan.FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Locate passwords, keys and other random strings in each document without exposing them.

    ``spans`` lists all findings. Fixed-pattern matches are also counted by kind, and
    ``base_sha256`` is the digest of those matches, which does not depend on other documents.
    """
    scanned = secret_scan.scan(read(spark, data_dir, "documents"), false_discovery_rate)
    secrets = F.col("secrets")
    kinds = secret_scan.PATTERNS
    return scanned.select(
        "doc_id",
        *(
            F.size(secret_scan.of_kinds(secrets, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(secret_scan.listed(secret_scan.of_kinds(secrets, *kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.listed(secrets).alias("spans"),
    )


def fit_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = frames.MAX_EXAMPLES
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the input directory's labelled documents, holding out one third."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    examples = frames.sample_labelled_texts(
        docs, labels.filter(~_is_holdout()), "toxic", max_examples
    )
    return toxicity.fit(examples)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
