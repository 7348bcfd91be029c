"""Corpus processing jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    bpe,
    infilling,
    proofs,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)
from airshed.llm.columns import text_or_empty
from airshed.llm.decontamination import find_leaks
from airshed.llm.license_scan import (
    TYPOGRAPHIC_SEPARATORS,
    is_license_allowed,
    scan_licenses,
)
from airshed.llm.line_dedup import remove_repeated_units
from airshed.llm.manifest import Manifest, build_manifest
from airshed.llm.near_duplicates import group_near_duplicates
from airshed.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_substrings
from airshed.llm.tables import (
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from airshed.runtime import new_work_folder
from airshed.sources.folders import qualify_path
from airshed.sources.outputs import Outputs

SHARDS = 64
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Write the documents as balanced shards in the ``shards`` subdirectory and return their shard assignments."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), sharding.make_shard_names(shards)
    )
    written_df = sharding.write_shards(
        sharded_df, f"{output_dir or new_work_folder(spark)}/shards"
    )
    return written_df.select("doc_id", "slot", "shard", _n_bytes().alias("n_bytes"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base rule kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _load_url_labels(
    spark: SparkSession, data_dir: str, labels_path: str | None
) -> DataFrame:
    if labels_path is None:
        return url_filter.generate_weak_labels(read_table(spark, data_dir, "pages"))
    return spark.read.parquet(labels_path).withColumn(
        "is_bad", F.col("is_bad").cast("boolean")
    )


def url_filter_accuracy(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Return the precision and recall of the learned templates on held-out labelled URLs."""
    return url_filter.evaluate_holdout_accuracy(
        _load_url_labels(spark, data_dir, labels_path)
    )


def classify_urls(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using explicit rules, falling back to learned templates.

    Templates are trained on a Parquet table of ``url`` and ``is_bad`` or, by default, on weak labels from page content.
    """
    pages_df = read_table(spark, data_dir, "pages")
    template_tree = url_filter.learn_templates(
        _load_url_labels(spark, data_dir, labels_path)
    )
    classified_df = url_filter.judge_urls(
        pages_df.select("page_id", "url"), template_tree, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    model = bpe.serialise_model(bpe.read_ranks(rank_file))
    return bpe.encode(read_documents(spark, data_dir), model, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning the remaining text and removed spans."""
    return remove_repeated_units(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_spans"),
        (F.length(text_or_empty()) - F.length("kept_text"))
        .cast("long")
        .alias("n_removed_chars"),
        "removed",
        F.col("kept_text").alias("text"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum item coverage."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning per-document counts and a digest of the remainder.

    A 50-word passage is often shorter than that, so ``has_repeat`` also flags 200-byte repeats.
    """
    return remove_repeated_substrings(
        read_documents(spark, data_dir), passage_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "has_repeat",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes both their thresholds and the content rule cascade."""
    docs = read_documents(spark, data_dir)
    evaluated_df = quality.apply_cascade(
        quality.measure(docs), quality.plan_cascade(docs, quality.CONTENT_RULES)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        (~F.col("base_failed") & F.col("kept")).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    grouped_df = group_near_duplicates(read_documents(spark, data_dir))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line-level fill-in-the-middle transform and return digests of the transformed and restored text."""
    return infilling.fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def infill_documents(
    spark: SparkSession,
    data_dir: str,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Rearrange each document's lines for fill-in-the-middle training and add a ``form`` column.

    Change ``seed`` to get different split points, e.g. for another epoch.
    """
    docs = read_documents(spark, data_dir)
    config = infilling.InfillingConfig(seed, "\n", percent, spm_percent)
    infilled_df = infilling.fill_in_middle(
        docs.select("doc_id", "text", F.struct("*").alias("given")), config
    )
    updated_doc = (
        F.col("given")
        .withField("text", F.col("output"))
        .withField("form", F.col("form"))
    )
    return infilled_df.select(updated_doc.alias("document")).select("document.*")


def infill_windows(
    spark: SparkSession,
    data_dir: str,
    max_chars: int = infilling.CONTEXT_CHARS,
    seed: int = 7,
    percent: int = 100,
) -> DataFrame:
    """Split each full document into fill-in-the-middle examples that fit a context of ``max_chars`` code points."""
    config = infilling.InfillingConfig(seed, percent=percent)
    windows_df = infilling.fill_in_windows(
        read_documents(spark, data_dir), max_chars, config
    )
    return windows_df.select(
        "doc_id", "window_no", "form", F.col("output").alias("text")
    )


def publish_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle ``manifest`` and return each document's inclusion proof against its root."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    manifest.save(Outputs(spark, output_dir))
    return proofs.add_proofs(manifest, manifest.entries).select(
        "doc_id", "leaf", "subroot", "root", "proof"
    )


def publish_excerpt(
    spark: SparkSession, data_dir: str, manifest_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``manifest`` excerpt proving that these documents belong to a published corpus, and return its entries."""
    source = Outputs(spark, manifest_dir)
    outputs = Outputs(spark, output_dir)
    if qualify_path(spark, outputs.folder) == qualify_path(spark, source.folder):
        raise ValueError(
            "An excerpt needs a folder of its own, or it would take the whole manifest's place."
        )
    excerpt = proofs.build_excerpt(
        Manifest.load(source), read_table(spark, data_dir, "documents")
    )
    excerpt.save(outputs)
    return excerpt.entries


def _load_published_manifest(
    spark: SparkSession, manifest_dir: str, root: str | None
) -> Manifest:
    manifest = Manifest.load(Outputs(spark, manifest_dir))
    if root not in (None, manifest.root):
        raise ValueError(
            f"The manifest in {manifest_dir} has the root {manifest.root}, not {root}."
        )
    return manifest


def _audit(spark: SparkSession, data_dir: str, manifest: Manifest) -> DataFrame:
    audit_df = proofs.audit_against_manifest(
        manifest, read_table(spark, data_dir, "documents"), with_additions=True
    )
    return audit_df.select("doc_id", "leaf", "status", "folded_root", "verified")


def audit_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """Report whether each document is intact, changed, missing or added relative to the manifest in ``manifest_dir``.

    Anyone who can modify the documents could also republish the manifest, so it must match ``root``, if given.
    Excerpts are also rejected: they have the same root but would hide missing documents.
    """
    manifest = _load_published_manifest(spark, manifest_dir, root)
    if manifest.is_excerpt():
        raise ValueError(
            f"The manifest in {manifest_dir} is an excerpt: it does not list all documents of its root."
        )
    return _audit(spark, data_dir, manifest)


def audit_excerpt(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Report whether each document belongs to the corpus with the given ``root``, using only a manifest excerpt."""
    return _audit(spark, data_dir, _load_published_manifest(spark, manifest_dir, root))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their strictest terms, and where it mentions the four main license families.

    Word and mention counts use ASCII separators. Text containing curly quotes, dashes or special spaces is
    rescanned for licenses with those characters as additional word separators.
    """
    # Java regex tests the members of this character class one by one, so rule out ASCII first with a single range.
    has_typographic_separators = F.col("text").rlike(
        rf"[^\x00-\x7F](?<=[{TYPOGRAPHIC_SEPARATORS}])"
    )
    license_result = F.struct("licenses", "license_score", "license_terms")
    ascii_scan_df = scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_words").alias("n_plain_words"),
        F.filter("detections", lambda detection: detection["kind"] == "mention").alias(
            "base"
        ),
        license_result.alias("verdict"),
        F.when(has_typographic_separators, F.col("text")).alias("text"),
    )
    final_result = F.when(F.col("text").isNull(), F.col("verdict")).otherwise(
        license_result
    )
    return (
        scan_licenses(ascii_scan_df, separators=TYPOGRAPHIC_SEPARATORS)
        .withColumn("verdict", final_result)
        .select(
            "doc_id",
            F.col("n_plain_words").alias("n_words"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start_word").alias("first_word"),
            F.array_max("base.start_word").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            F.array_join(
                F.array_sort(F.array_union("base.label", "verdict.licenses")), ","
            ).alias("labels"),
            F.col("verdict.license_score").alias("score"),
            F.col("verdict.license_terms").alias("terms"),
        )
    )


def filter_by_license(
    spark: SparkSession, data_dir: str, strictest: str = "permissive"
) -> DataFrame:
    """Drop documents with license terms stricter than ``strictest``, including notices with typographic separators.

    Documents with no detected license are kept.
    """
    docs = read_documents(spark, data_dir).select("text", F.struct("*").alias("given"))
    return (
        scan_licenses(docs, separators=TYPOGRAPHIC_SEPARATORS)
        .filter(is_license_allowed(strictest))
        .select("given.*")
    )
