"""Predefined queries that run each operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import classifier, rules, secrets, urls
from skyledger.llm.corpus import is_held_out, read_table
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.language_model import load_sentencepiece, score_documents
from skyledger.llm.packing import pack_pieces
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.tokens import tokenize_and_split
from skyledger.llm.vocabulary import vocabulary_path
from skyledger.llm.warc import WarcStore
from skyledger.session import materialize, new_work_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SCORING_VOCABULARY = "piece_bpe_32k.model"
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5
PASSAGE_WORDS = 51

SITES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)
# Blocked when no site rule matches: gambling, adult, pharma, spam and advertising hosts, and executables.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "pills",
    "spam",
    "ads",
)
BLOCKED_FILE_TYPES = ("exe", "apk", "msi")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per pattern, a digest of their spans, all spans and the confirmed count."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.array_compact("findings.format")).cast("long").alias("n_confirmed"),
    )


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match between a document and a benchmark item, with its edit distance and position."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read them back and return each record's metadata."""
    store = WarcStore(spark, new_work_path(spark, "web-archive"))
    store.write(read_table(spark, data_dir, "pages"))
    return store.read(store.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the production tokenizer and sequence length, replacing each piece's ids with a checksum."""
    pieces = tokenize_and_split(
        docs,
        vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts after deduplication, and a digest of the remaining text.

    Repeats of 400 bytes or more are removed. `n_repeated_words` counts the words in repeated passages of
    more than 50 words, regardless of byte length.
    """

    def sum_span_lengths(column: str) -> Column:
        return F.aggregate(
            column,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        )

    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("repeated_words").alias("n_repeated_words"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its results under the base and standard policies, and its failed rules."""
    metrics = rules.build_ledger(read_table(spark, data_dir, "documents"))
    return rules.apply_policy(metrics, rules.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~rules.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on the labels that are not held out."""
    features = materialize(
        classifier.extract_text_features(read_table(spark, data_dir, "documents")),
        "features",
    )
    held_out = is_held_out(CLASSIFIER_FOLDS)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = classifier.fit_discriminant(features.join(labels, "doc_id"))
    return model.score(features).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_odds"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, and the first document id and size of its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "group_size"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, with the longest matching site `rule` or else a `wildcard_rule`."""
    all_rules = [
        *urls.build_site_rules(SITES),
        *(urls.build_host_word_rule(urls.BLOCK, word) for word in BLOCKED_HOST_WORDS),
        *(
            urls.build_file_type_rule(urls.BLOCK, extension)
            for extension in BLOCKED_FILE_TYPES
        ),
    ]
    rule = F.col("rule")
    is_site_rule = rule.isin([site for _, site in SITES])
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), all_rules).select(
        *("page_id", "host", "path"),
        F.when(is_site_rule, rule).alias("rule"),
        "verdict",
        F.coalesce(F.when(~is_site_rule, rule), "resolved_rule").alias("wildcard_rule"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the word-count and subword models, with one fold held out."""
    vocabulary = load_sentencepiece(vocabulary_path(SCORING_VOCABULARY, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        is_held_out(LANGUAGE_MODEL_FOLDS),
    )
