"""The command line of the corpus operators. Each command reads Parquet and writes a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import classifier, repeats, rules, simhash, urls
from skyledger.llm.corpus import is_held_out
from skyledger.llm.decontamination import MatchConfig, drop_contaminated
from skyledger.llm.language_model import load_sentencepiece, score_documents
from skyledger.llm.packing import assemble_sequences, pack_pieces
from skyledger.llm.queries import LANGUAGE_MODEL_FOLDS, SEQUENCE_TOKENS
from skyledger.llm.secrets import MASK, redact_secrets
from skyledger.llm.tokens import tokenize_and_split
from skyledger.llm.warc import WarcStore
from skyledger.session import build_session, discarding_intermediates, materialize

POLICIES = {policy.version: policy for policy in rules.POLICIES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Fails if the output directory already exists, so data is never overwritten."""
    options = _parser().parse_args(argv)
    spark = spark or build_session()
    with discarding_intermediates(spark):
        result = options.run(spark, options)
        if result is not None:
            result.write.parquet(options.output)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame | None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument("output")
        return subparser.add_argument

    add_option = add_command("filter", _filter)
    add_option(
        "--policy",
        type=int,
        choices=POLICIES,
        default=rules.STANDARD_POLICY.version,
        help="a policy's version",
    )
    add_command("ledger", _ledger)
    add_command("ablate", _ablate)
    add_option = add_command("classify", _classify)
    add_option("--labels", required=True, help="a table of doc_id and quality, 0 or 1")
    add_option = add_command("dedup", _dedup)
    add_option(
        "--radius",
        type=int,
        default=simhash.RADIUS,
        help="the most bits in which near-duplicates differ",
    )
    add_option = add_command("cut-repeats", _cut_repeats)
    add_option(
        "--min-bytes",
        type=int,
        default=repeats.MIN_LENGTH,
        help="the shortest repeat to remove",
    )
    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="a table of item_id and text")
    add_option(
        "--max-edit-share",
        type=float,
        default=MatchConfig.max_edit_share,
        help="of an item's words",
    )
    add_option = add_command("redact", _redact)
    add_option("--mask", default=MASK, help="the text to put in place of a secret")
    add_option = add_command("score", _score)
    add_option("--vocabulary", required=True, help="a SentencePiece model file")
    add_option = add_command("pack", _pack)
    add_option("--tokenizer", required=True, help="a tokenizer's JSON file")
    add_option(
        "--end-id", type=int, required=True, help="the id that closes each document"
    )
    add_option(
        "--length",
        type=int,
        default=SEQUENCE_TOKENS,
        help="the most tokens in a sequence",
    )
    add_option = add_command("judge-urls", _judge_urls)
    for action in (urls.ALLOW, urls.BLOCK):
        add_option(
            f"--{action}",
            nargs="+",
            default=[],
            metavar="SITE",
            help="such as example.com/en/",
        )
    add_command("archive", _archive)
    add_command("index", _index)
    add_option = add_command("extract", _extract)
    add_option(
        "--archives",
        help="the folder that was indexed, if the store does not hold its archives",
    )
    add_option(
        "--where",
        default="true",
        help="a condition on the index, such as \"url LIKE '%%/en/%%'\"",
    )
    return parser


def _filter(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return rules.filter_by_policy(
        spark.read.parquet(options.input), POLICIES[options.policy]
    )


def _ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store each document's measurements and the bits of the rules that it fails."""
    return rules.build_ledger(spark.read.parquet(options.input))


def _ablate(spark: SparkSession, options: Namespace) -> DataFrame:
    """From a stored ledger alone, count what each rule removes under each policy."""
    return rules.compute_ablations(spark.read.parquet(options.input))


def _classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn quality from all labels, and score every document."""
    features = materialize(
        classifier.extract_text_features(spark.read.parquet(options.input)), "features"
    )
    labels = spark.read.parquet(options.labels).select(
        "doc_id", F.col("quality").alias("label")
    )
    return classifier.fit_discriminant(features.join(labels, "doc_id")).score(features)


def _dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(options.input), radius=options.radius
    )


def _cut_repeats(spark: SparkSession, options: Namespace) -> DataFrame:
    """List each document's repeated spans and the bytes that remain."""
    return repeats.remove_repeats(spark.read.parquet(options.input), options.min_bytes)


def _decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    docs = spark.read.parquet(options.input)
    benchmark = spark.read.parquet(options.benchmark)
    return drop_contaminated(docs, benchmark, MatchConfig(options.max_edit_share))


def _redact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mask the secrets in all documents."""
    return redact_secrets(spark.read.parquet(options.input), options.mask)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give each document its probability under a subword model, with one fold held out."""
    vocabulary = load_sentencepiece(options.vocabulary)
    return score_documents(
        spark.read.parquet(options.input), vocabulary, is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def _pack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tokenize the documents and write full training sequences."""
    pieces = tokenize_and_split(
        spark.read.parquet(options.input),
        options.tokenizer,
        options.length,
        options.end_id,
    )
    return assemble_sequences(pack_pieces(pieces, options.length))


def _judge_urls(spark: SparkSession, options: Namespace) -> DataFrame:
    """Allow or block each page by the longest site that fits its URL."""
    sites = [
        (action, site)
        for action in (urls.BLOCK, urls.ALLOW)
        for site in getattr(options, action)
    ]
    return urls.apply_url_rules(
        spark.read.parquet(options.input), urls.build_site_rules(sites)
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Write pages to a new store of WARC archives with their index."""
    WarcStore(spark, options.output).write(spark.read.parquet(options.input))


def _index(spark: SparkSession, options: Namespace) -> None:
    """Index a folder of existing WARC archives, which stay where they are, as a new store."""
    WarcStore(spark, options.output, options.input).index_archives()


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read pages back from a store of WARC archives."""
    store = WarcStore(spark, options.input, options.archives)
    return store.pages(store.index().filter(options.where))
