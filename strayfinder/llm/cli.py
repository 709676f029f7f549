"""Command-line interface for the text operators: each reads a Parquet table and writes a new one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strayfinder.llm.decontamination import cut_contaminated_spans, drop_contaminated
from strayfinder.llm.fingerprints import add_fingerprints
from strayfinder.llm.language_id import fit_language_id_model, identify_languages
from strayfinder.llm.language_model import fit_pitman_yor
from strayfinder.llm.line_dedup import dedup_lines
from strayfinder.llm.near_dedup import MatchConfig, drop_near_duplicates
from strayfinder.llm.packing import assemble_sequences, pack_pieces
from strayfinder.llm.perplexity import score_documents
from strayfinder.llm.pseudonyms import pseudonymize, restore
from strayfinder.llm.quality import keep_resampled
from strayfinder.llm.queries import PSEUDONYM_KEY_SETTING
from strayfinder.llm.substring_dedup import MIN_MATCH_BYTES, remove_repeated_substrings
from strayfinder.llm.tokenizing import SEQUENCE_TOKENS, tokenize_pieces

Command = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator. Fail without overwriting if the output directory already exists."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"strayfinder.llm {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    args.run(spark.read.parquet(args.input), args).write.parquet(args.output)


def _select(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that resemble a target corpus."""
    return keep_resampled(docs, _read_table_or_docs(docs, args.target), k=args.k)


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents."""
    return dedup_lines(docs)


def _dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, MatchConfig(similarity=args.similarity))


def _dedup_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a copy of each text without the long substrings that appear in earlier documents."""
    return remove_repeated_substrings(docs, args.min_bytes)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents contaminated by a benchmark, or remove its passages from all documents."""
    decontaminate = cut_contaminated_spans if args.cut else drop_contaminated
    return decontaminate(docs, _read_table_or_docs(docs, args.benchmark))


def _languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each text's language, using a model trained on texts with a lang column."""
    return identify_languages(
        docs, fit_language_id_model(_read_table_or_docs(docs, args.train))
    )


def _perplexity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each text's log probability and perplexity."""
    return score_documents(docs, fit_pitman_yor(_read_table_or_docs(docs, args.train)))


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a fingerprint from which the overlap of two texts can be estimated."""
    return add_fingerprints(docs)


def _pseudonymize(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by keyed pseudonyms."""
    return pseudonymize(docs, _load_secret_key(docs.sparkSession))


def _restore(docs: DataFrame, args: Namespace) -> DataFrame:
    """Undo pseudonymize, given the same key."""
    return restore(docs, _load_secret_key(docs.sparkSession))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents, and write training sequences with their token ids."""
    pieces = tokenize_pieces(docs, args.tokenizer, args.tokens, args.end_id)
    return assemble_sequences(pack_pieces(pieces, args.tokens))


def _read_table_or_docs(docs: DataFrame, path: str | None) -> DataFrame:
    """Read the Parquet table at ``path``, or return ``docs`` if no path is given."""
    return docs if path is None else docs.sparkSession.read.parquet(path)


def _load_secret_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        raise SystemExit(f"set {PSEUDONYM_KEY_SETTING} to a secret key")
    return key.encode()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m strayfinder.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet table with doc_id and text")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("select", _select)
    add_arg("--target", required=True, help="a table of good texts")
    add_arg(
        "--k", type=int, help="how many to draw; by default, as many as are not junk"
    )
    add_command("dedup-lines", _dedup_lines)
    add_arg = add_command("dedup-near", _dedup_near)
    add_arg(
        "--similarity",
        type=float,
        default=MatchConfig.similarity,
        help="in word edits, 0 to 1",
    )
    add_arg = add_command("dedup-substrings", _dedup_substrings)
    add_arg(
        "--min-bytes",
        type=int,
        default=MIN_MATCH_BYTES,
        help="the shortest repeat that goes",
    )
    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="a table with item_id and text")
    add_arg(
        "--cut", action="store_true", help="cut passages instead of dropping documents"
    )
    for name, handler in (("languages", _languages), ("perplexity", _perplexity)):
        add_arg = add_command(name, handler)
        add_arg("--train", help="the table to learn from; by default, the input")
    add_command("fingerprint", _fingerprint)
    add_command("pseudonymize", _pseudonymize)
    add_command("restore", _restore)
    add_arg = add_command("pack", _pack)
    add_arg(
        "--tokenizer", help="a tokenizer's JSON file; by default, one in TOKENIZER_DIR"
    )
    add_arg(
        "--tokens", type=int, default=SEQUENCE_TOKENS, help="the length of a sequence"
    )
    add_arg("--end-id", type=int, default=0, help="the token that ends each document")
    return parser
