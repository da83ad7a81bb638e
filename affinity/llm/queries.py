"""Queries that run each corpus operator on a directory of tables with production settings and summarize its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from affinity.llm.boilerplate import extract_main_text
from affinity.llm.corpus import WORD_PATTERN, read_table, text_or_empty
from affinity.llm.decontamination import flag_contamination
from affinity.llm.language_id import train_language_filter
from affinity.llm.packing import pack_documents
from affinity.llm.quality import assess_quality
from affinity.llm.scoring import LanguageModel
from affinity.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    RandomnessModel,
    find_secrets,
    labelled_samples,
)
from affinity.llm.sharding import assign_shards
from affinity.llm.simhash import simhash_groups
from affinity.llm.substrings import remove_repeated_passages
from affinity.llm.token_files import read_token_files, write_token_files
from affinity.llm.tokenizing import Encoder, tokenizer_path
from affinity.plans.workspace import new_path


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of the rule matches, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(
        docs, RandomnessModel.train(labelled_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, rule_kinds),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens, returning each piece's token ids and checksum."""
    encoder = Encoder.load(
        docs.sparkSession, tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    pieces = pack_documents(docs, encoder, capacity=1024).withColumn(
        "ids_crc32", crc32("raw_ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's feature counts and whether it passes the base rule and its group's outlier fences."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_signals, ',') AS reasons",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size. Adding a shard would move all boundaries."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in an earlier document, and hash the remaining words."""
    remaining_words = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using models trained with one seventh of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = LanguageModel.train(docs.where(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and supporting evidence."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster, linking pairs within Hamming distance 2."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to Arrow token files, then read them back and return each document's position and checksum."""
    path = new_path(spark, "tokens")
    encoder = Encoder.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    tokenized_docs = read_token_files(spark, path, raw=True)
    return tokenized_docs.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a classifier trained with one third of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = train_language_filter(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )
