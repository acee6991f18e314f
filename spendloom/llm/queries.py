"""Queries that run each operator with its production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.alignment import align_tokens, add_link_stats
from spendloom.llm.collocations import mine_collocations
from spendloom.llm.decontamination import find_benchmark_spans, count_span_words
from spendloom.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from spendloom.llm.neighbours import search_within
from spendloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from spendloom.llm.pii import find_pii, train_pii_model
from spendloom.llm.pii_examples import build_weakly_labelled_examples
from spendloom.llm.pii_rules import RULE_KINDS
from spendloom.llm.quality import score_quality, train_quality
from spendloom.llm.sharding import assign_shards
from spendloom.llm.simhash import near_duplicate_groups
from spendloom.llm.substrings import remove_repeated_passages
from spendloom.llm.token_counts import count_tokens, null_as_empty
from spendloom.llm.tokenizer import ByteMappedTokenizer, Tokenizer
from spendloom.llm.toxicity import score_toxicity, train_toxicity
from spendloom.sources.tables import Table
from spendloom.sources.workspace import scratch_path

TOXICITY_THRESHOLD = 0.3
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NEIGHBOURS, QUERY_EVERY = 20, 20
SHARDS, ROW_OVERHEAD_BYTES = 24, 8
COLLOCATIONS_PER_LANGUAGE = 2000
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Quality rating scale: badly written, well written but toxic, and suitable for training.
JUNK, WELL_FORMED, WHOLESOME = 0, 1, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    n_hit = count_span_words("hit_spans")
    return find_benchmark_spans(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and probability of being well formed. Training holds out a quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    well_written_grade = F.when(F.col("toxic") == 1, WELL_FORMED).when(
        F.col("toxic") == 0, WHOLESOME
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_written_grade
    )
    ratings = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    scored = score_quality(
        documents, train_quality(documents, ratings), min_grade=WELL_FORMED
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece after packing into 4,096-token training sequences."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of ``documents``, with their token ids replaced by a checksum."""
    pieces = split_into_pieces(
        documents, Tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Return the packed sequences of ``documents`` with their token ids, ready for training."""
    pieces = split_into_pieces(
        documents, Tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without a ``cache`` location, the cache lasts only for this run."""
    n_bytes = F.octet_length(null_as_empty(F.col("text"))).cast("bigint")
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )
    cache_table = Table(spark, cache or scratch_path(spark, "token-counts"))
    counts = count_tokens(documents, Tokenizer(COUNTING_TOKENIZER), cache_table)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    renamed = predictions.selectExpr(
        "doc_id", "lang_pred", "lang_score AS score", "lang_rejected AS rejected"
    )
    return renamed.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every embedding whose id is divisible by 20."""
    return search_within(
        read_table(spark, folder, "embeddings"),
        F.col("vec_id") % QUERY_EVERY == 0,
        NEIGHBOURS,
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts adjacent."""
    text = null_as_empty(F.col("text"))
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        doc_stats, SHARDS, F.col("size"), ["doc_id"], group=F.col("text_hash")
    )
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and return word counts and a digest of the remainder."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    single_spaced = F.trim(
        F.regexp_replace(
            null_as_empty(F.col("text")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tagged = find_pii(
        documents, train_pii_model(build_weakly_labelled_examples(documents))
    )

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"
        )

    return tagged.withColumn(
        "ruled", F.filter("pii_spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(ruled, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans("ruled"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    language = F.coalesce("lang", F.lit(UNDETERMINED))
    return mine_collocations(
        read_table(spark, folder, "documents"), language, COLLOCATIONS_PER_LANGUAGE
    ).selectExpr(
        "scope AS lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document, and report the corpus frequency of its alignment links."""
    documents = read_table(spark, folder, "documents")
    tokenizers = map(ByteMappedTokenizer, ALIGNED_TOKENIZERS)
    aligned = align_tokens(
        documents, *tokenizers, columns=["n_a", "n_b", "n_groups", "links", "groups"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    link_stats = add_link_stats(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return link_stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
