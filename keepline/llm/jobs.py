"""Jobs that run each corpus operator on its full table with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from keepline.llm import quality, toxicity
from keepline.llm.compression import fit_rules, add_compression_verdict
from keepline.llm.decontamination import mark_contaminated
from keepline.llm.kneser_ney import train_language_model
from keepline.llm.licenses import find_notices
from keepline.llm.main_text import extract_main_text
from keepline.llm.packing import tokenize_into_pieces, pack_pieces
from keepline.llm.repetition import REPETITION_METRICS
from keepline.llm.sharding import assign_shards
from keepline.llm.simhash import group_near_duplicates
from keepline.llm.tables import (
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    read_corpus_table,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
N_SHARDS = 8
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(documents, benchmark)


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repetition metrics and filter decision for each document.

    ``base_failed`` flags texts with fewer than ten words, or with over 20% of their words in repeated 5-grams.
    ``kept`` requires passing that check and having a compression ratio typical of corpus prose of similar length.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    verdicts = add_compression_verdict(documents, fit_rules(documents))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return verdicts.select(
        "doc_id",
        *REPETITION_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & col("rejected_as").isNull()).alias("kept"),
        "compression_ratio",
        "rejected_as",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's article text and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document.

    The baseline columns count only exact matches of ``BASE_PHRASES``, while ``labels`` covers all notices.
    ``score`` is the best match's similarity (1 - edits / phrase length), or 0 if there are no matches.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    scanned = find_notices(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices",
        lambda notice: notice.phrase.isin(*BASE_PHRASES) & (notice.edits == 0),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        zeroifnull(array_max(similarities)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    packed = pack_pieces(
        pieces, finish=lambda df: df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed.select(*PIECE_COLUMNS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log probabilities under a model trained on 80% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(LANGUAGE_MODEL_FOLD.others(documents))
    return model.score(documents).select(
        "doc_id",
        LANGUAGE_MODEL_FOLD.held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_train_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels.

    ``predicted`` uses the default threshold; ``flagged`` uses the threshold calibrated for the document's language.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = TOXICITY_FOLD.others(read_corpus_table(spark, data_dir, "labels"))
    return toxicity.flag_toxic(
        documents, toxicity.train_toxicity_model(documents, labels), labels
    ).select(
        "doc_id",
        TOXICITY_FOLD.held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. Identical texts share a shard; null counts as empty."""
    text = coalesce("text", lit(""))
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        digests, N_SHARDS, group=col("text_hash"), size=col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        documents, QUALITY_FOLD.others(read_corpus_table(spark, data_dir, "labels"))
    )
    return documents.withColumn("score", quality.quality_score(model)).select(
        "doc_id",
        QUALITY_FOLD.held_out.alias("held_out"),
        "score",
        (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )
