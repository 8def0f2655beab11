"""Jobs that run each corpus operator on a full stored table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from weirline.llm import bpe, tables
from weirline.llm.html_extraction import extract_main_text
from weirline.llm.jaccard_join import near_duplicates
from weirline.llm.language_model import score_documents
from weirline.llm.merkle import fingerprint_documents
from weirline.llm.packing import chunk_documents, pack_chunks
from weirline.llm.quality_classifier import fit_quality, score_quality
from weirline.llm.quality_rules import apply_quality_rules
from weirline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from weirline.llm.url_filter import classify_urls, create_rule_table
from weirline.llm.vocabulary import Vocabulary

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    return classify_urls(
        tables.read_pages(spark, data_dir), create_rule_table(spark, URL_RULES)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds of the corpus."""
    return score_documents(
        tables.read_documents(spark, data_dir), held_out=_assign_fold(7) == 2
    ).scores


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on heuristic pseudo-labels."""
    docs = tables.read_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree for change detection against later crawls."""
    return fingerprint_documents(tables.read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(tables.read_pages(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using the quality thresholds for its language and source."""
    verdicts = apply_quality_rules(tables.read_documents(spark, data_dir))
    return verdicts.withColumn("failed_rules", concat_ws(",", "failed_rules"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing tokenizer runs."""
    vocabulary = Vocabulary.read(TOKENIZER_FILE)
    encoded = bpe.encode(tables.read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of ``held_out`` rows are excluded from training."""
    scores = score_toxicity(
        tables.read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on four of five folds of the stored labels."""
    train_labels = tables.read_labels(spark, data_dir).filter(_assign_fold(5) != 0)
    return fit_toxicity(tables.read_documents(spark, data_dir), train_labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicates(tables.read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return sequence_layout(tables.read_documents(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum replacing token ids."""
    chunks = chunk_documents(
        bpe.encode(docs, Vocabulary.read(TOKENIZER_FILE)), END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("id_bytes")).drop("id_bytes")
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


JOBS = (
    url_verdicts,
    page_texts,
    quality_verdicts,
    quality_scores,
    language_model_scores,
    toxicity_scores,
    document_fingerprints,
    near_duplicate_groups,
    token_digests,
    packed_sequences,
)
