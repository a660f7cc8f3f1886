"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Vocabulary files are loaded
from TOKENIZER_DIR. Large outputs are reported as checksums.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.bpe import decode_corpus, encode_corpus, read_ranks
from spindlecast.llm.cosine_dedup import cosine_components
from spindlecast.llm.frames import is_finite_vector
from spindlecast.llm.jaccard import jaccard_components
from spindlecast.llm.packing import pack_mixture
from spindlecast.llm.passages import find_repeated_passages
from spindlecast.llm.quality import cotrain_quality
from spindlecast.llm.token_store import write_token_store
from spindlecast.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from spindlecast.llm.top_products import top_inner_products
from spindlecast.llm.toxicity import train_toxicity
from spindlecast.llm.url_rules import ALLOW, BLOCK, classify_urls
from spindlecast.sources.tables import read_table
from spindlecast.workspace import scratch_path

# Default URL rules as (host, path, verdict).
URL_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def nearest_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, excluding itself.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = read_table(spark, sf_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    items = vectors.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(items.filter("vec_id % 50 = 0"), items, k=5)


NEAREST_BY_PRODUCT_SQL = """
    WITH items AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, i.vec_id, list_dot_product(q.vector, i.vector)::BIGINT AS score
        FROM items q JOIN items i ON q.vec_id <> i.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spans of 50 or more words with an exact or near duplicate in an earlier document."""
    return find_repeated_passages(read_table(spark, sf_dir, "documents"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings at cosine similarity >= 0.98."""
    return cosine_components(
        read_table(spark, sf_dir, "embeddings"), 0.98, within="label"
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    tokenizer = DocumentTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    docs = read_table(spark, sf_dir, "documents")
    stored = write_token_store(docs, scratch_path(spark, "tokens"), tokenizer).read()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = cotrain_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    scores = docs.select("doc_id", _is_held_out(), classifier.score().alias("score"))
    return scores.withColumn("kept", F.col("score") >= 0.5)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual BPE ranks, and hash both outputs."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_corpus(read_table(spark, sf_dir, "documents"), ranks)
    return decode_corpus(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and flag toxic sentences, holding out a third of labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    return docs.select("doc_id", _is_held_out(), model.assess().alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
        "found.sentences",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in packed sequences that preserve the source mix."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 subword tokens and add a checksum per segment."""
    tokenizer = DocumentTokenizer(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pack_mixture(docs, tokenizer, window=4096).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents at three-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


JACCARD_GROUPS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, n_shingles, min(origin) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify page URLs by the default rules, falling back to rules mined from their verdicts."""
    rules = spark.createDataFrame(URL_LIST, "host string, path string, verdict string")
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
