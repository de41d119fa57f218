"""Predefined queries that run each corpus operator on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.decontamination import find_benchmark_matches
from stockloom.llm.divergence import audit_sources, build_term_profiles
from stockloom.llm.language import calibrate_margin, fit_dictionaries, identify_language
from stockloom.llm.main_text import extract_main_text, fit_block_labeller
from stockloom.llm.near_duplicates import cluster_near_duplicates
from stockloom.llm.packing import pack_pieces
from stockloom.llm.quality_rules import evaluate_quality
from stockloom.llm.sharding import interleave_shards
from stockloom.llm.shingles import SimilarityConfig
from stockloom.llm.tables import is_held_out, read_corpus_table, read_training_rows
from stockloom.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from stockloom.llm.toxicity import fit_toxicity, score_toxicity
from stockloom.llm.vector_search import build_index, quantize, top_inner_products
from stockloom.llm.web_archive import fetch_captures, write_archive
from stockloom.sources.scratch import new_run_folder, materialize_as_parquet

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of equal row count, stratified by source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    doc_metadata = docs.select(
        "doc_id", "source", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave_shards(doc_metadata, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 4,096-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_rows(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, match count and best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = read_corpus_table(spark, data_dir, "benchmark")
    matches = materialize_as_parquet(find_benchmark_matches(docs, items), "leaks")
    best_match = F.max(
        F.struct("bm25", "question_overlap", "answer_overlap", "item_id")
    )
    leaks = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("match")
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna({"n_items": 0})
        .select(
            "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "match.*"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with dictionaries fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = read_training_rows(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(train_docs)
    predictions = identify_language(
        docs, dictionaries, calibrate_margin(train_docs, dictionaries)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and fetch each record back through its index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_run_folder(spark, "archive")
    write_archive(pages, archive_dir)
    return fetch_captures(archive_dir, pages.select("page_id", "url")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


# Each group of five SHA-1 hex digits encodes to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digits, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 2-word shingles and 80% Jaccard similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2, percent=80))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), neighbours AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM texts
), shingles AS (
    SELECT doc_id, concat_ws(' ', word, next_word) AS shingle,
           count(*) OVER (PARTITION BY doc_id) AS size
    FROM neighbours
    WHERE next_word IS NOT NULL OR n_words = 1
    GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality rule results."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluated.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


# The columns of document_quality that do not depend on the threshold table.
WORD_AND_REPEAT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
), repeated AS (
    FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's top 50 overused terms."""
    return audit_sources(
        build_term_profiles(read_corpus_table(spark, data_dir, "documents"))
    )


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources
    JOIN (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30) USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts
), lang_shares AS (
    SELECT lang, term,
           1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, (
        SELECT coalesce(sum(abs(x.p - y.p)), 0) FROM shares x JOIN shares y USING (lang, term)
        WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source
    )::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT
    FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER
          AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
