"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table.

Each ``*_SQL`` constant is a DuckDB reference implementation of the preceding query, written for
clarity rather than speed. The tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import urls
from hazecast.llm.contamination import flag_contaminated
from hazecast.llm.documents import in_fold
from hazecast.llm.language import fit_language_model, identify_languages
from hazecast.llm.near_duplicates import near_duplicate_groups
from hazecast.llm.neighbours import VectorIndex
from hazecast.llm.packing import pack_documents
from hazecast.llm.quality import fit_quality_model, score_quality
from hazecast.llm.repeated_passages import remove_repeated_bytes
from hazecast.llm.tokens import read_tokenizer
from hazecast.llm.toxicity import score_toxicity
from hazecast.llm.toxicity_training import fit_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
SITE_VERDICTS = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for 80% of the labelled documents. The rest are held out."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~in_fold(0, 5)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, with a decision threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _scores_to_predictions(score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, with a decision threshold of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _scores_to_predictions(score_toxicity(docs, model), 0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER five = 5),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest `SITE_VERDICTS` match, falling back to hostname keywords."""
    site_rules = urls.site_rules(SITE_VERDICTS)
    classified = urls.classify_urls(
        read_table(spark, data_dir, "pages"), [*site_rules, *urls.UNWANTED_HOSTS]
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    site = F.when(is_site_rule, F.col("rule"))
    category = F.when(~is_site_rule, F.col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        category.alias("category"),
    )


URL_VERDICTS_SQL = f"""
WITH sites(verdict, site) AS (VALUES {", ".join(map(str, SITE_VERDICTS))}),
categories(place, category, words) AS (VALUES {", ".join(
    str((priority, name, list(words)))
    for priority, (name, words) in enumerate(urls.UNWANTED_HOST_WORDS.items())
)}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
matched AS (
    SELECT *,
        (SELECT arg_max(site, len(site)) FROM sites
         WHERE ends_with('.' || host, '.' || split_part(site, '/', 1))
            AND starts_with(path, site[strpos(site, '/'):])) AS rule,
        (SELECT arg_min(category, place) FROM categories
         WHERE list_has_any(words, regexp_split_to_array(host, '[.-]')[:-2])) AS category
    FROM parts)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(category IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, category, NULL) AS category
FROM matched LEFT JOIN sites ON site = rule"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), read_tokenizer(TOKENIZER_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select("doc_id", "start", "length", checksum, *position_cols)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by keep-first deduplication of 100-byte substrings."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)),
places AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER five AS shingle FROM places
    WINDOW five AS (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER five = 5),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item),
leaks AS (
    SELECT docs.id AS doc_id, items.id AS item_id, count(*) / any_value(n) AS share
    FROM shingles docs JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY ALL HAVING share >= 0.8)
SELECT doc_id, count(share) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).nearest(vectors.where("vec_id % 20 = 0"), k=20)
