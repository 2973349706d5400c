"""Run each corpus operator on its full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.llm import neighbours, packing, warc
from tarnworks.llm.byte_pairs import default_tokenizer_path
from tarnworks.llm.corpus import held_out, read_table, filter_training_rows
from tarnworks.llm.decontamination import find_leaks
from tarnworks.llm.html_text import extract_main_text
from tarnworks.llm.language import train_language_model
from tarnworks.llm.near_duplicates import jaccard_join
from tarnworks.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tarnworks.llm.token_counts import fit_budget, build_prefix_table
from tarnworks.llm.toxicity import train_toxicity_model
from tarnworks.llm.warc_format import PAGE_ID_HEADER
from tarnworks.session import materialize, make_scratch_folder

TOKEN_LIMIT, SEQUENCE_LENGTH = 512, 1024
NEIGHBOURS, QUERY_SPACING = 10, 100


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and measure its longest prefix within 512 tokens."""
    truncation = fit_budget(
        build_prefix_table("text", default_tokenizer_path()), TOKEN_LIMIT
    )
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id", F.octet_length("text").alias("bytes"), truncation.alias("fit")
        )
        .selectExpr(
            "doc_id",
            "coalesce(bytes, 0L) AS n_bytes",
            "fit.n_tokens",
            f"fit.n_tokens > {TOKEN_LIMIT} AS over_limit",
            "fit.kept_chars",
            "fit.kept_tokens",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, score and match position."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts by pattern, a digest of matches and all secret spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", find_secrets("text", whole_matches=True).alias("found"))
        .select(
            "doc_id",
            *[
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in SECRET_PATTERNS
            ],
            F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(filter_training_rows(docs)).identify("text")
    return docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise each record read back."""
    scratch_dir = make_scratch_folder(spark, "archives")
    archives = warc.write_pages(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(archives, f"{scratch_dir}/seekable"))
    )
    record_stats = records.select(
        "fields",
        F.col("fields")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    return warc.resolve_revisits(
        materialize(record_stats), "page_id", "bytes", "digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.bytes, bytes) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "original.page_id AS refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score("text").alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "found.sentences",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, default_tokenizer_path(), SEQUENCE_LENGTH
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(chunks, SEQUENCE_LENGTH)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    return (
        read_table(spark, data_dir, "pages")
        .select("page_id", "url", extract_main_text("html", " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    index = neighbours.build_index(vectors)
    return neighbours.search(
        index, queries, NEIGHBOURS, neighbours.tune_pruning_factor(index, NEIGHBOURS)
    )
