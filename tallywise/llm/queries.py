"""Queries that run each corpus operator over the full tables in a data directory and return a compact report.

Reports contain counts and digests instead of raw text, which makes runs or corpora easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallywise.llm.approximate_neighbours import CosineIndex
from tallywise.llm.chat import ChatTemplate
from tallywise.llm.collocations import (
    count_phrases,
    score_collocations,
    top_collocations,
)
from tallywise.llm.decontamination import find_contamination
from tallywise.llm.jaccard import cluster_near_duplicates
from tallywise.llm.language_model import score_texts
from tallywise.llm.manifest import Manifest
from tallywise.llm.packing import pack_pieces
from tallywise.llm.secrets import PATTERN_RULES, scan_secrets
from tallywise.llm.suffix_dedup import remove_repeats
from tallywise.llm.tables import (
    BENCHMARK,
    DESCRIBED_DOCUMENTS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
)
from tallywise.llm.tokens import tokenise_into_pieces
from tallywise.llm.top_k import quantise, top_inner_products
from tallywise.llm.toxicity import fit_toxicity, score_toxicity
from tallywise.llm.warc import read_warc
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise
from tallywise.sources.readers import read_table

TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Folds are assigned by the CRC32 of `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the toxicity labels."""
    return read_table(spark, data_dir, LABELS).filter(~held_out(TOXICITY_FOLDS))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at Jaccard similarity >= 0.75."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of the pattern-based findings."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_findings(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    scores = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding the vector itself."""
    vectors = quantise(read_table(spark, data_dir, EMBEDDINGS))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the 2048-token training sequences, with a checksum of its token IDs."""
    pieces = tokenise_into_pieces(read_table(spark, data_dir, DOCUMENTS))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    matches = find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a Pitman-Yor model trained on 80% of the corpus."""
    scores = score_texts(
        read_table(spark, data_dir, DOCUMENTS), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scores.select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), *scores.columns[1:]
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of at least 200 bytes, with a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate cosine neighbours for every 50th vector, with the search relaxed as far as 0.97 recall allows."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    index = CosineIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    relaxation = index.tune(queries)
    return index.search(queries, relaxation=relaxation).withColumn(
        "relaxation", lit(relaxation)
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2-5 words that occur at least 100 times."""
    return top_collocations(
        score_collocations(
            count_phrases(read_table(spark, data_dir, DESCRIBED_DOCUMENTS))
        )
    )


def manifest_report(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Report each document's leaf hash, roots and proof digest, and whether it is unchanged in `replica`."""
    siblings_sql = (
        "array_join(transform(witness, step -> concat(step.left, step.right)), '')"
    )
    audited = (
        Manifest.build(documents)
        .audit(replica)
        .withColumn("proof_sha256", expr(f"sha2({siblings_sql}, 256)"))
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def archive_report(spark: SparkSession, warc_dir: str, page_id: Column) -> DataFrame:
    """Read a directory of WARC files and report each page's full payload size and digest, and the page it duplicates.

    `page_id` is an expression over the `read_warc` columns that identifies a record's page.
    """
    records = materialise(
        read_warc(spark, warc_dir, payloads=False)
        .filter("record_type != 'warcinfo'")
        .select(
            page_id.alias("page_id"),
            "record_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "payload_bytes"
    )
    revisits = lookup_join(
        records.filter("record_type = 'revisit'").drop("payload_bytes"),
        originals,
        ["refers_to"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_turns` and return digests of each conversation's turns and loss-span text.

    SHA-256 cannot be merged from partial digests, so unlike the formatter, this audit concatenates all parts of each
    conversation.
    """
    parts = formatted_df.select(
        "conv_id",
        "part",
        template.read_turns(col("text")).alias("turns"),
        template.read_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").alias("chars"),
    ).withColumn(
        "lines",
        expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
        ),
    )

    def hash_parts(col_name: str) -> Column:
        return sha2(
            array_join(
                array_sort(collect_list(struct("part", col_name)))[col_name], ""
            ),
            256,
        )

    return parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_parts("lines").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_parts("loss").alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
