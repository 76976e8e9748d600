"""Predefined jobs that run each operator with production settings on the corpus tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.llm.collocations import CollocationMiner
from yieldframe.llm.decontamination import TemplateMatcher
from yieldframe.llm.documents import read
from yieldframe.llm.fingerprints import fingerprint_documents
from yieldframe.llm.hard_negatives import NegativeMiner
from yieldframe.llm.jaccard import JaccardJoin
from yieldframe.llm.language import LanguageModel, identify_languages
from yieldframe.llm.lines import drop_duplicate_lines
from yieldframe.llm.main_text import StyleTree
from yieldframe.llm.packing import Packer
from yieldframe.llm.personal_data import DETECTORS, find_personal_data
from yieldframe.llm.token_counts import count_section_tokens, paragraphs
from yieldframe.llm.tokens import vocabulary_path
from yieldframe.llm.toxicity import MAX_EXAMPLES, Lexicon, score_toxicity
from yieldframe.llm.url_filters import ALLOW, BLOCK, UrlFilter
from yieldframe.runtime import create_small_df, union_all

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Power-of-two sequence lengths need no padding. Lengths shorter than these provide too little context to be useful.
UNPADDED_LENGTHS = (2048, 1024, 512, 256)
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
ANCHOR_SPACING = 50


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word or character."""
    return drop_duplicate_lines(read(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash signature."""
    return fingerprint_documents(read(spark, data_dir, "documents"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on at most ``max_examples`` labels, holding out 20%."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    train_labels = (
        read(spark, data_dir, "labels").filter(~held_out).orderBy(F.xxhash64("doc_id"))
    )
    sample = union_all(
        train_labels.filter(F.col("toxic") == label).limit(max_examples // 2)
        for label in (0, 1)
    )
    label_counts = dict(
        train_labels.groupBy("toxic").agg(F.count_distinct("doc_id")).collect()
    )
    lexicon = Lexicon().fit(
        docs.join(F.broadcast(sample), "doc_id"),
        max_examples,
        label_counts=label_counts,
    )
    return _with_held_out(score_toxicity(docs, lexicon), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model fitted on the language labels, holding out 25%."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return _with_held_out(
        identify_languages(docs, LanguageModel.fit(docs.filter(~held_out))), held_out
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position and token id checksum."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute ``packed_pieces`` for any DataFrame of documents, keeping the ``token_ids`` column."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = Packer(vocab_path, END_OF_DOCUMENT, unpadded=UNPADDED_LENGTHS).pieces(docs)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the types whose detectors are ``certain``."""
    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("max_score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% Jaccard similarity threshold on five-word shingles."""
    return JaccardJoin().components(read(spark, data_dir, "documents"))


def near_duplicate_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of identical shingle sets and the number of other documents it directly matches."""
    return JaccardJoin().links(read(spark, data_dir, "documents")).counts()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return TemplateMatcher().flag(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def unsearched_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that are too short to distinguish from chance matches."""
    return TemplateMatcher().too_short(read(spark, data_dir, "benchmark"))


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each paragraph, as tokenized in the context of the full document."""
    rank_file = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_section_tokens(
        paragraphs(read(spark, data_dir, "documents")), rank_file
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    return StyleTree().extract(read(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each web page as allowed or blocked using the longest rule that matches its URL."""
    rules = create_small_df(spark, URL_RULES.items(), "rule string, verdict string")
    return UrlFilter().judge(read(spark, data_dir, "pages"), rules)


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th embedding."""
    return mine_triplets(read(spark, data_dir, "embeddings"))


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """Compute ``hard_negative_triplets`` for any DataFrame of embeddings."""
    return NegativeMiner().mine(embeddings, F.col("vec_id") % ANCHOR_SPACING == 0)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigrams and trigrams by association score, with a minimum frequency of ten."""
    return CollocationMiner().mine(read(spark, data_dir, "documents"))


JOBS = (
    deduplicated_lines,
    document_fingerprints,
    toxicity_scores,
    document_languages,
    packed_pieces,
    personal_data_report,
    near_duplicate_groups,
    near_duplicate_link_counts,
    benchmark_contamination,
    unsearched_benchmark_items,
    paragraph_token_counts,
    page_main_text,
    url_verdicts,
    hard_negative_triplets,
    top_collocations,
)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _with_held_out(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
