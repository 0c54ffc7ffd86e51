"""From crawled documents to packed training sequences.

Four stages, each written as Parquet and read again by the next: documents in
no known language go; of near copies one stays; personal data is replaced; what
is left is packed into sequences of 4096 tokens.
"""

from pyspark.sql import functions as F

from trafficlens.llm import language_profiles, ngram_join, packing, personal_data
from trafficlens.llm.tables import read_table, shared_folder

#: A text whose n-grams are this far from every profile is in none of the
#: languages.  Documents score 0.48 or more with their own language's profile;
#: without it, nine of ten score 0.3 or less.
LEAST_LIKENESS = 0.33

#: Workers still hold memory of the stages before when they tokenize, so they
#: remember fewer words than packing alone lets them.
KNOWN_RUNS = 100_000


def keep_known_languages(spark, docs, sf_dir):
    """Drop documents without letters and those unlike every language that the
    labelled documents have."""
    profiles = language_profiles.learn_profiles(docs)
    return docs.filter(language_profiles.in_known_language(F.col("text"), profiles, LEAST_LIKENESS))


def keep_one_of_each(spark, docs, sf_dir):
    """Keep the document with the smallest id of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def redact_personal_data(spark, docs, sf_dir):
    """Replace personal data in the texts by its kind and count their
    characters again."""
    clean = personal_data.redact_texts(docs, personal_data.train_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark, docs, sf_dir):
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer(), known_runs=KNOWN_RUNS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark, sf_dir):
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = shared_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
