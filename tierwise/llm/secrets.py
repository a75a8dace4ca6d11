"""Secret scan: candidate strings, then a random forest that removes false positives.

Candidates are long words with a digit or with changing letter case, passwords in
connection strings, and every value that follows a credential's name or is assigned to
one, of any length: keys and passwords, but also addresses, numbers, identifiers and
plain prose. The forest learns from labelled findings to tell them
apart by length, changes between kinds of characters, how much of a candidate is
made of dictionary words, where the document comes from and the words around.
Only DataFrame operations and Spark's own forest are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.text import SPACE_CLASS, present
from tierwise.session import checkpoint_root

# Without a credential's name before it, a candidate is a word of at least this many
# characters with a digit in it, or a longer one whose letters change case often.
MIN_LENGTH = 12
MIN_MIXED_LENGTH = 20
MIN_CASE_CHANGES = 4
_EDGES = r"^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$"
_CREDENTIAL_WORDS = r"(?i)passw|pwd|secret|token|api.?key|access.?key|auth|bearer|credential"
# A credential's name with its value in the same word, as in {"password":"x"}.
_NAMED_KEY = rf"""^[^A-Za-z0-9]*[\w.-]*(?:{_CREDENTIAL_WORDS})[\w.-]*["']?[=:]+>?"""
# The part of a connection string before its password, as in postgres://user:x@host, and the part behind it.
_LOGIN = r"""^[^A-Za-z0-9]*(?:[\w.-]+["']?[=:]+["']?)?[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]*:(?=[^\s/@]+@[^\s/@])"""
_HOST = r"@[^\s@]*$"
_KEY = rf"{_LOGIN}|^[A-Za-z_.-]+[=:]|{_NAMED_KEY}"
# A word that ends with a credential's name, and words that may link it to its value.
_NAME = rf"""(?:{_CREDENTIAL_WORDS})[\w.-]*["'`]?[=:]*>?$"""
_ASSIGNED = rf"""(?:{_CREDENTIAL_WORDS})[\w.-]*["'`]?\s*(?:[=:]+>?|\sis|\swas)\s*$"""
_LINK = r"(?i)^(?:[=:]+>?|is|was|are)$"
_TEST_PATHS = r"(?i)test|example|sample|fixture|mock|doc"
# A dictionary word is used at least this often in the corpus.
DICTIONARY_USES = 20

FEATURES = (
    "length", "transitions", "digit_share", "capital_share", "mark_share", "dictionary_share", "credential_before",
    "credential_after", "assigned", "test_path", "case_changes",
)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``path``, ``before`` (up to two words,
    then the candidate's own key, as in ``password=``), ``value`` and ``after`` (the
    next word). A null text has none."""
    words = docs.select("doc_id", F.col(path).alias("path"), F.split(present("text"), SPACE_CLASS + "+").alias("words"))
    each = words.select("doc_id", "path", "words", F.posexplode_outer("words").alias("at", "word"))
    last, before_last = (F.coalesce(F.get("words", F.col("at") - n), F.lit("")) for n in (1, 2))
    named = last.rlike(_NAME) | (last.rlike(_LINK) & before_last.rlike(_NAME)) | F.col("word").rlike(_NAMED_KEY)
    login = F.contains("word", F.lit("://")) & F.col("word").rlike(_LOGIN)
    long = (F.length("word") >= MIN_LENGTH) & F.col("word").rlike("[0-9]")
    mixed = (F.length("word") >= MIN_MIXED_LENGTH) & F.col("word").rlike(f"(?:[a-z][A-Z].*?){{{MIN_CASE_CHANGES}}}")
    found = each.where(long | mixed | login | (named & ~F.col("word").rlike(_LINK))).withColumn("login", login)
    two = F.slice("words", F.greatest(F.col("at") - 1, F.lit(1)), F.least(F.col("at"), F.lit(2)))
    value = F.regexp_replace("word", _KEY, "")
    value = F.when(F.col("login"), F.regexp_replace(value, _HOST, "")).otherwise(F.regexp_replace(value, _EDGES, ""))
    before = F.concat_ws(" ", two, F.regexp_extract("word", _KEY, 0))
    found = found.select("doc_id", "path", before.alias("before"), value.alias("value"), F.get("words", F.col("at") + 1).alias("after"))
    return found.where("value <> ''")


def corpus_dictionary(docs: DataFrame, min_uses: int = DICTIONARY_USES) -> DataFrame:
    """Words of at least three letters that the corpus uses ``min_uses`` times or more."""
    words = docs.select(F.explode(F.split(F.lower(present("text")), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= min_uses).select("word")


def describe_candidates(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's features to each candidate."""
    value, size = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    kinds = ("a-zA-Z", "0-9", "^a-zA-Z0-9")
    change = "|".join(f"(?<=[{a}])(?=[{b}])" for a in kinds for b in kinds if a != b)
    parts = candidates.select("value").distinct().select("value", F.explode(F.split(F.lower("value"), r"[^\p{L}]+")).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return candidates.join(covered, "value", "left").select(
        *[F.col(f"`{c}`") for c in candidates.columns],
        F.length("value").cast("double").alias("length"),
        F.regexp_count(value, F.lit(change)).cast("double").alias("transitions"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digit_share"),
        (F.regexp_count(value, F.lit("[A-Z]")) / size).alias("capital_share"),
        (F.regexp_count(value, F.lit("[^a-zA-Z0-9]")) / size).alias("mark_share"),
        (F.coalesce("covered", F.lit(0)) / size).alias("dictionary_share"),
        F.col("before").rlike(_CREDENTIAL_WORDS).cast("double").alias("credential_before"),
        F.coalesce(F.col("after").rlike(_CREDENTIAL_WORDS), F.lit(False)).cast("double").alias("credential_after"),
        F.col("before").rlike(r"[=:]\s*$").cast("double").alias("assigned"),
        F.coalesce(F.col("path").rlike(_TEST_PATHS), F.lit(False)).cast("double").alias("test_path"),
        F.regexp_count(value, F.lit("[a-z][A-Z]")).cast("double").alias("case_changes"),
    )


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Labelled findings for a corpus that no one has reviewed yet; ``candidates`` are
    described.

    1 for values in a published key format, passwords in connection strings, long random
    letters and values assigned to a credential's name, 0 for
    e-mail and network addresses, plain numbers, and dictionary words that only
    follow such a name; the rest is left out.
    """
    value, named = F.col("value"), F.col("before").rlike(_CREDENTIAL_WORDS)
    formats = (r"^AKIA[0-9A-Z]{16}$", r"^gh[pousr]_[A-Za-z0-9]{36}$", r"^xox[abprs]-[A-Za-z0-9-]{10,}$")
    secret = reduce(lambda a, b: a | b, [value.rlike(p) for p in formats]) | (named & value.rlike(r"^[0-9a-fA-F]{16,}$"))
    secret = secret | (value.rlike("^[a-zA-Z]+$") & (F.col("case_changes") >= MIN_CASE_CHANGES) & (F.col("dictionary_share") < 0.3))
    assigned = F.col("before").rlike(_ASSIGNED) | F.col("before").rlike(r"://[^\s/:@]*:$")
    harmless = value.rlike(r"@[\w.-]+\.\w+$") | value.rlike(r"^[0-9]+(\.[0-9]+){3}$") | (~named & value.rlike(r"^[0-9-]+$"))
    harmless = harmless | (~assigned & value.rlike(r"^\p{L}+$") & (F.col("dictionary_share") == 1))
    return candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0).when(assigned, 1.0)).where("label is not null")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[*FEATURES], outputCol="_features", handleInvalid="keep")


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 5, seed: int = 42) -> RandomForestClassificationModel | None:
    """Fit the forest on described findings with a ``label`` of 0 or 1; ``None``
    unless both occur."""
    if findings.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(_assembler().transform(findings.select("label", *FEATURES)))


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Secrets in the documents, without the false positives.

    ``findings`` are earlier candidates (``path``, ``before``, ``value``, ``after``) with a
    reviewer's ``label``; without them the labels come from ``label_by_format``.
    Returns ``doc_id``, ``path``, ``before``, ``value``, ``after`` and ``probability`` of every
    candidate that reaches ``threshold``. Without labels of both kinds nothing can
    be called false: all candidates come back with a null probability. Repeated
    documents each have their findings.
    """
    checkpoint_root(docs.sparkSession)
    dictionary = corpus_dictionary(docs)
    described = describe_candidates(find_candidates(docs, path), dictionary).checkpoint()
    labelled = label_by_format(described) if findings is None else describe_candidates(findings, dictionary)
    model = fit_forest(labelled)
    columns = [F.col(c) for c in ("doc_id", "path", "before", "value", "after")]
    if model is None:
        return described.select(*columns, F.lit(None).cast("double").alias("probability"))
    scored = model.transform(_assembler().transform(described))
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability")).where(F.col("probability") >= threshold)
