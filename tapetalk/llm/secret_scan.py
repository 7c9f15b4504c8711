"""Detect credentials in text: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained with MLlib and compiled to SQL, so a scan runs entirely in Spark SQL and needs
no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import ROW_KEY, Corpus, saved, sanitize_text

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

# API key prefixes of widely used services.
KEY_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ"
TOKEN_CHARACTER = "[A-Za-z0-9_+/-]"
LONG_TOKEN_PATTERN = (
    rf"(?<!{TOKEN_CHARACTER})(?={TOKEN_CHARACTER}{{16}})"
    rf"(?={KEY_PREFIXES}|{TOKEN_CHARACTER}*?(?:[0-9]|[a-z][A-Z])){TOKEN_CHARACTER}++={{0,2}}"
)
# For a quoted URL that contains a password, only the password is a candidate.
QUOTED_VALUE_PATTERN = r"""(?<=["'])(?<=[=:] ?["'])(?![\w+:]+://[^\s/:"']{0,256}:[^\s/"']+@)[^\s"']{8,}+(?=["'])"""

# Context keywords that indicate a credential or a harmless identifier, respectively.
SECRET_WORDS = "token secret password passwd pwd key apikey auth authorization bearer credential credentials".split()
NON_SECRET_WORDS = "commit revision sha md checksum hash digest integrity etag uuid id order example sample dummy".split()

BLANKS_PATTERN = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
SECRET_ASSIGNMENT_PATTERN = (
    rf"""(?i:{"|".join(SECRET_WORDS)})["']?{BLANKS_PATTERN}:?[=:]{BLANKS_PATTERN}"""
)
# An unquoted value ends before closing punctuation or the next field of a connection string.
VALUE_END_PATTERN = r"""[.,;)\]}`]{0,3}(?:[\s"']|$)|[,;&]\w++=|</"""
# Cheap lookarounds come first, so the expensive keyword lookbehind rarely runs.
UNQUOTED_VALUE_PATTERN = (
    rf"""(?<=[=: \t])(?=[^\s"']{{8}})(?<=[=:]{BLANKS_PATTERN})(?<={SECRET_ASSIGNMENT_PATTERN})"""
    rf"""(?!=|[\w+]++://)[^\s"']{{8,}}?(?={VALUE_END_PATTERN})"""
)
URL_PASSWORD_PATTERN = r"""(?<=:)(?=[^\s/"'])(?<=://[^\s/:]{0,256}:)[^\s/"']+(?=@)"""
CANDIDATE_PATTERN = f"{QUOTED_VALUE_PATTERN}|{URL_PASSWORD_PATTERN}|{UNQUOTED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN}"

# Path keywords that indicate samples, documentation, generated files and settings.
PATH_WORDS = {
    "sample_path": "test tests spec fixture fixtures example examples sample samples".split(),
    "documentation_path": "doc docs readme".split(),
    "generated_path": "lock sum min map vendor dist changelog".split(),
    "settings_path": "env config settings secrets credentials deploy yml yaml ini properties".split(),
}
# Words that are common in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth base buffer build cache change class client code config connection
    content context controller create data default delete demo document dummy element enter error event example
    factory fake field file form get handler here http image index input insert item key label list load login
    main manager message model name number object page password path placeholder private project public query
    replace request response result sample secret server service session set source static string test text time
    token type update user value version view your
""".split()


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one SQL expression per tree (1 means secret), with its training dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def with_scores(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of positive votes. Requires non-null ``candidate, before, after, path``."""
        featurized = findings.select(
            F.struct("*").alias("finding"), *_build_feature_columns(self.dictionary)
        )
        votes = sum(map(F.expr, self.trees))
        return featurized.select("finding.*", (votes / len(self.trees)).alias("score"))


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 25,
    max_depth: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> SecretForest:
    """Train a forest on labelled findings with ``candidate, before, after, path`` and a boolean ``is_secret``.

    At most ``max_examples`` rows are used, sampled by hash. Rows without a label or a candidate are ignored, and
    other nulls become empty strings. With no examples, the forest classifies every candidate as a secret.
    """
    columns = ["candidate", "before", "after", "path"]
    labelled = findings.select(
        *(sanitize_text(name).alias(name) for name in columns),
        F.col("is_secret").cast("int"),
    )
    labelled = saved(labelled).filter("candidate != '' AND is_secret IS NOT NULL")
    # Downsample first so that tasks do not each send ``max_examples`` rows to the single global limit task.
    row_hash = F.xxhash64(*labelled.columns)
    downsample_factor = max(labelled.count() // max_examples, 1)
    sampled = (
        labelled.filter(row_hash % downsample_factor == 0)
        .orderBy(row_hash)
        .limit(max_examples)
    )
    examples = saved(sampled.select("is_secret", *_build_feature_columns(dictionary)))
    min_label, max_label = examples.agg(F.min("is_secret"), F.max("is_secret")).first()
    if min_label == max_label:
        return SecretForest(("0" if max_label == 0 else "1",), tuple(dictionary))

    feature_names = examples.columns[1:]
    # A single feature, such as the path, is often decisive, so consider half of the features at each split.
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    forest = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        )
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps),
        tuple(dictionary),
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, path, line, candidate, before, after, score, is_secret`` for each candidate in every row.

    Candidates are passwords in URLs, assigned values of 8 or more characters that are quoted or whose name
    ends in a keyword such as ``password``, and any token of 16 or more characters that has a digit, a case
    change or a known prefix. Line numbers are 1-based. Null or empty texts have no candidates, long texts are
    scanned in full, a null path becomes an empty string, and duplicate rows produce duplicate findings.
    See ``tapetalk.llm.corpus`` for other edge cases.
    """
    scored = forest.with_scores(_candidates(Corpus(docs).texts, path_col, ["doc_id"]))
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, n_candidates, n_secrets, text`` for every row, redacting all occurrences of its secrets."""
    corpus = Corpus(docs)
    is_secret = F.col("score") >= threshold
    scored = saved(
        forest.with_scores(_candidates(corpus.rows, path_col, ROW_KEY)).select(
            *ROW_KEY, "line", "candidate", "score"
        )
    )
    # Rows with the same key have identical findings, so deduplicate before counting.
    deduped = scored.groupBy(*ROW_KEY, "line", "candidate").agg(
        F.max("score").alias("score")
    )
    longest_first = F.struct(-F.length("candidate"), "candidate")
    summary = deduped.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_candidates"),
        F.count_if(is_secret).alias("n_secrets"),
        F.sort_array(F.collect_set(F.when(is_secret, longest_first)))[
            "candidate"
        ].alias("secrets"),
    )
    redacted = F.aggregate(
        "secrets", "text", lambda text, secret: F.replace(text, secret, F.lit(REDACTED))
    )
    joined = corpus.beside(summary, scored).fillna(0, ["n_candidates", "n_secrets"])
    return joined.select(
        "doc_id",
        "n_candidates",
        "n_secrets",
        F.coalesce(redacted, "text").alias("text"),
    )


def _candidates(df: DataFrame, path_col: str, key_cols: Sequence[str]) -> DataFrame:
    source_path = F.coalesce(
        F.col("original")[path_col].cast("string"), F.lit("")
    ).alias("path")
    lines = df.select(
        *key_cols,
        source_path,
        F.posexplode(F.split("text", "\n")).alias("number", "text"),
    )
    matched = lines.filter(F.col("text").rlike(CANDIDATE_PATTERN)).withColumn(
        "gaps", F.split("text", CANDIDATE_PATTERN)
    )
    matched = matched.withColumn(
        "values", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )

    def get_left_context(gap: Column, index: Column) -> Column:
        """Return the text before a candidate, including a long secret name that itself matched as a candidate."""
        with_previous = F.concat(F.get("values", index - 1), gap)
        is_secret_name = gap.rlike(r"^[ \t=:]*$") & with_previous.rlike(
            f"{SECRET_ASSIGNMENT_PATTERN}$"
        )
        return F.right(
            F.when(is_secret_name, with_previous).otherwise(gap), F.lit(CONTEXT_CHARS)
        )

    findings = F.arrays_zip(
        F.col("values").alias("candidate"),
        F.transform("gaps", get_left_context).alias("before"),
        F.transform(
            F.slice("gaps", 2, F.size("gaps")),
            lambda gap: F.left(gap, F.lit(CONTEXT_CHARS)),
        ).alias("after"),
    )
    return matched.select(
        *key_cols, "path", (F.col("number") + 1).alias("line"), F.inline(findings)
    ).dropna(subset="candidate")


def _build_feature_columns(dictionary: Sequence[str]) -> list[Column]:
    candidate = F.col("candidate")
    length = F.length("candidate")

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def has_word(column: str, words: Sequence[str], suffix_pattern: str = "") -> Column:
        normalized = F.lower(F.regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " "))
        return normalized.rlike(
            rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}}){suffix_pattern}"
        )

    dictionary_pattern = "|".join(
        map(re.escape, sorted(map(str.lower, dictionary), key=len, reverse=True))
    )
    features = {
        "length": length,
        "class_changes": match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "symbols": match_rate("[^A-Za-z0-9]"),
        "known_prefix": candidate.rlike(f"^(?:{KEY_PREFIXES})"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        **{name: has_word("path", words) for name, words in PATH_WORDS.items()},
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$"""),
        "in_url": F.col("before").endswith(":") & F.col("after").startswith("@"),
        "named_secret": has_word("before", SECRET_WORDS, r"\P{L}*$"),
        "secret_word_before": has_word("before", SECRET_WORDS),
        "harmless_word_before": has_word("before", NON_SECRET_WORDS),
        "harmless_word_after": has_word("after", NON_SECRET_WORDS),
    }
    return [value.cast("double").alias(name) for name, value in features.items()]


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Consume the next subtree from the lines of an MLlib ``toDebugString`` and convert it to SQL."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.rpartition(":")[2])))
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"if({feature_names[int(split[1])]} <= {split[2]}D, {left}, {right})"
