"""Detect credentials in text without running Python on the executors.

Broad regexes extract candidates, many of which are checksums, ids, names or placeholders. A random forest trained on
labelled findings filters out these false positives. Its features are the candidate's length, character class
transitions, dictionary word coverage, document path and surrounding words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.sql import array_of, is_in, literal
from panelkit.llm.training_sample import RANK_MARGIN, expected_rank
from panelkit.operators.columns import aggregate, with_sql_columns
from panelkit.storage import ScratchSpace

# Java regexes for a private key block, a password in a URL, a value assigned to a name like "password", and any
# long run of token characters. Each expensive pattern is guarded by a cheap lookbehind.
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/@]++(?=@)",
        r"""(?<=[=:"' ])(?<=[=:] ?["']?)(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)[^\s"']{6,}+""",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d|[\w+/-]{24}|[A-Z]{20})[\w+/-]++={0,2}",
    ]
)
# Character class runs and transitions. Match counts are normalised by candidate length.
TRANSITION_PATTERNS = (
    "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "[A-Za-z0-9](?=[^A-Za-z0-9])",
    "[0-9](?=[0-9])",
    "[0-9a-fA-F](?=[0-9a-fA-F])",
    r"(.)(?=\1)",
)
# Path fragments that indicate tests, documentation, generated files and configuration.
PATH_PATTERNS = (
    "test|spec|fixture|mock",
    r"example|sample|docs?/|readme|\.md$",
    r"lock|\.sum$|vendor|\.min\.|\.svg$",
    r"\.env|config|secret|credential|deploy|\.ya?ml$|\.pem$",
)
# Context keywords that indicate credentials, checksums, identifiers and placeholders.
KEYWORD_PATTERNS = (
    "passw|pwd|secret|token|key|bearer|auth|credential",
    r"sha\d|md5|hash|checksum|digest|commit|etag|integrity",
    r"(\b|_)(uu)?id\b|order|trace|request|version",
    "example|dummy|fake|sample|placeholder|public",
)
# Syntax immediately before a candidate: an assignment, a quote, or a URL username.
SYNTAX_PATTERNS = (r"""[=:] ?["']?$""", r"""["']$""", r"://\S*:$")
# Words commonly used in source code identifiers and placeholders.
CODE_WORDS = (
    "access account admin application build change class client config data default dummy element example factory file "
    "handler here index insert manager name none null password path placeholder private redacted replace request "
    "response sample secret server service string test token user value version your"
).split()
SHORTEST_WORD, LONGEST_WORD = 4, 12
CONTEXT_CHARACTERS = 40


def build_corpus_dictionary(documents: DataFrame, n_words: int = 5_000) -> list[str]:
    """Return `CODE_WORDS` plus the top `n_words` alphabetic ASCII words by document frequency."""
    pattern = literal(f"(?<!\\w)[A-Za-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?!\\w)")
    words = documents.selectExpr(
        f"explode(array_distinct(regexp_extract_all(text, {pattern}, 0))) AS word"
    )
    top_words = (
        words.groupBy(F.lower("word").alias("word"))
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(n_words)
    )
    return sorted({*CODE_WORDS, *(row.word for row in top_words.collect())})


def find_candidates(documents: DataFrame, path_column: str = "path") -> DataFrame:
    """Return `doc_id`, `path`, `start`, `end`, `before`, `candidate` and `after` for each potential secret.

    Character offsets are 0-based and end-exclusive, and candidates never overlap. Null and empty texts yield no
    candidates. Duplicate rows count once, and other columns are ignored.
    """
    pattern = literal(CANDIDATE_PATTERN)
    texts = documents.select("doc_id", F.col(path_column).alias("path"), "text").where(
        f"text RLIKE {pattern}"
    )
    context_fields = f"left(gap, {CONTEXT_CHARACTERS}) AS head, right(gap, {CONTEXT_CHARACTERS}) AS tail"
    segments = texts.selectExpr(
        "struct(doc_id, path, xxhash64(text) AS text_key) AS document",
        f"regexp_extract_all(text, {pattern}, 0) AS candidate",
        f"transform(split(text, {pattern}), gap -> struct(length(gap) AS length, {context_fields})) AS gap",
    ).withColumn("next_gap", F.expr("slice(gap, 2, size(gap))"))
    exploded = segments.selectExpr(
        "document",
        "posexplode(arrays_zip(gap, candidate, next_gap)) AS (number, found)",
    )
    candidates = (
        exploded.select("document", "number", "found.*")
        .where("candidate IS NOT NULL")
        .distinct()
    )

    end = F.sum(F.col("gap.length") + F.length("candidate")).over(
        Window.partitionBy("document").orderBy("number")
    )
    return candidates.withColumn("end", end.cast("int")).selectExpr(
        "document.doc_id",
        "document.path",
        "`end` - length(candidate) AS start",
        "`end`",
        "gap.tail AS before",
        "candidate",
        "next_gap.head AS after",
    )


@dataclass(frozen=True)
class ForestTrainingConfig:
    """Random forest settings. Training uses at most `max_findings` labelled findings, sampled by a seeded hash."""

    max_findings: int = 20_000
    n_trees: int = 40
    max_depth: int = 10
    seed: int = 0


@dataclass(frozen=True)
class SecretFilter:
    """False positive filter. Without training data, `forest` is None and every candidate is treated as a secret."""

    dictionary: Sequence[str]
    forest: RandomForestClassificationModel | None

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add `score` (the predicted probability that a candidate is a real secret) and `is_secret` (score >= 0.5)."""
        if self.forest is None:
            return with_sql_columns(candidates, {"score": "1D", "is_secret": "true"})
        findings = candidates.select(
            F.struct("*").alias("given"), "path", "before", "candidate", "after"
        )
        predictions = self.forest.transform(_with_features(findings, self.dictionary))
        scored = predictions.withColumn(
            "score", F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        )
        input_cols = (
            F.col("given")[col].alias(col)
            for col in candidates.columns
            if col not in ("score", "is_secret")
        )
        return scored.select(*input_cols, "score", F.expr("score >= 0.5 AS is_secret"))


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = CODE_WORDS,
    config: ForestTrainingConfig = ForestTrainingConfig(),
) -> SecretFilter:
    """Train on `path`, `before`, `candidate`, `after` and `is_secret`, skipping rows missing a candidate or label."""
    columns = ["path", "before", "candidate", "after", "is_secret"]
    labelled = findings.select(*columns).where(
        "is_secret IS NOT NULL AND candidate != ''"
    )
    rank = expected_rank(columns, labelled.count(), config.seed)
    prefiltered = labelled.where(rank < RANK_MARGIN * config.max_findings)
    sample = prefiltered.distinct().orderBy(rank).limit(config.max_findings)
    with ScratchSpace(findings.sparkSession) as scratch:
        train = scratch.spool(
            _with_features(sample, dictionary).selectExpr(
                "features", "double(is_secret) AS label"
            )
        )
        classifier = RandomForestClassifier(
            numTrees=config.n_trees, maxDepth=config.max_depth, seed=config.seed
        )
        return SecretFilter(
            dictionary, None if train.isEmpty() else classifier.fit(train)
        )


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    def build_match_flag(column: str, pattern: str) -> str:
        return f"double(coalesce(lower({column}) RLIKE {literal(pattern)}, false))"

    features = [
        "length(candidate)",
        "size(array_distinct(split(candidate, '')))",
        *(
            f"regexp_count(candidate, {literal(pattern)}) / length(candidate)"
            for pattern in TRANSITION_PATTERNS
        ),
        f"{count_covered_characters('candidate', dictionary)} / length(candidate)",
        *(build_match_flag("path", pattern) for pattern in PATH_PATTERNS),
        *(
            build_match_flag(column, pattern)
            for column in ("before", "after")
            for pattern in KEYWORD_PATTERNS
        ),
        *(build_match_flag("before", pattern) for pattern in SYNTAX_PATTERNS),
    ]
    return findings.withColumn("features", array_to_vector(F.expr(array_of(features))))


def count_covered_characters(text_expr: str, dictionary: Sequence[str]) -> str:
    """Return a SQL expression that counts the characters covered by any dictionary word, ignoring case."""
    letter_runs = f"regexp_extract_all(lower({text_expr}), '(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).', 1)"
    is_word = (
        f"n <= length(letters) AND {is_in('left(letters, n)', dictionary or [None])}"
    )
    longest_match = f"nvl(array_max(filter(sequence({SHORTEST_WORD}, {LONGEST_WORD}), n -> {is_word})), 0)"
    # Scan left to right. `ahead` is the number of upcoming characters covered by the words matched so far.
    merge_expr = "struct(s.covered + int(greatest(s.ahead, n) > 0) AS covered, greatest(s.ahead, n) - 1 AS ahead)"
    match_lengths = f"transform({letter_runs}, letters -> {longest_match})"
    return f"aggregate({match_lengths}, struct(0 AS covered, 0 AS ahead), (s, n) -> {merge_expr}).covered"


def redact(
    documents: DataFrame, findings: DataFrame, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace detected secrets, returning `doc_id`, `text` and the `secrets` and `dismissed` spans for each row.

    Both arrays hold `start`, `end` and `score`, sorted by offset in the original text. Null text stays null.
    """
    span_aggs = {
        name: f"sort_array(collect_set(struct(start, `end`, score)) FILTER (WHERE {condition}))"
        for name, condition in {
            "secrets": "is_secret",
            "dismissed": "NOT is_secret",
        }.items()
    }
    spans = aggregate(findings, ["doc_id"], span_aggs).hint("shuffle_hash")
    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    starts = "array(0) || secrets.`end`"
    ends = "secrets.start || array(length(text))"
    redacted = f"array_join(zip_with({starts}, {ends}, (a, b) -> substr(text, a + 1, b - a)), {literal(placeholder)})"
    with_spans = with_sql_columns(
        joined, {name: f"nvl({name}, array())" for name in span_aggs}
    )
    return with_sql_columns(
        with_spans, {"text": f"if(size(secrets) = 0 OR text IS NULL, text, {redacted})"}
    )
