"""Credential detection and redaction, with a random forest to filter out false positives.

A high-recall regex extracts *candidates*. Most are benign: commit hashes, identifiers, paths and
placeholders. The forest classifies each candidate by its length, character class transitions,
dictionary word coverage, the document's path and the surrounding words.
Scanning is row-wise and uses only built-in Spark functions, so it requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlens.llm.forest import Forest
from marketlens.sources.folders import checkpoint_df

REDACTION = "[SECRET]"

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Keywords that typically precede a credential, and those that precede a benign identifier.
_SECRET_WORDS = """key token secret password passwd passphrase pwd pass credential auth
    bearer""".split()
_BENIGN_WORDS = (
    """commit sha md5 hash checksum digest integrity etag uuid guid id revision
    version fingerprint order invoice tracking serial""".split()
)

# Keywords that indicate an example value.
_EXAMPLE_WORDS = "example sample dummy fake placeholder replace todo".split()

# Words commonly found in identifiers, paths and placeholders.
DICTIONARY = """access account admin application auth buffer build cache change class client config
    connection content controller create data default demo document dummy element environ error
    event example factory fake file format get handler header here http image index input insert
    item key library list load local main manager message model module name number object output
    page parse password path placeholder project public read redacted release replace report request
    resource response result sample secret server service session set settings source static stream
    string system test text token type update user util value version view write your""".split()

# Key prefixes used by well-known providers.
_PROVIDER_PREFIXES = (
    r"""AKIA ASIA AIza gh[opsru]_ github_pat_ glpat- [rs]k_live_ sk- xox[abprs]-
    npm_ hf_ SG\. eyJ -----BEGIN""".split()
)

# Paths likely to contain real credentials, and paths likely to contain false positives.
_RISKY_PATH_PATTERN = (
    r"\.env|config|settings|credentials|secrets|deploy|\.ya?ml$|\.properties$|\.pem$"
)
_BENIGN_PATH_PATTERN = r"test|example|sample|docs?/|readme|\.md$|lock|\.sum$|changelog"

# A candidate is a private key, a long token with a digit or a non-leading uppercase letter, a value
# assigned to a secret keyword, or the password in a URL.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"[\w\s+/=:,\\-]{0,20000}?-----END [A-Z ]{0,45}-----"
)
_LONG_TOKEN_PATTERN = (
    r"(?=[\w+/-]{16})(?=[\w+/-][a-z_+/-]*+[A-Z\d])"
    r"[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}(?!\w)"
)
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:][ \t]{0,2}["']?)"""
    rf"""(?<=(?i:{"|".join(_SECRET_WORDS)})["']?[ \t]{{0,2}}[=:][ \t]{{0,2}}["']?)"""
    r"""[^\s"'`,;&=][^\s"'`,;&]{5,}+"""
)
_URL_PASSWORD_PATTERN = r"(?<=:)(?=[^\s@/:]{6,64}+@)(?<=://[\w.-]{1,40}:)[^\s@/:]++"
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"


def train(
    findings: DataFrame,
    max_findings: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Fit a random forest on at most ``max_findings`` distinct labelled findings.

    A finding has a ``candidate``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Rows with a null candidate or label are dropped. If no rows remain, the forest
    classifies every candidate as a secret.
    """
    context_cols = [
        coalesce(name, lit("")).alias(name) for name in ("before", "after", "path")
    ]
    labelled = findings.select(
        "candidate", *context_cols, col("is_secret").cast("int")
    ).dropna()
    row_hash = xxhash64(*labelled.columns)
    sample = labelled.distinct().orderBy(row_hash).limit(max_findings)
    features = _build_features(
        *map(col, ("candidate", "before", "after", "path"))
    ).alias("features")
    training_df = checkpoint_df(
        sample.select(features, col("is_secret").alias("label")).select(
            "features.*", "label"
        )
    )
    return (
        Forest([1])
        if training_df.isEmpty()
        else Forest.fit(training_df, num_trees, max_depth, seed)
    )


def extract_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate for review: ``doc_id`` and the ``train`` inputs, unlabelled."""
    return docs.select(
        "doc_id",
        col(path_col).alias("path"),
        inline(_extract_with_context(col("text"))),
    )


def scan(
    docs: DataFrame, forest: Forest, path_col: str = "source", min_vote: float = 0.5
) -> DataFrame:
    """Return the input rows with every detected secret in ``text`` redacted.

    Adds or replaces ``n_candidates``, ``n_secrets`` and ``votes``, the fraction of trees that
    classified each candidate as a secret. Null text stays null and has no candidates, and a null in
    ``path_col`` is treated as empty. Rows are scanned independently, regardless of id, and empty
    input returns no rows.
    """
    text = col("row.text")
    path = coalesce(col("row")[path_col].cast("string"), lit(""))
    candidates = regexp_extract_all(
        coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0
    )
    gaps = when(size("found") > 0, split(text, CANDIDATE_PATTERN)).otherwise(
        array(text)
    )
    features = transform(
        _zip_with_context(col("found"), col("between")),
        lambda finding: _build_features(
            finding["candidate"], finding["before"], finding["after"], path
        ),
    )
    votes = expr(f"transform(features, one -> {forest.vote_sql('one')})")
    replacements = zip_with(
        "found",
        "votes",
        lambda candidate, vote: when(vote >= min_vote, REDACTION).otherwise(candidate),
    )
    segments = zip_with(
        "between",
        replacements,
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    redacted_row = (
        col("row")
        .withField("text", when(text.isNotNull(), array_join(segments, "")))
        .withField("n_candidates", size("found"))
        .withField("n_secrets", size(F.filter("votes", lambda vote: vote >= min_vote)))
        .withField("votes", col("votes"))
    )
    return (
        docs.select(struct("*").alias("row"), candidates.alias("found"))
        .withColumn("between", gaps)
        .withColumn("features", features)
        .withColumn("votes", votes)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _extract_with_context(text: Column) -> Column:
    return _zip_with_context(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
        split(text, CANDIDATE_PATTERN),
    )


def _zip_with_context(candidates: Column, gaps: Column) -> Column:
    """Pair each ``candidate`` with the context ``before`` and ``after`` it.

    The preceding context includes the previous candidate, which may be a long variable name.
    """
    num_candidates = size(candidates)
    before = zip_with(
        F.slice(array_prepend(candidates, ""), 1, num_candidates),
        F.slice(gaps, 1, num_candidates),
        lambda prev_candidate, gap: right(
            concat(prev_candidate, gap), lit(CONTEXT_CHARS)
        ),
    )
    after = transform(
        F.slice(gaps, 2, num_candidates), lambda gap: left(gap, lit(CONTEXT_CHARS))
    )
    zipped = arrays_zip(candidates, before, after)
    return zipped.cast(
        "array<struct<candidate: string, before: string, after: string>>"
    )


def _build_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    length = greatest(F.length(candidate), lit(1))
    candidate_lower, before = lower(candidate), lower(right(before, lit(CONTEXT_CHARS)))
    context = concat_ws(
        " ", before, candidate_lower, lower(left(after, lit(CONTEXT_CHARS)))
    )

    def match_fraction(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def is_preceded_by(keywords: list[str], prefix_pattern: str = "") -> Column:
        return before.rlike(
            rf"{prefix_pattern}(?:{'|'.join(keywords)})\d*(?: is)?\W{{0,6}}$"
        )

    char_class_runs = regexp_count(candidate, lit(r"[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+"))
    features = {
        "length": length,
        "transitions": (char_class_runs - 1) / length,
        "variety": size(array_distinct(split(candidate, ""))) / least(length, lit(16)),
        "digits": match_fraction(r"\d"),
        "capitals": match_fraction("[A-Z]"),
        "separators": match_fraction("[_/.-]"),
        "dictionary_coverage": match_fraction(
            "|".join(sorted(DICTIONARY, key=len, reverse=True)), candidate_lower
        ),
        "is_hexadecimal": candidate_lower.rlike("^[0-9a-f]+$"),
        "is_template": candidate.rlike(r"^[$<{%]|[(\[]"),
        "has_provider_prefix": candidate.rlike(f"^(?:{'|'.join(_PROVIDER_PREFIXES)})"),
        "in_risky_path": lower(path).rlike(_RISKY_PATH_PATTERN),
        "in_harmless_path": lower(path).rlike(_BENIGN_PATH_PATTERN),
        "after_secret_word": is_preceded_by(_SECRET_WORDS)
        | before.rlike(r"://[\w.-]+:$"),
        "after_harmless_word": is_preceded_by(_BENIGN_WORDS, "(?<![a-z])"),
        "near_example_word": context.rlike(rf"(?:{'|'.join(_EXAMPLE_WORDS)})(?!\.\w)"),
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
