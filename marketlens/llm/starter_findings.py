"""Synthetic labelled findings to bootstrap the secret scanner until a team has reviewed its own.

Findings are generated from specs for common types of credentials and false positives. Every value
is randomly generated, so none is a real credential.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    substring_index,
    transform,
    xxhash64,
)

from marketlens.llm.secret_scan import DICTIONARY

_HEX = "0123456789abcdef"
_UPPER_36 = string.ascii_uppercase + string.digits
_BASE_62 = string.ascii_letters + string.digits
_SYLLABLES = [consonant + vowel for consonant in "bdghlmnrst" for vowel in "aeiou"]

# Context templates, where {} marks the position of the candidate.
_ASSIGNMENT_CONTEXTS = [
    *(
        'token = "{}"',
        "TOKEN={}",
        'api_key: "{}"',
        "export API_KEY={}",
        '"client_secret": "{}",',
    ),
    *(
        "password={}",
        "db.password: {}",
        "pwd='{}'",
        "SECRET_KEY = '{}'",
        "the password is {} now",
    ),
    *(
        "Authorization: Bearer {}",
        "?access_token={}&page=2",
        "postgres://app:{}@db/main",
    ),
]
_LABEL_CONTEXTS = [
    *(
        "commit {}",
        "sha256: {}",
        'checksum = "{}"',
        '"integrity": "{}",',
        "ETag: {}",
        "md5={}",
    ),
    *(
        "request_id={}",
        '"uuid": "{}",',
        "revision {} of",
        "order {} has",
        "fingerprint: {}",
    ),
]
_PROSE_CONTEXTS = [
    "{}",
    "and then {} was",
    "see {} for more",
    "({})",
    "use {} to",
    'name = "{}"',
    "x={}",
]
_EXAMPLE_CONTEXTS = [
    'sample token = "{}"',
    "password={} # dummy",
    "key: {} (replace it)",
]

_NEUTRAL_PATHS = ["", "web", "forum", "src/main.py", "notes.txt"]
_RISKY_PATHS = [".env", "config/prod.yaml", "deploy/run.sh", "app/settings.py"]
_BENIGN_PATHS = [
    "tests/test_api.py",
    "docs/guide.md",
    "package-lock.json",
    "examples/demo.js",
]


def _make_finding_spec(
    is_secret: bool,
    contexts: Sequence[str],
    tokens: Sequence[str],
    token_counts: Sequence[int],
    templates: Sequence[str] = ("{}",),
    joiners: Sequence[str] = ("",),
) -> dict:
    """Build the generation spec for one type of finding.

    Each candidate is one of the ``templates`` filled with random ``tokens`` separated by one of the
    ``joiners``. The number of tokens is sampled from ``token_counts``.
    """
    likely_paths, unlikely_paths = (
        (_RISKY_PATHS, _BENIGN_PATHS) if is_secret else (_BENIGN_PATHS, _RISKY_PATHS)
    )
    paths = [*_NEUTRAL_PATHS * 3, *likely_paths * 2, *unlikely_paths]
    choices = dict(
        contexts=contexts,
        pieces=tokens,
        counts=token_counts,
        forms=templates,
        joiners=joiners,
    )
    return {"is_secret": is_secret, "paths": paths} | {
        k: list(v) for k, v in choices.items()
    }


_MIXED_CONTEXTS = _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS * 3
_SERVICE_KEY_TEMPLATES = (
    "ghp_{} glpat-{} sk_live_{} sk-{} xoxb-{} AIza{} npm_{} eyJ{}".split()
)
_PRIVATE_KEY_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
_PLACEHOLDER_TEMPLATES = ["{}", "<{}>", "${{}}", "{}()", "{}[", "{}_123"]

_FINDING_SPECS = [
    _make_finding_spec(True, _ASSIGNMENT_CONTEXTS, _HEX, [*range(12, 33), 40, 48, 64]),
    _make_finding_spec(
        True, _ASSIGNMENT_CONTEXTS, _HEX.upper(), [*range(12, 33), 40, 48, 64]
    ),
    _make_finding_spec(True, _ASSIGNMENT_CONTEXTS, _BASE_62, range(10, 65)),
    _make_finding_spec(
        True,
        _ASSIGNMENT_CONTEXTS,
        _BASE_62 + "+/",
        range(22, 87),
        ["{}", "{}=", "{}=="],
    ),
    _make_finding_spec(True, _ASSIGNMENT_CONTEXTS, _BASE_62 + "!#*_-", range(8, 21)),
    _make_finding_spec(
        True, _ASSIGNMENT_CONTEXTS, string.digits * 4 + "abcdef", range(8, 25)
    ),
    _make_finding_spec(True, _MIXED_CONTEXTS, _UPPER_36, [16], ["AKIA{}", "ASIA{}"]),
    _make_finding_spec(
        True,
        _MIXED_CONTEXTS,
        string.ascii_uppercase + "234567",
        [16],
        ["AKIA{}", "ASIA{}"],
    ),
    _make_finding_spec(
        True, _MIXED_CONTEXTS, _BASE_62, range(20, 100), _SERVICE_KEY_TEMPLATES
    ),
    _make_finding_spec(
        True, _MIXED_CONTEXTS, _BASE_62 + "+/", range(100, 300), [_PRIVATE_KEY_TEMPLATE]
    ),
    _make_finding_spec(
        False, _LABEL_CONTEXTS + _PROSE_CONTEXTS, _HEX, [16, 24, 32, 40, 64]
    ),
    _make_finding_spec(
        False, _LABEL_CONTEXTS + _PROSE_CONTEXTS, _UPPER_36, range(16, 25)
    ),
    _make_finding_spec(
        False,
        _LABEL_CONTEXTS + _PROSE_CONTEXTS,
        _BASE_62 + "+/",
        range(22, 87),
        ["{}", "sha512-{}=="],
    ),
    _make_finding_spec(
        False,
        _LABEL_CONTEXTS + _PROSE_CONTEXTS,
        [f"{n * 2311:04x}"[-4:] for n in range(99)],
        [8],
        joiners="-",
    ),
    _make_finding_spec(
        False, _LABEL_CONTEXTS + _PROSE_CONTEXTS * 2, string.digits, range(16, 25)
    ),
    _make_finding_spec(
        False, _PROSE_CONTEXTS, [*map(str.title, DICTIONARY), "2", "64"], range(3, 7)
    ),
    _make_finding_spec(
        False, _PROSE_CONTEXTS, [*DICTIONARY, "v2", "2024"], range(3, 8), joiners="/_-"
    ),
    _make_finding_spec(
        False, _PROSE_CONTEXTS, list(map(str.upper, _SYLLABLES)), range(8, 16)
    ),
    _make_finding_spec(
        False,
        _ASSIGNMENT_CONTEXTS,
        DICTIONARY,
        range(1, 5),
        _PLACEHOLDER_TEMPLATES,
        ["", "_", "-", "."],
    ),
    _make_finding_spec(
        False,
        _ASSIGNMENT_CONTEXTS,
        list(map(str.upper, DICTIONARY)),
        range(2, 5),
        _PLACEHOLDER_TEMPLATES,
        "_",
    ),
    _make_finding_spec(False, _ASSIGNMENT_CONTEXTS, _SYLLABLES, range(3, 6)),
    _make_finding_spec(
        False,
        _ASSIGNMENT_CONTEXTS,
        [""],
        range(9, 41),
        ["{}", "sk-{}", "AKIA{}"],
        "xX*0.",
    ),
    _make_finding_spec(
        False, _EXAMPLE_CONTEXTS, ["abc", "123", "xyz", "test"], range(3, 8)
    ),
]

_FINDING_SPEC_SCHEMA = """struct<is_secret: boolean, paths: array<string>, contexts: array<string>,
    pieces: array<string>, counts: array<int>, forms: array<string>, joiners: array<string>>"""


def generate_synthetic_findings(
    spark: SparkSession, rows_per_spec: int = 250, seed: int = 0
) -> DataFrame:
    """Generate findings with ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""

    def sample_element(array_col: str, draw_index: Column | int = 0) -> Column:
        draw_hash = xxhash64("id", "recipe", lit(array_col), lit(draw_index), lit(seed))
        return get(array_col, pmod(draw_hash, size(array_col)).cast("int"))

    specs = from_json(lit(json.dumps(_FINDING_SPECS)), f"array<{_FINDING_SPEC_SCHEMA}>")
    tokens = transform(
        sequence(lit(1), sample_element("counts")),
        lambda n: sample_element("pieces", n),
    )
    value = call_function("array_join", tokens, sample_element("joiners"))
    return (
        spark.range(rows_per_spec, numPartitions=1)
        .select("id", posexplode(specs).alias("recipe", "choices"))
        .select("id", "recipe", "choices.*")
        .select(
            replace(sample_element("forms"), lit("{}"), value).alias("candidate"),
            substring_index(sample_element("contexts"), "{}", 1).alias("before"),
            substring_index(sample_element("contexts"), "{}", -1).alias("after"),
            sample_element("paths").alias("path"),
            "is_secret",
        )
    )
