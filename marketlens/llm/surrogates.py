"""Pseudonymize personal data with realistic surrogates, using only built-in Spark functions.

Names, email and IP addresses, and phone, card and social security numbers are detected by regex.
The *mentions* are normalized to *entities*, so different formats of a number map to one entity.
Each entity gets a *surrogate* of the same kind, derived from a keyed hash:

- Format-preserving: a given name keeps its gender and script, a surname its script and gendered
  suffix, and a number its format, country code and a valid check digit.
- Consistent across the corpus: each name is mapped independently, so "Anna Weber", "Ms Weber" and
  a later "Weber" in the same text still refer to one person.
- Collision-free: no two entities share a surrogate, and no surrogate is a real entity in the corpus.
  Given names are the exception: they are permuted among themselves, so may match someone else's.
"""

import hashlib
import hmac
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    md5,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.json_records import evaluate_once
from marketlens.llm import personal_data as known
from marketlens.operators.skew import broadcast_or_skew_join
from marketlens.sources.folders import checkpoint_df

# An entity whose first surrogate collides tries _TRIES_PER_ROUND candidates in each later round.
# After _ROUNDS_PER_LENGTH rounds its format is treated as exhausted and surrogates grow by one position.
_TRIES_PER_ROUND = 8
_ROUNDS_PER_LENGTH = 4

_ENTITY = ["kind", "value"]
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add or overwrite the ``n_replaced`` count.

    The result depends only on ``key`` and the set of entities in the corpus. Anyone with the key or
    the query plans can test guesses, so protect Spark's event logs as carefully as the key.
    Null texts and texts without personal data are unchanged. Null and duplicate ids and all other
    columns are passed through, and empty input produces empty output.

    Only rows that may contain personal data are shuffled. They are checkpointed before replacement,
    so protect the checkpoint directory as carefully as the corpus.
    """
    is_candidate = _may_contain_personal_data(col("text"))
    clean_docs = docs.where(~is_candidate).withColumn("n_replaced", lit(0))
    return _replace_mentions(checkpoint_df(docs.where(is_candidate)), key).union(
        clean_docs
    )


def _may_contain_personal_data(text: Column) -> Column:
    """Build a prefilter that has no false negatives and is much cheaper than extracting mentions."""
    has_email = text.contains("@") & text.rlike(known.WORD_START + known.EMAIL_PATTERN)
    has_number = text.rlike(r"\d") & text.rlike(known.NUMBER_PATTERN)
    words_before_capitals = regexp_extract_all(text, lit(known.WORD_BEFORE_CAPITAL), 0)
    has_person = arrays_overlap(words_before_capitals, lit(known.NAME_PREFIXES))
    return coalesce(has_email | has_number | has_person, lit(False))


def _replace_mentions(docs: DataFrame, key: str) -> DataFrame:
    """Extract all mentions from ``docs``, assign surrogates and substitute them into the texts."""
    row_key = unhex(md5(concat_ws(":", "doc_id", "text"))).alias("row_key")
    mentions = regexp_extract_all(
        "text", _build_mention_pattern(col("names")), 0
    ).alias("mentions")
    extracted = checkpoint_df(
        docs.select(row_key, "text", _extract_person_names().alias("names")).select(
            "row_key", "names", mentions
        )
    )
    occurrences = extracted.select(
        "row_key", posexplode("mentions").alias("place", "mention")
    )
    replacements = _build_replacements(occurrences.select("mention").distinct(), key)
    ordered_replacements = sort_array(collect_set(struct("place", "replacement")))[
        "replacement"
    ]
    edits = (
        broadcast_or_skew_join(occurrences, replacements, ["mention"])
        .groupBy("row_key")
        .agg(ordered_replacements.alias("replacements"))
        .join(
            extracted.where(size("mentions") > 0).drop("mentions").distinct(), "row_key"
        )
    )

    segments = split("row.text", _build_mention_pattern(col("names")))
    parts = zip_with(
        segments,
        "replacements",
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    rewritten_text = array_join(parts, "")
    is_edited = col("replacements").isNotNull()
    edited_row = (
        col("row")
        .withField("text", when(is_edited, rewritten_text).otherwise(col("row.text")))
        .withField("n_replaced", when(is_edited, size("replacements")).otherwise(0))
    )
    joined = docs.select(struct("*").alias("row"), row_key).join(
        edits, "row_key", "left"
    )
    return joined.select(edited_row.alias("row")).select("row.*")


def _extract_person_names() -> Column:
    """Extract the person names introduced in ``text`` as a regex alternation."""
    people = array_join(regexp_extract_all("text", lit(known.PERSON_PATTERN), 0), " ")
    names = array_except(
        regexp_extract_all(people, lit(known.NAME_PATTERN), 0), lit(known.TITLES)
    )
    return array_join(array_prepend(names, "(?!)"), "|")


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches any identifier and every occurrence of the text's ``names``."""
    prefix = lit(f"{known.WORD_START}(?:{known.IDENTIFIER_PATTERN}|(?:")
    return concat(prefix, names, lit(f"){known.WORD_END})"))


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Build a lookup table from each distinct ``mention`` to its ``replacement``."""
    mention = col("mention")
    kind = col("kind")
    name_mapping = _build_given_name_mapping(key)
    kind_expr = when(mention.contains("@"), "email").when(
        mention.isin(*name_mapping), "given"
    )
    for kind_name, pattern in known.NUMBER_PATTERNS_BY_KIND.items():
        kind_expr = kind_expr.when(mention.rlike(f"^(?:{pattern})$"), kind_name)
    national_digits = regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", "")
    normalized_value = (
        when(kind.isin("ssn", "card", "phone"), national_digits)
        .when(kind == "ip", regexp_replace(mention, r"\b0+(?=\d)", ""))
        .otherwise(lower(mention))
    )
    classified = checkpoint_df(
        mentions.withColumn("kind", kind_expr.otherwise("name")).withColumn(
            "value", normalized_value
        )
    )
    entities = classified.where(kind != "given").select(_ENTITY).distinct()
    mapped_name = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )[mention]
    replacement = (
        when(kind == "given", mapped_name)
        .when(kind == "ip", col("surrogate"))
        .when(kind.isin("email", "name"), _match_case(mention, col("surrogate")))
        .otherwise(_match_digit_format(mention, col("surrogate"), length("value")))
    )
    assigned = classified.join(
        _assign_surrogates(entities, key, reserved=list(name_mapping)), _ENTITY, "left"
    )
    return assigned.select("mention", replacement.alias("replacement"))


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each script and gender."""
    mapping = {}
    for names in known.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping |= zip(cycle, cycle[1:] + cycle[:1])
    return mapping


def _assign_surrogates(entities: DataFrame, key: str, reserved: list[str]) -> DataFrame:
    """Assign each entity a ``surrogate`` that collides with no entity value or other surrogate.

    In each round, every unassigned entity proposes the next unused candidate in its keyed sequence.
    Conflicts go to the smallest value. The first round usually resolves nearly all entities.
    """
    assignments = checkpoint_df(
        entities.withColumn("surrogate", lit(None).cast("string"))
    )
    for round_index in itertools.count():
        unassigned = assignments.where(col("surrogate").isNull())
        if unassigned.isEmpty():
            return assignments
        used_values = assignments.select(
            "kind", explode(array("value", "surrogate")).alias("proposal")
        )
        seeds = transform(
            sequence(lit(1), lit(_TRIES_PER_ROUND if round_index else 1)),
            lambda attempt: _hmac_sha256(
                key, concat_ws(":", lit(round_index), attempt, *_ENTITY)
            ),
        )
        accepted = (
            unassigned.select(*_ENTITY, posexplode(seeds).alias("turn", "draw"))
            .withColumn(
                "proposal",
                evaluate_once(_generate_surrogate(round_index // _ROUNDS_PER_LENGTH)),
            )
            .where(~col("proposal").isin([name.lower() for name in reserved]))
            .join(used_values.dropna(), ["kind", "proposal"], "left_anti")
            .groupBy(_ENTITY)
            .agg(min_by("proposal", "turn").alias("proposal"))
            .groupBy("kind", "proposal")
            .agg(F.min("value").alias("value"))
        )
        surrogate = coalesce("surrogate", "proposal").alias("surrogate")
        assignments = checkpoint_df(
            assignments.join(accepted, _ENTITY, "left").select(*_ENTITY, surrogate)
        )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key_block)), digest), 256)
        )
    return digest


def _generate_surrogate(extra_length: int) -> Column:
    """Generate a surrogate for ``kind`` and ``value``, seeded by ``draw`` and longer by ``extra_length``."""
    kind, value = col("kind"), col("value")

    def scramble_stem(suffix_pattern: str) -> Column:
        suffix = regexp_extract(value, suffix_pattern, 0)
        stem = left(value, length(value) - length(suffix))
        return concat(
            _scramble_chars(concat(repeat(left(stem, lit(1)), extra_length), stem)),
            suffix,
        )

    octets = [
        _pseudorandom_index(0, 223) + 1,
        *(_pseudorandom_index(i, 256) for i in range(1, 4 + extra_length)),
    ]
    card_payload = concat(left(value, lit(1)), substr(scramble_stem("$"), lit(3)))
    return (
        when(kind == "ip", concat_ws(".", *octets))
        .when(kind == "email", scramble_stem(r"\.[^.]+$"))
        .when(
            kind == "name",
            scramble_stem(f"(?<=...)(?:{'|'.join(known.GENDERED_SUFFIXES)})$"),
        )
        .when(kind == "card", transform(array(card_payload), _append_luhn_digit)[0])
        .otherwise(scramble_stem("$"))
    )


def _pseudorandom_index(position: Column | int, choices: int) -> Column:
    return pmod(xxhash64("draw", lit(position)), lit(choices)).cast("int")


def _split_chars(text: Column) -> Column:
    return split(text, "")


def _scramble_chars(text: Column) -> Column:
    """Replace each digit and letter with a pseudorandom character from the same alphabet."""

    def scramble_char(char: Column, position: Column) -> Column:
        case_expr = when(lit(False), char)
        for pattern, alphabet in known.ALPHABETS.items():
            random_char = substring(
                lit(alphabet), _pseudorandom_index(position, len(alphabet)) + 1, 1
            )
            case_expr = case_expr.when(char.rlike(pattern), random_char)
        return case_expr.otherwise(char)

    return array_join(transform(_split_chars(text), scramble_char), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the check digit that makes the Luhn sum a multiple of ten."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(_split_chars(reverse(digits)), luhn_term)
    return concat(
        digits, pmod(aggregate(terms, lit(0), lambda acc, x: acc - x), lit(10))
    )


def _match_case(mention: Column, surrogate: Column) -> Column:
    """Uppercase the surrogate at the positions where the mention is uppercase."""

    def copy_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    return array_join(
        zip_with(_split_chars(surrogate), _split_chars(mention), copy_case), ""
    )


def _match_digit_format(mention: Column, digits: Column, count: Column) -> Column:
    """Replace the mention's last ``count`` digits with ``digits``, appending any left over."""

    def replace_digit(char: Column, position: Column) -> Column:
        remaining = regexp_count(substr(mention, position + 1), lit(r"\d"))
        digit = substring(digits, count - remaining + 1, 1)
        return when(char.rlike(r"\d") & (remaining <= count), digit).otherwise(char)

    formatted = array_join(transform(_split_chars(mention), replace_digit), "")
    return concat(formatted, substr(digits, count + 1))
