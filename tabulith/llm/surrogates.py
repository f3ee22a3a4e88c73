"""Pseudonymize personal data (PII) with realistic surrogates, using only built-in Spark SQL functions.

A *mention* is a matched string in a text; its *entity* is its type and value, normalized for case and
formatting. Each entity maps to one surrogate across the corpus, derived from a secret key and rendered
in the format of each mention. So ``+1 (212) 555-0100`` and ``212.555.0100`` still match afterwards,
as do a full name and a later use of the surname alone. A surrogate that collides with a real entity in
the corpus or with another surrogate is regenerated, so distinct entities remain distinct.
"""

import functools
import hashlib
import hmac
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    floor,
    from_json,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tabulith.llm.frames import join_lookup, let, materialize
from tabulith.llm.personal_data import (
    ALPHABETS,
    CARD_CUE,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    INITIAL_ALPHABETS,
    SYNTHETIC_NAME_ENDINGS,
    ENTITY_PATTERNS,
    NAME_PARTICLES,
    SURNAME_ENDING,
    TITLES,
    UNCASED_NAME,
    EntityPattern,
)

MAX_ATTEMPTS = 64

# After this many consecutive collisions, assume the format is running out of values and widen it.
_ATTEMPTS_PER_FORMAT = 4
_NUMERIC_ENTITY_TYPES = ("bank_account", "card", "social_security", "phone")
_CASE_SENSITIVE_ENTITY_TYPES = ("token", "credential", "private_key")
_GENDERS = ("female", "male")

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_ALL_ENTITY_PATTERNS = ENTITY_PATTERNS | {"uncased_name": UNCASED_NAME}
_STRUCTURED_PATTERN = "|".join(
    f"{pattern.before}(?:{pattern.form})" for pattern in ENTITY_PATTERNS.values()
)
# Every structured entity is a long word, or has a digit, "@", ":" or "=" in or just after its first word.
# This lookahead rejects ordinary words before the full set of patterns is tried.
_STRUCTURED_LOOKAHEAD = r"(?=[^\s\d@:=]{0,17}+(?:\S| [=:]))"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
# Allow a line break after a title or a given name. After a surname, it more likely marks the end of the name.
_NAME_WHITESPACE = r"[\s\u00A0]"
_TITLE = rf"(?:(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\b\.?{_NAME_WHITESPACE}{{0,2}}+)"
_NAME = rf"(?!{_TITLE})\p{{Lu}}\p{{L}}++"
_NAME_CONNECTOR = (
    rf"(?:(?:\p{{Lu}}|St)(?:\.[ -]?| )|\p{{L}}['’]|(?:{'|'.join(NAME_PARTICLES)})[ -])"
)
# A name token or trailing initial, optionally preceded by initials, particles and apostrophe prefixes.
_CONNECTED_NAME = rf"{_NAME_CONNECTOR}{{0,6}}(?:{_NAME}|\p{{Lu}}(?=\.)){_END}"
# Require another capital letter nearby, to reject sentence-initial words before the name lists are tried.
_NAME_LOOKAHEAD = r"(?=\p{L}++\.?(?:[\s-]\p{Ll}{1,5}+){0,3}[\s\u00A0'’-]{0,2}\p{Lu})"
_PERSON_NAME = (
    rf"{_NAME_LOOKAHEAD}(?:{_TITLE}|(?:{_GIVEN_NAME})(?:-|{_NAME_WHITESPACE}{{1,2}}+)){{1,5}}"
    rf"{_CONNECTED_NAME}(?:(?:-|[ \u00A0]{{1,2}}+){_CONNECTED_NAME})*+"
)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add the mention count as ``n_replaced``.

    Detects the entity types in ``personal_data``: e-mail, IP and street addresses; bank account, card,
    phone and social security numbers; keys, tokens and passwords. A card number must be valid or follow
    a keyword such as "card". A person name is a full sequence of capitalized words, initials and particles
    starting with a title or a known given name. Its words are also matched elsewhere in the same text.

    A given name is replaced by one of the same script and gender, with gender inferred from the name
    lists, the title or the suffix. Initials are permuted. All other values keep their length, script, case
    and punctuation, unless the format has run out of unused values. Cards keep their first digit and bank
    accounts their country code, and both get valid check digits.

    Anyone who knows ``key`` or can read the job's query plans can verify guesses of the original values.

    Texts without mentions, including null and empty ones, are returned unchanged with a count of 0. All
    rows are preserved, even with a null or duplicate ``doc_id``. Long texts are searched in full, and each
    span is scanned a bounded number of times. Other columns pass through, an existing ``n_replaced`` is
    overwritten, and empty input produces empty output.
    """
    doc_hash = unhex(md5(concat_ws(":", col("doc_id").cast("string"), lit(""), "text")))
    keyed_docs = documents.select(doc_hash.alias("place"), struct("*").alias("row"))
    text = col("row.text")
    mentions = materialize(
        _parse_mentions(
            materialize(keyed_docs.select("place", inline(_enumerate_mentions(text))))
        )
    )

    surrogates = _assign_surrogates(mentions.select("entity").dropna().distinct(), key)
    is_replaced = isnotnull("entity")
    parts = col("parts")
    new_part = struct(
        "part_no",
        when(is_replaced, _format_surrogate()).otherwise(col("core")).alias("text"),
    )
    replacements = (
        join_lookup(mentions.where(is_replaced), surrogates)
        .unionByName(mentions.where(~is_replaced), allowMissingColumns=True)
        .groupBy("place", "number", is_replaced.alias("is_replaced"))
        .agg(sort_array(collect_set(new_part))["text"].alias("parts"))
        .groupBy("place")
        .agg(
            sort_array(collect_list(struct("number", parts)))["parts"].alias(
                "replacements"
            ),
            count_if("is_replaced").cast("int").alias("n_replaced"),
        )
    )
    segments = split(text, _build_mention_pattern(text))
    rewritten = array_join(
        zip_with(
            segments, "replacements", lambda segment, new: concat_ws("", segment, new)
        ),
        "",
    )
    updated_row = (
        col("row")
        .withField("text", when(isnull("replacements"), text).otherwise(rewritten))
        .withField("n_replaced", coalesce("n_replaced", lit(0)))
    )
    updates = materialize(replacements.where(col("n_replaced") > 0))
    return (
        join_lookup(keyed_docs, updates, "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_mentions(text: Column) -> Column:
    """Extract substrings that match a personal data pattern, in order. A full name is a single mention."""
    return regexp_extract_all(text, _build_mention_pattern(text), 0)


def _build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex matching structured entities, person names in the text and their individual words."""
    person_names = regexp_extract_all(
        text, lit(rf"(?=\p{{Lu}}){_START}{_PERSON_NAME}"), 0
    )

    def build_name_pattern(names: Column) -> Column:
        words = array_distinct(
            regexp_extract_all(array_join(names, " "), lit(_START + _NAME), 0)
        )
        # Start with an alternative that never matches, because ``words`` is empty if a name is only an initial.
        alternation = concat_ws(
            "|",
            lit(rf"|(?=\p{{Lu}})(?:{_PERSON_NAME}|(?:\p{{Lu}}['’])?(?iu:(?!)"),
            words,
        )
        return when(size(names) > 0, concat(alternation, lit("))")))

    prefix = f"{_START}(?:{_STRUCTURED_LOOKAHEAD}(?:{_STRUCTURED_PATTERN})"
    suffix = rf"){_END}|(?=[\u0600-\u9FFF])(?:{UNCASED_NAME.form})"
    return concat_ws(
        "", lit(prefix), let(person_names, build_name_pattern), lit(suffix)
    )


def _enumerate_mentions(text: Column) -> Column:
    """Return each ``mention`` with its index ``number``, and ``is_card`` if it ever follows a card keyword."""
    card_matches = regexp_extract_all(
        text, lit(f"{CARD_CUE}({ENTITY_PATTERNS['card'].form})"), 1
    )

    def build_structs(mentions: Column, cards: Column) -> Column:
        def to_struct(mention: Column, index: Column) -> Column:
            is_card = array_contains(cards, mention)
            return struct(
                index.alias("number"),
                mention.alias("mention"),
                is_card.alias("is_card"),
            )

        return transform(mentions, to_struct)

    return let(
        find_mentions(text),
        lambda mentions: when(
            size(mentions) > 0,
            let(card_matches, lambda cards: build_structs(mentions, cards)),
        ),
    )


def _is_one_of(word: Column, words: Iterable[str]) -> Column:
    return word.rlike(f"^(?iu:{'|'.join(words)})$")


def _case_when(
    cases: list[tuple[Column, Column | str]], default: Column | str
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match takes precedence."""
    return functools.reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(
        default
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Split mentions into parts with a ``head``, ``core`` and ``tail``. False positives get a null ``entity``."""
    mention = col("mention")
    kind = col("kind")
    core = col("core")
    kind_cases = [
        (mention.rlike(f"^(?:{pattern.form})$"), name)
        for name, pattern in _ALL_ENTITY_PATTERNS.items()
    ]
    classified = materialize(
        mentions.withColumn("kind", _case_when(kind_cases, "name"))
    )
    single_part = classified.where(kind != "name").withColumns(
        {"part_no": lit(0), "lead": lit("")}
    )
    all_parts = single_part.unionByName(
        _explode_name_parts(classified.where(kind == "name")).select(
            *single_part.columns
        )
    )

    patterns = _ALL_ENTITY_PATTERNS | {
        "surname": EntityPattern(_NAME, tail=SURNAME_ENDING)
    }
    split_columns = {}
    for group, (column_name, default) in enumerate(
        {"head": "", "core": mention, "tail": ""}.items(), start=1
    ):
        extract_cases = [
            (
                kind == name,
                regexp_extract(
                    mention, f"^({pattern.head}|)(.*?)({pattern.tail}|)$", group
                ),
            )
            for name, pattern in patterns.items()
            if pattern.head or pattern.tail
        ]
        split_columns[column_name] = _case_when(extract_cases, default)

    alnum = regexp_replace(core, r"\P{Alnum}", "")
    value_cases = [
        (kind.isin(*_NUMERIC_ENTITY_TYPES), alnum),
        (kind.isin(*_CASE_SENSITIVE_ENTITY_TYPES), core),
    ]
    is_valid_card = alnum.rlike("^[2-6]") & (
        _append_luhn_digit(left(alnum, length(alnum) - 1)) == alnum
    )
    is_personal = when(kind == "card", col("is_card") | is_valid_card).otherwise(True)
    entity = when(
        is_personal, struct("kind", _case_when(value_cases, lower(core)).alias("value"))
    )
    head = concat("lead", "head").alias("head")
    return all_parts.withColumns(split_columns).select(
        "place", "number", "part_no", head, "core", "tail", entity.alias("entity")
    )


def _explode_name_parts(names: DataFrame) -> DataFrame:
    """Explode names into one row per word, with any preceding separators and titles in ``lead``.

    ``kind`` is 'initial', 'surname', or a gender if the word is used as a given name anywhere in the corpus.
    """
    lead_pattern = rf"\P{{L}}*+{_TITLE}{{0,5}}(?=\p{{L}})"
    word = col("word")
    parts = names.select(
        *[name for name in names.columns if name != "mention"],
        col("mention")
        .rlike(rf"^{_TITLE}++{_NAME}{_NAME_WHITESPACE}")
        .alias("has_given_name"),
        posexplode(
            regexp_extract_all("mention", lit(rf"{lead_pattern}\p{{L}}++"), 0)
        ).alias("part_no", "part"),
    )
    split_columns = {
        name: regexp_extract("part", f"({lead_pattern})(.*)", group)
        for name, group in (("lead", 1), ("mention", 2))
    }
    words = parts.withColumns(split_columns).withColumn("word", lower("mention"))

    is_given_name = col("has_given_name") & (col("part_no") == 0)
    gender_rules = [
        *[
            (_is_one_of(word, known_names.split()), gender)
            for (_, gender), known_names in GIVEN_NAMES.items()
        ],
        *[
            (
                is_given_name
                & col("lead").rlike(rf"\b(?:{'|'.join(TITLES[gender])})\b"),
                gender,
            )
            for gender in _GENDERS
        ],
        *[
            (is_given_name & word.rlike(f"(?:{endings})$"), gender)
            for gender, endings in GIVEN_NAME_ENDINGS.items()
        ],
    ]
    first_match = coalesce(
        *[
            when(condition, struct(lit(rank), lit(gender)))
            for rank, (condition, gender) in enumerate(gender_rules)
        ]
    )
    genders = (
        words.groupBy("word").agg(F.min(first_match)["col2"].alias("gender")).dropna()
    )
    kind = when(length(word) == 1, "initial").otherwise(
        coalesce("gender", lit("surname"))
    )
    return join_lookup(words, materialize(genders), "left").withColumn("kind", kind)


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the mention it replaces."""
    kind = col("entity.kind")
    core = col("core")
    surrogate = col("surrogate")
    chars = split(surrogate, "")
    punctuated = zip_with(
        split(core, r"\p{Alnum}"),
        chars,
        lambda separator, digit: concat_ws("", separator, digit),
    )
    cases = [
        (kind.isin(*_NUMERIC_ENTITY_TYPES), array_join(punctuated, "")),
        (kind.isin(*_CASE_SENSITIVE_ENTITY_TYPES), surrogate),
        (core == upper(core), upper(surrogate)),
    ]
    case_matched = array_join(zip_with(split(core, ""), chars, _match_case), "")
    return concat("head", _case_when(cases, case_matched), "tail")


def _match_case(old: Column, new: Column) -> Column:
    return when(old != lower(old), upper(new)).otherwise(new)


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each ``entity`` a ``surrogate`` that collides with no other surrogate or real value of its type.

    Alphabets are too small to have unused letters, so initials are permuted instead, which also keeps them distinct.
    """
    kind = col("entity.kind")
    value = col("entity.value")
    initials_map = from_json(
        lit(json.dumps(_build_initials_permutation(key))), "map<string, string>"
    )
    assignments = materialize(
        entities.withColumn("surrogate", when(kind == "initial", initials_map[value]))
    )
    candidate = _generate_candidate(
        hashlib.sha256(key.encode()).hexdigest(), col("attempt")
    )
    namespace = when(kind.isin(*_GENDERS), "surname").otherwise(kind).alias("space")
    for attempt in range(MAX_ATTEMPTS):
        pending = assignments.where(isnull("surrogate")).select(
            "entity", lit(attempt).alias("attempt")
        )
        if pending.isEmpty():
            return assignments
        candidates = materialize(
            pending.select("entity", namespace, candidate.alias("surrogate"))
        )
        used_values = assignments.select(
            namespace,
            explode(array_compact(array(value, "surrogate"))).alias("surrogate"),
        )
        accepted = (
            # Reject stems that end in a gendered surname suffix, as they could collide with another stem plus that suffix.
            candidates.where(
                (kind != "surname") | ~col("surrogate").rlike(f"{SURNAME_ENDING}$")
            )
            .join(used_values, ["space", "surrogate"], "left_anti")
            .groupBy("space", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        updates = pending.join(accepted, "entity", "left").select(*assignments.columns)
        assignments = materialize(
            assignments.where(isnotnull("surrogate")).union(updates)
        )
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts."
    )


def _build_initials_permutation(key: str) -> Mapping[str, str]:
    """Build a keyed cyclic permutation of each alphabet, so that no letter maps to itself."""
    permutation = {}
    for letters in INITIAL_ALPHABETS:
        shuffled = sorted(
            letters,
            key=lambda letter: hmac.digest(key.encode(), letter.encode(), "sha256"),
        )
        permutation |= zip(shuffled, [*shuffled[1:], shuffled[0]])
    return permutation


def _generate_candidate(secret: str, attempt: Column) -> Column:
    """Derive a candidate surrogate from ``secret``, preserving the format of the entity's value."""
    kind = col("entity.kind")
    value = col("entity.value")
    is_hex = kind.isin("hex", *_CASE_SENSITIVE_ENTITY_TYPES) & value.rlike(
        r"^[\p{XDigit}:]+$"
    )
    extra_length = floor(attempt / _ATTEMPTS_PER_FORMAT).cast("int")
    inner_hash = sha2(
        concat_ws(":", lit(secret), attempt.cast("string"), kind, value), 256
    )

    def generate_from_seed(seed: Column) -> Column:
        template = split(
            concat(value, right(repeat(value, extra_length), extra_length)), ""
        )
        # Bind ``is_hex`` once to avoid rescanning the whole value for every character.
        chars = let(
            is_hex,
            lambda all_hex: transform(
                template,
                lambda old, i: _substitute_character(old, all_hex, xxhash64(seed, i)),
            ),
        )
        octets = transform(
            split(value, r"\."),
            lambda old, i: _generate_octet(old, xxhash64(seed, i), extra_length > 0),
        )
        generated = when(kind == "ip_address", array_join(octets, ".")).otherwise(
            array_join(chars, "")
        )
        return let(
            generated,
            lambda candidate: _case_when(
                build_given_name_cases(candidate, seed), candidate
            ),
        )

    def build_given_name_cases(
        candidate: Column, seed: Column
    ) -> list[tuple[Column, Column]]:
        """Pick a known name, falling back to a synthetic one with a matching suffix after repeated collisions."""
        cases = []
        for (script, gender), names in GIVEN_NAMES.items():
            known_name = split(lit(names.lower()), r"\s+")[
                pmod(xxhash64(seed), len(names.split()))
            ]
            synthetic_name = concat(
                left(candidate, length(candidate) - 2),
                lit(SYNTHETIC_NAME_ENDINGS[script, gender]),
            )
            condition = (kind == gender) & value.rlike(rf"^\p{{Is{script}}}")
            cases.append(
                (
                    condition,
                    when(extra_length == 0, known_name).otherwise(synthetic_name),
                )
            )
        return cases

    def apply_check_digits(candidate: Column) -> Column:
        card = _append_luhn_digit(
            concat(left(value, lit(1)), substr(candidate, lit(3)))
        )
        iban = _build_iban(left(value, lit(2)), substr(candidate, lit(5)))
        return _case_when(
            [(kind == "card", card), (kind == "bank_account", iban)], candidate
        )

    return let(
        let(sha2(concat(lit(secret), inner_hash), 256), generate_from_seed),
        apply_check_digits,
    )


def _substitute_character(char: Column, is_hex: Column, random_int: Column) -> Column:
    """Return a pseudorandom character of the same alphabet and case. Punctuation and symbols are unchanged."""

    def get_alphabet(lower_char: Column) -> Column:
        cases = [
            (lower_char.rlike(pattern), letters)
            for pattern, letters in ALPHABETS.items()
        ]
        return _case_when(
            [(lower_char.between("a", "f") & is_hex, "abcdef"), *cases], char
        )

    def sample_char(alphabet: Column) -> Column:
        return _match_case(
            char, substr(alphabet, pmod(random_int, length(alphabet)) + 1, lit(1))
        )

    return let(let(lower(char), get_alphabet), sample_char)


def _generate_octet(
    old: Column, random_int: Column, allow_any_length: Column
) -> Column:
    """Generate an IPv4 octet with the same number of digits as ``old``, unless ``allow_any_length`` is true."""
    cases = [
        (allow_any_length, pmod(random_int, 256)),
        (length(old) == 1, 1 + pmod(random_int, 9)),
        (length(old) == 2, 10 + pmod(random_int, 90)),
    ]
    return _case_when(cases, 100 + pmod(random_int, 155)).cast("string")


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, 10).cast("string"))
