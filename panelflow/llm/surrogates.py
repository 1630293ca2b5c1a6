"""Keyed, format-preserving, collision-free surrogates for pseudonymizing entities, in pure Spark SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.llm.entities import ALPHABETS, Lexicon
from panelflow.session import materialize

ENTITY_KEY = ("scope", "kind", "identity")
DRAWS_PER_WIDTH = 6
MAX_DRAWS = 60


def assign_surrogates(
    entities: DataFrame, secret_key: str, lexicon: Lexicon
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``ENTITY_KEY``.

    Within a scope and kind, a surrogate never collides with another surrogate or an original value.
    Each candidate depends only on the secret key, the entity and the attempt number. On a collision,
    the smallest identity keeps the value and the others retry. Candidates get longer every
    ``DRAWS_PER_WIDTH`` attempts, so a format whose values are exhausted still gets unique surrogates.
    Name entities also require a ``pool`` column, as built by ``pool_name``.
    """
    pending = materialize(entities)
    reserved = pending.select("scope", "kind", F.col("identity").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_DRAWS):
        seeded = pending.withColumn(
            "seed", with_pushdown_barrier(_keyed_hash(secret_key, attempt))
        )
        candidates = seeded.withColumn(
            "surrogate",
            with_pushdown_barrier(
                _generate_surrogate(attempt // DRAWS_PER_WIDTH, lexicon)
            ),
        )
        available = candidates.join(reserved, reserved.columns, "left_anti")
        accepted = materialize(
            available.groupBy(*reserved.columns).agg(
                F.min("identity").alias("identity")
            )
        )
        assigned.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.unionByName, assigned)
        pending = materialize(pending.join(accepted, list(ENTITY_KEY), "left_anti"))
        reserved = reserved.unionByName(accepted.drop("identity"))
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {MAX_DRAWS} draws"
    )


def pool_name(role: Column, word: Column, gender: Column, lexicon: Lexicon) -> Column:
    """Return the name pool key for a word's role (``given`` or ``surname``), script and gender."""
    scripts = sorted({script for script, _ in lexicon.given_names})
    script = F.coalesce(
        *(F.when(word.rlike(rf"^\p{{Is{name}}}"), name) for name in scripts),
        F.lit("Latin"),
    )
    return F.concat_ws("/", role, script, gender)


def split_characters(text: Column) -> Column:
    """Split a string into an array of code points."""
    return F.split(text, "")


def _keyed_hash(secret_key: str, attempt: int) -> Column:
    inner_hash = F.sha2(
        F.concat_ws("\x00", F.lit(secret_key), F.lit(attempt), "kind", "identity"), 256
    )
    return F.sha2(F.concat(F.lit(secret_key), inner_hash), 256)


def _keyed_randint(bound: Column, position: Column) -> Column:
    """Return a pseudorandom integer in ``[0, bound)``, derived from the row's seed and ``position``."""
    return F.pmod(F.xxhash64("seed", position), bound).cast("int")


def _generate_surrogate(extra_width: int, lexicon: Lexicon) -> Column:
    kind = F.col("kind")
    identity = F.col("identity")
    padding = F.lit("0" * extra_width)
    top_level_domain = F.regexp_extract(identity, r"\.[^.]*$", 0)
    email_prefix = F.concat(
        padding, F.left(identity, F.length(identity) - F.length(top_level_domain))
    )
    randomized = _randomize_characters(F.concat(identity, padding))
    # No area code or area number starts with 0, 1 or 9.
    with_valid_area = F.overlay(
        randomized, (_keyed_randint(F.lit(7), F.lit(0)) + 2).cast("string"), 1
    )
    return (
        F.when(kind == "name", _name(extra_width, lexicon))
        .when(
            kind == "email",
            F.concat(_randomize_characters(email_prefix), top_level_domain),
        )
        .when(kind == "ip", _generate_ipv4(any_width=extra_width > 0))
        .when(kind == "ipv6", _generate_ipv6(any_width=extra_width > 0))
        .when(kind == "card", _generate_card_number(randomized))
        .when(kind == "iban", _generate_iban())
        .when(kind == "secret", randomized)
        .otherwise(with_valid_area)
    )


def _randomize_characters(value: Column) -> Column:
    """Randomize each digit and letter, preserving script and case. Hexadecimal values stay hexadecimal."""

    def randomize_with(alphabets: dict[str, str]) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            alphabet_cases = (
                F.when(character.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            )
            alphabet = F.coalesce(*alphabet_cases, character)
            replacement = F.substr(
                alphabet, _keyed_randint(F.length(alphabet), position) + 1, F.lit(1)
            )
            return F.when(character.rlike(r"\p{Lu}"), F.upper(replacement)).otherwise(
                replacement
            )

        return F.array_join(F.transform(split_characters(value), replace_character), "")

    digits = {r"\p{N}": "0123456789"}
    letters = {rf"\p{{Is{script}}}": alphabet for script, alphabet in ALPHABETS.items()}
    hexadecimal = randomize_with(digits | {r"\p{L}": "abcdef"})
    return F.when(value.rlike(r"^\p{XDigit}++$"), hexadecimal).otherwise(
        randomize_with(digits | letters | {r"\p{L}": ALPHABETS["Latin"]})
    )


def _name(extra_parts: int, lexicon: Lexicon) -> Column:
    """Sample a lowercase name from the entity's pool, hyphenating several when the pool runs low."""
    pools = {
        "/".join([role, *attributes]): names.lower()
        for role, name_lists in (
            ("given", lexicon.given_names),
            ("surname", lexicon.surnames),
        )
        for attributes, names in name_lists.items()
    }
    pool = F.split(
        F.coalesce(
            *(
                F.when(F.col("pool") == pool_key, names)
                for pool_key, names in pools.items()
            )
        ),
        " ",
    )
    positions = F.sequence(F.lit(0), F.lit(extra_parts))
    return F.array_join(
        F.transform(
            positions,
            lambda position: F.get(pool, _keyed_randint(F.size(pool), position)),
        ),
        "-",
    )


def _generate_ipv4(any_width: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        width = F.lit(0) if any_width else F.length(original)
        min_value = F.get(F.lit([0, 1, 10, 100]), width)
        num_values = F.get(F.lit([256, 9, 90, 155]), width)
        return (min_value + _keyed_randint(num_values, position)).cast("string")

    return F.array_join(F.transform(F.split("identity", r"\."), generate_octet), ".")


def _generate_ipv6(any_width: bool) -> Column:
    def generate_hextet(original: Column, position: Column) -> Column:
        width = F.least(F.length(original) * (4 if any_width else 1), F.lit(4))
        return F.left(
            F.lower(F.hex(_keyed_randint(F.lit(0xF000), position) + 0x1000)), width
        )

    return F.array_join(F.transform(F.split("identity", ":"), generate_hextet), ":")


def _generate_iban() -> Column:
    """Generate an IBAN with the original country code and letter/digit layout, and valid check digits."""

    def replace_character(character: Column, position: Column) -> Column:
        value = F.when(character <= "9", _keyed_randint(F.lit(10), position)).otherwise(
            _keyed_randint(F.lit(26), position) + 10
        )
        return F.conv(value.cast("string"), 10, 36)

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    country = F.left("identity", F.lit(2))
    account = F.array_join(
        F.transform(
            split_characters(F.substr("identity", F.lit(5))), replace_character
        ),
        "",
    )
    check_digits = 98 - F.aggregate(
        split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_card_number(randomized: Column) -> Column:
    """Generate a card number with the same network digit, Luhn-valid if and only if the original is."""
    identity = F.col("identity")
    payload = F.concat(
        F.left(identity, F.lit(1)), F.regexp_replace(randomized, "^.|.$", "")
    )
    check_digit = F.pmod(
        _luhn_sum(identity) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(split_characters(F.reverse(number)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
