"""Replace personal data (PII) with keyed surrogates using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.llm.entities import (
    IDENTIFIERS,
    NAME_WORD,
    NUMBER_KINDS,
    WORD_START,
    Lexicon,
)
from panelflow.llm.surrogates import (
    ENTITY_KEY,
    assign_surrogates,
    split_characters,
    pool_name,
)
from panelflow.session import materialize

_ANY_IDENTIFIER = "|".join(
    f"{identifier.lead_in}{identifier.value}" for identifier in IDENTIFIERS
)
_IDENTIFIER = f"{WORD_START}(?:{_ANY_IDENTIFIER})"
# In a text that names a person, any capitalised word may be another mention of them.
_IDENTIFIER_OR_WORD = f"{WORD_START}(?:{_ANY_IDENTIFIER}|{NAME_WORD})"


def replace_personal_data(
    docs: DataFrame, key: str, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``n_replaced``, the number of mentions replaced.

    Email, IPv4 and IPv6 addresses, phone, card, bank account and national id numbers, and secrets keep
    their format, case and script. Each maps to one unique surrogate across ``docs`` that never collides
    with a real value found there; an IPv6 address gets one per abbreviated form. Names keep their
    script and gender and have the same guarantees per document, where a standalone given name or
    surname is replaced consistently with the full name.

    ``key`` must stay secret, as it can be used to test guesses at the originals; it appears in the query
    plan. Null texts and texts without PII are unchanged and never shuffled. Rows are joined by text, so
    ids may be null or duplicated. Other columns are preserved, except an existing ``n_replaced``.
    """
    text = F.col("text")
    # The first two checks are much cheaper and rule out most texts without PII.
    has_pii = (text.rlike("[0-9@]") | text.rlike(lexicon.name_or_title())) & text.rlike(
        _build_mention_pattern(lexicon)
    )
    clean_docs = docs.filter(~has_pii.eqNullSafe(True)).withColumn(
        "n_replaced", F.lit(0).cast("long")
    )
    return clean_docs.union(
        _replace_mentions(materialize(docs.filter(has_pii), "zstd"), key, lexicon)
    )


def _replace_mentions(docs: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    scanned = materialize(_scan(docs, lexicon))
    mentions = materialize(_extract_mentions(scanned))
    identifiers = (
        mentions.filter(F.col("kind") != "name").select(*ENTITY_KEY).distinct()
    )
    entities = _extract_name_words(scanned, lexicon).unionByName(
        identifiers, allowMissingColumns=True
    )
    with_surrogates = mentions.join(
        assign_surrogates(entities, key, lexicon), list(ENTITY_KEY), "left"
    )

    replacement = F.when(F.col("surrogate").isNull(), F.col("value")).otherwise(
        _format_surrogate()
    )
    sorted_edits = F.sort_array(
        F.collect_list(
            F.struct("place", F.concat("lead_in", replacement).alias("text"))
        )
    )
    edits = with_surrogates.groupBy("digest", "has_names").agg(
        sorted_edits["text"].alias("texts"), F.count("surrogate").alias("count")
    )
    joined = docs.select(
        _digest(F.col("text")).alias("digest"), F.struct("*").alias("row")
    ).join(materialize(edits), "digest")
    text = F.col("row.text")
    segments = F.when(F.col("has_names"), F.split(text, _IDENTIFIER_OR_WORD)).otherwise(
        F.split(text, _IDENTIFIER)
    )
    row = (
        F.col("row")
        .withField("text", _interleave(segments, F.col("texts")))
        .withField("n_replaced", F.col("count"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _build_mention_pattern(lexicon: Lexicon) -> str:
    return f"{WORD_START}(?:{_ANY_IDENTIFIER}|{lexicon.person_pattern()})"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


def _scan(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Extract the person names (``people``) and ordered ``mentions`` from each distinct text."""

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all("text", F.lit(pattern), 0)

    matches = docs.select(
        "text",
        with_pushdown_barrier(extract_matches(_build_mention_pattern(lexicon))).alias(
            "found"
        ),
    )
    people = F.filter(
        "found", lambda mention: mention.rlike(f"^(?:{lexicon.person_pattern()})$")
    )
    mentions = F.when(
        F.size(people) > 0, extract_matches(_IDENTIFIER_OR_WORD)
    ).otherwise(F.col("found"))
    scanned = matches.select(
        _digest(F.col("text")).alias("digest"),
        people.alias("people"),
        mentions.alias("mentions"),
    )
    return scanned.distinct()


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per mention, with its candidate entity key, ``lead_in`` prefix and ``value``."""
    mention = F.col("mention")
    value = F.col("value")
    kind = F.col("kind")

    def build_match_struct(kind_name: str, lead_in: Column) -> Column:
        return F.struct(F.lit(kind_name).alias("kind"), lead_in.alias("lead_in"))

    patterns = [
        (identifier.kind, f"^({identifier.lead_in}){identifier.value}$")
        for identifier in IDENTIFIERS
    ]
    matches = [
        F.when(
            mention.rlike(pattern),
            build_match_struct(kind_name, F.regexp_extract(mention, pattern, 1)),
        )
        for kind_name, pattern in patterns
    ]
    has_names = (F.size("people") > 0).alias("has_names")
    exploded = scanned.select(
        "digest", has_names, F.posexplode("mentions").alias("place", "mention")
    )
    classified = exploded.select(
        "*",
        F.inline(F.array(F.coalesce(*matches, build_match_struct("name", F.lit(""))))),
    )
    normalized_value = (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind == "iban", F.regexp_replace(value, " ", ""))
        .when((kind == "secret") & ~value.rlike(r"^\p{XDigit}++$"), value)
        .otherwise(F.lower(value))
    )
    scope = F.when(kind == "name", F.col("digest")).otherwise(F.lit(b""))
    parsed = classified.withColumn(
        "value", F.substr(mention, F.length("lead_in") + 1)
    ).drop("mention")
    return parsed.withColumns({"identity": normalized_value, "scope": scope})


def _extract_name_words(scanned: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one entity per name word in each text, with the surrogate ``pool`` for its role, script and gender."""
    word = F.col("word")
    first_word = F.get("words", 0)
    genders = ("female", "male")
    people = scanned.select("digest", F.explode("people").alias("person")).withColumn(
        "words", F.split("person", " ")
    )
    words = people.select("*", F.posexplode("words").alias("place", "word")).filter(
        ~word.isin(lexicon.all_titles())
    )

    word_gender = F.coalesce(
        *(F.when(word.isin(lexicon.given(gender)), gender) for gender in genders)
    )
    gender_hints = (
        F.when(
            F.substring_index(first_word, "-", 1).isin(
                lexicon.titles[gender].split() + lexicon.given(gender)
            ),
            gender,
        )
        for gender in genders
    )
    gender = F.coalesce(
        word_gender,
        *gender_hints,
        F.when(F.xxhash64(word) < 0, genders[0]).otherwise(genders[1]),
    )
    is_last = (F.col("place") > 0) & (F.col("place") == F.size("words") - 1)
    role = F.when(is_last & word_gender.isNull(), "surname").otherwise("given")
    entity_columns = [
        F.col("digest").alias("scope"),
        F.lit("name").alias("kind"),
        F.lower(word).alias("identity"),
    ]
    entities = words.select(
        *entity_columns, pool_name(role, word, gender, lexicon).alias("pool")
    )
    return entities.groupBy(*ENTITY_KEY).agg(F.min("pool").alias("pool"))


def _format_surrogate() -> Column:
    """Format an entity's surrogate to match the separators and case of the original mention."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")

    def match_case(original: Column, text: Column) -> Column:
        return F.when(
            original.rlike(r"^\P{Ll}*$") & original.rlike(r"\p{Lu}"), F.upper(text)
        ).otherwise(text)

    capitalised = F.array_join(
        F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part)), "-"
    )
    return (
        F.when(
            kind.isin(*NUMBER_KINDS),
            _interleave(F.split(value, r"\d"), split_characters(surrogate)),
        )
        .when(
            kind == "iban",
            _interleave(F.split(value, r"\S"), split_characters(surrogate)),
        )
        .when(kind == "ipv6", match_case(value, surrogate))
        .when(kind == "name", match_case(value, capitalised))
        .otherwise(
            F.array_join(
                F.zip_with(
                    split_characters(value), split_characters(surrogate), match_case
                ),
                "",
            )
        )
    )
