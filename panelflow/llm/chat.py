"""Build training texts from chat logs in which a conversation may be logged again after each new turn."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.packing import unpack_texts, packed
from panelflow.llm.tables import with_position
from panelflow.operators.joins import broadcast_if_small, allow_skew_join
from panelflow.session import materialize

UNKNOWN_ROLE = "unknown"
MAX_TURNS_PER_ROW = 1024

_HASH_COLUMNS = ("low", "high")
_PREFIX_KEY = ("length", *_HASH_COLUMNS)
_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text (ChatML by default), and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def deduplicate_conversations(
    turns: DataFrame, max_turns_per_row: int = MAX_TURNS_PER_ROW
) -> DataFrame:
    """Return ``(conv_id, n_turns, n_copies)`` for each conversation that is not a prefix of a longer one.

    Conversations are compared by the roles and texts of their turns, regardless of numbering. Among
    exact duplicates, the smallest id is kept. Turns are cleaned as in ``format_conversations``.
    """
    return _deduplicate_by_prefix(
        _assign_parts(_clean_turns(turns), max_turns_per_row), max_turns_per_row
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns_per_row: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Apply ``deduplicate_conversations`` to ``(conv_id, turn, role, text)`` rows and add the rendered ``text``.

    ``learned_spans`` holds the ``(start, stop)`` code point ranges of the ``learned_role`` texts, including
    their end delimiters. A conversation longer than ``max_turns_per_row`` is split across rows with a
    zero-based ``part``, so no task has to hold a conversation of unbounded length.

    Duplicate rows and rows with a null ``conv_id`` are dropped. A null text becomes empty, a null
    role becomes ``unknown``, and null turn numbers sort last. Distinct turns with the same number
    are all kept, ordered by digest. Other columns are ignored.
    """
    turns_with_part = _assign_parts(_clean_turns(turns), max_turns_per_row)
    last_part = F.floor((F.col("n_turns") - 1) / max_turns_per_row)
    retained_parts = _deduplicate_by_prefix(
        turns_with_part, max_turns_per_row
    ).withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))

    # Match retained parts to their turns in one aggregation, so texts are shuffled once and without duplicates.
    turn = F.struct(
        "turn", "digest", "role", packed(F.col("text")).alias("text")
    ).alias("turn")
    combined = turns_with_part.select(*_PART_KEY, turn).unionByName(
        retained_parts, allowMissingColumns=True
    )
    counts = (F.max(name).alias(name) for name in ("n_turns", "n_copies"))
    aggregated = (
        combined.groupBy(*_PART_KEY)
        .agg(*counts, _collect_sorted_turns(F.col("turn")))
        .filter(F.col("n_turns").isNotNull())
    )
    unpacked = aggregated.withColumns(
        {"role": F.col("turns.role"), "text": unpack_texts(F.col("turns.text"))}
    )
    return unpacked.withColumns(
        _render_turns(F.arrays_zip("role", "text"), template)
    ).drop("turns", "role")


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
        .substr(1, 32)
        .alias("digest"),
    )


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part``. Turns are ranked only in conversations that may need multiple parts."""
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    long_conv_count = long_conv_ids.count()
    single_part_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if not long_conv_count:
        return single_part_turns
    long_conv_ids = broadcast_if_small(long_conv_ids, long_conv_count)
    long_conv_turns = turns.join(long_conv_ids, "conv_id", "left_semi")
    ranked = with_position(long_conv_turns.select(*_TURN_KEY).distinct(), *_TURN_KEY)
    first_positions = allow_skew_join(
        ranked.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    part = F.floor((F.col("position") - F.col("first")) / max_turns).alias("part")
    parts = ranked.join(first_positions, "conv_id").select(*_TURN_KEY, part)
    return single_part_turns.join(long_conv_ids, "conv_id", "left_anti").unionByName(
        long_conv_turns.join(parts, _TURN_KEY)
    )


def _collect_sorted_turns(turn: Column) -> Column:
    """Collect a group's distinct turns into a sorted ``turns`` array."""
    return F.sort_array(F.collect_set(turn)).alias("turns")


def _compute_prefix_hashes(turns_with_part: DataFrame, max_turns: int) -> DataFrame:
    """Return the ``length`` and 128-bit hash of each prefix, with ``is_whole`` marking full conversations.

    The prefix hash is a running XOR of the hashes of each turn and its position. XOR is associative, so
    each part of a long conversation is hashed independently and then combined with the earlier parts' totals.
    """
    turn = F.posexplode("turns.digest").alias("place", "digest")
    turn_lists = turns_with_part.groupBy(*_PART_KEY).agg(
        _collect_sorted_turns(F.struct("turn", "digest"))
    )
    exploded = turn_lists.select(*_PART_KEY, F.size("turns").alias("size"), turn)
    length = (F.col("part") * max_turns + F.col("place") + 1).alias("length")
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("place")
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(name), length, "digest"))
        .over(turn_window)
        .alias(name)
        for name in _HASH_COLUMNS
    ]
    part_prefixes = materialize(
        exploded.select(
            *_PART_KEY,
            length,
            *hashes,
            (F.col("place") + 1 == F.col("size")).alias("closes"),
        )
    )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    prior_hashes = [
        F.bit_xor(name)
        .over(part_window)
        .bitwiseXOR(F.col(name))
        .alias(f"{name}_before")
        for name in _HASH_COLUMNS
    ]
    part_totals = part_prefixes.filter(F.col("closes") & (F.col("length") >= max_turns))
    chained_parts = part_totals.select(
        *_PART_KEY, *prior_hashes, F.lead("part").over(part_window).alias("next_part")
    )
    prefix_hashes = [
        F.col(name).bitwiseXOR(F.zeroifnull(f"{name}_before")).alias(name)
        for name in _HASH_COLUMNS
    ]
    is_whole = (F.col("closes") & F.col("next_part").isNull()).alias("is_whole")
    return part_prefixes.join(materialize(chained_parts), _PART_KEY, "left").select(
        "conv_id", "length", *prefix_hashes, is_whole
    )


def _deduplicate_by_prefix(turns_with_part: DataFrame, max_turns: int) -> DataFrame:
    prefixes = _compute_prefix_hashes(turns_with_part, max_turns)
    conversations_by_hash = prefixes.filter("is_whole").groupBy(*_PREFIX_KEY)
    distinct_conversations = conversations_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter(~F.col("is_whole")).select(*_PREFIX_KEY).distinct()
    )
    deduplicated = distinct_conversations.join(
        proper_prefixes, list(_PREFIX_KEY), "left_anti"
    )
    return deduplicated.select("conv_id", F.col("length").alias("n_turns"), "n_copies")


def _render_turns(turns: Column, template: ChatTemplate) -> dict[str, Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["stop"] + F.length(render_header(turn))
        stop = start + F.length(render_body(turn))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.learned_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("stop"), spans.alias("spans"))

    empty_spans = F.array().cast("ARRAY<STRUCT<start: INT, stop: INT>>")
    accumulated = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("stop"), empty_spans.alias("spans")),
        accumulate_spans,
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(render_header(turn), render_body(turn))
        ),
        "",
    )
    return {"text": text, "learned_spans": accumulated["spans"]}
