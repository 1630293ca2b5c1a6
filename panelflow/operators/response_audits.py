"""Audit an undocumented source for label changes, schema drift and request/response mismatches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.months import is_month, period_of, within_bounds
from panelflow.operators.responses import PARSER_LIMIT, dimension_code, payload_sizes

_JSON_VALUES_SCHEMA = "ARRAY<STRUCT<path: STRING, json_type: STRING, inside: ARRAY<STRUCT<step: STRING, value: VARIANT>>>>"


def label_dictionary(labels: DataFrame) -> DataFrame:
    """Return the latest name and the distinct name count for each code from ``extract_labels``."""
    name_stats = labels.groupBy("wdcode", "code", "name").agg(
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max(F.struct("fetched_at", "response_id")).alias("newest"),
    )
    return name_stats.groupBy("wdcode", "code").agg(
        F.max_by("name", "newest").alias("name"),
        F.count("name").alias("names"),
        F.sum("responses").alias("responses"),
        F.min("first_seen").alias("first_seen"),
        F.max("newest.fetched_at").alias("last_seen"),
    )


def _describe_json_value(path: Column, value: Column) -> Column:
    """Return a struct with a parsed value's ``path``, ``json_type`` and direct children (``inside``)."""
    members = F.try_variant_get(value, "$", "MAP<STRING, VARIANT>")
    elements = F.try_variant_get(value, "$", "ARRAY<VARIANT>")
    object_children = F.transform(
        F.map_entries(members),
        lambda member: F.struct(
            F.concat(F.lit("."), member["key"]).alias("step"),
            member["value"].alias("value"),
        ),
    )
    array_children = F.transform(
        elements,
        lambda element: F.struct(F.lit("[]").alias("step"), element.alias("value")),
    )
    scalar_type_map = F.create_map(
        *map(F.lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    scalar_type = F.coalesce(
        F.try_element_at(scalar_type_map, F.schema_of_variant(value)), F.lit("number")
    )

    def describe(children: Column) -> Column:
        json_type = F.when(children[0].isNotNull(), "object").when(
            children[1].isNotNull(), "array"
        )
        return F.struct(
            path,
            json_type.otherwise(scalar_type),
            F.coalesce(children[0], children[1], F.array()),
        )

    return F.transform(
        F.array(F.array(object_children, array_children)), describe
    ).cast(_JSON_VALUES_SCHEMA)[0]


def _extract_typed_paths(payload: Column) -> Column:
    """Collect the ``path`` and ``json_type`` of every value in a payload by breadth-first traversal."""

    def get_children(parent: Column) -> Column:
        return F.transform(
            parent["inside"],
            lambda child: _describe_json_value(
                F.concat(parent["path"], child["step"]), child["value"]
            ),
        )

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        visited = F.concat(
            state["found"], F.transform(level, lambda value: value.dropFields("inside"))
        )
        return F.struct(
            F.flatten(F.transform(level, get_children)).alias("level"),
            visited.alias("found"),
        )

    def traverse_levels(state: Column, num_levels: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), num_levels), state, visit_level)
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    empty_paths = F.array().cast("ARRAY<STRUCT<path: STRING, json_type: STRING>>")
    initial_state = F.struct(
        F.array(_describe_json_value(F.lit("$"), payload)).alias("level"),
        empty_paths.alias("found"),
    )
    # F.aggregate can't exit early, so traverse levels in batches and skip later batches once no values remain.
    return F.aggregate(
        F.lit([6, 30, PARSER_LIMIT]),
        initial_state,
        traverse_levels,
        lambda state: state["found"],
    )


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each path and JSON type in accepted payloads.

    Each payload is traversed within its own row, so only counts per path and response are shuffled.
    Duplicate response rows inflate all counts equally, so dividing by the root count corrects for them.
    """
    typed_paths = payloads.select(
        "response_id",
        "fetched_at",
        F.inline_outer(_extract_typed_paths(F.col("payload_variant"))),
    )
    counts = typed_paths.groupBy(
        "response_id", "fetched_at", "path", "json_type"
    ).count()
    is_root = F.col("path") == "$"
    root_count = F.max(F.when(is_root, F.col("count"))).over(
        Window.partitionBy("response_id")
    )
    return (
        counts.withColumn("occurrences", (F.col("count") / root_count).cast("bigint"))
        .filter(~is_root)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def find_request_mismatches(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return accepted responses with nodes that don't match the request, with node counts per mismatch type."""
    dimension_codes = F.transform(
        "payload.datanodes",
        lambda node: F.struct(
            *[dimension_code(node, name) for name in ("reg", "zb", "sj")]
        ),
    ).cast("ARRAY<STRUCT<reg: STRING, zb: STRING, sj: STRING>>")
    enriched = payloads.join(F.broadcast(catalog), "energy_type", "left").select(
        "response_id",
        "reg_code",
        "base",
        payload_sizes()["nodes"].alias("nodes"),
        dimension_codes.alias("coordinates"),
        F.inline(F.array(period_of(F.col("time_value")))),
    )
    bounds = F.col("from_month"), F.col("to_month")
    mismatch_checks = {
        "other_region": lambda node: node["reg"] != F.col("reg_code"),
        "other_indicator": lambda node: ~node["zb"]
        .startswith(F.col("base"))
        .eqNullSafe(True),
        "bad_month": lambda node: ~is_month(node["sj"]).eqNullSafe(True),
        "out_of_range": lambda node: is_month(node["sj"])
        & ~within_bounds(node["sj"], *bounds),
    }
    mismatch_counts = enriched.groupBy("response_id").agg(
        F.max("nodes").alias("nodes"),
        *[
            F.max(F.array_size(F.filter("coordinates", predicate))).alias(name)
            for name, predicate in mismatch_checks.items()
        ],
    )
    return mismatch_counts.filter(F.greatest(*mismatch_checks) > 0)
