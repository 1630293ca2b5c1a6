"""Parse the service's JSON response bodies into typed payloads and labelled observations."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.evaluation import with_pushdown_barrier
from panelflow.functions.numbers import as_number

# Schemas of the payload fields that contain data.
PAYLOAD_FIELDS = {
    "datanodes": (
        "ARRAY<STRUCT<data: STRUCT<data: STRING>, wds: ARRAY<STRUCT<wdcode: STRING, valuecode: STRING>>>>"
    ),
    "wdnodes": "ARRAY<STRUCT<wdcode: STRING, nodes: ARRAY<STRUCT<code: STRING, name: STRING>>>>",
}

# Rejection reasons indicating that the request itself failed.
UNREACHABLE_REASONS = ("no_answer", "http_error")

# Maximum nesting depth and digits per number supported by Spark's JSON parser.
PARSER_LIMIT = 1000

_END_SENTINEL = uuid.uuid4().hex
_VALUE_PATH = "$[0]"
_RETURNDATA_PATH = "$[0].returndata"
# The closing quote is optional to avoid rescanning a truncated string from each escaped quote.
_JSON_STRING_REGEX = r'(?s)"(?:[^"\\]++|\\.)*+"?'


def _with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into a variant column with the value at ``_VALUE_PATH``, or null for invalid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array ending with a sentinel, and is valid only if the sentinel is the second element.
    """
    parsed = F.try_parse_json(
        F.concat(F.lit("["), input_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.col(output_col))
    )


def _is_object(variant_col: str, path: str) -> Column:
    return F.try_variant_get(variant_col, path, "STRUCT<any_member: INT>").isNotNull()


def _exceeds_parser_limits(stripped_json: Column) -> Column:
    """Check whether a JSON object has balanced brackets but exceeds the depth or number length limit.

    String literals must already be removed from ``stripped_json``.
    """
    brackets = F.split(F.regexp_replace(stripped_json, r"[^\[\]{}]++", ""), "")

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(acc[1], depth))

    def exceeds_limits(acc: Column) -> Column:
        return (acc[0] == 0) & (
            (acc[1] >= PARSER_LIMIT) | stripped_json.rlike(rf"[\d.]{{{PARSER_LIMIT}}}")
        )

    has_outer_braces = stripped_json.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    return F.when(
        has_outer_braces,
        F.aggregate(brackets, F.lit([0, 0]), track_depth, exceeds_limits),
    )


def _parse_layers(responses: DataFrame) -> DataFrame:
    """Add the raw text and parsed value of each JSON encoding layer in the response body.

    The layers are the outer string of a double-encoded body (``quoted``), the object containing
    ``returndata`` (``envelope``), and the content of a string-encoded ``returndata`` (``inner``).
    """
    body = F.col("body")
    df = responses.withColumn(
        "quoted_text", F.when(body.rlike(r'\A[ \t\r\n]*+"'), body)
    )
    df = _with_parsed_json(df, "quoted_text", "quoted")
    df = df.withColumn(
        "envelope_text",
        F.when(F.col("quoted_text").isNull(), body).otherwise(
            F.try_variant_get("quoted", _VALUE_PATH, "string")
        ),
    )
    df = _with_parsed_json(df, "envelope_text", "envelope")

    returndata_is_string = ~_is_object("envelope", _RETURNDATA_PATH) & (
        F.schema_of_variant(F.try_variant_get("envelope", _RETURNDATA_PATH, "variant"))
        == "STRING"
    )
    returndata_text = F.try_variant_get("envelope", _RETURNDATA_PATH, "string")
    df = df.withColumn("inner_text", F.when(returndata_is_string, returndata_text))
    return _with_parsed_json(df, "inner_text", "inner")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON but rejected by Spark's parser by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Validate and decode each response. Requires no shuffle and never fails on a malformed body.

    The body and its ``returndata`` may each be an object or a JSON string encoding one.
    Adds ``reason`` (the rejection reason, or null if accepted), ``body_wrapped``,
    ``returndata_wrapped``, and for accepted responses the typed ``payload`` and the full
    ``payload_variant``. A field with an unexpected type becomes null without affecting other fields.

    Spark's parser is limited to about 1,000 nesting levels or digits. A body that appears complete but
    reaches these limits can't be validated, and is rejected as ``beyond_parser_limits``.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    body, status = F.col("body"), F.col("http_status")
    returndata_wrapped = F.col("inner_text").isNotNull()
    has_payload = _is_object("envelope", _RETURNDATA_PATH) | _is_object(
        "inner", _VALUE_PATH
    )
    reason = (
        F.when(status.isNull() | body.isNull(), "no_answer")
        .when(status.between(400, 599), "http_error")
        .when(_exceeds_parser_limits(F.col("unparsed")), "beyond_parser_limits")
        .when(F.col("envelope").isNull(), "body_not_json")
        .when(~_is_object("envelope", _VALUE_PATH), "body_not_object")
        .when(returndata_wrapped & F.col("inner").isNull(), "returndata_not_json")
        .when(~has_payload, "returndata_not_object")
    )
    unparsed = F.when(F.col("envelope").isNull(), F.col("envelope_text")).when(
        F.col("inner").isNull(), F.col("inner_text")
    )
    stripped_json = F.regexp_replace(unparsed, _JSON_STRING_REGEX, "")
    parsed = (
        _parse_layers(responses)
        .withColumn("unparsed", stripped_json)
        .withColumn("reason", with_pushdown_barrier(reason))
    )

    def get_payload_value(path: str, schema: str) -> Column:
        envelope_value = F.try_variant_get("envelope", _RETURNDATA_PATH + path, schema)
        inner_value = F.try_variant_get("inner", _VALUE_PATH + path, schema)
        return F.when(is_accepted(), F.coalesce(inner_value, envelope_value))

    fields = [
        get_payload_value(f".{name}", schema).alias(name)
        for name, schema in PAYLOAD_FIELDS.items()
    ]
    return parsed.select(
        *responses.columns,
        "reason",
        F.col("quoted_text").isNotNull().alias("body_wrapped"),
        returndata_wrapped.alias("returndata_wrapped"),
        F.struct(*fields).alias("payload"),
        get_payload_value("", "variant").alias("payload_variant"),
    )


def is_accepted() -> Column:
    """Check whether a decoded response passed validation."""
    return F.col("reason").isNull()


def get_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the accepted responses, decoded. Deduplication is deferred until the rows are narrow."""
    return decode_responses(responses).filter(is_accepted())


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the rejected responses with their body and ``reason``, deduplicated by ``response_id``."""
    rejected = decode_responses(responses).filter(~is_accepted())
    return rejected.select(*responses.columns, "reason").dropDuplicates(["response_id"])


def _array_size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def payload_sizes() -> dict[str, Column]:
    """Return expressions counting a payload's data ``nodes``, label groups (``dimensions``) and ``labels``."""
    groups = F.col("payload.wdnodes")
    label_count = F.aggregate(
        groups,
        F.lit(0),
        lambda total, group: total + _array_size_or_zero(group["nodes"]),
    )
    return {
        "nodes": _array_size_or_zero(F.col("payload.datanodes")),
        "dimensions": _array_size_or_zero(groups),
        "labels": F.coalesce(label_count, F.lit(0)),
    }


def _explode_with_position(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array into ``output_col``, with each element's 0-based position in ``<output_col>_pos``."""
    # With plain ``posexplode``, Spark would evaluate the array two more times to filter out empty arrays.
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(f"{output_col}_pos", output_col)
    )
    return exploded.filter(F.col(f"{output_col}_pos").isNotNull())


def dimension_code(node: Column, dimension: str) -> Column:
    """Return a data node's code for a dimension, using the last entry if the dimension is repeated."""
    entries = node["wds"]
    pos_from_end = F.array_position(F.reverse(entries["wdcode"]), dimension).cast("int")
    return F.get(entries, F.size(entries) - pos_from_end)["valuecode"]


def flatten_datanodes(payloads: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per data node: ``node_pos``, ``zb_code``, ``sj_code``, ``value``.

    Region and energy type always come from the request, even if the payload differs.
    """
    node = F.col("node")
    passthrough_columns = [name for name in payloads.columns if name != "payload"]
    return _explode_with_position(payloads, "payload.datanodes", "node").select(
        *passthrough_columns,
        "node_pos",
        dimension_code(node, "zb").alias("zb_code"),
        dimension_code(node, "sj").alias("sj_code"),
        as_number(node["data"]["data"]).alias("value"),
    )


def _build_label_lookup(dimension: str) -> Column:
    groups = F.filter(
        "payload.wdnodes",
        lambda group: (group["wdcode"] == dimension) & group["nodes"].isNotNull(),
    )
    labels = F.reverse(F.flatten(groups["nodes"]))
    return F.struct(labels["code"].alias("codes"), labels["name"].alias("names"))


def _lookup_label_name(labels: Column, code: Column) -> Column:
    position = F.array_position(labels["codes"], code).cast("int")
    return F.when(position > 0, F.get(labels["names"], position - 1)).otherwise("")


def flatten_labelled_nodes(payloads: DataFrame) -> DataFrame:
    """Apply ``flatten_datanodes`` and add ``zb_name`` and ``sj_name`` from the same response's labels.

    A code without a label gets an empty name. Labels are looked up within the response's own row,
    so no join is needed.
    """
    with_labels = payloads.withColumns(
        {"zb_labels": _build_label_lookup("zb"), "sj_labels": _build_label_lookup("sj")}
    )
    name_columns = {
        "zb_name": _lookup_label_name(F.col("zb_labels"), F.col("zb_code")),
        "sj_name": _lookup_label_name(F.col("sj_labels"), F.col("sj_code")),
    }
    return (
        flatten_datanodes(with_labels)
        .withColumns(name_columns)
        .drop("zb_labels", "sj_labels")
    )


def compact_payload() -> dict[str, Column]:
    """Project a payload to the ``nodes`` and ``sj_labels`` that reports need, keeping it small enough to store."""

    def compact_node(node: Column) -> Column:
        codes = [
            dimension_code(node, dimension).alias(f"{dimension}_code")
            for dimension in ("zb", "sj")
        ]
        return F.struct(*codes, node["data"]["data"].alias("raw_value"))

    return {
        "nodes": F.transform("payload.datanodes", compact_node),
        "sj_labels": _build_label_lookup("sj"),
    }


def flatten_compact_payload(answers: DataFrame) -> DataFrame:
    """Explode a ``compact_payload`` into the row format of ``flatten_datanodes``, plus ``sj_name``."""
    month = F.col("node.sj_code")
    columns = {
        "zb_code": F.col("node.zb_code"),
        "sj_code": month,
        "sj_name": _lookup_label_name(F.col("sj_labels"), month),
        "value": as_number(F.col("node.raw_value")),
    }
    return (
        _explode_with_position(answers, "nodes", "node")
        .withColumns(columns)
        .drop("node", "nodes", "sj_labels")
    )


def extract_labels(payloads: DataFrame) -> DataFrame:
    """Return the label ``name`` per response, ``wdcode`` and ``code``, keeping the last of any duplicates."""
    entries = _explode_with_position(
        _explode_with_position(payloads, "payload.wdnodes", "group"),
        "group.nodes",
        "entry",
    )
    wdcode = F.col("group.wdcode")
    code = F.col("entry.code")
    return (
        entries.filter((wdcode != "") & code.isNotNull())
        .groupBy(
            "response_id", "fetched_at", wdcode.alias("wdcode"), code.alias("code")
        )
        .agg(F.max_by("entry.name", F.struct("group_pos", "entry_pos")).alias("name"))
    )
