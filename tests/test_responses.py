"""Tests for validating, decoding and flattening response bodies. The malformed bodies are synthetic."""

import json
import random

import pytest

from panelflow.operators import response_audits, responses
from panelflow.sources.response_files import read_body_files
from tests.builders import (
    CATALOG,
    CUR,
    body,
    make_df,
    make_node,
    make_response,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("spark")


def accepted(*bodies, **columns):
    rows = [
        make_response(response_id, text, **columns)
        for response_id, text in enumerate(bodies)
    ]
    return responses.get_accepted_responses(make_df("responses", rows))


def test_assigns_expected_rejection_reasons():
    valid_body = body()
    expected_reasons = {
        valid_body: None,
        f" \n{valid_body}\t": None,
        '{"returndata": {}}': None,
        '{"returndata": 1, "returndata": {}}': None,
        None: "no_answer",
        "": "body_not_json",
        "<html>": "body_not_json",
        valid_body[:-1]: "body_not_json",
        valid_body + "x": "body_not_json",
        valid_body + valid_body: "body_not_json",
        valid_body + "]": "body_not_json",
        valid_body + ",1": "body_not_json",
        '"plain"': "body_not_json",
        json.dumps(valid_body) + "x": "body_not_json",
        "{'returndata': {}}": "body_not_json",
        '{"returndata": {"a": NaN}}': "body_not_json",
        "[" * 100_000: "body_not_json",
        "null": "body_not_object",
        f"[{valid_body}]": "body_not_object",
        '"[2]"': "body_not_object",
        json.dumps(json.dumps(valid_body)): "body_not_object",
        '{"returndata": "oops"}': "returndata_not_json",
        '{"returndata": ""}': "returndata_not_json",
        '{"returndata": "{} {}"}': "returndata_not_json",
        "{}": "returndata_not_object",
        '{"ReturnData": {}}': "returndata_not_object",
        '{"returndata": null}': "returndata_not_object",
        '{"returndata": 1e999}': "returndata_not_object",
        '{"returndata": [{}]}': "returndata_not_object",
        '{"returndata": "null"}': "returndata_not_object",
        json.dumps({"returndata": json.dumps("{}")}): "returndata_not_object",
    }
    decoded_df = responses.decode_responses(
        make_df("responses", [make_response(0, text) for text in expected_reasons])
    )
    assert dict(collect_sorted(decoded_df, "body", "reason")) == expected_reasons


def reference_rejection_reason(text):
    def decode_if_string(value):
        return json.loads(value) if isinstance(value, str) else value

    try:
        envelope = decode_if_string(json.loads(text))
    except ValueError:
        return "body_not_json"
    if not isinstance(envelope, dict):
        return "body_not_object"
    try:
        return (
            None
            if isinstance(decode_if_string(envelope.get("returndata")), dict)
            else "returndata_not_object"
        )
    except ValueError:
        return "returndata_not_json"


def test_validation_of_fuzzed_bodies_matches_json_module():
    rng = random.Random(11)
    scalars = [
        "0.001",
        "-0",
        "1E400",
        "9" * 60,
        "0." + "0" * 50 + "1",
        "null",
        "true",
        r'"\ud800\u0000"',
    ]
    values = [
        *scalars,
        f"[{','.join(scalars)}]",
        "[" * 900 + "]" * 900,
        '{"":' * 900 + "1" + "}" * 900,
    ]
    templates = [
        "%s",
        '{"datanodes": %s}',
        '{"datanodes": [{"data": {"data": %s}}]}',
        '{"wdnodes": [%s]}',
    ]

    def fuzz(text):
        text = json.dumps(text) if rng.random() < 0.3 else text
        offset = rng.choice([0, len(text), rng.randrange(len(text))])
        mutated = (
            text[:offset]
            + rng.choice(' ,"]}{[\\0\t')
            + text[offset + rng.randrange(2) :]
        )
        return mutated if rng.random() < 0.3 else text

    returndata = [fuzz(rng.choice(templates) % rng.choice(values)) for _ in range(2000)]
    bodies = [fuzz(f'{{"returndata": {text}}}') for text in returndata]
    decoded_df = responses.decode_responses(
        make_df("responses", [make_response(0, text) for text in bodies])
    )
    actual = decoded_df.select("body", "reason", "payload").collect()
    assert {row.body: row.reason for row in actual} == {
        text: reference_rejection_reason(text) for text in bodies
    }


def test_rejections_check_status_before_body_and_are_deduplicated():
    statuses = [None, 399, 400, 599, 600]
    rows = [
        make_response(response_id, body(), http_status=status)
        for response_id, status in enumerate(statuses)
    ]
    rejected_df = responses.get_rejected_responses(make_df("responses", rows * 2))
    assert collect_sorted(rejected_df, "response_id", "reason") == [
        (0, "no_answer"),
        (2, "http_error"),
        (3, "http_error"),
    ]


def test_all_four_encodings_give_the_same_nodes():
    plain = body([make_node(CUR, "202001", 7.25)], {"202001": "2020年1月"})
    inner_encoded = json.dumps(
        {"returndata": json.dumps(json.loads(plain)["returndata"], indent=1)}
    )
    nodes_df = responses.flatten_labelled_nodes(
        accepted(plain, inner_encoded, json.dumps(plain), json.dumps(inner_encoded))
    )
    assert collect_sorted(
        nodes_df, "body_wrapped", "returndata_wrapped", "sj_name", "value"
    ) == [
        (outer, inner, "2020年1月", 7.25)
        for outer in (False, True)
        for inner in (False, True)
    ]


def test_malformed_nodes_preserve_their_position():
    duplicate_dim_node = make_node(CUR, "202001", " +1.5 ")
    duplicate_dim_node["wds"] += [7, {"wdcode": "sj", "valuecode": 202002}]
    nodes = [
        None,
        3,
        {"data": 4, "wds": "x"},
        {"data": None},
        make_node(CUR, None, True),
        duplicate_dim_node,
        make_node("a", 1, "1d"),
    ]
    flattened_df = responses.flatten_datanodes(
        accepted(body(nodes), '{"returndata": {"datanodes": {"a": 1}}}')
    )
    assert collect_sorted(flattened_df, "node_pos", "zb_code", "sj_code", "value") == [
        *[(position, None, None, None) for position in range(4)],
        (4, CUR, None, None),
        (5, CUR, "202002", 1.5),
        (6, "a", "1", None),
    ]


def test_duplicate_labels_keep_last_even_if_null():
    dimensions = [
        {
            "wdcode": "sj",
            "nodes": [{"code": "1", "name": "old"}, {"code": "2", "name": "old"}],
        },
        {"wdcode": "sj"},
        {"wdcode": "", "nodes": [{"code": "3", "name": "no dimension"}]},
        {
            "wdcode": "sj",
            "nodes": [
                {"code": 1, "name": "new"},
                {"code": "2"},
                {"name": "no code"},
                None,
            ],
        },
    ]
    nodes = [make_node(CUR, code, 1) for code in ("1", "2", "3", None)]
    payloads_df = accepted(
        json.dumps({"returndata": {"datanodes": nodes, "wdnodes": dimensions}})
    )

    names = collect_sorted(
        responses.flatten_labelled_nodes(payloads_df), "node_pos", "zb_name", "sj_name"
    )
    assert names == [(0, "", "new"), (1, "", None), (2, "", ""), (3, "", "")]
    assert collect_sorted(responses.extract_labels(payloads_df), "code", "name") == [
        ("1", "new"),
        ("2", None),
    ]
    size_columns = responses.payload_sizes()
    assert collect_sorted(payloads_df.withColumns(size_columns), *size_columns) == [
        (4, 4, 7)
    ]


def test_detects_schema_drift_at_any_depth():
    nested = 1
    for _ in range(900):
        nested = [nested]
    text = json.dumps(
        {"returndata": {"A": [True, "1", None, {"b": "{}"}], "deep": nested}}
    )
    drift_df = response_audits.detect_schema_drift(
        accepted(text, text).union(accepted(text))
    )
    actual = {
        (path, json_type): counts
        for path, json_type, *counts in collect_sorted(drift_df, *drift_df.columns[:4])
    }
    json_types = ["boolean", "string", "null", "object"]
    expected = [
        ("$.A", "array"),
        ("$.A[].b", "string"),
        ("$.deep" + "[]" * 900, "number"),
    ]
    expected += [("$.A[]", json_type) for json_type in json_types] + [
        ("$.deep" + "[]" * n, "array") for n in range(900)
    ]
    assert actual == dict.fromkeys(expected, [2, 2])


def test_values_that_overflow_a_double_are_typed_as_numbers():
    drift_df = response_audits.detect_schema_drift(
        accepted('{"returndata": {"a": [1e999, 1.5, -7, "1e999"], "b": {}}}')
    )
    assert collect_sorted(drift_df, "path", "json_type", "occurrences") == [
        ("$.a", "array", 1),
        ("$.a[]", "number", 3),
        ("$.a[]", "string", 1),
        ("$.b", "object", 1),
    ]


def test_distinguishes_parser_limits_from_malformed_json():
    too_deep = '{"a": ' + "[" * 1100 + "]" * 1100 + "}"
    too_long = '{"a": ' + "1" * 1200 + "}"
    payloads = [
        too_deep,
        too_long,
        json.dumps(too_deep),
        too_deep[:1500],
        '{"a": "' + "[" * 1100 + "]" * 1100 + '",}',
    ]
    payloads.append(json.dumps('"' * 500_000)[:-1])
    rows = [
        make_response(response_id, f'{{"returndata": {text}}}')
        for response_id, text in enumerate(payloads)
    ]
    reasons = collect_sorted(
        responses.get_rejected_responses(make_df("responses", rows)),
        "response_id",
        "reason",
    )
    assert [reason for _, reason in reasons] == ["beyond_parser_limits"] * 3 + [
        "body_not_json"
    ] * 3


def test_counts_nodes_that_do_not_match_the_request():
    other_region_node = make_node(CUR, "201001", 1)
    other_region_node["wds"].append({"wdcode": "reg", "valuecode": 1})
    bodies = (
        body([make_node(CUR, "202001", 1)]),
        body([other_region_node, make_node(CUR.lower(), "202013", 1), {}]),
        body(),
    )
    mismatches_df = response_audits.find_request_mismatches(
        accepted(*bodies), make_df("energy_catalog", CATALOG)
    )
    assert collect_sorted(mismatches_df) == [(1, 3, 1, 2, 2, 1)]


def test_body_files_keep_partition_values_as_strings(spark, tmp_path):
    partition_dir = tmp_path / "energy_type=wind" / "reg_code=007"
    partition_dir.mkdir(parents=True)
    text = '{\n  "returndata": {"note": "风"}\n}'
    (partition_dir / "answer.json").write_text(text, encoding="utf-8")
    actual_df = read_body_files(spark, str(tmp_path), "LAST13")
    assert collect_sorted(
        actual_df, "reg_code", "energy_type", "time_value", "body"
    ) == [("007", "wind", "LAST13", text)]
