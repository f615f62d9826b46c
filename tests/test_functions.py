"""Tests for column expressions, using fixed examples and pure-Python reference implementations."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from askloom.functions import cells, documents, headers, keys, paths, text
from askloom.operators.attributes import json_path_flatten
from tests.support import frame

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, column_fn, inputs, data_type="string"):
    df = frame(spark, enumerate(inputs), f"at int, value {data_type}").select(
        "at", column_fn(col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def assert_examples(spark, column_fn, examples):
    assert (
        dict(zip(examples, evaluate_expression(spark, column_fn, examples))) == examples
    )


def test_html_to_text(spark):
    examples = {
        "<p>a</p><p>b</p>": "ab",
        '<style>p{margin:0}</style><script>var t="</p>"</script><!-- c --><b> Hi </b>': "Hi",
        "<SCRIPT type=x>\nif (1<2) go()\n</Script >left": "left",
        "<scripted>kept</scripted>": "kept",
        "&lt;b&gt; &amp;lt; &#233; &#x1F642; &hellip;": "<b> &lt; é 🙂 …",
        "R&D &amp &bogus; &apos; &#xD800; &#1114112; &;": "R&D &amp &bogus; &apos; &#xD800; &#1114112; &;",
        "1 < 2 > 0 <b": "1 < 2 > 0 <b",
        "\u2003&nbsp;financial  plan\n": "financial  plan",
        "a" + " " * 50_000 + "b<br>": "a" + " " * 50_000 + "b",
        "<p>" + "<a<!--" * 100_000 + "&lt;": "<a<!--" * 100_000 + "<",
        None: "",
    }
    assert_examples(spark, text.html_to_text, examples)


def test_is_json_accepts_only_complete_standard_json(spark):
    valid = ['{"a": [1, {"b": null}]}', " {} \n", "[]", '"text"']
    invalid = [
        None,
        "",
        '{"a": {"b": 1}',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\\q"}',
    ]
    assert_examples(
        spark,
        documents.is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_null_markers_require_exact_match(spark):
    assert_examples(
        spark,
        cells.present,
        {"N/A": None, "": None, None: None, "n/A": "n/A", " NA": " NA", "None": "None"},
    )


def test_export_time_requires_valid_timestamp_in_exact_format(spark):
    dst_gap = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-3-10 02:30:00",
        "2024-03-10 02:30:00\n",
        "0000-01-01 00:00:00",
    ]
    assert_examples(spark, cells.export_time, {**dst_gap, **dict.fromkeys(invalid)})


def test_plain_numbers(spark):
    assert_examples(
        spark,
        cells.plain_number,
        {
            "-2.50": -2.5,
            "007": 7.0,
            **dict.fromkeys(["+1", ".5", "5.", "1e3", "1\n", "٣"]),
        },
    )


def parses_as_float(value):
    try:
        float(value)
    except ValueError:
        return False
    return True


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"1170._-+e Ed\t,", "inf", "inity", "NaN"]), max_size=6
        ).map("".join),
        min_size=150,
    )
)
def test_numeric_or_blank_matches_python_float_parsing(spark, codes):
    codes = [*codes, "1_000", "0x1p3", "1d", "5.", ".5e-1_0", "\u00a05"]
    assert_examples(
        spark,
        cells.numeric_or_blank,
        {code: code if parses_as_float(code) else "" for code in codes},
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["Q", "q", "Q.1", "Q.2", "Q.1.1", "", None, "ResponseId", "ResponseID"]
            )
        ),
        min_size=30,
    )
)
def test_duplicate_column_names_get_first_unused_suffix(spark, records):
    def deduplicate_names(record):
        names = []
        for cell in record:
            name = "ResponseID" if cell == "ResponseId" else cell or ""
            names.append(
                next(
                    candidate
                    for candidate in (name, *(f"{name}.{n}" for n in range(1, 999)))
                    if candidate not in names
                )
            )
        return names

    assert evaluate_expression(
        spark, headers.column_names, records, "array<string>"
    ) == list(map(deduplicate_names, records))


def test_import_ids(spark):
    valid = {
        "{'ImportId': 'QID1'}": "QID1",
        '{"timeZone":"Z","ImportId":"endDate"}': "endDate",
        '{"ImportId": "Q\\u00e9"}': "Qé",
    }
    invalid = [
        None,
        "",
        "QID1",
        "{'ImportId': ",
        "{'Id': 'QID1'}",
        '{"ImportId": 5}',
        '{"ImportId": "it\'s"}',
        "{'ImportId': 'Q'}}",
    ]
    assert_examples(spark, headers.import_id, {**valid, **dict.fromkeys(invalid)})


def test_response_keys(spark):
    examples = {
        ("QID1", "2", "Poor"): "QID1-2",
        ("QID1", "2.7", "Poor"): "QID1-2",
        ("QID1", "-1", "Skip"): "QID1--1",
        ("QID1", "5", "5"): "QID1",
        ("QID1", "2", None): "QID1",
        ("QID1", "", "Good,Poor"): "QID1-",
        ("QID1", None, "Good"): "QID1-nan",
        ("QID1-3-TEXT", "", "other"): "QID1-3",
        ("QID2_TEXT", "", "words"): "QID2_TEXT",
        ("QID3-1", "2", "High"): "QID3-1",
        ("QID4#1", "1", "Yes"): "QID4#1",
        ("QID4#1-1", "1", "Yes"): "QID4#1",
        ("QID4#1-1-1", "1", "Yes"): "QID4#1-1",
        ("QID6-2-Group", "0", "Keep"): "QID6-2",
        ("QID6-2-Rank", "1", "1"): "QID6-2",
        ("2_QID1", "1", "Good"): "QID1-1",
        ("1_2_QID1_QID3", None, None): "QID1_QID3",
        ("1_QID7-xyValues-x", "10", "10"): "QID7",
        ("QID7-xyValues-x", "10", "10"): "QID7-xyValues-x",
        ("Finished", "1", "True"): "Finished",
    }

    def build_response_key(cell):
        return keys.response_key(
            keys.column_key(cell[0]), keys.takes_code(cell[0]), cell[1], cell[2]
        )

    assert evaluate_expression(
        spark, build_response_key, examples, "array<string>"
    ) == list(examples.values())


@pytest.mark.parametrize(
    ("rule", "examples"),
    [
        (
            lambda QID, QPath, ChoiceSetting: array(QID, QPath, ChoiceSetting),
            {
                "QID1.Selector": ["QID1", "Selector", None],
                "QID1.Validation.Settings.Type": [
                    "QID1",
                    "Validation.Settings",
                    "Type",
                ],
            },
        ),
        (
            lambda QID, QPath, ChoiceSetting: array(
                paths.choice_key(QID, QPath),
                paths.choice_attribute(QPath, ChoiceSetting),
            ),
            {
                "QID1.Choices.2.Image.Display": ["QID1-2", "Image.Display"],
                "QID4.AdditionalQuestions.1.Choices.3.Display": ["QID4#1-3", "Display"],
                "QID5.DynamicChoicesData.Count": ["QID5", "Count"],
            },
        ),
        (
            lambda QID, QPath, ChoiceSetting: paths.setting_path(QPath, ChoiceSetting),
            {
                "QID4.AdditionalQuestions.1.QuestionText": "AdditionalQuestions.QuestionText",
                "QID1.A.B.C": "A.B.C",
            },
        ),
        (
            lambda QID, QPath, ChoiceSetting: paths.answer_id(QPath),
            {
                "QID3.Answers.2.Display": "2",
                "QID4.AdditionalQuestions.1.Answers.2.Display": "#1-2",
                "QID3.AnswersX.a": None,
            },
        ),
    ],
)
def test_path_rules(spark, rule, examples):
    assert_examples(spark, lambda path: rule(**paths.split_path(path)), examples)


STRING_STRATEGY = st.sampled_from(
    ["", "a", "{}", '{"a":1}', "[1]", '":"{', "🙂é", '["\\uD83D\\uDE42"]', "\\", "\n"]
)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 10**20) | STRING_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(STRING_STRATEGY, children, max_size=3),
    max_leaves=8,
)


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.dictionaries(STRING_STRATEGY, JSON_VALUE_STRATEGY, max_size=4),
        min_size=15,
        max_size=25,
    )
)
def test_json_path_flatten_matches_recursive_reference(spark, objects):
    def flatten(value, path):
        if isinstance(value, dict):
            return [
                leaf
                for key, child in value.items()
                for leaf in flatten(child, [*path, key])
            ]
        is_null_or_string = value is None or isinstance(value, str)
        return [
            (
                ".".join(path),
                (
                    value
                    if is_null_or_string
                    else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
                ),
            )
        ]

    objects = [*objects, json.loads('{"k":' * 60 + "1" + "}" * 60)]
    df = frame(
        spark,
        [(i, json.dumps(value, indent=1)) for i, value in enumerate(objects)],
        "at int, text string",
    )
    expected = [
        (i, leaf_no, *leaf)
        for i, value in enumerate(objects)
        for leaf_no, leaf in enumerate(flatten(value, []))
    ]
    assert sorted(map(tuple, json_path_flatten(df, "text").collect())) == expected
